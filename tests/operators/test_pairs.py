from random import Random

import pytest
from pyspark.sql.functions import expr, lit

from claimloom.operators.best_pairs import PairRanking, best_pairs
from claimloom.operators.pairs import (
    substring_join,
    find_large_blocks,
    similar_pairs,
    tiled_join,
)
from claimloom.operators.shaping import build_grid
from claimloom.operators.staging import stage
from claimloom.plans.matching.comparison import (
    EditComparison,
    TokenSetComparison,
    alias_right_side,
)
from tests import brute_force
from tests.builders import to_sorted_rows


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    """Generate synthetic names and streets with misspelled variants; two thirds share one blocking key."""
    rng = Random(7)

    def random_word() -> str:
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(1, 9)))

    originals = [
        (
            f"{random_word()} {rng.choice(['clinic', random_word(), ''])}",
            rng.choice([f"{random_word()} road", random_word(), ""]),
        )
        for _ in range(45)
    ]
    variants = [
        tuple(
            " ".join(brute_force.add_typos(text, num_edits, rng).split())
            for text in original
        )
        for original in originals
        for num_edits in (0, 1, 2, 5)
    ]
    return [
        (record_id, "hot" if record_id < 120 else str(record_id // 4), *fields)
        for record_id, fields in enumerate(variants)
    ]


@pytest.fixture
def tile_rows(request, monkeypatch) -> None:
    """Set the tile size. Blocks larger than a tile use the prefix index first; smaller ones use only signatures."""
    monkeypatch.setattr(
        "claimloom.plans.matching.comparison.SIGNATURE_TILE_ROWS", request.param
    )
    # Without this override, almost no rows in such a small dataset would use the prefix index.
    monkeypatch.setattr("claimloom.operators.pairs._SIGNATURES_PER_PAIR", 1)


def build_join_inputs(spark, records, comparison):
    df = spark.createDataFrame(
        records, "id INT, block STRING, name STRING, street STRING"
    )
    left_df = stage(comparison.prepare(df))
    right_df = alias_right_side(left_df, "block")
    large_blocks_df = find_large_blocks(left_df, right_df, "block", small_block_rows=8)
    assert to_sorted_rows(large_blocks_df, "block") == [("hot",)]
    return left_df, right_df, large_blocks_df


def search_pairs(spark, records, comparison, *thresholds):
    left_df, right_df, large_blocks_df = build_join_inputs(spark, records, comparison)
    return similar_pairs(
        left_df, right_df, "block", comparison.search(*thresholds), large_blocks_df
    ).distinct()


def expected_pairs(records, similarity_fn, min_score) -> list[tuple]:
    return sorted(
        (a[0], b[0])
        for a in records
        for b in records
        if a[1] == b[1]
        and 0.6 * similarity_fn(a[2], b[2]) + 0.4 * similarity_fn(a[3], b[3])
        >= min_score - 1e-9
    )


@pytest.mark.parametrize(
    ("minimum", "tile_rows"),
    [(0.55, 16), (0.8, 16), (0.92, 16), (0.55, 4096)],
    indirect=["tile_rows"],
)
def test_large_block_index_finds_all_edit_distance_matches(
    spark, records, minimum, tile_rows
):
    comparison = EditComparison({"name": 0.6, "street": 0.4})
    pairs_df = search_pairs(spark, records, comparison, lit(minimum))
    assert sorted(to_sorted_rows(pairs_df, "id", "other_id")) == expected_pairs(
        records, brute_force.edit_similarity, minimum
    )


@pytest.mark.parametrize(
    ("minimum", "tile_rows"), [(85, 16), (95, 16), (85, 4096)], indirect=["tile_rows"]
)
def test_large_block_index_finds_all_token_set_matches(
    spark, records, minimum, tile_rows
):
    comparison = TokenSetComparison({"name": 0.6, "street": 0.4})
    # Add longer names that fully or almost fully contain other names.
    extended = [
        (1000 + n, block, f"the {name} of quezon wharf", street)
        for n, block, name, street in records[:120:3]
    ]
    prefixed = [
        (2000 + n, block, f"j {name}", street)
        for n, block, name, street in records[:120:3]
    ]
    records = records + extended + prefixed
    pairs_df = search_pairs(spark, records, comparison, lit(minimum), minimum)
    matches_df = pairs_df.filter(comparison.score() >= minimum - 1e-9)
    assert sorted(to_sorted_rows(matches_df, "id", "other_id")) == expected_pairs(
        records, brute_force.token_set_score, minimum
    )
    assert pairs_df.count() < 120 * 120 / 10


@pytest.mark.parametrize(
    ("count", "tile_rows"), [(3, 16), (1, 4096)], indirect=["tile_rows"]
)
def test_best_pairs_finds_top_matches_when_first_pass_skips_most_pairs(
    spark, records, count, tile_rows, monkeypatch
):
    monkeypatch.setattr("claimloom.operators.best_pairs.FIRST_LOOK_PAIRS", 0)
    comparison = EditComparison({"name": 1.0})
    left_df, right_df, large_blocks_df = build_join_inputs(spark, records, comparison)
    queries_df = left_df.filter("id % 4 = 3").withColumn(
        "minimum", expr("IF(id % 8 = 3, 0.2D, 0.5D)")
    )
    ranking = PairRanking(
        ["id"],
        "other_id",
        [comparison.score().alias("score")],
        1,
        lambda threshold, _: comparison.search(threshold),
    )
    expected = []
    for query_id, block, name, _ in records[3::4]:
        candidates = [
            (record[0], record[2])
            for record in records
            if record[1] == block and record[0] % 4 != 3
        ]
        ranked = sorted(
            (-round(brute_force.edit_similarity(name, other_name), 9), other_id)
            for other_id, other_name in candidates
        )[:count]
        min_score = 0.2 if query_id % 8 == 3 else 0.5
        expected += [
            (query_id, other_id, rank)
            for rank, (neg_score, other_id) in enumerate(ranked, 1)
            if -neg_score >= min_score
        ]
    result_df = best_pairs(
        queries_df,
        right_df.filter("other_id % 4 != 3"),
        large_blocks_df,
        ranking,
        0.2,
        count,
    )
    assert to_sorted_rows(result_df, "id", "other_id", "rank") == sorted(
        expected, key=repr
    )


def test_tiled_join_returns_each_pair_exactly_once(spark):
    left_df = spark.range(90).selectExpr(
        "id AS a", "nullif(IF(id < 60, 0, id % 7), 6) AS key"
    )
    right_df = spark.range(70).selectExpr(
        "id AS b", "nullif(IF(id < 40, 0, id % 9), 6) AS key"
    )
    assert to_sorted_rows(
        tiled_join(left_df, right_df, "key", tile_rows=8), "a", "b"
    ) == to_sorted_rows(left_df.join(right_df, "key"), "a", "b")


def test_substring_join_returns_each_match_once(spark):
    texts = ["banana bandana", "ab", "", None, "x" * 500 + "needle"]
    substrings = ["a", "an", "nana", "anana b", "", "needle", "bandanas"]
    result_df = substring_join(
        build_grid(spark, text=texts),
        "text",
        build_grid(spark, needle=substrings),
        "needle",
    )
    expected = [
        (text, substring)
        for text in texts
        for substring in substrings
        if text and substring and substring in text
    ]
    assert sorted(to_sorted_rows(result_df)) == sorted(expected)
