"""Tests for the epsilon grid order join against a brute-force all-pairs comparison."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from claimloom.llm import grid_join, jobs
from claimloom.llm.grid_join import (
    find_candidate_intervals,
    find_embedding_near_duplicates,
)
from claimloom.llm.statements import render_statement
from tests import oracle
from tests.builders import to_sorted_rows
from tests.llm.corpus import (
    brute_force_components,
    run_sql,
    table,
    add_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def generate_clustered_vectors(count: int, width: int) -> list[tuple]:
    """Generate clustered vectors with distances on both sides of the threshold, skewed towards label 0."""
    rng = np.random.default_rng(width)
    centroids = rng.standard_normal((12, width))
    vectors = (
        centroids[rng.integers(12, size=count)]
        + rng.standard_normal((count, width)) * 0.17
    )
    return [
        (vec_id, vector.tolist(), int(vec_id % 5 == 0))
        for vec_id, vector in enumerate(vectors.astype("f4"))
    ]


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    unit_vectors = [np.array(vector) / np.linalg.norm(vector) for _, vector, _ in rows]
    ids = [row[0] for row in rows]
    components = brute_force_components(
        ids,
        lambda i, j: rows[i][2] == rows[j][2]
        and unit_vectors[i] @ unit_vectors[j] >= 0.98,
    )
    return sorted(
        (
            (vec_id, n_links, component_id, vec_id == component_id)
            for vec_id, (n_links, component_id) in zip(ids, components)
        ),
        key=repr,
    )


def test_multilevel_join_with_small_blocks_matches_brute_force(spark):
    rows = generate_clustered_vectors(500, 6)
    rows += [(1000 + i, *rows[7][1:]) for i in range(200)]
    result_df = find_embedding_near_duplicates(
        table(spark, rows, VECTORS_SCHEMA), axes=4, block_size=16
    )
    assert to_sorted_rows(result_df) == brute_force_dedup(rows)


def test_job_matches_reference_sql(spark, tmp_path):
    rows = [
        *generate_clustered_vectors(300, 64),
        (900, None, 0),
        (901, [0.0] * 64, 0),
        (902, [1.0] * 64, None),
    ]
    pq.write_table(
        table(spark, rows, VECTORS_SCHEMA).toArrow(), tmp_path / "embeddings.parquet"
    )
    expected = run_sql(render_statement("embedding_duplicates"), tmp_path, "embeddings")
    assert 0 < sum(expected["kept"].to_pylist()) < len(rows)
    oracle.assert_same_table(jobs.embedding_duplicates(spark, str(tmp_path)), expected)


def test_prunes_distant_block_pairs(spark):
    points = [("one", i // 10, [i / 100, 0.0]) for i in range(400)]
    blocks_df = table(spark, points, "space string, block long, point array<double>")
    pairs = to_sorted_rows(
        grid_join._find_candidate_block_pairs(blocks_df, axes=2, epsilon=0.2),
        "first",
        "second",
    )
    assert set(pairs) == {
        (first, second)
        for first in range(40)
        for second in range(first, min(first + 3, 40))
    }


def test_block_is_shuffled_once_per_tile_not_per_pair(spark):
    blocks_df = table(
        spark, [("one", block) for block in range(32)], "space string, block long"
    )
    all_pairs = [
        ("one", first, second) for first in range(32) for second in range(first, 32)
    ]
    tiles_df = grid_join._assign_to_tiles(
        blocks_df, table(spark, all_pairs, "space string, first long, second long"), 8
    )
    assert set(to_sorted_rows(tiles_df.groupBy("block").count())) == {
        (block, 4) for block in range(32)
    }


@pytest.mark.parametrize(
    ("count", "width", "expected"),
    [(5, 64, 1), (180, 64, 3), (9000, 2, 16), (9000, 512, 2)],
)
def test_tile_size_scales_with_input_up_to_memory_limit(
    spark, settings, count, width, expected
):
    settings({"spark.sql.shuffle.partitions": "200"})
    last_block_df = table(
        spark, [(count - 1, [1.0] * width)], "block long, embedding array<float>"
    )
    assert grid_join._choose_blocks_per_side(last_block_df, block_size=4096) == expected


def test_prunes_distant_intervals_within_task():
    points = np.linspace(0, 20, 4096)[:, None]
    pairs = find_candidate_intervals(
        points, slice(0, 4096), slice(0, 4096), epsilon=0.2
    )
    assert (
        sum(
            (left.stop - left.start) * (right.stop - right.start)
            for left, right in pairs
        )
        < 0.1 * 4096**2
    )


def test_invalid_rows_stay_unmatched_and_duplicate_rows_match(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    unmatched_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    unmatched_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (None, [1.0, 0.0], 1),
        (22, [1.0, 0.0, 0.0], 1),
    ]
    matched_rows = [
        (31, [1.0, 0.0], 1),
        (31, [1.0, 0.0], 1),
        (30, [1e300, 1e298], 1),
        (32, [1e-300, 0.0], 1),
    ]
    vectors_df = table(
        spark,
        unmatched_rows + matched_rows,
        "vec_id long, embedding array<double>, label int",
    )
    result_df = find_embedding_near_duplicates(
        add_conflicting_columns(
            vectors_df, "space digest node n_links component_id kept"
        )
    )
    expected = [(row[0], 0, row[0], True) for row in unmatched_rows] + [
        (row[0], 3, 30, row[0] == 30) for row in matched_rows
    ]
    assert to_sorted_rows(result_df) == sorted(expected, key=repr)


def test_empty_input_returns_empty_result(spark):
    assert find_embedding_near_duplicates(table(spark, [], VECTORS_SCHEMA)).isEmpty()
