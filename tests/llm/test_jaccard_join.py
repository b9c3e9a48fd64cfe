"""Tests for the pivot-based Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from claimloom.llm import jaccard_join as join_module
from claimloom.llm import jobs
from claimloom.llm.jaccard_join import drop_near_duplicates, jaccard_join, join_regions
from claimloom.llm.links import assign_components
from claimloom.llm.pivot_join import _Tile, join_tile
from claimloom.llm.shingles import (
    JaccardThreshold,
    assign_initial_pivots,
    compute_shingle_sets,
)
from claimloom.llm.statements import render_statement
from claimloom.operators.staging import stage
from tests import oracle
from tests.builders import as_dict, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    ascii_lower,
    mutate_text,
    generate_prose,
    run_sql,
    sample_dir,
    table,
    add_conflicting_columns,
    words_of,
)

THRESHOLD = JaccardThreshold(Fraction(4, 5))


def brute_force_dedup(
    rows: list[tuple], width: int = 5, threshold_percent: int = 80
) -> list[tuple]:
    tokenized = [words_of(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        - {()}
        for words in tokenized
    ]

    def is_similar(i: int, j: int) -> bool:
        return (
            100 * len(shingle_sets[i] & shingle_sets[j])
            >= threshold_percent * len(shingle_sets[i] | shingle_sets[j])
            > 0
        )

    components = brute_force_components([row[0] for row in rows], is_similar)
    return sorted(
        (
            (row[0], len(shingles), component_id, n_links)
            for row, shingles, (n_links, component_id) in zip(
                rows, shingle_sets, components
            )
        ),
        key=repr,
    )


def generate_near_duplicate_corpus() -> list[tuple]:
    """Generate a long chain of overlapping excerpts, many exact and near duplicates of one text, and unrelated texts."""
    source_words = words_of(generate_prose(1, 1400))
    original = generate_prose(2, 120)
    texts = [
        " ".join(source_words[start : start + 64])
        for start in range(0, 1300, 5)
        if start != 600
    ]
    texts += [original] * 40 + [
        mutate_text(original, 1 + seed % 4, seed // 2) for seed in range(80)
    ]
    # Texts that extend this excerpt match the excerpt, but not the original.
    excerpt = " ".join(words_of(original)[:102])
    texts += [
        excerpt,
        *(f"{excerpt} {generate_prose(seed, 20, 'de')}" for seed in range(5)),
    ]
    texts += [generate_prose(seed, 40) for seed in range(10, 40)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("count_links", [True, False])
def test_overlapping_regions_and_tiles_find_each_pair_exactly_once(spark, count_links):
    rows = generate_near_duplicate_corpus()
    result_df = jaccard_join(
        table(spark, rows), count_links=count_links, block_shingles=2000
    )
    assert to_sorted_rows(result_df) == sorted(
        (row[: 3 + count_links] for row in brute_force_dedup(rows)), key=repr
    )


def test_large_region_is_partitioned_recursively_without_losing_pairs(
    spark, monkeypatch
):
    levels = []
    original_voronoi = join_module._voronoi
    monkeypatch.setattr(
        join_module,
        "_voronoi",
        lambda *args: levels.append(args[-1]) or original_voronoi(*args),
    )
    rows = generate_near_duplicate_corpus()
    columns = (
        "doc_id AS node",
        "doc_id AS first_id",
        "doc_id AS digest",
        "1L AS copies",
        "shingles",
    )
    shingle_sets_df = stage(
        compute_shingle_sets(table(spark, rows), 5).selectExpr(
            *columns, "map(0L, size) AS pivots"
        )
    )
    components_df = assign_components(
        shingle_sets_df,
        join_regions(shingle_sets_df, THRESHOLD, count_links=True, block_shingles=8000),
    )
    assert to_sorted_rows(components_df, "digest", "component_id", "n_links") == [
        (row[0], *row[2:]) for row in brute_force_dedup(rows)
    ]
    assert max(levels) >= 1


def test_pivots_prune_most_comparisons_within_task_and_stay_exact():
    shingle_sets = [list(range(start, start + 180)) for start in range(0, 2400, 3)]
    empty_lists = pa.array([[]] * 800, pa.list_(pa.int64()))
    nodes = pa.table(
        {
            "node": np.arange(800),
            "copies": [1] * 800,
            "shingles": shingle_sets,
            "earlier": empty_lists,
        }
    )
    regions = _Tile(pa.array(shingle_sets), THRESHOLD).regions(
        np.arange(800), np.arange(800)
    )
    assert sum(len(inner) * len(outer) for inner, outer in regions) < 0.15 * 800**2
    _, roots, link_counts = join_tile(nodes, None, THRESHOLD)
    assert set(roots) == {0} and link_counts.tolist() == [
        min(node, 6) + min(799 - node, 6) for node in range(800)
    ]


def test_shared_boilerplate_does_not_create_candidates(spark):
    boilerplate = generate_prose(0, 60)
    rows = [
        (seed, f"{boilerplate} {generate_prose(seed, 30)}") for seed in range(1, 40)
    ] + [(0, f"{boilerplate} {generate_prose(1, 30)} more")]
    shingle_sets_df = compute_shingle_sets(table(spark, rows), 5).withColumnRenamed(
        "doc_id", "node"
    )
    assert to_sorted_rows(
        assign_initial_pivots(shingle_sets_df, THRESHOLD), "node"
    ) == [(0,), (1,)]


def test_near_duplicates_and_templated_texts_skip_tile_join(spark, monkeypatch):
    tiled_row_counts = []
    original_join_tiles = join_module._join_tiles
    monkeypatch.setattr(
        join_module,
        "_join_tiles",
        lambda *args: tiled_row_counts.append(args[0].count())
        or original_join_tiles(*args),
    )
    original = generate_prose(1, 200)
    template = generate_prose(2, 90)
    rows = [(doc_id, mutate_text(original, 1, doc_id)) for doc_id in range(300)]
    rows += [
        (doc_id, template + "".join(f" {doc_id}-{i}" for i in range(14)))
        for doc_id in range(300, 600)
    ]
    result_df = jaccard_join(table(spark, rows), count_links=False)
    assert as_dict(result_df, "doc_id", "component_id") == {
        doc_id: doc_id * (doc_id >= 300) for doc_id in range(600)
    }
    assert tiled_row_counts == [0]


def test_edge_case_rows_and_pairs_at_threshold_match_brute_force(spark):
    distinct_words = [f"w{i}" for i in range(24)]
    long_text = generate_prose(3, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        long_text,
        mutate_text(long_text, 50, 1),
    ]
    texts += [" ".join(distinct_words[:size]) for size in (24, 20, 16)]
    rows = [
        *enumerate(texts),
        (3, "one"),
        (3, "another text"),
        (None, "one"),
        (None, "one"),
    ]
    documents_df = add_conflicting_columns(
        table(spark, rows), "size digest shingles node n_shingles component_id n_links"
    )
    assert to_sorted_rows(jaccard_join(documents_df)) == brute_force_dedup(rows)


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    text = generate_prose(1, 200)
    rows = [
        (5, text),
        (2, mutate_text(text, 1, 1)),
        (2, mutate_text(text, 1, 1)),
        (7, generate_prose(2, 50)),
        (None, text),
        (8, None),
    ]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(table(spark, rows), "row hash beaten component_id")
    )
    assert to_sorted_rows(deduplicated_df) == sorted(
        ((*row, *["extra"] * 4) for row in rows[2:]), key=repr
    )


def test_empty_input_returns_empty_result(spark):
    assert jaccard_join(table(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark):
    expected = run_sql(
        render_statement("shingle_duplicates"), sample_dir("sf0.01"), "documents"
    )
    oracle.assert_same_table(
        jobs.shingle_duplicates(spark, sample_dir("sf0.01")), expected
    )
