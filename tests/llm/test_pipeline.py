"""Tests for the corpus pipeline stages, each applied to the output of the previous stage."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from claimloom.operators.staging import stage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_low_quality_text,
    mutate_text,
    generate_prose,
    table,
    add_conflicting_columns,
    words_of,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int"


def write_input(spark, data_dir, documents: list[tuple], labels: list[tuple]) -> str:
    documents_df = table(
        spark,
        [(*row, row[1] and len(row[1]) or 0) for row in documents],
        DOCUMENTS_SCHEMA,
    )
    pq.write_table(documents_df.toArrow(), data_dir / "documents.parquet")
    pq.write_table(
        table(spark, labels, LABELS_SCHEMA).toArrow(), data_dir / "labels.parquet"
    )
    return str(data_dir)


def test_each_stage_takes_effect_and_preserves_schema(spark, tmp_path):
    clean = [
        (seed, generate_prose(seed, 100 + 3 * seed), "en", "abc"[seed % 3])
        for seed in range(90)
    ]
    clean += [
        (90, generate_prose(90, 40_000), "en", "a"),
        (None, generate_prose(91, 200), None, None),
    ]
    short = [
        (100 + seed, generate_prose(seed + 100, 10 + seed), "en", "a")
        for seed in range(9)
    ]
    low_quality = [
        (200 + seed, generate_low_quality_text(seed, 100 + 5 * seed), "en", "b")
        for seed in range(45)
    ]
    duplicates = [
        clean[5],
        (300, *clean[6][1:]),
        (301, mutate_text(clean[80][1], 1, 0).replace(". ", ".\n"), "en", "a"),
    ]
    edge_cases = [(400 + i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    labels = [(row[0], 1) for row in clean + short] + [
        (row[0], 0) for row in low_quality[:30]
    ]
    data_dir = write_input(
        spark, tmp_path, clean + short + low_quality + duplicates + edge_cases, labels
    )

    docs = add_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        "score kept document row size fingerprint",
    )
    input_dtypes, results = docs.dtypes, []
    for _, apply_stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(apply_stage(spark, docs, data_dir))
        results.append(docs.collect())
    classified, rule_filtered, deduplicated, mixed, packed = results

    def count_ids(rows: list) -> Counter:
        return Counter(row[0] for row in rows)

    assert (
        count_ids(clean + duplicates) <= count_ids(classified)
        and not count_ids(low_quality) & count_ids(classified)
        and count_ids(short) & count_ids(classified)
    )
    assert count_ids(rule_filtered) == count_ids(clean + duplicates)
    assert count_ids(deduplicated) == count_ids(clean)
    assert (
        abs(
            sum(len(words_of(row.text)) for row in mixed)
            - sum(len(words_of(row[1])) for row in clean)
        )
        <= 2
    )
    assert count_ids(mixed)[None] == 3 and all(
        row.n_chars == len(row.text) and row.kept == "extra" for row in mixed
    )
    assert count_ids([chunk for chunk in packed if chunk.piece == 0]) == count_ids(
        mixed
    )


def test_classifier_keeps_all_documents_without_labels(spark, tmp_path):
    data_dir = write_input(
        spark, tmp_path, [(1, "one", "en", "a"), (2, None, None, None)], []
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.filter_by_classifier(spark, docs, data_dir).count() == 2


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_input(spark, tmp_path, [], [])).isEmpty()


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, tmp_path):
    rows = [
        (i, text, None, None if i % 2 else "a")
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    data_dir = write_input(
        spark, tmp_path, [*rows, rows[3], (None, None, None, None)], []
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    deduplicated = corpus_pipeline.remove_near_duplicates(
        spark, docs, data_dir
    ).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*range(len(rows)), None]
    )
    mixed = corpus_pipeline.sample_by_source_weights(spark, docs, data_dir).collect()
    assert mixed and all(words_of(row.text) for row in mixed)
    packed = (
        corpus_pipeline.pack_sequences(spark, docs, data_dir)
        .filter("piece = 0")
        .collect()
    )
    assert len(packed) == len(rows) + 2 and {
        row.length for row in packed if row.doc_id in (0, 1, None)
    } == {1}
