"""Tests for the helpers shared by the operators."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from claimloom.llm import mixing, shingles, tasks, text_statistics, unigram
from claimloom.llm.positions import assign_shuffled_offsets
from claimloom.llm.tasks import slices_by_bytes, sum_batches
from claimloom.llm.words import (
    spark_xxhash64,
    split_words,
    count_words,
    iter_word_batches,
)
from tests.builders import to_sorted_rows
from tests.llm.corpus import generate_prose, words_of


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                ["a", "b", "\x00", "é", " ", "\n", "\x0b", " ", "long" * 16]
            )
        ).map("".join)
    )
)
def test_split_words_and_hashes_match_regex_reference(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def measures(texts: pa.Array) -> list:
    """Return all word-based features that the operators compute from the texts."""
    word_counts = count_words(texts).tolist()
    starts = pa.array([range(n_words) for n_words in word_counts], pa.list_(pa.int64()))
    lengths = pa.array(
        [
            [min(3, n_words - start) for start in range(n_words)]
            for n_words in word_counts
        ],
        pa.list_(pa.int64()),
    )
    arrays = (
        *shingles._sorted_shingle_hashes(texts, 5),
        *unigram._hash_tokens(texts),
        *text_statistics.count_repeated_words(texts),
    )
    arrays += text_statistics.compute_ratios(texts), text_statistics._compute_counts(
        texts
    )
    return [
        array.tolist()
        for array in (*arrays, mixing._extract_passages(texts, starts, lengths))
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aB#é7 \n", "a b " * 9, "long" * 20])).map("".join)
    ),
    st.integers(1, 40),
)
def test_word_features_are_independent_of_batch_size(texts, batch_size):
    texts = pa.array(["skipped", *texts], pa.string())[1:]
    expected = measures(texts)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("claimloom.llm.words._RUN_BYTES", batch_size)
        patch.setattr("claimloom.llm.words._RUN_WORDS", batch_size)
        assert measures(texts) == expected


@pytest.mark.parametrize(
    "measure",
    [
        text_statistics.compute_ratios,
        text_statistics._compute_counts,
        unigram._hash_tokens,
    ],
)
def test_peak_memory_is_small_multiple_of_text_size(measure):
    text = pa.array([f"{generate_prose(1, 100_000)} " * 24])
    assert sum(1 for _ in iter_word_batches(text)) > 8
    tracemalloc.start()
    try:
        measure(text)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 6 * text.nbytes


def test_slices_approximate_target_size_without_splitting_texts():
    texts = pa.array(["aaaa", "bbbb", "c" * 30, "", "dd"])
    assert slices_by_bytes(texts, size=8) == [slice(0, 2), slice(2, 3), slice(3, 5)]


def test_xxhash64_of_longs_matches_spark(spark):
    values = spark.range(-50, 50).select((col("id") * (2**56 + 1)).alias("value"))
    hashed = values.select("value", xxhash64("value").alias("hash")).toArrow()
    assert (
        spark_xxhash64(hashed["value"].to_numpy()).tolist()
        == hashed["hash"].to_pylist()
    )


def test_sum_batches_tree_aggregates_many_partitions(spark, monkeypatch):
    def count_and_sum(batch: pa.RecordBatch) -> np.ndarray:
        return np.array([len(batch), batch["id"].to_numpy().sum()])

    monkeypatch.setattr(tasks, "_SUMMED_BYTES_PER_TASK", 48)
    assert sum_batches(
        spark.range(100, numPartitions=10), count_and_sum, (2,)
    ).tolist() == [100, 4950]


def test_offsets_are_contiguous_and_independent_of_bucket_count(spark):
    df = spark.range(600).selectExpr(
        "id", "least(id % 5, 1) AS source", "id % 7 + 1 AS size"
    )
    few_buckets_df, many_buckets_df = (
        assign_shuffled_offsets(df, "source", ["id"], col("size"), size_estimate)
        for size_estimate in (1, 100_000)
    )
    offset_rows = to_sorted_rows(many_buckets_df, "source", "start", "size", "id")
    assert offset_rows == to_sorted_rows(
        few_buckets_df, "source", "start", "size", "id"
    )
    end_offsets = {0: 0, 1: 0}
    for source, start, size, _ in sorted(offset_rows):
        assert start == end_offsets[source]
        end_offsets[source] += size
