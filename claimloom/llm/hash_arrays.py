"""Corpus-wide lookup tables from 64-bit keys to numbers, aggregated by Spark and queried in tasks as sorted arrays."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import DataType, LongType, StructField, StructType

from claimloom.llm.tasks import (
    Columns,
    map_partitions,
    ship_library,
    split_batches,
    slices_by_bytes,
    text_udf,
    to_utf8_buffer,
    sanitize_text,
)
from claimloom.operators.joins import join_dimension
from claimloom.operators.staging import stage, repartition_for_parallelism

MAX_BROADCAST_ENTRIES = 8_000_000
"""A table of this size uses 128 MB in each Python worker."""

LOOKUP_SLICE_BYTES = 1 << 20
"""Larger slices contain more repeated keys, and each distinct key is looked up only once per slice."""

CHUNK_BYTES = 32 << 20
_MAX_PARTIAL_COUNT_ENTRIES = 2_000_000
_ROW_OVERHEAD_BYTES = 64


class Lookup(Protocol):
    def get(self, keys: np.ndarray, default: float) -> np.ndarray: ...


Scorer = Callable[[pa.Array, int, Lookup], pa.Array]
"""Maps (texts of one model, model id, lookup) to one value per text. Requested keys must not depend on lookup results."""


class SortedArrayLookup:
    """A lookup backed by parallel key and value arrays, sorted by key."""

    def __init__(self, entries: pa.Table):
        keys = entries["key"].to_numpy()
        values = entries["value"].to_numpy()
        order = np.argsort(keys, kind="stable")
        self._keys = keys[order]
        self._values = values[order]

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        result = np.full(len(keys), default, np.float64)
        if len(self._keys):
            # Searching in key order improves CPU cache locality for the binary searches.
            order = np.argsort(keys)
            sorted_keys = keys[order]
            indices = np.minimum(
                np.searchsorted(self._keys, sorted_keys), len(self._keys) - 1
            )
            result[order] = np.where(
                self._keys[indices] == sorted_keys, self._values[indices], default
            )
        return result


class _KeyRecorder:
    """A stub lookup that records the requested keys and always returns the default."""

    def __init__(self) -> None:
        self.asked: list[np.ndarray] = []

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        self.asked.append(keys)
        return np.full(len(keys), default, np.float64)


@dataclass
class HashTable:
    """A materialized (key, value) table for scoring texts. Results are the same whether or not it is broadcast.

    Tables with up to `max_broadcast_entries` entries are broadcast, so the texts are not shuffled. For larger tables,
    the texts are split into chunks and each chunk is joined with only the entries it requests. To save a table,
    write out `entries`; to reload it, pass them to the constructor.
    """

    entries: DataFrame
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES

    @classmethod
    def store(
        cls, entries: DataFrame, max_broadcast_entries: int = MAX_BROADCAST_ENTRIES
    ) -> "HashTable":
        typed_entries = entries.select("key", col("value").cast("double"))
        return cls(
            stage(typed_entries.sortWithinPartitions("key")), max_broadcast_entries
        )

    def score(
        self,
        df: DataFrame,
        output_col: str,
        scorer: Scorer,
        result_type: str,
        model_id: Column,
    ) -> DataFrame:
        """Add or replace `output_col` by applying `scorer` to each row's `text` and `model_id` (a long column)."""
        if self._broadcast is None:
            return self._score_chunks(df, output_col, scorer, result_type, model_id)
        broadcast_lookup = self._broadcast

        def score_slice(texts: pa.Array, model_ids: pa.Array) -> pa.Array:
            return _score_slice(scorer, texts, model_ids, broadcast_lookup.value)

        return df.withColumn(
            output_col,
            text_udf(score_slice, result_type, LOOKUP_SLICE_BYTES)(
                sanitize_text(), model_id
            ),
        )

    @cached_property
    def _broadcast(self) -> Broadcast | None:
        if self.entries.count() > self.max_broadcast_entries:
            return None
        return self.entries.sparkSession.sparkContext.broadcast(
            SortedArrayLookup(self.entries.toArrow())
        )

    def _score_chunks(
        self,
        df: DataFrame,
        output_col: str,
        scorer: Scorer,
        result_type: str,
        model_id: Column,
    ) -> DataFrame:
        chunks = stage(_assign_chunks(df, model_id))
        texts = chunks.select("chunk", "model", sanitize_text("row.text"))

        def record_requested_keys(
            batch: pa.RecordBatch,
        ) -> Iterator[tuple[int, np.ndarray]]:
            for chunk_id, indices in _group_indices_by_value(batch["chunk"]):
                recorder = _KeyRecorder()
                _score_slice(
                    scorer,
                    batch["text"].take(indices),
                    batch["model"].take(indices),
                    recorder,
                )
                yield chunk_id, np.concatenate(recorder.asked)

        def score_chunk(chunk_rows: pa.Table, entries: pa.Table) -> pa.Table:
            lookup = SortedArrayLookup(entries)
            texts = chunk_rows["text"].combine_chunks()
            model_ids = chunk_rows["model"].combine_chunks()
            row_slices = slices_by_bytes(texts, LOOKUP_SLICE_BYTES)
            scores = [
                _score_slice(scorer, texts[row_slice], model_ids[row_slice], lookup)
                for row_slice in row_slices
            ]
            return pa.table(
                {"row": chunk_rows["row"], "score": pa.concat_arrays(scores)}
            )

        requested_keys = _count_keys_per_partition(texts, record_requested_keys).select(
            col("group").alias("chunk"), "key"
        )
        matched_entries = join_dimension(requested_keys, self.entries, "key", "inner")
        schema = StructType(
            [chunks.schema["row"], StructField("score", DataType.fromDDL(result_type))]
        )
        rows_by_chunk = (
            repartition_for_parallelism(chunks, "chunk")
            .select("*", sanitize_text("row.text"))
            .groupBy("chunk")
        )
        scored_df = rows_by_chunk.cogroup(
            matched_entries.groupBy("chunk")
        ).applyInArrow(score_chunk, schema)
        return scored_df.select(
            col("row").withField(output_col, col("score")).alias("row")
        ).select("row.*")


def default_model_id() -> Column:
    """Return the constant model id used for tables that hold a single model."""
    return lit(0).cast("long")


def count_keys(
    documents: DataFrame,
    extract_keys: Callable[[pa.Array], Iterable[np.ndarray]],
    model_id: Column,
) -> DataFrame:
    """Return (model, key, count) for the keys that `extract_keys` finds in the texts, using map-side aggregation."""

    def extract_keys_by_model(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch_model_id, indices in _group_indices_by_value(batch["model"]):
            for keys in extract_keys(batch["text"].take(indices)):
                yield batch_model_id, keys

    partial_counts = _count_keys_per_partition(
        documents.select(sanitize_text(), model_id.alias("model")),
        extract_keys_by_model,
    )
    return partial_counts.groupBy(col("group").alias("model"), "key").agg(
        F.sum("count").alias("count")
    )


def _count_keys_per_partition(
    texts: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]],
) -> DataFrame:
    """Return partial counts (group, key, count). Each task buffers a bounded number of keys before flushing them."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def flush() -> Iterator[Columns]:
            while buffer:
                group, (keys, counts) = buffer.popitem()
                yield np.full(len(keys), group), keys, counts

        for batch in split_batches(batches, LOOKUP_SLICE_BYTES):
            for group, keys in extract_keys(batch):
                key_counts = np.unique(keys, return_counts=True)
                buffer[group] = (
                    _merge_counts(buffer[group], key_counts)
                    if group in buffer
                    else key_counts
                )
                if (
                    sum(len(keys) for keys, _ in buffer.values())
                    > _MAX_PARTIAL_COUNT_ENTRIES
                ):
                    yield from flush()
        yield from flush()

    return map_partitions(texts, count_partition, "group long, key long, count long")


def _merge_counts(
    *partial_counts: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[group_starts], np.add.reduceat(counts[order], group_starts)


def _group_indices_by_value(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    values = column.to_numpy()
    order = np.argsort(values, kind="stable")
    distinct_values, group_starts = np.unique(values[order], return_index=True)
    return zip(distinct_values.tolist(), np.split(order, group_starts[1:]))


def _score_slice(
    scorer: Scorer, texts: pa.Array, model_ids: pa.Array, lookup: Lookup
) -> pa.Array:
    indices_by_model = dict(_group_indices_by_value(model_ids))
    scores = pa.concat_arrays(
        [
            scorer(texts.take(indices), model_id, lookup)
            for model_id, indices in indices_by_model.items()
        ]
    )
    return scores.take(np.argsort(np.concatenate(list(indices_by_model.values()))))


def _assign_chunks(df: DataFrame, model_id: Column) -> DataFrame:
    """Return (row, model, chunk), grouping consecutive rows into chunks of about `CHUNK_BYTES` of text."""
    ship_library(df.sparkSession)
    wrapped_df = df.select(struct("*").alias("row"), model_id.alias("model"))

    def add_chunk_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_chunk_id = TaskContext.get().partitionId() << 32
        bytes_read = 0
        for batch in batches:
            _, offsets = to_utf8_buffer(
                batch["row"].field("text").cast(pa.large_string())
            )
            positions = (
                bytes_read + offsets + _ROW_OVERHEAD_BYTES * np.arange(len(offsets))
            )
            bytes_read = positions[-1]
            yield batch.append_column(
                "chunk", pa.array(base_chunk_id + positions[:-1] // CHUNK_BYTES)
            )

    return wrapped_df.mapInArrow(
        add_chunk_ids,
        StructType([*wrapped_df.schema, StructField("chunk", LongType())]),
    )
