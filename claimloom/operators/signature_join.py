"""Similarity join that prunes candidate pairs using a signature-based upper bound on their score across all fields."""

import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import least, struct
from pyspark.sql.types import DoubleType, StructField, StructType

from claimloom.functions.similarity import TOLERANCE
from claimloom.operators.shaping import union_all
from claimloom.operators.staging import repartition_for_parallelism
from claimloom.operators.tiles import SIDES, into_tiles, key_sizes

_PAIRS_PER_BATCH = 10_000


@dataclass(frozen=True)
class SignatureFilter:
    """Keeps a pair if the weighted sum of its per-field upper bounds reaches `minimum`, an expression on the left row.

    `signatures` is a class from `functions.signatures`. Each field is a non-null string column, prefixed with
    `other_` on the right side. If `best_per_tile` is set, a left row is paired with at most that many right rows per
    tile, those with the highest bounds, and the truncation is reported in `unseen`.
    """

    signatures: type
    weights: Mapping[str, float]
    minimum: Column
    tile_rows: int
    best_per_tile: int | None = None


def signature_join(
    left: DataFrame, right: DataFrame, block_key: str, signature_filter: SignatureFilter
) -> DataFrame:
    """Return each pair that matches on `block_key` and passes `signature_filter` exactly once.

    Each block is split into tiles, which index their right rows and probe the index with their left rows. If
    `best_per_tile` drops pairs, `unseen` on one of the row's remaining pairs bounds how far they may exceed the minimum.
    """
    block_sizes = key_sizes(left, right, block_key).filter(least(*SIDES) > 0)
    left_tiled, right_tiled = into_tiles(
        left, right, block_sizes, signature_filter.tile_rows
    )
    tile_keys = [block_key, *SIDES]
    right_cols = [name for name in right.columns if name != block_key]
    left_tiled = left_tiled.select(
        *tile_keys,
        struct(*left.columns).alias("left"),
        signature_filter.minimum.cast("double").alias("_least"),
    )
    combined = union_all(
        [left_tiled, right_tiled.select(*tile_keys, struct(*right_cols).alias("right"))]
    )
    search = partial(
        _search_tile,
        signature_filter.signatures,
        dict(signature_filter.weights),
        signature_filter.best_per_tile,
    )

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from search(pa.Table.from_batches(batches))

    schema = StructType(
        [
            combined.schema["left"],
            combined.schema["right"],
            StructField("unseen", DoubleType()),
        ]
    )
    return (
        repartition_for_parallelism(combined, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(generate_pairs, schema)
        .select("left.*", "right.*", "unseen")
    )


def _search_tile(
    signatures: type, weights: Mapping[str, float], most: int | None, tile: pa.Table
) -> Iterator[pa.RecordBatch]:
    left, right = (
        tile[name].drop_null().combine_chunks() for name in ("left", "right")
    )
    if not len(left) or not len(right):
        return
    indexes = [
        signatures(right.field(f"other_{field}").to_pylist()) for field in weights
    ]
    min_scores = tile["_least"].filter(tile["left"].is_valid()).to_numpy()
    queries = zip(min_scores, *(left.field(field).to_pylist() for field in weights))
    buffer, buffered_count = [], 0
    for left_index, (min_score, *texts) in enumerate(queries):
        margins = sum(
            weight * index.at_most(text)
            for weight, index, text in zip(weights.values(), indexes, texts)
        )
        margins -= min_score
        right_indices = np.flatnonzero(margins >= -TOLERANCE)
        dropped_margins = np.full(len(right_indices[:most]), np.nan)
        if len(right_indices) > len(dropped_margins):
            right_indices = right_indices[
                np.argsort(-margins[right_indices], kind="stable")
            ]
            dropped_margins[0], right_indices = (
                margins[right_indices[most]],
                right_indices[:most],
            )
        buffer.append(
            (np.full(len(right_indices), left_index), right_indices, dropped_margins)
        )
        buffered_count += len(right_indices)
        if buffered_count >= _PAIRS_PER_BATCH or left_index == len(left) - 1:
            left_indices, right_indices, dropped_margins = map(
                np.concatenate, zip(*buffer)
            )
            columns = (
                left.take(left_indices),
                right.take(right_indices),
                pa.array(dropped_margins, mask=np.isnan(dropped_margins)),
            )
            yield pa.record_batch(list(columns), names=["left", "right", "unseen"])
            buffer, buffered_count = [], 0


# Pickle `_search_tile` by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
