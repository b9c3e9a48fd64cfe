"""Distributed prefix sums over groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, xxhash64

from claimloom.operators.joins import join_dimension

_ROWS_PER_BUCKET = 256
_MAX_BUCKET_BITS = 20


def assign_shuffled_offsets(
    df: DataFrame,
    key: str,
    id_columns: Sequence[str],
    size: Column,
    expected_group_rows: int,
) -> DataFrame:
    """Add `start`, the exclusive prefix sum of `size` within each (non-null) key, in pseudorandom row order.

    Rows are ordered by a hash of `id_columns`. The leading bits of the hash split each key's rows into buckets that
    are summed in parallel, so only the bucket totals are accumulated sequentially. `expected_group_rows`, the expected
    row count of a large key, sets the number of buckets and does not affect the result. `df` is read twice.
    """
    bucket_bits = min(
        max((expected_group_rows // _ROWS_PER_BUCKET).bit_length(), 1), _MAX_BUCKET_BITS
    )
    sort_hash = xxhash64(*id_columns)
    bucket_keys = [key, "_bucket"]
    bucketed = df.withColumns(
        {"_bucket": shiftright(sort_hash, 64 - bucket_bits), "_size": size}
    )

    def exclusive_prefix_sum(window: Window) -> Column:
        return F.sum("_size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("_size")

    bucket_totals = bucketed.groupBy(*bucket_keys).agg(F.sum("_size").alias("_size"))
    bucket_offsets = bucket_totals.select(
        *bucket_keys,
        exclusive_prefix_sum(Window.partitionBy(key).orderBy("_bucket")).alias(
            "_offset"
        )
    )
    local_offsets = bucketed.withColumn(
        "start",
        exclusive_prefix_sum(
            Window.partitionBy(*bucket_keys).orderBy(sort_hash, *id_columns)
        ),
    )
    global_offsets = join_dimension(
        local_offsets, bucket_offsets, bucket_keys
    ).withColumn("start", col("start") + col("_offset"))
    return global_offsets.drop("_bucket", "_size", "_offset")
