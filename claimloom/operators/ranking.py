"""Top-N selection per key and row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from claimloom.functions.aggregates import total
from claimloom.functions.columns import ColumnLike, fill_null
from claimloom.operators.joins import Keys, to_key_list, join_dimension
from claimloom.operators.staging import spread, stage, get_task_count_for_size

MAX_RANK_ROWS_PER_TASK = 250_000


def top_per_key(
    df: DataFrame,
    keys: Keys,
    order_by: Sequence[ColumnLike],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `n` rows per key, numbered from 1 in `rank_col`.

    Spark also applies the limit in each map task, so a hot key shuffles at most `n` rows
    per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*to_key_list(keys)).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Keys, order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Return the first row per key. End `order_by` with a unique column to make the result deterministic."""
    return top_per_key(df, keys, order_by, 1, "_position").drop("_position")


def top_distinct_per_key(
    df: DataFrame, keys: Keys, order_by: Sequence[ColumnLike], n: int
) -> DataFrame:
    """Like `top_per_key`, for input with duplicates. The limit is applied first, so only the top rows are deduplicated."""
    dense_rank = F.dense_rank().over(
        Window.partitionBy(*to_key_list(keys)).orderBy(*order_by)
    )
    return df.withColumn("rank", dense_rank).filter(col("rank") <= n).distinct()


def first_with_ties(
    df: DataFrame, keys: Keys, order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Return the top-ranked rows per key, including ties."""
    rank = F.rank().over(Window.partitionBy(*to_key_list(keys)).orderBy(*order_by))
    return df.withColumn("_position", rank).filter("_position = 1").drop("_position")


def mode_per_key(df: DataFrame, keys: Keys, value_col: str) -> DataFrame:
    """Return the most frequent non-null value per key, breaking ties by the lowest value."""
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*to_key_list(keys), value_col)
        .count()
    )
    return first_per_key(counts, keys, [desc("count"), value_col]).drop("count")


def with_row_number(
    df: DataFrame,
    bucket: Column,
    order_by: Sequence[ColumnLike],
    output_col: str,
    keys: Keys = (),
) -> DataFrame:
    """Add a 1-based row number per key, ordered by `bucket` then `order_by`, without a single-task sort.

    Rows are numbered within their (non-null) bucket, then offset by the cumulative size of the preceding buckets.
    """
    keys = to_key_list(keys)
    bucket_keys = [*keys, "_bucket"]
    bucketed = df.withColumn("_bucket", bucket)
    preceding_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("_bucket")
    ) - col("count")
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, preceding_count.alias("_offset"))
    )
    locally_numbered = bucketed.withColumn(
        output_col,
        F.row_number().over(Window.partitionBy(*bucket_keys).orderBy(*order_by)),
    )
    numbered = join_dimension(locally_numbered, offsets, bucket_keys).withColumn(
        output_col, col("_offset") + col(output_col)
    )
    return numbered.drop("_bucket", "_offset")


def with_rank(
    df: DataFrame,
    keys: Keys,
    order_by: Sequence[ColumnLike],
    max_task_rows: int = MAX_RANK_ROWS_PER_TASK,
) -> DataFrame:
    """Add each row's `rank` within its (non-null) key. `order_by` must define a total order.

    If any key has more than `max_task_rows` rows, the data is range-partitioned first so that the skewed
    key is sorted across many tasks. `df` is read several times, so stage it first if it is expensive.
    """
    keys = to_key_list(keys)
    row_count, max_key_rows = (
        df.groupBy(*keys)
        .count()
        .agg(total("count"), fill_null(F.max("count"), 0))
        .first()
    )
    if max_key_rows <= max_task_rows:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return spread(df, row_count, *keys).withColumn("rank", row_number)
    partitioned = df.repartitionByRange(
        get_task_count_for_size(df.sparkSession, row_count), *keys, *order_by
    )
    # Range bounds are sampled, so stage the result to keep partition IDs stable if a task is recomputed.
    partitioned = stage(partitioned.withColumn("_range", spark_partition_id()))
    ranked = with_row_number(partitioned, col("_range"), order_by, "rank", keys)
    return ranked.withColumn("rank", col("rank").cast("int")).drop("_range")
