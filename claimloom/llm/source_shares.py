"""Compute the target size of each source in a data mix.

Sources are kept in a DataFrame rather than collected, so this scales to one source per web domain.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, lit, signum

from claimloom.functions.aggregates import sum_if
from claimloom.functions.arrays import asc_nulls_last_key
from claimloom.operators.ranking import with_rank
from claimloom.operators.staging import stage

Weights = Mapping[str | None, float] | DataFrame
"""By source, or as a table of (source, weight) with one row per source."""


def source_key() -> Column:
    """Return `source` as a non-null key that sorts by code point, with the null source last."""
    return asc_nulls_last_key(col("source").cast("string")).alias("name")


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights to the sources in `source_key` order by cycling through `pattern`."""
    indexed_sources = _assign_stream_ids(
        stage(documents.select(source_key()).distinct())
    )
    weight = lit([float(weight) for weight in pattern])[col("stream") % len(pattern)]
    return indexed_sources.select(
        col("name.value").alias("source"), weight.alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> DataFrame:
    """Return (name, stream, source_size, target) for each source in `sizes` (name, size) that has a weight.

    `stream` is a zero-based source index. `budget` times the total size is allocated in proportion to the weights.
    Each target is capped at `max_epochs` times the source's size, and the excess is redistributed among the other
    sources in the same way until none exceeds its cap.
    """
    source_sizes = sizes.groupBy("name").agg(F.sum("size").alias("source_size"))
    sources = stage(
        source_sizes.join(_to_weights_df(sizes.sparkSession, weights), "name", "left")
    )
    weight = greatest("weight", lit(0.0))
    cap = max_epochs * col("source_size")
    is_capped, prev_n_capped = weight == 0, None
    while True:
        sums = (
            F.sum("source_size"),
            sum_if(cap, is_capped & (weight > 0)),
            sum_if(weight, ~is_capped),
        )
        n_capped, total_size, capped_total, uncapped_weight = sources.agg(
            count_if(is_capped), *sums
        ).first()
        allocation = (
            (budget * (total_size or 0) - capped_total) * weight / uncapped_weight
            if uncapped_weight
            else signum(weight) * cap
        )
        if n_capped == prev_n_capped:
            weighted_sources = _assign_stream_ids(sources.filter("weight IS NOT NULL"))
            return stage(
                weighted_sources.select(
                    "name",
                    "stream",
                    "source_size",
                    least(allocation, cap).alias("target"),
                )
            )
        is_capped = is_capped | (allocation > cap)
        prev_n_capped = n_capped


def _to_weights_df(spark: SparkSession, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        columns = pa.array(weights.keys(), pa.string()), pa.array(
            weights.values(), pa.float64()
        )
        weights = spark.createDataFrame(pa.table(list(columns), ["source", "weight"]))
    return weights.select(source_key(), col("weight").cast("double"))


def _assign_stream_ids(sources: DataFrame) -> DataFrame:
    ranked = with_rank(sources.withColumn("everyone", lit(True)), "everyone", ["name"])
    return ranked.select(
        *sources.columns, (col("rank").cast("long") - 1).alias("stream")
    )
