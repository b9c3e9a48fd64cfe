"""K-means and exact silhouette scores for a small number of binary features.

Sixteen binary features allow at most 65,536 patterns regardless of row count. Spark losslessly aggregates
the rows into a weighted histogram, fits each (k, start) combination independently in parallel, and joins
the best fit back to the rows. The input is read twice, rather than once per iteration and start.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, when

from claimloom.functions.aggregates import total
from claimloom.functions.columns import alias_columns
from claimloom.operators.lloyd import run_lloyd, init_kmeans_plus_plus
from claimloom.operators.ranking import first_with_ties
from claimloom.operators.shaping import explode_combinations, build_grid
from claimloom.operators.staging import stage

MAX_FEATURES = 16
NUM_STARTS = 10
SEED = 42

_FIT_SCHEMA = "k INT, start INT, cost DOUBLE, pattern INT, rows BIGINT, cluster INT, distance DOUBLE, silhouette DOUBLE"


def fit(
    df: DataFrame,
    features: Sequence[str],
    cluster_counts: Sequence[int],
    num_starts: int = NUM_STARTS,
    seed: int = SEED,
) -> DataFrame:
    """Return the lowest-cost of `num_starts` fits per k: each pattern's cluster, squared distance and silhouette."""
    if len(features) > MAX_FEATURES:
        raise ValueError(
            f"At most {MAX_FEATURES} binary features keep the histogram small; use `numeric_kmeans`."
        )
    width = len(features)

    def fit_start(histogram: pa.Table) -> pa.Table:
        return _fit_single_start(histogram, width, seed)

    histogram = df.groupBy(_encode_bitmask(features).alias("pattern")).agg(
        count("*").alias("rows")
    )
    num_partitions = min(
        len(cluster_counts) * num_starts,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    fits = (
        explode_combinations(histogram, k=cluster_counts, start=range(num_starts))
        .repartition(num_partitions, "k", "start")
        .groupBy("k", "start")
        .applyInArrow(fit_start, _FIT_SCHEMA)
    )
    return stage(first_with_ties(fits, "k", ["cost", "start"]))


def assign(df: DataFrame, features: Sequence[str], models: DataFrame) -> DataFrame:
    """Return each row once per fitted `k`, with its `cluster` and `distance`."""
    # Safe to broadcast: a model has at most 2 ** MAX_FEATURES rows.
    assignments = broadcast(models.select("pattern", "k", "cluster", "distance"))
    return (
        df.withColumn("pattern", _encode_bitmask(features))
        .join(assignments, "pattern")
        .drop("pattern")
    )


def evaluate(models: DataFrame, cluster_counts: Sequence[int]) -> DataFrame:
    """Return the row count, cost and mean silhouette per k. Scores are null if there are fewer than k patterns."""
    has_enough_patterns = count("pattern") >= col("k")
    return (
        build_grid(models.sparkSession, k=cluster_counts)
        .join(models, "k", "left")
        .groupBy("k")
        .agg(
            *alias_columns(
                rows=total("rows"),
                cost=when(has_enough_patterns, F.max("cost")),
                silhouette=when(
                    has_enough_patterns, expr("sum(silhouette * rows) / sum(rows)")
                ),
            )
        )
    )


def _encode_bitmask(features: Sequence[str]) -> Column:
    return expr(
        " + ".join(
            f"shiftleft(INT(`{name}`), {bit})" for bit, name in enumerate(features)
        )
    )


def _fit_single_start(histogram: pa.Table, width: int, seed: int) -> pa.Table:
    histogram = histogram.sort_by("pattern")
    k = histogram["k"][0].as_py()
    start = histogram["start"][0].as_py()
    patterns = histogram["pattern"].to_numpy()
    weights = histogram["rows"].to_numpy().astype(float)
    points = ((patterns[:, None] >> np.arange(width)) & 1).astype(float)
    centres = init_kmeans_plus_plus(
        points, weights, min(k, len(points)), np.random.default_rng([seed, k, start])
    )
    _, labels, distances = run_lloyd(points, weights, centres)
    return pa.table(
        {
            "k": histogram["k"],
            "start": histogram["start"],
            "cost": np.full(len(points), weights @ distances),
            "pattern": histogram["pattern"],
            "rows": histogram["rows"],
            "cluster": labels.astype(np.int32),
            "distance": distances,
            "silhouette": _compute_silhouettes(patterns, weights, labels, width),
        }
    )


def _compute_silhouettes(
    patterns: np.ndarray, weights: np.ndarray, labels: np.ndarray, width: int
) -> np.ndarray:
    """Compute the exact silhouette score of every pattern without a pairwise distance matrix.

    The distance between two patterns depends only on their XOR, so a pattern's total distance to a
    cluster is an XOR convolution, which the Walsh-Hadamard transform turns into a product.
    """
    k = labels.max() + 1
    pattern_indices = np.arange(len(patterns))
    if k == 1:
        return np.zeros(len(patterns))
    cluster_weights = np.zeros((k, 2**width))
    cluster_weights[labels, patterns] = weights
    kernel = np.sqrt(np.bitwise_count(np.arange(2**width)).astype(float))[None, :]
    distance_sums = (
        _hadamard_transform(
            _hadamard_transform(cluster_weights) * _hadamard_transform(kernel)
        )
        / 2**width
    )[:, patterns].clip(min=0)
    sizes = cluster_weights.sum(axis=1)
    intra_dist = distance_sums[labels, pattern_indices] / np.maximum(
        sizes[labels] - 1, 1
    )
    inter_dist = np.where(
        np.arange(k)[:, None] == labels, np.inf, distance_sums / sizes[:, None]
    ).min(axis=0)
    return np.where(
        sizes[labels] > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0.0,
    )


def _hadamard_transform(signals: np.ndarray) -> np.ndarray:
    """Return the unnormalised Walsh-Hadamard transform of each row."""
    for _ in range(signals.shape[1].bit_length() - 1):
        even, odd = signals[:, 0::2], signals[:, 1::2]
        signals = np.concatenate([even + odd, even - odd], axis=1)
    return signals


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
