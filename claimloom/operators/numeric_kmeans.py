"""Distributed k-means for numeric data with any number of rows and features.

In every iteration, each partition computes partial sums by nearest centre for all starts at once, and Spark combines
them. Only these sums are collected to the driver. Initial centres are fitted on a small weighted sample, which saves
most of the passes over the data; the final model is always fitted to the full dataset.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    count,
    desc,
    expr,
    forall,
    lit,
    posexplode,
    shiftrightunsigned,
    when,
    xxhash64,
    zip_with,
)

from claimloom.functions.columns import alias_columns
from claimloom.operators.kmeans import SEED, NUM_STARTS
from claimloom.operators.lloyd import (
    MAX_ITERATIONS,
    run_lloyd,
    init_kmeans_plus_plus,
    squared_distances,
)
from claimloom.operators.staging import temporary_stage

SAMPLE_VECTORS = 4096
TOLERANCE = 1e-7
"""A start has converged when updating its centres reduces its cost by less than this fraction."""

_INITS_PER_START = 4


@dataclass(frozen=True)
class Clustering:
    """A fitted model. Rows are assigned to the nearest of `centres`; `means` and `cost` describe those clusters."""

    features: Sequence[str]
    centres: np.ndarray
    means: np.ndarray
    cost: float

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `cluster` and the squared `distance` to its mean; both are null where a feature is null or not finite."""
        centres, means = self.centres, self.means

        def predict(vectors: pa.Array) -> pa.Array:
            valid_mask = vectors.is_valid().to_numpy(zero_copy_only=False) & (
                len(centres) > 0
            )
            labels = np.zeros(len(vectors), np.int32)
            distances = np.zeros(len(vectors))
            if valid_mask.any():
                points = _to_matrix(vectors.drop_null())
                labels[valid_mask] = squared_distances(points, centres).argmin(axis=1)
                distances[valid_mask] = ((points - means[labels[valid_mask]]) ** 2).sum(
                    axis=1
                )
            return pa.StructArray.from_arrays(
                [labels, distances], ["cluster", "distance"], mask=pa.array(~valid_mask)
            )

        prediction = arrow_udf(predict, "cluster INT, distance DOUBLE")(
            _to_feature_vector(self.features)
        )
        return df.withColumns(
            {name: prediction[name] for name in ("cluster", "distance")}
        )


def fit(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    starts: int | np.ndarray = NUM_STARTS,
    seed: int = SEED,
    sample_vectors: int = SAMPLE_VECTORS,
) -> Clustering:
    """Return the lowest-cost fit. `starts` is a number of starts, or initial centres shaped (start, cluster, feature).

    Rows with a null or non-finite feature are excluded. With fewer than `k` distinct vectors, each is its own cluster.
    """
    vectors = df.select(_to_feature_vector(features).alias("vector")).dropna()
    with temporary_stage(
        vectors.groupBy("vector").agg(count("*").cast("double").alias("weight"))
    ) as points:
        if points.isEmpty():
            return Clustering(
                features,
                np.empty((0, len(features))),
                np.empty((0, len(features))),
                0.0,
            )
        if isinstance(starts, int):
            sample = _draw_weighted_sample(points, len(features), sample_vectors, seed)
            starts = [
                _init_centres(*sample, k, np.random.default_rng([seed, start]))
                for start in range(starts)
            ]
        return min(
            _run_lloyd(points, features, np.array(starts, float)),
            key=lambda model: model.cost,
        )


def _run_lloyd(
    points: DataFrame, features: Sequence[str], centres: np.ndarray
) -> Iterator[Clustering]:
    """Run Lloyd's algorithm on all points, yielding each start as it converges. Empty clusters keep their centres."""
    for iterations_left in reversed(range(MAX_ITERATIONS)):
        sums, sizes, squared_errors = np.split(
            _compute_cluster_sums(points, centres), [-2, -1], axis=2
        )
        means = np.divide(sums, sizes, out=centres.copy(), where=sizes > 0)
        cost_reductions = (sizes * (means - centres) ** 2).sum(axis=(1, 2))
        costs = squared_errors.sum(axis=(1, 2)) - cost_reductions
        done = (cost_reductions <= TOLERANCE * costs.clip(0)) | (iterations_left == 0)
        for start in np.flatnonzero(done):
            yield Clustering(
                features, centres[start], means[start], float(costs[start])
            )
        centres = means[~done]
        if not len(centres):
            return


def _compute_cluster_sums(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Return the feature sums, row count and sum of squared distances to the centre for each start and cluster."""
    num_starts, k, width = centres.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_starts, k, width + 2))
        for batch in batches:
            matrix = _to_matrix(batch["vector"])
            weights = batch["weight"].to_numpy()
            for start in range(num_starts):
                distances = squared_distances(matrix, centres[start])
                cluster_weights = (
                    distances.argmin(axis=1) == np.arange(k)[:, None]
                ) * weights
                sums[start] += cluster_weights @ np.column_stack(
                    [matrix, np.ones(len(matrix)), distances.min(axis=1)]
                )
        yield pa.record_batch(
            [np.arange(sums.size), sums.ravel()], names=["cell", "value"]
        )

    totals = (
        points.mapInArrow(sum_partition, "cell LONG, value DOUBLE")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    return (
        totals.toArrow()
        .sort_by("cell")["value"]
        .to_numpy()
        .reshape(num_starts, k, width + 2)
    )


def _draw_weighted_sample(
    points: DataFrame, width: int, sample_size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a coreset of at most `sample_size` vectors, weighted to represent the full dataset.

    A vector's importance depends equally on its share of the rows and of the variance (Bachem et al., 2018),
    so a small group of outliers is not missed. Hash-based priority sampling makes the sample deterministic.
    """
    by_feature = points.select(
        "weight", posexplode("vector").alias("feature", "value")
    ).groupBy("feature")
    means = dict(by_feature.agg(expr("sum(weight * value) / sum(weight)")).collect())
    squared_diffs = zip_with(
        "vector",
        lit([means[i] for i in range(width)]),
        lambda value, mean: (value - mean) ** 2,
    )
    errors_df = points.withColumn(
        "spread",
        col("weight") * aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x),
    )
    total_weight, total_error = errors_df.agg(F.sum("weight"), F.sum("spread")).first()

    importance = col("weight") / total_weight + col("spread") / (total_error or 1.0)
    uniform_hash = (shiftrightunsigned(xxhash64(lit(seed), "vector"), 11) + 1) / 2.0**53
    priorities_df = errors_df.select(
        "vector",
        "weight",
        *alias_columns(pull=importance, priority=importance / uniform_hash)
    )
    sample = priorities_df.orderBy(desc("priority")).limit(sample_size + 1).toArrow()
    threshold = (
        sample["priority"][sample_size].as_py() if len(sample) > sample_size else 0.0
    )
    sample = sample[:sample_size]
    weights = sample["weight"].to_numpy() * np.maximum(
        threshold / sample["pull"].to_numpy(), 1
    )
    return _to_matrix(sample["vector"].combine_chunks()), weights


def _init_centres(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    initial_centres = (
        init_kmeans_plus_plus(points, weights, min(k, len(points)), rng)
        for _ in range(_INITS_PER_START)
    )
    fits = (run_lloyd(points, weights, centres) for centres in initial_centres)
    return min(fits, key=lambda result: weights @ result[2])[0]


def _to_feature_vector(features: Sequence[str]) -> Column:
    values = array(*(col(name).cast("double") for name in features))
    return when(forall(values, lambda value: F.abs(value) < float("inf")), values)


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
