import numpy as np
import pandas as pd
import pytest

from claimloom.operators import numeric_kmeans
from tests.brute_force import lloyd_kmeans
from tests.builders import to_sorted_rows

FEATURES = [f"x{i}" for i in range(20)]


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    """Generate three overlapping Gaussian clusters far from the origin, with some duplicate rows."""
    rng = np.random.default_rng(1)
    samples = (
        rng.normal(size=(900, 20))
        + np.repeat(rng.normal(size=(3, 20)), 300, axis=0) * 0.7
        + 1e6
    )
    return np.concatenate([samples, samples[:100]])


def create_points_df(spark, points: np.ndarray):
    return spark.createDataFrame(pd.DataFrame(points, columns=FEATURES).reset_index())


def test_distributed_fit_matches_reference_given_same_initial_centroids(spark, points):
    df = create_points_df(spark, points)
    initial_centroids = points[[[0, 1, 400], [5, 350, 800]]]
    model = numeric_kmeans.fit(df, FEATURES, 3, initial_centroids)
    labels, distances = min(
        (lloyd_kmeans(points, centroids) for centroids in initial_centroids),
        key=lambda result: result[1].sum(),
    )
    assignments = model.assign(df).toPandas().sort_values("index")
    assert len(set(zip(assignments.cluster, labels))) == 3
    assert assignments.distance.to_numpy() == pytest.approx(
        distances
    ) and model.cost == pytest.approx(distances.sum())


def test_small_sample_finds_outliers_regardless_of_partitioning(spark, points):
    df = create_points_df(spark, np.concatenate([points, points[:2] + 50]))
    model, other_model = (
        numeric_kmeans.fit(df.repartition(n), FEATURES, 4, 2, sample_vectors=150)
        for n in (2, 7)
    )
    sizes = sorted(
        size for _, size in model.assign(df).groupBy("cluster").count().collect()
    )
    assert (
        sizes[0] == 2
        and sizes[1] > 280
        and model.means == pytest.approx(other_model.means, abs=1e-6)
    )


def test_handles_missing_values_too_few_vectors_and_empty_input(spark):
    values = [
        (1, 2.0),
        (1, 2.0),
        (5, 0.0),
        (None, 1.0),
        (1, float("nan")),
        (1, float("-inf")),
    ]
    df = spark.createDataFrame(values, "a INT, b DOUBLE")
    assignments_df = numeric_kmeans.fit(df, ["a", "b"], 4).assign(df)
    assert to_sorted_rows(
        assignments_df.groupBy("cluster", "distance").count(), "distance", "count"
    ) == [(0, 1), (0, 2), (None, 3)]
    assert (
        to_sorted_rows(numeric_kmeans.fit(df.limit(0), ["a"], 4).assign(df), "cluster")
        == [(None,)] * 6
    )
