import numpy as np
import pandas as pd
import pytest

from claimloom.operators import kmeans
from tests.builders import as_dict

FEATURES = [f"f{bit}" for bit in range(16)]


def create_points_df(spark, points: np.ndarray):
    return spark.createDataFrame(
        pd.DataFrame(points, columns=FEATURES).reset_index(names="id")
    )


def reference_silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    distances = np.linalg.norm(points[:, None] - points[None], axis=2)
    scores = []
    for label, row in zip(labels, distances):
        num_peers = (labels == label).sum() - 1
        intra_dist = row[labels == label].sum() / max(num_peers, 1)
        inter_dist = min(row[labels == other].mean() for other in set(labels) - {label})
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if num_peers
            else 0.0
        )
    return float(np.mean(scores))


def test_recovers_synthetic_clusters_and_computes_exact_metrics(spark):
    rng = np.random.default_rng(0)
    true_labels = rng.integers(4, size=400)
    points = (
        np.repeat(np.eye(4), 4, axis=1)[true_labels] != (rng.random((400, 16)) < 0.04)
    ).astype(int)
    df = create_points_df(spark, points)
    models = kmeans.fit(df, FEATURES, [2, 4, 6])
    assignments = kmeans.assign(df, FEATURES, models).toPandas().sort_values("id")

    for k, (row_count, cost, silhouette) in as_dict(
        kmeans.evaluate(models, [2, 4, 6]), "k", "rows", "cost", "silhouette"
    ).items():
        labels, distances = (
            assignments[assignments.k == k][name].to_numpy()
            for name in ("cluster", "distance")
        )
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in range(k)]
        )
        squared_distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        assert distances == pytest.approx(squared_distances[np.arange(400), labels])
        assert distances == pytest.approx(squared_distances.min(axis=1))
        assert (row_count, cost, silhouette) == pytest.approx(
            (400, distances.sum(), reference_silhouette(points, labels))
        )
    assert (
        pd.crosstab(true_labels, assignments[assignments.k == 4].cluster.to_numpy())
        .max(axis=1)
        .sum()
        >= 396
    )


def test_metrics_are_null_only_when_k_exceeds_distinct_points(spark):
    points = np.eye(16, dtype=int)[[0, 0, 0, 1, 2]]
    models = kmeans.fit(create_points_df(spark, points), FEATURES, [3, 4])
    metrics = as_dict(
        kmeans.evaluate(models, [3, 4]), "k", "rows", "cost", "silhouette"
    )
    assert metrics[3] == pytest.approx((5, 0.0, 0.6), abs=1e-6)
    assert metrics[4] == (5, None, None)


def test_fit_is_independent_of_partitioning(spark):
    df = create_points_df(spark, np.random.default_rng(1).integers(2, size=(300, 16)))
    first, second = (
        as_dict(
            kmeans.fit(df.repartition(num_partitions), FEATURES, [4]),
            "pattern",
            "cluster",
        )
        for num_partitions in (1, 7)
    )
    assert first == second
