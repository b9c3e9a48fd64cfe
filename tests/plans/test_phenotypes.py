"""Compare the clustering jobs with a reference k-means run on the full feature matrix."""

import numpy as np
import pytest

from claimloom.plans.conditions import jobs as conditions
from claimloom.plans.conditions.patterns import CONDITIONS
from claimloom.plans.conditions.phenotypes import describe_clusters
from claimloom.plans.statements import load_statement
from tests import oracle
from tests.brute_force import lloyd_kmeans
from tests.builders import as_dict


@pytest.fixture(scope="module")
def matrix(input_dir):
    return (
        oracle.run_duckdb_query(load_statement("condition_matrix"), input_dir)
        .to_pandas()
        .set_index("patient_id")[list(CONDITIONS)]
    )


def reference_kmeans_cost(points: np.ndarray, k: int, seed: int) -> float:
    centroids = (
        np.random.default_rng(seed)
        .choice(np.unique(points, axis=0), k, replace=False)
        .astype(float)
    )
    for _ in range(50):
        distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        labels = distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
        )
    return distances.min(axis=1).sum()


def test_cluster_count_sweep_matches_best_of_ten_reference_runs(
    spark, input_dir, store, matrix
):
    scores = as_dict(
        conditions.cluster_count_sweep(spark, input_dir, store.root),
        "k",
        "patients",
        "cost",
    )
    assignments = store.read("patient_clusters_by_k").toPandas().set_index("patient_id")
    assert list(scores) == [2, 3, 4, 5, 6]
    for k, (patient_count, cost) in scores.items():
        means = matrix.groupby(assignments[assignments.k == k].cluster).transform(
            "mean"
        )
        assert (patient_count, cost) == pytest.approx(
            (len(matrix), ((matrix - means) ** 2).to_numpy().sum())
        )
        assert cost <= 1.02 * min(
            reference_kmeans_cost(matrix.to_numpy(), k, seed) for seed in range(10)
        )


def test_cluster_profiles_match_patient_assignments(spark, input_dir, matrix):
    clusters = (
        conditions.cluster_patients(spark, input_dir)
        .toPandas()
        .set_index("patient_id")
        .cluster
    )
    assert sorted(clusters.index) == sorted(matrix.index) and set(clusters) == {
        0,
        1,
        2,
        3,
    }
    condition_counts = matrix.groupby(clusters).sum()
    cluster_sizes = clusters.value_counts()
    profiles = conditions.cluster_profiles(spark, input_dir).collect()
    assert len(profiles) == 4 * len(CONDITIONS)
    assert all(
        (row.cluster_size, row.patients)
        == (cluster_sizes[row.cluster], condition_counts.at[row.cluster, row.condition])
        for row in profiles
    )


def test_cluster_label_comes_from_first_rule_above_threshold(spark):
    counts_by_label = {
        "Core Developmental + Sensory": {
            "developmental_delay": 8,
            "hearing_loss": 8,
            "anxiety": 9,
        },
        "Behavioral / Psychiatric": {"anxiety": 5, "seizures": 9},
        "Severe Neurological": {"behavioral": 4, "hydrocephalus": 3},
        "Sensory Dominant": {"developmental_delay": 7, "hearing_loss": 8},
        "Mixed / Mild": {"hearing_loss": 7, "seizures": 3, "hydrocephalus": 2},
    }
    patient_rows = [
        (label, *(int(n < condition_counts.get(name, 0)) for name in CONDITIONS))
        for label, condition_counts in counts_by_label.items()
        for n in range(10)
    ]
    profiles_df = describe_clusters(
        spark.createDataFrame(patient_rows, ["cluster", *CONDITIONS])
    )
    assert as_dict(
        profiles_df.select("cluster", "label").distinct(), "cluster", "label"
    ) == {label: label for label in counts_by_label}


def test_evidence_day_clustering_matches_best_of_ten_reference_runs(
    spark, input_dir, store
):
    patient_conditions = oracle.run_duckdb_query(
        load_statement("patient_conditions"), input_dir
    ).to_pandas()
    day_counts = patient_conditions.pivot_table(
        "dates", "patient_id", "condition", "sum"
    )[list(CONDITIONS)].dropna(how="all")
    actual = (
        conditions.cluster_evidence_days(spark, input_dir, store.root)
        .toPandas()
        .sort_values("patient_id")
    )
    points = day_counts.fillna(0).to_numpy()
    labels = actual.cluster.to_numpy()
    assert (
        actual.patient_id.tolist() == day_counts.index.tolist()
        and (actual.total_dates == points.sum(axis=1)).all()
    )

    means = np.array([points[labels == cluster].mean(axis=0) for cluster in range(4)])
    converged_labels, distances = lloyd_kmeans(points, means)
    assert (
        converged_labels == labels
    ).all() and actual.distance.to_numpy() == pytest.approx(distances)
    initial_centroids = (
        np.random.default_rng(seed).choice(np.unique(points, axis=0), 4, replace=False)
        for seed in range(10)
    )
    assert distances.sum() <= 1.001 * min(
        lloyd_kmeans(points, centroids)[1].sum() for centroids in initial_centroids
    )

    stored_means = store.read("evidence_cluster_means").toPandas()
    assert stored_means.pivot_table("mean", "cluster", "feature")[
        list(CONDITIONS)
    ].to_numpy() == pytest.approx(means)
    assert (
        stored_means.groupby("cluster").patients.max().tolist()
        == np.bincount(labels).tolist()
    )
