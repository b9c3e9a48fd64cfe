"""Patient phenotypes derived from k-means clustering of the condition matrix."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from claimloom.functions.labels import case_when
from claimloom.functions.numbers import percent
from claimloom.plans.conditions.patterns import CONDITIONS

PHENOTYPE_COUNT = 4
CANDIDATE_CLUSTER_COUNTS = (2, 3, 4, 5, 6)


def _prevalence_exceeds(condition: str, threshold_pct: int) -> Column:
    return percent(condition, "cluster_size", 1) > threshold_pct


def describe_clusters(assignments: DataFrame) -> DataFrame:
    """Return the size, condition prevalence and clinical label of each `cluster` in a clustered matrix."""
    # Rules are evaluated in order; the first match determines the cluster's label.
    label_rules = [
        (
            _prevalence_exceeds("developmental_delay", 70)
            & _prevalence_exceeds("hearing_loss", 70),
            "Core Developmental + Sensory",
        ),
        (
            _prevalence_exceeds("behavioral", 40) | _prevalence_exceeds("anxiety", 40),
            "Behavioral / Psychiatric",
        ),
        (
            _prevalence_exceeds("seizures", 30)
            | _prevalence_exceeds("hydrocephalus", 20),
            "Severe Neurological",
        ),
        (_prevalence_exceeds("hearing_loss", 70), "Sensory Dominant"),
    ]
    return (
        assignments.groupBy("cluster")
        .agg(
            count("*").alias("cluster_size"),
            *[F.sum(name).alias(name) for name in CONDITIONS]
        )
        .withColumn("label", case_when(label_rules, "Mixed / Mild"))
        .unpivot(
            ["cluster", "cluster_size", "label"],
            list(CONDITIONS),
            "condition",
            "patients",
        )
        .select(
            "cluster",
            "condition",
            "cluster_size",
            "patients",
            percent("patients", "cluster_size", 1).alias("pct"),
            "label",
        )
    )


def cluster_means(assignments: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the feature means of any clustered matrix as (cluster, patients, feature, mean) rows."""
    means = [avg(name).alias(name) for name in features]
    wide_df = assignments.groupBy("cluster").agg(count("*").alias("patients"), *means)
    return wide_df.unpivot(["cluster", "patients"], list(features), "feature", "mean")
