"""Jobs for the comorbidity studies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators import kmeans, numeric_kmeans
from claimloom.operators.joins import semi_join
from claimloom.operators.staging import stage
from claimloom.plans.conditions import ages, findings, patterns, phenotypes
from claimloom.plans.conditions.patterns import CONDITIONS
from claimloom.plans.run import Run
from claimloom.study import DEFAULT_STUDY, Study


def patient_conditions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    families: bool = False,
) -> DataFrame:
    """Write the evidence per patient and condition. If `families` is set, match listed codes by prefix."""
    run = Run(spark, input_dir, output_dir)
    matches = findings.match_conditions(
        run.claims, run.lists.table("condition"), families
    )
    # Downstream jobs expect exact code matches, so prefix-matched results must not be published for reuse.
    write_table = run.store.replace if families else run.publish
    return write_table("patient_conditions", findings.summarise_conditions(matches))


def symptoms_by_age(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the distinct diagnosis codes of each condition per patient and year of age."""
    run = Run(spark, input_dir)
    return findings.count_symptoms(
        run.claims, run.lists.table("condition"), run.profiles
    )


def condition_matrix(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the binary patient-by-condition matrix used for clustering and overlap studies."""
    run = Run(spark, input_dir, output_dir)
    return run.store.replace(
        "condition_matrix", patterns.build_presence_matrix(run.conditions)
    )


def condition_date_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the patient-by-condition matrix with evidence day counts instead of binary flags."""
    return patterns.build_date_matrix(Run(spark, input_dir).condition_matches)


def condition_burden(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distribution of condition counts per patient."""
    return patterns.condition_count_distribution(
        patterns.build_presence_matrix(Run(spark, input_dir).conditions)
    )


def evidence_depth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the patients with 1, 2 or 3+ days of evidence for each condition."""
    return patterns.evidence_depth_distribution(Run(spark, input_dir).conditions)


def condition_cooccurrence(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each pair of conditions, count the patients with both, only one or neither."""
    return patterns.build_contingency_tables(
        patterns.count_combinations(Run(spark, input_dir).conditions)
    )


def condition_combinations(
    spark: SparkSession, input_dir: str, top: int = 20
) -> DataFrame:
    """Return the most frequent exact combinations of conditions."""
    return patterns.top_combinations(
        patterns.count_combinations(Run(spark, input_dir).conditions), top
    )


def phenotype_utilization(
    spark: SparkSession,
    input_dir: str,
    required: Sequence[str] = findings.CORE_PHENOTYPE,
) -> DataFrame:
    """Count patients per diagnosis, drug and procedure code among those with all required conditions."""
    run = Run(spark, input_dir)
    return findings.count_phenotype_code_usage(run.claims, run.conditions, required)


def unmapped_codes(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """List the cohort's diagnosis codes that are missing from the condition dictionary."""
    run = Run(spark, input_dir, study=study).share_cohort()
    return findings.find_unmapped_codes(run.cohort_claims, run.lists.table("condition"))


def comorbidity_prevalence(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write the index cohort's confirmed conditions and their prevalence per age band."""
    run = Run(spark, input_dir, output_dir, study)
    cohort, evidence = _get_index_cohort_evidence(run)
    stored_evidence = run.store.replace("cohort_conditions", evidence)
    return run.store.replace(
        "comorbidity_prevalence",
        ages.compute_prevalence_by_age(stored_evidence, cohort),
    )


def onset_age_stats(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute age-at-onset statistics for each condition in the index cohort."""
    _, evidence = _get_index_cohort_evidence(Run(spark, input_dir, study=study))
    return ages.compute_onset_statistics(evidence)


def condition_age_distribution(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the distributions of onset age and current age for each condition in the index cohort."""
    _, evidence = _get_index_cohort_evidence(Run(spark, input_dir, study=study))
    return ages.compute_age_distribution(evidence)


def cluster_patients(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    clusters: int = phenotypes.PHENOTYPE_COUNT,
) -> DataFrame:
    """Derive phenotypes with k-means and write each patient's cluster and distance to its centroid."""
    run = Run(spark, input_dir, output_dir)
    return run.store.replace(
        "patient_clusters",
        _assign_clusters(run, clusters).select("patient_id", "cluster", "distance"),
    )


def cluster_profiles(
    spark: SparkSession, input_dir: str, clusters: int = phenotypes.PHENOTYPE_COUNT
) -> DataFrame:
    """Return the size, condition prevalence and label of each phenotype from `cluster_patients`."""
    return phenotypes.describe_clusters(
        _assign_clusters(Run(spark, input_dir), clusters)
    )


def cluster_count_sweep(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    counts: Sequence[int] = phenotypes.CANDIDATE_CLUSTER_COUNTS,
) -> DataFrame:
    """Fit k-means for each k in `counts` and write the assignments, cost and exact silhouette score."""
    run = Run(spark, input_dir, output_dir)
    matrix = stage(patterns.build_presence_matrix(run.conditions))
    models = kmeans.fit(matrix, CONDITIONS, counts)
    assignments = kmeans.assign(matrix, CONDITIONS, models)
    run.store.replace(
        "patient_clusters_by_k",
        assignments.select("k", "patient_id", "cluster", "distance"),
    )
    scores = kmeans.evaluate(models, counts).withColumnRenamed("rows", "patients")
    return run.store.replace("cluster_count_sweep", scores)


def cluster_evidence_days(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    clusters: int = phenotypes.PHENOTYPE_COUNT,
    features: Sequence[str] = CONDITIONS,
) -> DataFrame:
    """Run k-means on patients' evidence days per condition and write the assignments and cluster means."""
    run = Run(spark, input_dir, output_dir)
    matrix = stage(patterns.build_evidence_matrix(run.conditions))
    assignments = run.store.replace(
        "evidence_clusters",
        numeric_kmeans.fit(matrix, features, clusters).assign(matrix),
    )
    run.store.replace(
        "evidence_cluster_means", phenotypes.cluster_means(assignments, features)
    )
    return assignments.selectExpr(
        "patient_id", "total AS total_dates", "cluster", "distance"
    )


def _assign_clusters(run: Run, num_clusters: int) -> DataFrame:
    matrix = stage(patterns.build_presence_matrix(run.conditions))
    return kmeans.assign(
        matrix, CONDITIONS, kmeans.fit(matrix, CONDITIONS, [num_clusters])
    )


def _get_index_cohort_evidence(run: Run) -> tuple[DataFrame, DataFrame]:
    """Return the index cohort with ages, and its confirmed conditions. Only the cohort's claims are matched."""
    cohort = stage(run.index_cohort)
    matches = findings.match_conditions(
        semi_join(run.claims, cohort, "patient_id"), run.lists.table("condition")
    )
    return cohort, ages.get_confirmed_evidence(
        findings.summarise_conditions(matches), cohort
    )
