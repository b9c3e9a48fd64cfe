"""Jobs that select cohorts and report their sizes."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.joins import semi_join
from claimloom.operators.staging import stage
from claimloom.plans.claims.evidence import Windows
from claimloom.plans.cohorts import index_study, other_drugs, selection, sensitivity
from claimloom.plans.patients.comorbidities import classify_severity
from claimloom.plans.run import Run
from claimloom.study import DEFAULT_STUDY, Study


def cohort_current(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Select the patients with established disease and a recent treatment."""
    return Run(spark, input_dir, study=study).cohort


def cohort_two_tier(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Assign patients to the 'Specified' or 'Incremental' tier for both the current and the prior study year."""
    run = Run(spark, input_dir, study=study)
    return selection.compare_tiers(
        run.evidence, run.windows, Windows.ending(study, study.prior_cutoff)
    )


def cohort_sensitivity(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count patients, providers and organisations under sixteen cohort definitions of varying strictness."""
    run = Run(spark, input_dir, study=study)
    return sensitivity.count_by_variant(
        run.claims, run.study_codes, run.raw["providers"], study
    )


def cohort_segments(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Select patients using sex- and age-specific thresholds, and segment them by age and severity."""
    run = Run(spark, input_dir, study=study)
    cohort = stage(
        selection.select_demographic_cohort(
            run.evidence, run.profiles, run.windows.long
        )
    )
    claims = semi_join(run.claims, cohort, "patient_id")
    return selection.with_segment(
        cohort, classify_severity(claims, run.lists["severity"], run.windows.long)
    )


def cohort_diagnosis_only(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Select patients with a repeated related or unspecific diagnosis, regardless of treatment."""
    run = Run(spark, input_dir, study=study)
    return selection.select_diagnosis_only_cohorts(run.claims, run.profiles, study)


def enrollment_blocks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge overlapping and adjacent enrollment spans into blocks of continuous coverage."""
    return index_study.build_coverage_blocks(Run(spark, input_dir).raw["patients"])


def cohort_index_study(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Select treated males with a diagnosis on or before the first dose and continuous coverage around it."""
    return Run(spark, input_dir, study=study).index_cohort.drop(
        *index_study.AGE_COLUMNS
    )


def cohort_funnel(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report patient attrition across the treated, diagnosed, confirmed and male steps."""
    run = Run(spark, input_dir, study=study)
    return index_study.build_attrition_funnel(run.evidence, run.profiles)


def other_treatment_mix(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report the injected drugs received by diagnosed patients who have no study treatment."""
    run = Run(spark, input_dir, study=study)
    descriptions = run.lists.dictionary("procedure", "procedure_code", "description")
    return other_drugs.compute_untreated_drug_mix(
        run.claims, run.evidence, run.windows.long, descriptions
    )


def switch_candidates(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find legacy-drug patients whose launch-year claims show another injected drug."""
    run = Run(spark, input_dir, study=study)
    return other_drugs.find_switch_candidates(run.claims, run.evidence, study)
