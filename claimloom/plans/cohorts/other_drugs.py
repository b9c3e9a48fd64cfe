"""Non-study injected drugs received by study patients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from claimloom.functions.aggregates import any_row_matches, concat_sorted_set
from claimloom.functions.codes import is_injected_drug
from claimloom.functions.columns import alias_columns
from claimloom.functions.dates import DateRange
from claimloom.operators.joins import semi_join
from claimloom.plans.claims.evidence import has_kind, has_label
from claimloom.plans.claims.feeds import is_medical
from claimloom.plans.cohorts.selection import in_current_cohort
from claimloom.study import Study


def filter_injections(claims: DataFrame) -> DataFrame:
    return claims.filter(is_injected_drug("procedure_code"))


def filter_non_legacy_injections(claims: DataFrame, study: Study) -> DataFrame:
    """Filter claims to injections of drugs other than the legacy drug."""
    return filter_injections(claims).filter(
        col("procedure_code") != study.legacy_procedure
    )


def compute_untreated_drug_mix(
    claims: DataFrame, evidence: DataFrame, window: DateRange, descriptions: DataFrame
) -> DataFrame:
    """Count patients and claims per injected drug, among diagnosed patients with no study treatment."""
    untreated_patients = (
        evidence.filter(window.holds())
        .groupBy("patient_id")
        .agg(
            (
                any_row_matches(has_label("specific"))
                & ~any_row_matches(has_kind("TX"))
            ).alias("untreated")
        )
        .filter("untreated")
    )
    claim_counts = (
        filter_injections(claims)
        .filter(window.holds())
        .groupBy("patient_id", "procedure_code")
        .agg(count_distinct("claim_id").alias("claims"))
    )
    return (
        semi_join(claim_counts, untreated_patients, "patient_id")
        .groupBy("procedure_code")
        .agg(*alias_columns(patients=count("*"), claims=F.sum("claims")))
        .join(descriptions, "procedure_code", "left")
        .select("procedure_code", "description", "patients", "claims")
    )


def find_switch_candidates(
    claims: DataFrame, evidence: DataFrame, study: Study
) -> DataFrame:
    """Return cohort patients with a legacy-drug injection on any date and another injected drug in the launch year."""
    is_legacy_patient = in_current_cohort(study.treatment_start) & any_row_matches(
        has_label("legacy") & is_medical()
    )
    legacy_patients = (
        evidence.groupBy("patient_id")
        .agg(is_legacy_patient.alias("injected"))
        .filter("injected")
    )
    launch_year = DateRange(
        study.launch_date.replace(month=1, day=1),
        study.launch_date.replace(month=12, day=31),
    )
    return (
        filter_non_legacy_injections(claims, study)
        .filter(launch_year.holds())
        .groupBy("patient_id")
        .agg(
            *alias_columns(
                other_codes=concat_sorted_set("procedure_code", ","),
                first_other_date=F.min("claim_date"),
            )
        )
        .join(legacy_patients, "patient_id", "semi")
    )
