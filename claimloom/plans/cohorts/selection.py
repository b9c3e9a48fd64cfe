"""Cohort selection rules, each evaluated as an aggregation over a patient's evidence."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count_if, expr, lit, struct, when

from claimloom.functions.aggregates import (
    any_row_matches,
    has_multiple_values,
    count_distinct_if,
    max_if,
    min_if,
)
from claimloom.functions.codes import contains_any_code
from claimloom.functions.columns import alias_columns
from claimloom.functions.dates import DateRange
from claimloom.functions.labels import case_when
from claimloom.operators.shaping import unpivot
from claimloom.plans.claims.evidence import (
    Windows,
    filter_disease_care,
    has_kind,
    has_label,
)
from claimloom.plans.claims.feeds import is_medical, is_paid
from claimloom.study import Study

YOUNGER_MALE_MAX_AGE = 5
# Minimum number of diagnosis dates for a patient who does not meet the treatment threshold.
YOUNGER_MALE_DX_DATES = 2
OTHER_DX_DATES = 20

RELATED_MIN_DATES = 3
RELATED_MAX_AGE = 20
UNSPECIFIC_MIN_DATES = 2


def in_current_cohort(treatment_start: date) -> Column:
    """Return an aggregate predicate for established disease (two diagnosis dates or the legacy drug) and recent treatment."""
    is_established = has_multiple_values(
        "claim_date", has_label("specific")
    ) | any_row_matches(has_label("legacy"))
    return is_established & (max_if("claim_date", has_kind("TX")) >= treatment_start)


def select_current_cohort(evidence: DataFrame, treatment_start: date) -> DataFrame:
    """Select the main cohort used by most reports. Evidence is not restricted to a study window."""
    return (
        evidence.groupBy("patient_id")
        .agg(
            *alias_columns(
                specific_dates=count_distinct_if("claim_date", has_label("specific")),
                ever_legacy=any_row_matches(has_label("legacy")),
                last_tx_date=max_if("claim_date", has_kind("TX")),
                selected=in_current_cohort(treatment_start),
            )
        )
        .filter("selected")
        .drop("selected")
    )


def _patient_tier(windows: Windows) -> Column:
    in_long = windows.long.holds()
    in_short = windows.short.holds()
    is_specified = has_multiple_values(
        "claim_date", has_label("specific") & in_long
    ) & any_row_matches(has_kind("TX") & in_short)
    is_incremental = has_multiple_values(
        "claim_date", has_label("unspecific") & in_long
    ) & any_row_matches(has_label("legacy") & in_short)
    return case_when([(is_specified, "Specified"), (is_incremental, "Incremental")])


def assign_patient_tiers(evidence: DataFrame, windows: Windows) -> DataFrame:
    """Assign a tier to treated patients with a repeated specific ('Specified') or unspecific ('Incremental') diagnosis."""
    return (
        evidence.groupBy("patient_id")
        .agg(_patient_tier(windows).alias("tier"))
        .filter("tier IS NOT NULL")
    )


def compare_tiers(
    evidence: DataFrame, windows: Windows, prior_windows: Windows
) -> DataFrame:
    """Return each patient's tier under the current and prior windows, with the evidence for the current tier."""
    in_long = windows.long.holds()
    return (
        evidence.groupBy("patient_id")
        .agg(
            *alias_columns(
                specific_dates=count_distinct_if(
                    "claim_date", has_label("specific") & in_long
                ),
                unspecific_dates=count_distinct_if(
                    "claim_date", has_label("unspecific") & in_long
                ),
                legacy_tx=any_row_matches(has_label("legacy") & windows.short.holds()),
                tier=_patient_tier(windows),
                earlier_tier=_patient_tier(prior_windows),
            )
        )
        .filter("tier IS NOT NULL OR earlier_tier IS NOT NULL")
    )


def new_drug_tier() -> Column:
    """Return an aggregate expression for a patient's tier; null unless they have the new drug and a repeated diagnosis."""
    label_to_tier = {"specific": "Specified", "unspecific": "Incremental"}
    tier = case_when(
        (has_multiple_values("claim_date", has_label(label)), name)
        for label, name in label_to_tier.items()
    )
    return when(any_row_matches(has_label("new")), tier)


def select_new_drug_cohort(evidence: DataFrame) -> DataFrame:
    return (
        evidence.groupBy("patient_id")
        .agg(new_drug_tier().alias("tier"))
        .filter("tier IS NOT NULL")
    )


def select_demographic_cohort(
    evidence: DataFrame, profiles: DataFrame, window: DateRange
) -> DataFrame:
    """Select patients by sex- and age-specific evidence thresholds, since the disease mostly presents in young boys."""
    date_counts = (
        filter_disease_care(evidence, window)
        .groupBy("patient_id", "claim_date")
        .agg(
            *alias_columns(
                dx=any_row_matches(has_kind("DX")), tx=any_row_matches(has_kind("TX"))
            )
        )
        .groupBy("patient_id")
        .agg(*alias_columns(dx_dates=count_if("dx"), tx_dates=count_if("tx")))
    )
    is_male = col("gender") == "M"
    is_young = col("age") <= YOUNGER_MALE_MAX_AGE
    groups = [
        (is_male & is_young, "Younger Male"),
        (is_male & ~is_young, "Older Male"),
        (col("gender") == "F", "Female"),
    ]
    min_dx_dates = when(
        col("cohort") == "Younger Male", YOUNGER_MALE_DX_DATES
    ).otherwise(OTHER_DX_DATES)
    return (
        profiles.select("patient_id", case_when(groups).alias("cohort"), "age")
        .filter("cohort IS NOT NULL")
        .join(date_counts, "patient_id")
        .filter(
            expr("dx_dates >= 1 AND tx_dates >= 2") | (col("dx_dates") >= min_dx_dates)
        )
    )


def with_segment(cohort: DataFrame, severities: DataFrame) -> DataFrame:
    """Add a `segment` column based on age band and, for patients older than ten, severity."""
    age = col("age")
    segments = [
        (age < 5, "<5"),
        (age <= 10, "5-10"),
        (age > 10, concat(lit(">10 "), "severity")),
    ]
    with_severity = cohort.join(
        severities.select("patient_id", "severity"), "patient_id", "left"
    )
    return with_severity.withColumn("segment", case_when(segments)).drop("severity")


def select_diagnosis_only_cohorts(
    claims: DataFrame, profiles: DataFrame, study: Study
) -> DataFrame:
    """Select two cohorts that do not require treatment, in a single scan of the claims.

    'related': young patients with a repeated related diagnosis. 'unspecific_only': patients whose
    medical claims have the unspecific code on multiple dates and never the specific code.
    """
    window = DateRange(study.diagnosis_start, study.prior_cutoff)
    daily_flags = (
        claims.filter(
            is_paid()
            & contains_any_code(
                "dx_codes",
                [study.related_code, study.unspecific_code, study.specific_code],
            )
        )
        .groupBy("patient_id", "claim_date")
        .agg(
            *alias_columns(
                related=any_row_matches(
                    contains_any_code("dx_codes", [study.related_code]) & window.holds()
                ),
                unspecific=any_row_matches(
                    contains_any_code("dx_codes", [study.unspecific_code])
                    & is_medical()
                ),
                specific=any_row_matches(
                    contains_any_code("dx_codes", [study.specific_code]) & is_medical()
                ),
            )
        )
    )

    def summarise_if_repeated(flag_col: str, min_dates: int) -> Column:
        summary = struct(
            alias_columns(
                dx_dates=count_if(flag_col), first_date=min_if("claim_date", flag_col)
            )
        )
        return when(count_if(flag_col) >= min_dates, summary)

    patients = daily_flags.groupBy("patient_id").agg(
        *alias_columns(
            related=summarise_if_repeated("related", RELATED_MIN_DATES),
            unspecific_only=when(
                ~any_row_matches("specific"),
                summarise_if_repeated("unspecific", UNSPECIFIC_MIN_DATES),
            ),
        )
    )
    with_age = patients.join(profiles.select("patient_id", "age"), "patient_id", "left")
    cohorts = {
        "related": when(col("age") <= RELATED_MAX_AGE, col("related")),
        "unspecific_only": "unspecific_only",
    }
    return (
        unpivot(with_age, "cohort", "found", cohorts)
        .filter("found IS NOT NULL")
        .select("cohort", "patient_id", "found.*")
    )
