"""Derive disease severity and comorbidities from medical claims."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, size, when

from claimloom.functions.aggregates import (
    has_multiple_values,
    concat_sorted_set,
    max_if,
    min_if,
    collect_sorted_set,
)
from claimloom.functions.codes import split_codes
from claimloom.functions.columns import alias_columns
from claimloom.functions.dates import DateRange
from claimloom.operators.joins import join_dimension
from claimloom.operators.ranking import first_per_key
from claimloom.plans.claims.feeds import is_medical
from claimloom.sources.code_lists import CodeList

SEVERE, ATTENUATED = SEVERITIES = ("Severe", "Attenuated")


def _severity_label(has_multiple_severe_dates: Column) -> Column:
    return when(has_multiple_severe_dates, SEVERE).otherwise(ATTENUATED)


def classify_severity(
    claims: DataFrame, severity_codes: CodeList, window: DateRange
) -> DataFrame:
    """Classify each patient's severity. 'Severe' requires severity codes on at least two distinct dates."""
    is_severe_claim = is_medical() & window.holds() & col("severe")
    flagged = severity_codes.flag_any(claims, "severe", "dx_codes")
    return flagged.groupBy("patient_id").agg(
        _severity_label(has_multiple_values("claim_date", is_severe_claim)).alias(
            "severity"
        )
    )


def profile_comorbidities(
    claims: DataFrame,
    conditions: DataFrame,
    severity_codes: CodeList,
    window: DateRange,
) -> DataFrame:
    """Compute each patient's severity, conditions and body systems in a single scan.

    A code listed under several conditions is mapped to its first entry only.
    """
    condition_lookup = first_per_key(
        conditions.filter("code_type = 'DX'"), "code", ["entry_id"]
    )
    diagnoses = claims.select(
        "patient_id",
        "claim_date",
        explode_outer(
            when(is_medical() & window.holds(), split_codes("dx_codes"))
        ).alias("code"),
    )
    return (
        join_dimension(
            severity_codes.flag(diagnoses, "severe", "code"),
            condition_lookup.select("code", "label", "category"),
            "code",
        )
        .groupBy("patient_id", "label", "category")
        .agg(
            *alias_columns(
                first_severe=min_if("claim_date", "severe"),
                last_severe=max_if("claim_date", "severe"),
            )
        )
        .groupBy("patient_id")
        .agg(
            *alias_columns(
                severity=_severity_label(F.min("first_severe") < F.max("last_severe")),
                conditions=concat_sorted_set("label", ", "),
                condition_count=size(collect_sorted_set("label")),
                categories=concat_sorted_set("category", ", "),
                category_count=size(collect_sorted_set("category")),
            )
        )
    )
