"""Derive each patient's payers and insurance plan from claims."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    when,
)

from claimloom.functions.aggregates import max_if
from claimloom.functions.columns import alias_columns
from claimloom.functions.dates import DateRange
from claimloom.functions.labels import fill_unknown
from claimloom.operators.joins import join_dimension
from claimloom.operators.ranking import first_per_key, top_per_key
from claimloom.plans.claims.evidence import has_kind
from claimloom.plans.claims.feeds import CLAIM_KEY, is_paid


def get_top_payers(
    claims: DataFrame, plan_payers: DataFrame, window: DateRange
) -> DataFrame:
    """Return each patient's top two payers by number of paid claims in the window."""
    is_qualifying = is_paid() & window.holds()
    # Null out non-qualifying claims instead of filtering them, so that every patient keeps at least one row.
    masked_claims = claims.select(
        "patient_id",
        *[
            when(is_qualifying, col(name)).alias(name)
            for name in ("plan_id", *CLAIM_KEY)
        ]
    )
    payer_counts = (
        join_dimension(
            masked_claims.distinct(),
            plan_payers.select("plan_id", "source_name"),
            "plan_id",
        )
        .groupBy("patient_id", "source_name")
        .agg(count("source_name").alias("claims"))
    )
    rank = col("rank")
    return (
        top_per_key(payer_counts, "patient_id", [desc("claims"), "source_name"], 2)
        .groupBy("patient_id")
        .agg(
            *alias_columns(
                primary_payer=max_if("source_name", rank == 1),
                secondary_payer=max_if("source_name", rank == 2),
            )
        )
    )


def with_latest_plan(
    patients: DataFrame, care_claims: DataFrame, plan_payers: DataFrame
) -> DataFrame:
    """Add the plan and insurance group from each patient's latest disease claim with a non-null plan."""
    order_by = [desc("claim_date"), asc_nulls_first("npi"), desc("claim_id"), "feed"]
    latest_plans = first_per_key(
        care_claims.filter("plan_id IS NOT NULL"), "patient_id", order_by
    ).select("patient_id", "plan_id")
    with_insurance = join_dimension(
        patients.join(latest_plans, "patient_id", "left"),
        plan_payers.select("plan_id", "insurance_group"),
        "plan_id",
    )
    return with_insurance.select(
        *patients.columns,
        *alias_columns(
            latest_plan_id="plan_id", latest_insurance=fill_unknown("insurance_group")
        )
    )


def select_latest_mappable_plan(
    evidence: DataFrame, plan_payers: DataFrame, window: DateRange
) -> DataFrame:
    """Select each treated patient's latest plan, prioritising plans with a known payer regardless of date."""
    treatments = evidence.filter(has_kind("TX") & window.holds() & isnotnull("plan_id"))
    order_by = [isnull("payer"), desc("claim_date"), desc("feed"), desc("claim_id")]
    latest_plans = first_per_key(
        join_dimension(treatments, plan_payers.select("plan_id", "payer"), "plan_id"),
        "patient_id",
        order_by,
    )
    return latest_plans.select(
        "patient_id", "plan_id", "payer", "claim_date", *CLAIM_KEY
    )
