"""Claim-level payer metrics, where each claim is attributed to its own plan."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, dense_rank, desc

from claimloom.functions.aggregates import any_row_matches, concat_sorted_set
from claimloom.functions.columns import is_true, alias_columns, fill_null
from claimloom.functions.dates import DateRange
from claimloom.functions.labels import UNKNOWN, band_label, fill_unknown
from claimloom.functions.numbers import ratio
from claimloom.operators.joins import left_join_all, join_dimension
from claimloom.operators.staging import stage
from claimloom.plans.claims.evidence import TREATMENT_LABELS, StudyCodes, has_kind
from claimloom.plans.claims.feeds import CLAIM_KEY, is_medical, is_paid
from claimloom.plans.payers.levels import (
    ACCOUNT_CELL_KEY,
    explode_account_levels,
    enrich_claims,
)
from claimloom.plans.payers.spine import FILL_RESULTS, STANDARD_INSURANCE_GROUPS

AGE_GROUPS = {"<18": (None, 17), "18+": (18, None)}


def build_claim_level_detail(
    claims: DataFrame,
    codes: StudyCodes,
    window: DateRange,
    directory: DataFrame,
    plan_payers: DataFrame,
) -> DataFrame:
    """Aggregate treatment claims by territory, payer and account (provider or organisation).

    A patient may be counted in several rows.
    """
    treatment_counts = (
        codes.mark(claims)
        .filter(window.holds() & codes.is_evidence(*TREATMENT_LABELS))
        .groupBy("patient_id", "npi", "plan_id")
        .agg(
            *alias_columns(
                claims=count_distinct(*CLAIM_KEY), last_tx_date=F.max("claim_date")
            )
        )
    )
    return (
        explode_account_levels(
            enrich_claims(treatment_counts, directory, plan_payers), "npi", "hco_npi"
        )
        .groupBy(*ACCOUNT_CELL_KEY)
        .agg(
            *alias_columns(
                patients=count_distinct("patient_id"),
                claims=F.sum("claims"),
                last_tx_date=F.max("last_tx_date"),
            )
        )
    )


def compute_insurance_mix(
    claims: DataFrame,
    codes: StudyCodes,
    window: DateRange,
    plan_payers: DataFrame,
    profiles: DataFrame,
) -> DataFrame:
    """Count total and legacy-drug paid claims by insurance group and age group."""
    claim_counts = (
        codes.mark(claims)
        .filter(is_paid() & window.holds())
        .select(
            *CLAIM_KEY,
            "patient_id",
            "plan_id",
            is_true(codes.is_evidence("legacy")).alias("legacy"),
        )
        .distinct()
        .groupBy("patient_id", "plan_id")
        .agg(*alias_columns(claims=count("*"), legacy_claims=count_if("legacy")))
    )
    with_insurance = join_dimension(
        claim_counts, plan_payers.select("plan_id", "insurance_group"), "plan_id"
    )
    return (
        join_dimension(
            with_insurance, profiles.select("patient_id", "age"), "patient_id"
        )
        .groupBy(
            *alias_columns(
                insurance_group=fill_unknown("insurance_group"),
                age_group=band_label("age", AGE_GROUPS, UNKNOWN),
            )
        )
        .agg(
            *alias_columns(claims=F.sum("claims"), legacy_claims=F.sum("legacy_claims"))
        )
        .withColumn(
            "is_standard", col("insurance_group").isin(*STANDARD_INSURANCE_GROUPS)
        )
    )


def build_plan_scorecard(
    claims: DataFrame,
    evidence: DataFrame,
    codes: StudyCodes,
    window: DateRange,
    plan_payers: DataFrame,
) -> DataFrame:
    """Compute each plan's covered lives, treated patients, providers, legacy-drug fills and payer rank by lives."""
    payers = plan_payers.select("plan_id", "payer")
    members = stage(
        claims.select("plan_id", "patient_id").filter("plan_id IS NOT NULL").distinct()
    )
    lives = members.groupBy("plan_id").agg(count("*").alias("lives"))
    payer_ranks = (
        join_dimension(members, payers.filter("payer IS NOT NULL"), "plan_id", "inner")
        .groupBy("payer")
        .agg(count_distinct("patient_id").alias("payer_lives"))
        .select(
            "payer",
            dense_rank().over(Window.orderBy(desc("payer_lives"))).alias("payer_rank"),
        )
    )
    treatment_counts = (
        evidence.filter(has_kind("TX") & window.holds())
        .groupBy("plan_id")
        .agg(
            *alias_columns(
                patients=count_distinct("patient_id"), hcps=count_distinct("npi")
            )
        )
    )
    result_counts = {
        result.lower(): count_if(col("result") == result) for result in FILL_RESULTS
    }
    fills = (
        codes.mark(claims)
        .filter(~is_medical() & window.holds() & codes.carries("legacy", by=["NDC"]))
        .select("plan_id", "claim_id", "result", "pharmacy_channel")
        .distinct()
        .groupBy("plan_id")
        .agg(
            *alias_columns(
                fills=count("*"),
                **result_counts,
                channels=concat_sorted_set("pharmacy_channel", ","),
            )
        )
    )
    return (
        join_dimension(
            left_join_all(payers, "plan_id", lives, treatment_counts, fills),
            payer_ranks,
            "payer",
        )
        .fillna(0)
        .withColumn("rejection_rate", fill_null(ratio("rejected", "fills"), 0.0))
        .select(
            "plan_id",
            "payer",
            "lives",
            "patients",
            "hcps",
            "fills",
            *result_counts,
            "rejection_rate",
            "channels",
            "payer_rank",
        )
    )


def count_new_patients(
    evidence: DataFrame, window: DateRange, quarter: DateRange, month: DateRange
) -> DataFrame:
    """Count each plan's patients treated in the window, and how many of them started in the quarter and month.

    The start date is the patient's earliest treatment across all dates and plans, including claims with no plan.
    """
    patient_plans = stage(
        evidence.filter(has_kind("TX"))
        .groupBy("patient_id", "plan_id")
        .agg(
            *alias_columns(
                first_date=F.min("claim_date"),
                in_window=any_row_matches(window.holds()),
            )
        )
    )
    start_dates = patient_plans.groupBy("patient_id").agg(
        F.min("first_date").alias("started")
    )
    return (
        join_dimension(
            patient_plans.filter("in_window AND plan_id IS NOT NULL"),
            start_dates,
            "patient_id",
        )
        .groupBy("plan_id")
        .agg(
            *alias_columns(
                patients=count("*"),
                new_in_quarter=count_if(quarter.holds("started")),
                new_in_month=count_if(month.holds("started")),
            )
        )
    )
