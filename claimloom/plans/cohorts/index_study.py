"""The study cohort whose index date is each patient's first dose of the legacy drug."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    size,
    struct,
)

from claimloom.functions.aggregates import min_if, collect_sorted_set
from claimloom.functions.columns import alias_columns
from claimloom.functions.dates import first_repeat_within
from claimloom.functions.numbers import percent
from claimloom.operators.intervals import merge_intervals
from claimloom.operators.joins import semi_join, semi_join_aggregate
from claimloom.operators.staging import stage
from claimloom.plans.claims.evidence import has_label

LOOKBACK_DAYS = 365
COVERAGE_MONTHS = 6
CONFIRMATION_DAYS = 90
AGE_COLUMNS = ("birth_year", "age")


def build_coverage_blocks(patients: DataFrame) -> DataFrame:
    """Merge each patient's enrollment spans into blocks of continuous coverage."""
    return merge_intervals(
        patients.select("patient_id", inline("enrollment")),
        "patient_id",
        "start_date",
        "end_date",
    )


def build_index_patients(evidence: DataFrame) -> DataFrame:
    """Return each treated patient's index date (first dose) and the diagnosis dates in the one-year `lookback`."""
    patient_dates = (
        evidence.filter(has_label("legacy", "specific"))
        .groupBy("patient_id")
        .agg(
            *alias_columns(
                index_date=min_if("claim_date", has_label("legacy")),
                lookback=collect_sorted_set("claim_date", has_label("specific")),
            )
        )
    )
    lookback_dates = F.filter(
        "lookback",
        lambda dx_date: datediff("index_date", dx_date).between(0, LOOKBACK_DAYS),
    )
    return patient_dates.filter("index_date IS NOT NULL").withColumn(
        "lookback", lookback_dates
    )


def index_cohort(
    evidence: DataFrame, profiles: DataFrame, patients: DataFrame
) -> DataFrame:
    """Return males with a lookback diagnosis and six months of coverage before and after the index date, with their ages.

    The small set of diagnosed and treated patients is selected first, so only their enrollment spans are merged.
    """
    diagnosed = stage(
        build_index_patients(evidence)
        .select(
            "patient_id",
            "index_date",
            size("lookback").cast("bigint").alias("lookback_dates"),
        )
        .filter("lookback_dates > 0")
    )
    males = (
        semi_join_aggregate(profiles, diagnosed, "patient_id")
        .filter("gender = 'M'")
        .select("patient_id", *AGE_COLUMNS)
    )
    coverage_blocks = build_coverage_blocks(
        semi_join(patients, diagnosed, "patient_id")
    ).drop("spans")
    return (
        diagnosed.join(coverage_blocks, "patient_id")
        .filter(col("block_start") <= add_months("index_date", -COVERAGE_MONTHS))
        .filter(col("block_end") >= add_months("index_date", COVERAGE_MONTHS))
        .join(males, "patient_id")
    )


def build_attrition_funnel(evidence: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count the treated patients remaining after each successive inclusion criterion."""
    is_confirmed = first_repeat_within("lookback", CONFIRMATION_DAYS).isNotNull()
    step_counts = {
        "treated": count("*"),
        "diagnosed": count_if(size("lookback") > 0),
        "confirmed": count_if(is_confirmed),
        "male": count_if(is_confirmed & (col("gender") == "M")),
    }
    rows = [
        struct(
            alias_columns(
                step=lit(step_number),
                step_name=lit(step_name),
                patients=patient_count,
                pct_of_first=percent(patient_count, step_counts["treated"], 1),
            )
        )
        for step_number, (step_name, patient_count) in enumerate(
            step_counts.items(), start=1
        )
    ]
    treated = build_index_patients(evidence).join(
        profiles.select("patient_id", "gender"), "patient_id", "left"
    )
    return treated.agg(array(*rows).alias("rows")).select(inline("rows"))
