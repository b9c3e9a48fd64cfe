"""Covered lives: distinct patient counts over all claims, regardless of their codes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    dense_rank,
    desc,
    desc_nulls_last,
    first,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from claimloom.functions.aggregates import any_row_matches
from claimloom.functions.columns import alias_columns
from claimloom.functions.dates import DateRange
from claimloom.functions.labels import ALL, fill_unknown
from claimloom.functions.numbers import percent
from claimloom.operators.joins import join_dimension
from claimloom.operators.ranking import first_per_key
from claimloom.operators.shaping import union_all
from claimloom.plans.claims.evidence import has_kind
from claimloom.plans.payers.levels import (
    CELL_KEY,
    NATIONAL,
    explode_levels,
    distinct_member_cells,
    enrich_claims,
)

HLL_PRECISION_BITS = 14
"""2 ** 14 registers give a standard error of 0.8 percent."""

PARENT_ROLLUP_LEVELS = ["PARENT_SEGMENT", "PARENT", "SEGMENT", NATIONAL]
"""Level names, indexed by the grouping id of a cube over parent and segment."""


def count_lives(
    claims: DataFrame, directory: DataFrame, plan_payers: DataFrame
) -> DataFrame:
    """Count exact lives at every level. Claims are deduplicated by patient, provider and plan before any join."""
    claim_keys = claims.select("patient_id", "npi", "plan_id").distinct()
    patient_cells = distinct_member_cells(
        enrich_claims(claim_keys, directory, plan_payers), "patient_id"
    )
    return patient_cells.groupBy(*CELL_KEY).agg(count("*").alias("lives"))


def estimate_lives(
    claims: DataFrame, directory: DataFrame, plan_payers: DataFrame
) -> DataFrame:
    """Estimate lives with one HyperLogLog sketch per territory and payer, merged for the higher levels."""
    sketches = (
        enrich_claims(
            claims.select("patient_id", "npi", "plan_id"), directory, plan_payers
        )
        # Spark falls back to sort-based aggregation for this many sketches; one hash sorts much faster than two strings.
        .groupBy(xxhash64("territory_id", "payer")).agg(
            *alias_columns(
                territory_id=first("territory_id"),
                payer=first("payer"),
                sketch=hll_sketch_agg("patient_id", HLL_PRECISION_BITS),
            )
        )
    )
    return (
        explode_levels(sketches)
        .groupBy(*CELL_KEY)
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("lives"))
    )


def count_current_lives(
    claims: DataFrame, directory: DataFrame, plan_payers: DataFrame
) -> DataFrame:
    """Count lives by each patient's latest claim with a plan, so that counts are additive across levels."""
    insured = (
        claims.filter("plan_id IS NOT NULL")
        .groupBy("patient_id", "plan_id", "npi")
        .agg(F.max("claim_date").alias("latest"))
    )
    latest = first_per_key(
        insured, "patient_id", [desc("latest"), desc("plan_id"), desc_nulls_last("npi")]
    )
    return (
        explode_levels(enrich_claims(latest, directory, plan_payers))
        .groupBy(*CELL_KEY)
        .agg(count("*").alias("lives"))
    )


def count_by_parent(
    claims: DataFrame, patients: DataFrame, plans: DataFrame
) -> DataFrame:
    """Count distinct patients in `claims` and in `patients` by payer parent and insurance segment, with totals.

    Both inputs hold (patient_id, plan_id) rows, and a patient counts once in every applicable cell. Parents are
    keyed by id. Conflicting rows for a plan or a parent are resolved by taking the maximum value.
    """
    flags = [any_row_matches(name).alias(name) for name in ("covered", "listed")]
    sources = {"covered": claims, "listed": patients}
    enrollments = union_all(
        df.select("patient_id", "plan_id", lit(True).alias(flag))
        for flag, df in sources.items()
    )
    plan_parents = plans.groupBy("plan_id").agg(
        *alias_columns(
            parent="STRING(max(parent_id))", segment="max(insurance_segment)"
        )
    )
    parent_names = plans.groupBy(alias_columns(parent="STRING(parent_id)")).agg(
        F.max("parent_name").alias("parent_name")
    )
    dimensions = ["parent", "segment"]
    counts = (
        join_dimension(
            enrollments.groupBy("patient_id", "plan_id").agg(*flags),
            plan_parents,
            "plan_id",
        )
        .withColumns({name: fill_unknown(name) for name in dimensions})
        .groupingSets(
            [
                ["patient_id", *keys]
                for keys in (dimensions, ["parent"], ["segment"], [])
            ],
            "patient_id",
            *dimensions
        )
        .agg(
            *flags,
            get(lit(PARENT_ROLLUP_LEVELS), grouping_id().cast("int")).alias("level")
        )
        .fillna(ALL, dimensions)
        .groupBy("level", *dimensions)
        .agg(*alias_columns(lives=count_if("covered"), patients=count_if("listed")))
    )
    return join_dimension(counts, parent_names, "parent").select(
        "level", "parent", "parent_name", "segment", "lives", "patients"
    )


def rank_by_lives(cells: DataFrame) -> DataFrame:
    """Dense-rank cells by lives within each level. A level has at most one cell per plan, so it fits in one task."""
    return cells.withColumn(
        "lives_rank",
        dense_rank().over(Window.partitionBy("level").orderBy(desc("lives"))),
    )


def count_insured_by_parent(
    claims: DataFrame, evidence: DataFrame, window: DateRange, plans: DataFrame
) -> DataFrame:
    """Apply `count_by_parent` to all claims and to the treatments in the window, excluding rows without a plan.

    `lives_pct` is the share of all insured lives, and can sum to more than 100.
    """
    treatments = evidence.filter(has_kind("TX") & window.holds())
    counts = count_by_parent(
        *(df.filter("plan_id IS NOT NULL") for df in (claims, treatments)), plans
    )
    lives_pct = percent("lives", F.max("lives").over(Window.partitionBy()))
    return counts.withColumnRenamed("patients", "treated_patients").withColumn(
        "lives_pct", lives_pct
    )
