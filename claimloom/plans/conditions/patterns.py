"""Condition matrices, comorbidity burden and co-occurrence statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    percentile,
    row_number,
    size,
    struct,
    when,
)

from claimloom.functions.aggregates import collect_sorted_set, total, sum_if
from claimloom.functions.columns import alias_columns
from claimloom.functions.labels import band_label
from claimloom.functions.numbers import percent, ratio
from claimloom.operators.shaping import with_total_rows
from claimloom.operators.staging import stage

# Conditions in the comorbidity study, in matrix column order.
CONDITIONS = (
    "developmental_delay",
    "behavioral",
    "anxiety",
    "seizures",
    "hydrocephalus",
    "hearing_loss",
    "ear_infection",
    "sleep_apnea",
    "asthma",
    "spinal",
    "joint_stiffness",
    "carpal_tunnel",
    "hernia",
    "constipation",
    "valve_disease",
    "hypertension",
)
EVIDENCE_DEPTH_BANDS = {"1": (1, 1), "2": (2, 2), "3+": (3, None)}
TOP_BURDEN_BAND_MIN = 11
ALL_PATIENTS = "All"


def build_presence_matrix(conditions: DataFrame) -> DataFrame:
    """Return one row per patient with a 0/1 flag for each condition and their sum as `total`."""
    bit_index = (array_position(lit(list(CONDITIONS)), col("condition")) - 1).cast(
        "int"
    )
    bitmasks = (
        conditions.select("patient_id", bit_index.alias("bit"))
        .filter("bit >= 0")
        .groupBy("patient_id")
        .agg(expr("bit_or(shiftleft(1, bit)) AS mask"))
    )
    flags = [
        f"INT(getbit(mask, {position})) AS {name}"
        for position, name in enumerate(CONDITIONS)
    ]
    return bitmasks.selectExpr("patient_id", *flags, "bit_count(mask) AS total")


def build_evidence_matrix(conditions: DataFrame) -> DataFrame:
    """Build a patient-by-condition matrix of `dates`, summed across the categories that list each condition."""
    condition = col("condition")
    day_counts = [sum_if("dates", condition == name).alias(name) for name in CONDITIONS]
    return (
        conditions.filter(condition.isin(*CONDITIONS))
        .groupBy("patient_id")
        .agg(*day_counts, total("dates").alias("total"))
    )


def build_date_matrix(matches: DataFrame) -> DataFrame:
    """Build a patient-by-condition matrix of distinct claim date counts."""
    condition = col("condition")
    return (
        matches.filter(condition.isin(*CONDITIONS))
        .select("patient_id", "condition", "claim_date")
        .distinct()
        .groupBy("patient_id")
        .agg(
            *[count_if(condition == name).alias(name) for name in CONDITIONS],
            count("*").alias("total"),
        )
    )


def condition_count_distribution(matrix: DataFrame) -> DataFrame:
    """Count patients by number of conditions, computing exact means and medians from a 16-row histogram."""
    total = col("total")
    band = when(total >= TOP_BURDEN_BAND_MIN, f"{TOP_BURDEN_BAND_MIN}+").otherwise(
        total.cast("string")
    )
    histogram = stage(matrix.groupBy("total").agg(count("*").alias("patients")))
    return (
        with_total_rows(histogram.withColumn("band", band), "band", ALL_PATIENTS)
        .groupBy("band")
        .agg(
            *alias_columns(
                patients=F.sum("patients"),
                mean_conditions=ratio(
                    F.sum(total * col("patients")), F.sum("patients")
                ),
                median_conditions=percentile("total", 0.5, col("patients")),
            )
        )
        .withColumn(
            "pct", percent("patients", histogram.agg(F.sum("patients")).scalar(), 1)
        )
        .select("band", "patients", "pct", "mean_conditions", "median_conditions")
    )


def evidence_depth_distribution(conditions: DataFrame) -> DataFrame:
    """Count patients per condition and evidence depth, with their percentage of all patients at that depth."""
    group_cols = ["category", "condition", "depth"]
    counts = (
        conditions.withColumn("depth", band_label("dates", EVIDENCE_DEPTH_BANDS))
        .groupingSets([group_cols, ["depth"]], *group_cols)
        .agg(count_distinct("patient_id").alias("patients"))
    )
    return (
        counts.withColumn(
            "depth_patients", F.max("patients").over(Window.partitionBy("depth"))
        )
        .filter("condition IS NOT NULL")
        .withColumn("pct", percent("patients", "depth_patients", 1))
    )


def count_combinations(conditions: DataFrame) -> DataFrame:
    """Count patients per exact set of `conditions`. Set size is bounded by the condition dictionary."""
    return (
        conditions.groupBy("patient_id")
        .agg(collect_sorted_set("condition").alias("conditions"))
        .groupBy("conditions")
        .agg(count("*").alias("patients"))
    )


def top_combinations(combinations: DataFrame, limit: int) -> DataFrame:
    order_by = [desc("patients"), "combination"]
    formatted = combinations.select(
        alias_columns(
            combination=array_join("conditions", "|"),
            size=size("conditions"),
            patients="patients",
        )
    )
    return (
        formatted.orderBy(*order_by)
        .limit(limit)
        .select(row_number().over(Window.orderBy(*order_by)).alias("rank"), "*")
    )


def build_contingency_tables(combinations: DataFrame) -> DataFrame:
    """Build a 2x2 contingency table of patient counts for every pair of conditions.

    Pairs are generated from distinct condition sets rather than from patients, so their number
    depends only on the condition dictionary.
    """
    combinations = stage(combinations)
    exploded = combinations.withColumn("condition_a", explode("conditions"))
    pair_counts = (
        exploded.withColumn(
            "condition_b",
            explode(
                F.filter(
                    "conditions", lambda condition: condition >= col("condition_a")
                )
            ),
        )
        .groupBy("condition_a", "condition_b")
        .agg(F.sum("patients").alias("n_both"))
    )
    prevalence = exploded.groupBy("condition_a").agg(F.sum("patients").alias("n_a"))
    prevalence_array = prevalence.agg(
        collect_list(struct(alias_columns(condition_b="condition_a", n_b="n_a")))
    )
    return (
        prevalence.withColumns(
            {
                "partners": prevalence_array.scalar(),
                "everyone": combinations.agg(F.sum("patients")).scalar(),
            }
        )
        .select("condition_a", "n_a", "everyone", inline("partners"))
        .filter("condition_a <= condition_b")
        .join(pair_counts, ["condition_a", "condition_b"], "left")
        .fillna(0, ["n_both"])
        .selectExpr(
            "condition_a",
            "condition_b",
            "n_both",
            "n_a - n_both AS n_a_only",
            "n_b - n_both AS n_b_only",
            "everyone - n_a - n_b + n_both AS n_neither",
        )
    )
