"""Prevalence and onset of confirmed conditions by age."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, median, year

from claimloom.functions.columns import alias_columns
from claimloom.functions.labels import band_label, in_band
from claimloom.functions.numbers import percent, ratio
from claimloom.operators.shaping import unpivot, with_total_rows

STUDY_AGE_BANDS = {
    "0-5": (0, 5),
    "6-11": (6, 11),
    "12-16": (12, 16),
    "17": (17, 17),
    "18+": (18, None),
}
OVERALL = "Overall"
ALL_AGES = "All"


def get_confirmed_evidence(conditions: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return the cohort's confirmed conditions with each patient's `birth_year` and `age`."""
    return conditions.filter("confirmed").join(
        cohort.select("patient_id", "birth_year", "age"), "patient_id"
    )


def _count_by_band(
    patients: DataFrame, keys: list[str], count_column: str
) -> DataFrame:
    """Count rows per key and age band, including zeros for empty bands and an all-ages total."""
    counts = {
        band: count_if(in_band("age", *bounds))
        for band, bounds in STUDY_AGE_BANDS.items()
    }
    counts[ALL_AGES] = count("*")
    return (
        patients.groupBy(*keys)
        .agg(*alias_columns(**counts))
        .unpivot(keys, list(counts), "age_band", count_column)
    )


def compute_prevalence_by_age(evidence: DataFrame, cohort: DataFrame) -> DataFrame:
    """Compute prevalence per age band for each condition, each category and any condition overall."""
    group_keys = ["category", "condition"]
    patient_conditions = (
        evidence.groupingSets(
            [["patient_id", *group_keys], ["patient_id", "category"], ["patient_id"]],
            "patient_id",
            *group_keys
        )
        .agg(F.max("age").alias("age"))
        .fillna(OVERALL, group_keys)
    )
    band_totals = _count_by_band(cohort, [], "band_patients").filter(
        "band_patients > 0"
    )
    return (
        _count_by_band(patient_conditions, group_keys, "patients")
        .join(band_totals, "age_band")
        .select(
            *group_keys,
            "age_band",
            "patients",
            "band_patients",
            percent("patients", "band_patients").alias("pct")
        )
    )


def compute_onset_statistics(evidence: DataFrame) -> DataFrame:
    """Compute the mean, exact median and distribution of age at onset per condition and category."""
    onset_ages = (
        with_total_rows(evidence.filter("birth_year IS NOT NULL"), "condition", OVERALL)
        .groupBy("patient_id", "category", "condition")
        .agg(F.min(year("first_date") - col("birth_year")).alias("onset"))
    )
    patient_count = count("*")
    band_percentages = {
        "pct_"
        + band.replace("-", "_").replace("+", "_plus"): percent(
            count_if(in_band("onset", *bounds)), patient_count, 1
        )
        for band, bounds in STUDY_AGE_BANDS.items()
    }
    return onset_ages.groupBy("category", "condition").agg(
        *alias_columns(
            patients=patient_count,
            mean_age=ratio(F.sum("onset"), patient_count, 1),
            median_age=median("onset"),
            **band_percentages
        )
    )


def compute_age_distribution(evidence: DataFrame) -> DataFrame:
    """Count each condition's patients by exact age at onset and by current age."""
    age_by_basis = {"onset": year("first_date") - col("birth_year"), "current": "age"}
    group_keys = ["category", "condition", "basis"]
    return (
        unpivot(
            evidence.filter("birth_year IS NOT NULL"), "basis", "years", age_by_basis
        )
        .groupBy(
            *group_keys,
            col("years").alias("age"),
            band_label("years", STUDY_AGE_BANDS).alias("age_band")
        )
        .agg(count("*").alias("patients"))
        .withColumn(
            "pct",
            percent(
                "patients", F.sum("patients").over(Window.partitionBy(*group_keys)), 1
            ),
        )
    )
