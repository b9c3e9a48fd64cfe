"""Match claims against the condition dictionary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, year

from claimloom.functions.columns import alias_columns
from claimloom.functions.numbers import percent
from claimloom.operators.joins import semi_join, join_dimension
from claimloom.operators.staging import stage
from claimloom.plans.claims.feeds import (
    CLAIM_KEY,
    explode_codes,
    explode_diagnoses,
    is_medical,
    is_paid,
)

MIN_CONFIRMATION_DATES = 2
CORE_PHENOTYPE = ("developmental_delay", "hearing_loss")


def match_conditions(
    claims: DataFrame, dictionary: DataFrame, match_prefixes: bool = False
) -> DataFrame:
    """Return one row per paid claim and dictionary entry matching its diagnosis or procedure codes.

    If `match_prefixes` is true, an entry also matches any longer code that starts with the entry's code.
    """
    condition_codes = dictionary.select(
        "code_type", "code", "category", col("label").alias("condition")
    )
    claim_codes = explode_codes(claims.filter(is_paid()), {"PROC": "procedure_code"})
    if match_prefixes:
        claim_codes = claim_codes.withColumn(
            "code",
            expr("explode(transform(sequence(1, length(code)), n -> left(code, n)))"),
        )
    return join_dimension(
        claim_codes, condition_codes, ["code_type", "code"], "inner"
    ).select("patient_id", "category", "condition", "claim_date")


def summarise_conditions(matches: DataFrame) -> DataFrame:
    """Aggregate matches per patient and condition; a condition is confirmed by at least two distinct claim dates."""
    return (
        matches.groupBy("patient_id", "category", "condition")
        .agg(
            *alias_columns(
                dates=count_distinct("claim_date"), first_date=F.min("claim_date")
            )
        )
        .withColumn("confirmed", col("dates") >= MIN_CONFIRMATION_DATES)
    )


def count_symptoms(
    claims: DataFrame, dictionary: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Count distinct diagnosis codes per patient, year of age and condition."""
    condition_codes = dictionary.filter("code_type = 'DX'").select(
        "code", col("label").alias("condition")
    )
    yearly_counts = (
        join_dimension(
            explode_diagnoses(claims.filter(is_medical())),
            condition_codes,
            "code",
            "inner",
        )
        .groupBy("patient_id", year("claim_date").alias("year"), "condition")
        .agg(count_distinct("code").alias("codes"))
    )
    birth_years = profiles.select("patient_id", "birth_year").filter(
        "birth_year IS NOT NULL"
    )
    return join_dimension(yearly_counts, birth_years, "patient_id", "inner").selectExpr(
        "patient_id", "year - birth_year AS age", "condition", "codes"
    )


def count_phenotype_code_usage(
    claims: DataFrame,
    conditions: DataFrame,
    required_conditions: Sequence[str] = CORE_PHENOTYPE,
) -> DataFrame:
    """Count distinct patients per code, across all code types, among patients with every required condition."""
    phenotype_patients = stage(
        conditions.filter(col("condition").isin(*required_conditions))
        .groupBy("patient_id")
        .agg(
            (count_distinct("condition") == len(set(required_conditions))).alias(
                "complete"
            )
        )
        .filter("complete")
    )
    paid_claims = semi_join(claims.filter(is_paid()), phenotype_patients, "patient_id")
    return (
        explode_codes(paid_claims, {"NDC": "ndc", "PROC": "procedure_code"})
        .groupBy("code_type", "code")
        .agg(count_distinct("patient_id").alias("patients"))
        .withColumn(
            "pct", percent("patients", phenotype_patients.agg(count("*")).scalar())
        )
    )


def find_unmapped_codes(claims: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return diagnosis codes on paid claims that are missing from the dictionary, with patient and claim counts."""
    return (
        explode_diagnoses(claims.filter(is_paid()))
        .select("code", "patient_id", *CLAIM_KEY)
        .distinct()
        .groupBy("code")
        .agg(*alias_columns(patients=count_distinct("patient_id"), claims=count("*")))
        .join(dictionary.filter("code_type = 'DX'"), "code", "anti")
    )
