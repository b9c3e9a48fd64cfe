"""Combine the medical and pharmacy feeds into a single claims table.

The feeds contain duplicate rows. Most analyses use distinct dates or min/max aggregates, which
duplicates do not affect, so claims are not deduplicated up front: that would shuffle both feeds in
full. Steps that count claims deduplicate only the columns and rows they need, on `CLAIM_KEY`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    date_sub,
    explode,
    expr,
    get,
    least,
    lit,
    posexplode,
    trim,
    trunc,
    upper,
)

from claimloom.functions.codes import normalise_code, normalise_codes, split_codes
from claimloom.functions.columns import alias_columns
from claimloom.functions.text import parse_integer
from claimloom.operators.shaping import union_all

FEEDS = ("medical", "pharmacy")
FEED_TABLES = ("medical_events", "pharmacy_events")
CLAIM_KEY = ("feed", "claim_id")
FEED_DETAIL_COLUMNS = ("rendering_npi", "billing_confidence", "pharmacy_channel")
"""Feed-specific columns, kept for the few steps that need them."""


def claim_events(medical: DataFrame, pharmacy: DataFrame) -> DataFrame:
    """Union both feeds into a common schema with normalised codes. Keeps undated rows and does not shuffle."""
    medical_claims = medical.select(
        alias_columns(
            feed=lit("medical"),
            claim_id="medical_event_id",
            patient_id="patient_id",
            claim_date="service_date",
            npi=coalesce("rendering_npi", "referring_npi"),
            org_npi="billing_npi",
            plan_id="plan_id",
            result=lit("PAID"),
            dx_codes=normalise_codes("diagnosis_codes"),
            procedure_code=normalise_code("procedure_code"),
            ndc=normalise_code("ndc11"),
            place=parse_integer("place_of_service"),
            rendering_npi="rendering_npi",
            billing_confidence="billing_npi_confidence",
        )
    )
    pharmacy_claims = pharmacy.select(
        alias_columns(
            feed=lit("pharmacy"),
            claim_id="pharmacy_event_id",
            patient_id="patient_id",
            claim_date="fill_date",
            npi="prescriber_npi",
            org_npi="pharmacy_npi",
            plan_id=coalesce("primary_plan_id", "secondary_plan_id"),
            result=upper(trim("transaction_result")),
            dx_codes=normalise_codes("diagnosis_code"),
            ndc=normalise_code("ndc11"),
            pharmacy_channel="pharmacy_channel",
        )
    )
    return union_all([medical_claims, pharmacy_claims])


def filter_final_fills(pharmacy: DataFrame) -> DataFrame:
    return pharmacy.filter("upper(trim(transaction_status)) = 'FINAL'")


def filter_dated_claims(events: DataFrame) -> DataFrame:
    return events.filter("claim_date IS NOT NULL")


def compute_feed_coverage(medical: DataFrame, pharmacy: DataFrame) -> DataFrame:
    """Return one row with each feed's latest date and the cutoff: the end of the last complete month both cover."""
    dates = union_all(
        [medical.select("service_date", "ingestion_date"), pharmacy.select("fill_date")]
    )
    max_service_date = F.max("service_date")
    max_fill_date = F.max("fill_date")
    return dates.select(
        alias_columns(
            max_medical_date=max_service_date,
            max_pharmacy_date=max_fill_date,
            cutoff=date_sub(trunc(least(max_service_date, max_fill_date), "month"), 1),
            last_delivery=F.max("ingestion_date"),
        )
    )


def is_paid() -> Column:
    return expr("result = 'PAID'")


def is_medical() -> Column:
    return expr("feed = 'medical'")


def explode_diagnoses(claims: DataFrame) -> DataFrame:
    """Explode claims to one row per diagnosis `code`."""
    return claims.withColumn("code", explode(split_codes("dx_codes")))


def explode_codes(claims: DataFrame, code_columns: dict[str, str]) -> DataFrame:
    """Explode diagnoses ('DX') and the given code columns to one row per claim, `code_type` and `code`."""
    codes = concat(
        array(*code_columns.values()), coalesce(split_codes("dx_codes"), array())
    )
    code_type = coalesce(get(lit(list(code_columns)), col("_position")), lit("DX"))
    return (
        claims.select("*", posexplode(codes).alias("_position", "code"))
        .filter("code IS NOT NULL")
        .withColumn("code_type", code_type)
        .drop("_position")
    )
