"""Claim-level extracts and reports on the organisations that bill or dispense treatments."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    substring,
    when,
)

from claimloom.functions.aggregates import any_row_matches, concat_sorted_set
from claimloom.functions.columns import is_true, alias_columns, fill_null
from claimloom.functions.dates import DateRange
from claimloom.functions.labels import case_when, fill_unknown
from claimloom.functions.text import empty_to_null, normalise_zip5
from claimloom.operators.joins import semi_join, join_dimension, with_group_aggregates
from claimloom.operators.shaping import build_grid, union_all, with_total_rows
from claimloom.operators.staging import stage
from claimloom.plans.claims.evidence import TREATMENT_LABELS, StudyCodes, has_kind
from claimloom.plans.claims.feeds import CLAIM_KEY, is_medical
from claimloom.plans.providers.directory import organizations
from claimloom.plans.providers.territories import with_territory
from claimloom.sources.code_lists import CodeList

# The legacy drug's injection code, followed by the infusion and transplant procedure codes.
CROSSTAB_PROCEDURES = (
    "J1743",
    "96365",
    "96366",
    "99601",
    "99602",
    "S9357",
    "S9379",
    "38206",
    "38230",
    "38232",
    "38240",
    "38241",
    "38242",
    "38243",
    "38250",
)
TOTAL_SITE = "Total"


def extract_treatment_claims(
    claims: DataFrame,
    cohort: DataFrame,
    codes: StudyCodes,
    window: DateRange,
    place_codes: CodeList,
) -> DataFrame:
    """Return the cohort's claims for an established treatment, paid or not, with their site of care."""
    has_drug, has_procedure = (
        codes.carries(*TREATMENT_LABELS, by=[code_type])
        for code_type in ("NDC", "PROC")
    )
    is_legacy = codes.carries("legacy", by=["NDC", "PROC"])
    treatment_claims = codes.mark(claims).filter(
        window.holds() & (has_drug | has_procedure)
    )
    treatment_claims = place_codes.label(
        treatment_claims, "site", col("place").cast("string")
    ).select(
        *CLAIM_KEY,
        "patient_id",
        "claim_date",
        "result",
        "procedure_code",
        "npi",
        "org_npi",
        *alias_columns(
            code_type=case_when(
                [(has_drug & has_procedure, "BOTH"), (has_drug, "DRUG")], "PROCEDURE"
            ),
            therapy=when(is_legacy, "legacy").otherwise("support"),
            site=when(is_medical(), fill_unknown("site")).otherwise("Pharmacy"),
        ),
    )
    return semi_join(treatment_claims, cohort, "patient_id").distinct()


def enrich_claims(
    treatment_claims: DataFrame,
    profiles: DataFrame,
    clinicians: DataFrame,
    providers: DataFrame,
) -> DataFrame:
    """Add the patient's age and state and the names of the provider and the billing organisation."""
    org_names = (
        organizations(providers)
        .select(alias_columns(org_npi="npi", hco_name="organization_name"))
        .distinct()
    )
    enriched = join_dimension(
        treatment_claims, profiles.select("patient_id", "age", "state"), "patient_id"
    )
    enriched = join_dimension(
        enriched, clinicians.select(alias_columns(npi="npi", hcp_name="name")), "npi"
    )
    return join_dimension(enriched, org_names, "org_npi").select(
        *CLAIM_KEY,
        "patient_id",
        "claim_date",
        "result",
        "procedure_code",
        "code_type",
        "therapy",
        "age",
        "state",
        "npi",
        "hcp_name",
        "hco_name",
        "site",
    )


def build_site_crosstab(
    treatment_claims: DataFrame, procedures: Sequence[str] = CROSSTAB_PROCEDURES
) -> DataFrame:
    """Count claims by site and procedure, with a total column and a total row, even if the input is empty."""
    procedure = col("procedure_code")
    with_totals = with_total_rows(
        treatment_claims.filter(procedure.isin(*procedures)), "site", TOTAL_SITE
    )
    return (
        union_all(
            [with_totals, build_grid(treatment_claims.sparkSession, site=[TOTAL_SITE])]
        )
        .groupBy("site")
        .agg(
            *[
                count_if(procedure == code).alias(f"p_{code.lower()}")
                for code in procedures
            ],
            count(procedure).alias("total"),
        )
    )


def audit_evidence(
    evidence: DataFrame, clinicians: DataFrame, window: DateRange, report_date: date
) -> DataFrame:
    """Label each evidence row with the filter, if any, that excludes it from the patient tables."""
    deduplicated = evidence.select(
        *CLAIM_KEY, "label", "patient_id", "claim_date", "npi"
    ).distinct()
    flagged = join_dimension(
        deduplicated, clinicians.select("npi", "eligible"), "npi"
    ).select(
        *deduplicated.columns,
        *alias_columns(
            date_ok=window.holds(),
            provider_ok=isnull("npi") | is_true("eligible"),
            is_future=col("claim_date") > report_date,
        ),
    )
    exclusions = [
        (~col("date_ok"), "EXCLUDED_DATE"),
        (~col("provider_ok"), "EXCLUDED_PROVIDER"),
    ]
    return flagged.withColumn("verdict", case_when(exclusions, "INCLUDED"))


def get_legacy_drug_billers(
    claims: DataFrame,
    codes: StudyCodes,
    window: DateRange,
    providers: DataFrame,
    territories: DataFrame,
) -> DataFrame:
    """Return one row per billing organisation and patient with a paid medical claim for the legacy drug."""
    medical_claims = claims.filter(is_medical() & window.holds() & isnotnull("org_npi"))
    legacy_claims = codes.mark(medical_claims).filter(codes.is_evidence("legacy"))
    confidence = empty_to_null(substring("billing_confidence", 1, 1))
    org_patients = stage(
        legacy_claims.select(
            "claim_id",
            "patient_id",
            *alias_columns(billing_npi="org_npi", confidence=confidence),
        )
        .distinct()
        .groupBy("billing_npi", "patient_id")
        .agg(
            *alias_columns(
                confidences=concat_sorted_set("confidence", ","), claims=count("*")
            )
        )
    )
    orgs = providers.select(
        alias_columns(
            billing_npi="npi", organization_name="organization_name", zip="zip"
        )
    ).distinct()
    org_territories = with_territory(orgs, normalise_zip5("zip"), territories).drop(
        "zip"
    )
    return join_dimension(
        with_group_aggregates(
            org_patients, "billing_npi", count("*").alias("org_patients")
        ),
        org_territories,
        "billing_npi",
    )


def get_treating_sites(
    evidence: DataFrame, window: DateRange, providers: DataFrame
) -> DataFrame:
    """Return organisations in `providers` that billed or dispensed an established treatment, with patient counts."""
    org_activity = (
        evidence.filter(has_kind("TX") & window.holds())
        .groupBy(col("org_npi").alias("npi"))
        .agg(
            *alias_columns(
                bills=any_row_matches(is_medical()),
                dispenses=any_row_matches(~is_medical()),
                patients=count_distinct("patient_id"),
            )
        )
    )
    org_details = organizations(providers).select(
        "npi",
        "organization_name",
        fill_null("primary_specialty", "Unknown").alias("specialty"),
        "address",
        "city",
        "state",
        normalise_zip5("zip").alias("zip"),
    )
    return org_details.distinct().join(org_activity, "npi")
