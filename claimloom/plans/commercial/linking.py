"""Attribute pharmacy-channel patients to providers by linking their dispenses to claims patients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, count_if, struct

from claimloom.functions.aggregates import any_row_matches
from claimloom.functions.codes import normalise_code
from claimloom.functions.columns import alias_columns
from claimloom.operators.intervals import nearest_date_join
from claimloom.operators.joins import (
    left_join_all,
    with_membership_flag,
    semi_join,
    join_dimension,
    semi_join_aggregate,
)
from claimloom.operators.ranking import first_per_key
from claimloom.operators.staging import stage
from claimloom.plans.claims.evidence import Windows, has_kind
from claimloom.plans.cohorts.selection import select_new_drug_cohort
from claimloom.plans.commercial.channel import MAX_LINK_GAP_DAYS
from claimloom.plans.patients.profile import NEW_DRUG_AGE_LIMIT

DISPENSE_KEY = ["channel_patient_id", "ndc"]


def link_by_drug(
    feed: DataFrame, claims: DataFrame, max_gap_days: int = MAX_LINK_GAP_DAYS
) -> DataFrame:
    """Return the `patient_id` and `gap_days` of the nearest fill per channel patient and drug, or nulls if unmatched."""
    dispenses = feed.filter("feed = 'DISPENSE'").withColumn(
        "ndc", normalise_code("ndc")
    )
    dispenses = stage(dispenses.select(*DISPENSE_KEY, "event_date").dropna().distinct())
    # The feed covers only a few of the drugs in the claims, so a semi join drops most fills during the scan.
    fills = semi_join(
        claims.filter("feed = 'pharmacy'"),
        stage(dispenses.select("ndc").distinct()),
        "ndc",
    )
    fills = fills.select("ndc", "claim_date", "patient_id")
    candidates = nearest_date_join(
        dispenses,
        "event_date",
        fills,
        "claim_date",
        max_gap_days,
        ["patient_id"],
        "ndc",
        "left",
    )
    best_matches = first_per_key(
        candidates, DISPENSE_KEY, [asc_nulls_last("gap_days"), "patient_id"]
    )
    return best_matches.select(*DISPENSE_KEY, "patient_id", "gap_days")


def get_current_providers(
    patients: DataFrame,
    evidence: DataFrame,
    windows: Windows,
    clinicians: DataFrame,
    roles: DataFrame,
) -> DataFrame:
    """Return each master patient's `age` and `hcp_npi`: the latest new-drug prescriber, else the latest claim's provider."""
    new_drug_cohort = select_new_drug_cohort(
        evidence.filter(has_kind("DX", "NEW") & windows.long.holds())
    )
    new_drug_claims = semi_join(
        evidence.filter(has_kind("NEW") & windows.short.holds()),
        clinicians.filter("eligible"),
        "npi",
    )
    prescribers = new_drug_claims.groupBy("patient_id").agg(
        F.max(struct("claim_date", "npi"))["npi"].alias("prescriber")
    )
    latest_providers = roles.filter("role = 'latest_claim'").select("patient_id", "npi")
    with_providers = left_join_all(
        patients,
        "patient_id",
        semi_join_aggregate(prescribers, new_drug_cohort, "patient_id"),
        latest_providers,
    )
    return with_providers.select(
        "patient_id", "age", coalesce("prescriber", "npi").alias("hcp_npi")
    )


def attribute_links(
    links: DataFrame,
    providers: DataFrame,
    provider_reference: DataFrame,
    records: DataFrame,
) -> DataFrame:
    """Enrich links with the provider from `get_current_providers`, its organisation and territory, and an `in_hub` flag."""
    affiliations = provider_reference.select(
        col("npi").alias("hcp_npi"), "hco_npi", "territory_id"
    )
    enriched_links = join_dimension(
        join_dimension(links, providers, "patient_id"), affiliations, "hcp_npi"
    )
    return with_membership_flag(
        enriched_links,
        records.filter("feed = 'HUB' AND counts_patient"),
        "channel_patient_id",
        "in_hub",
    )


def count_young_patients(attributed_links: DataFrame, account_column: str) -> DataFrame:
    """Count distinct linked patients under the drug's age limit per drug and account, including the null account."""
    under_age_limit = attributed_links.filter(col("age") < NEW_DRUG_AGE_LIMIT)
    distinct_patients = under_age_limit.groupBy(
        "ndc", account_column, "patient_id"
    ).agg(any_row_matches("in_hub").alias("in_hub"))
    return distinct_patients.groupBy("ndc", account_column).agg(
        *alias_columns(patients=count("*"), hub_patients=count_if("in_hub"))
    )
