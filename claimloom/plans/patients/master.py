"""Build the patient master table and the summary tables derived from it."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from claimloom.functions.aggregates import total
from claimloom.functions.columns import is_true, alias_columns, fill_null
from claimloom.functions.labels import UNKNOWN, fill_unknown
from claimloom.operators.joins import (
    left_join_all,
    with_membership_flag,
    semi_join,
    join_dimension,
)
from claimloom.operators.shaping import pivot_wide, unpivot, union_all
from claimloom.operators.staging import stage
from claimloom.plans.attribution.roles import ROLES
from claimloom.plans.claims.evidence import TREATMENT_LABELS, Windows
from claimloom.plans.claims.feeds import CLAIM_KEY, is_medical, is_paid
from claimloom.plans.claims.loading import filter_to_window
from claimloom.plans.patients.profile import NEW_DRUG_AGE_LIMIT
from claimloom.plans.providers.territories import TERRITORY_REGION_KEY

MASTER_COLUMNS = (
    "patient_id",
    "gender",
    "age",
    "age_band",
    "state",
    "screening_state",
    "first_dx_date",
    "first_tx_date",
    "first_tx_after_dx",
    "latest_claim_date",
    "latest_tx_date",
    "months_to_tx",
    "legacy_fills",
    "care_site",
    "latest_class",
    "latest_therapy",
    "switch_status",
    "switch_date",
    "primary_npi",
    "specialty",
    "hco_npi",
    "territory_id",
    "severity",
    "conditions",
    "primary_payer",
    "secondary_payer",
    "latest_plan_id",
    "latest_insurance",
)
ROLE_DETAIL_COLUMNS = (
    "npi",
    "provider_name",
    "specialty",
    "hco_name",
    "visits",
    "last_visit",
)


def get_reportable_patients(
    attribution: DataFrame, profiles: DataFrame, therapies: DataFrame
) -> DataFrame:
    """Join profiles and therapy status to the attributed cohort to form the rows of the master table.

    The disease is very rare in females, so female patients whose latest treatment is only a generic
    support procedure are assumed to be treated for another condition and are excluded.
    """
    patients = left_join_all(attribution, "patient_id", profiles, therapies)
    return patients.filter(~is_true(expr("gender = 'F' AND latest_class = 'support'")))


def stage_cohort_claims(
    claims: DataFrame, cohort_ids: DataFrame, windows: Windows
) -> DataFrame:
    """Stage the cohort claims needed for comorbidities and payers, using one filtered scan of the feeds.

    A placeholder row is added for every cohort patient, so those without a qualifying claim get default values.
    """
    recent_claims = filter_to_window(
        claims, min(windows.long, windows.short, key=lambda window: window.start)
    )
    qualifying_claims = recent_claims.filter(
        is_medical() & windows.long.holds() | is_paid() & windows.short.holds()
    )
    projected = qualifying_claims.select(
        *CLAIM_KEY, "patient_id", "claim_date", "result", "plan_id", "dx_codes"
    )
    return union_all(
        [stage(semi_join(projected, cohort_ids, "patient_id")), cohort_ids]
    )


def build_patient_master(
    patients: DataFrame,
    milestones: DataFrame,
    comorbidities: DataFrame,
    payers: DataFrame,
) -> DataFrame:
    return left_join_all(
        patients, "patient_id", milestones, comorbidities, payers
    ).select(*MASTER_COLUMNS)


def build_dashboard(
    patients: DataFrame, roles: DataFrame, directory: DataFrame, territories: DataFrame
) -> DataFrame:
    """Enrich the patient master with territory and region names and the `ROLE_DETAIL_COLUMNS` of each role."""
    pivoted_roles = pivot_wide(
        roles, ["patient_id"], "role", ROLES, ROLE_DETAIL_COLUMNS
    )
    provider_territories = join_dimension(
        directory, territories, TERRITORY_REGION_KEY, "inner"
    )
    territory_lookup = provider_territories.select(
        col("npi").alias("primary_npi"), "territory_name", "region_id", "region_name"
    )
    return left_join_all(
        join_dimension(patients, territory_lookup, "primary_npi"),
        "patient_id",
        pivoted_roles,
    )


def summarise_territories(
    attribution: DataFrame, milestones: DataFrame, active_since: date
) -> DataFrame:
    """Count cohort patients by territory and specialty, with claim and treatment recency metrics."""
    return (
        left_join_all(attribution, "patient_id", milestones)
        .groupBy(fill_unknown("territory_id").alias("territory_id"), "specialty")
        .agg(
            *alias_columns(
                patients=count("*"),
                active_patients=count_if(col("latest_claim_date") >= active_since),
                oldest_claim_date=F.min("latest_claim_date"),
                newest_claim_date=F.max("latest_claim_date"),
                oldest_tx_date=F.min("latest_tx_date"),
                newest_tx_date=F.max("latest_tx_date"),
            )
        )
    )


def build_account_scorecard(
    patients: DataFrame,
    dispenses: DataFrame,
    channel_records: DataFrame,
    accounts: DataFrame,
) -> DataFrame:
    """Count attributed patients by therapy and dispense status for each provider and organisation.

    Organisation rows also include the units shipped.
    """
    on_new = col("latest_therapy") == "new"
    on_legacy = col("latest_therapy").isin(*TREATMENT_LABELS)
    is_under_age_limit = col("age") < NEW_DRUG_AGE_LIMIT
    flagged = with_membership_flag(patients, dispenses, "patient_id", "dispensed")
    patient_counts = (
        unpivot(
            flagged,
            "level",
            "account_npi",
            {"HCP": fill_unknown("primary_npi"), "HCO": fill_unknown("hco_npi")},
        )
        .groupBy("level", "account_npi")
        .agg(
            *alias_columns(
                patients=count("*"),
                on_new=count_if(on_new),
                on_legacy=count_if(on_legacy),
                on_new_under_17=count_if(on_new & is_under_age_limit),
                on_legacy_under_17=count_if(on_legacy & is_under_age_limit),
                dispensed_patients=count_if("dispensed"),
            )
        )
    )
    orders = (
        channel_records.filter("feed = 'SHIPMENT'")
        .groupBy("account_id")
        .agg(F.sum("quantity").alias("units"))
        .join(
            accounts.select("account_id", "npi").filter(col("npi") != UNKNOWN),
            "account_id",
        )
        .groupBy(col("npi").alias("account_npi"))
        .agg(total("units").alias("units"))
    )
    units = when(col("level") == "HCO", fill_null("units", 0))
    return patient_counts.join(orders, "account_npi", "left").select(
        *patient_counts.columns, units.alias("units")
    )
