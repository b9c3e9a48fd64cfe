"""Patient counts per provider and organisation: referrals, new diagnoses, reach and targeting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    year,
)

from claimloom.functions.aggregates import any_row_matches
from claimloom.functions.columns import is_true, alias_columns
from claimloom.functions.dates import DateRange
from claimloom.functions.labels import in_band
from claimloom.functions.text import blank_to_null
from claimloom.operators.joins import with_membership_flag, join_dimension
from claimloom.operators.shaping import unpivot, union_all
from claimloom.operators.staging import stage
from claimloom.plans.attribution.contacts import select_primary_by_recency
from claimloom.plans.claims.evidence import has_label
from claimloom.plans.providers.accounts import get_best_tiers

DIAGNOSIS_AGE_BANDS = {"aged_0_10": (0, 10), "aged_11_plus": (11, None)}


def count_referrals(medical_events: DataFrame) -> DataFrame:
    """Count inbound and outbound referrals per provider.

    Each event produces up to three edges (rendering provider to patient, rendering to referring provider, referring
    provider to patient). Deduplicating the edges once yields all four exact distinct counts from a single scan.
    """
    null_patient = lit(None).cast("bigint")
    null_peer = lit(None).cast("string")
    is_referred = isnotnull("referring_npi")
    true = lit(True)
    false = lit(False)
    edges = array(
        struct(
            alias_columns(
                npi="rendering_npi",
                patient_id="patient_id",
                peer=null_peer,
                saw=true,
                got=is_referred,
                sent=false,
            )
        ),
        struct(
            alias_columns(
                npi="rendering_npi",
                patient_id=null_patient,
                peer="referring_npi",
                saw=false,
                got=false,
                sent=false,
            )
        ),
        struct(
            alias_columns(
                npi="referring_npi",
                patient_id="patient_id",
                peer=null_peer,
                saw=false,
                got=false,
                sent=true,
            )
        ),
    )
    return (
        medical_events.select(inline(edges))
        .filter("npi IS NOT NULL AND (patient_id IS NOT NULL OR peer IS NOT NULL)")
        .groupBy("npi", "patient_id", "peer")
        .agg(*alias_columns(saw=F.max("saw"), got=F.max("got"), sent=F.max("sent")))
        .groupBy("npi")
        .agg(
            *alias_columns(
                patients=count_if("saw"),
                referrers=count("peer"),
                referred_in=count_if("got"),
                referred_out=count_if("sent"),
            )
        )
    )


def get_first_diagnoses(evidence: DataFrame) -> DataFrame:
    """Return the earliest date of the specific diagnosis per provider (possibly null) and patient."""
    return (
        evidence.filter(has_label("specific"))
        .groupBy("npi", "patient_id")
        .agg(F.min("claim_date").alias("first_seen"))
    )


def aggregate_by_employer(diagnoses: DataFrame, providers: DataFrame) -> DataFrame:
    """Roll up the output of `get_first_diagnoses` from provider to employing organisation (possibly null)."""
    employers = providers.select(
        alias_columns(npi="npi", hco_npi="hco_primary_npi")
    ).distinct()
    return (
        join_dimension(diagnoses, employers, "npi")
        .groupBy("hco_npi", "patient_id")
        .agg(F.min("first_seen").alias("first_seen"))
    )


def attribute_diagnoses(
    diagnoses: DataFrame,
    account_col: str,
    profiles: DataFrame,
    recent_window: DateRange,
) -> DataFrame:
    """Count each account's diagnosed patients by age band, and those it saw on their earliest diagnosis date."""
    diagnoses = stage(diagnoses)
    patients = (
        diagnoses.groupBy("patient_id")
        .agg(F.min("first_seen").alias("first_date"))
        .join(profiles.select("patient_id", "birth_year"), "patient_id", "left")
    )
    is_first_diagnosis = col("first_seen") == col("first_date")
    age = year("first_seen") - col("birth_year")
    return (
        join_dimension(diagnoses.filter(isnotnull(account_col)), patients, "patient_id")
        .groupBy(account_col)
        .agg(
            *alias_columns(
                patients=count("*"),
                first_diagnosed=count_if(is_first_diagnosis),
                recently_first_diagnosed=count_if(
                    is_first_diagnosis & recent_window.holds("first_date")
                ),
            ),
            *[
                count_if(in_band(age, *bounds)).alias(name)
                for name, bounds in DIAGNOSIS_AGE_BANDS.items()
            ],
        )
    )


def count_reach(
    contacts: DataFrame,
    primary_providers: DataFrame,
    clinicians: DataFrame,
    accounts: DataFrame,
) -> DataFrame:
    """Count patients with any contact and uniquely attributed patients, per provider and employer."""
    contact_flags = contacts.select(
        "patient_id",
        "npi",
        *alias_columns(dx=col("dx_visits") > 0, tx=col("tx_visits") > 0),
    )
    attribution_flags = primary_providers.select(
        "patient_id", "npi", lit(True).alias("attributed")
    )
    flags_with_employer = join_dimension(
        union_all([contact_flags, attribution_flags]),
        clinicians.select("npi", "hco_npi"),
        "npi",
        "inner",
    )
    reach = (
        unpivot(
            flags_with_employer,
            "level",
            "account_npi",
            {"HCP": "npi", "HCO": "hco_npi"},
        )
        .filter("account_npi IS NOT NULL")
        .groupBy("level", "account_npi", "patient_id")
        .agg(
            *alias_columns(
                dx=any_row_matches("dx"),
                tx=any_row_matches("tx"),
                attributed=any_row_matches("attributed"),
            )
        )
        .groupBy("level", "account_npi")
        .agg(
            *alias_columns(
                dx_patients=count_if("dx"),
                tx_patients=count_if("tx"),
                all_patients=count("*"),
                attributed_patients=count_if("attributed"),
            )
        )
    )
    return reach.join(
        get_best_tiers(accounts, "account_npi"), "account_npi", "left"
    ).select(*reach.columns, "tier")


def build_target_list(
    care: DataFrame,
    recent_window: DateRange,
    non_legacy_injections: DataFrame,
    directory: DataFrame,
    accounts: DataFrame,
) -> DataFrame:
    """Count attributed patients per provider in four cohorts, keeping opinion leaders even if they have none.

    `non_legacy_injections` identifies the patients who received an injected drug other than the legacy one.
    """
    patients = (
        care.groupBy("patient_id")
        .agg(
            *alias_columns(
                diagnosed=any_row_matches(has_label("specific")),
                treated=any_row_matches(has_label("legacy") & recent_window.holds()),
            )
        )
        .filter("diagnosed OR treated")
    )
    contacts = care.groupBy("patient_id", "npi").agg(
        F.max("claim_date").alias("last_visit")
    )
    attributed = select_primary_by_recency(contacts, directory).join(
        patients, "patient_id"
    )
    cohort_conditions = {
        "diagnosed": "diagnosed",
        "treated": "treated",
        "diagnosed_treated": "diagnosed AND treated",
        "other_drug": "diagnosed AND NOT treated AND injected",
    }
    counts = (
        with_membership_flag(
            attributed, non_legacy_injections, "patient_id", "injected"
        )
        .groupBy("npi")
        .agg(
            *[
                count_if(expr(condition)).alias(name)
                for name, condition in cohort_conditions.items()
            ]
        )
    )
    opinion_leaders = (
        accounts.filter("is_leader")
        .select(blank_to_null("npi").alias("npi"), "is_leader")
        .dropna()
        .distinct()
    )
    return (
        opinion_leaders.join(counts, "npi", "full")
        .withColumn("is_leader", is_true("is_leader"))
        .fillna(0)
        .join(
            directory.select("npi", "specialty", "hco_npi", "territory_id"),
            "npi",
            "left",
        )
    )
