"""Provider roles per patient: first, latest, most seen, and the care team."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_first,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    element_at,
    explode_outer,
    inline,
    isnotnull,
    lit,
    struct,
    trim,
    when,
)

from claimloom.functions.aggregates import any_row_matches, concat_sorted_set
from claimloom.functions.codes import split_codes
from claimloom.functions.columns import alias_columns
from claimloom.functions.labels import UNKNOWN
from claimloom.functions.text import NULL_PLACEHOLDERS
from claimloom.operators.joins import semi_join, join_dimension
from claimloom.operators.ranking import first_per_key, top_per_key
from claimloom.operators.shaping import pivot_wide
from claimloom.operators.staging import stage
from claimloom.plans.claims.feeds import is_paid

MOST_SEEN_SLOTS = 5
CARE_TEAM_SLOTS = 3
ROLES = (
    "first_dx",
    "first_tx",
    "latest_claim",
    "latest_tx",
    "recent_treater",
    *(f"most_seen_{slot}" for slot in range(1, MOST_SEEN_SLOTS + 1)),
)
# Care-team roles in priority order: treating outranks diagnosing in the same slot.
CARE_TEAM_ROLES = [
    f"{kind}{slot}" for slot in range(1, CARE_TEAM_SLOTS + 1) for kind in ("TX", "DX")
]


def assign_roles(
    contacts: DataFrame, clinicians: DataFrame, treatment_start: date
) -> DataFrame:
    """Return one row per patient and role, ranking all roles in a single pass.

    A claim without a provider still qualifies for the two 'latest' roles, since its date shows when the
    patient was last seen.
    """
    valid_contacts = join_dimension(
        contacts, clinicians.select("npi", "name", "eligible"), "npi"
    ).filter("npi IS NULL OR eligible")
    has_npi = isnotnull("npi")
    always_true = lit(True)

    def build_candidate(
        role: str, condition: Column, day_expr: str, count_expr: str = "0L"
    ) -> Column:
        """Build a role candidate, ranked by highest count then lowest day. Negate `day_expr` to prefer the latest."""
        return when(
            condition,
            struct(alias_columns(role=lit(role), count=count_expr, day=day_expr)),
        )

    candidate_structs = array(
        build_candidate("first_dx", has_npi, "unix_date(first_dx)"),
        build_candidate("first_tx", has_npi, "unix_date(first_tx)"),
        build_candidate("latest_claim", always_true, "-unix_date(last_visit)"),
        build_candidate("latest_tx", always_true, "-unix_date(last_tx)"),
        build_candidate(
            "recent_treater",
            has_npi & (col("last_tx") >= treatment_start),
            "-unix_date(last_tx)",
        ),
        build_candidate(
            "most_seen",
            has_npi & (col("recent_visits") > 0),
            "-unix_date(last_visit)",
            "recent_visits",
        ),
    )
    role = col("role")
    treater_npi_desc = when(role == "recent_treater", col("npi")).desc()
    order_by = [desc("count"), "day", treater_npi_desc, asc_nulls_first("npi")]
    candidates = valid_contacts.select(
        "patient_id", "npi", "name", "visits", "last_visit", inline(candidate_structs)
    )
    ranked = top_per_key(
        candidates.filter("day IS NOT NULL"),
        ["patient_id", "role"],
        order_by,
        MOST_SEEN_SLOTS,
    )
    return ranked.filter("rank = 1 OR role = 'most_seen'").select(
        alias_columns(
            patient_id="patient_id",
            role=when(role == "most_seen", concat_ws("_", role, "rank")).otherwise(
                role
            ),
            npi="npi",
            provider_name=when(
                ~trim("name").isin(*NULL_PLACEHOLDERS), col("name")
            ).otherwise(UNKNOWN),
            visits=when(has_npi, col("visits")).otherwise(0),
            last_visit=when(has_npi, col("last_visit")),
        )
    )


def enrich_roles(
    roles: DataFrame, directory: DataFrame, providers: DataFrame
) -> DataFrame:
    """Add the specialty group, employer and territory of each role's provider, or null where unavailable."""
    employers = providers.groupBy(col("npi").alias("hco_npi")).agg(
        F.max("organization_name").alias("hco_name")
    )
    provider_details = join_dimension(directory, employers, "hco_npi").select(
        "npi", "specialty", "hco_npi", "hco_name", "territory_id"
    )
    return join_dimension(roles, provider_details, "npi")


def pivot_roles_by_patient(roles: DataFrame) -> DataFrame:
    """Pivot the roles to one wide row per patient, for dashboards."""
    return pivot_wide(
        roles,
        ["patient_id"],
        "role",
        ROLES,
        ["npi", "provider_name", "visits", "last_visit"],
    )


def _aggregate_providers_by_kind(care: DataFrame, cohort: DataFrame) -> DataFrame:
    visit_aggs = alias_columns(
        visits=count_distinct("claim_date"),
        first_visit=F.min("claim_date"),
        last_visit=F.max("claim_date"),
    )
    providers = (
        care.filter("npi IS NOT NULL")
        .groupBy("patient_id", "kind", "npi")
        .agg(*visit_aggs)
    )
    return semi_join(providers, cohort, "patient_id")


def select_care_team(care: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return the most visited diagnosing and treating providers of each cohort patient."""
    providers = _aggregate_providers_by_kind(care, cohort)
    care_team = top_per_key(
        providers,
        ["patient_id", "kind"],
        [desc("visits"), "npi"],
        CARE_TEAM_SLOTS,
        "slot",
    )
    visit_totals = care.groupBy("patient_id", "kind").agg(
        count_distinct("claim_date").alias("patient_visits")
    )
    return care_team.join(visit_totals, ["patient_id", "kind"]).select(
        "patient_id",
        "kind",
        "slot",
        "npi",
        "visits",
        "first_visit",
        "last_visit",
        "patient_visits",
    )


def summarise_first_visits(
    care: DataFrame, cohort: DataFrame, claims: DataFrame
) -> DataFrame:
    """Return each cohort patient's first diagnosing and treating providers, with all codes billed that day."""
    providers = _aggregate_providers_by_kind(care, cohort)
    first_visits = stage(
        first_per_key(providers, ["patient_id", "kind"], ["first_visit", "npi"])
    )
    join_keys = ["patient_id", "first_visit"]
    billed_codes = (
        semi_join(
            claims.filter(is_paid()).withColumnRenamed("claim_date", "first_visit"),
            first_visits,
            join_keys,
        )
        .withColumn("diagnosis", explode_outer(split_codes("dx_codes")))
        .groupBy(*join_keys)
        .agg(
            *alias_columns(
                dx_codes=concat_sorted_set("diagnosis", ","),
                procedure_codes=concat_sorted_set("procedure_code", ","),
                ndcs=concat_sorted_set("ndc", ","),
            )
        )
    )
    return first_visits.join(billed_codes, join_keys, "left").select(
        *first_visits.columns, "dx_codes", "procedure_codes", "ndcs"
    )


def count_touchpoints(roles: DataFrame, care_team: DataFrame) -> DataFrame:
    """Count each provider's patients per key role, and add the provider's highest-priority care-team role."""
    role = col("role")
    key_roles = {
        "first_dx": role == "first_dx",
        "first_tx": role == "first_tx",
        "most_seen": role.startswith("most_seen"),
    }
    patient_counts = (
        roles.groupBy("npi", "patient_id")
        .agg(
            *[
                any_row_matches(condition).alias(name)
                for name, condition in key_roles.items()
            ]
        )
        .filter(" OR ".join(key_roles))
        .groupBy("npi")
        .agg(
            *[count_if(name).alias(f"{name}_patients") for name in key_roles],
            count("*").alias("patients"),
        )
    )
    ordered_roles = lit(CARE_TEAM_ROLES)
    precedence = array_position(ordered_roles, concat("kind", "slot"))
    best_roles = care_team.groupBy("npi").agg(
        element_at(ordered_roles, F.min(precedence).cast("int")).alias("best_role")
    )
    return patient_counts.join(best_roles, "npi", "full").fillna(0)
