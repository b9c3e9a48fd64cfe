"""Tables that merge CRM, registry and claims data: provider reference, specialty rosters, organisation master."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lower,
    min_by,
    nvl2,
    struct,
    when,
)

from claimloom.functions.aggregates import any_row_matches
from claimloom.functions.columns import is_true, alias_columns
from claimloom.functions.labels import case_when
from claimloom.functions.text import blank_to_null, normalise_zip5
from claimloom.operators.joins import (
    left_join_all,
    with_membership_flag,
    semi_join,
    join_dimension,
)
from claimloom.operators.ranking import first_per_key
from claimloom.plans.providers.accounts import get_best_tiers
from claimloom.plans.providers.registry import (
    get_main_affiliations,
    get_main_organizations,
    filter_hcps,
)
from claimloom.plans.providers.territories import with_territory


def _distinct_feed_records(providers: DataFrame) -> DataFrame:
    return providers.select(
        "npi",
        "provider_type",
        *alias_columns(claims_hco="hco_primary_npi", claims_zip="zip")
    ).distinct()


def _coalesce_employer(
    df: DataFrame, entities: DataFrame, source_columns: dict[str, str]
) -> DataFrame:
    """Add `hco_npi` from the first non-null source column and record that source in `hco_source`."""
    registry_employers = (
        get_main_affiliations(entities)
        .filter("entity_type = 'HCP'")
        .select("npi", col("org_npi").alias("registry_hco"))
    )
    source = case_when(
        (isnotnull(column), name) for name, column in source_columns.items()
    )
    return left_join_all(df, "npi", registry_employers).withColumns(
        {"hco_npi": coalesce(*source_columns.values()), "hco_source": source}
    )


def _with_employer_details(
    df: DataFrame, entities: DataFrame, providers: DataFrame
) -> DataFrame:
    """Add the name, address and ZIP of `hco_npi` from the registry, else the feed. Address and ZIP share a source."""
    registry_details = get_main_organizations(entities).select(
        alias_columns(
            hco_npi="npi",
            registered=struct(col("org_name").alias("name"), "address", "zip"),
        )
    )
    feed_details = providers.select(
        alias_columns(
            hco_npi="npi",
            listed=struct(
                alias_columns(
                    name="organization_name",
                    address="address",
                    zip=normalise_zip5("zip"),
                )
            ),
        )
    ).distinct()
    return join_dimension(
        join_dimension(df, registry_details, "hco_npi"), feed_details, "hco_npi"
    ).withColumns(
        {
            "hco_name": coalesce("registered.name", "listed.name"),
            "hco_address": nvl2(
                "registered.zip", "registered.address", "listed.address"
            ),
            "hco_zip": coalesce("registered.zip", "listed.zip"),
        }
    )


def map_to_primary_npi(df: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Replace each `hco_npi` found in the crosswalk with its primary NPI."""
    npi_mapping = crosswalk.select(
        alias_columns(hco_npi="npi", primary_npi="primary_npi")
    )
    return (
        join_dimension(df, npi_mapping, "hco_npi")
        .withColumn("hco_npi", coalesce("primary_npi", "hco_npi"))
        .drop("primary_npi")
    )


def build_provider_reference(
    providers: DataFrame,
    entities: DataFrame,
    accounts: DataFrame,
    crosswalk: DataFrame,
    territories: DataFrame,
) -> DataFrame:
    """Return every individual provider with organisation, address, territory and target flags.

    Source precedence for the organisation is the CRM, then the registry, then the claims feed.
    """
    accounts_with_npi = accounts.withColumn("npi", blank_to_null("npi")).filter(
        "npi IS NOT NULL"
    )
    first_account = min_by(
        struct(alias_columns(crm_hco=blank_to_null("hco_npi"), crm_zip="zip")),
        "account_id",
    )
    crm_hcps = (
        accounts_with_npi.filter("account_type = 'HCP'")
        .groupBy("npi")
        .agg(
            *alias_columns(
                on_file=first_account, hcp_target=any_row_matches("is_target")
            )
        )
        .select("npi", "on_file.*", "hcp_target")
    )
    individuals = crm_hcps.join(
        _distinct_feed_records(providers), "npi", "full"
    ).filter("hcp_target IS NOT NULL OR provider_type = 'INDIVIDUAL'")
    with_employer = _coalesce_employer(
        individuals,
        entities,
        {"CRM": "crm_hco", "REGISTRY": "registry_hco", "CLAIMS": "claims_hco"},
    )
    enriched = _with_employer_details(
        map_to_primary_npi(with_employer, crosswalk), entities, providers
    ).withColumns(
        {
            "hcp_zip": coalesce(
                normalise_zip5("crm_zip"), normalise_zip5("claims_zip")
            ),
            "hcp_target": is_true("hcp_target"),
        }
    )
    target_hcos = map_to_primary_npi(
        accounts_with_npi.filter("account_type != 'HCP' AND is_target").select(
            alias_columns(hco_npi="npi")
        ),
        crosswalk,
    )
    with_territories = with_territory(
        enriched, coalesce("hco_zip", "hcp_zip"), territories
    )
    return with_membership_flag(
        with_territories, target_hcos, "hco_npi", "hco_target"
    ).select(
        "npi",
        "hco_npi",
        "hco_source",
        "hco_name",
        "hco_address",
        "hco_zip",
        "hcp_zip",
        "territory_id",
        "hcp_target",
        "hco_target",
    )


def backfill_territories(
    reference: DataFrame, providers: DataFrame, territories: DataFrame
) -> DataFrame:
    """Return every provider's territory, backfilling nulls from `hcp_zip` and then from the claims feed's ZIP."""
    candidates = left_join_all(
        reference.select("npi", "hcp_zip", col("territory_id").alias("stored")),
        "npi",
        _distinct_feed_records(providers),
    )
    for name, zip_code in {
        "by_hcp_zip": col("hcp_zip"),
        "by_claims_zip": normalise_zip5("claims_zip"),
    }.items():
        candidates = with_territory(
            candidates, zip_code, territories
        ).withColumnRenamed("territory_id", name)
    source_columns = {
        "STORED": "stored",
        "HCP_ZIP": "by_hcp_zip",
        "CLAIMS_ZIP": "by_claims_zip",
    }
    source = case_when(
        ((isnotnull(column), name) for name, column in source_columns.items()), "NONE"
    )
    return candidates.select(
        alias_columns(
            npi="npi", territory_id=coalesce(*source_columns.values()), source=source
        )
    )


def find_registered_specialists(
    entities: DataFrame, specialties: DataFrame, keyword: str
) -> DataFrame:
    """Return one row per NPI for individuals whose specialty description contains the keyword, ignoring case."""
    codes = specialties.filter(lower("label").contains(keyword.lower())).select(
        alias_columns(specialty_code="code")
    )
    specialists = semi_join(
        filter_hcps(entities).filter("npi IS NOT NULL"), codes, "specialty_code"
    )
    return first_per_key(specialists, "npi", ["entity_id"]).select("npi", "last_name")


def build_roster(
    specialists: DataFrame,
    entities: DataFrame,
    providers: DataFrame,
    accounts: DataFrame,
) -> DataFrame:
    """Enrich specialists with their organisation, its address and tier, and the source of the affiliation."""
    with_feed_records = left_join_all(
        specialists, "npi", _distinct_feed_records(providers)
    )
    with_employer = _coalesce_employer(
        with_feed_records,
        entities,
        {"REGISTRY": "registry_hco", "CLAIMS": "claims_hco"},
    )
    enriched = _with_employer_details(with_employer, entities, providers)
    return join_dimension(
        enriched, get_best_tiers(accounts, "hco_npi"), "hco_npi"
    ).select(
        "npi",
        "last_name",
        "hco_npi",
        col("hco_source").alias("source"),
        "hco_name",
        "hco_address",
        "hco_zip",
        "tier",
    )


def summarise_roster_coverage(roster: DataFrame) -> DataFrame:
    return roster.groupBy("source", "tier").agg(
        *alias_columns(specialists=count("*"), organizations=count_distinct("hco_npi"))
    )


def build_organization_360(
    reference: DataFrame,
    organizations: DataFrame,
    primaries: DataFrame,
    survey_counts: DataFrame,
    contacted: DataFrame,
) -> DataFrame:
    """Build one row per organisation in the reference table. Every source is reduced to that grain before joining."""
    patient_counts = primaries.groupBy("npi").agg(count("*").alias("patients"))
    # When the organisation has a ZIP, its providers' territory comes from that ZIP, so it is also the organisation's.
    territory = when(isnotnull("hco_zip"), col("territory_id")).alias("territory_id")
    hco_metrics = (
        left_join_all(reference.filter("hco_npi IS NOT NULL"), "npi", patient_counts)
        .groupBy("hco_npi", "hco_name", "hco_zip", "hco_target", territory)
        .agg(
            *alias_columns(
                hcps=count("*"),
                target_hcps=count_if("hcp_target"),
                claim_patients=F.sum("patients"),
            )
        )
    )
    registry_details = organizations.filter("is_main").select(
        col("npi").alias("hco_npi"),
        "org_type",
        "parent_npi",
        "parent_name",
        "dea_number",
    )
    survey_patients = survey_counts.select(
        "hco_npi", col("final_count").alias("survey_patients")
    )
    contact_flags = contacted.groupBy(col("npi").alias("hco_npi")).agg(
        *alias_columns(
            engaged=any_row_matches("engaged"), profiled=any_row_matches("profiled")
        )
    )
    return (
        left_join_all(
            hco_metrics, "hco_npi", registry_details, survey_patients, contact_flags
        )
        .fillna({"claim_patients": 0, "engaged": False, "profiled": False})
        .select(
            "hco_npi",
            "hco_name",
            "hco_zip",
            "hco_target",
            "territory_id",
            "org_type",
            "parent_npi",
            "parent_name",
            "dea_number",
            "hcps",
            "target_hcps",
            "claim_patients",
            "survey_patients",
            "engaged",
            "profiled",
        )
    )
