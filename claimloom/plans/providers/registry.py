"""Flatten the provider registry's nested addresses, licences, identifiers and affiliations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    inline_outer,
    isnotnull,
    nvl2,
    posexplode,
    transform,
    when,
)

from claimloom.functions.arrays import array_min_by, date_desc_nulls_last_key
from claimloom.functions.columns import is_true, alias_columns
from claimloom.functions.labels import band_label, case_when
from claimloom.functions.text import blank_to_null, normalise_zip5
from claimloom.operators.joins import join_dimension
from claimloom.operators.ranking import first_per_key
from claimloom.operators.shaping import unpivot
from claimloom.plans.providers.directory import filter_individuals
from claimloom.plans.providers.territories import with_territory

# Registry codes for active status, main affiliation, in-use addresses and unverified addresses.
ACTIVE_STATUS = "A"
MAIN_RELATIONSHIP_CODE = "7356"
IN_USE_ADDRESS_STATUSES = ("A", "DS")
UNVERIFIED_ADDRESS_STATUSES = ("NS", "U")

PARENT_ID_COLUMNS = ("top_parent_id", "immediate_parent_id", "hospital_parent_id")
AFFILIATION_COUNT_BANDS = {
    **{str(count): (count, count) for count in range(6)},
    **{"6-8": (6, 8), "9-10": (9, 10), "11-15": (11, 15), "16+": (16, None)},
}


def filter_hcps(entities: DataFrame) -> DataFrame:
    return entities.filter("entity_type = 'HCP'")


def filter_hcos(entities: DataFrame) -> DataFrame:
    return entities.filter("entity_type = 'HCO'")


def _is_usable_address(address: Column) -> Column:
    return (
        (address["record_state"] == "VALID")
        & address["address_status"].isin(*IN_USE_ADDRESS_STATUSES)
        & ~address["verification_status"].isin(*UNVERIFIED_ADDRESS_STATUSES)
    )


def resolve_organization_addresses(entities: DataFrame) -> DataFrame:
    """Return organisations with the `address` and `zip` of their latest valid, in-use and verified address."""
    latest_address = array_min_by(
        "addresses",
        _is_usable_address,
        lambda address: [date_desc_nulls_last_key(address["modified_at"])],
    )
    return (
        filter_hcos(entities)
        .withColumn("best", latest_address)
        .withColumns(
            {"address": col("best.line_1"), "zip": normalise_zip5("best.postal_code")}
        )
    )


def resolve_parents(entities: DataFrame) -> DataFrame:
    """Return each organisation's first parent with an NPI, if any, in order of top, immediate and hospital parent."""
    parent_links = filter_hcos(entities).select(
        "entity_id",
        posexplode(array(*PARENT_ID_COLUMNS)).alias("precedence", "parent_id"),
    )
    parents = (
        filter_hcos(entities)
        .filter("npi IS NOT NULL")
        .select(
            alias_columns(
                parent_id="entity_id", parent_npi="npi", parent_name="org_name"
            )
        )
    )
    candidates = join_dimension(
        parent_links.filter("parent_id IS NOT NULL"), parents, "parent_id", "inner"
    )
    return first_per_key(candidates, "entity_id", ["precedence"]).select(
        "entity_id", "parent_npi", "parent_name"
    )


def build_organization_master(entities: DataFrame, org_types: DataFrame) -> DataFrame:
    """Build one row per organisation with its type, address, parent and DEA licence.

    Entities may share an NPI; `is_main` flags the canonical one, which has the lowest `entity_id`.
    """
    dea_licence = array_min_by(
        "licenses",
        lambda entry: (entry["license_type"] == "DEA")
        & (entry["status"] == ACTIVE_STATUS)
        & entry["license_number"].isNotNull(),
        lambda entry: [
            ~entry["record_state"].eqNullSafe("VALID"),
            date_desc_nulls_last_key(entry["updated_at"]),
            date_desc_nulls_last_key(entry["expires_on"]),
            entry["license_number"],
        ],
    )
    organizations = resolve_organization_addresses(entities).select(
        "entity_id",
        "npi",
        "address",
        "zip",
        *alias_columns(
            name="org_name", code="org_type", dea_number=dea_licence["license_number"]
        ),
    )
    main_entity_ids = (
        filter_hcos(entities).groupBy("npi").agg(F.min("entity_id").alias("main_id"))
    )
    return (
        join_dimension(
            join_dimension(organizations, org_types, "code"), main_entity_ids, "npi"
        )
        .join(resolve_parents(entities), "entity_id", "left")
        .withColumn("is_main", col("entity_id").eqNullSafe(col("main_id")))
        .select(
            "entity_id",
            "npi",
            "name",
            "org_type",
            "is_main",
            "address",
            "zip",
            "parent_npi",
            "parent_name",
            "dea_number",
        )
    )


def default_parent_to_self(organizations: DataFrame) -> DataFrame:
    """Default a missing parent to the organisation itself, so that parent rollups include every organisation."""
    return organizations.withColumns(
        {
            "parent_npi": coalesce("parent_npi", "npi"),
            "parent_name": nvl2("parent_npi", "parent_name", "name"),
        }
    )


def get_main_organizations(entities: DataFrame) -> DataFrame:
    """Return the name, address and ZIP of the canonical organisation for each NPI."""
    organizations = (
        resolve_organization_addresses(entities)
        .filter("npi IS NOT NULL")
        .select("entity_id", "npi", "org_name", "address", "zip")
    )
    return first_per_key(organizations, "npi", ["entity_id"])


def resolve_individual_addresses(
    entities: DataFrame, providers: DataFrame
) -> DataFrame:
    """Select one address for each individual NPI in the registry.

    Prefer a usable registry address whose ZIP matches the claims feed, then the latest usable registry
    address, then the claims feed address. Street and ZIP always come from the same source.
    """
    feed_addresses = (
        filter_individuals(providers)
        .select(
            "npi",
            *alias_columns(feed_address="address", feed_zip=normalise_zip5("zip")),
        )
        .distinct()
    )
    usable_addresses = F.filter(
        "addresses",
        lambda address: _is_usable_address(address)
        & normalise_zip5(address["postal_code"]).isNotNull(),
    )
    registry_addresses = (
        filter_hcps(entities)
        .filter("npi IS NOT NULL")
        .select("npi", inline_outer(usable_addresses))
        .withColumn("zip", normalise_zip5("postal_code"))
    )
    candidates = join_dimension(registry_addresses, feed_addresses, "npi").withColumn(
        "sources_agree", is_true(col("zip") == col("feed_zip"))
    )
    order_by = [
        desc("sources_agree"),
        desc("modified_at"),
        asc_nulls_last("zip"),
        asc_nulls_last("line_1"),
    ]
    has_registry_address = isnotnull("zip")
    return first_per_key(candidates, "npi", order_by).select(
        alias_columns(
            npi="npi",
            address=when(has_registry_address, col("line_1")).when(
                isnotnull("feed_zip"), col("feed_address")
            ),
            zip=coalesce("zip", "feed_zip"),
            source=case_when(
                [(has_registry_address, "REGISTRY"), (isnotnull("feed_zip"), "CLAIMS")]
            ),
            sources_agree="sources_agree",
        )
    )


def get_main_affiliations(entities: DataFrame) -> DataFrame:
    """Return the latest active main affiliation per entity type and NPI, even if `parent_id` matches no organisation."""
    affiliations = (
        entities.filter("npi IS NOT NULL AND entity_type IN ('HCP', 'HCO')")
        .select("entity_type", "npi", inline("affiliations"))
        .filter(
            "parent_id IS NOT NULL AND hierarchy_type = concat(entity_type, '_HCO')"
        )
        .filter(
            (col("status") == ACTIVE_STATUS)
            & (col("relationship_type") == MAIN_RELATIONSHIP_CODE)
        )
    )
    latest_affiliations = first_per_key(
        affiliations,
        ["entity_type", "npi"],
        [desc("modified_at"), desc("status_updated_at"), "parent_id"],
    )
    parents = filter_hcos(entities).select(
        alias_columns(parent_id="entity_id", org_npi="npi", org_name="org_name")
    )
    return join_dimension(latest_affiliations, parents, "parent_id").select(
        "entity_type", "npi", "parent_id", "org_npi", "org_name", "modified_at"
    )


def _active_affiliations(entities: DataFrame) -> DataFrame:
    """Return active affiliations of any relationship type, deduplicated by individual and `parent_id`."""
    return (
        filter_hcps(entities)
        .select("entity_id", "specialty_code", inline("affiliations"))
        .filter((col("hierarchy_type") == "HCP_HCO") & (col("status") == ACTIVE_STATUS))
        .groupBy("entity_id", "specialty_code", "parent_id")
        .agg(F.max("modified_at").alias("modified_at"))
    )


def resolve_affiliations_by_specialty(entities: DataFrame) -> DataFrame:
    """Select one affiliation per individual: the only candidate, else the only specialty match, else the latest."""
    organizations = filter_hcos(entities).select(
        alias_columns(
            parent_id="entity_id", org_name="org_name", org_specialty="specialty_code"
        )
    )
    hcp_window = Window.partitionBy("entity_id")
    same_specialty = is_true(col("specialty_code") == col("org_specialty"))
    candidates = join_dimension(
        _active_affiliations(entities), organizations, "parent_id", "inner"
    ).withColumns(
        {
            "candidates": F.count("*").over(hcp_window),
            "sole_match": same_specialty
            & (count_if(same_specialty).over(hcp_window) == 1),
        }
    )
    reason = case_when(
        [(col("candidates") == 1, "only"), (col("sole_match"), "specialty")], "latest"
    )
    return first_per_key(
        candidates, "entity_id", [desc("sole_match"), desc("modified_at"), "parent_id"]
    ).select("entity_id", "parent_id", "org_name", "candidates", reason.alias("reason"))


def affiliation_histogram(entities: DataFrame, territories: DataFrame) -> DataFrame:
    """Count affiliated individuals, banded by their number of organisations and by their number of territories."""
    hco_territories = with_territory(
        resolve_organization_addresses(entities), col("zip"), territories
    ).select(alias_columns(parent_id="entity_id", territory_id="territory_id"))
    counts_per_hcp = (
        join_dimension(
            _active_affiliations(entities), hco_territories, "parent_id", "inner"
        )
        .groupBy("entity_id")
        .agg(
            *alias_columns(
                organizations=F.count("*"), territories=count_distinct("territory_id")
            )
        )
    )
    bands = {
        measure: band_label(measure, AFFILIATION_COUNT_BANDS)
        for measure in ("organizations", "territories")
    }
    return (
        unpivot(counts_per_hcp, "measure", "band", bands)
        .groupBy("measure", "band")
        .agg(F.count("*").alias("hcps"))
    )


def build_crosswalk(entities: DataFrame, overrides: DataFrame) -> DataFrame:
    """Map each organisation NPI through `overrides` (npi, replacement), then to its displayed NPI; neither lookup is recursive."""
    displayed_npi = array_min(
        transform(
            "npis",
            lambda entry: when(entry["is_displayed"], blank_to_null(entry["npi"])),
        )
    )
    displayed_npi_lookup = (
        filter_hcos(entities)
        .select(displayed_npi.alias("shown"), explode("npis.npi").alias("npi"))
        .filter(blank_to_null("npi").isNotNull())
        .groupBy("npi")
        .agg(F.min("shown").alias("shown"))
    )
    with_overrides = (
        displayed_npi_lookup.select("npi")
        .join(overrides, "npi", "full")
        .select(
            "npi",
            *alias_columns(
                current=coalesce("replacement", "npi"),
                overridden=isnotnull("replacement"),
            ),
        )
    )
    return join_dimension(
        with_overrides,
        displayed_npi_lookup.withColumnRenamed("npi", "current"),
        "current",
    ).select("npi", coalesce("shown", "current").alias("primary_npi"), "overridden")
