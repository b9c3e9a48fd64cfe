"""Jobs that maintain provider and organisation master data."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.staging import stage, temporary_stage, run_concurrently
from claimloom.plans.attribution.contacts import select_primary_provider
from claimloom.plans.providers import (
    accounts,
    mastering,
    ownership,
    provenance,
    public_records,
    registry,
    territories,
)
from claimloom.plans.run import Run
from claimloom.plans.surveys.responses import get_latest_answers, reconcile_counts
from claimloom.study import DEFAULT_STUDY, Study


def territory_map(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate the sales alignment to one territory per five-digit ZIP and flag conflicts."""
    return territories.deduplicate_alignment(Run(spark, input_dir).raw["zip_territory"])


def provider_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each individual provider by specialty, eligibility for attribution and territory."""
    return Run(spark, input_dir).build_directory()


def organization_master(
    spark: SparkSession, input_dir: str, self_as_parent: bool = False
) -> DataFrame:
    """Return each registry organisation with its decoded type and preferred address, parent and licence."""
    organizations = Run(spark, input_dir).registry_organizations
    return (
        registry.default_parent_to_self(organizations)
        if self_as_parent
        else organizations
    )


def provider_addresses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select one address per individual in the registry, preferring a ZIP on which both vendors agree."""
    run = Run(spark, input_dir)
    return registry.resolve_individual_addresses(
        run.raw["registry_entities"], run.raw["providers"]
    )


def best_affiliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the latest active main affiliation of each provider and organisation in the registry."""
    return registry.get_main_affiliations(
        Run(spark, input_dir).raw["registry_entities"]
    )


def affiliation_by_specialty(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select each provider's organisation, by specialty match where that is conclusive, and record the reason."""
    return registry.resolve_affiliations_by_specialty(
        Run(spark, input_dir).raw["registry_entities"]
    )


def affiliation_spread(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count providers by the number of organisations and territories they work in."""
    run = Run(spark, input_dir)
    return registry.affiliation_histogram(run.raw["registry_entities"], run.territories)


def npi_crosswalk(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map secondary and retired organisation NPIs to the primary NPI."""
    return Run(spark, input_dir).crosswalk


def canonical_org_name(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve one canonical name for each organisation in the CRM account list."""
    run = Run(spark, input_dir)
    return accounts.resolve_employer_names(
        run.raw["crm_accounts"], run.raw["providers"]
    )


def account_engagement(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Flag called and surveyed accounts, assign territories, and find called providers missing from the directory."""
    run = Run(spark, input_dir, study=study)
    return accounts.build_account_engagement(
        run.raw["crm_accounts"], run.raw["providers"], run.territories, study
    )


def org_family(spark: SparkSession, input_dir: str) -> DataFrame:
    """Expand top-tier accounts to the known organisations under the same top-level parent."""
    run = Run(spark, input_dir)
    return ownership.expand_families(
        run.raw["registry_entities"], run.raw["crm_accounts"]
    )


def org_hierarchy_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up sites and billed patients through the ownership hierarchy, handling any depth and cycles."""
    run = Run(spark, input_dir)
    return ownership.roll_up_hierarchy(
        run.raw["registry_entities"], run.raw["medical_events"]
    )


def provider_reference(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the NPI crosswalk, then overwrite the reference table of providers, organisations and territories."""
    run = Run(spark, input_dir, output_dir)
    run.crosswalk = run.store.replace("npi_crosswalk", run.crosswalk)
    return run.store.replace("provider_reference", run.provider_reference)


def target_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each provider's source list and the NPI under which their organisation is a target."""
    run = Run(spark, input_dir)
    run.crosswalk = stage(run.crosswalk)
    return provenance.label_targets(
        run.provider_reference, run.raw["crm_accounts"], run.crosswalk
    )


def territory_backfill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backfill the territories missing from `provider_reference` and record the source of each."""
    run = Run(spark, input_dir)
    return mastering.backfill_territories(
        run.provider_reference, run.raw["providers"], run.territories
    )


def specialty_roster(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    keyword: str = "pharmac",
    run_id: str | None = None,
) -> DataFrame:
    """Write the roster of a specialty (pharmacists by default) and its counts by source and tier.

    Both table names are suffixed with `run_id` (the start time by default), so earlier rosters are preserved.
    """
    run = Run(spark, input_dir, output_dir)
    table_suffix = run_id or f"{datetime.now(UTC):%Y%m%d_%H%M%S}"
    entities = run.raw["registry_entities"]
    specialists = mastering.find_registered_specialists(
        entities, run.lists.table("specialty_code"), keyword
    )
    roster = mastering.build_roster(
        specialists, entities, run.raw["providers"], run.raw["crm_accounts"]
    )
    stored_roster = run.store.replace(f"specialty_roster_{table_suffix}", roster)
    run.store.replace(
        f"specialty_roster_coverage_{table_suffix}",
        mastering.summarise_roster_coverage(stored_roster),
    )
    return stored_roster


def organization_360(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Overwrite the organisation master table: parent, location, licence, providers, patients and engagement."""
    return store_organization_360(Run(spark, input_dir, output_dir, study))


def flatten_public_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the public register's JSON once and write flattened, address, taxonomy and identifier tables.

    The flattened records are also exported as CSV and JSON.
    """
    run = Run(spark, input_dir, output_dir)
    with temporary_stage(
        public_records.parse_documents(run.raw["providers"])
    ) as documents:
        flattened = public_records.flatten(documents)
        stored_records, *_ = run_concurrently(
            spark,
            partial(run.store.replace, "public_records", flattened),
            *[
                partial(run.store.export, "public_records", flattened, file_format)
                for file_format in ("csv", "json")
            ],
            *[
                partial(
                    run.store.replace,
                    f"public_record_{name}",
                    public_records.explode_document_array(documents, name),
                )
                for name in public_records.ARRAY_COUNT_COLUMNS
            ],
        )
    return stored_records


def store_organization_360(run: Run) -> DataFrame:
    crm_accounts = run.share_evidence().raw["crm_accounts"]
    master_df = mastering.build_organization_360(
        reference=run.provider_reference,
        organizations=run.registry_organizations,
        primaries=select_primary_provider(run.candidates),
        survey_counts=reconcile_counts(get_latest_answers(crm_accounts), crm_accounts),
        contacted=accounts.with_contact_flags(crm_accounts, run.study),
    )
    return run.store.replace("organization_360", master_df)
