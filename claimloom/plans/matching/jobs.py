"""Jobs that match and deduplicate organisations and people."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.joins import join_dimension
from claimloom.operators.shaping import union_all
from claimloom.operators.staging import run_concurrently
from claimloom.plans.matching import accounts, duplicates, people, systems
from claimloom.plans.matching.standardize import Standardizer, tag_with_source
from claimloom.plans.providers.registry import filter_hcos, resolve_parents
from claimloom.plans.run import Run
from claimloom.sources.files import read_text_csv


def standardize_organizations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Standardise organisation names and addresses from the CRM, the claims feed and the registry."""
    sources = "crm", "claims", "registry"
    return union_all(
        map(
            tag_with_source,
            _standardize_sources(Run(spark, input_dir), *sources),
            sources,
        )
    )


def match_edit_distance(
    spark: SparkSession, input_dir: str, threshold: float = 0.8, top: int = 3
) -> DataFrame:
    """Match CRM accounts to registry organisations by edit distance, keeping the top candidates for review."""
    return accounts.match_by_edit_similarity(
        *_standardize_sources(Run(spark, input_dir), "crm", "registry"), threshold, top
    )


def match_weighted(
    spark: SparkSession,
    input_dir: str,
    threshold: float = 0.7,
    weights: Sequence[float] = (0.5, 0.3, 0.2),
) -> DataFrame:
    """Match CRM accounts to claims-feed organisations by a weighted score of name, address and ZIP."""
    return accounts.match_by_weighted_score(
        *_standardize_sources(Run(spark, input_dir), "crm", "claims"),
        threshold,
        *weights
    )


def match_token_set(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    threshold: float = 85.0,
) -> DataFrame:
    """Match CRM accounts to registry organisations by token-set similarity and add the parent NPI.

    The matches are stored and exported as CSV, and the number of unmatched accounts is reported.
    """
    run = Run(spark, input_dir, output_dir)
    crm_accounts, registry_orgs = _standardize_sources(run, "crm", "registry")
    parents = resolve_parents(run.raw["registry_entities"]).select(
        "entity_id", "parent_npi"
    )
    matches = join_dimension(
        accounts.match_by_token_sets(crm_accounts, registry_orgs, threshold),
        parents,
        "entity_id",
    )
    stored_matches = run.store.replace("token_set_matches", matches)
    _, total_count, matched_count = run_concurrently(
        spark,
        partial(run.store.export, "token_set_matches", stored_matches, "csv"),
        crm_accounts.count,
        stored_matches.count,
    )
    run.report(
        "token_set_matches",
        accounts=total_count,
        matched=matched_count,
        unmatched=total_count - matched_count,
    )
    return stored_matches


def match_two_stage(
    spark: SparkSession, input_dir: str, threshold: float = 85.0, shortlist: int = 5
) -> DataFrame:
    """Assign organisations to listed health systems: shortlist by name, then rescore with the address."""
    run = Run(spark, input_dir)
    return systems.assign_systems(
        *_standardize_sources(run, "claims"),
        _load_health_systems(run),
        threshold,
        shortlist
    )


def match_names(
    spark: SparkSession, input_dir: str, threshold: float = 85.0
) -> DataFrame:
    """Match listed health systems to the registry by name only, keeping unmatched systems."""
    run = Run(spark, input_dir)
    cleaned_hcos = _build_standardizer(run).with_name(
        filter_hcos(run.raw["registry_entities"]), "org_name"
    )
    registry_orgs = cleaned_hcos.selectExpr("clean_name", "org_name AS name", "npi")
    return systems.find_systems(_load_health_systems(run), registry_orgs, threshold)


def tag_keywords(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tag organisations with every health-system alias in their name and flag the best match."""
    run = Run(spark, input_dir)
    return systems.tag_aliases(run.raw["providers"], run.lists.table("alias"))


def near_duplicate_names(
    spark: SparkSession, input_dir: str, max_edits: int = 3
) -> DataFrame:
    """Find pairs of organisation names at the same address that differ by at most `max_edits` edits."""
    return duplicates.find_near_duplicates(
        Run(spark, input_dir).raw["providers"], max_edits
    )


def duplicate_org_clusters(
    spark: SparkSession, input_dir: str, max_edits: int = 3
) -> DataFrame:
    """Cluster likely duplicate organisation NPIs using connected components of near-duplicate names."""
    return duplicates.cluster_duplicates(
        Run(spark, input_dir).raw["providers"], max_edits
    )


def match_people(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    names_csv: str | None = None,
    top: int = 5,
) -> DataFrame:
    """Suggest NPIs for people by first and last name, and export the suggestions as CSV and JSON.

    Reads people from `names_csv` (account_id, account_name) if given, otherwise uses CRM HCP accounts with no NPI.
    """
    run = Run(spark, input_dir, output_dir)
    suggestions = people.suggest_npis(
        _load_people_to_match(run, names_csv), run.raw["providers"], top
    )
    stored_suggestions = run.store.replace("npi_suggestions", suggestions)
    for file_format in ("csv", "json"):
        run.store.export("npi_suggestions", stored_suggestions, file_format)
    return stored_suggestions


def search_people(
    spark: SparkSession, input_dir: str, names_csv: str | None = None, top: int = 5
) -> DataFrame:
    """Suggest NPIs by partial name match (e.g. shortened names), using the same input as `match_people`."""
    run = Run(spark, input_dir)
    return people.search_partial_names(
        _load_people_to_match(run, names_csv), run.raw["providers"], top
    )


def _load_people_to_match(run: Run, names_csv: str | None) -> DataFrame:
    return (
        read_text_csv(run.spark, names_csv)
        if names_csv
        else people.filter_people_without_npi(run.raw["crm_accounts"])
    )


def _build_standardizer(run: Run) -> Standardizer:
    return Standardizer(run.lists["name_word"], run.lists["street_word"])


def _standardize_sources(run: Run, *sources: str) -> list[DataFrame]:
    standardizer = _build_standardizer(run)
    source_specs = {
        "crm": (standardizer.accounts, "crm_accounts"),
        "claims": (standardizer.providers, "providers"),
        "registry": (standardizer.entities, "registry_entities"),
    }
    return [
        standardize(run.raw[table])
        for standardize, table in map(source_specs.get, sources)
    ]


def _load_health_systems(run: Run) -> DataFrame:
    standardizer = _build_standardizer(run)
    health_systems = standardizer.with_address(
        standardizer.with_name(run.lists.table("parent"), "code"), "label"
    )
    return health_systems.select("entry_id", "code", "clean_name", "clean_address")
