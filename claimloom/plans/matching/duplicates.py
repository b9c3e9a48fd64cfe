"""Detect duplicate organisations that share an address and have near-identical names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, levenshtein, lit

from claimloom.functions.columns import alias_columns, fill_null
from claimloom.functions.similarity import character_profile, edits_at_least, grams
from claimloom.functions.text import normalise_text
from claimloom.operators.graphs import connected_components
from claimloom.operators.joins import join_dimension, with_group_aggregates
from claimloom.operators.pairs import (
    CandidateSearch,
    find_large_blocks,
    build_probes,
    similar_pairs,
)
from claimloom.operators.staging import stage
from claimloom.plans.matching.comparison import alias_right_side
from claimloom.plans.providers.directory import organizations

SITE_KEY = ["address", "name"]
_NGRAM_SIZE = 3


def _normalize_organizations(providers: DataFrame) -> DataFrame:
    return (
        organizations(providers)
        .select(
            "npi",
            *alias_columns(
                address=normalise_text("address"),
                name=normalise_text("organization_name"),
            )
        )
        .distinct()
    )


def _aggregate_sites(providers: DataFrame) -> DataFrame:
    """Return one row per address and name, with the lowest NPI as `site` and the NPI count as `npis`."""
    sites = (
        _normalize_organizations(providers)
        .dropna()
        .groupBy(*SITE_KEY)
        .agg(*alias_columns(site=F.min("npi"), npis=count("*")))
    )
    return stage(sites.select("*", character_profile("name")))


def _find_similar_site_pairs(sites: DataFrame, max_edits: int) -> DataFrame:
    """Find pairs of sites at the same address whose names are within `max_edits` edits.

    The search budget relies on one edit changing at most three trigrams.
    """
    distance = levenshtein("name", "other_name")
    search = CandidateSearch(
        probes=[build_probes(grams("name", _NGRAM_SIZE), loss=lit(1.0))],
        tokens=grams("other_name", _NGRAM_SIZE),
        budget=lit(_NGRAM_SIZE * max_edits),
        keep=(edits_at_least("name", "other_name") <= max_edits)
        & expr("name < other_name")
        & (distance <= max_edits),
    )
    right_sites = alias_right_side(sites, "address")
    pairs = similar_pairs(
        sites,
        right_sites,
        "address",
        search,
        find_large_blocks(sites, right_sites, "address"),
    )
    return pairs.select(
        *SITE_KEY, "other_name", "site", "other_site", distance.alias("distance")
    ).distinct()


def find_near_duplicates(providers: DataFrame, max_edits: int) -> DataFrame:
    """Return all pairs of distinct names at the same address with an edit distance of at most `max_edits`."""
    return _find_similar_site_pairs(_aggregate_sites(providers), max_edits).select(
        "address", *alias_columns(name_a="name", name_b="other_name"), "distance"
    )


def cluster_duplicates(providers: DataFrame, max_edits: int) -> DataFrame:
    """Return each organisation NPI with the lowest NPI and size of its connected component of near-duplicates."""
    sites = _aggregate_sites(providers)
    components = connected_components(
        stage(_find_similar_site_pairs(sites, max_edits).select("site", "other_site"))
    )
    clustered_sites = sites.join(
        components.withColumnRenamed("node", "site"), "site", "left"
    ).select(*SITE_KEY, "npis", coalesce("component", "site").alias("cluster_npi"))
    with_cluster_size = with_group_aggregates(
        clustered_sites, "cluster_npi", F.sum("npis").alias("cluster_size")
    )
    return join_dimension(
        _normalize_organizations(providers), with_cluster_size, SITE_KEY
    ).select(
        "npi",
        *alias_columns(
            cluster_npi=coalesce("cluster_npi", "npi"),
            cluster_size=fill_null("cluster_size", 1),
        )
    )
