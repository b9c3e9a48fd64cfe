"""Provenance of provider reference attributes and their confirmation against other sources."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, expr, min_by

from claimloom.functions.aggregates import any_row_matches
from claimloom.functions.columns import alias_columns
from claimloom.functions.labels import case_when
from claimloom.functions.text import blank_to_null
from claimloom.operators.joins import left_join_all, join_dimension
from claimloom.plans.providers.directory import filter_individuals
from claimloom.plans.providers.mastering import map_to_primary_npi
from claimloom.plans.providers.registry import get_main_affiliations

# Each rule maps a label to a SQL condition. Rules are evaluated in order and the first match applies.
CHANGE_TYPE_RULES = {
    "NONE": "hco_npi IS NULL",
    "FILLED": "old_hco_npi IS NULL",
    "KEPT": "hco_npi = old_hco_npi",
    "REMAPPED": "true",
}
CONFIRMATION_RULES = {
    "REGISTRY": "hco_npi = registry_hco_npi",
    "CLAIMS": "hco_npi = claims_hco_npi",
    "PREVIOUS": "hco_npi IS NOT NULL",
}
SOURCE_LIST_RULES = {
    "TARGET_LIST": "hcp_target",
    "PRIORITY_LIST": "leader",
    "BROAD_LIST": "true",
}
TARGET_MATCH_RULES = {"DIRECT": "direct", "SECONDARY": "NOT direct", "NONE": "true"}


def classify_employer_changes(
    reference: DataFrame,
    accounts: DataFrame,
    entities: DataFrame,
    providers: DataFrame,
    crosswalk: DataFrame,
) -> DataFrame:
    """Classify how each provider's organisation differs from the CRM value, and report the first confirming vendor.

    Vendor NPIs are mapped to primary NPIs before the comparison; CRM NPIs are compared as entered.
    """
    crm_employers = _group_hcp_accounts_by_npi(accounts).agg(
        min_by(blank_to_null("hco_npi"), "account_id").alias("old_hco_npi")
    )
    registry_employers = (
        get_main_affiliations(entities)
        .filter("entity_type = 'HCP'")
        .select("npi", "org_npi")
    )
    claims_employers = (
        filter_individuals(providers).select("npi", "hco_primary_npi").distinct()
    )
    vendor_employers = (
        map_to_primary_npi(employers.toDF("npi", "hco_npi"), crosswalk).toDF(
            "npi", name
        )
        for name, employers in {
            "registry_hco_npi": registry_employers,
            "claims_hco_npi": claims_employers,
        }.items()
    )
    labels = alias_columns(
        change=_first_matching_label(CHANGE_TYPE_RULES),
        confirmed_by=_first_matching_label(CONFIRMATION_RULES),
    )
    joined = left_join_all(reference, "npi", crm_employers, *vendor_employers)
    return joined.select(
        "npi", "old_hco_npi", "hco_npi", "registry_hco_npi", "claims_hco_npi", *labels
    )


def label_targets(
    reference: DataFrame, accounts: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Label each provider's most specific source list, and whether their organisation is a target by primary or secondary NPI."""
    leader_flags = _group_hcp_accounts_by_npi(accounts).agg(
        any_row_matches("is_leader").alias("leader")
    )
    targets = accounts.filter("account_type != 'HCP' AND is_target").select(
        blank_to_null("npi").alias("typed")
    )
    mapped_targets = map_to_primary_npi(
        targets.withColumn("hco_npi", col("typed")), crosswalk
    )
    target_hcos = mapped_targets.groupBy("hco_npi").agg(
        any_row_matches(expr("typed = hco_npi")).alias("direct")
    )
    labels = alias_columns(
        source_list=_first_matching_label(SOURCE_LIST_RULES),
        hco_listed=_first_matching_label(TARGET_MATCH_RULES),
    )
    return join_dimension(
        left_join_all(reference, "npi", leader_flags), target_hcos, "hco_npi"
    ).select("npi", "hco_npi", *labels)


def _first_matching_label(conditions: dict[str, str]) -> Column:
    return case_when(
        (expr(condition), label) for label, condition in conditions.items()
    )


def _group_hcp_accounts_by_npi(accounts: DataFrame) -> GroupedData:
    return accounts.filter("account_type = 'HCP'").groupBy(
        blank_to_null("npi").alias("npi")
    )
