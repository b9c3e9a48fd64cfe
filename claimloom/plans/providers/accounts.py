"""Transformations of the CRM account list, which the field team maintains manually."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from claimloom.functions.arrays import (
    array_min_by,
    array_exists,
    date_desc_nulls_last_key,
)
from claimloom.functions.columns import alias_columns
from claimloom.functions.dates import DateRange
from claimloom.functions.labels import case_when
from claimloom.functions.text import blank_to_null, normalise_zip5
from claimloom.operators.joins import join_dimension
from claimloom.plans.providers.directory import organizations
from claimloom.plans.providers.territories import with_territory
from claimloom.study import Study


def get_best_tiers(accounts: DataFrame, npi_alias: str) -> DataFrame:
    """Return the best (minimum) account `tier` per NPI, with the NPI column renamed to `npi_alias`."""
    return (
        accounts.filter("tier IS NOT NULL")
        .groupBy(col("npi").alias(npi_alias))
        .agg(F.min("tier").alias("tier"))
    )


def with_contact_flags(accounts: DataFrame, study: Study) -> DataFrame:
    """Flag accounts that were called in the engagement window (`engaged`) or ever surveyed (`profiled`)."""
    engagement_window = DateRange(study.engagement_start, study.engagement_end)
    return accounts.withColumns(
        {
            "npi": blank_to_null("npi"),
            "engaged": array_exists(
                "calls", lambda call: engagement_window.holds(call["call_date"])
            ),
            "profiled": array_exists(
                "survey_targets", lambda target: target["target_id"].isNotNull()
            ),
        }
    )


def build_account_engagement(
    accounts: DataFrame, providers: DataFrame, territories: DataFrame, study: Study
) -> DataFrame:
    """Return each account's territory, contact flags and latest survey, flagging called NPIs not in the directory."""
    audit_window = DateRange(study.call_audit_start, study.call_audit_end)
    latest_survey = array_min_by(
        "survey_targets",
        lambda target: target["target_id"].isNotNull()
        & target["modified_at"].isNotNull(),
        lambda target: [
            date_desc_nulls_last_key(target["modified_at"]),
            target["target_id"],
        ],
    )
    has_submitted_call = array_exists(
        "calls",
        lambda call: (call["status"] == "submitted")
        & (call["attendee_type"] == "person")
        & audit_window.holds(call["call_date"]),
    )
    provider_type = when(col("account_type") == "HCP", "INDIVIDUAL").otherwise(
        "ORGANIZATION"
    )
    flagged = with_contact_flags(accounts, study).select(
        "account_id",
        "npi",
        "zip",
        "engaged",
        "profiled",
        *alias_columns(
            survey=latest_survey, met=has_submitted_call, provider_type=provider_type
        ),
    )
    provider_lookup = providers.select(
        "npi", "provider_type", *alias_columns(listed_zip="zip", listed=lit(True))
    ).distinct()
    with_zip = join_dimension(
        flagged, provider_lookup, ["npi", "provider_type"]
    ).withColumn("zip", coalesce(normalise_zip5("zip"), normalise_zip5("listed_zip")))
    return with_territory(with_zip, col("zip"), territories).select(
        "account_id",
        "npi",
        "zip",
        "territory_id",
        "engaged",
        "profiled",
        *alias_columns(
            latest_target_id="survey.target_id",
            surveyed_at="survey.modified_at",
            called_unlisted=expr("met AND npi IS NOT NULL AND listed IS NULL"),
        ),
    )


def resolve_employer_names(accounts: DataFrame, providers: DataFrame) -> DataFrame:
    """Return one name per employer in the CRM, preferring the claims feed's name when accounts conflict."""
    crm_names = (
        accounts.select(
            alias_columns(
                hco_npi=blank_to_null("hco_npi"), typed=blank_to_null("hco_name")
            )
        )
        .filter("hco_npi IS NOT NULL")
        .distinct()
        .groupBy("hco_npi")
        .agg(*alias_columns(typed=F.min("typed"), variants=count("typed")))
    )
    feed_names = (
        organizations(providers)
        .select(alias_columns(hco_npi="npi", listed="organization_name"))
        .distinct()
    )
    use_feed_name = expr("variants > 1 AND listed IS NOT NULL")
    return crm_names.join(feed_names, "hco_npi", "left").select(
        alias_columns(
            hco_npi="hco_npi",
            name=when(use_feed_name, col("listed")).otherwise(col("typed")),
            source=case_when([(use_feed_name, "CLAIMS"), (col("variants") > 0, "CRM")]),
            variants="variants",
        )
    )
