"""Feed profiling: distinct entity counts, overlap between feeds, and referential integrity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    grouping,
    inline,
    lit,
    struct,
    when,
)

from claimloom.functions.aggregates import any_row_matches, sum_if
from claimloom.functions.columns import alias_columns
from claimloom.functions.dates import DateRange
from claimloom.operators.joins import with_membership_flag
from claimloom.operators.shaping import fill_grid, build_grid, union_all
from claimloom.plans.claims.evidence import has_label
from claimloom.plans.claims.feeds import CLAIM_KEY, FEEDS, is_medical
from claimloom.plans.providers.directory import organizations

FOREIGN_KEYS = {
    "patient": "patient_id",
    "provider": "npi",
    "plan": "plan_id",
    "payer": "plan_id",
}


def count_distinct_entities(events: DataFrame, providers: DataFrame) -> DataFrame:
    """Compute exact distinct counts of patients, providers and organisations, per feed and combined, in one scan.

    A medical billing NPI only counts as an organisation if the directory lists it as one.
    """
    entity_keys = {"patients": "patient_id", "hcps": "npi", "hcos": "org_npi"}
    entities = events.groupingSets(
        [[key] for key in entity_keys.values()], *entity_keys.values()
    ).agg(
        *alias_columns(
            medical=any_row_matches(is_medical()),
            pharmacy=any_row_matches(~is_medical()),
        )
    )
    entities = with_membership_flag(
        entities,
        organizations(providers).select(alias_columns(org_npi="npi")),
        "org_npi",
        "listed",
    )
    in_medical = expr("medical AND (org_npi IS NULL OR listed)")
    feed_conditions = {
        "medical": in_medical,
        "pharmacy": col("pharmacy"),
        "combined": in_medical | col("pharmacy"),
    }
    feed_counts = [
        struct(
            lit(feed).alias("feed"),
            *[
                count(when(in_feed, col(key))).alias(name)
                for name, key in entity_keys.items()
            ]
        )
        for feed, in_feed in feed_conditions.items()
    ]
    return entities.agg(array(*feed_counts).alias("rows")).select(inline("rows"))


def compute_feed_overlap(evidence: DataFrame, window: DateRange) -> DataFrame:
    """Count legacy-drug patients by whether their treatment appears in the medical feed, the pharmacy feed or both."""
    feed_flags = (
        evidence.filter(has_label("legacy") & window.holds())
        .groupBy("patient_id")
        .agg(
            *alias_columns(
                medical=any_row_matches(is_medical()),
                pharmacy=any_row_matches(~is_medical()),
            )
        )
    )
    segments = {
        "medical_only": "NOT pharmacy",
        "pharmacy_only": "NOT medical",
        "both": "medical AND pharmacy",
    }
    counts = feed_flags.agg(
        *[
            count_if(expr(condition)).alias(segment)
            for segment, condition in segments.items()
        ]
    )
    return counts.unpivot([], list(segments), "segment", "patients")


def check_referential_integrity(
    events: DataFrame, patients: DataFrame, providers: DataFrame, plans: DataFrame
) -> DataFrame:
    """Count events per feed and foreign key by whether the key is null, matched in its dimension, or unmatched.

    Events are pre-aggregated by key, so only distinct keys are joined to the dimensions.
    """
    keys = sorted(set(FOREIGN_KEYS.values()))
    key_counts = (
        events.select(*CLAIM_KEY, *keys)
        .distinct()
        .groupingSets([["feed", key] for key in keys], "feed", *keys)
        .agg(
            count("*").alias("events"),
            array(
                *[
                    when(grouping(key) == 0, dimension)
                    for dimension, key in FOREIGN_KEYS.items()
                ]
            ).alias("links"),
        )
        .select(
            "feed",
            "events",
            coalesce(*[col(key).cast("string") for key in keys]).alias("key"),
            explode(array_compact("links")).alias("link"),
        )
    )
    dimensions = {
        "patient": patients,
        "provider": providers,
        "plan": plans,
        "payer": plans.filter("payer_id IS NOT NULL"),
    }
    dimension_keys = union_all(
        dimensions[dimension].select(
            alias_columns(link=lit(dimension), key=col(key).cast("string"))
        )
        for dimension, key in FOREIGN_KEYS.items()
    )
    outcomes = {
        "null_keys": "key IS NULL",
        "matched": "found",
        "unmatched": "key IS NOT NULL AND NOT found",
    }
    counts = (
        with_membership_flag(key_counts, dimension_keys, ["link", "key"], "found")
        .groupBy("feed", "link")
        .agg(
            *[
                sum_if("events", expr(condition)).alias(outcome)
                for outcome, condition in outcomes.items()
            ]
        )
    )
    return fill_grid(
        build_grid(events.sparkSession, feed=FEEDS, link=FOREIGN_KEYS), counts
    )
