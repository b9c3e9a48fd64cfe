"""Suggest NPIs for people identified only by name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    desc,
    get,
    inline,
    length,
    lit,
    lower,
    split,
    struct,
    when,
)

from claimloom.functions.columns import alias_columns, fill_null
from claimloom.functions.text import blank_to_null, empty_to_null, collapse_spaces
from claimloom.operators.joins import join_dimension
from claimloom.operators.pairs import substring_join
from claimloom.operators.ranking import top_per_key
from claimloom.operators.shaping import union_all
from claimloom.operators.staging import stage
from claimloom.plans.providers.directory import filter_individuals

BOTH_NAMES, LAST_NAME, FIRST_NAME = 3, 2, 1


def filter_people_without_npi(accounts: DataFrame) -> DataFrame:
    return accounts.filter(
        (col("account_type") == "HCP") & blank_to_null("npi").isNull()
    )


def _normalize_name(name_col: str) -> Column:
    return empty_to_null(collapse_spaces(lower(name_col)))


def _distinct_provider_names(providers: DataFrame) -> DataFrame:
    name_cols = alias_columns(
        first_name=_normalize_name("first_name"), last_name=_normalize_name("last_name")
    )
    return filter_individuals(providers).select("npi", *name_cols).distinct()


def _split_name() -> tuple[Column, Column]:
    """Split `account_name` into its first word and the remainder, which is null for a one-word name."""
    parts = split(_normalize_name("account_name"), " ", 2)
    return get(parts, 0), get(parts, 1)


def _name_join_keys(first: Column, last: Column, has_both: Column) -> Column:
    """Generate one (score, first, last) join key per match score, with empty strings for unused name parts."""
    empty = lit("")
    keys_by_score = {
        BOTH_NAMES: (when(has_both, first), last),
        LAST_NAME: (empty, last),
        FIRST_NAME: (first, empty),
    }
    return inline(
        array(
            *[
                struct(alias_columns(score=lit(score), first=a, last=b))
                for score, (a, b) in keys_by_score.items()
            ]
        )
    )


def suggest_npis(people: DataFrame, providers: DataFrame, top_n: int) -> DataFrame:
    """Return up to `top_n` providers per (account_id, account_name). A one-word name can match first or last name.

    Ties are broken by lowest NPI, so only the `top_n` lowest NPIs per name can be suggested. Pruning
    providers to those before the join gives the same result and avoids join fan-out on common names.
    """
    join_keys = ["score", "first", "last"]
    provider_keys = (
        _distinct_provider_names(providers)
        .select("npi", _name_join_keys(col("first_name"), col("last_name"), lit(True)))
        .dropna()
    )

    first, rest = _split_name()
    query_keys = people.select(
        "account_id", _name_join_keys(first, coalesce(rest, first), rest.isNotNull())
    )
    scores = (
        join_dimension(
            query_keys,
            top_per_key(provider_keys, join_keys, ["npi"], top_n).drop("rank"),
            join_keys,
            "inner",
        )
        .groupBy("account_id", "npi")
        .agg(F.max("score").alias("score"))
    )
    return top_per_key(scores, "account_id", [desc("score"), "npi"], top_n).select(
        "account_id", "rank", "npi", "score"
    )


def search_partial_names(
    people: DataFrame, providers: DataFrame, top_n: int
) -> DataFrame:
    """Return up to `top_n` providers whose first and last names contain the person's ('Samantha' matches 'Sam').

    One-word names are matched against first names only. Results are ranked by shortest name, then lowest NPI.
    Providers are indexed by the query substrings they contain, which avoids a cross join between people
    and providers.
    """
    join_keys = ["first", "last"]
    first, rest = _split_name()
    queries = stage(
        people.select(
            "account_id", *alias_columns(first=first, last=fill_null(rest, ""))
        )
    )
    first_name_matches = substring_join(
        _distinct_provider_names(providers),
        "first_name",
        queries.select("first").distinct(),
        "first",
    )
    full_name_matches = substring_join(
        first_name_matches, "last_name", queries.select("last").distinct(), "last"
    )
    order_by = [length(concat_ws("", "first_name", "last_name")), "npi"]
    best_matches = top_per_key(
        union_all([first_name_matches.withColumn("last", lit("")), full_name_matches]),
        join_keys,
        order_by,
        top_n,
    )
    return join_dimension(queries, best_matches, join_keys, "inner").select(
        "account_id", "rank", "npi"
    )
