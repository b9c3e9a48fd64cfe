"""Match CRM accounts to organisations from another source, blocking on ZIP or name prefix.

Records with the same name, address and ZIP get the same score, so both sides are deduplicated
first to avoid repeating comparisons.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    least,
    lit,
    substring,
    when,
)

from claimloom.functions.columns import alias_columns, fill_null
from claimloom.functions.similarity import rounded
from claimloom.operators.best_pairs import PairRanking, best_pairs
from claimloom.operators.joins import join_dimension
from claimloom.operators.pairs import CandidateSearch, find_large_blocks, similar_pairs
from claimloom.operators.ranking import top_distinct_per_key, top_per_key
from claimloom.operators.staging import (
    stage,
    run_concurrently,
    repartition_for_parallelism,
)
from claimloom.plans.matching.comparison import (
    EditComparison,
    TokenSetComparison,
    alias_right_side,
)

MATCH_COLUMNS = ["clean_name", "clean_address", "zip"]
NAME_PREFIX_LENGTH = 6
TOKEN_SET_WEIGHTS = {"clean_name": 0.6, "clean_address": 0.4}


def _zip_blocking_key() -> Column:
    return when(col("zip") != "", concat(lit("zip "), "zip"))


def _name_prefix_blocking_key() -> Column:
    return concat(lit("name "), substring("clean_name", 1, NAME_PREFIX_LENGTH))


def _explode_blocking_keys(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "block",
        explode(array_compact(array(_zip_blocking_key(), _name_prefix_blocking_key()))),
    )


def _prepare_match_inputs(
    accounts: DataFrame,
    targets: DataFrame,
    key_col: str,
    prepare: Callable[[DataFrame], DataFrame],
    copies: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the accounts with a non-empty name, their distinct records, and the deduplicated targets.

    For each distinct target record, the `copies` rows with the lowest `key_col` are kept.
    """

    def prepare_and_stage(df: DataFrame) -> DataFrame:
        named_df = df.filter("clean_name != ''").fillna("", ["zip"])
        return stage(prepare(repartition_for_parallelism(named_df)))

    deduped_targets = top_per_key(targets, MATCH_COLUMNS, [key_col], copies).drop(
        "rank"
    )
    accounts, targets = run_concurrently(
        accounts.sparkSession,
        partial(prepare_and_stage, accounts),
        partial(prepare_and_stage, deduped_targets),
    )
    records = repartition_for_parallelism(accounts.drop("account_id").distinct())
    return accounts.select("account_id", *MATCH_COLUMNS), records, targets


def _join_matches_to_accounts(
    accounts: DataFrame, matches: DataFrame, *columns: str
) -> DataFrame:
    """Join the matches for each distinct record back to all accounts that share it."""
    return join_dimension(accounts, matches, MATCH_COLUMNS, "inner").select(
        "account_id", *columns
    )


def match_by_edit_similarity(
    accounts: DataFrame, entities: DataFrame, threshold: float, top_n: int
) -> DataFrame:
    """Return up to `top_n` entities per account, ranked by edit similarity.

    The name must meet `threshold`, as must the address when both records have one.
    Accounts without a ZIP are blocked on name prefix instead.
    """
    name_comparison = EditComparison({"clean_name": 1.0})
    accounts, records, targets = _prepare_match_inputs(
        accounts, entities, "entity_id", name_comparison.prepare, copies=top_n
    )
    left = records.withColumn(
        "block", coalesce(_zip_blocking_key(), _name_prefix_blocking_key())
    )
    right = alias_right_side(_explode_blocking_keys(targets), "entity_id", "block")

    name_score = name_comparison.field_score("clean_name")
    both_have_address = expr("clean_address != '' AND other_clean_address != ''")
    address_score = when(
        both_have_address, name_comparison.field_score("clean_address")
    )
    search = name_comparison.search(lit(threshold))
    search = replace(
        search,
        keep=search.keep & (rounded(least(name_score, address_score)) >= threshold),
    )

    pairs = similar_pairs(
        left, right, "block", search, find_large_blocks(left, right, "block")
    )
    scored_pairs = pairs.select(
        *MATCH_COLUMNS,
        "entity_id",
        *alias_columns(name_score=name_score, address_score=address_score)
    )
    order_by = [desc("name_score"), fill_null("address_score", 0.0).desc(), "entity_id"]
    best_matches = top_distinct_per_key(scored_pairs, MATCH_COLUMNS, order_by, top_n)
    return _join_matches_to_accounts(
        accounts, best_matches, "rank", "entity_id", "name_score", "address_score"
    )


def match_by_weighted_score(
    accounts: DataFrame,
    providers: DataFrame,
    threshold: float,
    name_weight: float,
    address_weight: float,
    zip_weight: float,
) -> DataFrame:
    """Return each account's best provider with the same ZIP or name prefix, if it scores above `threshold`."""
    comparison = EditComparison(
        {"clean_name": name_weight, "clean_address": address_weight}
    )
    accounts, records, targets = _prepare_match_inputs(
        accounts, providers, "npi", comparison.prepare, copies=1
    )
    left = _explode_blocking_keys(records)
    right = alias_right_side(_explode_blocking_keys(targets), "npi", "block")

    def build_search(min_score: Column, _floor: float) -> CandidateSearch:
        """Apply the ZIP weight only in ZIP blocks, since those already cover every same-ZIP pair."""
        return comparison.search(
            when(col("block") == _zip_blocking_key(), min_score - zip_weight).otherwise(
                min_score
            )
        )

    same_zip = expr("zip != '' AND zip = other_zip")
    score_cols = alias_columns(
        score=comparison.score() + when(same_zip, zip_weight).otherwise(0.0),
        same_zip=same_zip,
    )
    ranking = PairRanking(
        MATCH_COLUMNS,
        "npi",
        score_cols,
        name_weight + address_weight + zip_weight,
        build_search,
    )
    best_matches = best_pairs(
        left, right, find_large_blocks(left, right, "block"), ranking, threshold
    )
    return _join_matches_to_accounts(
        accounts,
        best_matches.filter(rounded("score") > threshold),
        "npi",
        "score",
        "same_zip",
    )


def match_by_token_sets(
    accounts: DataFrame, entities: DataFrame, threshold: float
) -> DataFrame:
    """Return each account's best entity in the same ZIP by token-set similarity of name and address."""
    comparison = TokenSetComparison(TOKEN_SET_WEIGHTS)
    blocked_dfs = [
        df.filter("zip IS NOT NULL").withColumn("block", col("zip"))
        for df in (accounts, entities)
    ]
    accounts, records, targets = _prepare_match_inputs(
        *blocked_dfs, "entity_id", comparison.prepare, copies=1
    )
    right = alias_right_side(targets, "entity_id", "block")
    ranking = PairRanking(
        MATCH_COLUMNS,
        "entity_id",
        alias_columns(score=comparison.score()),
        100,
        comparison.search,
    )
    best_matches = best_pairs(
        records, right, find_large_blocks(records, right, "block"), ranking, threshold
    )
    return _join_matches_to_accounts(accounts, best_matches, "entity_id", "score")
