"""Match organisations to reference health systems by name or alias, without a blocking key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    contains,
    desc,
    length,
    lit,
    lower,
    min_by,
    regexp_replace,
    row_number,
)

from claimloom.functions.columns import is_true, alias_columns, fill_null
from claimloom.functions.similarity import rounded
from claimloom.functions.text import collapse_spaces
from claimloom.operators.best_pairs import PairRanking, best_pairs
from claimloom.operators.joins import left_join_all, semi_join, join_dimension
from claimloom.operators.pairs import substring_join, similar_pairs
from claimloom.operators.ranking import first_per_key, mode_per_key, top_per_key
from claimloom.operators.staging import (
    stage,
    run_concurrently,
    repartition_for_parallelism,
)
from claimloom.operators.tiles import key_sizes
from claimloom.plans.matching.comparison import TokenSetComparison, alias_right_side
from claimloom.plans.providers.directory import organizations

NAME_WEIGHT, ADDRESS_WEIGHT = 0.65, 0.35

_SITE_KEY = ["clean_name", "clean_address"]
_NAME_COMPARISON = TokenSetComparison({"clean_name": 1.0})
_SITE_COMPARISON = TokenSetComparison(
    {"clean_name": NAME_WEIGHT, "clean_address": ADDRESS_WEIGHT}
)


def _prepare_single_block(
    comparison: TokenSetComparison, left: DataFrame, right: DataFrame
) -> list[DataFrame]:
    """Prepare both sides as a single block and return them with the block sizes.

    The block is always treated as oversized, which avoids a full cross join.
    """

    def prepare_side(df: DataFrame) -> DataFrame:
        return stage(
            comparison.prepare(repartition_for_parallelism(df)).withColumn(
                "block", lit(0)
            )
        )

    left, right = run_concurrently(
        left.sparkSession,
        lambda: prepare_side(left),
        lambda: alias_right_side(prepare_side(right), "block"),
    )
    return [left, right, stage(key_sizes(left, right, "block"))]


def _top_name_matches(
    names: DataFrame, candidates: DataFrame, key: str, min_score: float, top_n: int
) -> DataFrame:
    """Return the `key`, `score` and `rank` of the `top_n` most similar candidates for each distinct clean name."""
    ranking = PairRanking(
        ["clean_name"],
        f"other_{key}",
        alias_columns(score=_NAME_COMPARISON.score()),
        100,
        _NAME_COMPARISON.search,
    )
    return best_pairs(
        *_prepare_single_block(_NAME_COMPARISON, names, candidates),
        ranking,
        min_score,
        top_n,
    )


def assign_systems(
    providers: DataFrame, systems: DataFrame, threshold: float, shortlist_size: int
) -> DataFrame:
    """Assign each organisation a health system by shortlisting on name, then rescoring on name and address.

    For efficiency, the two steps run in reverse order. Few pairs reach the threshold on the combined score, so
    shortlists are built only for the names in those pairs, and only down to their lowest name score.
    """
    providers = stage(providers.filter("clean_name != ''"))
    # Entries with the same name tie on name score and rank by entry_id, so only the earliest can be shortlisted.
    systems = stage(
        top_per_key(systems, "clean_name", ["entry_id"], shortlist_size).drop("rank")
    )
    provider_sites, system_sites, block_sizes = _prepare_single_block(
        _SITE_COMPARISON, providers.select(*_SITE_KEY).distinct(), systems
    )
    pairs = similar_pairs(
        provider_sites,
        system_sites,
        "block",
        _SITE_COMPARISON.search(lit(threshold), threshold),
        block_sizes,
    )
    match_columns = alias_columns(
        parent_name="other_code",
        score=_SITE_COMPARISON.score(),
        name_score=_NAME_COMPARISON.score(),
    )
    qualified = stage(
        pairs.select(*_SITE_KEY, "other_entry_id", *match_columns)
    ).filter(rounded("score") >= threshold)

    names = qualified.groupBy("clean_name").agg(F.min("name_score").alias("minimum"))
    min_name_score = (threshold - 100 * ADDRESS_WEIGHT) / NAME_WEIGHT
    name_ranks = _top_name_matches(
        names,
        systems.select("entry_id", "clean_name"),
        "entry_id",
        min_name_score,
        shortlist_size,
    ).drop("score")
    shortlisted = join_dimension(
        qualified, name_ranks, ["clean_name", "other_entry_id"], "inner"
    )
    best_matches = first_per_key(
        shortlisted, _SITE_KEY, [rounded("score").desc(), "rank"]
    )
    return join_dimension(providers, best_matches, _SITE_KEY, "inner").select(
        "npi", "parent_name", "score"
    )


def find_systems(
    systems: DataFrame, entities: DataFrame, threshold: float
) -> DataFrame:
    """Find each system's best name match in `entities` (clean_name, name, npi), keeping unmatched systems."""
    entities = stage(entities.filter("clean_name != ''"))
    names, candidates = (
        df.select("clean_name").distinct() for df in (systems, entities)
    )
    best_matches = join_dimension(
        systems,
        _top_name_matches(names, candidates, "clean_name", threshold, 1),
        "clean_name",
        "inner",
    )
    entity_window = Window.partitionBy("other_clean_name").orderBy(
        desc("score"), "entry_id"
    )
    is_top_match = row_number().over(entity_window) == 1
    matches = stage(
        best_matches.select(
            "entry_id",
            "score",
            *alias_columns(clean_name="other_clean_name", is_sole=is_top_match),
        )
    )
    matched_entities = semi_join(entities, matches, "clean_name")
    enriched = left_join_all(
        matches,
        "clean_name",
        *[
            mode_per_key(matched_entities, "clean_name", column)
            for column in ("name", "npi")
        ],
    )
    return systems.join(enriched.drop("clean_name"), "entry_id", "left").select(
        "entry_id",
        *alias_columns(
            query_name="code",
            matched_name="name",
            matched_npi="npi",
            score="score",
            is_sole=is_true("is_sole"),
        ),
    )


def _normalize_text(column: str) -> Column:
    return collapse_spaces(regexp_replace(lower(column), "[^a-z0-9 ]", ""))


def tag_aliases(providers: DataFrame, aliases: DataFrame) -> DataFrame:
    """Find all aliases contained in each organisation's name and flag the longest whole-word match as best."""
    keywords = aliases.groupBy(_normalize_text("code").alias("keyword")).agg(
        *alias_columns(
            entry_id=F.min("entry_id"), system_name=min_by("label", "entry_id")
        )
    )
    names = (
        organizations(providers)
        .select("npi", _normalize_text("organization_name").alias("name"))
        .distinct()
    )
    space = lit(" ")
    rank_window = Window.partitionBy("npi").orderBy(
        desc("whole_word"), length("keyword").desc(), "entry_id"
    )
    tags = (
        substring_join(names, "name", keywords, "keyword")
        .withColumn(
            "whole_word",
            contains(concat(space, "name", space), concat(space, "keyword", space)),
        )
        .withColumn(
            "is_best", col("whole_word") & (row_number().over(rank_window) == 1)
        )
    )
    return left_join_all(names.select("npi"), "npi", tags).select(
        alias_columns(
            npi="npi",
            keyword=fill_null("keyword", ""),
            system_name="system_name",
            whole_word=is_true("whole_word"),
            is_best=is_true("is_best"),
        )
    )
