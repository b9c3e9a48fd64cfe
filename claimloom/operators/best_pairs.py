"""An exact top-k similarity join. A row's threshold rises to its k-th best score so far, which prunes the rest."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnotnull, lit

from claimloom.functions.columns import alias_columns
from claimloom.functions.similarity import TOLERANCE, rounded
from claimloom.operators.joins import anti_join, join_dimension
from claimloom.operators.pairs import (
    CandidateSearch,
    candidate_pairs,
    needs_prefix_index,
)
from claimloom.operators.ranking import first_per_key, top_distinct_per_key
from claimloom.operators.shaping import union_all
from claimloom.operators.staging import stage

FIRST_LOOK_PAIRS = 48
"""How many of a tile's most promising partners, beyond the k that are wanted, are scored to raise the threshold."""


@dataclass(frozen=True)
class PairRanking:
    """What makes a partner better than another.

    `record` are the columns that tell left rows apart. `measures` describe a pair, and the one named `score`, which is
    at most `perfect`, ranks it; on ties the lowest `key` of the right row wins. `search(minimum, floor)` must find all
    pairs that reach `minimum`, an expression on the left row that is never below `floor`, and have a `signature`.
    """

    record: Sequence[str]
    key: str
    measures: Sequence[Column]
    perfect: float
    search: Callable[[Column, float], CandidateSearch]


def best_pairs(
    left: DataFrame,
    right: DataFrame,
    crowded: DataFrame | None,
    ranking: PairRanking,
    floor: float,
    count: int = 1,
) -> DataFrame:
    """The `count` best partners of each left record in any of its blocks: record, key, measures and `rank`.

    Only scores from `floor` on count, or from a record's own higher `minimum`, if `left` has that column. Both sides
    have a `block`, and `crowded` holds their `crowded_blocks`, which are searched in up to three passes:

    1. If a block is large enough for a prefix index, near-perfect partners are sought first, for which that index is
       most selective. No looser pair can beat them, so a record that has enough of them is done.
    2. Every other record is scored against the partners whose signatures promise most.
    3. Where that passed over a partner who could still beat the record's last place, it is searched again with that
       place's score as its threshold.
    """
    record = list(ranking.record)
    if "minimum" not in left.columns:
        left = left.withColumn("minimum", lit(float(floor)))

    def scored(
        rows: DataFrame, least: float, best_per_tile: int | None = None
    ) -> DataFrame:
        search = ranking.search(greatest("minimum", lit(least)), least)
        search = replace(
            search, signature=replace(search.signature, best_per_tile=best_per_tile)
        )
        pairs = candidate_pairs(rows, right, "block", search, crowded).filter(
            isnotnull("unseen") | search.keep
        )
        return pairs.select(
            *record, ranking.key, *ranking.measures, "minimum", "unseen"
        )

    def best(pairs: DataFrame, least: float = floor) -> DataFrame:
        pairs = pairs.drop("unseen")
        order = [rounded("score").desc(), ranking.key]
        if count == 1:
            ranked = first_per_key(pairs, record, order).withColumn("rank", lit(1))
        else:
            ranked = top_distinct_per_key(pairs, record, order, count)
        return ranked.filter(
            rounded("score") >= rounded(greatest("minimum", lit(least)))
        ).drop("minimum")

    if crowded is None:
        return best(scored(left, floor))
    settled = []
    if needs_prefix_index(crowded, ranking.search(lit(floor), floor)):
        near_perfect = (floor + 2 * ranking.perfect) / 3
        close = stage(best(scored(left, near_perfect), near_perfect))
        done = close.filter(col("rank") == count).select(*record)
        settled.append(join_dimension(close, done, record, "semi"))
        left = stage(anti_join(left, done, record))

    promising = stage(scored(left, floor, count + FIRST_LOOK_PAIRS))
    leading = stage(best(promising))
    reopened = stage(
        _get_raised_thresholds(promising, leading.filter(col("rank") == count), record)
    )
    if reopened.isEmpty():
        return union_all([*settled, leading])
    again = stage(join_dimension(left.drop("minimum"), reopened, record, "inner"))
    return union_all(
        [*settled, anti_join(leading, reopened, record), best(scored(again, floor))]
    )


def _get_raised_thresholds(
    pairs: DataFrame, last_places: DataFrame, record: list[str]
) -> DataFrame:
    """The records with an unseen partner that may still matter, and the `minimum` that it would have to reach."""
    passed_over = (
        pairs.filter("unseen IS NOT NULL")
        .groupBy(*record, "minimum")
        .agg(*alias_columns(unseen="max(unseen)"))
    )
    raised = passed_over.join(last_places, record, "left").select(
        *record,
        *alias_columns(minimum="greatest(minimum, score)", hope="minimum + unseen")
    )
    return raised.filter(col("hope") >= col("minimum") - TOLERANCE).drop("hope")
