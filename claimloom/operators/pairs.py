"""Many-to-many joins for record matching. Results are never truncated, and skewed keys are split across tasks."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    posexplode,
    position,
    sequence,
    struct,
    substr,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from claimloom.functions.aggregates import total
from claimloom.functions.columns import alias_columns, fill_null
from claimloom.functions.similarity import TOLERANCE
from claimloom.operators.joins import (
    Keys,
    anti_join,
    semi_join,
    to_key_list,
    join_dimension,
    with_group_aggregates,
)
from claimloom.operators.shaping import union_all
from claimloom.operators.signature_join import SignatureFilter, signature_join
from claimloom.operators.staging import fits_one_task, stage, get_task_count_for_size
from claimloom.operators.tiles import SIDES, into_tiles, key_sizes

SMALL_BLOCK_ROWS = 128
TILE_ROWS = 1024
ANCHOR_WIDTH = 4

_WILDCARD_TOKEN = ""
# Comparing signatures against this many right rows costs about as much as generating and testing one pair.
_SIGNATURES_PER_PAIR = 32


@dataclass(frozen=True)
class CandidateSearch:
    """Match criteria in a form that an inverted index can search without false negatives.

    Each of `probes` is an array of (token, loss) on the left row, and `tokens` is an array on the right
    row. Each probe array must independently guarantee that, for any pair that `keep` needs to see, either the
    rows share a token with loss 0, or the left tokens missing from the right row have a total loss of at most
    `budget`. A row with a negative budget therefore has no matches.

    The right row's zero-loss tokens are its `anchors`, which are also arrays of (token, loss). For a left row that
    matches through one of these arrays, the array's tokens missing from that row must have a total loss of at most 1.

    With a loose threshold, a row may have no sufficiently selective probes. It is then compared with its whole block,
    unless there is a `signature` filter, which must not produce false negatives.
    """

    probes: Sequence[Column]
    tokens: Column
    budget: Column
    keep: Column
    anchors: Sequence[Column] = ()
    signature: SignatureFilter | None = None


def build_probes(tokens: Column, loss: Column) -> Column:
    return transform(
        tokens, lambda token: struct(alias_columns(token=token, loss=loss))
    )


def find_large_blocks(
    left: DataFrame,
    right: DataFrame,
    block: str,
    small_block_rows: int = SMALL_BLOCK_ROWS,
) -> DataFrame | None:
    """Return the `key_sizes` of blocks that exceed `small_block_rows` on both sides, or None if there are none."""
    large_blocks = key_sizes(left, right, block).filter(
        least(*SIDES) > small_block_rows
    )
    return None if large_blocks.isEmpty() else stage(large_blocks)


def needs_prefix_index(crowded: DataFrame, search: CandidateSearch) -> bool:
    """Return whether the large blocks require a prefix index.

    If one side of every block fits in a tile, a signature join alone is linear in the size of the other side.
    """
    return (
        search.signature is None
        or not crowded.filter(least(*SIDES) > search.signature.tile_rows).isEmpty()
    )


def similar_pairs(
    left: DataFrame,
    right: DataFrame,
    block: str,
    search: CandidateSearch,
    crowded: DataFrame | None,
) -> DataFrame:
    """Return pairs of distinct left and right rows that share `block` and pass `search.keep`; pairs may repeat.

    Blocks with one small side are compared exhaustively, which is linear in the size of the other side.
    The large blocks in `crowded` are searched through an inverted index with an exact prefix filter
    (Chaudhuri et al., 2006), or by signatures. Both inputs are read several times and should be cheap to read.

    Rank or stage the result before filtering it: otherwise Spark pushes the later filter down ahead of `keep`.
    """
    return (
        candidate_pairs(left, right, block, search, crowded)
        .filter(search.keep)
        .drop("unseen")
    )


def candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    block: str,
    search: CandidateSearch,
    crowded: DataFrame | None,
) -> DataFrame:
    """Return the candidates for `similar_pairs` before `search.keep` is applied, with `unseen` from `signature_join`."""
    left = left.filter(search.budget >= -TOLERANCE)
    if crowded is None:
        return join_dimension(left, right, block, "inner").withColumn(
            "unseen", lit(None).cast("double")
        )
    candidate_dfs = [
        candidate_pairs(anti_join(left, crowded, block), right, block, search, None)
    ]
    left, right = (semi_join(df, crowded, block) for df in (left, right))
    if needs_prefix_index(crowded, search):
        index_pairs, left = _build_prefix_index(left, right, block, search)
        candidate_dfs.append(index_pairs)
    if search.signature:
        candidate_dfs.append(signature_join(left, right, block, search.signature))
    return union_all(candidate_dfs)


def _build_prefix_index(
    left: DataFrame, right: DataFrame, block: str, search: CandidateSearch
) -> tuple[DataFrame, DataFrame]:
    """Index the right rows and probe with each left row's rarest tokens, enough that any match must share one.

    Each left row uses the probe array that yields the fewest candidates. Every right row is also indexed under a
    wildcard token, as a fallback for left rows with no selective tokens. If the search has a signature filter, those
    left rows are not joined but returned alongside the pairs.
    """
    index_key = xxhash64(block, "token")
    postings = right.withColumn(
        "token", explode(array_union(search.tokens, lit([_WILDCARD_TOKEN])))
    )
    if search.anchors:
        postings = postings.unionByName(
            _index_by_rarest_anchors(right, block, search.anchors)
        )
    postings = postings.withColumn("_key", index_key).drop("token")
    probes = _explode_tokens(
        left,
        [build_probes(lit([_WILDCARD_TOKEN]), loss=lit(float("inf"))), *search.probes],
    )

    probe_window = Window.partitionBy(*left.columns, "way")
    budget = search.budget + TOLERANCE
    probe_cost = F.sum(expr("IF(needed, count, 0)")).over(probe_window)
    if search.signature:
        probe_cost /= when(col("way") == 0, _SIGNATURES_PER_PAIR).otherwise(1)
    selected_probes = stage(
        join_dimension(
            probes.withColumn("_key", index_key),
            postings.groupBy("_key").count(),
            "_key",
        )
        .fillna(0, ["count"])
        .repartition(*left.columns)
        .withColumn("needed", _cumulative_prefix_loss(probe_window) <= budget)
        .withColumn(
            "cost",
            when(
                F.sum("loss").over(probe_window) > budget,
                struct(probe_cost.alias("found"), "way"),
            ),
        )
        .withColumn("cheapest", F.min("cost").over(Window.partitionBy(*left.columns)))
        .filter("cost = cheapest AND needed AND count > 0")
        .select(*left.columns, "_key", "way")
    )
    use_signature = (col("way") == 0) & lit(search.signature is not None)
    pairs = tiled_join(
        selected_probes.filter(~use_signature).drop("way"), postings, [block, "_key"]
    ).drop("_key")
    return pairs, selected_probes.filter(use_signature).select(*left.columns)


def _index_by_rarest_anchors(
    right: DataFrame, block: str, anchors: Sequence[Column]
) -> DataFrame:
    """Index each right row by its rarest anchors, enough that any match must share one."""
    anchor_counts = with_group_aggregates(
        _explode_tokens(right, anchors), [block, "token"], count("*").alias("count")
    )
    in_prefix = (
        _cumulative_prefix_loss(Window.partitionBy(*right.columns, "way"))
        <= 1 + TOLERANCE
    )
    return stage(
        anchor_counts.withColumn("needed", in_prefix)
        .filter("needed")
        .select(*right.columns, "token")
    )


def _explode_tokens(df: DataFrame, token_arrays: Sequence[Column]) -> DataFrame:
    """Explode the arrays into one row per (`token`, `loss`), with the source array's index in `way`."""
    exploded = df.select("*", posexplode(array(*token_arrays)).alias("way", "_tokens"))
    return exploded.select(*df.columns, "way", inline("_tokens"))


def _cumulative_prefix_loss(window: WindowSpec) -> Column:
    ordered_window = window.orderBy(
        try_divide("count", "loss").asc_nulls_first(), "token"
    )
    return fill_null(
        F.sum("loss").over(ordered_window.rowsBetween(Window.unboundedPreceding, -1)),
        0.0,
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Keys, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner-join two DataFrames, splitting high-fan-out keys into tiles of about `tile_rows` squared pairs.

    Adaptive query execution detects skew by input size, so it misses keys whose few rows produce many pairs.
    For the same reason, the pairs are counted up front to determine the number of partitions.
    """
    keys = to_key_list(on)
    sizes = key_sizes(left, right, keys).dropna(subset=keys)
    pairs_per_key = col("_left").cast("double") * col("_right")
    num_pairs, num_input_rows = map(
        int,
        sizes.agg(total(pairs_per_key), total(col("_left") + col("_right"))).first(),
    )
    if num_pairs <= tile_rows**2 and fits_one_task(num_pairs):
        return join_dimension(left, right, keys, "inner")
    # An unmatched key produces no pairs, but its rows are still shuffled.
    hot_keys = sizes.withColumns(
        {side: greatest(side, lit(1)) for side in SIDES}
    ).filter(pairs_per_key > tile_rows**2)
    tile_keys = [*keys, *SIDES]
    num_partitions = get_task_count_for_size(
        left.sparkSession, max(num_pairs, num_input_rows)
    )
    left, right = (
        df.repartition(num_partitions, *tile_keys)
        for df in into_tiles(left, right, hot_keys, tile_rows)
    )
    return left.join(right.hint("merge"), tile_keys).drop(*SIDES)


def substring_join(
    texts: DataFrame, text_col: str, substrings: DataFrame, substring_col: str
) -> DataFrame:
    """Join each text to the non-empty substrings it contains, once per substring, using an equi-join.

    The join key is a short prefix of the substring, matched against the text's n-grams of the same length.
    """
    prefixes = substrings.filter(col(substring_col) != "").withColumn(
        "_anchor", substring(substring_col, 1, ANCHOR_WIDTH)
    )
    prefix_lengths = prefixes.agg(collect_set(length("_anchor"))).scalar()
    start_positions = sequence(lit(1), length(text_col) - col("_width") + 1)
    ngrams = (
        texts.withColumn("_widths", prefix_lengths)
        .withColumn("_width", explode("_widths"))
        .filter(length(text_col) >= col("_width"))
        .withColumn("_start", explode(start_positions))
        .withColumn("_anchor", substr(text_col, "_start", "_width"))
    )
    is_first_occurrence = position(substring_col, text_col) == col("_start")
    return (
        join_dimension(ngrams, prefixes, "_anchor", "inner")
        .filter(is_first_occurrence)
        .drop("_widths", "_width", "_start", "_anchor")
    )
