"""An exact similarity join of documents in the metric space of Jaccard distances between their shingle sets.

Pivots partition the sets into Voronoi regions. A set is a *home* member of its nearest pivot's region and is
replicated as a *guest* to each region whose boundary window contains it. By the triangle inequality, it cannot have
links in any other region. Spark splits regions recursively until they fit in a task, and the task splits them
further (see `pivot_join`).

A few random pivots cannot separate unrelated documents, which are all at distance 1 from each other.
The first level therefore uses many pivots, and each set finds the relevant ones by its rare shingles (see `shingles`).
"""

from collections.abc import Iterator
from contextlib import ExitStack
from fractions import Fraction
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_min,
    array_position,
    array_sort,
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    every,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_keys,
    monotonically_increasing_id,
    posexplode_outer,
    struct,
    transform,
    when,
    xxhash64,
)

from claimloom.functions.columns import alias_columns, fill_null
from claimloom.llm.links import LINK_SUMMARY_SCHEMA, assign_components
from claimloom.llm.pivot_join import (
    MAX_REMAINING_WORK_RATIO,
    NUM_PIVOTS,
    in_window,
    join_tile,
    outer_region_radius,
)
from claimloom.llm.shingles import (
    JaccardThreshold,
    assign_initial_pivots,
    filter_link_candidates,
    compute_shingle_sets,
)
from claimloom.llm.tasks import Columns, cast_id_to_long, map_groups
from claimloom.operators.joins import anti_join, semi_join, join_dimension
from claimloom.operators.ranking import first_per_key, top_per_key
from claimloom.operators.shaping import union_all
from claimloom.operators.staging import stage, temporary_stage

_MAX_BROADCAST_IDS = 2_000_000
_BLOCK_SETS = 2048
_SMALL_BLOCK_SETS = 64
# Fraction of the hash range searched for shingles unique to a set, as a multiple of the distance threshold.
_SCREENING_DISTANCE_FACTOR = 1.6


def jaccard_join(
    documents: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    count_links: bool = True,
    block_shingles: int = 1 << 20,
) -> DataFrame:
    """Link (doc_id, text) rows whose sets of `width`-word shingles have a Jaccard similarity of at least `similarity`.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest id in the connected component) and,
    with `count_links`, n_links (number of other directly linked rows). Counting links requires comparing all near
    duplicates of a text pairwise. Without it, those that link to their pivot need only that one comparison.

    A-Z are lowercased, a text shorter than `width` words is one shingle, and shingles are identified by a 64-bit hash.
    A row with no words or a null id has no links. Duplicate rows link to each other and get the same result. Other
    columns are ignored, and empty input produces empty output. A task holds about twice `block_shingles` shingles,
    or a single larger set: a very long text is shingled in chunks and uses about seven times its size in memory.
    """
    if not 0 < similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1.")
    threshold = JaccardThreshold(Fraction(similarity).limit_denominator(1_000_000))
    digests_df, nodes, candidates = _screen_candidates(documents, width, threshold)
    with temporary_stage(
        _compute_full_shingle_sets(documents, candidates, width)
    ) as sets:
        link_summaries = join_regions(
            sets.join(assign_initial_pivots(sets, threshold), "node"),
            threshold,
            count_links,
            block_shingles,
        )
    linked_df = join_dimension(
        digests_df, assign_components(nodes, link_summaries), "digest"
    )
    result_cols = alias_columns(
        n_shingles="size", component_id=coalesce("component_id", "doc_id")
    )
    return linked_df.select(
        "doc_id",
        *result_cols,
        *(alias_columns(n_links=fill_null("n_links", 0)) if count_links else []),
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each `jaccard_join` component, preserving all columns.

    An id is kept if it is the smallest in the component of any of its rows, and rows with a null id are kept.
    Rows with the same id and text are deduplicated.
    """
    linked_df = jaccard_join(documents, width, similarity, count_links=False)
    duplicate_flags = linked_df.groupBy("doc_id").agg(
        every(col("component_id") < col("doc_id")).alias("beaten")
    )
    canonical_df = documents.join(
        stage(duplicate_flags.filter("beaten").select("doc_id")), "doc_id", "anti"
    )
    keyed_df = canonical_df.select(
        "doc_id", *alias_columns(hash=xxhash64("text"), row=struct(documents["*"]))
    )
    return first_per_key(keyed_df, ["doc_id", "hash"], ["hash"]).select("row.*")


def _screen_candidates(
    documents: DataFrame, width: int, threshold: JaccardThreshold
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the digest of each row, one node per distinct shingle set, and the candidate nodes that may have links."""
    sample_fraction = min(_SCREENING_DISTANCE_FACTOR * threshold.distance, 1)
    with temporary_stage(
        compute_shingle_sets(documents, width, sample_fraction).withColumn(
            "node", monotonically_increasing_id()
        )
    ) as sets:
        sets = sets.withColumn(
            "digest", expr("IF(size > 0 AND doc_id IS NOT NULL, digest, NULL)")
        )
        sets_by_digest = sets.filter("digest IS NOT NULL").groupBy("digest")
        nodes = stage(
            sets_by_digest.agg(
                *alias_columns(
                    node="min(node)", copies="count(*)", first_id="min(doc_id)"
                )
            )
        )
        distinct_sets = nodes.join(sets.select("node", "size", "shingles"), "node")
        return (
            stage(sets.select("doc_id", "size", "digest")),
            nodes,
            stage(filter_link_candidates(distinct_sets, threshold)),
        )


def _compute_full_shingle_sets(
    documents: DataFrame, nodes: DataFrame, width: int
) -> DataFrame:
    """Return (node, copies, shingles), computed from one representative document per node."""
    doc_ids = nodes.select(alias_columns(doc_id="first_id"))
    if doc_ids.count() <= _MAX_BROADCAST_IDS:
        doc_ids = broadcast(doc_ids)
    texts = documents.select(cast_id_to_long(), "text").join(doc_ids, "doc_id", "semi")
    sets = first_per_key(compute_shingle_sets(texts, width), "digest", ["doc_id"])
    return sets.join(nodes.select("digest", "node", "copies"), "digest").select(
        "node", "copies", "shingles"
    )


def join_regions(
    sets: DataFrame, threshold: JaccardThreshold, count_links: bool, block_shingles: int
) -> DataFrame:
    """Return links between (node, copies, shingles, pivots) rows sharing a pivot, as staged `LINK_SUMMARY_SCHEMA` rows.

    Guests are never compared with each other. A set whose overlap is so low that it could only link to a smaller
    set starts as a guest, so the many documents generated from one template need no comparisons.
    """
    members = sets.withColumn("size", F.size("shingles")).select(
        "*", explode("pivots").alias("region", "overlap")
    )
    with ExitStack() as exit_stack:
        if count_links:
            members, pivot_links = (
                exit_stack.enter_context(
                    temporary_stage(_assign_home_regions(members, threshold))
                ),
                [],
            )
        else:
            pivot_comparisons = exit_stack.enter_context(
                temporary_stage(_compare_with_pivots(members, threshold))
            )
            members = _mark_unsettled_homes(pivot_comparisons, threshold)
            pivot_links = [
                pivot_comparisons.filter("settled").select(
                    "node", *alias_columns(root="region", links="0L")
                )
            ]
        regions = union_all(
            list(_refine_regions(members, threshold, block_shingles, exit_stack))
        )
        return stage(union_all([*pivot_links, _join_tiles(regions, threshold)]))


def _assign_home_regions(members: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Add the `home` flag and each set's `earlier` regions, so a pair is counted only in its first shared region."""
    max_partner_size = threshold.largest_partner(
        "size", "array_max(map_values(pivots))"
    )
    earlier_regions = F.filter(
        map_keys("pivots"), lambda region_id: region_id < col("region")
    )
    return members.withColumns(
        {"home": max_partner_size >= col("size"), "earlier": earlier_regions}
    ).drop("pivots")


def _compare_with_pivots(members: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return the non-pivot members, with `settled` indicating whether each links to its region's pivot."""
    pivots = members.filter("node = region").select(
        "region", col("shingles").alias("pivot")
    )
    overlap = F.size(array_intersect("shingles", "pivot")).cast("long")
    non_pivots = join_dimension(
        members.filter("node != region").drop("pivots"), pivots, "region"
    )
    return non_pivots.withColumn(
        "settled", threshold.is_met(overlap, col("size"), F.size("pivot"))
    ).drop("pivot")


def _mark_unsettled_homes(
    pivot_comparisons: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Add the `home` flag. Settled sets are already connected, so are guests unless an unsettled guest may link to them."""
    size = col("size")
    max_partner_size = threshold.largest_partner("size", "overlap")
    unsettled_guests = pivot_comparisons.filter(
        ~col("settled") & (max_partner_size < size)
    ).groupBy("region")
    members = join_dimension(
        pivot_comparisons,
        unsettled_guests.agg(F.max(max_partner_size).alias("sought")),
        "region",
    )
    is_home = (max_partner_size >= size) & (
        ~col("settled") | (size <= fill_null("sought", 0))
    )
    return members.withColumns(
        {"home": is_home, "earlier": array().cast("array<long>")}
    )


def _refine_regions(
    members: DataFrame,
    threshold: JaccardThreshold,
    block_shingles: int,
    exit_stack: ExitStack,
) -> Iterator[DataFrame]:
    """Split regions until their home members fit one block or splitting stops helping; yield members with region sizes."""
    for level in count():
        region_sizes = exit_stack.enter_context(
            temporary_stage(_compute_region_sizes(members, ["region"], block_shingles))
        )
        oversized_regions = region_sizes.filter("home_blocks > 1")
        if oversized_regions.isEmpty():
            yield join_dimension(members, region_sizes, "region", "inner")
            return
        subregions = exit_stack.enter_context(
            temporary_stage(
                _voronoi(
                    semi_join(members, oversized_regions, "region"), threshold, level
                )
            )
        )
        subregion_sizes = _compute_region_sizes(
            subregions, ["region", "pivot"], block_shingles
        )
        remaining_work = subregion_sizes.groupBy("region").agg(
            F.sum("work").alias("work_left")
        )
        regions_to_split = oversized_regions.join(remaining_work, "region").filter(
            col("work_left") <= MAX_REMAINING_WORK_RATIO * col("work")
        )
        regions_to_split = exit_stack.enter_context(
            temporary_stage(regions_to_split.select("region"))
        )
        yield join_dimension(
            members,
            anti_join(region_sizes, regions_to_split, "region"),
            "region",
            "inner",
        )
        if regions_to_split.isEmpty():
            return
        subregions = semi_join(subregions, regions_to_split, "region")
        members = subregions.withColumn("region", xxhash64("region", "pivot")).drop(
            "pivot"
        )


def _compute_region_sizes(
    members: DataFrame, keys: list[str], block_shingles: int
) -> DataFrame:
    """Return the number of comparisons, home blocks and guest blocks for each region that needs comparisons."""
    block_fraction = least(
        greatest(col("size") / block_shingles, lit(1 / _BLOCK_SETS)), lit(1.0)
    )
    is_home = col("home")
    home_count = count_if(is_home)
    guest_count = count_if(~is_home)
    # Sizing guest blocks to the home count spreads a region over more tasks while at most doubling its rows.
    min_guest_blocks = guest_count / greatest(home_count, lit(_SMALL_BLOCK_SETS))
    region_sizes = members.groupBy(*keys).agg(
        *alias_columns(
            home_blocks=ceil(F.sum(when(is_home, block_fraction).otherwise(0))),
            guest_blocks=ceil(
                greatest(F.sum(when(~is_home, block_fraction)), min_guest_blocks)
            ),
            work=home_count * ((home_count - 1) / 2 + guest_count),
        )
    )
    return region_sizes.filter("work > 0")


def _voronoi(members: DataFrame, threshold: JaccardThreshold, level: int) -> DataFrame:
    """Assign each member to its nearest `pivot` and replicate it to every pivot whose window contains it.

    Two home members with different pivots need only one comparison, so they are replicated only to later pivots.
    """
    sampled_pivots = top_per_key(
        members.filter("home"), "region", [xxhash64("node", lit(level))], NUM_PIVOTS
    )
    pivots = sampled_pivots.groupBy("region").agg(
        array_sort(collect_list(struct("rank", "shingles"))).alias("pivots")
    )

    def jaccard_distance(pivot: Column) -> Column:
        return 2 - (col("size") + F.size(pivot)) / F.size(
            array_union("shingles", pivot)
        )

    distances = array_append(
        transform("pivots.shingles", jaccard_distance), outer_region_radius(threshold)
    )
    distances_df = (
        join_dimension(members, pivots, "region", "inner")
        .withColumn("distances", distances)
        .drop("pivots")
    )
    min_distance = array_min("distances")
    nearest_pivot = array_position("distances", min_distance) - 1
    exploded_df = distances_df.select(
        "*", posexplode_outer("distances").alias("pivot", "distance")
    )
    is_eligible_pivot = ~col("home") | (col("pivot") >= nearest_pivot)
    assigned_df = exploded_df.filter(
        is_eligible_pivot & in_window(col("distance"), min_distance, threshold)
    )
    return assigned_df.withColumn(
        "home", col("home") & (col("pivot") == nearest_pivot)
    ).drop("distance", "distances")


def _join_tiles(members: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Join each home block with itself, with later home blocks and with the guest blocks of the same region."""
    block = expr(
        "IF(home, pmod(xxhash64(node), home_blocks), home_blocks + pmod(xxhash64(node), guest_blocks))"
    )
    partner_blocks = expr(
        "explode(sequence(0, home_blocks - 1 + IF(home, guest_blocks, 0)))"
    )
    tiles = members.select(
        "region",
        "node",
        "copies",
        "shingles",
        "earlier",
        *alias_columns(block=block, partner=partner_blocks),
    )
    tiles = tiles.withColumns(
        {"first": least("block", "partner"), "second": greatest("block", "partner")}
    )

    def compare_tile(tile: pa.Table) -> Columns:
        tile = tile.sort_by("node")
        left, right = (
            tile.filter(compare(tile["block"], tile["first"]))
            for compare in (pc.equal, pc.not_equal)
        )
        is_self_join = tile["first"][0] == tile["second"][0]
        if not (is_self_join or len(left) and len(right)):
            return [], [], []
        return join_tile(left, None if is_self_join else right, threshold)

    return map_groups(
        tiles.drop("partner"),
        ["region", "first", "second"],
        compare_tile,
        LINK_SUMMARY_SCHEMA,
    )
