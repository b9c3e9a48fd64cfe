"""Exact near-duplicate detection for embeddings using the epsilon grid order join (Böhm et al., 2001).

Unit vectors with a cosine similarity of at least `t` are at most `epsilon = sqrt(2 - 2t)` apart, and projection
never increases that distance. Vectors are sorted by their grid cell, of width epsilon, on the leading principal axes.
A pair of intervals in this order is pruned if their bounding boxes are more than epsilon apart; otherwise their
subintervals are joined recursively. Spark prunes down to blocks, and each task continues within the blocks of a tile.

Pruning effectiveness depends on the data. Vectors spread uniformly over many dimensions have no distant intervals,
so the work within a group becomes quadratic, although it is still distributed over tiles of bounded size.
"""

from functools import cache
from itertools import combinations_with_replacement, pairwise, product
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    exists,
    explode,
    expr,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from claimloom.functions.columns import is_true, alias_columns, fill_null
from claimloom.llm.links import LINK_SUMMARY_SCHEMA, assign_components, summarize_tile
from claimloom.llm.segments import (
    to_list_array,
    flatten_list_array,
    segment_ids,
    places,
    segment_sums,
)
from claimloom.llm.tasks import Columns, map_groups, sum_batches
from claimloom.operators.joins import join_dimension
from claimloom.operators.ranking import with_row_number
from claimloom.operators.staging import (
    stage,
    temporary_stage,
    get_task_count,
    repartition_for_parallelism,
)

_FANOUT = 16
_LEAF_VECTORS = 128
_TILES_PER_TASK = 8
_MAX_SIDE_BLOCKS = 16
_MAX_SIDE_COMPONENTS = 4 << 20
_MAX_ANALYSED_COMPONENTS = 1024
# Added to epsilon so that rounding errors in the projection cannot prune a pair at the threshold.
_DISTANCE_TOLERANCE = 1e-6


def find_embedding_near_duplicates(
    embeddings_df: DataFrame,
    threshold: float = 0.98,
    within: str | None = "label",
    axes: int = 16,
    block_size: int = 4096,
) -> DataFrame:
    """Link (vec_id, embedding) rows whose double-precision cosine similarity is at least `threshold`.

    Returns one row per input row: vec_id, n_links (number of other directly linked rows), component_id (the smallest
    id in the connected component) and kept (whether component_id is the row's own id). Rows are only compared if
    they have the same value in the `within` column and the same vector dimension.

    A row has no links if its id, `within` value or vector is null, or if the vector is empty, all zeros,
    or has a null or non-finite component. Duplicate rows link to each other and get the same result. Other
    columns are ignored, and empty input produces empty output.
    """
    epsilon = sqrt(max(2 - 2 * threshold, 0)) + _DISTANCE_TOLERANCE
    hashed_df = _add_digests(embeddings_df, within)
    distinct_vectors = hashed_df.filter("digest IS NOT NULL").groupBy(
        "digest", "space", "embedding"
    )
    distinct_vectors = distinct_vectors.agg(
        *alias_columns(copies="count(*)", first_id="min(vec_id)")
    )
    with temporary_stage(
        distinct_vectors.withColumn("node", monotonically_increasing_id())
    ) as nodes:
        principal_axes = _compute_principal_axes(nodes, axes)
        with temporary_stage(
            _partition_by_grid_order(nodes, principal_axes, epsilon)
        ) as partitioned_df:
            numbered_df = with_row_number(
                partitioned_df, col("range"), ["cells", "node"], "position", "space"
            )
            blocks = numbered_df.drop("range", "cells").withColumn(
                "block", expr(f"(position - 1) div {block_size}")
            )
            with temporary_stage(blocks) as blocks:
                tiles = _assign_to_tiles(
                    blocks,
                    _find_candidate_block_pairs(blocks, axes, epsilon),
                    _choose_blocks_per_side(blocks, block_size),
                )
                link_summaries = stage(
                    _compare_tiles(tiles, principal_axes, threshold, epsilon)
                )
        linked_df = join_dimension(
            hashed_df, assign_components(nodes, link_summaries), "digest"
        )
    component_id = coalesce("component_id", "vec_id")
    result_cols = alias_columns(
        n_links=fill_null("n_links", 0), component_id=component_id.cast("long")
    )
    return linked_df.select(
        "vec_id", *result_cols, component_id.eqNullSafe(col("vec_id")).alias("kept")
    )


def _add_digests(embeddings_df: DataFrame, within: str | None) -> DataFrame:
    """Return (vec_id, embedding, space, digest). `space` is the comparison group; invalid rows get a null digest."""
    group_key = col(within).cast("string") if within else lit("")
    keyed_df = embeddings_df.select(
        "vec_id",
        "embedding",
        concat(size("embedding"), lit(":"), group_key).alias("space"),
    )
    is_finite = forall("embedding", lambda value: is_true(F.abs(value) < float("inf")))
    is_valid = (
        isnotnull("vec_id")
        & isnotnull("space")
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    digest_parts = [
        xxhash64(lit(part), "space", "embedding").alias(part)
        for part in ("high", "low")
    ]
    return keyed_df.withColumn("digest", when(is_valid, struct(*digest_parts)))


def _scale_embeddings(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flat values and offsets, scaling each vector by a power of two (lossless) so squares cannot overflow."""
    values, offsets = flatten_list_array(embeddings.cast(pa.list_(pa.float64())))
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
    return np.ldexp(values, -np.repeat(exponents, np.diff(offsets))), offsets


def _to_unit_vectors(embeddings: pa.Array, width: int) -> np.ndarray:
    """L2-normalize the embeddings, then truncate or zero-pad them to `width` components."""
    values, offsets = _scale_embeddings(embeddings)
    row_indices = segment_ids(offsets)
    col_indices = places(offsets)
    matrix = np.zeros((len(embeddings), width))
    in_bounds = col_indices < width
    matrix[row_indices[in_bounds], col_indices[in_bounds]] = values[in_bounds]
    return matrix / np.sqrt(segment_sums(values * values, offsets))[:, None]


def _compute_principal_axes(nodes: DataFrame, num_axes: int) -> np.ndarray:
    """Return the principal axes of the unit vectors as columns. Any orthonormal axes would give the same links."""
    width = min(
        nodes.agg(F.max(size("embedding"))).first()[0] or 0, _MAX_ANALYSED_COMPONENTS
    )
    width = max(width, num_axes)

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.column_stack(
            [_to_unit_vectors(batch["embedding"], width), np.ones(len(batch))]
        )
        return augmented.T @ augmented

    sums = sum_batches(
        nodes.select("embedding"), compute_moments, (width + 1, width + 1)
    )
    scatter = sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) / max(
        sums[-1, -1], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :num_axes].copy()


def _partition_by_grid_order(
    nodes: DataFrame, axes: np.ndarray, epsilon: float
) -> DataFrame:
    """Add each node's projected `point` and grid `cells`, range-partition by grid order and add the partition id."""

    def project(embeddings: pa.Array) -> pa.Array:
        return to_list_array(_to_unit_vectors(embeddings, len(axes)) @ axes)

    point = arrow_udf(project, "array<double>")("embedding")
    points_df = nodes.select(
        "space", "node", "copies", "embedding", point.alias("point")
    )
    cells_df = points_df.withColumn(
        "cells", transform("point", lambda coordinate: floor(coordinate / epsilon))
    )
    partitioned_df = cells_df.repartitionByRange(
        get_task_count(nodes.sparkSession), "space", "cells", "node"
    )
    return partitioned_df.withColumn("range", spark_partition_id())


def _find_candidate_block_pairs(
    blocks: DataFrame, axes: int, epsilon: float
) -> DataFrame:
    """Return (space, first, second) for block pairs with first <= second whose bounding boxes are within epsilon."""

    def merge_bounding_boxes(child_boxes: DataFrame, interval: Column) -> DataFrame:
        low = array(*(F.min(col("low")[axis]) for axis in range(axes)))
        high = array(*(F.max(col("high")[axis]) for axis in range(axes)))
        return stage(
            child_boxes.groupBy("space", interval.alias("interval")).agg(
                *alias_columns(low=low, high=high)
            )
        )

    levels = [
        merge_bounding_boxes(
            blocks.select("space", "block", *alias_columns(low="point", high="point")),
            col("block"),
        )
    ]
    max_interval = levels[0].agg(F.max("interval")).first()[0] or 0
    while (max_interval := max_interval // _FANOUT) > 0:
        levels.append(
            merge_bounding_boxes(levels[-1], expr(f"`interval` div {_FANOUT}"))
        )

    squared_gap = "pow(greatest(first_low[{0}] - second_high[{0}], second_low[{0}] - first_high[{0}], 0), 2)"
    within_epsilon = (
        expr(" + ".join(map(squared_gap.format, range(axes)))) <= epsilon**2
    )
    pairs = (
        levels[-1]
        .filter(col("interval") == 0)
        .select("space", *alias_columns(first="0L", second="0L"))
    )
    for level in reversed(levels):
        for side in ("first", "second"):
            children = explode(
                sequence(col(side) * _FANOUT, (col(side) + 1) * _FANOUT - 1)
            )
            side_boxes = level.toDF("space", side, f"{side}_low", f"{side}_high")
            pairs = join_dimension(
                pairs.withColumn(side, children), side_boxes, ["space", side], "inner"
            )
        pairs = pairs.filter((col("first") <= col("second")) & within_epsilon).select(
            "space", "first", "second"
        )
    return pairs


def _choose_blocks_per_side(blocks: DataFrame, block_size: int) -> int:
    """Return the number of adjacent blocks that form one side of a tile.

    A vector is shuffled once per tile it belongs to, so sides are as large as task memory allows,
    unless that would leave the largest space with too few tiles to balance the load across tasks.
    """
    max_block, width = blocks.agg(F.max("block"), F.max(size("embedding"))).first()
    if max_block is None:
        return 1
    target_sides = ceil(sqrt(2 * _TILES_PER_TASK * get_task_count(blocks.sparkSession)))
    return max(
        min(
            (max_block + 1) // target_sides,
            _MAX_SIDE_COMPONENTS // (block_size * width),
            _MAX_SIDE_BLOCKS,
        ),
        1,
    )


def _assign_to_tiles(
    blocks: DataFrame, block_pairs: DataFrame, blocks_per_side: int
) -> DataFrame:
    """Replicate the rows of each paired block to every tile (first, second) that needs them, and add their `side`."""

    def side_index(block_col: str) -> Column:
        return expr(f"`{block_col}` div {blocks_per_side}")

    block = explode(array("first", "second"))
    tile_blocks = block_pairs.select(
        "space",
        *alias_columns(
            first=side_index("first"), second=side_index("second"), block=block
        ),
    ).distinct()
    tiles = repartition_for_parallelism(blocks.drop("point"), "space", "block").join(
        tile_blocks, ["space", "block"]
    )
    return tiles.withColumn("side", side_index("block"))


class _Block:
    """The rows of one block within a task. Projections are recomputed here to avoid shuffling them."""

    def __init__(self, rows: pa.Table, axes: np.ndarray):
        embeddings = rows["embedding"].combine_chunks()
        self.rows = rows
        self.vectors = _scale_embeddings(embeddings)[0].reshape(len(rows), -1)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.points = _to_unit_vectors(embeddings, len(axes)) @ axes


def _compare_tiles(
    tiles: DataFrame, axes: np.ndarray, threshold: float, epsilon: float
) -> DataFrame:
    def compare_tile(tile: pa.Table) -> Columns:
        tile = tile.sort_by("position")
        block_starts = np.unique(tile["block"].to_numpy(), return_index=True)[1]
        blocks = [
            _Block(tile[start:stop], axes)
            for start, stop in pairwise([*block_starts.tolist(), len(tile)])
        ]
        num_left_blocks = np.count_nonzero(
            tile["side"].to_numpy()[block_starts] == tile["first"][0].as_py()
        )
        left_blocks = blocks[:num_left_blocks]
        right_blocks = blocks[num_left_blocks:]
        block_pairs = (
            product(left_blocks, right_blocks)
            if right_blocks
            else combinations_with_replacement(left_blocks, 2)
        )
        link_summaries = [
            _compare_blocks(left, right, threshold, epsilon)
            for left, right in block_pairs
        ]
        return [np.concatenate(column) for column in zip(*link_summaries)]

    return map_groups(
        tiles, ["space", "first", "second"], compare_tile, LINK_SUMMARY_SCHEMA
    )


def _compare_blocks(
    left: _Block, right: _Block, threshold: float, epsilon: float
) -> Columns:
    points = left.points if left is right else np.vstack([left.points, right.points])
    offset = len(points) - len(right.rows)
    adjacency = np.zeros((len(left.rows), len(right.rows)), bool)
    for rows, right_interval in find_candidate_intervals(
        points, slice(0, len(left.rows)), slice(offset, len(points)), epsilon
    ):
        columns = slice(right_interval.start - offset, right_interval.stop - offset)
        cosines = (
            left.vectors[rows]
            @ right.vectors[columns].T
            / np.outer(left.norms[rows], right.norms[columns])
        )
        adjacency[rows, columns] = cosines >= threshold
    return summarize_tile(adjacency, left.rows, None if left is right else right.rows)


def find_candidate_intervals(
    points: np.ndarray, first: slice, second: slice, epsilon: float
) -> list[tuple[slice, slice]]:
    """Return leaf interval pairs covering every point in `first` and later point in `second` within epsilon of it."""

    @cache
    def bounding_box(start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        return points[start:stop].min(axis=0), points[start:stop].max(axis=0)

    candidates, stack = [], [(first, second)]
    while stack:
        left, right = stack.pop()
        (left_low, left_high), (right_low, right_high) = bounding_box(
            left.start, left.stop
        ), bounding_box(right.start, right.stop)
        gaps = np.maximum(np.maximum(left_low - right_high, right_low - left_high), 0)
        if left.start >= right.stop or gaps @ gaps > epsilon**2:
            continue
        child_pairs = list(product(_split_interval(left), _split_interval(right)))
        if len(child_pairs) == 1:
            candidates += child_pairs
        else:
            stack += child_pairs
    return candidates


def _split_interval(interval: slice) -> list[slice]:
    middle = (interval.start + interval.stop) // 2
    if interval.stop - interval.start <= _LEAF_VECTORS:
        return [interval]
    return [slice(interval.start, middle), slice(middle, interval.stop)]
