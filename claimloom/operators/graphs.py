"""Graph algorithms that run in a logarithmic number of passes. Each pass is staged to avoid recomputation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    posexplode,
    when,
)

from claimloom.functions.columns import alias_columns, fill_null
from claimloom.operators.joins import join_dimension
from claimloom.operators.staging import stage

_JUMPS_PER_PASS = 2


def compute_subtree_stats(nodes: DataFrame) -> DataFrame:
    """Compute statistics for the subtree (the node and all its descendants) of each (node, parent) row.

    Adds the subtree's `size` and `depth` (the most edges from a descendant up to the node), plus a `chain` and the
    node's `step` on it. A node's subtree contains those of all lower steps on its chain. Dangling parents are ignored.
    All nodes in a cycle have the same descendants and share a single-step chain.

    Each pointer jump doubles the distance covered in both directions. Row width stays constant at any depth.
    """
    state = nodes.select("node", *alias_columns(parent="nullif(parent, node)")).select(
        "*",
        *alias_columns(
            jump="parent",
            size="1L",
            farthest="struct(0L AS links, node)",
            lowest="struct(node, 0L AS links)",
        ),
    )
    distance, prev_totals = 1, None
    while True:
        for _ in range(_JUMPS_PER_PASS):
            state = _pointer_jump(state, distance)
            distance = 2 * distance
        state = stage(state)
        # At convergence only cycle nodes are jump targets, and each has its distance to the cycle's minimum node.
        totals = state.filter("on_loop").agg(count("*"), F.sum("lowest.links")).first()
        if totals == prev_totals or totals[0] == 0:
            break
        prev_totals = totals
    stat_cols = alias_columns(
        depth="farthest.links", chain="farthest.node", step="farthest.links"
    )
    tree_stats = state.filter("NOT on_loop").select(
        "node", "parent", "size", *stat_cols
    )
    return (
        tree_stats.unionByName(
            _compute_cycle_stats(state.filter("on_loop"), tree_stats)
        )
        if totals[0]
        else tree_stats
    )


def _pointer_jump(state: DataFrame, distance: int) -> DataFrame:
    """Extend each node's state from `distance` edges to twice that; `jump` is its ancestor at that distance."""
    descendants = state.groupBy(col("jump").alias("node")).agg(
        *alias_columns(size_below="sum(size)", below="max(farthest)")
    )
    ancestors = state.select(alias_columns(jump="node", onward="jump", above="lowest"))
    farthest_expr = f"IF(below IS NULL, farthest, struct(below.links + {distance} AS links, below.node))"
    lowest_expr = f"IF(above.node < lowest.node, struct(above.node, above.links + {distance} AS links), lowest)"
    return join_dimension(
        state.join(descendants, "node", "left"), ancestors, "jump"
    ).select(
        "node",
        "parent",
        *alias_columns(
            jump="onward",
            size="size + coalesce(size_below, 0)",
            farthest=farthest_expr,
            lowest=lowest_expr,
        ),
        isnotnull("below").alias("on_loop"),
    )


def _compute_cycle_stats(cycle_nodes: DataFrame, tree_stats: DataFrame) -> DataFrame:
    """Compute subtree statistics for cycle nodes from those of the trees attached to them."""
    child_stats = tree_stats.groupBy(col("parent").alias("node")).agg(
        *alias_columns(hanging="sum(size)", height="max(depth) + 1")
    )
    positions_df = cycle_nodes.select(
        "node", "parent", *alias_columns(chain="lowest.node", place="lowest.links")
    )
    window = Window.partitionBy("chain")
    position = col("place")
    # Positions count from the minimum node. Paths from later positions are direct; those from earlier ones wrap around.
    max_depth = F.max(position + fill_null("height", 0))
    direct_depth = max_depth.over(window.orderBy(position.desc()))
    wrapped_depth = max_depth.over(
        window.orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    ) + count("*").over(window)
    stat_cols = alias_columns(
        size=F.sum(1 + fill_null("hanging", 0)).over(window),
        depth=greatest(direct_depth, wrapped_depth) - position,
    )
    return positions_df.join(child_stats, "node", "left").select(
        "node", "parent", *stat_cols, "chain", *alias_columns(step="0L")
    )


def propagate_to_ancestor_chains(
    subtree_stats: DataFrame, frontier: DataFrame
) -> DataFrame:
    """Copy each (chain, step, ...) row to every ancestor chain, at the lowest step whose subtree contains it.

    Each ancestor chain is longer than the previous one, so there are few iterations even for a very deep tree.
    """
    parents = subtree_stats.select(
        alias_columns(parent="node", next_chain="chain", next_step="step")
    )
    chain_edges = join_dimension(subtree_stats, parents, "parent", "inner").filter(
        "chain != next_chain"
    )
    chain_edges = stage(chain_edges.select("chain", "next_chain", "next_step"))
    payload_cols = [name for name in frontier.columns if name not in ("chain", "step")]
    result = frontier
    while not frontier.isEmpty():
        grouped = join_dimension(frontier, chain_edges, "chain", "inner").groupBy(
            *payload_cols, col("next_chain").alias("chain")
        )
        frontier = stage(grouped.agg(F.min("next_step").alias("step")))
        result = result.unionByName(frontier)
    return result


def connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, return (node, component) for every node except each component's minimum.

    This is the alternating large-star and small-star algorithm (Kiveris et al., 2014). It finds
    each node's minimum neighbour with an aggregate and a join, so no adjacency list is collected in one
    task, and the number of edges never grows. `edges` is read several times, so stage it if it is expensive.
    """
    src_col, dst_col = edges.columns
    directed_edges = edges.select(
        alias_columns(
            node=greatest(src_col, dst_col), component=least(src_col, dst_col)
        )
    )
    directed_edges = directed_edges.filter("node != component")
    while True:
        directed_edges = stage(_small_star(_large_star(directed_edges)))
        if _is_star_forest(directed_edges):
            return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = edges.groupBy(col("node").alias("component")).agg(
        F.min("component").alias("lowest")
    )
    return join_dimension(edges, min_neighbours, "component").select(
        "node", coalesce("lowest", "component").alias("component")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("component").alias("lowest"))
    new_src = when(col("component") == col("lowest"), col("node")).otherwise(
        col("component")
    )
    return (
        join_dimension(edges, min_neighbours, "node")
        .select(alias_columns(node=new_src, component="lowest"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every source node appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("component", "node")).alias("points", "node")
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("max(points) = 1 AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )
