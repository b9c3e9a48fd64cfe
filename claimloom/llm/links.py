"""Builds connected components of linked rows from tile comparisons, without materializing the linked pairs.

A *node* represents all rows with identical content. For each linked node, the task that compares a tile emits the
number of rows it links to and a representative node of its component. The output for a cluster of near-duplicates
therefore grows with its number of tiles, not its number of pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from claimloom.functions.columns import alias_columns, fill_null
from claimloom.llm.tasks import Columns
from claimloom.operators.graphs import connected_components
from claimloom.operators.joins import left_join_all, join_dimension
from claimloom.operators.staging import stage

LINK_SUMMARY_SCHEMA = "node long, root long, links long"


def summarize_tile(
    adjacency: np.ndarray, left: pa.Table, right: pa.Table | None
) -> Columns:
    """Summarize the adjacency matrix between two (node, copies) tables as `LINK_SUMMARY_SCHEMA` rows.

    If `right` is None, the tile is a self-join of `left`, and a link may be set on either side of the diagonal.
    """
    nodes = left["node"].to_numpy()
    copies = left["copies"].to_numpy()
    if right is None:
        adjacency = adjacency | adjacency.T
        np.fill_diagonal(adjacency, False)
        link_counts = np.einsum("ij,j->i", adjacency, copies)
        np.fill_diagonal(adjacency, link_counts > 0)
        roots, _ = _find_component_roots(adjacency)
    else:
        right_copies = right["copies"].to_numpy()
        link_counts = np.append(
            np.einsum("ij,j->i", adjacency, right_copies),
            np.einsum("ij,i->j", adjacency, copies),
        )
        nodes = np.append(nodes, right["node"].to_numpy())
        roots = np.concatenate(_find_component_roots(adjacency))
    has_links = link_counts > 0
    return nodes[has_links], nodes[roots[has_links]], link_counts[has_links]


def assign_components(nodes: DataFrame, link_summaries: DataFrame) -> DataFrame:
    """Assign each node to its connected component and return (digest, n_links, component_id).

    `nodes` has the columns (node, digest, copies, first_id), and `link_summaries` holds staged `LINK_SUMMARY_SCHEMA`
    rows. `n_links` is the number of other rows that each row of the node links to, including its exact duplicates.
    """
    components = connected_components(link_summaries.select("node", "root"))
    link_counts = link_summaries.groupBy("node").agg(F.sum("links").alias("links"))
    joined = left_join_all(
        nodes.select("node", "digest", "copies", "first_id"),
        "node",
        components,
        link_counts,
    )
    result_columns = alias_columns(
        component=coalesce("component", "node"),
        n_links=col("copies") - 1 + fill_null("links", 0),
    )
    members = stage(joined.select("digest", "first_id", *result_columns))
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return join_dimension(members, component_ids, "component").select(
        "digest", "n_links", "component_id"
    )


def _find_component_roots(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of an adjacency matrix, return the lowest row index in its component, or -1 if unlinked."""
    row_roots = np.full(adjacency.shape[0], -1)
    column_roots = np.full(adjacency.shape[1], -1)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        frontier_rows = [root] if row_roots[root] < 0 else []
        while len(frontier_rows):
            row_roots[frontier_rows] = root
            frontier_columns = np.flatnonzero(
                adjacency[frontier_rows].any(axis=0) & (column_roots < 0)
            )
            column_roots[frontier_columns] = root
            frontier_rows = np.flatnonzero(
                adjacency[:, frontier_columns].any(axis=1) & (row_roots < 0)
            )
    return row_roots, column_roots
