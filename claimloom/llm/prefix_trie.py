"""Build a trie of shared conversation prefixes and count the words saved by storing or processing each prefix once.

Conversations are sorted by their turns and split into shards of bounded size, each of which is packed into a
double-array trie. This avoids skew: a prefix shared by a third of all conversations spans a third of the shards. In
sorted order, only the nodes on a shard's first and last path can occur in another shard. These *upper* nodes are
merged across shards afterwards; all other (*lower*) nodes are fully computed within their shard.

Long conversations are first split into segments, so even one holding a third of all turns spans many shards.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    expr,
    least,
    length,
    lit,
    regexp_count,
    row_number,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
)

from claimloom.functions.columns import alias_columns, fill_null
from claimloom.llm.double_array import NO_NODE, ROOT, DoubleArrayTrie
from claimloom.llm.segments import (
    bounds_from_lengths,
    flatten_list_array,
    segment_ids,
    places,
)
from claimloom.llm.tasks import Columns, cast_id_to_long, map_partitions, sanitize_text
from claimloom.llm.turn_segments import split_into_segments
from claimloom.operators.joins import (
    anti_join,
    semi_join,
    join_dimension,
    update_by_key,
    with_group_aggregates,
)
from claimloom.operators.shaping import union_all
from claimloom.operators.staging import stage, temporary_stage, get_task_count

NODE_KEY_COLUMNS = ["conv_id", "depth"]
SHARD_TURNS = 65_536
SEGMENT_TURNS = 1024

_TOTAL_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_SHARD_NODES_SCHEMA = """
    shard long, prefix binary, parent_prefix binary, conv_id long, depth long, parent_conv_id long, n_words long,
    n_convs long, n_children long, n_leaves long, saved_tokens long, members array<long>
"""
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie in which each node is a sequence of turns that some conversations, its *members*, start with.

    A node is keyed by its smallest member id, `conv_id`, and its number of turns, `depth`. `nodes` also has:

    parent_conv_id  the `conv_id` of the parent node; null for the root
    n_words         the word count of the node's last turn
    n_convs         the number of members
    n_children      the number of child nodes
    n_leaves        the number of leaves in the subtree, including the node itself
    saved_tokens    the sum of (n_convs - 1) * n_words over the subtree

    `endings` lists the `members` that end at each node, in sorted, non-overlapping chunks of bounded length.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_ending_digests(self) -> DataFrame:
        """Return `nodes` with `ends_sha256`, the SHA-256 of the sorted, comma-separated ids that end at each node.

        Partial SHA-256 digests cannot be merged, so a node's chunks are streamed through a single task, one at a time.
        """

        def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            rows = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            for node_key, chunks in groupby(rows, lambda row: row[:2]):
                digest = hashlib.sha256(next(chunks)[2])
                for chunk in chunks:
                    digest.update(b"," + chunk[2])
                yield *node_key, digest.hexdigest()

        def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            rows = iter_digests(batches)
            while batch := list(islice(rows, _DIGESTS_PER_BATCH)):
                yield list(map(list, zip(*batch)))

        joined_ids = array_join(col("members").cast("array<string>"), ",").cast(
            "binary"
        )
        chunks = self.endings.select(
            *NODE_KEY_COLUMNS, *alias_columns(ids=joined_ids, first="members[0]")
        )
        sorted_chunks = (
            chunks.repartition(*NODE_KEY_COLUMNS)
            .sortWithinPartitions(*NODE_KEY_COLUMNS, "first")
            .drop("first")
        )
        digests = map_partitions(
            sorted_chunks,
            hash_partition,
            "conv_id long, depth long, ends_sha256 string",
        )
        empty_digest = hashlib.sha256().hexdigest()
        return self.nodes.join(digests, NODE_KEY_COLUMNS, "left").withColumn(
            "ends_sha256", fill_null("ends_sha256", empty_digest)
        )


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    shard_turns: int = SHARD_TURNS,
    segment_turns: int = SEGMENT_TURNS,
) -> PrefixTrie:
    """Build the prefix trie of (conv_id, turn, role, text) rows. Two turns are equal if their role and text match.

    `conv_ids` (conv_id) may list additional conversations; those without turns end at the root. Text is never
    shuffled: each turn is reduced to a 16-byte fingerprint and a word count. A row holds at most `segment_turns`
    turns and a task about `shard_turns`; neither limit affects the result.

    A null `turn` sorts first. Rows with the same `turn`, including duplicates, are all kept and ordered by
    fingerprint. A null role or text is treated as empty. Rows with a null `conv_id` and extra columns are ignored.
    If there are no conversations, the trie has no nodes, not even the root.
    """
    with temporary_stage(_fingerprint_turns(turns)) as hashed_turns:
        all_rows = (
            hashed_turns
            if conv_ids is None
            else union_all(
                [hashed_turns, conv_ids.select(cast_id_to_long("conv_id")).dropna()]
            )
        )
        long_convs = stage(
            hashed_turns.groupBy("conv_id")
            .count()
            .filter(col("count") >= segment_turns)
        )
        if long_convs.isEmpty():
            return _build_trie_from_paths(_build_full_paths(all_rows), shard_turns)
        segments = _to_paths(
            split_into_segments(
                semi_join(hashed_turns, long_convs, "conv_id"), segment_turns
            )
        )
        return _build_segmented_trie(
            _build_full_paths(anti_join(all_rows, long_convs, "conv_id")),
            segments,
            shard_turns,
        )


def _build_trie_from_paths(paths: DataFrame, shard_turns: int) -> PrefixTrie:
    """Build a trie from rows produced by `_to_paths`."""
    paths = paths.select(
        "conv_id", "path", "words", "ending", "leaves_below", "saved_below"
    )
    partitioned = paths.repartitionByRange(
        get_task_count(paths.sparkSession), "path", "conv_id"
    )

    def build_partition_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard_id, conversations in enumerate(
            _iter_shards(batches, shard_turns), TaskContext.get().partitionId() << 32
        ):
            yield _build_shard_nodes(shard_id, conversations)

    shard_nodes = stage(
        map_partitions(
            partitioned.sortWithinPartitions("path", "conv_id"),
            build_partition_nodes,
            _SHARD_NODES_SCHEMA,
        )
    )
    lower_nodes = shard_nodes.filter("prefix IS NULL")
    partial_nodes = shard_nodes.filter("prefix IS NOT NULL")
    upper_nodes = stage(_merge_upper_nodes(partial_nodes))

    node_columns = [*NODE_KEY_COLUMNS, "parent_conv_id", "n_words", *_TOTAL_COLUMNS]
    unresolved_nodes = union_all(
        [upper_nodes, lower_nodes.filter("parent_prefix IS NOT NULL")]
    ).drop("parent_conv_id")
    upper_parents = upper_nodes.select(
        alias_columns(parent_prefix="prefix", parent_conv_id="conv_id")
    )
    resolved_nodes = join_dimension(unresolved_nodes, upper_parents, "parent_prefix")
    nodes = (
        lower_nodes.filter("parent_prefix IS NULL")
        .select(node_columns)
        .unionByName(resolved_nodes.select(node_columns))
    )
    upper_endings = join_dimension(
        partial_nodes.select("prefix", "members"),
        upper_nodes.select("prefix", *NODE_KEY_COLUMNS),
        "prefix",
    )
    return PrefixTrie(
        nodes,
        union_all([lower_nodes, upper_endings])
        .filter("size(members) > 0")
        .select(*NODE_KEY_COLUMNS, "members"),
    )


def _build_segmented_trie(
    full_paths: DataFrame, segments: DataFrame, shard_turns: int
) -> PrefixTrie:
    """Build the trie of `full_paths` and the first segments, then attach the subtries of the later segments.

    Each node's contribution to the subtree sums is attributed to its smallest member, which is also a member of all
    its ancestors. A first pass can therefore compute each conversation's totals after each of its segments, so sums
    need not be propagated from segment to segment. Each stem subtracts one leaf, because the node it continues is
    not a leaf.
    """
    segment_totals = _build_continuation_trie(segments, shard_turns).nodes.groupBy(
        alias_columns(segment="conv_id")
    )
    segment_totals = segment_totals.agg(
        *alias_columns(
            leaves="count_if(n_children = 0) - count_if(depth = 1)",
            saved="sum((n_convs - 1) * n_words)",
        )
    )
    later_segments_window = (
        Window.partitionBy("conv_id")
        .orderBy(desc("start"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_below = {
        f"{name}_below": coalesce(F.sum(name).over(later_segments_window), lit(0))
        for name in ("leaves", "saved")
    }
    segments = stage(
        join_dimension(segments, segment_totals, "segment").withColumns(totals_below)
    )
    base_trie = _build_trie_from_paths(
        union_all([full_paths, segments.filter("start = 0")]), shard_turns
    )
    continuation_trie = _build_continuation_trie(segments, shard_turns)

    def to_global_keys(df: DataFrame) -> DataFrame:
        by_segment = df.filter("depth > 0").withColumnRenamed("conv_id", "segment")
        joined = join_dimension(
            by_segment,
            segments.select("segment", "conv_id", "start", "joint"),
            "segment",
        )
        return joined.withColumn("depth", expr("start + depth - 1"))

    stems = to_global_keys(continuation_trie.nodes.filter("depth = 1")).select(
        col("joint").alias("conv_id"), "depth", "n_children"
    )
    parents = segments.select(alias_columns(parent_conv_id="segment", parent="conv_id"))
    descendants = join_dimension(
        to_global_keys(continuation_trie.nodes.filter("depth > 1")),
        parents,
        "parent_conv_id",
    )
    descendants = descendants.withColumn(
        "parent_conv_id", expr("IF(depth = start + 1, joint, parent)")
    )
    nodes = update_by_key(
        base_trie.nodes.unionByName(descendants.select(base_trie.nodes.columns)),
        stems,
        NODE_KEY_COLUMNS,
    )
    return PrefixTrie(
        nodes,
        base_trie.endings.unionByName(
            to_global_keys(continuation_trie.endings).select(base_trie.endings.columns)
        ),
    )


def _build_continuation_trie(segments: DataFrame, shard_turns: int) -> PrefixTrie:
    """Build the trie of all but the first segments, treating each as a separate conversation prefixed by its `stem`."""
    prefixed_columns = {
        "path": array_prepend("path", col("stem")),
        "words": array_prepend("words", 0),
    }
    return _build_trie_from_paths(
        segments.filter("start > 0").withColumns(
            prefixed_columns | {"conv_id": col("segment")}
        ),
        shard_turns,
    )


def _fingerprint_turns(turns: DataFrame) -> DataFrame:
    """Return (conv_id, turn), where `turn` is a struct of the turn number, fingerprint and word count."""
    role = sanitize_text("role")
    text = sanitize_text()
    fingerprint = unhex(
        substring(sha2(concat(length(role), lit(":"), role, text), 256), 1, 32)
    )
    word_count = regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))
    turn = struct("turn", *alias_columns(fingerprint=fingerprint, words=word_count))
    return turns.select(cast_id_to_long("conv_id"), turn.alias("turn")).filter(
        "conv_id IS NOT NULL"
    )


def _build_full_paths(turns: DataFrame) -> DataFrame:
    conversations = turns.groupBy("conv_id").agg(
        sort_array(collect_list("turn")).alias("turns")
    )
    return _to_paths(conversations.withColumn("ending", col("conv_id")))


def _to_paths(df: DataFrame) -> DataFrame:
    """Split `turns` into fingerprints (`path`) and word counts (`words`), and set the totals below the path to 0."""
    zero_totals = alias_columns(leaves_below="0L", saved_below="0L")
    return df.select(
        "*", *alias_columns(path="turns.fingerprint", words="turns.words"), *zero_totals
    ).drop("turns")


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_turns: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices of consecutive conversations with up to roughly `shard_turns` turns each."""
    for batch in batches:
        offsets = bounds_from_lengths(batch["words"].value_lengths().to_numpy() + 1)[
            :-1
        ]
        _, starts, sizes = np.unique(
            offsets // shard_turns, return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, sizes)


def _build_shard_nodes(shard_id: int, conversations: pa.RecordBatch) -> Columns:
    """Build the `_SHARD_NODES_SCHEMA` columns for one shard of sorted conversations, ignoring all other shards.

    Only upper nodes have a non-null `prefix`.
    """
    conv_ids = conversations["conv_id"].to_numpy()
    fingerprints = conversations["path"].flatten()
    word_counts, bounds = flatten_list_array(conversations["words"])
    symbols = _assign_dense_ids(fingerprints, bounds)
    trie = DoubleArrayTrie(symbols, bounds)
    visited = trie.walk(symbols, bounds)
    n_slots = len(trie.check)
    nodes = np.concatenate(trie.levels)
    parents = trie.check[nodes]

    n_convs = np.bincount(visited, minlength=n_slots)
    min_conv_ids = np.full(n_slots, conv_ids.max())
    n_words = np.zeros(n_slots, np.int64)
    np.minimum.at(min_conv_ids, visited, conv_ids[segment_ids(bounds)])
    n_convs[ROOT], min_conv_ids[ROOT], n_words[visited] = (
        len(conv_ids),
        conv_ids.min(),
        word_counts,
    )
    n_children = np.bincount(parents[1:], minlength=n_slots)

    last_nodes = np.where(
        np.diff(bounds) > 0, np.append(ROOT, visited)[bounds[1:]], ROOT
    )
    leaf_counts = (n_children == 0).astype(np.int64)
    saved_tokens = (n_convs - 1) * n_words
    np.add.at(leaf_counts, last_nodes, conversations["leaves_below"].to_numpy())
    np.add.at(saved_tokens, last_nodes, conversations["saved_below"].to_numpy())

    node_to_row = np.full(n_slots, NO_NODE)
    node_to_row[nodes] = np.arange(len(nodes))
    ending_ids = conversations["ending"]
    last_rows = node_to_row[
        last_nodes[ending_ids.is_valid().to_numpy(zero_copy_only=False)]
    ]
    member_bounds = bounds_from_lengths(np.bincount(last_rows, minlength=len(nodes)))

    prefixes = np.full(n_slots, None, object)
    prefixes[ROOT] = b""
    for start, stop in (bounds[:2], bounds[-2:]):
        digest = hashlib.sha256()
        for node, fingerprint in zip(
            visited[start:stop], fingerprints[start:stop].to_pylist()
        ):
            digest.update(fingerprint)
            prefixes[node] = digest.digest()

    return (
        np.full(len(nodes), shard_id),
        pa.array(prefixes[nodes], pa.binary()),
        pa.array(prefixes[parents], pa.binary(), mask=parents == NO_NODE),
        min_conv_ids[nodes],
        segment_ids(bounds_from_lengths([len(level) for level in trie.levels])),
        pa.array(min_conv_ids[parents], mask=parents == NO_NODE),
        n_words[nodes],
        n_convs[nodes],
        n_children[nodes],
        trie.subtree_sums(leaf_counts)[nodes],
        trie.subtree_sums(saved_tokens)[nodes],
        pa.ListArray.from_arrays(
            member_bounds,
            ending_ids.drop_null().take(np.argsort(last_rows, kind="stable")),
        ),
    )


def _assign_dense_ids(fingerprints: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Dictionary-encode the turns in depth order, so that siblings tend to get consecutive ids, which pack well."""
    depth_order = np.argsort(places(bounds), kind="stable")
    symbols = np.empty(len(depth_order), np.int64)
    symbols[depth_order] = (
        fingerprints.take(depth_order).dictionary_encode().indices.to_numpy()
    )
    return symbols


def _merge_upper_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge the per-shard partial aggregates of each `prefix`.

    To avoid double counting, a node counts as a child, as a leaf, and as the one copy that is not saved only in the
    last shard containing it. That shard can tell whether it is a leaf, because conversations that continue sort after
    those that end. The nodes a shard shares with later shards form a single path from the root, so a running sum
    removes them from the subtree totals.
    """
    partial_nodes = with_group_aggregates(
        partial_nodes, "prefix", F.max("shard").alias("last_shard")
    )
    partial_nodes = partial_nodes.withColumn(
        "repeated", (col("shard") < col("last_shard")).cast("long")
    )
    bottom_up_window = Window.partitionBy("shard", "repeated").orderBy(desc("depth"))
    overcounts = {
        "n_children": least(row_number().over(bottom_up_window) - 1, lit(1)),
        "n_leaves": count_if(col("n_children") == 0).over(bottom_up_window),
        "saved_tokens": -F.sum("n_words").over(bottom_up_window),
    }
    adjusted = partial_nodes.withColumns(
        {
            name: col(name) - col("repeated") * amount
            for name, amount in overcounts.items()
        }
    )
    grouped = adjusted.groupBy("prefix", "parent_prefix", "depth", "n_words")
    return grouped.agg(
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
    )
