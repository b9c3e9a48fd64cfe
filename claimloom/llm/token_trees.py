"""Incrementally update token counts after edits, without re-encoding whole documents.

Each document stores a segment tree alongside its text. A leaf covers a short sequence of pre-tokens, and each node
holds the character and token counts of its subtree. The character counts locate the leaves an edit affects. Those
leaves are re-encoded together with the leaves containing the adjacent character on each side, so the outer
boundaries fall between unchanged characters and remain valid. Only the sums in their ancestors change.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, struct

from claimloom.llm.encoder import ENCODE_SLICE_BYTES, Encoder, get_cached_encoder
from claimloom.llm.segments import bounds_from_lengths, places, segment_sums
from claimloom.llm.tasks import text_udf, sanitize_text
from claimloom.operators.joins import join_dimension

LEAF_PRE_TOKENS = 16

_CHARS, _TOKENS = 0, 1
_BUILD_RESULT_FIELDS = {"tree": "binary", "n_tokens": "long"}
_EDIT_RESULT_FIELDS = {
    "text": "string",
    "tree": "binary",
    "n_tokens": "long",
    "reencoded_chars": "long",
}


class SegmentTree:
    """Array-backed tree of (characters, tokens) sums. Node 1 is the root; node `i` has children `2i` and `2i + 1`."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * capacity, 2), "<i4"))
        tree.replace(0, capacity, leaves)
        return tree

    @classmethod
    def load(cls, stored: bytes) -> "SegmentTree":
        return cls(np.frombuffer(stored, "<i4").reshape(-1, 2).copy())

    def total(self, metric: int) -> int:
        return self.nodes.item(1, metric)

    def find(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing the character at `position`."""
        capacity, node, start = len(self.nodes) // 2, 1, 0
        while node < capacity:
            node *= 2
            if position >= start + (left_chars := self.nodes.item(node, _CHARS)):
                node, start = node + 1, start + left_chars
        return node - capacity, start, start + self.nodes.item(node, _CHARS)

    def replace(self, first: int, stop: int, leaves: np.ndarray) -> None:
        """Replace the leaf range [first, stop) with `leaves`. If they do not fit, shift the following leaves right."""
        nodes, capacity = self.nodes, len(self.nodes) // 2
        low, high = capacity + first, capacity + stop
        if len(leaves) > stop - first:
            trailing_leaves = nodes[high:][nodes[high:, _CHARS] > 0]
            self.nodes = SegmentTree.over(
                np.concatenate([nodes[capacity:low], leaves, trailing_leaves])
            ).nodes
            return
        nodes[low : low + len(leaves)] = leaves
        nodes[low + len(leaves) : high] = 0
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            nodes[low:high] = (
                nodes[2 * low : 2 * high : 2] + nodes[2 * low + 1 : 2 * high : 2]
            )


class _Region(NamedTuple):
    """A region to re-encode: the leaf range [first, stop), which covers the character range [start, end)."""

    first: int
    stop: int
    start: int
    end: int
    edits: list[tuple[int, int, str]]


def build_token_trees(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each `text` once and add the `tree` and `n_tokens` columns, overwriting them if present.

    Persist the result to apply edits later. Null text is treated as empty and has no tokens. All rows are kept,
    including duplicates. Very long texts are encoded without chunking, which uses about ten times the text size
    in memory.
    """

    def build_trees(texts: pa.Array) -> pa.Array:
        trees = [
            SegmentTree.over(leaves)
            for leaves in _build_leaves(get_cached_encoder(tokenizer_path), texts)
        ]
        return pa.StructArray.from_arrays(
            _serialize_trees(trees), list(_BUILD_RESULT_FIELDS)
        )

    return _add_udf_columns(
        documents, _BUILD_RESULT_FIELDS, build_trees, sanitize_text()
    )


def attach_edits(trees: DataFrame, edits: DataFrame) -> DataFrame:
    """Group (doc_id, start, length, replacement) rows by `doc_id` and join them to `trees` as the `edits` column.

    Edits are deduplicated. Those with a null id or no matching document are ignored.
    """
    edits_by_doc = edits.groupBy("doc_id").agg(
        collect_set(struct("start", "length", "replacement")).alias("edits")
    )
    return join_dimension(trees.drop("edits"), edits_by_doc, "doc_id")


def apply_edits(trees: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply each row's `edits`, update its `text`, `tree` and `n_tokens`, and add a `reencoded_chars` count.

    An edit (start, length, replacement) replaces `length` characters from the 0-based `start`. All positions refer
    to the original text. Edits are applied in (start, length, replacement) order, and each is clipped so it does
    not overlap earlier ones. A null length defaults to 0 and a null replacement to an empty string; a null edit,
    start or edit list is a no-op. Null text becomes an empty string. A row is fully re-encoded if its tree is null
    or the tree's character count does not match the text length.
    """

    def apply_batch_edits(
        texts: pa.Array, stored: pa.Array, edits: pa.Array
    ) -> pa.Array:
        old_texts = texts.to_pylist()
        plans = list(
            map(_plan_reencoding, old_texts, stored.to_pylist(), edits.to_pylist())
        )
        patches = [
            [
                _apply_replacements(text, region.start, region.end, region.edits)
                for region in regions
            ]
            for text, (_, regions) in zip(old_texts, plans)
        ]
        new_leaves = _build_leaves(
            get_cached_encoder(tokenizer_path),
            pa.array(patches, pa.list_(pa.string())).flatten(),
        )
        new_texts = []
        for text, (tree, regions), doc_patches in zip(old_texts, plans, patches):
            # Update right to left, because a region that grows shifts the leaves after it.
            for region, leaves in reversed(
                [(region, next(new_leaves)) for region in regions]
            ):
                tree.replace(region.first, region.stop, leaves)
            spans = [
                (region.start, region.end, patch)
                for region, patch in zip(regions, doc_patches)
            ]
            new_texts.append(_apply_replacements(text, 0, len(text), spans))
        reencoded_chars = [sum(map(len, doc_patches)) for doc_patches in patches]
        columns = [
            pa.array(new_texts),
            *_serialize_trees([tree for tree, _ in plans]),
            pa.array(reencoded_chars),
        ]
        return pa.StructArray.from_arrays(columns, list(_EDIT_RESULT_FIELDS))

    return _add_udf_columns(
        trees,
        _EDIT_RESULT_FIELDS,
        apply_batch_edits,
        sanitize_text(),
        col("tree"),
        col("edits"),
    )


def _plan_reencoding(
    text: str, stored: bytes | None, edits: list[dict | None] | None
) -> tuple[SegmentTree, list[_Region]]:
    """Return a document's tree and the disjoint regions to re-encode, ordered left to right."""
    tree = SegmentTree.load(stored) if stored else None
    spans = list(_normalise_edits(edits or [], len(text)))
    if not text or tree is None or tree.total(_CHARS) != len(text):
        return SegmentTree.over(np.zeros((1, 2))), [_Region(0, 1, 0, len(text), spans)]
    regions: list[_Region] = []
    for span in spans:
        first_leaf, start, _ = tree.find(max(span[0] - 1, 0))
        last_leaf, _, end = tree.find(min(span[1], len(text) - 1))
        if regions and first_leaf < regions[-1].stop:
            regions[-1] = regions[-1]._replace(stop=last_leaf + 1, end=end)
        else:
            regions.append(_Region(first_leaf, last_leaf + 1, start, end, []))
        regions[-1].edits.append(span)
    return tree, regions


def _normalise_edits(
    edits: list[dict | None], text_length: int
) -> Iterator[tuple[int, int, str]]:
    """Yield the edits as sorted, non-overlapping (start, end, replacement) spans clipped to the text."""
    valid_edits = [edit for edit in edits if edit and edit["start"] is not None]
    span_end = 0
    for start, length, replacement in sorted(
        (e["start"], e["length"] or 0, e["replacement"] or "") for e in valid_edits
    ):
        span_start = min(max(start, span_end), text_length)
        span_end = min(max(start + length, span_start), text_length)
        yield span_start, span_end, replacement


def _apply_replacements(
    text: str, start: int, end: int, spans: list[tuple[int, int, str]]
) -> str:
    parts = []
    for span_start, span_end, replacement in spans:
        parts += text[start:span_start], replacement
        start = span_end
    return "".join([*parts, text[start:end]])


def _build_leaves(encoder: Encoder, texts: pa.Array) -> Iterator[np.ndarray]:
    """Return the (characters, tokens) counts of each text's leaves.

    The last leaf absorbs the remaining pre-tokens, so small edits do not add a leaf.
    """
    pre_tokens, offsets = encoder.pre_tokens(texts)
    leaf_offsets = bounds_from_lengths(
        np.maximum(np.diff(offsets) // LEAF_PRE_TOKENS, 1)
    )
    leaf_starts = np.repeat(
        offsets[:-1], np.diff(leaf_offsets)
    ) + LEAF_PRE_TOKENS * places(leaf_offsets)
    sizes = pc.utf8_length(pre_tokens), encoder.ids_of(pre_tokens).value_lengths()
    leaves = np.column_stack(
        [
            segment_sums(size.to_numpy(), np.append(leaf_starts, offsets[-1]))
            for size in sizes
        ]
    )
    return iter(np.split(leaves, leaf_offsets[1:-1]))


def _serialize_trees(trees: list[SegmentTree]) -> list[pa.Array]:
    return [
        pa.array([tree.nodes.tobytes() for tree in trees]),
        pa.array([tree.total(_TOKENS) for tree in trees]),
    ]


def _add_udf_columns(
    df: DataFrame, fields: dict[str, str], function: Callable, *input_cols: Column
) -> DataFrame:
    result_type = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    result = text_udf(function, result_type, ENCODE_SLICE_BYTES)(*input_cols)
    return df.withColumns({name: result[name] for name in fields})
