"""Bin-packs tokenized documents into training sequences, splitting only documents that exceed the sequence capacity."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
)

from claimloom.functions.columns import alias_columns
from claimloom.llm.bin_search import best_fit_decreasing, improve_by_exchanges
from claimloom.llm.encoder import get_cached_encoder
from claimloom.llm.positions import assign_shuffled_offsets
from claimloom.llm.segments import bounds_from_lengths, segment_ids, places
from claimloom.llm.tasks import (
    Columns,
    from_byte_buffer,
    cast_id_to_long,
    map_groups,
    map_partitions,
    split_batches,
    sanitize_text,
)
from claimloom.operators.staging import stage

TOKEN_ID_BYTES = 4

# Packing runs last in a pipeline, when executor memory is tightest, so these limits trade some speed for lower memory use.
_SLICE_BYTES = 2 << 20
_CACHE_BYTES = 12 << 20


def tokenize_into_chunks(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize (doc_id, text) rows, append `end_id`, and split each document into chunks of at most `capacity` tokens.

    Returns doc_id, piece (the zero-based chunk index), start (the token offset in the document), length, and `ids` as
    little-endian unsigned 32-bit integers. Only a document's first chunk can be shorter than `capacity`. A null text
    is treated as empty and yields only `end_id`. Rows with null or duplicate ids are chunked like any other, and extra
    columns are ignored. A very long text is encoded incrementally, with identical token ids, and uses about six times
    its size in memory.
    """

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, _SLICE_BYTES):
            token_ids, document_bounds = get_cached_encoder(
                tokenizer_path, _CACHE_BYTES
            ).encode(batch["text"], end_id)
            token_counts = np.diff(document_bounds)
            chunk_bounds = bounds_from_lengths(-(-token_counts // capacity))
            document_index = segment_ids(chunk_bounds)
            chunk_index = places(chunk_bounds)
            starts = np.maximum(
                chunk_index * capacity - (-token_counts % capacity)[document_index], 0
            )
            split_points = np.append(
                document_bounds[document_index] + starts, len(token_ids)
            )
            serialized_ids = from_byte_buffer(
                token_ids.astype("<u4"), TOKEN_ID_BYTES * split_points, pa.binary()
            )
            yield batch["doc_id"].take(document_index), chunk_index, starts, np.diff(
                split_points
            ), serialized_ids

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_partitions(
        documents.select(cast_id_to_long(), sanitize_text()), tokenize_partition, schema
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = 1024, group_pieces: int = 50_000
) -> DataFrame:
    """Assign each (doc_id, piece, length, ...) row a `sequence_id` and an `offset` in that sequence, leaving no gaps.

    Chunks of each length are distributed round-robin across groups of about `group_pieces` chunks, so every group has
    the length distribution of the corpus and packs almost as well as the whole corpus would. Each group is packed in
    one task using best-fit decreasing, followed by exchanges between its underfilled sequences (see `bin_search`).

    Duplicate rows are packed separately, and ties are broken by a hash of doc_id and piece, so the result is
    deterministic. Rows whose length is null or outside the range 1 to `capacity` get nulls. Other columns are
    preserved, but existing `sequence_id` and `offset` columns are overwritten.
    """
    with_row_ids = stage(
        chunks.select(
            struct("*").alias("piece"), monotonically_increasing_id().alias("row")
        )
    )
    num_chunks = with_row_ids.count()
    items = with_row_ids.select(
        "row",
        *alias_columns(
            length="BIGINT(piece.length)", tie="xxhash64(piece.doc_id, piece.piece)"
        ),
    )
    items = items.filter(col("length").between(1, capacity))
    ranked = assign_shuffled_offsets(items, "length", ["tie"], lit(1), num_chunks // 64)
    group_id = pmod(
        col("start") + F.hash("length"), lit(max(-(-num_chunks // group_pieces), 1))
    )

    def pack_group(group_items: pa.Table) -> Columns:
        group_items = group_items.sort_by(
            [("length", "ascending"), ("start", "ascending")]
        )
        bins = improve_by_exchanges(
            best_fit_decreasing(group_items["length"].to_pylist(), capacity), capacity
        )
        lengths = np.fromiter(chain.from_iterable(bins), np.int64)
        bin_bounds = bounds_from_lengths([len(bin_items) for bin_items in bins])
        sequence_ids = segment_ids(bin_bounds)
        prefix_sums = bounds_from_lengths(lengths)
        offsets = prefix_sums[:-1] - prefix_sums[bin_bounds[sequence_ids]]
        length_order = np.argsort(lengths, kind="stable")
        return (
            group_items["row"],
            (group_items["group"][0].as_py() << 32) + sequence_ids[length_order],
            offsets[length_order],
        )

    with_groups = ranked.select("row", "length", "start", group_id.alias("group"))
    packed = with_row_ids.join(
        map_groups(
            with_groups,
            ["group"],
            pack_group,
            "row long, sequence_id long, offset long",
        ),
        "row",
        "left",
    )
    updated_chunk = (
        col("piece")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return packed.select(updated_chunk.alias("piece")).select("piece.*")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate `pack_chunks` output into one row per sequence: its `length` and `ids`, and its chunks' `doc_ids` and `offsets`."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    by_sequence = packed_chunks.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    return by_sequence.agg(
        *alias_columns(length="sum(length)", parts=sorted_chunks)
    ).select(
        "sequence_id",
        "length",
        *alias_columns(
            ids=aggregate(
                "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
            ),
            doc_ids="parts.doc_id",
            offsets="parts.offset",
        ),
    )
