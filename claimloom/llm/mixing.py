"""Mixes sources according to target weights by sampling blocks with a fixed number of words.

Each source's documents are concatenated and split into blocks. Every output shard samples how many blocks it takes
from each source. A source's draws are numbered globally across shards, and a pseudorandom permutation, different for
each epoch, maps each draw number to a block. Blocks are therefore sampled without replacement within an epoch, and
every shard can be computed independently. Texts are only shuffled when a caller requests them.

Sampling is hierarchical: a shard first samples its counts per group of sources, and each group then distributes its
draws among its sources. This way, neither a task nor the Spark driver has to hold all sources in memory.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    arrays_zip,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    rint,
    sort_array,
    struct,
    xxhash64,
)

from claimloom.functions.columns import alias_columns, fill_null
from claimloom.llm.draws import permute, sample_shard_counts
from claimloom.llm.positions import assign_shuffled_offsets
from claimloom.llm.segments import (
    bounds_from_lengths,
    flatten_list_array,
    segment_ids,
    places,
)
from claimloom.llm.source_shares import Weights, source_key, compute_source_targets
from claimloom.llm.tasks import (
    Columns,
    map_partitions,
    text_udf,
    to_utf8_buffer,
    sanitize_text,
)
from claimloom.llm.words import xxh64_avalanche, count_words, get_word_offsets
from claimloom.operators.joins import join_dimension
from claimloom.operators.ranking import first_per_key
from claimloom.operators.staging import (
    stage,
    temporary_stage,
    get_task_count,
    repartition_for_parallelism,
)

MIN_GROUP_SOURCES = 1024
MAX_GROUPS = 16_384

_UNLISTED_STREAM = -1
_MEMBER_KEY_COLUMNS = ["fingerprint", "stream", "start"]


@dataclass(frozen=True)
class Mixture:
    """A sampled data mixture, represented as word offsets into the documents.

    `members` has one row per document: doc_id, source, fingerprint, stream (the index of its source), size, start
    (its offset in that stream), source_size and target. `slots` has one row per sampled block: shard, slot, stream,
    block, epoch and `length` (the number of words taken from the block).
    """

    documents: DataFrame
    members: DataFrame
    slots: DataFrame
    block_size: int

    def spans(self) -> DataFrame:
        """Return the document spans in each slot: `n_words` words starting at `first_word`, placed at `offset` in the block."""
        block_size = self.block_size
        blocks = expr(
            f"explode(sequence(start div {block_size}, (start + size - 1) div {block_size})) AS block"
        )
        document_blocks = self.members.filter("size > 0").select("*", blocks)
        span_start = greatest("start", col("block") * block_size)
        span_end = least(
            col("start") + col("size"), col("block") * block_size + col("length")
        )
        span_columns = alias_columns(
            offset=span_start % block_size,
            first_word=span_start - col("start"),
            n_words=span_end - span_start,
        )
        joined = document_blocks.join(self.slots, ["stream", "block"])
        passthrough_columns = (
            "shard",
            "slot",
            "epoch",
            "doc_id",
            "source",
            *_MEMBER_KEY_COLUMNS,
        )
        return joined.select(*passthrough_columns, *span_columns).filter("n_words > 0")

    def usage(self) -> DataFrame:
        """Return per-document usage: doc_id, size, source_size, target (of its source), taken (including repeats) and source."""
        sampled_words = (
            self.spans()
            .groupBy(*_MEMBER_KEY_COLUMNS)
            .agg(F.sum("n_words").alias("taken"))
        )
        joined = self.members.join(sampled_words, _MEMBER_KEY_COLUMNS, "left")
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            fill_null("taken", 0).alias("taken"),
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return one row per block: shard and slot (the training order), source and `text`, with a blank line between documents."""
        passages = self._with_text(self.spans(), ["shard", "slot", "source", "offset"])
        sorted_passages = array_sort(collect_list(struct("span.offset", "passage")))
        by_block = passages.groupBy("span.shard", "span.slot", "span.source")
        return by_block.agg(
            array_join(sorted_passages["passage"], "\n\n").alias("text")
        )

    def passages(self) -> DataFrame:
        """Return the mixture with the documents' columns: one row per contiguous range sampled from a document in an epoch.

        A document that is sampled in full within an epoch keeps its original text.
        """
        # Merge adjacent spans: the end (-1) of one cancels out the start (+1) of the next.
        endpoints = expr(
            "inline(array((first_word AS word, 1 AS change), (first_word + n_words AS word, -1 AS change)))"
        )
        group_keys = *_MEMBER_KEY_COLUMNS, "epoch"
        by_word = (
            self.spans()
            .select(*group_keys, endpoints)
            .repartition(*_MEMBER_KEY_COLUMNS)
            .groupBy(*group_keys, "word")
        )
        boundaries = (
            by_word.agg(F.sum("change").alias("change"))
            .filter("change != 0")
            .groupBy(*group_keys)
        )
        merged_ranges = boundaries.agg(
            *alias_columns(
                firsts="array_sort(collect_list(IF(change > 0, word, NULL)))",
                stops="array_sort(collect_list(IF(change < 0, word, NULL)))",
            )
        )
        spans = expr(
            "inline(zip_with(firsts, stops, (a, b) -> (a AS first_word, b - a AS n_words)))"
        )
        passages = self._with_text(
            merged_ranges.select(*_MEMBER_KEY_COLUMNS, spans), []
        )
        return passages.select(
            col("row").withField("text", col("passage")).alias("row")
        ).select("row.*")

    def _with_text(self, spans: DataFrame, extra_columns: Sequence[str]) -> DataFrame:
        """Return (row, span, passage) for every span. Each document is shuffled and split into words only once."""
        document_spans = spans.groupBy(*_MEMBER_KEY_COLUMNS).agg(
            collect_list(struct("first_word", "n_words", *extra_columns)).alias("spans")
        )
        document_rows = self.documents.select(
            _document_fingerprint(), struct("*").alias("row")
        )
        joined = first_per_key(document_rows, "fingerprint", ["fingerprint"]).join(
            document_spans, "fingerprint"
        )
        passages = text_udf(_extract_passages, "array<string>")(
            sanitize_text("row.text"), "spans.first_word", "spans.n_words"
        )
        # Clear the full text before exploding, so that it is not copied for every passage.
        extracted = joined.select(
            alias_columns(
                row=col("row").withField("text", lit("")),
                span="spans",
                passage=passages,
            )
        )
        return extracted.select("row", inline(arrays_zip("span", "passage")))


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_size: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mixture:
    """Mix (doc_id, source, text) rows, allocating `budget` times the total word count to the sources by `weights`.

    Each source contributes its target, rounded to whole words and capped at `max_epochs` times its size (see
    `compute_source_targets`). Blocks contain `block_size` words, except for a source's last block in each epoch. The
    result depends on the rows and the `seed`, not on row order or partitioning. Very long texts are split into words
    incrementally.

    A null text has size 0 and is never sampled. A null source uses the key None. Sources without a weight are
    excluded: their documents get target 0 and a null source_size. Rows with null or duplicate ids are treated like any
    other document. Extra columns only appear in `Mixture.passages`. Empty input produces an empty mixture.
    """
    word_count = text_udf(lambda texts: pa.array(count_words(texts)), "long")(
        sanitize_text()
    )
    with temporary_stage(
        documents.select(
            "doc_id",
            "source",
            source_key(),
            _document_fingerprint(),
            word_count.alias("size"),
        )
    ) as document_sizes:
        sources = compute_source_targets(document_sizes, weights, budget, max_epochs)
        with_offsets = assign_shuffled_offsets(
            document_sizes, "name", ["fingerprint"], col("size"), document_sizes.count()
        )
        members = stage(
            join_dimension(with_offsets, sources, "name")
            .drop("name")
            .fillna({"stream": _UNLISTED_STREAM, "target": 0.0})
        )
    return Mixture(
        documents,
        members,
        _sample_slots(sources, block_size, shard_blocks, seed),
        block_size,
    )


def _sample_slots(
    sources: DataFrame, block_size: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Sample `Mixture.slots` so that each source meets its target from `compute_source_targets`, rounded to whole words."""

    def block_count_sql(words_sql: str) -> str:
        return f"(({words_sql} + {block_size - 1}) div {block_size})"

    quota_sql = f"wanted div source_size * {block_count_sql('source_size')} + {block_count_sql('wanted % source_size')}"
    active_sources = sources.withColumn("wanted", rint("target").cast("long")).filter(
        "wanted > 0"
    )
    group_id = expr(
        f"stream div {max(-(-sources.count() // MAX_GROUPS), MIN_GROUP_SOURCES)} AS group"
    )
    sorted_sources = sort_array(
        collect_list(
            struct("stream", "source_size", "wanted", *alias_columns(quota=quota_sql))
        )
    )
    groups = stage(
        active_sources.groupBy(group_id).agg(
            *alias_columns(sources=sorted_sources, quota=f"sum({quota_sql})")
        )
    )
    slots = _assign_slots_to_groups(groups, shard_blocks, seed)
    return slots.join(
        _sample_blocks_by_group(groups, block_size, shard_blocks, seed),
        ["group", "draw"],
    ).drop("group", "draw")


def _assign_slots_to_groups(
    groups: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Return (shard, slot, group, draw), mapping each slot to a source group and a draw number within that group."""
    group_ids, quotas = (
        np.array(sorted(groups.select("group", "quota").collect()), np.int64)
        .reshape(-1, 2)
        .T
    )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            prior_counts, counts = sample_shard_counts(
                quotas, shard_blocks, shard, seed
            )
            bounds = bounds_from_lengths(counts)
            group_index = segment_ids(bounds)
            slot = np.random.default_rng([seed, shard]).permutation(bounds[-1])
            yield np.full(len(slot), shard), slot, group_ids[group_index], prior_counts[
                group_index
            ] + places(bounds)

    spark = groups.sparkSession
    num_shards = -(-int(quotas.sum()) // shard_blocks)
    shard_ids = spark.range(
        num_shards, numPartitions=max(min(num_shards, get_task_count(spark)), 1)
    )
    return map_partitions(
        shard_ids, sample_partition, "shard long, slot int, group long, draw long"
    )


def _sample_blocks_by_group(
    groups: DataFrame, block_size: int, blocks_per_run: int, seed: int
) -> DataFrame:
    """Return (group, draw, stream, block, epoch, length). Each group's draws are computed in independent runs."""

    def sample_run(group: int, run: int, sources: pa.StructArray) -> Columns:
        streams, sizes, target_words, quotas = (
            column.to_numpy() for column in sources.flatten()
        )
        prior_counts, counts = sample_shard_counts(
            quotas, blocks_per_run, run, seed + 1 + group
        )
        bounds = bounds_from_lengths(counts)
        source_index = segment_ids(bounds)
        stream = streams[source_index]
        size = sizes[source_index]
        epoch, index_in_epoch = np.divmod(
            prior_counts[source_index] + places(bounds), -(-size // block_size)
        )
        # A source's partial block stays last in every epoch, so the word count before a draw follows from its index.
        block = index_in_epoch.copy()
        is_full_block = index_in_epoch < size // block_size
        permutation_keys = xxh64_avalanche(
            xxh64_avalanche(stream.astype(np.uint64) << 32 | epoch.astype(np.uint64))
            + np.uint64(seed)
        )
        block[is_full_block] = permute(
            index_in_epoch[is_full_block],
            size[is_full_block] // block_size,
            permutation_keys[is_full_block],
        )
        length = np.minimum(
            block_size,
            np.minimum(size, target_words[source_index] - epoch * size)
            - index_in_epoch * block_size,
        )
        # Interleave the sources randomly while preserving the order of each source's draws.
        index_in_run = np.argsort(
            np.random.default_rng([seed, group, run, 1]).permutation(source_index),
            kind="stable",
        )
        return (
            np.full(len(source_index), group),
            run * blocks_per_run + index_in_run,
            stream,
            block,
            epoch,
            length,
        )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for group, run, sources in zip(*batch.columns):
                yield sample_run(group.as_py(), run.as_py(), sources.values)

    runs = repartition_for_parallelism(
        groups.selectExpr(
            "group", f"explode(sequence(0, (quota - 1) div {blocks_per_run})) AS run"
        )
    )
    schema = "group long, draw long, stream long, block long, epoch int, length long"
    return map_partitions(
        join_dimension(runs, groups.drop("quota"), "group"), sample_partition, schema
    )


def _extract_passages(texts: pa.Array, firsts: pa.Array, counts: pa.Array) -> pa.Array:
    """Extract the given word spans from each text. Leading and trailing whitespace stays with a text's first and last word."""
    first_word, span_bounds = flatten_list_array(firsts)
    (data, text_bounds), text_index, last_word = (
        to_utf8_buffer(texts),
        segment_ids(span_bounds),
        first_word + counts.flatten().to_numpy() - 1,
    )
    word_starts, word_ends = get_word_offsets(
        texts,
        np.tile(text_index, 3),
        np.concatenate([first_word, last_word, last_word + 1]),
    )
    (starts, _, _), (_, ends, next_ends) = np.split(word_starts, 3), np.split(
        word_ends, 3
    )
    starts, ends = np.where(first_word > 0, starts, text_bounds[text_index]), np.where(
        next_ends > 0, ends, text_bounds[text_index + 1]
    )
    passages = [data[start:end].tobytes() for start, end in zip(starts, ends)]
    return pa.ListArray.from_arrays(span_bounds, pa.array(passages, pa.string()))


def _document_fingerprint() -> Column:
    """Return a key that is equal for rows with the same id, source and text. Such rows are interchangeable."""
    return struct(
        "doc_id", xxhash64(isnull("source"), "source", "text").alias("hash")
    ).alias("fingerprint")
