"""Word shingle sets for documents, and exact filters that prune candidates and assign each set its initial pivots."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    map_from_entries,
    row_number,
    struct,
)

from claimloom.functions.columns import alias_columns, fill_null
from claimloom.llm.segments import bounds_from_lengths, segment_sums
from claimloom.llm.tasks import (
    Columns,
    cast_id_to_long,
    map_partitions,
    split_batches,
    sanitize_text,
)
from claimloom.llm.words import xxh64_avalanche, hash_ngrams, hash_words
from claimloom.operators.joins import join_dimension
from claimloom.operators.staging import stage, temporary_stage


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard similarity threshold, stored as a fraction so that comparisons use exact integer arithmetic."""

    similarity: Fraction

    @property
    def distance(self) -> float:
        return float(1 - self.similarity)

    def is_met(self, overlap, size, other_size):
        """Return whether two sets match, i.e. meet the threshold. The arguments may be columns or arrays."""
        return (
            overlap * self.similarity.denominator
            >= (size + other_size - overlap) * self.similarity.numerator
        )

    def least_overlap(self, size: str) -> Column:
        """Return the minimum number of shingles that a set of this `size` must share with any matching set."""
        numerator, denominator = self.similarity.as_integer_ratio()
        return expr(f"({size} * {numerator}L + {denominator - 1}) div {denominator}")

    def largest_partner(self, size: str, overlap: str) -> Column:
        """Return the maximum size of a matching set, given that the two sets share at most `overlap` shingles."""
        numerator, denominator = self.similarity.as_integer_ratio()
        return expr(
            f"({overlap} * {numerator + denominator}L) div {numerator} - {size}"
        )


def compute_shingle_sets(
    documents: DataFrame, width: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Return (doc_id, size, digest, shingles): each set's size, 128-bit digest and 64-bit shingle hashes.

    If `sample_fraction` is below 1, `shingles` holds only the hashes in that fraction of the hash range, which is the
    same for all documents. `size` and `digest` always describe the full set.
    """
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def shingle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            hashes, bounds = _sorted_shingle_hashes(batch["text"], width)
            digests = [
                xxhash.xxh3_128_digest(hashes[start:stop])
                for start, stop in pairwise(bounds.tolist())
            ]
            is_sampled = hashes <= max_hash
            shingles = pa.ListArray.from_arrays(
                bounds_from_lengths(segment_sums(is_sampled, bounds)),
                hashes[is_sampled].view(np.int64),
            )
            yield batch["doc_id"], np.diff(bounds), digests, shingles

    schema = "doc_id long, size long, digest binary, shingles array<long>"
    return map_partitions(
        documents.select(cast_id_to_long(), sanitize_text()), shingle_partition, schema
    )


def compute_minhash_signatures(
    texts: pa.Array, width: int, num_hashes: int
) -> np.ndarray:
    """Return each text's MinHash signature under `num_hashes` 32-bit hash functions; all zeros if it has no words."""
    hashes, bounds = _sorted_shingle_hashes(texts, width)
    hashes, non_empty = hashes.astype(np.uint32) | 1, bounds[:-1] < bounds[1:]
    multipliers = (
        xxh64_avalanche(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    signatures = np.zeros((len(texts), num_hashes), np.uint32)
    starts = bounds[:-1][non_empty]
    signatures[non_empty] = np.column_stack(
        [np.minimum.reduceat(hashes * multiplier, starts) for multiplier in multipliers]
    )
    return signatures


def filter_link_candidates(
    shingle_sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Filter out the (node, size, shingles) rows that have too many unique shingles to match any other set.

    Shingles that occur in no other set cannot count towards the required overlap. A sample of the hash range is enough
    to rule out most documents; sets that it cannot rule out are kept. `shingle_sets` is read twice.
    """
    postings = shingle_sets.select("node", explode("shingles").alias("shingle"))
    shingle_counts = postings.groupBy("shingle").agg(
        F.min("node").alias("node"), count("*").alias("sets")
    )
    unique_counts = (
        shingle_counts.filter("sets = 1").groupBy("node").agg(count("*").alias("own"))
    )
    joined = shingle_sets.drop("shingles").join(unique_counts, "node", "left")
    return joined.filter(
        col("size") - fill_null("own", 0) >= threshold.least_overlap("size")
    ).drop("own")


def assign_initial_pivots(
    shingle_sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return (node, pivots) for the unsampled (node, shingles) sets that may have a match. Matching sets share a pivot.

    This uses prefix filtering (Chaudhuri et al., 2006): with shingles ordered from rare to common, two matching sets
    share one of the first few shingles of each, so a common line or passage generates no candidates. Each of these
    rare shingles is assigned a pivot: among the sets containing it, the one whose rarest shingles are most frequent,
    such as the original of many near duplicates. Most sets therefore get a single pivot, and the number of pivots
    grows with the corpus.

    `pivots` maps each pivot to an upper bound on the overlap with any other set for which the rarest shared shingle
    is assigned to that pivot.
    """
    postings = shingle_sets.select(
        "node", threshold.least_overlap("size(shingles)").alias("needed"), "shingles"
    )
    postings = postings.withColumn("shingle", explode("shingles")).drop("shingles")
    node_window = Window.partitionBy("node")
    with temporary_stage(
        postings.groupBy("shingle").count().filter("count > 1")
    ) as shared_shingles:
        frequency_rank = row_number().over(
            node_window.orderBy(desc("count"), "shingle")
        )
        ranked = join_dimension(
            postings, shared_shingles, "shingle", "inner"
        ).withColumn("rank", frequency_rank)
        centrality = F.sum("count").over(node_window).alias("centrality")
        with temporary_stage(
            ranked.filter("rank >= needed").select(
                "node", "shingle", "rank", centrality
            )
        ) as prefix_postings:
            pivots = prefix_postings.groupBy("shingle").agg(
                *alias_columns(
                    pivot="max(struct(centrality, node)).node", sets="count(*)"
                )
            )
            candidates = join_dimension(
                prefix_postings, pivots.filter("sets > 1"), "shingle", "inner"
            )
            overlaps = candidates.groupBy("node", "pivot").agg(
                struct("pivot", F.max("rank")).alias("entry")
            )
            return stage(
                overlaps.groupBy("node").agg(
                    map_from_entries(collect_list("entry")).alias("pivots")
                )
            )


def _sorted_shingle_hashes(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and their bounds.

    A text with at least one but fewer than `width` words is padded to form a single shingle.
    """
    hashes, bounds = hash_words(pc.ascii_lower(texts))
    word_counts = np.diff(bounds)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    hashes = np.insert(hashes, np.repeat(bounds[1:], padding), 0)
    hashes, bounds = hash_ngrams(
        hashes, bounds_from_lengths(word_counts + padding), width
    )
    for start, stop in pairwise(bounds.tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[bounds] = True
    return hashes[is_first[:-1]], bounds_from_lengths(
        segment_sums(is_first[:-1], bounds)
    )
