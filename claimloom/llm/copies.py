"""Grouping of exact and near duplicates, so that heavily duplicated texts do not skew corpus statistics.

Texts are linked when they match on an entire LSH band of several MinHash values (Broder, 1997). A single MinHash
is not enough: it spreads near duplicates over many values and links unrelated texts that only share a line.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, explode, xxhash64

from claimloom.functions.columns import alias_columns
from claimloom.llm.segments import to_list_array
from claimloom.llm.shingles import compute_minhash_signatures
from claimloom.llm.tasks import Columns, map_partitions, split_batches, sanitize_text
from claimloom.llm.words import xxh64_avalanche
from claimloom.operators.graphs import connected_components
from claimloom.operators.joins import anti_join, semi_join, join_dimension
from claimloom.operators.staging import stage, temporary_stage

_SHINGLE_WORDS = 5
# Two texts are linked with probability 99.7% at a Jaccard similarity of 0.8, 12% at 0.5, and 0.2% at 0.3.
_LSH_BANDS = 32
_HASHES_PER_BAND = 8
_MAX_BROADCAST_DIGESTS = 2_000_000

TextPredicate = Callable[[pa.Array], np.ndarray]


@dataclass(frozen=True)
class DuplicateGroups:
    """Groups of duplicate texts, each represented by the text with the lowest digest.

    `followers` holds the digests of all other texts, and `repeated` those of representatives with multiple rows.
    """

    followers: DataFrame
    repeated: DataFrame

    def one_of_each(self, df: DataFrame) -> DataFrame:
        """Deduplicate to one row per group. `df` must have its `text_digest` in a `digest` column and is read twice."""
        repeated_df = _broadcast_if_small(self.repeated)
        unique_df = anti_join(
            anti_join(df, _broadcast_if_small(self.followers), "digest"),
            repeated_df,
            "digest",
        )
        return unique_df.unionByName(
            semi_join(df, repeated_df, "digest").dropDuplicates(["digest"])
        )


def text_digest() -> Column:
    """Return a 64-bit hash of `lang` and `text`. A null language is a distinct value; a null text is treated as empty."""
    return xxhash64(xxhash64("lang"), sanitize_text()).alias("digest")


def group_near_duplicates(
    documents_df: DataFrame, excluded: TextPredicate | None = None
) -> DuplicateGroups:
    """Group (text, lang) rows into connected components per language, regardless of row order or partitioning.

    A text without duplicates forms its own group, and all texts without words form a single group. Texts matching
    `excluded` belong to no group and create no links.
    """
    with temporary_stage(_compute_lsh_keys(documents_df, excluded)) as hashed_df:
        included_df = hashed_df.filter("NOT excluded")
        postings_df = included_df.select("digest", explode("keys").alias("key"))
        buckets_df = postings_df.groupBy("key").agg(
            *alias_columns(lowest="min(digest)", highest="max(digest)")
        )
        with temporary_stage(
            buckets_df.filter("lowest < highest").drop("highest")
        ) as shared_keys_df:
            matches_df = join_dimension(
                postings_df, shared_keys_df, "key", "inner"
            ).filter("digest != lowest")
            with temporary_stage(
                matches_df.select("digest", "lowest").distinct()
            ) as edges_df:
                duplicates_df = connected_components(edges_df).select(
                    alias_columns(digest="node")
                )
        repeated_df = anti_join(
            included_df.groupBy("digest").count().filter("count > 1").drop("count"),
            duplicates_df,
            "digest",
        )
        excluded_df = hashed_df.filter("excluded").select("digest").distinct()
        return DuplicateGroups(
            duplicates_df.unionByName(stage(excluded_df)), stage(repeated_df)
        )


def _compute_lsh_keys(
    documents_df: DataFrame, excluded: TextPredicate | None
) -> DataFrame:
    """Return (digest, keys, excluded) for each row. Texts in different languages share no LSH key."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            signatures = compute_minhash_signatures(
                batch["text"], _SHINGLE_WORDS, _LSH_BANDS * _HASHES_PER_BAND
            )
            keys = xxh64_avalanche(
                batch["language"].to_numpy().view(np.uint64)[:, None]
                + np.arange(_LSH_BANDS, dtype=np.uint64)
            )
            for block in np.split(signatures, _HASHES_PER_BAND, axis=1):
                keys = xxh64_avalanche(keys ^ block)
            is_excluded = (
                excluded(batch["text"]) if excluded else np.zeros(len(batch), bool)
            )
            yield batch["digest"], to_list_array(keys.view(np.int64)), is_excluded

    texts_df = documents_df.select(
        text_digest(), xxhash64("lang").alias("language"), sanitize_text()
    )
    return map_partitions(
        texts_df, hash_texts, "digest long, keys array<long>, excluded boolean"
    )


def _broadcast_if_small(digests_df: DataFrame) -> DataFrame:
    """Broadcast the digests to avoid shuffling the texts. Above the threshold, a shuffle join gives the same result."""
    return (
        broadcast(digests_df)
        if digests_df.count() <= _MAX_BROADCAST_DIGESTS
        else digests_df
    )
