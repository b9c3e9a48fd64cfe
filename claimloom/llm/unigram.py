"""A word unigram model with additive smoothing: the baseline that other language models are held against."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from claimloom.llm.hash_arrays import (
    MAX_BROADCAST_ENTRIES,
    HashTable,
    Lookup,
    count_keys,
    default_model_id,
)
from claimloom.llm.segments import segment_sums
from claimloom.llm.words import hash_words

_END_TOKEN = 0
_SCORE_FIELDS = ("n_tokens", "n_known", "score")


@dataclass(frozen=True)
class UnigramModel:
    """Unigram counts, where `tokens` is the total token count and `vocabulary` is the number of distinct tokens."""

    counts: HashTable
    tokens: int
    vocabulary: int
    smoothing: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace the `unigram` struct column: n_tokens, n_known (seen in training) and the log10 `score`.

        Null or empty text is scored as just the end token. All rows are kept.
        """
        smoothing = self.smoothing
        denominator = self.tokens + self.smoothing * (self.vocabulary + 1)

        def score_batch(texts: pa.Array, _model_id: int, lookup: Lookup) -> pa.Array:
            tokens, offsets = _hash_tokens(texts)
            codes, unique_tokens = pd.factorize(tokens)
            counts = lookup.get(unique_tokens, 0.0)
            is_known = counts > 0
            log_probs = np.log10((counts + smoothing) / denominator)
            columns = (
                np.diff(offsets),
                segment_sums(is_known[codes], offsets),
                segment_sums(log_probs[codes], offsets),
            )
            return pa.StructArray.from_arrays(columns, _SCORE_FIELDS)

        result_type = "n_tokens long, n_known long, score double"
        return self.counts.score(
            documents, "unigram", score_batch, result_type, default_model_id()
        )


def train_unigram(
    documents: DataFrame,
    smoothing: float = 0.1,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> UnigramModel:
    """Train a unigram model on the ASCII-lowercased words of the `text` column, plus one end token per row.

    Words are identified by a 64-bit hash. Null text is treated as empty, and rows are not deduplicated.
    """

    def extract_keys(texts: pa.Array) -> Iterator[np.ndarray]:
        yield _hash_tokens(texts)[0]

    entries = count_keys(documents, extract_keys, default_model_id()).withColumnRenamed(
        "count", "value"
    )
    counts = HashTable.store(entries, max_broadcast_entries)
    total_tokens, vocab_size = counts.entries.agg(
        F.sum(col("value").cast("long")), count("*")
    ).first()
    return UnigramModel(counts, total_tokens or 0, vocab_size, smoothing)


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = hash_words(pc.ascii_lower(texts))
    return np.insert(
        hashes.view(np.int64), offsets[1:], _END_TOKEN
    ), offsets + np.arange(len(offsets))
