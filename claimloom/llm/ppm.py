"""Prediction by partial matching (Cleary and Witten, 1984) as a pretrained language model.

Each byte is encoded in the longest context in which it occurred during training. Every longer context first emits an
escape, and the bytes it could have predicted are excluded from the shorter contexts. Escapes use method D (Howard,
1993): given `n` observations of `d` distinct bytes, a byte with count `c` has probability `(c - 1/2) / n` and the
escape has probability `d / 2n`.

The bytes seen in a context are a subset of those seen in its backoff (shorter) context. The excluded probability mass
therefore depends only on the longer context, and is precomputed into its escape weight during training.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from claimloom.functions.columns import alias_columns
from claimloom.llm.byte_ngrams import (
    ALPHABET_SIZE,
    count_ngrams,
    compute_log_probabilities,
    build_lookup_entries,
)
from claimloom.llm.hash_arrays import (
    MAX_BROADCAST_ENTRIES,
    HashTable,
    Lookup,
    default_model_id,
)
from claimloom.llm.tasks import sanitize_text
from claimloom.operators.staging import temporary_stage


@dataclass(frozen=True)
class PpmModel:
    table: HashTable
    order: int

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `score`, the log10 probability of the text, and `bits_per_byte`, its code length per byte.

        End-of-text is encoded as one extra byte, so a null or empty text gets the probability of ending immediately.
        All rows are preserved, including duplicates, and existing columns with these two names are overwritten. A very
        long text is scored incrementally, with the same result, and uses a few times its size in memory.
        """
        ngram_length = self.order + 1

        def compute_log10_probabilities(
            texts: pa.Array, model_id: int, lookup: Lookup
        ) -> pa.Array:
            return pa.array(
                compute_log_probabilities(
                    texts, model_id, lookup, ngram_length, interpolate=False
                )
                / np.log(10)
            )

        scored = self.table.score(
            documents,
            "score",
            compute_log10_probabilities,
            "double",
            default_model_id(),
        )
        return scored.withColumn(
            "bits_per_byte",
            -col("score") * np.log2(10) / (octet_length(sanitize_text()) + 1),
        )


def train_ppm(
    documents: DataFrame,
    order: int = 4,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> PpmModel:
    """Train a PPM model on all contexts of up to `order` bytes in the `text` column, with A-Z lowercased.

    Null texts are treated as empty, and duplicate rows are counted each time. Empty input produces a uniform
    distribution over bytes.
    """
    context_total = F.sum("count").over(Window.partitionBy("model", "context"))
    estimates = count_ngrams(documents, order + 1, default_model_id()).select(
        "model",
        "gram",
        "context",
        "shorter",
        *alias_columns(
            probability=(col("count") - 0.5) / context_total, escape=0.5 / context_total
        )
    )
    with temporary_stage(estimates) as ngrams:
        backoff_probabilities = ngrams.select(
            "model", *alias_columns(shorter="gram", below="probability")
        )
        excluded_mass = F.sum(coalesce("below", lit(1 / ALPHABET_SIZE)))
        with_backoff = ngrams.join(backoff_probabilities, ["model", "shorter"], "left")
        context_weights = with_backoff.groupBy("model", "context").agg(
            (F.sum("escape") / (1 - excluded_mass)).alias("weight")
        )
        return PpmModel(
            HashTable.store(
                build_lookup_entries(ngrams, context_weights), max_broadcast_entries
            ),
            order,
        )
