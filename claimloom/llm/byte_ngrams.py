"""The byte-level context trie shared by both n-gram language models.

A text is encoded as UTF-8 with A-Z lowercased and is terminated by the byte 0xFF, which never occurs in UTF-8 and
also pads the context of the first bytes. Each trie node is an n-gram packed into one long: a marker bit, then the
context bytes, then the predicted byte. A node's parent (`context`) and suffix link (`shorter`) can therefore be
computed with bit operations, the trie is stored as a flat table, and no node has more than 256 children.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    explode,
    expr,
    lit,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from claimloom.functions.columns import alias_columns
from claimloom.llm.hash_arrays import LOOKUP_SLICE_BYTES, Lookup, count_keys
from claimloom.llm.segments import segment_sums
from claimloom.llm.tasks import to_utf8_buffer
from claimloom.llm.words import sliding_int64_view, spark_xxhash64

ALPHABET_SIZE = 256
MAX_NGRAM_LENGTH = 7

_BOUNDARY_BYTE = b"\xff"
_RUN_BYTES = LOOKUP_SLICE_BYTES * 3 // 2


def count_ngrams(documents_df: DataFrame, length: int, model: Column) -> DataFrame:
    """Count all n-grams of 1 to `length` bytes in the texts of each model.

    Columns: model, gram, length, context, shorter (the n-gram without its first byte), `seen` (occurrences) and
    `count`. For the highest order, `count` equals `seen`. For lower orders it is the number of distinct preceding
    bytes, known as the continuation count in Kneser-Ney and as update exclusion in PPM.
    """
    if not 1 <= length <= MAX_NGRAM_LENGTH:
        raise ValueError(f"A gram holds 1 to {MAX_NGRAM_LENGTH} bytes.")
    highest_order_df = count_keys(
        documents_df,
        lambda texts: (ngrams for ngrams, _ in _iter_ngram_chunks(texts, length)),
        model,
    )
    suffixes_df = highest_order_df.withColumn(
        "length", explode(sequence(lit(1), lit(length)))
    )
    prev_byte = expr("shiftright(key, 8 * length) & 255")
    # Track the 256 possible preceding bytes in a bitmap, so that a single aggregation covers all lengths.
    bitmap = [
        bit_or(
            when(shiftright(prev_byte, 6) == word, _bit_mask(prev_byte)).otherwise(0)
        )
        for word in range(4)
    ]
    ngrams_df = suffixes_df.groupBy(
        "model", _ngram_suffix("key", "length").alias("gram"), "length"
    ).agg(*alias_columns(seen=F.sum("count"), variety=sum(map(bit_count, bitmap))))
    return ngrams_df.select(
        "model",
        "gram",
        "length",
        *alias_columns(
            context=shiftright("gram", 8),
            shorter=_ngram_suffix("gram", "length - 1"),
            seen="seen",
            count=when(col("length") == length, col("seen")).otherwise(col("variety")),
        ),
    )


def build_lookup_entries(ngrams_df: DataFrame, contexts_df: DataFrame) -> DataFrame:
    """Return (key, value) rows for each n-gram's `probability` and each context's backoff `weight`."""
    probs_df = ngrams_df.select(
        alias_columns(
            key=xxhash64("gram").bitwiseXOR(col("model")), value="probability"
        )
    )
    backoff_df = contexts_df.select(
        alias_columns(
            key=xxhash64(-col("context")).bitwiseXOR(col("model")), value="weight"
        )
    )
    return probs_df.unionByName(backoff_df)


def compute_log_probabilities(
    texts: pa.Array, model: int, table: Lookup, length: int, interpolate: bool
) -> np.ndarray:
    """Return the natural log probability of each text, using a lookup table of `build_lookup_entries` rows.

    With `interpolate`, every context length contributes to a byte's probability. Otherwise, the model backs off to
    the longest context in which the byte was observed.
    """

    def compute_probabilities(ngrams: np.ndarray, order: int) -> np.ndarray:
        inverse, ngrams = pd.factorize(ngrams)
        marker = 1 << 8 * (order - 1)
        backoff_probs = (
            compute_probabilities(ngrams & marker - 1 | marker, order - 1)
            if order > 1
            else 1 / ALPHABET_SIZE
        )
        backoff_probs = backoff_probs * table.get(
            spark_xxhash64(-(ngrams >> 8)) ^ model, 1.0
        )
        ngram_probs = table.get(spark_xxhash64(ngrams) ^ model, 0.0)
        return (
            ngram_probs + backoff_probs
            if interpolate
            else np.where(ngram_probs > 0, ngram_probs, backoff_probs)
        )[inverse]

    log_probs = np.zeros(len(texts))
    for ngrams, bounds in _iter_ngram_chunks(texts, length):
        log_probs += segment_sums(np.log(compute_probabilities(ngrams, length)), bounds)
    return log_probs


def _iter_ngram_chunks(
    texts: pa.Array, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the highest-order n-gram at each byte and the text boundaries, in chunks to limit memory on large texts."""
    lowercased = pc.ascii_lower(texts).cast(pa.binary())
    data, offsets = to_utf8_buffer(
        pc.binary_join_element_wise(
            _BOUNDARY_BYTE * (length - 1), lowercased, _BOUNDARY_BYTE, b""
        )
    )
    within_text = np.ones(len(data), bool)
    within_text[(offsets[1:, None] - np.arange(1, length)).ravel()] = False
    windows = sliding_int64_view(data, ">u8")[:-1]
    bounds = offsets - (length - 1) * np.arange(len(offsets))
    for start in range(0, len(data), _RUN_BYTES):
        chunk = slice(start, start + _RUN_BYTES)
        ngrams = windows[chunk].astype(np.uint64)[within_text[chunk]]
        ngrams >>= 64 - 8 * length
        ngrams |= 1 << 8 * length
        yield ngrams.view(np.int64), np.clip(bounds, 0, len(ngrams))
        bounds = bounds - len(ngrams)


def _ngram_suffix(ngram_col: str, count: str) -> Column:
    marker = f"shiftleft(1L, 8 * ({count}))"
    return expr(f"({ngram_col} & ({marker} - 1)) | {marker}")


def _bit_mask(position: Column) -> Column:
    """Return a long with only the bit at `position` modulo 64 set."""
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
