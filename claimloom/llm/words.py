"""Vectorized word, n-gram and line operations on batches of texts. Words are delimited by ASCII whitespace."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from claimloom.llm.segments import bounds_from_lengths, segment_ids, segment_sums
from claimloom.llm.tasks import iter_text_chunks, to_utf8_buffer

# The five primes of the XXH64 hash function, and the seed of Spark's `xxhash64`.
_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
_SPARK_SEED = 42

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64

# Intermediate arrays use about twenty times the text size in memory, so very long texts are processed in chunks.
_RUN_BYTES = 1 << 20
_RUN_WORDS = 1 << 18


class TokenizedTexts(NamedTuple):
    """Texts split into words.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` starts at byte offset `edges[t]` and word offset `bounds[t]`.
    """

    data: np.ndarray
    edges: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Hashing is vectorized across words, eight bytes at a time."""
        lengths = self.ends - self.starts
        blocks = sliding_int64_view(self.data, "<u8")
        hashes = lengths.view(np.uint64) * np.uint64(_PRIMES[0])
        hashes = xxh64_avalanche(
            hashes ^ blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            block = (
                blocks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = xxh64_avalanche(hashes[pending] ^ block)
            pending = pending[remaining_bytes > 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def holding(self, byte_mask: np.ndarray) -> np.ndarray:
        """Return whether each word contains a byte selected by `byte_mask`, which must not select whitespace."""
        return np.logical_or.reduceat(byte_mask, self.starts)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | (data - np.uint8(9) < 5)


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return (data | 32) - np.uint8(97) < 26


def split_words(texts: pa.Array) -> TokenizedTexts:
    data, byte_offsets = to_utf8_buffer(texts)
    in_word = ~is_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[byte_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return TokenizedTexts(
        data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
    )


def iter_word_batches(texts: pa.Array) -> Iterator[TokenizedTexts]:
    """Apply `split_words` to the texts chunk by chunk. Words never span chunks."""
    return map(
        split_words,
        iter_text_chunks(
            texts, _RUN_BYTES, lambda data: np.flatnonzero(is_space(data))
        ),
    )


def count_words(texts: pa.Array) -> np.ndarray:
    return sum(words.counts for words in iter_word_batches(texts))


def get_word_offsets(
    texts: pa.Array, text_idx: np.ndarray, word_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of word `word_idx[i]` of text `text_idx[i]`.

    Offsets refer to the concatenated bytes of all texts, and are 0 if the word does not exist.
    """
    starts = np.zeros(len(word_idx), np.int64)
    ends = np.zeros(len(word_idx), np.int64)
    offset = 0
    for words in iter_word_batches(texts):
        in_chunk = (word_idx >= 0) & (word_idx < words.counts[text_idx])
        flat_idx = (words.bounds[text_idx] + word_idx)[in_chunk]
        starts[in_chunk], ends[in_chunk] = (
            offset + words.starts[flat_idx],
            offset + words.ends[flat_idx],
        )
        word_idx = word_idx - words.counts[text_idx]
        offset = offset + len(words.data)
    return starts, ends


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word and the offsets that delimit each text's words."""
    return hash_and_count_words(texts, lambda words: ())[:2]


def hash_and_count_words(
    texts: pa.Array, count_fn: Callable[[TokenizedTexts], Sequence[np.ndarray]]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the `hash_words` result and, from the same pass, the per-text counts of `count_fn` summed over chunks."""
    hashes, offsets, counts = zip(
        *(
            (words.hashes(), words.bounds, count_fn(words))
            for words in iter_word_batches(texts)
        )
    )
    return np.concatenate(hashes), sum(offsets), np.sum(counts, axis=0)


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each n-gram of `width` words within a text, and the offsets delimiting each text's n-grams."""
    is_start = is_ngram_start(offsets, width)
    ngram_offsets = bounds_from_lengths(np.maximum(np.diff(offsets) - width + 1, 0))
    ngram_hashes = np.empty(ngram_offsets[-1], np.uint64)
    write_pos = 0
    end = len(hashes) - width + 1
    for start in range(0, end, _RUN_WORDS):
        stop = min(start + _RUN_WORDS, end)
        rolling_hashes = hashes[start:stop].copy()
        for shift in range(1, width):
            rolling_hashes *= np.uint64(_PRIMES[0])
            rolling_hashes += hashes[start + shift : stop + shift]
        valid_hashes = xxh64_avalanche(rolling_hashes[is_start[start:stop]])
        ngram_hashes[write_pos : write_pos + len(valid_hashes)] = valid_hashes
        write_pos += len(valid_hashes)
    return ngram_hashes, ngram_offsets


def is_ngram_start(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return whether each word starts an n-gram of `width` words that fits within its text."""
    counts = np.diff(offsets)
    tail_counts = np.minimum(counts, width - 1)
    return np.repeat(
        np.tile([True, False], len(counts)),
        np.column_stack([counts - tail_counts, tail_counts]).ravel(),
    )


def flag_duplicates_in_text(
    hashes: np.ndarray, offsets: np.ndarray, first_too: bool = False
) -> np.ndarray:
    """Flag hashes that occur earlier in the same text. With `first_too`, also flag a duplicate's first occurrence.

    Equal hashes share their low byte, so large inputs are bucketed by that byte and processed one bucket at a time.
    """
    num_buckets = min(len(hashes) // _RUN_WORDS + 1, 255)
    bucket_ids = hashes.astype(np.uint8) % num_buckets
    is_duplicate = np.empty(len(hashes), bool)
    for bucket in range(num_buckets):
        indices = np.flatnonzero(bucket_ids == bucket)
        keys = hashes[indices] ^ xxh64_avalanche(
            segment_ids(np.searchsorted(indices, offsets)).view(np.uint64)
        )
        is_duplicate[indices] = pd.Index(keys, copy=False).duplicated(
            keep=False if first_too else "first"
        )
    return is_duplicate


def count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    offsets = bounds_from_lengths(line_lists.value_lengths().to_numpy())
    is_non_blank = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    is_duplicate = flag_duplicates_in_text(
        lines.dictionary_encode().indices.to_numpy().astype(np.uint64), offsets
    )
    return segment_sums(is_non_blank, offsets), segment_sums(
        is_non_blank & is_duplicate, offsets
    )


def sliding_int64_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return an array whose element `i` is `data[i:i + 8]` read as an integer, zero-padded past the end."""
    return np.ndarray(
        len(data) + 1,
        dtype,
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def xxh64_avalanche(values: np.ndarray) -> np.ndarray:
    """Apply the XXH64 finalizer, a bijection on uint64 in which each input bit affects every output bit."""
    values = values ^ values >> 33
    values *= np.uint64(_PRIMES[1])
    values ^= values >> 29
    values *= np.uint64(_PRIMES[2])
    values ^= values >> 32
    return values


def spark_xxhash64(values: np.ndarray) -> np.ndarray:
    """Compute the same hashes as Spark's `xxhash64` on a long column."""
    prime1, prime2, _, prime4, prime5 = map(np.uint64, _PRIMES)
    state = _rotate_left(
        values.view(np.uint64) * prime2, 31
    ) * prime1 ^ prime5 + np.uint64(_SPARK_SEED + 8)
    return xxh64_avalanche(_rotate_left(state, 27) * prime1 + prime4).view(np.int64)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
