"""Batch encoding to token ids with a `tokenizers` file, several times faster than encoding each text separately."""

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from claimloom.llm.segments import bounds_from_lengths
from claimloom.llm.tasks import from_byte_buffer, iter_text_chunks, to_utf8_buffer
from claimloom.llm.words import is_ascii_letter, is_space

ENCODE_SLICE_BYTES = 4 << 20

_RUN_BYTES = 3 << 20
_CACHE_BYTES = 48 << 20
_PRE_TOKENS_PER_CALL = 1024
_TOKEN_IDS_TYPE = pa.list_(pa.int32())

# The second-to-last UTF-8 bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
# Exercises every kind of split that `find_pre_token_bounds` makes, in a variety of contexts.
_PROBE_TEXT = (
    " Word, it's 12 345.\nA  b \n\n c,d.e\t\r\nf!\n\ng... é ́x ΑΣ.   y　 漢字 'll z?  "
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Splits texts into pre-tokens and calls the tokenizer only for those that are not cached.

    A pre-token is a word with its leading whitespace, or the punctuation that follows a word. Tokenizers that use
    the standard word-splitting patterns never produce a token that spans such a split. If splitting changes the
    encoding of a probe text, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, path: str, cache_bytes: int | None = None):
        self._cache_bytes = cache_bytes or _CACHE_BYTES
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)
        self.cuts = True
        self.cuts = (
            self.encode(pa.array([_PROBE_TEXT]))[0].tolist()
            == self._tokenize([_PROBE_TEXT]).values.to_pylist()
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids and the text boundaries, appending `end_id` to each text if it is given."""
        chunks = (
            iter_text_chunks(texts, _RUN_BYTES, _find_inner_split_points)
            if self.cuts
            else [texts]
        )
        ids, bounds = zip(*map(self._encode_run, chunks))
        ids, bounds = np.concatenate(ids), sum(bounds)
        if end_id is None:
            return ids, bounds
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens, which cover the texts without gaps, and the text boundaries."""
        data, offsets = to_utf8_buffer(texts)
        split_points = (
            find_pre_token_bounds(data, offsets) if self.cuts else np.unique(offsets)
        )
        return from_byte_buffer(data, split_points, pa.string()), np.searchsorted(
            split_points, offsets
        )

    def ids_of(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the list of token ids for each pre-token."""
        dict_encoded = pre_tokens.dictionary_encode()
        cache_indexes = self._learn(dict_encoded.dictionary)
        return self._known_ids.take(cache_indexes).take(dict_encoded.indices)

    def _encode_run(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pre_tokens, bounds = self.pre_tokens(texts)
        id_lists = self.ids_of(pre_tokens)
        return (
            id_lists.values.to_numpy(),
            id_lists.offsets.to_numpy().astype(np.int64)[bounds],
        )

    def _learn(self, distinct_pre_tokens: pa.Array) -> np.ndarray:
        """Add any missing pre-tokens to the cache and return the cache index of each pre-token."""
        while self._known.nbytes + self._known_ids.nbytes > self._cache_bytes:
            # Evict the newer half, because frequent words tend to be cached first.
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        matches = (
            pc.index_in(self._known, value_set=distinct_pre_tokens)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indexes = np.full(len(distinct_pre_tokens), -1)
        cache_indexes[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = distinct_pre_tokens.filter(cache_indexes < 0)
        cache_indexes[cache_indexes < 0] = len(self._known) + np.arange(len(misses))
        batches = (
            misses[i : i + _PRE_TOKENS_PER_CALL].to_pylist()
            for i in range(0, len(misses), _PRE_TOKENS_PER_CALL)
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids, *map(self._tokenize, batches)]
        )
        self._known = pa.concat_arrays([self._known, misses])
        return cache_indexes

    def _tokenize(self, pre_tokens: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            pre_tokens, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(pre_tokens)
        )
        return pa.ListArray.from_arrays(
            bounds_from_lengths(counts),
            np.array(encoding.ids, np.int32),
            _TOKEN_IDS_TYPE,
        )


@lru_cache(maxsize=2)
def get_cached_encoder(path: str, cache_bytes: int | None = None) -> Encoder:
    """Return this Python worker's encoder, whose cache is reused across tasks. `path` must be readable on executors."""
    return Encoder(path, cache_bytes)


def find_pre_token_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find split points between texts, at the start of ASCII whitespace, and between an ASCII letter and a comma or period.

    Each split depends only on the two adjacent characters.
    """
    is_split = np.zeros(len(data) + 1, bool)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_split[1:-1] = is_space(next_bytes) & (prev_bytes > 32) | is_ascii_letter(
        prev_bytes
    ) & ((next_bytes == 44) | (next_bytes == 46))
    after_multibyte = np.flatnonzero(is_split[1:-1] & (prev_bytes > 127)) + 1
    is_split[
        after_multibyte[np.isin(data[after_multibyte - 2], _UNICODE_SPACE_BYTES)]
    ] = False
    is_split[offsets] = True
    return np.flatnonzero(is_split)


def _find_inner_split_points(stretch: np.ndarray) -> np.ndarray:
    """Return the `find_pre_token_bounds` split points in a byte slice that do not depend on the surrounding bytes."""
    split_points = find_pre_token_bounds(stretch, np.array([0]))
    return split_points[split_points > 1]
