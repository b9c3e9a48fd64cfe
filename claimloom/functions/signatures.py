"""String signatures that give an upper bound on similarity scores without comparing the strings directly.

At a low threshold, two strings can match without sharing any rare substring, so candidates are filtered by the
*number* of short tokens they share. Each class stores signatures in a bitmap index, with one bit per string and
token, and sums the bitmaps of the query's tokens (ScanCount; Li, Lu and Lu, 2008).
"""

import sys
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence

import numpy as np
from pyspark import cloudpickle


class EditSignatures:
    """Computes an upper bound on `edit_similarity` from shared bigrams and skip-bigrams.

    An alignment is a chain of matched characters from the start marker to the end marker. A link that spans d
    positions costs d - 1 edits. That is at least 2d/3, minus 1/3 if d is 2, or minus 2/3 if d is 1.
    """

    def __init__(self, texts: Sequence[str]):
        self._lengths = np.array([len(text) for text in texts], np.int32)
        self._adjacent = _BitmapIndex([_character_pairs(text, 1) for text in texts])
        self._close = _BitmapIndex(
            [_character_pairs(text, 1) + _character_pairs(text, 2) for text in texts]
        )

    def at_most(self, query: str) -> np.ndarray:
        """Return an upper bound on the edit similarity between `query` and each indexed string."""
        bigrams = _character_pairs(query, 1)
        skip_bigrams = _character_pairs(query, 2)
        short_link_bitmaps = self._close.of(bigrams)
        short_link_bitmaps[:-1] |= self._close.of(skip_bigrams)
        overlap_counts = self._adjacent.count(
            np.concatenate([self._adjacent.of(bigrams), short_link_bitmaps])
        )
        max_lengths = np.maximum(self._lengths, max(len(query), 1))
        return (
            np.minimum(
                (max_lengths + overlap_counts - 2) // 3,
                np.minimum(self._lengths, len(query)),
            ).clip(0)
            / max_lengths
        )


class TokenSetSignatures:
    """Computes an upper bound on `token_set_score` from shared words, characters and bigrams, ignoring word order.

    Consecutive characters of a common subsequence either form a shared bigram or have an unmatched character
    between them.
    """

    def __init__(self, texts: Sequence[str]):
        texts = [_deduplicate_words(text) for text in texts]
        self._lengths = np.array([len(text) for text in texts], np.int32)
        self._words = _BitmapIndex([text.split(" ") for text in texts])
        self._characters = _BitmapIndex([_number_occurrences(text) for text in texts])
        self._bigrams = _BitmapIndex([_word_bigrams(text) for text in texts])

    def at_most(self, query: str) -> np.ndarray:
        """Return an upper bound on the token-set score between `query` and each indexed string."""
        query = _deduplicate_words(query)
        words = query.split(" ")
        total_lengths = self._lengths + len(query)
        shared_lengths = (
            self._words.count(self._words.of(words), [len(word) + 1 for word in words])
            - 1
        ).clip(0)
        char_overlap = self._characters.count(
            self._characters.of(_number_occurrences(query))
        )
        bigram_overlap = self._bigrams.count(self._bigrams.of(_word_bigrams(query)))
        containment = shared_lengths / (
            shared_lengths + np.minimum(self._lengths, len(query)).clip(1)
        )
        return 200 * np.maximum(
            containment,
            np.minimum(char_overlap, (total_lengths + bigram_overlap - 1) // 3)
            / total_lengths.clip(1),
        )


class _BitmapIndex:
    """An inverted index that maps each token to a bitmap of the strings containing it."""

    def __init__(self, signatures: Sequence[Sequence[Hashable]]):
        self._texts, self._rows = len(signatures), {}
        token_ids = [
            self._rows.setdefault(token, len(self._rows) + 1)
            for tokens in signatures
            for token in tokens
        ]
        text_ids = np.repeat(
            np.arange(self._texts), [len(tokens) for tokens in signatures]
        )
        self._bits = np.zeros((len(self._rows) + 1, -(-self._texts // 8)), np.uint8)
        np.bitwise_or.at(
            self._bits,
            (np.array(token_ids, np.intp), text_ids // 8),
            (128 >> text_ids % 8).astype(np.uint8),
        )

    def of(self, tokens: Iterable[Hashable]) -> np.ndarray:
        return self._bits[[self._rows.get(token, 0) for token in tokens]]

    def count(
        self, bitmaps: np.ndarray, weights: Sequence[int] | None = None
    ) -> np.ndarray:
        """For each indexed string, count the bitmaps that have its bit set, or sum their `weights` if given."""
        bits = np.unpackbits(bitmaps, axis=1, count=self._texts)
        if weights is not None:
            return (bits * np.array(weights, np.int32)[:, None]).sum(
                axis=0, dtype=np.int32
            )
        return bits.sum(axis=0, dtype=np.min_scalar_type(len(bits))).astype(np.int32)


def _character_pairs(text: str, distance: int) -> list[tuple[str, str]]:
    padded = f"^{text}$"
    return list(zip(padded, padded[distance:]))


def _deduplicate_words(text: str) -> str:
    return " ".join(dict.fromkeys(filter(None, text.split(" "))))


def _word_bigrams(text: str) -> list[tuple]:
    return _number_occurrences(zip(f" {text}", f"{text} "))


def _number_occurrences(tokens: Iterable[Hashable]) -> list[tuple]:
    """Pair each token with its occurrence index, so that set intersection behaves like multiset intersection."""
    return [
        (token, index)
        for token, count in Counter(tokens).items()
        for index in range(count)
    ]


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
