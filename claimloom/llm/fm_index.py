"""A bidirectional FM-index over a delimited word list (Lam et al., 2009), with batched pattern search.

The indexed text is the cyclic string `$word$word...`. A partial match is represented by a *span* (a bidirectional
suffix array interval): its first suffix rank in the text, the first suffix rank of its reverse in the reversed text,
and its occurrence count. Spans are stored as the columns of an array with these three rows. Extending a match at
either end updates both ranks, so a search can change direction.
"""

from collections.abc import Iterator

import numpy as np

from claimloom.llm.segments import bounds_from_lengths

LEFT, RIGHT = -1, 1

_DELIMITER = 0
# Per direction: the span row updated by LF mapping, and the row that is only offset within the previous span.
_ROWS_BY_DIRECTION = {LEFT: (0, 1), RIGHT: (1, 0)}
_SIZE_ROW = 2


class WordIndex:
    """Indexes a sorted, deduplicated word list to find words that differ by one substitution or deletion."""

    def __init__(self, words: list[str]):
        bounds = bounds_from_lengths(np.fromiter(map(len, words), np.int64, len(words)))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = np.cumsum(np.bincount(code_points) > 0, dtype=np.int32)[code_points]
        self._text = np.insert(symbols, bounds, _DELIMITER)
        self._starts = bounds + np.arange(1, len(bounds) + 1)
        self._transforms = {
            LEFT: _BurrowsWheelerTransform(self._text[:-1]),
            RIGHT: _BurrowsWheelerTransform(self._text[:0:-1]),
        }

    def search(
        self, words: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (word, match) pairs of list indexes where the edit falls in the window [`low`, `high`) of the word.

        The longer part outside the window is matched exactly, up to its delimiter. The search then reverses
        direction and matches the window with one edit. Only the first symbol in a run of equal symbols may be
        deleted, so non-overlapping windows never return the same pair.
        """
        starts = self._starts[words]
        ends = self._starts[words + 1] - 1
        is_rightward = low >= ends - starts - high
        pairs = []
        for direction, mask, first_positions in (
            (RIGHT, is_rightward, starts + low),
            (LEFT, ~is_rightward, starts + high - 1),
        ):
            query_ids = np.flatnonzero(mask)
            initial_spans = np.repeat(
                [[0], [0], [len(self._text) - 1]], len(query_ids), axis=1
            ).astype(np.int32)
            matched, spans = self._match_to_delimiter(
                initial_spans, first_positions[query_ids] - direction, -direction
            )
            query_ids = query_ids[matched]
            edits = self._edits(
                spans, first_positions[query_ids], (high - low)[query_ids], direction
            )
            for edited, edited_spans, next_positions in edits:
                completed, word_spans = self._match_to_delimiter(
                    edited_spans, next_positions, direction
                )
                # Suffixes that start with a delimiter sort first, in list order, so the rank is the word index.
                pairs.append(
                    np.stack([words[query_ids[edited[completed]]], word_spans[0]])
                )
        return tuple(np.concatenate([np.empty((2, 0), np.int64), *pairs], axis=1))

    def _edits(
        self,
        spans: np.ndarray,
        positions: np.ndarray,
        width: np.ndarray,
        direction: int,
    ) -> Iterator[tuple]:
        """Scan the windows and yield the candidate single edits as (query ids, spans, next text positions)."""
        query_ids = np.arange(len(positions))
        while len(query_ids):
            expected = self._text[positions]
            deleted = np.flatnonzero(expected != self._text[positions - 1])
            rank = spans[_ROWS_BY_DIRECTION[direction][0]]
            replaced, symbols = self._transforms[direction].distinct(
                rank, rank + spans[_SIZE_ROW]
            )
            is_substitution = (symbols != expected[replaced]) & (symbols != _DELIMITER)
            replaced = replaced[is_substitution]
            symbols = symbols[is_substitution]
            edited = np.concatenate([deleted, replaced])
            edited_spans = np.hstack(
                [
                    spans[:, deleted],
                    self._extend(spans[:, replaced], symbols, direction),
                ]
            )
            yield query_ids[edited], edited_spans, positions[edited] + direction

            spans = self._extend(spans, expected, direction)
            width = width - 1
            # Prune spans of size one, which match only the query word itself.
            active = (width > 0) & (spans[_SIZE_ROW] > 1)
            query_ids = query_ids[active]
            spans = spans[:, active]
            positions = positions[active] + direction
            width = width[active]

    def _match_to_delimiter(
        self, spans: np.ndarray, positions: np.ndarray, direction: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend each span with the text from `positions` through the next delimiter; return the matching ids and spans."""
        query_ids = np.arange(len(positions))
        matched_ids = [query_ids[:0]]
        matched_spans = [spans[:, :0]]
        while len(query_ids):
            symbols = self._text[positions]
            spans = self._extend(spans, symbols, direction)
            has_match = spans[_SIZE_ROW] > 0
            at_delimiter = symbols == _DELIMITER
            if (done := has_match & at_delimiter).any():
                matched_ids.append(query_ids[done])
                matched_spans.append(spans[:, done])
            active = has_match & ~at_delimiter
            query_ids = query_ids[active]
            spans = spans[:, active]
            positions = positions[active] + direction
        return np.concatenate(matched_ids), np.hstack(matched_spans)

    def _extend(
        self, spans: np.ndarray, symbols: np.ndarray, direction: int
    ) -> np.ndarray:
        lf_row, offset_row = _ROWS_BY_DIRECTION[direction]
        extended = np.empty_like(spans, order="C")
        low, high, num_smaller = self._transforms[direction].follow(
            spans[lf_row], spans[lf_row] + spans[_SIZE_ROW], symbols
        )
        extended[lf_row], extended[offset_row], extended[_SIZE_ROW] = (
            low,
            spans[offset_row] + num_smaller,
            high - low,
        )
        return extended


class _BurrowsWheelerTransform:
    """The Burrows-Wheeler transform of a cyclic text, stored as a wavelet matrix so that any alphabet fits in memory."""

    def __init__(self, text: np.ndarray):
        bwt = text[sort_rotations(text) - 1]
        self._levels = []
        for bit in reversed(range(int(text.max()).bit_length())):
            is_set = (bwt >> bit & 1).astype(bool)
            rank1 = bounds_from_lengths(is_set).astype(np.int32)
            self._levels.append((bit, rank1, len(bwt) - int(rank1[-1])))
            bwt = np.concatenate([bwt[~is_set], bwt[is_set]])
        # Equal symbols are contiguous after the last level. `_shift` maps each run to its position in sorted order.
        run_starts = np.flatnonzero(np.diff(bwt, prepend=-1))
        self._shift = bounds_from_lengths(np.bincount(text))[:-1].astype(np.int32)
        self._shift[bwt[run_starts]] -= run_starts.astype(np.int32)

    def follow(
        self, low: np.ndarray, high: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the rank intervals after prepending `symbols`, and the number of suffixes preceded by a smaller symbol."""
        num_smaller = np.zeros_like(low)
        for bit, rank1, num_zeros in self._levels:
            is_set = (symbols >> bit & 1).astype(bool)
            rank1_low, rank1_high = rank1[low], rank1[high]
            low, high = low - rank1_low, high - rank1_high
            num_smaller += is_set * (high - low)
            low = np.where(is_set, num_zeros + rank1_low, low)
            high = np.where(is_set, num_zeros + rank1_high, high)
        return low + self._shift[symbols], high + self._shift[symbols], num_smaller

    def distinct(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (interval id, symbol) for each distinct symbol that precedes a suffix in each rank interval."""
        interval_ids = np.arange(len(low))
        symbols = np.zeros_like(low)
        for bit, rank1, num_zeros in self._levels:
            low, high = (
                np.concatenate([bound - rank1[bound], num_zeros + rank1[bound]])
                for bound in (low, high)
            )
            interval_ids = np.tile(interval_ids, 2)
            symbols = np.concatenate([symbols, symbols | 1 << bit])
            non_empty = low < high
            low, high, interval_ids, symbols = (
                low[non_empty],
                high[non_empty],
                interval_ids[non_empty],
                symbols[non_empty],
            )
        return interval_ids, symbols


def sort_rotations(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of the text's rotations in sorted order, using prefix doubling. Rotations must be distinct."""
    keys, prefix_length = text.astype(np.int64), 1
    while True:
        # Pack pairs of keys into one int64 while they fit, which avoids most of the sorts.
        while (
            bits := max(int(keys.max()).bit_length(), 1)
        ) < 32 and prefix_length < len(text):
            keys = keys << bits | np.roll(keys, -prefix_length)
            prefix_length = 2 * prefix_length
        order = np.argsort(keys)
        ranks = bounds_from_lengths(np.diff(keys[order]) != 0)
        if ranks[-1] == len(text) - 1 or prefix_length >= len(text):
            return order
        keys[order] = ranks
