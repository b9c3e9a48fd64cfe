"""Per-document count and ratio features for the quality filters."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from claimloom.llm.segments import to_list_array, segment_sums
from claimloom.llm.tasks import text_udf, sanitize_text
from claimloom.llm.words import (
    TokenizedTexts,
    count_lines,
    is_ascii_letter,
    is_ngram_start,
    flag_duplicates_in_text,
    hash_and_count_words,
    hash_ngrams,
    hash_words,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_letter_words",
)
RATIO_FIELDS = (
    "log_words",
    "log_word_bytes",
    "log_line_words",
    "lower_case",
    "upper_case",
    "digits",
    "symbols",
    "stops",
    "exclamations",
    "non_ascii",
    "short_words",
    "letterless_words",
    "repeated_words",
    "stuttered_words",
    "repeated_lines",
)


def text_counts() -> Column:
    """Return a struct of `COUNT_FIELDS` for the `text` column. All counts are 0 for null text.

    word_chars: code points in words. n_symbols: characters in `SYMBOLS`. n_dup_lines: non-blank lines that
    duplicate an earlier line. n_repeat_words: words covered by an 8-gram that occurs at least twice in the text.
    n_letter_words: words containing an ASCII letter or any non-ASCII character.
    """
    return text_udf(
        _compute_counts, ", ".join(f"{name} long" for name in COUNT_FIELDS)
    )(sanitize_text())


def text_ratios() -> Column:
    """Return an array of `RATIO_FIELDS` for the `text` column.

    Size features are log-scaled and the rest are fractions. All values are 0 for text without words.
    """
    return text_udf(
        lambda texts: to_list_array(compute_ratios(texts)), "array<double>"
    )(sanitize_text())


def compute_ratios(texts: pa.Array) -> np.ndarray:
    """Compute one row of `RATIO_FIELDS` per text."""
    n_lines, n_dup_lines = count_lines(texts)
    hashes, offsets, (word_bytes, n_short, n_letterless, *class_counts) = (
        hash_and_count_words(texts, _count_character_classes)
    )
    n_words = np.diff(offsets)
    equals_previous = np.zeros(len(hashes) + 1, bool)
    equals_previous[1:-1] = hashes[1:] == hashes[:-1]
    equals_previous[offsets] = False
    repeat_counts = [
        segment_sums(mask, offsets)
        for mask in (flag_duplicates_in_text(hashes, offsets), equals_previous[:-1])
    ]

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    return np.column_stack(
        [
            *map(
                np.log1p,
                (
                    n_words,
                    safe_divide(word_bytes, n_words),
                    safe_divide(n_words, n_lines),
                ),
            ),
            *(safe_divide(count, word_bytes) for count in class_counts),
            *(
                safe_divide(count, n_words)
                for count in (n_short, n_letterless, *repeat_counts)
            ),
            safe_divide(n_dup_lines, n_lines),
        ]
    )


def count_repeated_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return `n_words` and `n_repeat_words` for each text."""
    hashes, offsets = hash_words(texts)
    return np.diff(offsets), _count_words_in_repeated_windows(hashes, offsets)


def _count_character_classes(words: TokenizedTexts) -> list[np.ndarray]:
    """Count each text's word bytes, short words, words without a letter, and bytes in each character class."""
    data = words.data
    lengths = words.ends - words.starts
    class_masks = (
        _in_byte_range(data, b"az"),
        _in_byte_range(data, b"AZ"),
        _in_byte_range(data, b"09"),
        _in_byte_set(data, SYMBOLS),
        _in_byte_set(data, b".,;:"),
        _in_byte_set(data, b"!?"),
        data > 127,
    )
    word_stats = [
        segment_sums(values, words.bounds)
        for values in (lengths, lengths <= 3, ~_has_letter(words))
    ]
    return word_stats + [segment_sums(mask, words.edges) for mask in class_masks]


def _compute_counts(texts: pa.Array) -> pa.Array:
    def count_chunk(words: TokenizedTexts) -> tuple[np.ndarray, ...]:
        return (
            np.diff(words.edges)
            - segment_sums(words.ends - words.starts, words.bounds),
            segment_sums(_in_byte_set(words.data, SYMBOLS), words.edges),
            segment_sums(_has_letter(words), words.bounds),
        )

    _, n_dup_lines = count_lines(texts)
    hashes, offsets, (n_whitespace, n_symbols, n_letter_words) = hash_and_count_words(
        texts, count_chunk
    )
    counts = (
        np.diff(offsets),
        pc.utf8_length(texts).to_numpy() - n_whitespace,
        n_symbols,
        n_dup_lines,
        _count_words_in_repeated_windows(hashes, offsets),
        n_letter_words,
    )
    return pa.StructArray.from_arrays(counts, COUNT_FIELDS)


def _count_words_in_repeated_windows(
    hashes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    is_repeated = flag_duplicates_in_text(
        *hash_ngrams(hashes, offsets, REPEAT_WINDOW), first_too=True
    )
    is_repeat_start = np.zeros(len(hashes), bool)
    is_repeat_start[is_ngram_start(offsets, REPEAT_WINDOW)] = is_repeated
    is_covered = is_repeat_start.copy()
    for shift in range(1, REPEAT_WINDOW):
        is_covered[shift:] |= is_repeat_start[:-shift]
    return segment_sums(is_covered, offsets)


def _has_letter(words: TokenizedTexts) -> np.ndarray:
    return words.holding(is_ascii_letter(words.data) | (words.data > 127))


def _in_byte_range(data: np.ndarray, byte_range: bytes) -> np.ndarray:
    return (data >= byte_range[0]) & (data <= byte_range[1])


def _in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == byte for byte in byte_set])
