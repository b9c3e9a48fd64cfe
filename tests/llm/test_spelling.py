"""Tests for spelling groups and the underlying FM-index. All words are synthetic, and many are deliberately misspelt."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm import jobs, spelling
from claimloom.llm.fm_index import WordIndex, sort_rotations
from claimloom.llm.spelling import group_spellings, letter_runs
from claimloom.llm.statements import render_statement
from tests import oracle
from tests.brute_force import edit_distance
from tests.builders import to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    generate_prose,
    run_sql,
    sample_dir,
    table,
    add_conflicting_columns,
)

COUNTS_SCHEMA = "word string, n long"


def reference_letter_runs(text: str | None) -> list[str]:
    return re.findall("[a-zÀ-ÿ]+", ascii_lower(text))


def reference_spelling_groups(counts: dict[str, int]) -> list[tuple]:
    neighbours = {
        word: [
            other
            for other in counts
            if abs(len(word) - len(other)) < 2 and edit_distance(word, other) == 1
        ]
        for word in counts
    }
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    preferred_forms = {
        word: other
        for word, other in top_neighbour.items()
        if counts[other] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    rows = [
        (word, preferred_forms.get(word), find_root(word), n, len(neighbours[word]))
        for word, n in counts.items()
    ]
    return sorted(((*row, counts.get(row[1])) for row in rows), key=repr)


@given(st.lists(st.sampled_from([1, 2, 70_000]), max_size=90))
def test_rotations_are_sorted(symbols):
    text = [0, *symbols]
    assert sort_rotations(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:] + text[:i]
    )


@settings(deadline=None)
@given(
    st.sets(st.text("abé😀", min_size=1, max_size=6), min_size=1, max_size=40).map(
        sorted
    ),
    st.integers(1, 6),
)
def test_windowed_search_finds_each_neighbour_exactly_once(words, width):
    queries = [
        (word_id, start, min(start + width, len(word)))
        for word_id, word in enumerate(words)
        for start in range(0, len(word), width)
    ]
    actual = sorted(zip(*WordIndex(words).search(*np.transpose(queries))))
    pairs = product(enumerate(words), repeat=2)
    assert actual == [
        (i, j)
        for (i, a), (j, b) in pairs
        if len(b) <= len(a) and edit_distance(a, b) == 1
    ]


def test_preferred_form_requires_double_count_and_breaks_ties_by_code_point(spark):
    counts = [
        ("colour", 24),
        ("coloür", 24),
        ("colur", 12),
        ("colür", 13),
        ("kolur", 6),
        ("kolurr", 3),
        ("coloer", 3),
    ]
    counts += [("colors", 2), ("colr", 50), ("alone", 3)]
    assert to_sorted_rows(group_spellings(table(spark, counts, COUNTS_SCHEMA))) == [
        ("alone", None, "alone", 3, 0, None),
        ("coloer", "colour", "colour", 3, 2, 24),
        ("colour", None, "colour", 24, 3, None),
        ("coloür", None, "coloür", 24, 3, None),
        ("colur", "colour", "colour", 12, 3, 24),
        ("colür", None, "colür", 13, 2, None),
        ("kolur", "colur", "colour", 6, 2, 12),
        ("kolurr", "kolur", "colour", 3, 1, 6),
    ]


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_symbols": 400, "max_group_words": 6}], ids=["default", "tiny"]
)
def test_dense_vocabulary_matches_brute_force_at_any_task_size(spark, sizes):
    rng = random.Random(2)
    words = [
        "".join(rng.choices("abß漢", [5, 5, 1, 1], k=rng.randint(1, 8)))
        for _ in range(700)
    ]
    counts = {word: 2 ** rng.randint(0, 8) for word in words}
    counts |= {"x" * length: 2**length for length in range(1, 41)}
    grouped = group_spellings(
        table(spark, counts.items(), COUNTS_SCHEMA), min_length=1, min_count=1, **sizes
    )
    assert to_sorted_rows(grouped) == reference_spelling_groups(counts)


def test_words_with_common_prefix_are_split_into_bounded_groups(spark, monkeypatch):
    words = ["sameness" + "".join(suffix) for suffix in product("abc", repeat=8)]
    captured_dfs = []
    original_map_groups = spelling.map_groups
    monkeypatch.setattr(
        spelling,
        "map_groups",
        lambda df, *args: captured_dfs.append(df) or original_map_groups(df, *args),
    )
    grouped = group_spellings(
        table(spark, [(word, 3) for word in words], COUNTS_SCHEMA), max_group_words=100
    )
    assert to_sorted_rows(grouped, "n_near") == [(16,)] * len(words)
    assert captured_dfs[0].groupBy("group").count().filter("count > 100").isEmpty()


def test_letter_runs_match_regex_on_edge_case_rows(spark):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "ends",
                "begins",
                "À×ÿĀ¿a",
                "ÿ",
                "Ã",
                "123",
                generate_prose(1, 200_000, "de"),
            ]
        )
    ]
    rows += [rows[3], (None, "No Id no")]
    runs = letter_runs(add_conflicting_columns(table(spark, rows), "word n"))
    expected = [
        (doc_id, *word_count)
        for doc_id, text in rows
        for word_count in Counter(reference_letter_runs(text)).items()
    ]
    assert to_sorted_rows(runs) == sorted(expected, key=repr)


def test_handles_edge_case_counts_very_long_words_and_empty_input(spark):
    long_word = "ab" * 1500
    rows = [
        ("twice", 2),
        ("twice", 2),
        ("twice", None),
        ("never", None),
        (None, 9),
        ("", 9),
        (long_word, 8),
        (long_word[1:], 3),
    ]
    grouped = group_spellings(
        add_conflicting_columns(
            table(spark, rows, COUNTS_SCHEMA), "form root group shard length low near"
        )
    )
    expected = [
        ("twice", None, "twice", 4, 0, None),
        (long_word, None, long_word, 8, 1, None),
        (long_word[1:], long_word, long_word, 3, 1, 8),
    ]
    assert to_sorted_rows(grouped) == sorted(expected, key=repr)
    assert group_spellings(letter_runs(table(spark, []))).isEmpty()
    with pytest.raises(ValueError):
        group_spellings(grouped, min_ratio=1)


def test_job_matches_reference_sql(spark):
    sql = render_statement(
        "spelling_groups", occurrences=render_statement("letter_runs")
    )
    oracle.assert_same_table(
        jobs.spelling_groups(spark, sample_dir()),
        run_sql(sql, sample_dir(), "documents"),
    )
