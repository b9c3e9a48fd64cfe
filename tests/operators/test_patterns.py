"""Tests for ordered pattern-matching rules. All payer names are fictional."""

import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.operators import patterns
from tests.builders import to_sorted_rows

ATOMS = st.sampled_from(
    [
        "A",
        "B",
        "AB",
        " ",
        ".",
        r"\.",
        r"\|",
        "[AB]",
        "[|(]",
        "(A|B)",
        "(?:AB)",
        r"\w",
        "(A(B)?)",
    ]
)
QUANTIFIERS = st.sampled_from(["", "", "", "?", "*", "+", "{0,2}", "{2}", "*?", "+?"])
SEQUENCES = st.lists(st.builds(str.__add__, ATOMS, QUANTIFIERS), max_size=4).map(
    "".join
)


@pytest.mark.parametrize(
    ("pattern", "literals"),
    [
        ("(^| )RX$", ["RX"]),
        ("COMMUNITY.* OF ", ["COMMUNITY"]),
        (r"ALDERS?|\bBIRCH\b|A\.B", ["A.B", "ALDER", "BIRCH"]),
        ("OAK|.", ["", "OAK"]),
        ("(?i)oak", [""]),
        (r"\x41", [""]),
    ],
)
def test_extracts_required_literals(pattern, literals):
    assert patterns.extract_required_literals(pattern) == literals


@settings(max_examples=500, deadline=None)
@given(
    st.lists(SEQUENCES, min_size=1, max_size=2).map("|".join),
    st.lists(st.text("AB .|(", max_size=5), min_size=20),
)
def test_every_match_contains_a_required_literal(pattern, texts):
    literals = patterns.extract_required_literals(pattern)
    assert all(
        any(literal in text for literal in literals)
        for text in texts
        if re.search(pattern, text)
    )


def test_large_rule_set_matches_linear_scan_and_prunes_candidates(spark):
    rng = Random(1)
    codes = ["ESI", "A.B", "C+ (D)", "E\\", "É", "ESI"] + [
        "".join(rng.choices("FGHIJK", k=6)) for _ in range(1500)
    ]
    texts = [
        "ESI",
        "DESIGN",
        "ESI-RX",
        "ESI RX",
        "ESI RX\n",
        "ESI2",
        "AXB",
        "A.B",
        "C+ (D) É",
    ]
    texts += ["E\\", "TO\nOF", "", "$5"]
    texts += [
        f"{rng.choice(codes)}{rng.choice(['', ' '])}{rng.choice(codes)}"
        for _ in range(150)
    ]
    leading_rules = [("(^| )RX$", "rx"), ("^TO.OF", "dot")]
    trailing_rules = [(r"[$]\d|^$", "odd"), ("^[A-Z]{12}$", "long")]
    entries = [(7 - 100_000 * i, code, f"group {i}") for i, code in enumerate(codes)]
    rules = patterns.concat_rules(
        patterns.build_pattern_rules(spark, leading_rules),
        patterns.build_word_rules(
            spark.createDataFrame(entries, "entry_id LONG, code STRING, label STRING")
        ),
        patterns.build_pattern_rules(spark, []),
        patterns.build_pattern_rules(spark, trailing_rules),
    )

    word_rules = [
        (f"(?<![A-Z0-9]){re.escape(code)}(?![A-Z0-9])", label)
        for _, code, label in sorted(entries)
    ]
    ordered_rules = leading_rules + word_rules + trailing_rules
    compiled_rules = [
        (re.compile(re.sub(r"\$$", r"\\Z", pattern), re.DOTALL), label)
        for pattern, label in ordered_rules
    ]
    matches_by_text = {
        text: [
            (rule_no, label)
            for rule_no, (regex, label) in enumerate(compiled_rules, 1)
            if regex.search(text)
        ]
        for text in texts
    }
    texts_df = spark.createDataFrame(
        [(text,) for text in [*texts, "ESI", None]], "text STRING"
    )
    expected = [
        (text, *matches[0], len(matches))
        for text, matches in matches_by_text.items()
        if matches
    ]
    assert to_sorted_rows(patterns.find_first_matching_rule(texts_df, rules)) == sorted(
        expected, key=repr
    )
    assert not matches_by_text["DESIGN"] and patterns.find_candidate_rules(
        texts_df, rules
    ).count() < 0.005 * len(texts) * len(compiled_rules)
