"""Tests for the PPM, Kneser-Ney and unigram language models against symbol-by-symbol reference implementations."""

import math
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimloom.llm import byte_ngrams, jobs
from claimloom.llm.hash_arrays import MAX_BROADCAST_ENTRIES, SortedArrayLookup
from claimloom.llm.kneser_ney import train_kneser_ney
from claimloom.llm.ppm import train_ppm
from claimloom.llm.unigram import train_unigram
from tests.builders import as_dict, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    generate_prose,
    sample_dir,
    table,
    add_conflicting_columns,
    words_of,
)

TRAINING_TEXTS = [
    *(generate_prose(seed, 60) for seed in range(20)),
    generate_prose(0, 60),
    None,
]
SCORING_TEXTS = [
    generate_prose(0, 60),
    generate_prose(99, 60),
    generate_prose(5, 40, "de"),
    *EDGE_CASE_TEXTS,
]
CONFLICTING_COLUMNS = "row model chunk key value score log_probability unigram"
PARAMETRIZE_JOIN_STRATEGY = pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_ENTRIES, 0], ids=["broadcast", "joined"]
)


def context_byte_pairs(text: str | None, order: int) -> list[tuple[bytes, int]]:
    padded = b"\xff" * order + ascii_lower(text).encode() + b"\xff"
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def reference_ppm(training_texts: list, texts: list, order: int) -> list[float]:
    """Train PPM with update exclusion and return each text's log10 probability, using explicit escapes and exclusion."""
    trie = defaultdict(Counter)
    for context, byte in (
        pair for text in training_texts for pair in context_byte_pairs(text, order)
    ):
        for start in range(order + 1):
            trie[context[start:]][byte] += 1
            if trie[context[start:]][byte] > 1:
                break

    def probability(context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None, (trie[context[start:]] for start in range(order + 1))
        ):
            total = len(counts) / 2 + sum(
                count - 0.5
                for symbol, count in counts.items()
                if symbol not in excluded
            )
            if byte in counts:
                return escape_prob * (counts[byte] - 0.5) / total
            escape_prob, excluded = escape_prob * len(
                counts
            ) / 2 / total, excluded | set(counts)
        return escape_prob / (256 - len(excluded))

    assert sum(
        probability(b"ing "[-order:], byte) for byte in range(256)
    ) == pytest.approx(1)
    return [
        sum(math.log10(probability(*pair)) for pair in context_byte_pairs(text, order))
        for text in texts
    ]


def reference_kneser_ney(training_texts: list, texts: list, order: int) -> list[float]:
    top_order_counts = Counter(
        context + bytes([byte])
        for text in training_texts
        for context, byte in context_byte_pairs(text, order - 1)
    )
    raw_counts = Counter(
        ngram[start:] for ngram in top_order_counts.elements() for start in range(order)
    )
    counts = top_order_counts + Counter(
        ngram[1:] for ngram in raw_counts if len(ngram) > 1
    )
    count_of_counts = Counter((len(ngram), count) for ngram, count in counts.items())

    def discount(ngram: bytes) -> float:
        n = [count_of_counts[len(ngram), count] for count in range(5)]
        k = min(counts[ngram], 3)
        estimate = (
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            if n[k] and n[1] + n[2]
            else 0
        )
        return (
            counts[ngram]
            if raw_counts[ngram] < 2
            else estimate if 0 < estimate < k else k / 2
        )

    context_totals = Counter()
    backoff_mass = Counter()
    for ngram, count in counts.items():
        context_totals[ngram[:-1]] += count
        backoff_mass[ngram[:-1]] += discount(ngram)

    def probability(ngram: bytes) -> float:
        lower_order_prob = probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        discounted_count = counts[ngram] - discount(ngram) if ngram in counts else 0
        return (
            (discounted_count + backoff_mass[ngram[:-1]] * lower_order_prob)
            / context_totals[ngram[:-1]]
            if context_totals[ngram[:-1]]
            else lower_order_prob
        )

    assert sum(
        probability(b"ing "[1 - order :] + bytes([byte])) for byte in range(256)
    ) == pytest.approx(1)
    ngrams_per_text = (
        [
            context + bytes([byte])
            for context, byte in context_byte_pairs(text, order - 1)
        ]
        for text in texts
    )
    return [
        sum(math.log(probability(ngram)) for ngram in ngrams)
        for ngrams in ngrams_per_text
    ]


def reference_unigram(training_texts: list, texts: list) -> list[tuple]:
    counts = Counter(
        token
        for text in training_texts
        for token in [*words_of(ascii_lower(text)), None]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    counts_per_text = (
        [counts[token] for token in [*words_of(ascii_lower(text)), None]]
        for text in texts
    )
    return [
        (
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((c + 0.1) / total) for c in token_counts),
        )
        for token_counts in counts_per_text
    ]


@PARAMETRIZE_JOIN_STRATEGY
def test_ppm_scores_match_reference(spark, limit):
    model = train_ppm(
        table(spark, enumerate(TRAINING_TEXTS)), order=4, max_broadcast_entries=limit
    )
    scored_df = model.score(
        add_conflicting_columns(
            table(spark, [*enumerate(SCORING_TEXTS), (None, "one"), (None, "one")]),
            CONFLICTING_COLUMNS,
        )
    )
    rows = scored_df.orderBy(scored_df["doc_id"].asc_nulls_last()).collect()
    assert [row.score for row in rows] == pytest.approx(
        reference_ppm(TRAINING_TEXTS, [*SCORING_TEXTS, "one", "one"], 4)
    )
    assert rows[0].bits_per_byte < rows[1].bits_per_byte < rows[2].bits_per_byte
    assert {row.chunk for row in rows} == {"extra"}


@PARAMETRIZE_JOIN_STRATEGY
def test_kneser_ney_scores_match_reference_per_language(spark, limit):
    training_by_lang = {
        "en": TRAINING_TEXTS,
        None: [generate_prose(seed, 80, "de") for seed in range(6)],
        "fr": [],
    }
    schema = "doc_id long, text string, lang string"
    training_df = table(
        spark,
        [(0, text, lang) for lang, texts in training_by_lang.items() for text in texts],
        schema,
    )
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(
            (text, lang) for lang in training_by_lang for text in SCORING_TEXTS
        )
    ]
    model = train_kneser_ney(training_df, order=4, max_broadcast_entries=limit)
    actual = as_dict(
        model.score(
            add_conflicting_columns(table(spark, rows, schema), CONFLICTING_COLUMNS)
        ),
        "doc_id",
        "log_probability",
    )
    expected = [
        score
        for texts in training_by_lang.values()
        for score in reference_kneser_ney(texts, SCORING_TEXTS, 4)
    ]
    assert actual == pytest.approx(dict(enumerate(expected)))


@PARAMETRIZE_JOIN_STRATEGY
def test_unigram_scores_match_reference(spark, limit):
    model = train_unigram(
        table(spark, enumerate(TRAINING_TEXTS)), max_broadcast_entries=limit
    )
    actual = as_dict(
        model.score(
            add_conflicting_columns(
                table(spark, enumerate(SCORING_TEXTS)), CONFLICTING_COLUMNS
            )
        ),
        "doc_id",
        "unigram",
    )
    for doc_id, expected in enumerate(reference_unigram(TRAINING_TEXTS, SCORING_TEXTS)):
        assert tuple(actual[doc_id]) == pytest.approx(expected)


def test_chunked_scoring_of_long_text_matches_reference(spark, monkeypatch):
    lookup = SortedArrayLookup(
        train_ppm(
            table(spark, enumerate(TRAINING_TEXTS)), order=2
        ).table.entries.toArrow()
    )
    texts = ["", generate_prose(7, 20_000), "one"]
    monkeypatch.setattr(byte_ngrams, "_RUN_BYTES", 1001)
    log_probs = byte_ngrams.compute_log_probabilities(
        pa.array(texts), 0, lookup, length=3, interpolate=False
    )
    assert log_probs / math.log(10) == pytest.approx(
        reference_ppm(TRAINING_TEXTS, texts, 2)
    )


def test_models_trained_on_empty_input_are_uniform_and_accept_empty_input(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(1, "ab")])
    ppm = train_ppm(empty_df)
    unigram = train_unigram(empty_df)
    assert ppm.score(single_row_df).first().bits_per_byte == pytest.approx(8)
    assert to_sorted_rows(unigram.score(single_row_df), "unigram.*") == [(2, 0, 0.0)]
    assert ppm.score(unigram.score(empty_df)).isEmpty()


def test_job_trains_on_90_percent_split_and_scores_all_documents(spark):
    documents = pq.read_table(f"{sample_dir()}/documents.parquet").to_pydict()
    held_out_mask = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in documents["doc_id"]
    ]
    training_texts = [
        text
        for text, is_held_out in zip(documents["text"], held_out_mask)
        if not is_held_out
    ]
    train_tokens = sum(len(words_of(text)) + 1 for text in training_texts)
    rows_by_id = {
        row.doc_id: row
        for row in jobs.language_model_scores(spark, sample_dir()).collect()
    }
    for doc_id, is_held_out, baseline in zip(
        documents["doc_id"],
        held_out_mask,
        reference_unigram(training_texts, documents["text"]),
    ):
        row = rows_by_id.pop(doc_id)
        assert (row.held_out, row.train_tokens) == (
            is_held_out,
            train_tokens,
        ) and row.score < 0
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(baseline)
    assert not rows_by_id
