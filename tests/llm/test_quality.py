"""Tests for the quality classifier and the quality rules."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from claimloom.llm import jobs
from claimloom.llm.quality_classifier import (
    FourierFeatures,
    fit_isotonic,
    train_quality_classifier,
)
from claimloom.llm.quality_rules import apply_quality_rules
from claimloom.llm.text_statistics import compute_ratios
from tests.builders import as_dict, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_low_quality_text,
    mutate_text,
    generate_prose,
    sample_dir,
    table,
    add_conflicting_columns,
    words_of,
)

LABELS_SCHEMA = "doc_id long, quality int"
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


def reference_quality_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).standard_normal((20, 3)) * [1, 10, 100]
    features = FourierFeatures.draw(
        np.array([1.0, 10, 100]), 20_000, bandwidth=2, seed=1
    )(points)
    squared_distances = (((points[:, None] - points) / [1, 10, 100]) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.03
    )


def test_isotonic_calibration_pools_adjacent_violators():
    scores, probabilities = fit_isotonic(
        *np.array([[2, 1, 0, 3, 4], [0, 1, 0, 9, 16], [0, 1, 0, 1, 4]], float)
    )
    assert scores.tolist() == [0, 2.5, 4] and probabilities.tolist() == [0, 0.5, 1]


def test_predicts_held_out_labels_with_calibrated_scores(spark):
    data_dir = sample_dir("sf0.01")
    scores = jobs.quality_scores(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id", "left"
    )
    scores_pdf = scores.toPandas()
    held_out = scores_pdf[scores_pdf.held_out].dropna()
    assert (
        len(scores_pdf) == 1000
        and scores_pdf.score.between(0, 1).all()
        and (scores_pdf.predicted == (scores_pdf.score >= 0.7)).all()
    )
    assert (held_out.predicted == held_out.quality).mean() >= 0.97
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.02


def test_aggregated_normal_equations_match_local_ridge_fit_excluding_held_out_labels(
    spark, tmp_path
):
    texts = [
        (
            generate_low_quality_text(seed, 60)
            if seed % 3 == 0
            else generate_prose(seed, 40 + seed)
        )
        for seed in range(90)
    ]
    train_ids = [seed for seed in range(90) if zlib.crc32(str(seed).encode()) % 4 != 2]
    # The held-out labels are deliberately wrong.
    labels = [(seed, int((seed % 3 > 0) == (seed in train_ids))) for seed in range(90)]
    table(spark, labels, LABELS_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    classifier = jobs.train_classifier_from_labels(
        table(spark, enumerate(texts)), str(tmp_path)
    )

    features = classifier.features(compute_ratios(pa.array(texts)))[train_ids].astype(
        float
    )
    targets = np.array(labels)[train_ids, 1]
    centred = features - features.mean(axis=0)
    weights = np.linalg.solve(
        centred.T @ centred + 0.1 * np.eye(features.shape[1]), centred.T @ targets
    )
    intercept = targets.mean() - features.mean(axis=0) @ weights
    assert classifier.examples == len(train_ids) < 80
    assert classifier.weights == pytest.approx([*weights, intercept], abs=1e-5)


def test_classifier_handles_edge_case_rows_and_labels(spark):
    examples = [
        (
            seed,
            (
                generate_low_quality_text(seed, 60)
                if seed % 2
                else generate_prose(seed, 60)
            ),
        )
        for seed in range(120)
    ]
    labels = [(seed, 1 - seed % 2) for seed in range(120)] + [
        (0, 1),
        (2, None),
        (4, 7),
        (None, 0),
        (999, 0),
    ]
    documents = add_conflicting_columns(
        table(spark, [*examples, examples[0], (None, "no id")]), "quality target ratios"
    )
    classifier = train_quality_classifier(
        documents, table(spark, labels, LABELS_SCHEMA)
    )
    texts = [
        generate_prose(500, 60),
        generate_prose(500, 60),
        generate_low_quality_text(501, 60),
        generate_prose(502, 200_000),
        *EDGE_CASE_TEXTS,
    ]
    result = classifier.classify(
        add_conflicting_columns(table(spark, enumerate(texts)), "score predicted")
    )
    predictions = as_dict(result, "doc_id", "score", "predicted")
    assert classifier.examples == 121 and result.columns == [
        "doc_id",
        "text",
        "score",
        "predicted",
    ]
    assert (
        predictions[0] == predictions[1]
        and (predictions[0][1], predictions[2][1]) == (1, 0)
        and predictions[4] == predictions[5]
    )
    assert len(predictions) == len(texts) and all(
        0 <= score <= 1 for score, _ in predictions.values()
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(1, 1)], 1.0), ([(1, 0)], 0.0), ([(1, 0), (1, 1)], 0.5)],
)
def test_too_few_labels_produce_constant_score(spark, labels, score):
    documents = table(spark, [(1, "one text"), (2, None)])
    classifier = train_quality_classifier(
        documents, table(spark, labels, LABELS_SCHEMA)
    )
    assert to_sorted_rows(classifier.classify(documents), "score") == [(score,)] * 2
    assert classifier.classify(table(spark, [])).isEmpty()


def test_rule_counts_match_reference_on_edge_case_rows(spark):
    phrase = "a b c d e f g h i"
    filler = [f"w{i}" for i in range(42)]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 19),
        generate_prose(1, 20),
        generate_prose(2, 100_000),
        generate_low_quality_text(2, 80),
        generate_low_quality_text(3, 30),
        "a " * 8,
        "a " * 9,
    ]
    texts += [" ".join([phrase, *filler[n_skipped:], phrase]) for n_skipped in (0, 1)]
    texts += ["same\nsame\n \n \nsame \nSame\nsame\r\nsame\n\n"]
    rows = [(i, text, None if i % 2 else "en") for i, text in enumerate(texts)]
    rows += [rows[9], (None, generate_prose(4, 50), "alone")]
    result = apply_quality_rules(
        add_conflicting_columns(
            table(spark, rows, DOCUMENTS_SCHEMA), "row counts kept n_words centre words"
        )
    )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "centre",
    )
    assert to_sorted_rows(result, *columns) == sorted(
        ((row[0], *reference_quality_counts(row[1]), "extra") for row in rows), key=repr
    )
    assert result.where(
        "kept IS NULL OR (kept AND base_failed) OR (lang = 'alone' AND NOT kept)"
    ).isEmpty()


def test_perplexity_bands_reject_gibberish_templates_and_wrong_language(spark):
    rows = [
        (seed, generate_prose(seed, 30 + 7 * seed, lang), lang)
        for lang in ("en", "de")
        for seed in range(80)
    ]
    rng = random.Random(0)
    gibberish = " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(200)
    )
    top_words = [
        word for word, _ in Counter(words_of(generate_prose(0, 5000))).most_common(5)
    ]
    template = " ".join(rng.choices(top_words, k=600))
    rows += [
        (100, gibberish, "en"),
        (101, template, "en"),
        (102, generate_prose(300, 60, "de"), "en"),
    ]
    rejected = apply_quality_rules(
        table(spark, rows, DOCUMENTS_SCHEMA), columns=["doc_id"]
    ).where("NOT kept")
    is_above_band = col("log_perplexity") > col("band_high")
    assert to_sorted_rows(rejected, "doc_id", is_above_band) == [
        (100, True),
        (101, False),
        (102, True),
    ]
    assert rejected.where("base_failed").isEmpty()


@pytest.mark.parametrize("changes", [0, 2], ids=["exact", "near"])
@pytest.mark.parametrize("lang", ["en", "de"], ids=["large", "small"])
def test_heavily_duplicated_text_does_not_shift_scores_or_bands(spark, lang, changes):
    rows = [(seed, generate_prose(seed, 100 + seed), "en") for seed in range(150)]
    rows += [
        (200 + seed, generate_prose(seed, 100 + 3 * seed, "de"), "de")
        for seed in range(48)
    ]
    # Synthetic data: prose with a symbol after every word, and one clean text duplicated into a third of all rows.
    noisy_text, original_text = "# ".join(
        words_of(generate_prose(300, 150, lang))
    ), " ".join(words_of(generate_prose(301, 300, lang)))
    rows += [(300, noisy_text, lang), (301, original_text, lang)]
    duplicates = [
        (1000 + seed, mutate_text(original_text, changes, seed), lang)
        for seed in range(len(rows) // 2)
    ]

    def run_rules(documents: list[tuple]) -> dict:
        result = apply_quality_rules(
            table(spark, documents, DOCUMENTS_SCHEMA), columns=["doc_id"]
        )
        assert result.count() == len(documents)
        return as_dict(
            result, "doc_id", "kept", "log_perplexity", "band_low", "band_high"
        )

    baseline = run_rules(rows)
    with_duplicates = run_rules(rows + duplicates)
    assert [doc_id for doc_id, (kept, *_) in with_duplicates.items() if not kept] == [
        300
    ]
    # Allow a wider tolerance because a near-duplicate may be counted in place of the original.
    for doc_id, expected in baseline.items():
        assert with_duplicates[doc_id] == pytest.approx(
            expected, rel=0.02 if changes else 1e-9
        )


def generate_mixed_quality_corpus() -> list[tuple]:
    """Generate prose in two languages, with a few documents corrupted by a symbol after every word."""
    rows = [
        (seed, generate_prose(seed, 60 + 2 * seed, lang), lang)
        for seed, lang in enumerate(["en", "en", "de"] * 40)
    ]
    return rows + [
        (300 + seed, "# ".join(words_of(generate_prose(300 + seed, 150))), "en")
        for seed in range(4)
    ]


def make_short_documents(count: int, lang: str) -> list[tuple]:
    """Return distinct two-word documents with synthetic session IDs."""
    return [
        (1000 + seed, f"session {random.Random(seed).getrandbits(128):x}", lang)
        for seed in range(count)
    ]


def test_rows_failing_base_rules_do_not_affect_other_rows(spark):
    def run_rules(documents: list[tuple]) -> dict:
        result = apply_quality_rules(
            table(spark, documents, DOCUMENTS_SCHEMA), columns=["doc_id"]
        )
        return as_dict(
            result, "doc_id", "kept", "log_perplexity", "band_low", "band_high"
        )

    baseline = run_rules(generate_mixed_quality_corpus())
    with_short_docs = run_rules(
        generate_mixed_quality_corpus()
        + make_short_documents(800, "en")
        + [(-1, "too short", "fr")]
    )
    assert (
        set()
        < {doc_id for doc_id, (kept, *_) in baseline.items() if not kept}
        <= {300, 301, 302, 303}
    )
    assert all(
        with_short_docs[doc_id] == pytest.approx(expected, rel=1e-9)
        for doc_id, expected in baseline.items()
    )
    assert not any(
        with_short_docs[doc_id][0]
        for doc_id in with_short_docs.keys() - baseline.keys()
    ) and with_short_docs[-1][2:] == (None, None)


def test_bands_and_kept_flags_match_reference(spark):
    rows = generate_mixed_quality_corpus() + make_short_documents(40, "en")
    result = apply_quality_rules(
        table(spark, rows, DOCUMENTS_SCHEMA), margin=0.01, deviations=1
    ).collect()
    for lang in ("en", "de"):
        passing = [
            row
            for row in result
            if row.lang == lang and not reference_quality_counts(row.text)[-1]
        ]
        log_perplexities, sqrt_lengths = np.transpose(
            [(row.log_perplexity, np.sqrt(row.n_words + 1)) for row in passing]
        )
        median = np.median(log_perplexities.round(2))
        half_width = (
            0.01 * median
            + 1.4826
            * np.median((abs(log_perplexities - median) * sqrt_lengths).round(2))
            / sqrt_lengths
        )
        in_band = (abs(log_perplexities - median) <= half_width).tolist()
        assert [row.band_high for row in passing] == pytest.approx(median + half_width)
        assert [row.kept for row in passing] == in_band and 0.5 < np.mean(
            in_band
        ) < 0.95


def test_rules_keep_documents_labelled_high_quality(spark):
    data_dir = sample_dir("sf0.01")
    labelled = jobs.quality_verdicts(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    keep_rates_df = (
        labelled.where("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")).alias("share"))
    )
    keep_rates = as_dict(keep_rates_df, "quality", "share")
    assert keep_rates[1] >= 0.99 and keep_rates[0] < 0.5


def test_rules_return_no_rows_for_empty_input(spark):
    assert apply_quality_rules(table(spark, [], DOCUMENTS_SCHEMA)).isEmpty()
