"""Flag documents that are too short or repetitive, or whose perplexity is an outlier for their language."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, median, rint, sqrt, struct, xxhash64

from claimloom.llm.copies import group_near_duplicates, text_digest
from claimloom.llm.kneser_ney import KneserNeyModel, train_kneser_ney
from claimloom.llm.text_statistics import (
    COUNT_FIELDS,
    count_repeated_words,
    text_counts,
)
from claimloom.operators.joins import join_dimension
from claimloom.operators.staging import stage, temporary_stage

# Converts the median absolute deviation (MAD) of a normal distribution to its standard deviation.
_MAD_SCALE_FACTOR = 1.4826


def apply_quality_rules(
    documents: DataFrame,
    model: KneserNeyModel | None = None,
    columns: Sequence[str] = ("*",),
    min_words: int = 20,
    max_repeat_percent: int = 30,
    margin: float = 0.15,
    deviations: float = 4.0,
) -> DataFrame:
    """Evaluate each (text, lang) row and return its `columns` with a `kept` flag and the metrics behind it.

    `base_failed` flags texts with fewer than `min_words` words or more than `max_repeat_percent` of their words in
    repeated windows, based on `text_counts`. The remaining texts are kept if their `log_perplexity`, in nats per word
    containing a letter, is between `band_low` and `band_high`. Gibberish and markup fall above the band, and templated
    text below it. If no `model` is given, one is trained on the documents themselves.

    Only texts that pass the base rules are used to train the model and compute the bands, and each group of exact or
    near duplicates among them (`group_near_duplicates`) counts once. Otherwise a large number of stubs or a heavily
    duplicated text would widen or shift the band.

    Each language's band is centred on the median over its duplicate groups. Its half-width is `margin` times that
    median plus `deviations` robust standard errors. The standard error shrinks with the square root of the word
    count, because perplexity is noisier for short texts than for long ones.

    Null text is treated as empty and therefore fails. A null `lang` is treated as a separate language, and the only
    document of a language is always within its band. The band is null if every text in the language fails. Duplicates
    are all evaluated and returned, and empty input gives empty output. Input columns with the same name as a result
    column are replaced. The selected `columns` are staged to shared storage once. Very long texts are processed in
    chunks, with the same result, and need about five times their size in memory.
    """

    def fails_base_rules(n_words, n_repeat_words):
        return (n_words < min_words) | (
            100 * n_repeat_words > max_repeat_percent * n_words
        )

    duplicate_groups = group_near_duplicates(
        documents, excluded=lambda texts: fails_base_rules(*count_repeated_words(texts))
    )
    model = model or train_kneser_ney(
        duplicate_groups.one_of_each(documents.select("text", "lang", text_digest()))
    )
    scored = model.score(documents).select(
        struct(*columns).alias("row"),
        text_digest(),
        xxhash64("lang").alias("language"),
        text_counts().alias("counts"),
        "log_probability",
    )
    # The model also predicts the end-of-text token, so count it as a word.
    scored = stage(scored).withColumn("words", col("counts.n_letter_words") + 1)
    scored = scored.withColumn("log_perplexity", -col("log_probability") / col("words"))
    with temporary_stage(
        duplicate_groups.one_of_each(
            scored.select("digest", "language", "words", "log_perplexity")
        )
    ) as deduplicated:
        language_stats = _compute_language_stats(deduplicated)

    centre, counts = col("centre"), col("counts")
    half_width = margin * centre + deviations * col("spread") / sqrt("words")
    base_failed = fails_base_rules(counts.n_words, counts.n_repeat_words)
    result_columns = {name: counts[name] for name in COUNT_FIELDS} | {
        "base_failed": base_failed,
        "log_perplexity": col("log_perplexity"),
        "band_low": centre - half_width,
        "band_high": centre + half_width,
        "kept": ~base_failed
        & col("log_perplexity").between(centre - half_width, centre + half_width),
    }
    row = col("row")
    for name, value in result_columns.items():
        row = row.withField(name, value)
    return (
        join_dimension(scored, language_stats, "language")
        .select(row.alias("row"))
        .select("row.*")
    )


def _compute_language_stats(scored: DataFrame) -> DataFrame:
    """Return (language, centre, spread): the median log perplexity and the robust per-word standard deviation."""
    medians = stage(
        scored.groupBy("language").agg(_median(col("log_perplexity")).alias("centre"))
    )
    deviation = F.abs(col("log_perplexity") - col("centre")) * sqrt("words")
    grouped = join_dimension(scored, medians, "language").groupBy("language", "centre")
    return stage(grouped.agg((_MAD_SCALE_FACTOR * _median(deviation)).alias("spread")))


def _median(value: Column) -> Column:
    """Return the median of `value` rounded to two decimals.

    Spark keeps a count per distinct value, so rounding reduces the aggregation state to a small, mergeable histogram.
    """
    return median(rint(value * 100) / 100)
