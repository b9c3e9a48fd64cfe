"""A five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the input directory, and processes the previous stage's
full output. All but the last return the columns of `documents`. Null text is treated as empty, extra columns pass
through unchanged regardless of their names, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from claimloom.llm.jaccard_join import drop_near_duplicates
from claimloom.llm.jobs import (
    build_checksummed_chunks,
    train_classifier_from_labels,
    read_table,
    build_weighted_mixture,
)
from claimloom.llm.packing import pack_chunks
from claimloom.llm.quality_rules import apply_quality_rules
from claimloom.operators.staging import stage


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that score below 0.7 on a classifier trained on the input `labels` table.

    Duplicate rows are kept or dropped together. If no document is labelled, there is no training data and all are kept.
    """
    classifier = train_classifier_from_labels(docs, sf_dir)
    return docs.filter(classifier.score() >= 0.7) if classifier.examples else docs


def filter_by_quality_rules(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are too short, repetitive, or outside their language's perplexity range.

    Empty texts are dropped, a null language forms its own group, and duplicate rows are kept or dropped together.
    """
    flagged_df = apply_quality_rules(
        docs.select("text", "lang", struct("*").alias("document")), columns=["document"]
    )
    return flagged_df.filter("kept").select("document.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, using 5-word shingles and a Jaccard threshold of 0.8.

    Rows with no id or no words are not clustered and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def sample_by_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return the weighted mixture: one row per document per epoch that samples it, cut at sampled block boundaries.

    Texts with no words are never sampled. The null source is weighted last, and duplicate rows are sampled as usual.
    """
    sampled_df = build_weighted_mixture(docs).passages()
    return sampled_df.withColumns(_recomputed_length_columns(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk of each row with its token ids and its position in a packed 1024-token sequence.

    An upsampled document is packed once per occurrence, and an empty text yields only the EOS token.
    """
    return pack_chunks(build_checksummed_chunks(docs), capacity=1024)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_quality_rules),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", sample_by_source_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input `documents` table, materialising each result in the shared staging directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs


def _recomputed_length_columns(docs: DataFrame) -> dict[str, Column]:
    """Return an expression that recomputes `n_chars` from the current text, if `docs` has that column."""
    return {
        field.name: length("text").cast(field.dataType)
        for field in docs.schema
        if field.name == "n_chars"
    }
