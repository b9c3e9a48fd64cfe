"""Jobs that run the operators on the input tables `documents`, `labels`, `embeddings` and `conversations`."""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, lit, sha2

from claimloom.functions.columns import is_true, alias_columns
from claimloom.llm.encoder import resolve_tokenizer_path
from claimloom.llm.grid_join import find_embedding_near_duplicates
from claimloom.llm.jaccard_join import jaccard_join
from claimloom.llm.line_dedup import drop_common_lines
from claimloom.llm.mixing import Mixture, mix_sources
from claimloom.llm.packing import tokenize_into_chunks, pack_chunks
from claimloom.llm.ppm import train_ppm
from claimloom.llm.prefix_trie import PrefixTrie, build_prefix_trie
from claimloom.llm.quality_classifier import QualityClassifier, train_quality_classifier
from claimloom.llm.quality_rules import apply_quality_rules
from claimloom.llm.segments import flatten_list_array
from claimloom.llm.source_shares import assign_cyclic_weights
from claimloom.llm.spelling import group_spellings, letter_runs
from claimloom.llm.token_files import read_token_files, write_token_files
from claimloom.llm.unigram import train_unigram
from claimloom.operators.staging import run_concurrently
from claimloom.sources.filesystem import create_scratch_dir, size_in_bytes

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (1, 2, 3)

_SMALL_TABLE_BYTES_PER_CORE = 4 << 20


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read an input table. A scan cannot split a single small file, so it is repartitioned across all cores."""
    path = f"{input_dir}/{table_name}.parquet"
    num_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    is_single_small_file = (
        len(df.inputFiles()) == 1
        and size_in_bytes(spark, path) < num_cores * _SMALL_TABLE_BYTES_PER_CORE
    )
    return df.repartition(num_cores) if is_single_small_file else df


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, is `fold`. Null ids are in no fold."""
    return is_true(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold
    )


def embedding_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vector's link count and connected component within its label, at a cosine similarity of 0.98."""
    return find_embedding_near_duplicates(
        read_table(spark, input_dir, "embeddings"), threshold=0.98, within="label"
    )


def train_classifier_from_labels(
    documents: DataFrame, input_dir: str
) -> QualityClassifier:
    """Train the quality classifier on three quarters of the `labels` table, holding out fold 2 of 4 for evaluation."""
    labels = documents.sparkSession.read.parquet(f"{input_dir}/labels.parquet")
    return train_quality_classifier(documents, labels.filter(~in_fold(2, 4)))


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's calibrated quality score, its prediction at a 0.7 threshold, and its holdout flag."""
    documents = read_table(spark, input_dir, "documents")
    scored_df = train_classifier_from_labels(documents, input_dir).classify(
        documents, threshold=0.7
    )
    return scored_df.select(
        "doc_id", in_fold(2, 4).alias("held_out"), "score", "predicted"
    )


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and word unigram models trained on 90% of the corpus."""
    documents = read_table(spark, input_dir, "documents").select(
        "doc_id", "text", in_fold(0, 10).alias("held_out")
    )
    train_df = documents.filter("NOT held_out")
    ppm, unigram = run_concurrently(
        spark, lambda: train_ppm(train_df), lambda: train_unigram(train_df)
    )
    return ppm.score(unigram.score(documents)).select(
        "doc_id",
        "held_out",
        "unigram.n_tokens",
        "unigram.n_known",
        *alias_columns(
            train_tokens=lit(unigram.tokens).cast("long"), base_score="unigram.score"
        ),
        "score",
        "bits_per_byte",
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, perplexity, and whether it passes the quality rules."""
    evaluated_df = apply_quality_rules(
        read_table(spark, input_dir, "documents"), columns=["doc_id"]
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "log_perplexity",
        "band_low",
        "band_high",
    )


def shingle_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using 4-word shingles and a Jaccard similarity of 0.85."""
    return jaccard_join(
        read_table(spark, input_dir, "documents"),
        width=4,
        similarity=0.85,
        count_links=False,
    )


def build_weighted_mixture(documents: DataFrame) -> Mixture:
    """Build a corpus-sized mixture with source weights cycling through 1, 2, 3 and at most three epochs per source."""
    return mix_sources(
        documents,
        assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        budget=1.0,
        max_epochs=3,
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return how many words `build_weighted_mixture` takes from each document, with its source's size and target."""
    return build_weighted_mixture(read_table(spark, input_dir, "documents")).usage()


def build_checksummed_chunks(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks of at most 1024 byte-level tokens (EOS id 2), with a CRC-32 of each chunk's ids."""
    chunks = tokenize_into_chunks(
        documents,
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
        end_id=2,
        capacity=1024,
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def packing_plan(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document chunk to a 1024-token sequence and an offset within it."""
    chunks = build_checksummed_chunks(
        read_table(spark, input_dir, "documents"), tokenizer_dir
    )
    return pack_chunks(chunks.drop("ids"), capacity=1024)


def token_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to ORC files, then read them back and return each document's offset and checksum."""
    export_dir = output_dir or create_scratch_dir(spark, "tokens")
    documents = spark.read.parquet(f"{input_dir}/documents.parquet")
    write_token_files(
        documents,
        export_dir,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        end_id=1,
    )
    checksum = arrow_udf(_crc32_of_ids, "long")("ids")
    return read_token_files(spark, export_dir).select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def spelling_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each word with at least five letters and three occurrences to its more frequent canonical spelling."""
    return group_spellings(letter_runs(read_table(spark, input_dir, "documents")))


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Return each node's parent, counts, words saved by prefix sharing, and a digest of conversations ending there."""
    count_cols = "n_convs", "n_children", "n_leaves", "saved_tokens"
    return trie.with_ending_digests().select(
        "conv_id", "depth", "parent_conv_id", *count_cols, "ends_sha256"
    )


def conversation_prefixes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each conversation prefix (a sequence of turns) and the number of words saved by deduplicating it."""
    return build_trie_report(
        build_prefix_trie(read_table(spark, input_dir, "conversations"))
    )


def common_line_removal(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return each document's line counts and a digest of the remaining text."""
    cleaned_df = drop_common_lines(
        read_table(spark, input_dir, "documents").select("doc_id", "text"),
        min_documents=10,
    )
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def _crc32_of_ids(lists: pa.Array) -> pa.Array:
    token_ids, offsets = flatten_list_array(lists)
    token_ids = token_ids.astype("<i4", copy=False)
    return pa.array(
        [
            zlib.crc32(token_ids[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ],
        pa.int64(),
    )
