"""Removes boilerplate lines shared by many documents, such as menus, footers and licence notices. Runs entirely in the JVM."""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    expr,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from claimloom.functions.columns import alias_columns
from claimloom.llm.tasks import sanitize_text
from claimloom.operators.joins import semi_join
from claimloom.operators.staging import stage, temporary_stage

MAX_BROADCAST_ENTRIES = 1_000_000

_LINE_HASH_COLUMNS = ["hash_high", "hash_low"]


def drop_common_lines(
    documents: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Remove common lines from each (doc_id, text) row, adding `n_lines` (the original count) and `n_dropped`.

    Lines are compared by a normalized key: ASCII whitespace is trimmed and A-Z is lowercased. A line is removed if
    its key has at least `min_length` code points and occurs in at least `min_documents` documents. The remaining
    lines keep their content and order.

    Only 128-bit line hashes and line positions are counted and joined, and all counts use map-side aggregation, so
    a line that occurs in every document causes no skew. The texts are not shuffled if at most
    `max_broadcast_entries` lines are removed, and are shuffled once otherwise. Each text is split entirely in
    memory, in linear time.

    A null or empty text counts as one empty line and is returned as an empty string, as is a text whose lines are
    all removed. Rows with the same id count as one document, and rows with a null id count once per distinct text;
    all rows are returned. Other columns are preserved, but existing `n_lines` and `n_dropped` columns are
    overwritten. Empty input produces empty output.
    """

    def broadcast_if_small(df: DataFrame, entries_per_row: Column) -> DataFrame:
        is_small = (
            df.agg(F.sum(entries_per_row)).first()[0] or 0
        ) <= max_broadcast_entries
        return broadcast(df) if is_small else df

    texts = documents.select(struct("*").alias("row"), "doc_id", sanitize_text())
    texts = texts.withColumn("text_hash", xxhash64("text"))
    with temporary_stage(_hash_lines(texts, min_length)) as lines, temporary_stage(
        _find_common_hashes(lines, min_documents)
    ) as common_hashes:
        dropped_lines = semi_join(
            lines, broadcast_if_small(common_hashes, lit(1)), _LINE_HASH_COLUMNS
        )
        by_text = dropped_lines.groupBy(
            alias_columns(cut_id="doc_id", cut_hash="text_hash")
        )
        dropped_positions = stage(by_text.agg(collect_set("position").alias("dropped")))
    join_condition = expr("doc_id <=> cut_id AND text_hash = cut_hash")
    return _reassemble_texts(
        texts.join(
            broadcast_if_small(dropped_positions, size("dropped")),
            join_condition,
            "left",
        )
    )


def line_key(line: Column) -> Column:
    """Return the line's normalized deduplication key, with ASCII whitespace trimmed and A-Z lowercased.

    `lower` is much faster than `translate`, but also changes non-ASCII letters, so it is only used on ASCII lines.
    """
    is_ascii = octet_length(line) == length(line)
    lowercased = when(is_ascii, lower(line)).otherwise(
        translate(line, ascii_uppercase, ascii_lowercase)
    )
    return btrim(lowercased, lit(whitespace))


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    keys = posexplode(transform(split("text", "\n"), line_key)).alias("position", "key")
    lines = texts.select("doc_id", "text_hash", keys).filter(
        length("key") >= min_length
    )
    hash_columns = alias_columns(
        hash_high=xxhash64("key"), hash_low=xxhash64(lit(1), "key")
    )
    return lines.select("doc_id", "text_hash", "position", *hash_columns)


def _find_common_hashes(lines: DataFrame, min_documents: int) -> DataFrame:
    occurrences = lines.select(
        *_LINE_HASH_COLUMNS,
        "doc_id",
        *alias_columns(unnamed="IF(doc_id IS NULL, text_hash, 0)"),
    ).distinct()
    return (
        occurrences.groupBy(*_LINE_HASH_COLUMNS)
        .count()
        .filter(col("count") >= min_documents)
        .drop("count")
    )


def _reassemble_texts(texts: DataFrame) -> DataFrame:
    split_texts = texts.select(
        "row",
        *alias_columns(lines=split("text", "\n"), dropped=coalesce("dropped", array())),
    )
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    updated_row = (
        col("row")
        .withField(
            "text",
            array_join(
                transform(retained_positions, lambda position: col("lines")[position]),
                "\n",
            ),
        )
        .withField("n_lines", size("lines").cast("long"))
        .withField("n_dropped", size("dropped").cast("long"))
    )
    return split_texts.select(updated_row.alias("row")).select("row.*")
