"""Group spelling variants by mapping each word to a much more frequent word at edit distance 1.

A single edit leaves one half of a word unchanged, so words are sharded using their halves as blocking keys. Each shard
is searched with its own FM-index (`fm_index`), so no task holds more than a small part of the vocabulary.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from claimloom.functions.columns import alias_columns
from claimloom.llm.fm_index import WordIndex
from claimloom.llm.tasks import (
    Columns,
    from_byte_buffer,
    cast_id_to_long,
    map_groups,
    map_partitions,
    split_batches,
    to_utf8_buffer,
    sanitize_text,
)
from claimloom.llm.words import is_ascii_letter
from claimloom.operators.joins import anti_join, semi_join, join_dimension
from claimloom.operators.shaping import union_all
from claimloom.operators.staging import stage, get_task_count

SHARD_SYMBOLS = 500_000
MAX_GROUP_WORDS = 20_000

_SEARCHES_PER_CALL = 8192
# Lead byte of the two-byte UTF-8 sequences for U+00C0 to U+00FF.
_LATIN_UTF8_LEAD_BYTE = 0xC3


def letter_runs(documents: DataFrame) -> DataFrame:
    """Tokenize each document and return its word counts as (doc_id, word, n).

    A word is a maximal run of A-Z, a-z and U+00C0 to U+00FF, with A-Z lowercased. Null or empty texts produce no rows.
    Each input row is counted separately, including rows with a null or duplicate id.
    """

    def count_words(batch: pa.RecordBatch) -> Columns:
        data, text_bounds = to_utf8_buffer(pc.ascii_lower(batch["text"]))
        is_letter = is_ascii_letter(data) | (data == _LATIN_UTF8_LEAD_BYTE)
        is_letter[1:] |= data[:-1] == _LATIN_UTF8_LEAD_BYTE
        follows_letter = np.concatenate([[False], is_letter])
        follows_letter[text_bounds] = False
        is_word_start = is_letter & ~follows_letter[:-1]
        word_bounds = np.append(
            np.flatnonzero(is_word_start[is_letter]), np.count_nonzero(is_letter)
        )
        tokens = from_byte_buffer(
            data[is_letter], word_bounds, pa.string()
        ).dictionary_encode()
        row_indices = np.repeat(
            np.arange(len(batch)),
            np.diff(np.searchsorted(np.flatnonzero(is_word_start), text_bounds)),
        )
        packed_keys, counts = np.unique(
            row_indices << 32 | tokens.indices.to_numpy(), return_counts=True
        )
        return (
            batch["doc_id"].take(packed_keys >> 32),
            tokens.dictionary.take(packed_keys & 0xFFFFFFFF),
            counts,
        )

    texts = documents.select(cast_id_to_long(), sanitize_text())
    return map_partitions(
        texts,
        lambda batches: map(count_words, split_batches(batches)),
        "doc_id long, word string, n long",
    )


def count_vocabulary(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Sum `n` by `word`, keeping non-null words with at least `min_length` code points and `min_count` occurrences."""
    word_counts = (
        occurrences.where(length("word") >= min_length)
        .groupBy("word")
        .agg(F.sum("n").cast("long").alias("n"))
    )
    return word_counts.where(col("n") >= min_count)


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    min_ratio: float = 2,
    shard_symbols: int = SHARD_SYMBOLS,
    max_group_words: int = MAX_GROUP_WORDS,
) -> DataFrame:
    """Return (word, form, root, n, n_near, form_n) for each word that `count_vocabulary` keeps from (word, n) rows.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point; `n_near` counts a word's
    neighbours. `form` is the most frequent neighbour, with ties broken by code-point order, provided its count is at
    least `min_ratio` times the word's own; otherwise `form` and `form_n` are null. `root` is the word reached by
    following `form` transitively.

    Duplicate rows are summed, and null words, null counts and extra columns are ignored. Words may have any length and
    alphabet. Empty input gives empty output. `shard_symbols` and `max_group_words` control task size and do not affect
    the result.
    """
    if min_ratio <= 1 or min_count < 1 or min_length < 1:
        raise ValueError(
            "A form must be commoner than its word, and a word needs a code point and an occurrence."
        )
    vocabulary = stage(count_vocabulary(occurrences, min_length, min_count))
    n_symbols = 4 * (vocabulary.agg(F.sum(length("word") + 1)).first()[0] or 0)
    n_shards = max(
        -(-n_symbols // shard_symbols), get_task_count(vocabulary.sparkSession)
    )
    sharded = _assign_blocking_groups(vocabulary, max_group_words).withColumn(
        "shard", pmod("group", lit(n_shards))
    )
    shard_matches = map_groups(
        sharded,
        ["shard"],
        _search_shard,
        "word string, n_near long, near string, near_n long",
    )

    best_neighbour = F.min(
        when(col("n_near") > 0, struct(-col("near_n"), "near", "near_n"))
    )
    merged = union_all([vocabulary, shard_matches]).groupBy("word")
    merged = merged.agg(
        *alias_columns(
            n="max(n)", n_near="coalesce(sum(n_near), 0)", best=best_neighbour
        )
    )
    form = when(col("best.near_n") >= min_ratio * col("n"), col("best"))
    words = stage(
        merged.select(
            "word", "n", "n_near", *alias_columns(form=form.near, form_n=form.near_n)
        )
    )
    with_roots = join_dimension(words, _resolve_roots(words), "word")
    return with_roots.select(
        "word",
        "form",
        *alias_columns(root="coalesce(root, word)"),
        "n",
        "n_near",
        "form_n",
    )


def _assign_blocking_groups(vocabulary: DataFrame, max_group_words: int) -> DataFrame:
    """Assign each word to every blocking `group` that may contain one of its neighbours.

    A group holds the words that match a pattern of a given `length` outside the window [`low`, `high`): words of that
    length and words one code point shorter. The initial windows are the two halves of the pattern. An edit must fall
    in one half of a window or the other, so the windows of oversized groups are halved repeatedly until the groups are
    small enough or the window is a single code point.
    """
    lengths = explode(array(length("word"), length("word") + 1))
    pending = vocabulary.withColumn("length", lengths).withColumns(
        {"low": lit(0), "high": col("length")}
    )
    assigned = []
    while True:
        pending = _halve_windows(pending)
        group_sizes = pending.where("high - low > 1").groupBy("group").count()
        oversized_groups = stage(group_sizes.where(col("count") > max_group_words))
        if oversized_groups.isEmpty():
            return union_all([*assigned, pending])
        assigned.append(anti_join(pending, oversized_groups, "group"))
        pending = stage(semi_join(pending, oversized_groups, "group"))


def _halve_windows(filings: DataFrame) -> DataFrame:
    midpoint = "shiftright(low + high, 1)"
    halves = f"inline(array(struct(low, {midpoint} AS high), struct({midpoint} AS low, high)))"
    halved = filings.selectExpr("word", "n", "length", halves).where("low < high")
    affixes = expr("left(word, low)"), expr("right(word, length - high)")
    return halved.withColumn("group", xxhash64("length", "low", "high", *affixes))


def _search_shard(filings: pa.Table) -> Columns:
    """Return the neighbour count and most frequent neighbour of each word that has a neighbour in this shard.

    Word pairs are aggregated within the task, so they are never shuffled.
    """
    filings = filings.filter(
        pd.Index(filings["group"].to_numpy()).duplicated(keep=False)
    )
    if not len(filings):
        return [], [], [], []
    vocabulary = (
        filings.group_by(["word", "n"], use_threads=False).aggregate([]).sort_by("word")
    )
    words = vocabulary["word"].combine_chunks()
    counts = vocabulary["n"].to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    word_indices = pc.index_in(filings["word"], words).to_numpy()
    queries = np.stack(
        [word_indices, filings["low"].to_numpy(), filings["high"].to_numpy()]
    )
    queries = queries[:, lengths[word_indices] == filings["length"].to_numpy()]

    index = WordIndex(words.to_pylist())
    frequency_order = np.argsort(-counts, kind="stable")
    frequency_rank = np.argsort(frequency_order)
    best_rank = np.full(len(words), len(words))
    n_near = np.zeros_like(counts)
    for start in range(0, queries.shape[1], _SEARCHES_PER_CALL):
        word_ids, neighbour_ids = index.search(
            *queries[:, start : start + _SEARCHES_PER_CALL]
        )
        # Substitutions are found from both words, but deletions only from the longer one, so add their reverse pairs.
        is_deletion = lengths[neighbour_ids] < lengths[word_ids]
        word_ids, neighbour_ids = np.concatenate(
            [word_ids, neighbour_ids[is_deletion]]
        ), np.concatenate([neighbour_ids, word_ids[is_deletion]])
        n_near += np.bincount(word_ids, minlength=len(words))
        np.minimum.at(best_rank, word_ids, frequency_rank[neighbour_ids])
    matched_ids = np.flatnonzero(n_near)
    best_neighbour_ids = frequency_order[best_rank[matched_ids]]
    return (
        words.take(matched_ids),
        n_near[matched_ids],
        words.take(best_neighbour_ids),
        counts[best_neighbour_ids],
    )


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Return (word, root) for words that have a `form`, using pointer jumping: each join doubles the hops followed."""
    links = words.where("form IS NOT NULL").select("word", col("form").alias("root"))
    while True:
        next_links = links.select(alias_columns(root="word", onward="root"))
        joined = join_dimension(links, next_links, "root")
        links = stage(
            joined.select(
                "word",
                *alias_columns(
                    root="coalesce(onward, root)", moved="onward IS NOT NULL"
                ),
            )
        )
        if links.where("moved").isEmpty():
            return links.drop("moved")
