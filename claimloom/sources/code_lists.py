"""Analyst-maintained code sets, lookup tables and rules."""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    explode,
    expr,
    lit,
    min_by,
    posexplode_outer,
    struct,
    transform,
)

from claimloom.functions.arrays import array_find_first
from claimloom.functions.codes import contains_any_code, split_codes
from claimloom.functions.columns import ColumnLike, as_column, is_true
from claimloom.functions.labels import decode, string_array_literal
from claimloom.functions.text import words
from claimloom.operators.joins import with_membership_flag, semi_join, join_dimension
from claimloom.operators.pairs import substring_join

MAX_LITERAL_ENTRIES = 1000
"""Larger lists are joined instead of inlined in the query plan. This threshold does not affect results."""

_SMALL_LIST_NAMES = (
    "study",
    "severity",
    "place",
    "screening_state",
    "denied_specialty",
    "allowed_specialty",
    "payer_rule",
    "entity_type",
    "name_word",
    "street_word",
)


class CodeListEntry(NamedTuple):
    entry_id: int
    code: str
    code_type: str
    label: str


@dataclass(frozen=True)
class CodeList:
    """A code list of any size. Lookup methods set column `name` to the same values whether inlined or joined.

    A small list holds its `entries` on the driver, sorted by `entry_id`, and is inlined as literals for filter pushdown.
    For a large list, `entries` is None and `table` is joined; Spark decides from its measured size whether to broadcast.
    """

    table: DataFrame
    entries: list[CodeListEntry] | None

    def flag(self, df: DataFrame, name: str, code: ColumnLike) -> DataFrame:
        """Flag rows whose code is in the list."""
        if self.entries is not None:
            return df.withColumn(
                name, is_true(as_column(code).isin(list(self._labels)))
            )
        codes_df = self.table.select(col("code").alias("_code"))
        return with_membership_flag(
            df.withColumn("_code", as_column(code)), codes_df, "_code", name
        ).drop("_code")

    def flag_any(self, df: DataFrame, name: str, codes_col: str) -> DataFrame:
        """Flag rows whose pipe-delimited `codes_col` contains any code in the list."""
        if self.entries is not None:
            return df.withColumn(
                name, is_true(contains_any_code(codes_col, self._labels))
            )
        matches = semi_join(
            df.select(codes_col, explode(split_codes(codes_col)).alias("code")),
            self.table,
            "code",
        )
        return with_membership_flag(df, matches, codes_col, name)

    def label(self, df: DataFrame, name: str, code: ColumnLike) -> DataFrame:
        """Add the label of the first entry matching the code, or null if there is none."""
        if self.entries is not None:
            return df.withColumn(name, decode(as_column(code), self._labels))
        return _with_lookup_column(
            df, name, as_column(code), self.dictionary("_key", "_value")
        )

    def label_by_keyword(self, df: DataFrame, name: str, text: Column) -> DataFrame:
        """Add the label of the first entry whose code is a substring of `text`, or null if there is none."""
        if self.entries is not None:
            keyword = array_find_first(
                string_array_literal(self._labels),
                lambda keyword: contains(text, keyword),
            )
            return df.withColumn(name, decode(keyword, self._labels))
        # An empty keyword matches every text. Replacing it with a space and padding each text preserves that.
        texts = (
            df.select(text.alias("_key"))
            .distinct()
            .withColumn("padded", concat("_key", lit(" ")))
        )
        keywords = self.table.withColumn("keyword", expr("IF(code = '', ' ', code)"))
        matches = substring_join(texts, "padded", keywords, "keyword").filter(
            contains("_key", "code")
        )
        return _with_lookup_column(
            df,
            name,
            text,
            matches.groupBy("_key").agg(min_by("label", "entry_id").alias("_value")),
        )

    def expand_words(self, df: DataFrame, name: str, text: Column) -> DataFrame:
        """Tokenize a non-null `text`, replace listed words with their labels, and rejoin with single spaces."""
        if self.entries is not None:
            expanded = transform(
                words(text), lambda word: coalesce(decode(word, self._labels), word)
            )
            return df.withColumn(name, array_join(expanded, " "))
        texts = df.select(text.alias("text")).distinct()
        tokens = self.label(
            texts.select("text", posexplode_outer(words("text")).alias("at", "word")),
            "full",
            "word",
        )
        sorted_tokens = array_sort(
            collect_list(struct("at", coalesce("full", "word").alias("word")))
        )
        expanded = tokens.groupBy("text").agg(array_join(sorted_tokens["word"], " "))
        return _with_lookup_column(df, name, text, expanded.toDF("_key", "_value"))

    def dictionary(self, code_col: str, label_col: str) -> DataFrame:
        """Return a lookup table of each code and the label of its first entry, using the given column names."""
        return self.table.groupBy(col("code").alias(code_col)).agg(
            min_by("label", "entry_id").alias(label_col)
        )

    @cached_property
    def _labels(self) -> dict[str, str]:
        labels: dict[str, str] = {}
        for entry in self.entries:
            labels.setdefault(entry.code, entry.label)
        return labels


class CodeLists:
    """Provides access to the lists in the `code_lists` table by name, e.g. `lists["place"]`."""

    def __init__(self, code_lists: DataFrame):
        self._code_lists = code_lists
        self._lists: dict[str, CodeList] = {}

    def __getitem__(self, name: str) -> CodeList:
        if name not in self._lists:
            entries_by_list = (
                self._short_lists
                if name in self._short_lists
                else self._read_if_short(name)
            )
            self._lists[name] = CodeList(self.table(name), entries_by_list.get(name))
        return self._lists[name]

    def table(self, name: str) -> DataFrame:
        """Return all entries of a list: entry_id, code, code_type, label and category."""
        return self._code_lists.filter(col("list_name") == name).drop("list_name")

    def dictionary(self, name: str, code_col: str, label_col: str) -> DataFrame:
        """Return `CodeList.dictionary` without first collecting the list to the driver."""
        return CodeList(self.table(name), None).dictionary(code_col, label_col)

    @cached_property
    def _short_lists(self) -> dict[str, list[CodeListEntry]]:
        """Collect the small lists in a single read, provided their combined size is within `MAX_LITERAL_ENTRIES`."""
        return self._read_if_short(*_SMALL_LIST_NAMES)

    def _read_if_short(self, *names: str) -> dict[str, list[CodeListEntry]]:
        entries_df = self._code_lists.filter(col("list_name").isin(*names))
        rows = entries_df.select("list_name", *CodeListEntry._fields).take(
            MAX_LITERAL_ENTRIES + 1
        )
        if len(rows) > MAX_LITERAL_ENTRIES:
            return {}
        return {
            name: sorted(CodeListEntry(*row[1:]) for row in rows if row[0] == name)
            for name in names
        }


def _with_lookup_column(
    df: DataFrame, name: str, key: Column, lookup_df: DataFrame
) -> DataFrame:
    return (
        join_dimension(df.withColumn("_key", key), lookup_df, "_key")
        .withColumn(name, col("_value"))
        .drop("_key", "_value")
    )
