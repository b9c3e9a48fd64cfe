"""Ordered regular expression rules, stored in a table of any size.

Most patterns can only match a text that contains one of a few literal strings. Joining on these literals prefilters
the rules, so each text is tested only against its few candidate rules and the rules with no required literal.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    min_by,
    regexp_replace,
    rlike,
    shiftright,
    struct,
)

from claimloom.functions.columns import alias_columns
from claimloom.operators.pairs import substring_join
from claimloom.operators.ranking import with_row_number
from claimloom.operators.shaping import union_all
from claimloom.operators.staging import stage

_RULES_SCHEMA = "ARRAY<STRUCT<place: BIGINT, pattern: STRING, literals: ARRAY<STRING>, label: STRING>>"
_RULES_PER_TASK_BITS = 16

# One regex token: quoted text, an escape, a (possibly nested) character class, a {m,n} quantifier, or a character.
_REGEX_TOKEN = re.compile(
    r"\\Q.*?(?:\\E|\Z)|\\.|\[\^?\]?(?:\\.|\[[^\]]*\]|[^\]])*\]|\{[\d,]*\}|.", re.DOTALL
)
# Inline flags change how characters match, and these escapes consume the following characters as an argument.
_UNSUPPORTED_SYNTAX = re.compile(r"\(\?[a-zA-Z-]|\\[0-9cgkpuxNPQ]")
# Sentinel prepended to every text, so that rules with no required literal still have a join key.
_MATCH_ALL_LITERAL = "\x01"


def build_pattern_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build rules from (Java regex, label) pairs. '.' includes newlines; '^' and '$' anchor to the whole text."""

    def build_rule(position: int, pattern: str, label: str) -> Column:
        strict_pattern = "".join(
            r"\z" if token == "$" else token for token in _REGEX_TOKEN.findall(pattern)
        )
        return struct(
            *map(
                lit,
                (
                    position,
                    f"(?s){strict_pattern}",
                    extract_required_literals(pattern),
                    label,
                ),
            )
        )

    rules_array = array(
        *(build_rule(position, *rule) for position, rule in enumerate(rules))
    )
    return spark.range(1, numPartitions=1).select(
        inline(rules_array.cast(_RULES_SCHEMA))
    )


def build_word_rules(entries: DataFrame) -> DataFrame:
    """Build whole-word rules from (entry_id, code, label). Codes match literally, with no adjacent A-Z or 0-9."""
    escaped = regexp_replace("code", r"\p{Punct}", r"\\$0")
    pattern = concat(lit("(?<![A-Z0-9])"), escaped, lit("(?![A-Z0-9])"))
    return entries.select(
        *alias_columns(place="entry_id", pattern=pattern, literals=array("code")),
        "label",
    )


def concat_rules(*rule_sets: DataFrame) -> DataFrame:
    """Concatenate rule sets in order and number the rules from 1 in `rule_no`."""
    rules = union_all(
        rule_set.withColumn("section", lit(index))
        for index, rule_set in enumerate(rule_sets)
    )
    bucket = struct("section", shiftright("place", _RULES_PER_TASK_BITS))
    numbered_rules = with_row_number(rules, bucket, ["place"], "rule_no")
    return stage(
        numbered_rules.select(
            col("rule_no").cast("int"), "pattern", "literals", "label"
        )
    )


def find_candidate_rules(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each distinct `text` to the rules from `concat_rules` that have a literal in it or require no literal."""
    rule_literals = rules.withColumn("literal", explode("literals")).drop("literals")
    rule_literals = rule_literals.replace("", _MATCH_ALL_LITERAL, "literal")
    prefixed_texts = (
        texts.select("text")
        .distinct()
        .withColumn("marked", concat(lit(_MATCH_ALL_LITERAL), "text"))
    )
    return substring_join(prefixed_texts, "marked", rule_literals, "literal").drop(
        "marked", "literal"
    )


def find_first_matching_rule(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return (text, rule_no, label, matching_rules) for each distinct `text` that matches at least one rule."""
    # Stage the candidates, or Spark would push the regex filter down ahead of the literal check.
    matches = stage(find_candidate_rules(texts, rules).distinct()).filter(
        rlike("text", col("pattern"))
    )
    first_rule_aggs = alias_columns(
        rule_no=F.min("rule_no"), label=min_by("label", "rule_no")
    )
    return matches.groupBy("text").agg(
        *first_rule_aggs, count("*").cast("int").alias("matching_rules")
    )


def extract_required_literals(pattern: str) -> list[str]:
    """Return each alternative's longest literal outside any group. Every match contains at least one of them."""
    if _UNSUPPORTED_SYNTAX.search(pattern):
        return [""]
    alternatives, depth = [[""]], 0
    for token in _REGEX_TOKEN.findall(pattern):
        depth += (token == "(") - (token == ")")
        literals = alternatives[-1]
        if token == "|" and not depth:
            alternatives.append([""])
        elif _is_literal(token) and not depth:
            literals[-1] += token[-1]
        else:
            literals[-1:] = literals[-1][:-1] if token[0] in "?*{" else literals[-1], ""
    return sorted({max(literals, key=len) for literals in alternatives})


def _is_literal(token: str) -> bool:
    if len(token) == 1:
        return token not in r"\.^$|?*+()[]{}"
    return token[0] == "\\" and not token[1].isalnum()
