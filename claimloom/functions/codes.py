"""Normalisation and matching of diagnosis, procedure and drug codes."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    concat,
    contains,
    lit,
    rlike,
    sort_array,
    split,
    startswith,
    upper,
)

from claimloom.functions.columns import ColumnLike
from claimloom.functions.text import empty_to_null, remove_chars

INJECTED_DRUG_PREFIX = "J"


def normalise_codes(code_list: ColumnLike) -> Column:
    """Upper-case the codes and remove spaces, dots and hyphens, preserving pipe delimiters."""
    return upper(remove_chars(code_list, " .-"))


def normalise_code(code: ColumnLike) -> Column:
    """Normalise a single code, returning null if the result is empty."""
    return empty_to_null(normalise_codes(code))


def split_codes(code_list: ColumnLike) -> Column:
    """Split a pipe-delimited string into an array of non-empty codes."""
    return array_remove(split(code_list, r"\|"), "")


def deduplicate_code_list(code_list: ColumnLike) -> Column:
    """Deduplicate and sort a pipe-delimited code list, returning null if it has no codes."""
    return empty_to_null(
        array_join(sort_array(array_distinct(split_codes(code_list))), "|")
    )


def contains_any_code(code_list: ColumnLike, codes: Iterable[str]) -> Column:
    """Return whether a pipe-delimited list has an exact match for any of the codes, without splitting it."""
    codes = [code for code in codes if code and "|" not in code]
    if not codes:
        return lit(False)
    delimited = concat(lit("|"), code_list, lit("|"))
    if len(codes) == 1:
        return contains(delimited, lit(f"|{codes[0]}|"))
    return rlike(delimited, lit(rf"\|(?:{'|'.join(map(re.escape, codes))})\|"))


def is_injected_drug(procedure_code: ColumnLike) -> Column:
    return startswith(procedure_code, lit(INJECTED_DRUG_PREFIX))
