"""Cleaning and parsing of manually entered text, identifiers and postal codes."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    call_function,
    lit,
    lower,
    lpad,
    nullif,
    regexp_replace,
    replace,
    split,
    translate,
    trim,
    when,
)

from claimloom.functions.columns import ColumnLike, as_column

NULL_PLACEHOLDERS = ("", "-")
EXTENDED_NULL_PLACEHOLDERS = (*NULL_PLACEHOLDERS, "null", "n/a")

# All accented Latin letters have code points below the Greek Extended block.
_LATIN_CODE_POINTS = range(0x80, 0x1F00)
# The smallest positive double needs 324 decimal places.
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340


def blank_to_null(
    value: ColumnLike, blanks: tuple[str, ...] = NULL_PLACEHOLDERS
) -> Column:
    """Replace missing-value placeholders with null."""
    value = as_column(value)
    return when(~value.isin(*blanks), value)


def empty_to_null(value: ColumnLike) -> Column:
    return nullif(value, lit(""))


def normalise_text(value: ColumnLike) -> Column:
    """Trim and lower-case the string, returning null if the result is empty."""
    return empty_to_null(lower(trim(value)))


def collapse_spaces(value: ColumnLike) -> Column:
    """Trim the string and collapse consecutive spaces into one."""
    return regexp_replace(trim(value), " {2,}", " ")


def remove_chars(value: ColumnLike, chars: str) -> Column:
    """Remove the given characters from the string. About twice as fast as a regex."""
    for char in chars:
        value = replace(value, lit(char))
    return as_column(value)


def words(value: ColumnLike) -> Column:
    """Split the string on spaces, dropping empty tokens."""
    return array_remove(split(value, " "), "")


def normalise_zip5(value: ColumnLike) -> Column:
    """Return the first five digits, left-padded to restore leading zeros, or null if there are no digits."""
    return lpad(empty_to_null(regexp_replace(value, "[^0-9]", "")), 5, "0")


def parse_integer(value: ColumnLike) -> Column:
    """Parse a string of one to nine digits as an integer, returning null for anything else."""
    trimmed = trim(value)
    return when(trimmed.rlike(r"\A[0-9]{1,9}\z"), trimmed).try_cast("int")


def parse_double(value: ColumnLike) -> Column:
    """Parse a plain decimal string as a double. Scientific notation, non-numeric text and blanks become null."""
    trimmed = trim(value)
    return when(trimmed.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), trimmed).try_cast("double")


def format_plain_decimal(number: ColumnLike) -> Column:
    """Format a double without scientific notation, trailing zeros or negative zero."""
    return call_function(
        "format_number", as_column(number) + 0.0, lit(_PLAIN_DECIMAL_FORMAT)
    )


def fold_accents(value: ColumnLike) -> Column:
    """Lower-case the string and replace accented Latin letters with their base letters."""
    accented, unaccented = _build_accent_table()
    return regexp_replace(translate(lower(value), accented, unaccented), r"\p{M}", "")


@cache
def _build_accent_table() -> tuple[str, str]:
    """Return the lower-case letters whose NFD decomposition starts with a-z, and their base letters."""
    letters = filter(str.islower, map(chr, _LATIN_CODE_POINTS))
    base_by_letter = {
        letter: unicodedata.normalize("NFD", letter)[0] for letter in letters
    }
    base_by_letter = {
        letter: base for letter, base in base_by_letter.items() if base.isascii()
    }
    return "".join(base_by_letter), "".join(base_by_letter.values())
