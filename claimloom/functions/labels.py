"""Map values to labels using ordered rules, numeric bands and small lookup dictionaries."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, map_from_arrays, try_element_at, when

from claimloom.functions.columns import ColumnLike, as_column, fill_null

UNKNOWN = "Unknown"
ALL = "ALL"

Bands = Mapping[str, tuple[int | None, int | None]]
"""Maps each label to its inclusive (lower, upper) bounds. None means unbounded."""


def fill_unknown(value: ColumnLike) -> Column:
    return fill_null(value, UNKNOWN)


def case_when(rules: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Build a CASE WHEN expression from (condition, value) rules, evaluated in order."""
    case_expr = None
    for condition, value in rules:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def in_band(value: ColumnLike, low: int | None, high: int | None) -> Column:
    value = as_column(value)
    if low is None:
        return value <= high
    return value >= low if high is None else value.between(low, high)


def band_label(value: ColumnLike, bands: Bands, default: str | None = None) -> Column:
    value = as_column(value)
    return case_when(
        ((in_band(value, *bounds), label) for label, bounds in bands.items()), default
    )


def decode(code: ColumnLike, labels: Mapping[str, str]) -> Column:
    """Look up the code's label in a small dictionary, returning null if it is not found."""
    return try_element_at(
        map_from_arrays(
            string_array_literal(labels), string_array_literal(labels.values())
        ),
        code,
    )


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a literal that has type `array<string>` even when it is empty."""
    return lit(list(values)).cast("array<string>")
