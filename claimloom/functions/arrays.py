"""Helpers for selecting elements from array columns without an explode or a shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    exists,
    get,
    struct,
    transform,
    unix_micros,
)

from claimloom.functions.columns import ColumnLike, as_column, is_true, fill_null


def asc_nulls_last_key(value: Column) -> Column:
    """Build a sort key for ascending order with nulls last."""
    return struct(value.isNull().alias("missing"), value.alias("value"))


def date_desc_nulls_last_key(timestamp: Column) -> Column:
    """Build a sort key that orders dates or timestamps descending with nulls last."""
    return asc_nulls_last_key(-unix_micros(timestamp.cast("timestamp")))


def array_min_by(
    array: ColumnLike,
    predicate: Callable[[Column], Column],
    sort_keys: Callable[[Column], Sequence[Column]],
) -> Column:
    """Return the matching element with the lowest sort keys, or null if none match. Ties go to the lowest index."""
    keyed_elements = transform(
        F.filter(array, predicate),
        lambda element, index: struct(
            *sort_keys(element), index, element.alias("entry")
        ),
    )
    return array_min(keyed_elements)["entry"]


def array_find_first(
    array: ColumnLike, predicate: Callable[[Column], Column]
) -> Column:
    return get(F.filter(array, predicate), 0)


def array_exists(array: ColumnLike, predicate: Callable[[Column], Column]) -> Column:
    """Return whether any element matches the predicate, or false for a null array."""
    return is_true(exists(array, predicate))


def array_size_or_zero(array: ColumnLike) -> Column:
    """Return the array size, or 0 for a null array."""
    return fill_null(array_size(as_column(array)), 0)
