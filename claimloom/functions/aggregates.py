"""Conditional aggregates. All support map-side partial aggregation, which reduces shuffle volume for hot keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    collect_set,
    count_distinct,
    size,
    sort_array,
    when,
)

from claimloom.functions.columns import (
    ColumnLike,
    as_column,
    is_true,
    fill_null,
    row_hash,
)


def min_if(value: ColumnLike, condition: ColumnLike) -> Column:
    return F.min(_value_if(value, condition))


def max_if(value: ColumnLike, condition: ColumnLike) -> Column:
    return F.max(_value_if(value, condition))


def total(value: ColumnLike) -> Column:
    """Sum the values, returning 0 instead of null if there are no non-null values."""
    return fill_null(F.sum(value), 0)


def sum_if(value: ColumnLike, condition: ColumnLike) -> Column:
    return total(_value_if(value, condition))


def count_distinct_if(value: ColumnLike, condition: ColumnLike) -> Column:
    return count_distinct(_value_if(value, condition))


def any_row_matches(condition: ColumnLike) -> Column:
    """Return whether any row in the group matches the condition. The result is never null."""
    return is_true(bool_or(condition))


def has_multiple_values(value: ColumnLike, condition: ColumnLike) -> Column:
    """Return whether the matching rows have multiple distinct values, without a distinct count's extra shuffle."""
    return is_true(min_if(value, condition) < max_if(value, condition))


def collect_sorted_set(
    value: ColumnLike, condition: ColumnLike | None = None
) -> Column:
    """Collect distinct values in ascending order. Use only for low-cardinality columns such as dates or codes."""
    return sort_array(
        collect_set(value if condition is None else _value_if(value, condition))
    )


def concat_sorted_set(value: ColumnLike, separator: str) -> Column:
    """Join the result of `collect_sorted_set` into a delimited string, or return null if it is empty."""
    values = collect_sorted_set(value)
    return when(size(values) > 0, array_join(values, separator))


def checksum(*columns: str) -> Column:
    """Compute an order-independent checksum of the group's rows by summing their `row_hash` values."""
    return F.sum(row_hash(*columns).cast("decimal(28, 0)"))


def _value_if(value: ColumnLike, condition: ColumnLike) -> Column:
    return when(as_column(condition), as_column(value))
