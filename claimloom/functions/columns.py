"""Helpers for building column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, struct, to_json, xxhash64

ColumnLike = Column | str
"""A Column, a column name or a SQL expression string."""


def as_column(value: ColumnLike) -> Column:
    return expr(value) if isinstance(value, str) else value


def is_true(condition: ColumnLike) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(as_column(condition), lit(False))


def fill_null(value: ColumnLike, default: object) -> Column:
    """Replace nulls with a literal default."""
    return coalesce(value, lit(default))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if none are given."""
    conditions = list(conditions)
    return reduce(or_, conditions) if conditions else lit(False)


def row_hash(*columns: str) -> Column:
    """Compute a 64-bit row hash. `xxhash64` alone skips nulls, so (x, null) and (null, x) would collide."""
    return xxhash64(to_json(struct(*columns)), *columns)


def alias_columns(**columns: ColumnLike) -> list[Column]:
    """Alias each column to its keyword name, for use in `select` or `agg`."""
    return [
        expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in columns.items()
    ]
