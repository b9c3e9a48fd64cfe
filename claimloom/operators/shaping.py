"""Totals, report grids and long-to-wide reshaping."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, struct, when

from claimloom.functions.columns import ColumnLike, as_column


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_combinations(
    rows: DataFrame, **dimensions: Iterable[object] | Column
) -> DataFrame:
    """Repeat each row for every combination of a few fixed values, given as lists or array columns."""
    for name, values in dimensions.items():
        rows = rows.withColumn(
            name, explode(values if isinstance(values, Column) else lit(list(values)))
        )
    return rows


def build_grid(spark: SparkSession, **dimensions: Iterable[object]) -> DataFrame:
    """Return the Cartesian product of a few fixed value lists, one row per combination."""
    return explode_combinations(spark.range(1, numPartitions=1), **dimensions).drop(
        "id"
    )


def fill_grid(grid: DataFrame, facts: DataFrame) -> DataFrame:
    """Left join the measures in `facts` onto `grid`, filling missing values with 0."""
    measures = [name for name in facts.columns if name not in grid.columns]
    return grid.join(facts, grid.columns, "left").fillna(0, measures)


def with_total_rows(rows: DataFrame, column: str, label: str) -> DataFrame:
    """Duplicate each row with `column` set to `label`, so that grouping by `column` also yields a grand total."""
    return rows.withColumn(column, explode(array(column, lit(label))))


def unpivot(
    rows: DataFrame, name_col: str, value_col: str, sources: Mapping[str, ColumnLike]
) -> DataFrame:
    """Repeat each row per source column, with the source's name in `name_col` and its value in `value_col`."""
    entries = [
        struct(lit(name).alias(name_col), as_column(source).alias(value_col))
        for name, source in sources.items()
    ]
    return rows.select("*", inline(array(*entries)))


def pivot_wide(
    rows: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    pivot_values: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Pivot to one row per key, with a `<pivot_value>_<value_col>` column for each pivot value and value column."""
    return rows.groupBy(*keys).agg(
        *[
            F.max(when(col(pivot_col) == pivot_value, col(value_col))).alias(
                f"{pivot_value}_{value_col}"
            )
            for pivot_value in pivot_values
            for value_col in value_cols
        ]
    )
