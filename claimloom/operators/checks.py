"""Data quality checks. Each returns rows of `RESULT_SCHEMA`; violations are recorded, never raised."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from claimloom.functions.aggregates import total, sum_if
from claimloom.functions.columns import alias_columns
from claimloom.operators.joins import join_dimension
from claimloom.operators.shaping import build_grid

RESULT_SCHEMA = (
    "category STRING, check_name STRING, status STRING, failed BIGINT, checked BIGINT"
)
PASS = "PASS"
FAIL = "FAIL"
WARN = "WARN"
INFO = "INFO"


@dataclass(frozen=True)
class Check:
    """A named check and the status to report when it is violated."""

    category: str
    name: str
    severity: str = FAIL

    def result(
        self, failed: Column, checked: Column, offended: Column | None = None
    ) -> Column:
        """Build the result struct. `offended` overrides the default violation condition, `failed > 0`."""
        status = when(
            failed > 0 if offended is None else offended, self.severity
        ).otherwise(PASS)
        return _build_result(self.category, lit(self.name), status, failed, checked)

    def rows_where(self, is_violation: Column) -> Column:
        """Return an aggregate check that counts violating rows. Rows where the condition is null pass."""
        return self.result(count_if(is_violation), count("*"))

    def table_unless(self, condition: Column) -> Column:
        """Return an aggregate check that requires a table-level condition. No rows are counted as failed."""
        return self.result(
            lit(0), count("*"), offended=~coalesce(condition, lit(False))
        )


def _build_result(
    category: str, name: Column, status: Column, failed: Column, checked: Column
) -> Column:
    return struct(
        alias_columns(
            category=lit(category),
            check_name=name,
            status=status,
            failed=failed.cast("bigint"),
            checked=checked.cast("bigint"),
        )
    )


def row_count_check(category: str, name: Column | str) -> Column:
    """Return an aggregate check that records the row count with status INFO."""
    return _build_result(category, lit(name), lit(INFO), lit(0), count("*"))


def run_checks(df: DataFrame, *checks: Column, by: Sequence[str] = ()) -> DataFrame:
    """Evaluate any number of aggregate checks in a single pass over `df`."""
    return (
        df.groupBy(*by).agg(array(*checks).alias("_results")).select(inline("_results"))
    )


def check_unique(
    df: DataFrame, keys: Sequence[str], check: Check, blame: str = "rows"
) -> DataFrame:
    """Check key uniqueness. `blame` selects whether to count the duplicate 'keys' or all of their 'rows'."""
    is_duplicate = col("count") > 1
    failed = {"keys": count_if(is_duplicate), "rows": sum_if("count", is_duplicate)}[
        blame
    ]
    return run_checks(df.groupBy(*keys).count(), check.result(failed, total("count")))


def find_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with a duplicate non-null key, with the occurrence count in `copies`."""
    duplicate_keys = (
        df.groupBy(*keys).agg(count("*").alias("copies")).filter("copies > 1")
    )
    return join_dimension(df, duplicate_keys, keys, "inner")


def check_columns(
    df: DataFrame, expected: Sequence[str], missing_check: Check, extra_check: Check
) -> DataFrame:
    """Count missing and unexpected columns."""
    expected_cols = set(expected)
    actual_cols = set(df.columns)
    results = [
        missing_check.result(
            lit(len(expected_cols - actual_cols)), lit(len(expected_cols))
        ),
        extra_check.result(
            lit(len(actual_cols - expected_cols)), lit(len(actual_cols))
        ),
    ]
    return build_grid(df.sparkSession).select(inline(array(*results)))


def find_conflicting_values(
    df: DataFrame, dependencies: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Find keys with multiple non-null values for each named (key, value) functional dependency, in one scan."""
    pairs = [
        struct(alias_columns(check_name=lit(name), key_value=key, value=value))
        for name, (key, value) in dependencies.items()
    ]
    return (
        df.select(inline(array(*pairs)))
        .dropna()
        .distinct()
        .groupBy("check_name", "key_value")
        .agg(
            *alias_columns(
                value_count=count("*"),
                lowest_value=F.min("value"),
                highest_value=F.max("value"),
            )
        )
        .filter("value_count > 1")
    )


def summarise_results(results: DataFrame, *keys: str) -> DataFrame:
    """Count checks, failures and warnings per category."""
    status = col("status")
    return results.groupBy(*keys, "category").agg(
        *alias_columns(
            checks=count("*"),
            failures=count_if(status == FAIL),
            warnings=count_if(status == WARN),
        )
    )
