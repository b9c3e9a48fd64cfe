"""Equi-joins for fact tables whose join keys may be skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from claimloom.functions.columns import is_true

Keys = str | Sequence[str]

MAX_BROADCAST_KEYS = 500_000


def to_key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def join_dimension(
    df: DataFrame, dimension: DataFrame, on: Keys, how: str = "left"
) -> DataFrame:
    """Join facts to a dimension with a plan that is eligible for adaptive query execution (AQE) skew handling.

    Spark only splits a skewed join whose two inputs come straight from a shuffle and whose
    partitioning nothing else relies on. A plain join to a dimension that was just grouped by the
    key, or one followed by a grouping on it, does not qualify and sends a hot key to one task.
    Null-safe equality is partitioned on derived expressions, so this join always gets its own
    shuffles, or a broadcast when the dimension is small. Null keys still never match.
    """
    aliases = {key: f"_lookup_{key}" for key in to_key_list(on)}
    keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in aliases)
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in aliases.items()
    )
    if how in ("inner", "semi"):
        df = df.filter(keys_not_null)
    joined = df.join(
        dimension.filter(keys_not_null).withColumnsRenamed(aliases),
        expr(join_condition),
        how,
    )
    return joined if how in ("semi", "anti") else joined.drop(*aliases.values())


def with_hash_join_hint(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast or shuffle hash join hint, so the much larger side of the join is streamed rather than sorted.

    This triggers a count, so stage `keys_df` first if it is expensive to compute.
    """
    return keys_df.hint(
        "broadcast" if keys_df.count() <= MAX_BROADCAST_KEYS else "shuffle_hash"
    )


def semi_join(df: DataFrame, keys_df: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose key exists in `keys_df`, which should have few rows per key."""
    return join_dimension(df, keys_df.select(*to_key_list(on)), on, "semi")


def semi_join_aggregate(
    aggregated_df: DataFrame, keys_df: DataFrame, on: Keys
) -> DataFrame:
    """Variant of `semi_join` for a DataFrame that is aggregated by the join key.

    If `keys_df` is small, Spark pushes the join below the aggregate; otherwise it reuses the aggregate's partitioning.
    """
    return aggregated_df.join(keys_df, to_key_list(on), "semi")


def anti_join(df: DataFrame, keys_df: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose key does not exist in `keys_df`. Unlike NOT IN, nulls in `keys_df` exclude no rows."""
    return join_dimension(df, keys_df.select(*to_key_list(on)), on, "anti")


def with_membership_flag(
    df: DataFrame, keys_df: DataFrame, on: Keys, flag_col: str
) -> DataFrame:
    """Add a boolean column for whether the key exists in `keys_df`, which may contain duplicates."""
    flagged_keys = (
        keys_df.select(*to_key_list(on)).distinct().withColumn(flag_col, lit(True))
    )
    return join_dimension(df, flagged_keys, on).withColumn(flag_col, is_true(flag_col))


def with_group_aggregates(df: DataFrame, keys: Keys, *aggregates: Column) -> DataFrame:
    """Add per-group aggregates to each row without shuffling a whole group to one task.

    `df` is read twice, so stage it first if it is expensive to compute.
    """
    return join_dimension(df, df.groupBy(*to_key_list(keys)).agg(*aggregates), keys)


def left_join_all(base: DataFrame, on: Keys, *others: DataFrame) -> DataFrame:
    """Left-join tables that all have one row per key, and so can share one partitioning."""
    for other in others:
        base = base.join(other, to_key_list(on), "left")
    return base


def update_by_key(df: DataFrame, updates: DataFrame, on: Keys) -> DataFrame:
    """Overwrite matching rows with the columns of `updates` (one row per key), leaving other rows unchanged."""
    aliases = {
        name: f"_new_{name}" for name in updates.columns if name not in to_key_list(on)
    }
    joined = join_dimension(
        df, updates.withColumnsRenamed(aliases).withColumn("_changed", lit(True)), on
    )
    updated_cols = {
        name: when(col("_changed"), col(alias)).otherwise(col(name))
        for name, alias in aliases.items()
    }
    return joined.withColumns(updated_cols).select(*df.columns)


def null_safe_anti_join(df: DataFrame, keys_df: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose key does not exist in `keys_df`, treating nulls in a key column as equal."""
    aliases = {key: f"_known_{key}" for key in to_key_list(on)}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(
        keys_df.select(*aliases).distinct().withColumnsRenamed(aliases),
        join_conditions,
        "anti",
    )
