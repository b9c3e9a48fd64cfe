"""Date intervals and nearest-date matching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    sequence,
)

from claimloom.operators.joins import Keys, to_key_list, join_dimension
from claimloom.operators.ranking import first_per_key


def merge_intervals(
    intervals: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Merge overlapping or adjacent inclusive date intervals into (key, block_start, block_end, spans).

    Intervals with a null date or an end before their start are ignored, and duplicates count once. The input is
    pre-aggregated to one row per key and start date, so window partition size is bounded by the number of days.
    """
    daily_intervals = (
        intervals.filter(col(start_col) <= col(end_col))
        .groupBy(key, start_col)
        .agg(F.max(end_col).alias("_end"), count_distinct(end_col).alias("spans"))
    )
    window = Window.partitionBy(key).orderBy(start_col)
    prev_max_end = F.max("_end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        daily_intervals.withColumn("_after_gap", datediff(start_col, prev_max_end) > 1)
        .withColumn("_block", count_if("_after_gap").over(window))
        .groupBy(key, "_block")
        .agg(
            F.min(start_col).alias("block_start"),
            F.max("_end").alias("block_end"),
            F.sum("spans").alias("spans"),
        )
        .drop("_block")
    )


def nearest_date_join(
    df: DataFrame,
    date_col: str,
    events: DataFrame,
    event_date_col: str,
    max_gap: int | tuple[int, int],
    order_by: Sequence[str],
    on: Keys = (),
    how: str = "inner",
) -> DataFrame:
    """Join each row to the nearest event by date with the same key `on`, adding the absolute distance as `gap_days`.

    `max_gap` is the tolerance in days, or a (before, after) pair, so (30, 0) only looks back. Ties are broken by
    `order_by`. Unmatched rows, including those with a null key or date, are kept only if `how` is 'left'.
    The nearest event is computed once per key and calendar day and then looked up, which avoids a many-to-many
    join however many rows and events share a key.
    """
    keys = to_key_list(on)
    days_before, days_after = (
        (max_gap, max_gap) if isinstance(max_gap, int) else max_gap
    )
    daily_events = first_per_key(
        events.dropna(subset=[*keys, event_date_col]), [*keys, event_date_col], order_by
    )
    date_range = sequence(
        date_sub(event_date_col, days_after), date_add(event_date_col, days_before)
    )
    candidates = daily_events.withColumn(date_col, explode(date_range)).withColumn(
        "gap_days", F.abs(datediff(date_col, event_date_col))
    )
    return join_dimension(
        df,
        first_per_key(candidates, [*keys, date_col], ["gap_days", *order_by]),
        [*keys, date_col],
        how,
    )
