"""Daily web metrics derived from cumulative counters."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lag, lit, struct, try_divide, when

from claimloom.functions.aggregates import max_if
from claimloom.functions.columns import alias_columns, fill_null
from claimloom.functions.labels import decode
from claimloom.functions.text import parse_double
from claimloom.operators.shaping import union_all

ACTIVE_USERS = "activeuser"
PAGE_METRICS = {
    "totaluser": ACTIVE_USERS,
    "download": "daily_download",
    "form_submit": "daily_form_submit",
}
METRIC_COLUMNS = ("source_page", "load_date", "metric", "click_text", "value")


def clean_readings(snapshots: DataFrame) -> DataFrame:
    """Drop exact duplicates and non-numeric readings. Rows that differ only in whitespace are kept as separate readings."""
    return (
        snapshots.distinct()
        .select(
            "source_page",
            "load_date",
            "event_name",
            *alias_columns(
                click_text=fill_null("click_text", ""),
                reading=parse_double("cumulative_value"),
            ),
        )
        .filter("reading IS NOT NULL")
    )


def _struct_when(condition: Column, **fields: Column | str) -> Column:
    return when(condition, struct(alias_columns(**fields)))


def compute_daily_metrics(readings: DataFrame) -> DataFrame:
    """Compute each counter's delta from its previous reading, and engagement per active user.

    The first delta equals the cumulative value, and a decreasing counter produces a negative delta.
    """
    is_click_text_empty = col("click_text") == ""
    is_engagement = (col("event_name") == "user_engagement") & is_click_text_empty
    counters = array(
        _struct_when(
            lit(True),
            metric=decode("event_name", PAGE_METRICS),
            click_text=lit(""),
            counts=lit(True),
        ),
        _struct_when(
            ~is_click_text_empty,
            metric=lit("daily_click"),
            click_text="click_text",
            counts=lit(True),
        ),
        _struct_when(
            is_engagement,
            metric=lit(ACTIVE_USERS),
            click_text=lit(""),
            counts=lit(False),
        ),
    )
    series_keys = ["source_page", "metric", "click_text"]
    is_active_users = col("metric") == ACTIVE_USERS
    counter_value = when(col("counts"), col("reading"))
    deltas = (
        readings.select("source_page", "load_date", "reading", inline(counters))
        .filter("metric IS NOT NULL")
        .groupBy(*series_keys, "load_date")
        .agg(
            *alias_columns(
                level=when(is_active_users, F.max(counter_value)).otherwise(
                    F.sum(counter_value)
                ),
                engagement=max_if("reading", ~col("counts")),
            )
        )
        .filter("level IS NOT NULL")
        .withColumn(
            "change",
            col("level")
            - lag("level", 1, 0.0).over(
                Window.partitionBy(*series_keys).orderBy("load_date")
            ),
        )
    )
    engagement_per_user = when(col("change") > 0, try_divide("engagement", "change"))
    metrics = array(
        _struct_when(lit(True), metric="metric", value="change"),
        _struct_when(
            is_active_users,
            metric=lit("avg_engagement_time"),
            value=engagement_per_user,
        ),
    )
    return (
        deltas.select("source_page", "load_date", "click_text", inline(metrics))
        .filter("metric IS NOT NULL")
        .select(*METRIC_COLUMNS)
    )


def build_dashboard_rows(readings: DataFrame) -> DataFrame:
    """Union the daily metrics with the raw readings, which are flagged by `is_reading`."""
    raw_readings = readings.withColumnsRenamed(
        {"event_name": "metric", "reading": "value"}
    )
    return union_all(
        [
            compute_daily_metrics(readings).withColumn("is_reading", lit(False)),
            raw_readings.withColumn("is_reading", lit(True)),
        ]
    )
