"""Incremental loading of change-request versions into the raw table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from claimloom.operators.joins import null_safe_anti_join

VERSION_KEY = ("request_id", "modified_at", "ingestion_date")


def filter_after_high_water_mark(
    source: DataFrame, target: DataFrame | None
) -> DataFrame:
    """Return source rows modified after the target's latest `modified_at`, or all rows if it has none.

    The high-water mark is pushed down to the scan as a literal, so old files are skipped. The trade-off is
    that late-arriving rows and rows whose `modified_at` is null or equal to the mark are never loaded;
    `filter_new_versions` does not have this limitation.
    """
    high_water_mark = (
        None
        if target is None
        else target.agg(unix_micros(F.max("modified_at"))).first()[0]
    )
    return (
        source
        if high_water_mark is None
        else source.filter(col("modified_at") > timestamp_micros(lit(high_water_mark)))
    )


def filter_new_versions(source: DataFrame, target: DataFrame | None) -> DataFrame:
    """Return source rows whose `VERSION_KEY` is not already in the target."""
    return (
        source if target is None else null_safe_anti_join(source, target, VERSION_KEY)
    )
