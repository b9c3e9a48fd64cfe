"""Spark session setup, with the configuration that the jobs are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs share most of their stages, so generated code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples plan-building time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("claimloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def temporary_default_setting(
    spark: SparkSession, key: str, value: str
) -> Iterator[None]:
    """Set a config value for the duration of the block, unless the session already sets it."""
    was_unset = spark.conf.get(key, None) is None
    if was_unset:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(key)
