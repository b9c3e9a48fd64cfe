"""Materialise intermediate results that are written once and read several times.

Results are written as Parquet under `spark.checkpoint.dir`. This survives executor loss, truncates lineage,
enables column pruning, and gives the planner accurate size statistics, so a small cohort drawn from a
large feed is broadcast rather than shuffled when joined to it.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from claimloom.session import temporary_default_setting
from claimloom.sources.filesystem import ScratchDirectory

Result = TypeVar("Result")

TASK_ROWS = 500_000
"""Target number of rows for one task to sort when the total row count is known."""


def stage(rows: DataFrame) -> DataFrame:
    """Eagerly materialise `rows` and return a DataFrame backed by files that last until the application exits."""
    scratch_dir = ScratchDirectory(rows.sparkSession)
    with shuffle_cleanup(rows.sparkSession):
        staged = scratch_dir.hold(rows)
    scratch_dir.remove_on_exit()
    return staged


@contextmanager
def temporary_stage(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `stage`, but delete the staged files when the context exits."""
    scratch_dir = ScratchDirectory(rows.sparkSession)
    try:
        with shuffle_cleanup(rows.sparkSession):
            staged = scratch_dir.hold(rows)
        yield staged
    finally:
        scratch_dir.remove()


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each write in this context, unless the session config overrides it.

    The files are unused once the result is stored. Left to garbage collection, they would accumulate over a job's steps.
    """
    return temporary_default_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def get_task_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count (four per core if unset), with a minimum of one per core."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions", None) or 4 * cores), cores
    )


def fits_one_task(size: int) -> bool:
    return size <= TASK_ROWS


def get_task_count_for_size(spark: SparkSession, size: int) -> int:
    """Return the task count needed to process `size` rows at about `TASK_ROWS` each, and at least `get_task_count`."""
    return max(get_task_count(spark), -(-size // TASK_ROWS))


def spread(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Repartition before a step that processes `size` rows, so that task count rather than task size grows with the data.

    Adaptive query execution sizes partitions by compressed bytes and does not split uniformly oversized ones.
    """
    return (
        rows
        if fits_one_task(size)
        else rows.repartition(get_task_count_for_size(rows.sparkSession, size), *keys)
    )


def repartition_for_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before compute-heavy work whose small partitions adaptive query execution would otherwise coalesce."""
    return rows.repartition(get_task_count(rows.sparkSession), *keys)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so that they share the cluster, and wait for all results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
