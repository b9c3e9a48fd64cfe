"""Partitioning and bucketing layouts that let reads and writes skip most of a stored table."""

import hashlib
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, row_number, xxhash64
from pyspark.sql.types import StructType

from claimloom.functions.aggregates import total
from claimloom.functions.columns import fill_null
from claimloom.operators.staging import fits_one_task, get_task_count_for_size
from claimloom.session import temporary_default_setting
from claimloom.sources.filesystem import qualify_path

MAX_FILE_ROWS = 20_000_000
"""Maximum rows per partition and bucket to send to a single task when the shuffle cannot split them."""


@dataclass(frozen=True)
class HashBucketLayout:
    """One partition directory per hash bucket of `key`, so updating a few keys rewrites only a few partitions.

    A `large` table is counted before each write and range-partitioned as needed to keep tasks small.
    """

    key: str
    buckets: int
    large: bool = False

    def bucket(self) -> Column:
        """Return the bucket ID, matching Spark's native bucketing."""
        return pmod(F.hash(self.key), lit(self.buckets))

    def folder_name(self, bucket: int) -> str:
        return f"_bucket={bucket}"

    def write(self, rows: DataFrame, path: str) -> None:
        bucketed = rows.withColumn("_bucket", self.bucket())
        if self.large and not fits_one_task(row_count := rows.count()):
            num_tasks = get_task_count_for_size(rows.sparkSession, row_count)
            repartitioned = bucketed.repartitionByRange(
                num_tasks, "_bucket", self.key, xxhash64(*rows.columns)
            )
        else:
            repartitioned = bucketed.hint("rebalance", "_bucket")
        repartitioned.write.partitionBy("_bucket").parquet(path)

    def load(
        self, spark: SparkSession, schema: StructType, root: str, folders: list[str]
    ) -> DataFrame:
        if not folders:
            return (
                spark.range(0)
                .select(lit(None).cast(schema).alias("row"))
                .select("row.*")
            )
        return spark.read.schema(schema).parquet(
            *(f"{root}/{folder}" for folder in folders)
        )


@dataclass(frozen=True)
class ClusteredLayout:
    """One partition directory per value of `partition_by`, with files bucketed by `key`.

    Filters on `partition_by` prune partitions, and aggregations and joins on `key` need no shuffle.
    Spark reads bucketing metadata only from its catalog, so the directories are registered as an external table.
    """

    partition_by: str
    key: str
    buckets: int

    def folder_name(self, value: object) -> str:
        """Return the partition directory name for a number or a date, which Spark does not escape."""
        return f"{self.partition_by}={value}"

    def write(self, rows: DataFrame, path: str) -> None:
        self._save(
            self._with_bucket(rows).hint("rebalance", self.partition_by, "_bucket"),
            path,
        )

    def write_distinct(self, rows: DataFrame, path: str) -> None:
        """Deduplicate and write the rows. Duplicates map to the same file, so one shuffle serves both steps.

        That shuffle cannot split a file's rows, so rows per file are counted first, using only the two layout columns.
        If skew pushes a file above `MAX_FILE_ROWS`, deduplication runs in a separate shuffle, with the same result.
        Otherwise the total row count determines the number of write tasks.
        """
        bucketed = self._with_bucket(rows)
        file_key = [self.partition_by, "_bucket"]
        rows_per_file = bucketed.groupBy(*file_key).agg(count("*").alias("_rows"))
        row_count, largest_file_rows = rows_per_file.agg(
            total("_rows"), fill_null(F.max("_rows"), 0)
        ).first()
        if largest_file_rows > MAX_FILE_ROWS:
            self.write(rows.distinct(), path)
            return
        dedup_window = Window.partitionBy(
            *dict.fromkeys([*file_key, self.key, *rows.columns])
        ).orderBy(self.key)
        num_tasks_arg = (
            []
            if fits_one_task(row_count)
            else [get_task_count_for_size(rows.sparkSession, row_count)]
        )
        numbered = bucketed.repartition(*num_tasks_arg, *file_key).withColumn(
            "_copy", row_number().over(dedup_window)
        )
        self._save(numbered.filter("_copy = 1").drop("_copy"), path)

    def load(
        self, spark: SparkSession, schema: StructType, root: str, folders: list[str]
    ) -> DataFrame:
        root = qualify_path(spark, root)
        table_ddl = f"""
            ({schema.toNullable().toDDL()}, _folder STRING) USING parquet
            PARTITIONED BY (`{self.partition_by}`, _folder)
            CLUSTERED BY (`{self.key}`) INTO {self.buckets} BUCKETS LOCATION {_quote_sql_string(root)}
        """
        table_name = f"claimloom_{hashlib.sha256(table_ddl.encode()).hexdigest()[:32]}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl}")
        if folders:
            partition_specs = " ".join(
                self._partition(root, folder) for folder in folders
            )
            spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}")
        # All table versions share the catalog entry, so it may include partitions from other versions.
        version_filter = (
            f"_folder IN ({', '.join(map(_quote_sql_string, folders or ['']))})"
        )
        return spark.table(table_name).filter(version_filter).select(schema.names)

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "_bucket", HashBucketLayout(self.key, self.buckets).bucket()
        )

    def _save(self, repartitioned: DataFrame, path: str) -> None:
        writer = (
            repartitioned.drop("_bucket")
            .write.partitionBy(self.partition_by)
            .bucketBy(self.buckets, self.key)
        )
        spark = repartitioned.sparkSession
        temp_table = f"claimloom_{uuid.uuid4().hex}"
        # The output files do not depend on the task count, so parallelize even a small batch across all cores.
        with temporary_default_setting(
            spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k"
        ):
            writer.sortBy(self.key).saveAsTable(
                temp_table, "parquet", path=qualify_path(spark, path)
            )
        spark.sql(f"DROP TABLE {temp_table}")

    def _partition(self, root: str, folder: str) -> str:
        text = unquote(folder.partition("=")[2])
        value = (
            "NULL" if text == "__HIVE_DEFAULT_PARTITION__" else _quote_sql_string(text)
        )
        location = _quote_sql_string(f"{root}/{folder}")
        return f"PARTITION (`{self.partition_by}` = {value}, _folder = {_quote_sql_string(folder)}) LOCATION {location}"


Layout = HashBucketLayout | ClusteredLayout


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
