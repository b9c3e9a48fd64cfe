"""Hadoop file system operations that Spark's readers and writers do not provide."""

import tempfile
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that the whole cluster shares."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="claimloom-"))
    return context.getCheckpointDir()


def generate_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_dir(spark)}/claimloom-{prefix}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory in the shared directory and return its full URI. It is deleted on application exit."""
    fs, path = _resolve_hadoop_path(spark, generate_unique_path(spark, prefix))
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return fs.makeQualified(path).toString()


def create_scratch_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Create a file in the shared directory and return its full URI. It is deleted on application exit."""
    fs, path = _resolve_hadoop_path(spark, generate_unique_path(spark, "file") + suffix)
    with closing(fs.create(path, False)) as stream:
        stream.write(content)
    fs.deleteOnExit(path)
    return fs.makeQualified(path).toUri().toString()


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.create(path, False).close()


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, temp_path = _resolve_hadoop_path(spark, f"{location}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, _resolve_hadoop_path(spark, location)[1]):
        raise OSError(f"Could not create {location}.")


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _resolve_hadoop_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def qualify_path(spark: SparkSession, location: str) -> str:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def size_in_bytes(spark: SparkSession, location: str) -> int:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


class ScratchDirectory:
    """A temporary directory for one intermediate table. The library only ever deletes its own scratch space."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._location = generate_unique_path(spark, "stage")

    def hold(self, df: DataFrame) -> DataFrame:
        df.write.parquet(self._location)
        return self._spark.read.schema(df.schema).parquet(self._location)

    def remove(self) -> None:
        fs, path = _resolve_hadoop_path(self._spark, self._location)
        fs.delete(path, True)

    def remove_on_exit(self) -> None:
        fs, path = _resolve_hadoop_path(self._spark, self._location)
        fs.deleteOnExit(path)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
