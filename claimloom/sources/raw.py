"""Raw input tables, each stored as a `<name>.parquet` file or directory under one input directory."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, broadcast, xxhash64

from claimloom.sources.filesystem import size_in_bytes
from claimloom.sources.schemas import RAW_SCHEMAS

BROADCAST_SOURCE_BYTES = 10 * 1024 * 1024


class RawTables:
    """Reads raw tables by name, as in `raw["providers"]`, each with its declared schema."""

    def __init__(self, spark: SparkSession, input_dir: str):
        self._spark = spark
        self._input_dir = str(input_dir).rstrip("/")
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return the table. Its files are listed only once, so every step of a run sees the same snapshot."""
        if name not in self._tables:
            self._tables.setdefault(
                name,
                self._spark.read.schema(RAW_SCHEMAS[name]).parquet(self._path(name)),
            )
        return self._tables[name]

    def files(self, *names: str) -> DataFrame:
        """Return (path, length, modificationTime) for the tables' files, as listed by this run."""
        paths = [unquote(path) for name in names for path in self[name].inputFiles()]
        return self._spark.read.format("binaryFile").load(paths).drop("content")

    def only_files(self, name: str, files_df: DataFrame) -> DataFrame:
        """Read only the table's files that are listed in `files_df`. Other files are not opened."""
        paths = [
            row.path
            for row in self.files(name)
            .join(files_df, "path", "semi")
            .select("path")
            .collect()
        ]
        if len(paths) == len(self[name].inputFiles()):
            return self[name]
        reader = self._spark.read.schema(RAW_SCHEMAS[name]).option(
            "basePath", self._path(name)
        )
        return reader.parquet(*paths) if paths else self[name].limit(0)

    def fingerprint(self, *names: str) -> int:
        """Return a hash of the tables' file metadata (see `files`)."""
        return self.files(*names).agg(bit_xor(xxhash64("*"))).first()[0] or 0

    def size_in_bytes(self, *names: str) -> int:
        return sum(size_in_bytes(self._spark, self._path(name)) for name in names)

    def broadcast_if_small(self, dimension_df: DataFrame, source: str) -> DataFrame:
        """Add a broadcast hint to a dimension if the raw table that bounds its row count is small on disk.

        Spark overestimates the size of join outputs, and would shuffle the fact table before learning
        the actual size. A dimension with a larger source falls back to a shuffle join.
        """
        is_small = self.size_in_bytes(source) <= BROADCAST_SOURCE_BYTES
        return broadcast(dimension_df) if is_small else dimension_df

    def _path(self, name: str) -> str:
        return f"{self._input_dir}/{name}.parquet"
