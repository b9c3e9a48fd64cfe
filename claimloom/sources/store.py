"""Versioned output tables, stored as numbered Parquet directories.

Spark cannot overwrite a path that it is reading, and an interrupted overwrite loses the existing
data. Every write therefore goes to a new directory, which is committed once Spark has written its
`_SUCCESS` marker:

    patient_360/000001-full/        an earlier version
    patient_360/000002-full/        the current version
    quality/000001-batch-2026-08/   appended batches, read together

A table with a layout is partitioned. A new version writes only the changed partitions, and is committed once
its `_version.json` manifest lists them along with the partitions reused from earlier versions:

    unify_claims/000001-version/claim_month=2026-07-01/
    unify_claims/000002-version/claim_month=2026-08-01/

Data is never deleted or modified in place. A single writer per table is assumed.
"""

import json
import re
from collections.abc import Iterable
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from claimloom.sources import filesystem
from claimloom.sources.files import EXPORT_OPTIONS
from claimloom.sources.layouts import ClusteredLayout, HashBucketLayout, Layout

_FULL, _LAID_OUT = "full", "version"
_MANIFEST_FILE = "_version.json"
_FOLDER_NAME_PATTERN = re.compile(r"(\d+)-([\w.-]+)")


class _Write(NamedTuple):
    number: int
    label: str
    path: str


class TableVersion(NamedTuple):
    """A version of a partitioned table. `revision` is 1 after a full write; `folders` are relative to the table root."""

    name: str
    revision: int
    layout: Layout
    schema: StructType
    folders: list[str]


class TableStore:
    """Reads and writes named tables under one output directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._schemas: dict[str, StructType] = {}

    def replace(
        self, name: str, rows: DataFrame, layout: Layout | None = None
    ) -> DataFrame:
        """Atomically replace a table, including its schema. `rows` may read from the previous version."""
        if layout:
            return self._write_version(name, rows, layout, revision=1, shared=[])
        path = self._next_path(name, _FULL)
        _writer_with_success_marker(rows).parquet(path)
        self._schemas[name] = rows.schema
        return self._load(name, [path])

    def replace_distinct(
        self, name: str, rows: DataFrame, layout: ClusteredLayout
    ) -> DataFrame:
        """Replace a table with the deduplicated rows. Usually needs no shuffle beyond the layout's own."""
        path = self._next_path(name, _LAID_OUT)
        layout.write_distinct(rows, path)
        return self._publish_version(
            name, path, rows.schema, layout, revision=1, shared=[]
        )

    def append(self, name: str, rows: DataFrame, batch: str | None = None) -> DataFrame:
        """Append rows to a table, creating it if needed, and return those rows as stored.

        Appending a named batch is idempotent: it supersedes any earlier attempt, so reruns never
        duplicate rows. Use `revise` to add rows to a partitioned table.
        """
        if self.version(name):
            raise ValueError(
                f"'{name}' has a layout, so it can only be revised or replaced."
            )
        path = self._next_path(name, None if batch is None else f"batch-{batch}")
        _writer_with_success_marker(rows).parquet(path)
        self._schemas[name] = rows.schema
        return self._load(name, [path])

    def revise(
        self, name: str, rows: DataFrame, dropped: Iterable[str] = ()
    ) -> DataFrame:
        """Atomically drop the given partitions and add rows to a partitioned table. Return the updated table."""
        version, dropped = self.version(name), set(dropped)
        shared = [
            folder
            for folder in version.folders
            if _get_partition_name(folder) not in dropped
        ]
        return self._write_version(
            name, rows.to(version.schema), version.layout, version.revision + 1, shared
        )

    def export(self, name: str, rows: DataFrame, file_format: str) -> str:
        """Export rows as 'csv' (with a header) or 'json' for external tools, and return the output path."""
        path = self._next_path(f"{name}.{file_format}", _FULL)
        _writer_with_success_marker(rows).options(**EXPORT_OPTIONS[file_format]).format(
            file_format
        ).save(path)
        return path

    def read(self, name: str) -> DataFrame:
        df = self.read_if_exists(name)
        if df is None:
            raise FileNotFoundError(
                f"No table '{name}' has been written under {self.root}."
            )
        return df

    def read_if_exists(self, name: str) -> DataFrame | None:
        if version := self.version(name):
            return self._load_folders(name, version, version.folders)
        paths = self.paths(name)
        return self._load(name, paths) if paths else None

    def read_partitions(self, name: str, partitions: Iterable[str]) -> DataFrame:
        """Read the given partitions by directory name, without listing any other partition."""
        version = self.version(name)
        selected = set(partitions)
        return self._load_folders(
            name,
            version,
            [path for path in version.folders if _get_partition_name(path) in selected],
        )

    def version(self, name: str) -> TableVersion | None:
        """Return the table's current version, or None if the table has no layout or does not exist."""
        latest_write = next(
            filter(self._is_finished, sorted(self._writes(name), reverse=True)), None
        )
        if latest_write is None or latest_write.label != _LAID_OUT:
            return None
        manifest = json.loads(
            filesystem.read_text(self.spark, f"{latest_write.path}/{_MANIFEST_FILE}")
        )
        layout = (
            ClusteredLayout
            if "partition_by" in manifest["layout"]
            else HashBucketLayout
        )(**manifest["layout"])
        return TableVersion(
            **manifest
            | {"layout": layout, "schema": StructType.fromJson(manifest["schema"])}
        )

    def exists(self, name: str) -> bool:
        return bool(self.paths(name))

    def has_batch(self, name: str, batch: str) -> bool:
        return batch in self.batches(name)

    def batches(self, name: str) -> list[str]:
        """Return the names of the table's committed batches, including empty ones."""
        return [
            label.removeprefix("batch-")
            for label in self._current(name)
            if label.startswith("batch-")
        ]

    def tag(self, name: str, tag: str) -> None:
        """Tag the latest version. Tags do not carry over to the next version."""
        if not self.has_tag(name, tag):
            filesystem.create_marker(self.spark, f"{self.paths(name)[0]}/_tag-{tag}")

    def has_tag(self, name: str, tag: str) -> bool:
        paths = self.paths(name)
        return len(paths) == 1 and filesystem.exists(
            self.spark, f"{paths[0]}/_tag-{tag}"
        )

    def paths(self, name: str) -> list[str]:
        """Return the table's current data directories, or the manifest's directory for a partitioned table."""
        return list(self._current(name).values())

    def register(self, *names: str) -> None:
        """Register the tables as temporary views for the rest of the session."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)

    def _load(self, name: str, paths: list[str]) -> DataFrame:
        reader = self.spark.read
        if name in self._schemas:
            reader = reader.schema(self._schemas[name])
        return reader.parquet(*paths)

    def _load_folders(
        self, name: str, version: TableVersion, folders: list[str]
    ) -> DataFrame:
        return version.layout.load(
            self.spark, version.schema, f"{self.root}/{name}", folders
        )

    def _write_version(
        self,
        name: str,
        rows: DataFrame,
        layout: Layout,
        revision: int,
        shared: list[str],
    ) -> DataFrame:
        path = self._next_path(name, _LAID_OUT)
        layout.write(rows, path)
        return self._publish_version(name, path, rows.schema, layout, revision, shared)

    def _publish_version(
        self,
        name: str,
        path: str,
        schema: StructType,
        layout: Layout,
        revision: int,
        shared: list[str],
    ) -> DataFrame:
        version_name = path.rpartition("/")[2]
        new_partitions = [
            f"{version_name}/{child}"
            for child in filesystem.list_child_names(self.spark, path)
            if "=" in child
        ]
        version = TableVersion(
            version_name,
            revision,
            layout,
            schema.toNullable(),
            shared + sorted(new_partitions),
        )
        manifest = version._asdict() | {
            "layout": asdict(layout),
            "schema": version.schema.jsonValue(),
        }
        filesystem.write_text_atomically(
            self.spark, f"{path}/{_MANIFEST_FILE}", json.dumps(manifest)
        )
        return self._load_folders(name, version, version.folders)

    def _is_finished(self, write: _Write) -> bool:
        marker = _MANIFEST_FILE if write.label == _LAID_OUT else "_SUCCESS"
        return filesystem.exists(self.spark, f"{write.path}/{marker}")

    def _current(self, name: str) -> dict[str, str]:
        """Map each label to the path of its latest committed write, going back to the last full snapshot."""
        paths_by_label: dict[str, str] = {}
        for write in sorted(self._writes(name), reverse=True):
            if write.label not in paths_by_label and self._is_finished(write):
                paths_by_label[write.label] = write.path
                if write.label in (_FULL, _LAID_OUT):
                    break
        return paths_by_label

    def _writes(self, name: str) -> list[_Write]:
        table_dir = f"{self.root}/{name}"
        matches = map(
            _FOLDER_NAME_PATTERN.fullmatch,
            filesystem.list_child_names(self.spark, table_dir),
        )
        return [
            _Write(int(match[1]), match[2], f"{table_dir}/{match[0]}")
            for match in matches
            if match
        ]

    def _next_path(self, name: str, label: str | None) -> str:
        sequence_number = 1 + max(
            (write.number for write in self._writes(name)), default=0
        )
        folder = f"{sequence_number:06d}-{label or f'part-{sequence_number}'}"
        if not _FOLDER_NAME_PATTERN.fullmatch(folder):
            raise ValueError(
                f"'{label}' may only hold letters, digits, dots, hyphens and underscores."
            )
        return f"{self.root}/{name}/{folder}"


def _get_partition_name(folder: str) -> str:
    return folder.rpartition("/")[2]


def _writer_with_success_marker(rows: DataFrame) -> DataFrameWriter:
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
