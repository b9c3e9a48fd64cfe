"""Convert ARC files to WARC with payload deduplication, and read WARC files into DataFrames.

Payloads are never shuffled. The first pass indexes payload digests, and Spark selects one original record per
digest. The second pass streams each ARC file into its WARC file, using only that file's revisit entries.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime
from posixpath import basename
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract, struct, try_to_timestamp, when

from claimloom.functions.columns import alias_columns
from claimloom.llm.arc import ArcRecord, read_arc
from claimloom.llm.archive_files import create_archive, open_archive, split_location
from claimloom.llm.tasks import Columns, map_groups, map_partitions
from claimloom.llm.warc import (
    HTTP_RESPONSE,
    IDENTICAL_PAYLOAD,
    format_record,
    parse_headers,
    read_warc,
    sha1_base32,
    split_http_response,
)
from claimloom.operators.joins import join_dimension
from claimloom.operators.ranking import first_per_key
from claimloom.operators.staging import (
    stage,
    temporary_stage,
    repartition_for_parallelism,
)
from claimloom.sources.filesystem import list_child_names

_INDEX_SCHEMA = """path string, offset long, record_id string, url string, date timestamp,
    http_headers map<string, string>, payload_bytes long, payload_digest string"""
_MANIFEST_SCHEMA = """path string, arc_path string, n_records long, n_revisits long, n_truncated long,
    skipped_bytes long"""
_RECORD_SCHEMA = """path string, record_id string, record_type string, url string, date string, refers_to string,
    http_headers map<string, string>, payload_digest string, payload_bytes long, intact boolean, payload binary"""
# Non-alphanumeric characters allowed in a URI (RFC 3986).
_URI_PUNCTUATION = "-._~:/?#[]@!$&'()*+,;=%"
_BATCH_ROWS = 2000
_BATCH_BYTES = 16 << 20


def list_archives(spark: SparkSession, input_dir: str, pattern: str = "*") -> DataFrame:
    """Recursively list the `path` of each file whose name matches the glob `pattern`, without opening any files."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return reader.load(input_dir).select("path")


def convert_arc_to_warc(
    archives_df: DataFrame,
    output_dir: str,
    order_by: Sequence[Column | str] = ("date",),
    min_revisit_bytes: int = 0,
    compression_level: int = 3,
) -> DataFrame:
    """Convert each plain or compressed ARC file in the `path` column to a WARC file in a new or empty `output_dir`.

    Version blocks become warcinfo records, HTTP responses become response records, and all others become resource
    records. Record IDs are derived from the ARC path and record offset, so reruns produce identical files.
    Responses with identical payloads of at least `min_revisit_bytes` are deduplicated: the first by `order_by`
    keeps its payload and the rest become revisit records. `order_by` can reference url, date and the http_headers
    map; ties are broken by path and offset.

    Returns a manifest with one row per file: path, arc_path, n_records, n_revisits, n_truncated and skipped_bytes
    (see `read_arc`). Null paths, duplicate paths and other input columns are ignored. An empty ARC file produces an
    empty WARC file, and an empty input produces no files. A truncated file is converted up to where it ends, but
    corrupt compressed data raises an error. An unsupported storage scheme (see `archive_files`) raises an error
    before any conversion starts.
    """
    split_location(output_dir)
    if list_child_names(archives_df.sparkSession, output_dir):
        raise FileExistsError(f"{output_dir} is not empty.")
    paths_df = stage(archives_df.select("path").dropna().distinct())
    for _, sample_path in (
        paths_df.groupBy(regexp_extract("path", "^([^/]*):/", 1))
        .agg(F.min("path"))
        .collect()
    ):
        split_location(sample_path)

    def convert_group(group: pa.Table) -> Columns:
        arc_path = group["path"][0].as_py()
        revisits = group.drop_null().sort_by("offset")
        stem = basename(arc_path).removesuffix(".gz").removesuffix(".arc")
        warc_path = f"{output_dir}/{stem}-{uuid.uuid5(uuid.NAMESPACE_URL, arc_path).hex}.warc.gz"
        counts = _convert_file(arc_path, warc_path, revisits, compression_level)
        return [[value] for value in (warc_path, arc_path, *counts)]

    with temporary_stage(
        _flat_map_files(paths_df, _read_index_entries, _INDEX_SCHEMA)
    ) as index_df:
        index_df = index_df.filter(col("payload_bytes") >= min_revisit_bytes)
        originals_df = first_per_key(
            index_df, "payload_digest", [*order_by, "path", "offset"]
        )
        originals_df = originals_df.select(
            "payload_digest", struct("record_id", "url", "date").alias("original")
        )
        revisits_df = join_dimension(index_df, originals_df, "payload_digest").filter(
            "record_id != original.record_id"
        )
        conversion_df = revisits_df.select("path", "offset", "original").unionByName(
            paths_df, allowMissingColumns=True
        )
        return stage(
            map_groups(conversion_df, ["path"], convert_group, _MANIFEST_SCHEMA)
        )


def read_warc_records(archives_df: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the WARC files in the `path` column into a DataFrame with one row per record.

    Columns: path, record_id, record_type, url, date, refers_to, http_headers, payload_digest (as declared, without
    the algorithm prefix), payload_bytes (stored size, so 0 for a revisit), intact (whether the declared SHA-1
    digests match the stored content) and, if `with_payload` is set, payload.
    """

    def parse_records(path: str) -> Iterator[tuple]:
        with open_archive(path) as stream:
            for fields, block in read_warc(stream):
                is_http = fields.get("content-type", "").startswith("application/http")
                http_header, payload = (
                    split_http_response(block) if is_http else (b"", block)
                )
                record_type, declared_digest = fields.get("warc-type"), fields.get(
                    "warc-payload-digest"
                )
                is_intact = _digest_matches(
                    fields.get("warc-block-digest"), block
                ) and (
                    record_type == "revisit"
                    or _digest_matches(declared_digest, payload)
                )
                yield (
                    path,
                    fields.get("warc-record-id"),
                    record_type,
                    fields.get("warc-target-uri"),
                    fields.get("warc-date"),
                    fields.get("warc-refers-to"),
                    parse_headers(http_header),
                    declared_digest and declared_digest.rpartition(":")[2],
                    len(payload),
                    is_intact,
                    payload if with_payload else None,
                )

    records_df = _flat_map_files(
        archives_df.select("path").dropna(), parse_records, _RECORD_SCHEMA
    )
    records_df = records_df.withColumn("date", try_to_timestamp("date"))
    return records_df if with_payload else records_df.drop("payload")


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Add an `original` struct: the referenced record for revisits (null if missing), otherwise the record itself.

    `records_df` is scanned twice, so stage it first.
    """
    originals_df = records_df.filter("record_type != 'revisit'").select(
        alias_columns(refers_to="record_id", original=struct("*"))
    )
    current_record = struct(*records_df.columns)
    joined_df = join_dimension(
        records_df,
        first_per_key(originals_df, "refers_to", ["original.path"]),
        "refers_to",
    )
    return joined_df.withColumn(
        "original",
        when(col("record_type") == "revisit", col("original")).otherwise(
            current_record
        ),
    )


def _read_index_entries(path: str) -> Iterator[tuple]:
    """Yield an index row for each complete HTTP response in an ARC file. Only these records are deduplicated."""
    with open_archive(path) as stream:
        for record in read_arc(stream):
            http_header, payload = split_http_response(record.content)
            if http_header and not record.truncated:
                id_fields = (
                    path,
                    record.offset,
                    _make_record_id(path, record),
                    record.url,
                    record.date,
                )
                yield *id_fields, parse_headers(http_header), len(payload), sha1_base32(
                    payload
                )


def _convert_file(
    arc_path: str, warc_path: str, revisits: pa.Table, compression_level: int
) -> list[int]:
    """Write one WARC file and return its manifest counts. `revisits` has (offset, original) rows sorted by offset."""
    revisit_iter = (
        revisit
        for batch in revisits.to_batches(_BATCH_ROWS)
        for revisit in batch.to_pylist()
    )
    next_revisit = next(revisit_iter, None)
    warcinfo_id = None
    counts = Counter()
    with open_archive(arc_path) as stream, create_archive(
        warc_path, compression_level
    ) as write_record:
        for record in read_arc(
            stream, on_damage=lambda line: counts.update(skipped=len(line))
        ):
            original, record_id = None, _make_record_id(arc_path, record)
            if next_revisit and next_revisit["offset"] == record.offset:
                original, next_revisit = next_revisit["original"], next(
                    revisit_iter, None
                )
            if record.is_version_block:
                warcinfo_id = record_id
                write_record(
                    _format_warcinfo_record(record, record_id, arc_path, warc_path)
                )
            else:
                write_record(
                    _format_capture_record(record, record_id, warcinfo_id, original)
                )
            counts["records"] += 1
            counts["revisits"] += original is not None
            counts["truncated"] += record.truncated
    return [counts[name] for name in ("records", "revisits", "truncated", "skipped")]


def _format_warcinfo_record(
    record: ArcRecord, record_id: str, arc_path: str, warc_path: str
) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id,
        "WARC-Date": _format_timestamp(record.date),
        "WARC-Filename": basename(warc_path),
        "Content-Type": "application/warc-fields",
    }
    origin = b" ".join(record.content.partition(b"\n")[0].split()[2:]).decode(
        errors="replace"
    )
    metadata = {
        "format": "WARC File Format 1.1",
        "converted-from": basename(arc_path),
        "arc-version": record.version,
        "arc-origin": origin,
    }
    return format_record(
        fields,
        "".join(f"{name}: {value}\r\n" for name, value in metadata.items()).encode(),
    )


def _format_capture_record(
    record: ArcRecord, record_id: str, warcinfo_id: str | None, original: dict | None
) -> bytes:
    http_header, payload = split_http_response(record.content)
    content_type = (
        record.content_type
        if "/" in record.content_type
        else "application/octet-stream"
    )
    fields = {
        "WARC-Type": (
            "revisit" if original else "response" if http_header else "resource"
        ),
        "WARC-Record-ID": record_id,
        "WARC-Warcinfo-ID": warcinfo_id,
        "WARC-Date": _format_timestamp(record.date),
        "WARC-Target-URI": quote(record.url, _URI_PUNCTUATION),
        "WARC-IP-Address": None if record.address == "0.0.0.0" else record.address,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Truncated": "unspecified" if record.truncated else None,
        "ARC-Checksum": record.checksum,
        "Content-Type": HTTP_RESPONSE if http_header else content_type,
    }
    if not original:
        return format_record(fields, record.content)
    revisit_fields = {
        "WARC-Profile": IDENTICAL_PAYLOAD,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": quote(original["url"], _URI_PUNCTUATION),
        "WARC-Refers-To-Date": _format_timestamp(original["date"]),
    }
    return format_record(fields | revisit_fields, http_header)


def _make_record_id(path: str, record: ArcRecord) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{record.offset}').urn}>"


def _format_timestamp(timestamp: datetime) -> str:
    return "{:04}-{:02}-{:02}T{:02}:{:02}:{:02}Z".format(*timestamp.utctimetuple())


def _digest_matches(declared_digest: str | None, content: bytes) -> bool:
    """Verify a declared SHA-1 digest. Missing digests and those using other algorithms are treated as valid."""
    return (
        not (declared_digest or "").startswith("sha1:")
        or declared_digest == f"sha1:{sha1_base32(content)}"
    )


def _flat_map_files(
    paths_df: DataFrame, read_rows: Callable[[str], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream the files through `read_rows` in parallel and return all their rows as one DataFrame."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, buffer_size = [], 0
        for row in (
            row
            for batch in batches
            for path in batch["path"].to_pylist()
            for row in read_rows(path)
        ):
            buffer.append(row)
            buffer_size += len(row[-1] or "")
            if len(buffer) >= _BATCH_ROWS or buffer_size >= _BATCH_BYTES:
                yield list(zip(*buffer))
                buffer, buffer_size = [], 0
        if buffer:
            yield list(zip(*buffer))

    return map_partitions(repartition_for_parallelism(paths_df), read_partition, schema)
