"""Streaming I/O for archive files within Spark tasks, on any filesystem that Arrow supports.

Locations use Spark's path format. Like the cloud vendors' own tools, Arrow reads credentials and endpoints from the
executor environment, not from the Hadoop configuration.
"""

import io
import uuid
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from posixpath import split
from typing import BinaryIO

from pyarrow import fs

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 1 << 20
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {
    "abfs": "abfs",
    "abfss": "abfss",
    "gs": "gs",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "viewfs": "viewfs",
    "wasb": "abfs",
    "wasbs": "abfss",
}


class _GzipMemberReader(io.RawIOBase):
    """Decompresses concatenated gzip members, treating truncated input as EOF instead of raising an error."""

    def __init__(self, compressed: BinaryIO):
        self._compressed, self._pending = compressed, b""
        self._member = zlib.decompressobj(_GZIP_FORMAT)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while True:
            chunk = self._pending or self._compressed.read(io.DEFAULT_BUFFER_SIZE)
            decompressed = self._member.decompress(chunk, len(buffer))
            self._pending = self._member.unconsumed_tail
            if self._member.eof:
                self._pending, self._member = (
                    self._member.unused_data,
                    zlib.decompressobj(_GZIP_FORMAT),
                )
            if decompressed or not chunk:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)


@contextmanager
def open_archive(location: str) -> Iterator[BinaryIO]:
    """Open a plain or gzip-compressed file as an uncompressed binary stream."""
    filesystem, path = _resolve_filesystem(location)
    with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as stream:
        is_gzip = stream.peek(2).startswith(_GZIP_MAGIC)
        yield (
            io.BufferedReader(_GzipMemberReader(stream), _BUFFER_BYTES)
            if is_gzip
            else stream
        )


@contextmanager
def create_archive(location: str, level: int) -> Iterator[Callable[[bytes], int]]:
    """Yield a function that writes each record as a separate gzip member, so that readers can seek to it.

    Data is written to a temporary file and renamed on completion, so a failed task leaves no partial archive at
    `location` and its retry writes the same file.
    """
    filesystem, path = _resolve_filesystem(location)
    parent_dir, filename = split(path)
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield lambda record: stream.write(zlib.compress(record, level, _GZIP_FORMAT))
    filesystem.move(temp_path, path)


def split_location(location: str) -> tuple[str | None, str]:
    """Split a location into its Arrow root URI (None for local files) and the path under that root.

    Spark paths do not escape spaces or percent signs, so only the root can safely be parsed as a URI.
    """
    scheme, separator, rest = location.partition(":/")
    if not separator or scheme == "file":
        return None, "/" + rest.lstrip("/") if separator else location
    if scheme not in _ARROW_SCHEMES:
        raise ValueError(
            f"Archives cannot be streamed at {location}; use one of file, {', '.join(_ARROW_SCHEMES)}."
        )
    authority, _, path = (
        rest[1:].partition("/") if rest.startswith("/") else ("", "", rest)
    )
    return f"{_ARROW_SCHEMES[scheme]}://{authority}/", path


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    root_uri, path = split_location(location)
    if root_uri is None:
        return fs.LocalFileSystem(), path
    filesystem, base_path = fs.FileSystem.from_uri(root_uri)
    return filesystem, f"{base_path.rstrip('/')}/{path}"
