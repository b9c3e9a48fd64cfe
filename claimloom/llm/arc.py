"""Reader for ARC files, the web archive format that preceded WARC."""

import re
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple

# Header fields between the content type and the length, keyed by format version. Version 2 adds
# the result code, checksum, redirect location, record offset and file name.
_VERSION_FIELDS = {1: rb"", 2: rb" (?:\d{3}|-) (?P<checksum>\S+) \S+ (?:\d+|-) \S+"}
_COMMON_FIELDS = rb"(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<address>[\da-fA-F.:]+|-) (?P<date>\d{8,17}) (?P<type>.*?)"
_HEADER_PATTERNS = {
    version: re.compile(_COMMON_FIELDS + fields + rb" (?P<length>\d{1,18})\r?\n")
    for version, fields in _VERSION_FIELDS.items()
}
_VERSION_BLOCK_PREFIX = b"filedesc:"
_URL_SCHEME_PATTERN = re.compile(rb"[A-Za-z][\w+.-]*:")
_LINE_CHUNK_BYTES = 1 << 20
_READ_CHUNK_BYTES = 16 << 20


class ArcRecord(NamedTuple):
    """A parsed ARC record. `offset` is the byte offset of its header in the uncompressed file."""

    offset: int
    version: int
    url: str
    address: str | None
    date: datetime
    content_type: str
    checksum: str | None
    content: bytes
    truncated: bool

    @property
    def is_version_block(self) -> bool:
        return self.url.startswith(_VERSION_BLOCK_PREFIX.decode())


def read_arc(
    stream: BinaryIO, on_damage: Callable[[bytes], object] | None = None
) -> Iterator[ArcRecord]:
    """Yield the records of an uncompressed ARC stream, using the content length declared in each header.

    A version block sets the format version (default 1) for subsequent records, so concatenated files are supported.
    Lines that are not valid headers for that version are skipped, and passed to `on_damage` unless they are blank.
    A record cut short by EOF is flagged as `truncated`.
    """
    version, position = 1, 0
    while line := _read_line(stream):
        offset, position = position, position + len(line)
        if line.startswith(_VERSION_BLOCK_PREFIX):
            version = 2 if _HEADER_PATTERNS[2].fullmatch(line) else 1
        if not (header := _HEADER_PATTERNS[version].fullmatch(line)):
            if on_damage and line.strip():
                on_damage(line)
            continue
        fields = {
            name: _text(value)
            for name, value in header.groupdict().items()
            if value != b"-"
        }
        length = int(fields["length"])
        content = read_up_to(stream, length)
        yield ArcRecord(
            offset,
            version,
            fields["url"],
            fields.get("address"),
            _parse_timestamp(fields["date"]),
            fields.get("type", ""),
            fields.get("checksum"),
            content,
            len(content) < length,
        )
        position += len(content)


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so that a corrupt declared length cannot cause a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _read_line(stream: BinaryIO) -> bytes:
    """Read the next line in full if it starts like a header, otherwise read at most `_LINE_CHUNK_BYTES` of it."""
    line = stream.readline(_LINE_CHUNK_BYTES)
    return (
        line + stream.readline()
        if not line.endswith(b"\n") and _URL_SCHEME_PATTERN.match(line)
        else line
    )


def _text(field: bytes) -> str:
    try:
        return field.decode()
    except UnicodeDecodeError:
        return field.decode("latin-1")


def _parse_timestamp(digits: str) -> datetime:
    """Parse YYYYMMDDhhmmss as UTC, zero-padding missing digits. Invalid dates fall back to the Unix epoch."""
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]:0<6}Z")
    except ValueError:
        return datetime.fromtimestamp(0, UTC)
