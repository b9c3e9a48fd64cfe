"""Read and write individual WARC 1.1 (ISO 28500) records."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from claimloom.llm.arc import read_up_to

# Standard WARC profile for a revisit record whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()


def split_http_response(message: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its header block, including the blank line, and its payload.

    A message that is not an HTTP response is returned entirely as payload.
    """
    if not message.startswith(b"HTTP/"):
        return b"", message
    separator = _HEADER_END_PATTERN.search(message)
    return (
        (message[: separator.end()], message[separator.end() :])
        if separator
        else (message, b"")
    )


def parse_headers(header_block: bytes) -> dict[str, str]:
    """Parse HTTP or WARC headers into a dict keyed by lowercase name, skipping the first line.

    If a header is repeated, the last value is kept.
    """
    fields = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\n")[1:]
    )
    return {
        name.strip().lower(): value.strip() for name, colon, value in fields if colon
    }


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers set to None and adding the block digest and content length."""
    headers = {
        **headers,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": str(len(block)),
    }
    lines = "".join(
        f"{name}: {value.replace(chr(13), ' ')}\r\n"
        for name, value in headers.items()
        if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and content block of each record in an uncompressed WARC stream."""
    for line in stream:
        if line.startswith(b"WARC/"):
            header_lines = [line]
            while (line := stream.readline()).strip():
                header_lines.append(line)
            headers = parse_headers(b"".join(header_lines))
            content_length = headers.get("content-length", "")
            yield headers, read_up_to(
                stream, int(content_length) if content_length.isdecimal() else 0
            )
