"""Round-trip tests for ARC to WARC conversion. All hosts and pages are synthetic."""

import gzip
import io
from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from pyarrow import fs

from claimloom.llm.arc import read_arc
from claimloom.llm.archive_conversion import (
    convert_arc_to_warc,
    list_archives,
    read_warc_records,
    resolve_revisits,
)
from claimloom.llm.archive_files import create_archive, open_archive
from claimloom.llm.warc import IDENTICAL_PAYLOAD, format_record, read_warc, sha1_base32
from claimloom.operators.staging import stage
from tests.builders import as_dict, to_sorted_rows
from tests.llm.corpus import generate_prose, table, add_conflicting_columns

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# A payload containing bytes that look like ARC and WARC record headers.
HEADER_LIKE_PAYLOAD = (
    b"a\n\nhttp://fake.test/ 1.1.1.1 19990101000000 text/html 3\nWARC/1.1\r\n\r\n\xff"
)


def make_arc_record(
    url: str,
    content: bytes,
    version: int = 1,
    date: str = "19961104142103",
    kind: str = "text/html",
) -> bytes:
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 old.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.1 {date} {kind}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_version_block(version: int) -> bytes:
    return make_arc_record(
        "filedesc://old.arc",
        b"%d 0 Some Crawl\nURL IP-address\n" % version,
        version,
        kind="text/plain",
    )


def test_reads_v1_and_v2_records_by_declared_length():
    parts = [
        make_version_block(1),
        make_arc_record("http://a.test/with space", HTTP_HEADER + HEADER_LIKE_PAYLOAD),
        make_arc_record("dns:a.test", b"", date="199611041421"),
        make_version_block(2),
        make_arc_record(
            "http://b.test/",
            HTTP_HEADER,
            2,
            date="20011399000000",
            kind="text/html; charset=x",
        ),
    ]
    records = list(read_arc(io.BytesIO(b"".join(parts))))
    assert [record.offset for record in records] == [
        len(b"".join(parts[:count])) for count in range(5)
    ]
    assert [
        (r.version, r.url, r.date, r.content_type, r.content)
        for r in records
        if not r.is_version_block
    ] == [
        (
            1,
            "http://a.test/with space",
            datetime(1996, 11, 4, 14, 21, 3, tzinfo=UTC),
            "text/html",
            HTTP_HEADER + HEADER_LIKE_PAYLOAD,
        ),
        (1, "dns:a.test", datetime(1996, 11, 4, 14, 21, tzinfo=UTC), "text/html", b""),
        (
            2,
            "http://b.test/",
            datetime(1970, 1, 1, tzinfo=UTC),
            "text/html; charset=x",
            HTTP_HEADER,
        ),
    ]
    assert (records[1].checksum, records[4].checksum) == (
        None,
        "fac069150613fe55599cc7fa88aa089d",
    )


def test_skips_malformed_lines_and_flags_truncated_records():
    corrupt_data = (
        make_arc_record("http://a.test/", b"first")
        + b"not a header\n"
        + make_arc_record("http://b.test/", b"0123456789")[:-5]
    )
    skipped = []
    actual = [
        (record.content, record.truncated)
        for record in read_arc(io.BytesIO(corrupt_data), skipped.append)
    ]
    assert actual == [(b"first", False), (b"012345", True)] and skipped == [
        b"not a header\n"
    ]


def test_format_record_follows_warc_spec():
    assert format_record({"WARC-Type": "resource", "WARC-IP-Address": None}, b"") == (
        b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Block-Digest: sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ\r\n"
        b"Content-Length: 0\r\n\r\n\r\n\r\n"
    )


def test_conversion_deduplicates_payloads_and_is_deterministic(spark, tmp_path):
    long_payload = generate_prose(1, 300_000).encode()
    source_dir = tmp_path / "old crawl 100%"
    source_dir.mkdir()
    v1_records = [
        make_arc_record(
            "http://late.test/",
            HTTP_HEADER + HEADER_LIKE_PAYLOAD,
            date="20050101000000",
        ),
        make_arc_record("dns:a.test", HEADER_LIKE_PAYLOAD),
    ]
    v1_records += [
        make_arc_record("http://long.test/a b", HTTP_HEADER + long_payload),
        make_arc_record("http://empty.test/1", HTTP_HEADER),
    ]
    (source_dir / "one.arc").write_bytes(make_version_block(1) + b"".join(v1_records))
    v2_records = [
        make_version_block(2),
        make_arc_record("http://early.test/", HTTP_HEADER + HEADER_LIKE_PAYLOAD, 2),
        make_arc_record("http://empty.test/2", HTTP_HEADER, 2),
    ]
    (source_dir / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))

    files_df = convert_arc_to_warc(
        list_archives(spark, str(source_dir)), str(tmp_path / "new")
    )
    records_df = resolve_revisits(stage(read_warc_records(files_df)))
    assert to_sorted_rows(files_df, "n_records", "n_revisits") == [(3, 1), (5, 1)]
    assert as_dict(
        records_df.filter("url IS NOT NULL"),
        "url",
        "record_type",
        "original.url",
        "original.payload",
    ) == {
        "http://early.test/": ("response", "http://early.test/", HEADER_LIKE_PAYLOAD),
        "http://late.test/": ("revisit", "http://early.test/", HEADER_LIKE_PAYLOAD),
        "dns:a.test": ("resource", "dns:a.test", HEADER_LIKE_PAYLOAD),
        "http://long.test/a%20b": ("response", "http://long.test/a%20b", long_payload),
        "http://empty.test/1": ("response", "http://empty.test/1", b""),
        "http://empty.test/2": ("revisit", "http://empty.test/1", b""),
    }
    assert list(as_dict(records_df, "record_id", "intact").values()) == [True] * 8

    with gzip.open(next(tmp_path.glob("new/one-*.warc.gz"))) as stream:
        (info_headers, info_block), (revisit_headers, revisit_block), *_ = read_warc(
            stream
        )
    assert (
        b"arc-origin: Some Crawl" in info_block
        and revisit_headers["warc-warcinfo-id"] == info_headers["warc-record-id"]
    )
    assert (
        revisit_block,
        revisit_headers["warc-profile"],
        revisit_headers["warc-date"],
    ) == (HTTP_HEADER, IDENTICAL_PAYLOAD, "2005-01-01T00:00:00Z")
    assert (
        revisit_headers["warc-payload-digest"]
        == f"sha1:{sha1_base32(HEADER_LIKE_PAYLOAD)}"
    )
    assert revisit_headers["warc-refers-to-date"] == "1996-11-04T14:21:03Z"

    convert_arc_to_warc(list_archives(spark, str(source_dir)), str(tmp_path / "again"))
    first_run, second_run = (
        {file.name: file.read_bytes() for file in tmp_path.glob(pattern)}
        for pattern in ("new/*", "again/*")
    )
    assert first_run == second_run
    with pytest.raises(FileExistsError):
        convert_arc_to_warc(
            list_archives(spark, str(source_dir)), str(tmp_path / "new")
        )


def test_conversion_handles_edge_case_files_and_paths(spark, tmp_path):
    (tmp_path / "empty.arc").write_bytes(b"")
    (tmp_path / "small.arc").write_bytes(
        make_arc_record("http://a.test/", HTTP_HEADER + b"abc") * 2 + b"trailing"
    )
    compressed = gzip.compress(
        make_arc_record(
            "http://a.test/", HTTP_HEADER + generate_prose(1, 90_000).encode()
        )
    )
    (tmp_path / "cut.arc.gz").write_bytes(compressed[:-999])
    paths = [(str(path),) for path in tmp_path.iterdir()]
    archives_df = add_conflicting_columns(
        table(spark, [*paths, *paths, (None,)], "path string"),
        "offset original date url",
    )
    files_df = convert_arc_to_warc(
        archives_df, str(tmp_path / "new"), min_revisit_bytes=4
    )
    assert to_sorted_rows(files_df, "n_records", "n_revisits", "n_truncated") == [
        (0, 0, 0),
        (1, 0, 1),
        (2, 0, 0),
    ]
    assert to_sorted_rows(files_df, "skipped_bytes") == [(0,), (0,), (8,)]
    assert read_warc_records(
        convert_arc_to_warc(archives_df.limit(0), str(tmp_path / "none"))
    ).isEmpty()


def test_detects_corrupted_payload(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        format_record({"WARC-Type": "resource"}, b"good").replace(b"good", b"evil")
    )
    assert to_sorted_rows(
        read_warc_records(list_archives(spark, str(tmp_path))), "payload", "intact"
    ) == [(b"evil", False)]


def test_failed_write_leaves_no_partial_archive(tmp_path):
    with pytest.raises(RuntimeError), create_archive(
        str(tmp_path / "a.warc.gz"), level=1
    ) as append:
        append(b"half")
        raise RuntimeError("lost")
    assert not (tmp_path / "a.warc.gz").exists()


def test_reads_very_long_header_lines():
    url = "http://a.test/?q=" + "x" * (3 << 20)
    records = read_arc(
        io.BytesIO(
            b"\x00" * (3 << 20)
            + b"\n"
            + make_arc_record(url, b"first")
            + make_arc_record("dns:b.test", b"second")
        )
    )
    assert [(record.url, record.content) for record in records] == [
        (url, b"first"),
        ("dns:b.test", b"second"),
    ]


@pytest.mark.parametrize(
    ("root", "asked"),
    [
        ("s3a://crawl", "s3://crawl/"),
        ("wasbs://crawl@host.test", "abfss://crawl@host.test/"),
        ("hdfs:", "hdfs:///"),
    ],
)
def test_maps_hadoop_uri_schemes_to_arrow_schemes(tmp_path, monkeypatch, root, asked):
    fake_filesystems = {
        asked: (fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()), "crawl")
    }
    monkeypatch.setattr(
        fs, "FileSystem", SimpleNamespace(from_uri=fake_filesystems.get)
    )
    with create_archive(f"{root}/100% new/a.warc.gz", level=1) as append:
        append(b"record")
    with open_archive(f"{root}/100% new/a.warc.gz") as stream:
        assert (
            stream.read() == b"record"
            and (tmp_path / "crawl/100% new/a.warc.gz").exists()
        )


def test_unsupported_uri_scheme_fails_fast(spark, tmp_path):
    remote_df = table(spark, [("ftp://host.test/a.arc",)], "path string")
    for archives_df, output_dir in [
        (remote_df, str(tmp_path)),
        (remote_df.limit(0), "ftp://host.test/warc"),
    ]:
        with pytest.raises(ValueError, match="ftp://"):
            convert_arc_to_warc(archives_df, output_dir)
