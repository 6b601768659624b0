"""Tests for ARC/WARC parsing and conversion. All archives, including the corrupt ones, are synthetic."""

import gzip
import uuid
from hashlib import sha256

from railtide.llm.archives import read_archive_files, read_arc, read_warc
from railtide.llm.warc import convert_arc
from tests.llm.corpus import sort_rows, with_conflicting_columns

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# Contains every byte value, plus lines that look like record headers.
EDGE_CASE_PAYLOAD = (
    bytes(range(256))
    + b"\r\n\r\nWARC/1.1\r\n\nhttp://a.example/ 0.0.0.0 19990101000000 text/html 3\n"
)


def make_arc_record(header_prefix: str, block: bytes) -> bytes:
    return f"{header_prefix} {len(block)}\n".encode() + block + b"\n"


ARC_V1_FILE = b"".join(
    [
        make_arc_record(
            "filedesc://one.arc 0.0.0.0 19960923142103 text/plain",
            b"1 0 Crawler\nURL IP-address\n",
        ),
        make_arc_record(
            "http://a.example/with space 192.0.2.1 19961104142103 text/html; charset=x",
            HTTP_HEADERS + EDGE_CASE_PAYLOAD,
        ),
        make_arc_record(
            "dns:a.example 192.0.2.2 199611041421 text/dns", b"a.example. A 192.0.2.1"
        ),
        make_arc_record("ftp://a.example/empty - 19961399000000 no-type", b""),
        make_arc_record(
            "http://a.example/small 192.0.2.1 19961104142104 text/html",
            HTTP_HEADERS + b"s" * 99,
        ),
    ]
)
ARC_V2_FILE = b"".join(
    [
        make_arc_record(
            "filedesc://two.arc 0.0.0.0 20010101000000 text/plain 200 - - 0 two.arc",
            b"2 0 Crawler\nURL\n",
        ),
        make_arc_record(
            "http://b.example/copy 192.0.2.3 20010203040506 text/html 200 abc - 99 two.arc",
            HTTP_HEADERS + EDGE_CASE_PAYLOAD,
        ),
        make_arc_record(
            "http://b.example/small 192.0.2.3 20010203040507 text/html 302 - http://c/ 500 two.arc",
            HTTP_HEADERS + b"s" * 99,
        ),
        make_arc_record(
            "http://b.example/long 192.0.2.3 20010203040508 text/html 200 - - 700 two.arc",
            HTTP_HEADERS + b"long" * 2**21,
        ),
    ]
)


def make_files_df(spark, *rows: tuple):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "path string, content binary").coalesce(2),
        "payload",
        "fault",
    )


def test_parses_both_arc_versions_from_single_gzip_file(spark):
    rows = (
        read_arc(
            make_files_df(
                spark, ("both", gzip.compress(ARC_V1_FILE) + gzip.compress(ARC_V2_FILE))
            )
        )
        .orderBy("position")
        .collect()
    )
    assert [row.version for row in rows] == [1] * 5 + [2] * 4
    assert (rows[1].url, rows[1].content_type) == (
        "http://a.example/with space",
        "text/html; charset=x",
    )
    assert (rows[1].http_header, rows[1].payload, rows[1].result_code) == (
        HTTP_HEADERS,
        EDGE_CASE_PAYLOAD,
        None,
    )
    assert (rows[7].result_code, rows[7].location, rows[5].position) == (
        "302",
        "http://c/",
        len(ARC_V1_FILE),
    )


def test_converted_records_round_trip_with_types_dates_and_digests(spark, tmp_path):
    archives_df = make_files_df(
        spark, ("two", ARC_V2_FILE), (None, ARC_V1_FILE), ("null", None), ("empty", b"")
    )
    counts = convert_arc(archives_df, str(tmp_path / "warc"), records_per_file=3)
    assert counts == {"records": 9, "revisits": 1, "faults": 0}
    rows = read_warc(read_archive_files(spark, str(tmp_path / "warc"))).collect()
    assert sort_rows(
        (row.url, row.record_type, row.warc_date, len(row.payload))
        for row in rows
        if row.url
    ) == [
        ("dns:a.example", "response", "1996-11-04T14:21:00Z", 22),
        ("ftp://a.example/empty", "resource", "1970-01-01T00:00:00Z", 0),
        ("http://a.example/small", "response", "1996-11-04T14:21:04Z", 99),
        (
            "http://a.example/with%20space",
            "response",
            "1996-11-04T14:21:03Z",
            len(EDGE_CASE_PAYLOAD),
        ),
        ("http://b.example/copy", "revisit", "2001-02-03T04:05:06Z", 0),
        ("http://b.example/long", "response", "2001-02-03T04:05:08Z", 2**23),
        ("http://b.example/small", "response", "2001-02-03T04:05:07Z", 99),
    ]
    records_by_id = {row.record_id: row for row in rows}
    assert len(records_by_id) == 9 and all(
        uuid.UUID(record_id[1:-1]).version == 5 for record_id in records_by_id
    )
    assert all(
        row.block_digest
        == f"sha256:{sha256(row.http_header + row.payload).hexdigest()}"
        for row in rows
    )
    (revisit,) = (row for row in rows if row.refers_to)
    assert (records_by_id[revisit.refers_to].payload, revisit.http_header) == (
        EDGE_CASE_PAYLOAD,
        HTTP_HEADERS,
    )
    assert revisit.payload_digest == f"sha256:{sha256(EDGE_CASE_PAYLOAD).hexdigest()}"
    contents = [
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "warc").glob("part-*")
    ]
    assert all(
        content.startswith(b"WARC/1.1\r\nWARC-Type: ") and content.endswith(b"\r\n\r\n")
        for content in contents
    )


def test_reports_corrupt_files_and_preserves_valid_records(spark, tmp_path, caplog):
    corrupt_files = {
        "cut": ARC_V1_FILE[:-20],
        "short length": ARC_V1_FILE.replace(b"text/dns 22", b"text/dns 20"),
        "huge length": ARC_V1_FILE.replace(b"text/dns 22", b"text/dns " + b"9" * 30),
        "cut gzip": gzip.compress(ARC_V1_FILE)[:30],
        "version 3": ARC_V1_FILE.replace(b"1 0 Crawler", b"3 0 Crawler"),
        "other": b"not an archive",
    }
    counts = convert_arc(
        make_files_df(spark, *corrupt_files.items()), str(tmp_path / "warc")
    )
    assert counts == {"records": 4 + 2 + 2 + 6, "revisits": 2, "faults": 6}
    metadata_records = (
        read_warc(read_archive_files(spark, str(tmp_path / "warc")))
        .filter("record_type = 'metadata'")
        .collect()
    )
    assert sorted(row.url.replace("%20", " ") for row in metadata_records) == sorted(
        corrupt_files
    )
    assert "6 ARC files are damaged" in caplog.text


def test_duplicate_file_is_written_twice_and_empty_input_writes_no_records(
    spark, tmp_path
):
    assert (
        convert_arc(
            make_files_df(spark, ("one", ARC_V1_FILE), ("one", ARC_V1_FILE)),
            str(tmp_path / "twice"),
        )["records"]
        == 10
    )
    assert convert_arc(make_files_df(spark), str(tmp_path / "none")) == {
        "records": 0,
        "revisits": 0,
        "faults": 0,
    }
    assert read_warc(read_archive_files(spark, str(tmp_path / "none"))).collect() == []


def test_parses_folded_and_mixed_case_headers_in_third_party_warc(spark):
    content = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n  http://a/\r\n"
    content += b"CONTENT-LENGTH: 2\r\n\r\nhi\r\n\r\njunk"
    rows = (
        read_warc(make_files_df(spark, ("foreign", content)))
        .select("record_type", "url", "payload", "fault")
        .collect()
    )
    assert rows == [
        ("resource", "http://a/", b"hi", None),
        (None, None, None, f"No WARC record starts at byte {len(content) - 4}"),
    ]
