"""Streaming readers for plain or gzipped ARC and WARC web archives.

Both readers take whole files as ``path`` and ``content``, as returned by ``read_archive_files``, and
parse each as a stream. Every record has its source ``archive``, its ``position`` in the uncompressed
file, and its bytes split into ``http_header`` (empty unless it is an HTTP response) and ``payload``.

A corrupt file yields the records before the error, then one row with the message in ``fault`` and no
content. Null and empty files yield no records, and duplicate input files are not deduplicated.
"""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# ARC record header patterns by version. Old crawlers left spaces in URLs and content types.
_ARC_HEADER_PREFIX = (
    r"(?P<url>.+?) (?P<ip_address>\S+) (?P<archive_date>\d{8,17}) (?P<content_type>.*)"
)
_ARC_HEADERS = {
    1: re.compile(_ARC_HEADER_PREFIX + r" (?P<length>\d+)", re.ASCII),
    2: re.compile(
        _ARC_HEADER_PREFIX
        + r" (?P<result_code>\S+) (?P<checksum>\S+) (?P<location>\S+) \S+ \S+ (?P<length>\d+)",
        re.ASCII,
    ),
}
_ARC_FIELDS = (
    "version int, url string, ip_address string, archive_date string, content_type string,"
    " result_code string, checksum string, location string"
)
# WARC header fields to extract, mapped to their output columns.
_WARC_FIELDS = {
    "warc-type": "record_type",
    "warc-record-id": "record_id",
    "warc-date": "warc_date",
    "warc-target-uri": "url",
    "warc-ip-address": "ip_address",
    "warc-block-digest": "block_digest",
    "warc-payload-digest": "payload_digest",
    "warc-refers-to": "refers_to",
    "content-type": "content_type",
}
_HTTP_HEADER_END = re.compile(rb"\n\r?\n")
_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 2**22
_BATCH_RECORDS = 4096

_Parser = Callable[[BinaryIO], Iterator[dict]]


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under a path or glob, one per row. Spark loads each in full, so the limit is 2 GB per file."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def read_arc(files: DataFrame) -> DataFrame:
    """Parse ARC version 1 or 2 files into records with their header fields.

    Each ``filedesc:`` record sets the version for subsequent records, so concatenated files can mix versions.
    """
    return _read_archives(files, _parse_arc_records, _ARC_FIELDS)


def read_warc(files: DataFrame) -> DataFrame:
    """Parse WARC files into records with their type, ID, date, target URI, digests and referenced record."""
    return _read_archives(
        files,
        _parse_warc_records,
        ", ".join(f"{column} string" for column in _WARC_FIELDS.values()),
    )


def _read_archives(files: DataFrame, parse: _Parser, fields_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(
        f"archive string, position long, {fields_ddl}, http_header binary, payload binary, fault string"
    )
    return files.select("path", "content").mapInArrow(
        partial(_parse_batches, parse, to_arrow_schema(schema)), schema
    )


def _parse_batches(
    parse: _Parser, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for record in _parse_capturing_errors(parse, content.as_py() or b""):
                record["archive"] = path
                rows.append(record)
                buffered_bytes += len(record.get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _parse_capturing_errors(parse: _Parser, content: bytes) -> Iterator[dict]:
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        yield from parse(stream)
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"fault": str(error)}


def _iter_header_lines(stream: BinaryIO) -> Iterator[tuple[int, str]]:
    """Yield the byte offset and text of the next non-blank line. The caller must consume each record in between."""
    for line in iter(stream.readline, b""):
        if not line.isspace():
            yield stream.tell() - len(line), line.decode(errors="replace").rstrip(
                "\r\n"
            )


def _read_block(stream: BinaryIO, length: str, position: int) -> dict:
    """Read a record block of exactly ``length`` bytes, in chunks because a corrupt length can be huge."""
    if not (length.isascii() and length.isdigit()):
        raise ValueError(f"The record at byte {position} declares no length")
    chunks, remaining = [], int(length)
    while remaining and (chunk := stream.read(min(remaining, _BATCH_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining or stream.read(1) not in b"\r\n":
        raise ValueError(
            f"The record at byte {position} does not have its declared {length} bytes"
        )
    block = b"".join(chunks)
    separator_match = block.startswith(b"HTTP/") and _HTTP_HEADER_END.search(block)
    payload_start = separator_match.end() if separator_match else 0
    return {
        "position": position,
        "http_header": block[:payload_start],
        "payload": block[payload_start:],
    }


def _parse_arc_records(stream: BinaryIO) -> Iterator[dict]:
    version = None
    for position, line in _iter_header_lines(stream):
        block = _read_block(stream, line.rpartition(" ")[2], position)
        if line.startswith("filedesc:") and block["payload"][:1].isdigit():
            version = int(block["payload"].split()[0])
        header = (
            _ARC_HEADERS[version].fullmatch(line) if version in _ARC_HEADERS else None
        )
        if not header:
            raise ValueError(
                f"The line at byte {position} is no header of ARC version {version or '1 or 2'}"
            )
        yield header.groupdict() | block | {"version": version}


def _parse_warc_records(stream: BinaryIO) -> Iterator[dict]:
    for position, version in _iter_header_lines(stream):
        if not version.startswith("WARC/"):
            raise ValueError(f"No WARC record starts at byte {position}")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t":
                fields[name] = f"{fields.get(name, '')} {line.strip()}".strip()
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                fields[name] = value.strip()
        metadata = {column: fields.get(name) for name, column in _WARC_FIELDS.items()}
        yield metadata | _read_block(stream, fields.get("content-length", ""), position)
