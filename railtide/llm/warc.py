"""Convert legacy ARC archives to WARC 1.1 with payload deduplication."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from railtide.llm.archives import read_arc
from railtide.sources.workspace import scratch_copy

MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 10_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_LINE_END = "\r\n"
log = logging.getLogger(__name__)


def convert_arc(
    files: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    order_by: Sequence[Column | str] = ("warc_date",),
    records_per_file: int = RECORDS_PER_FILE,
) -> dict[str, int]:
    """Convert ARC files (``path``, ``content``) to gzipped WARC files in a new folder.

    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first is
    written in full and the rest become revisit records that refer to it. ``order_by`` selects the first
    using columns from ``add_warc_metadata``; nulls sort last, and ties are broken by archive and
    position. A file that appears twice in the input is written twice.

    A corrupt file yields its valid records plus a metadata record describing the error. Returns the
    counts of ``records``, ``revisits`` and ``faults``.
    """
    records = add_warc_metadata(read_arc(files))
    is_dedup_candidate = (F.col("record_type") == "response") & (
        F.octet_length("payload") >= min_revisit_bytes
    )
    sort_key = F.struct(
        *(part for key in order_by for part in (F.isnull(key), key)),
        "archive",
        "position",
    )
    duplicate_payloads = (
        records.filter(is_dedup_candidate)
        .groupBy(F.col("payload_digest").alias("repeated_digest"))
        .agg(
            F.min(F.struct(sort_key, "record_id", "url", "warc_date")).alias(
                "original"
            ),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    with scratch_copy(duplicate_payloads) as originals:
        joined = records.join(
            originals, F.col("payload_digest") == F.col("repeated_digest"), "left"
        )
        is_revisit = F.coalesce(
            is_dedup_candidate & (F.col("original.record_id") != F.col("record_id")),
            F.lit(False),
        )
        metrics = Observation()
        observed = joined.withColumn("is_revisit", is_revisit).observe(
            metrics,
            F.count("*").alias("records"),
            F.count_if("is_revisit").alias("revisits"),
            F.count("fault").alias("faults"),
        )
        # The text writer preserves raw bytes, appends the record terminator, and commits each task's files once.
        options = {
            "lineSep": 2 * _LINE_END,
            "compression": "gzip",
            "zlib.compress.level": "BEST_SPEED",
        }
        writer = _serialize(observed).write.options(
            maxRecordsPerFile=records_per_file, **options
        )
        writer.format("text").save(folder)
    if metrics.get["faults"]:
        log.warning(
            "%d ARC files are damaged; see the metadata records in %s",
            metrics.get["faults"],
            folder,
        )
    return metrics.get


def add_warc_metadata(arc_records: DataFrame) -> DataFrame:
    """Add the WARC ``record_type``, ``record_id``, ``warc_date`` and ``payload_digest`` columns to ARC records.

    Version blocks map to ``warcinfo``, HTTP and DNS responses to ``response``, parse errors to ``metadata``
    and everything else to ``resource``. The id is a deterministic UUID derived from the record's location,
    so it is stable across task retries. Short dates are zero-padded, and invalid ones default to the Unix epoch.
    """
    is_http = F.octet_length("http_header") > 0
    is_fault = F.col("fault").isNotNull()
    record_type = (
        F.when(is_fault, "metadata")
        .when(is_http | F.col("url").startswith("dns:"), "response")
        .when(F.col("url").startswith("filedesc:"), "warcinfo")
        .otherwise("resource")
    )
    record_hash = F.sha1(F.concat_ws(" ", "archive", "position", "url", "archive_date"))
    uuid = F.regexp_replace(
        record_hash,
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-5$3-8$4-$5>",
    )
    date = F.regexp_replace(
        F.rpad("archive_date", 14, "0"),
        "^(....)(..)(..)(..)(..)(..)",
        "$1-$2-$3T$4:$5:$6Z",
    )
    content_type = F.when(is_fault, "text/plain").when(
        is_http, "application/http;msgtype=response"
    )
    warc_records = arc_records.withColumns(
        {
            "record_type": record_type,
            "record_id": uuid,
            "warc_date": F.when(date.try_cast("timestamp").isNotNull(), date).otherwise(
                UNKNOWN_DATE
            ),
            "url": F.regexp_replace(
                F.coalesce("url", "archive"), r"[\x00-\x20]", "%20"
            ),
            "ip_address": F.when(
                ~F.col("ip_address").isin("-", "0", "0.0.0.0"), F.col("ip_address")
            ),
            "content_type": content_type.when(
                F.col("content_type").rlike(r"^[ -~]+/[ -~]+\z"), F.col("content_type")
            ),
            "http_header": F.coalesce("http_header", F.lit(b"")),
            "payload": F.coalesce("payload", F.col("fault").cast("binary")),
        }
    )
    return warc_records.withColumn("payload_digest", _compute_digest("payload"))


def _compute_digest(content: Column | str) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(content, 256))


def _serialize(records: DataFrame) -> DataFrame:
    """Serialize each record's WARC header and content block. Revisits keep the HTTP header but omit the payload."""
    is_revisit = F.col("is_revisit")
    is_warcinfo = F.col("record_type") == "warcinfo"
    block = F.when(is_revisit, F.col("http_header")).otherwise(
        F.concat("http_header", "payload")
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise(F.col("record_type")),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("warc_date"),
        "WARC-Target-URI": F.when(~is_warcinfo, F.col("url")),
        "WARC-IP-Address": F.when(~is_warcinfo, F.col("ip_address")),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, F.col("original.warc_date")),
        "WARC-Block-Digest": _compute_digest("block"),
        "WARC-Payload-Digest": F.when(
            F.col("record_type").isin("response", "resource"), F.col("payload_digest")
        ),
        "Content-Type": F.coalesce("content_type", F.lit("application/octet-stream")),
        "Content-Length": F.octet_length("block").cast("string"),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    header = F.concat_ws(_LINE_END, F.lit("WARC/1.1"), *lines, F.lit(_LINE_END))
    record = F.concat(header.cast("binary"), "block").cast("string")
    return records.withColumn("block", block).select(record.alias("value"))
