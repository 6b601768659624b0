"""Line-level deduplication across documents, using only built-in Spark functions.

Only 128-bit line hashes are sorted. The result is joined back to each document as a bitmap of the
lines to keep, which avoids shuffling the text of individual lines and regrouping it by document.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtide.llm.batches import columns_except
from railtide.sources.workspace import materialize

MIN_CHARS = 40
MIN_DOCUMENTS = 5
WHITE_SPACE = " \t\n\x0b\x0c\r"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORD_BITS = 64


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove frequently repeated lines from ``text``, adding ``n_lines`` (the original count) and ``n_dropped``.

    A line's deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. If a key
    has at least ``min_chars`` code points and occurs in at least ``min_documents`` distinct ``doc_id``
    values, its lines are removed from all of those documents except the one with the largest ID.

    All rows are returned. Null text counts as one empty line and stays null. Rows that share an ID
    count as one document, but each is filtered on its own lines. Rows with a null ID are neither
    counted nor modified. Other columns are preserved unless an added column has the same name.
    """
    rows = docs.select(
        F.struct(*columns_except(docs, "n_lines", "n_dropped")).alias("row")
    )
    bitmaps = build_keep_bitmaps(docs, min_chars, min_documents)
    join_condition = (F.col("row.doc_id") == F.col("doc_id")) & (
        F.xxhash64("row.text") == F.col("text_hash")
    )
    joined = rows.join(bitmaps, join_condition, "left").withColumn(
        "lines", _lines(F.col("row.text"))
    )
    filtered_text = F.array_join(
        _apply_keep_bitmap(F.col("lines"), F.col("keep")), "\n"
    )
    needs_filtering = F.isnotnull("keep") & F.isnotnull("row.text")
    return joined.select(
        F.col("row")
        .withField(
            "text", F.when(needs_filtering, filtered_text).otherwise(F.col("row.text"))
        )
        .alias("row"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
    ).select("row.*", "n_lines", "n_dropped")


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_dropped`` and a ``keep`` bitmap for each text with lines to drop.

    The bitmap is a sorted list of ``(word, bits)``, where bit ``i`` is set to keep line ``64 * word + i``.
    Words with all bits set are omitted.
    """
    lines_to_drop = _find_lines_to_drop(
        materialize(_hash_lines(docs, min_chars), "line-hashes"), min_documents
    )
    bitmap_words = lines_to_drop.groupBy(
        "doc_id", "text_hash", F.expr(f"int(position div {_WORD_BITS})").alias("word")
    ).agg(F.expr(f"bit_or(shiftleft(1L, position % {_WORD_BITS}))").alias("dropped"))
    return bitmap_words.groupBy("doc_id", "text_hash").agg(
        F.sum(F.bit_count("dropped")).alias("n_dropped"),
        F.sort_array(
            F.collect_list(F.struct("word", F.bitwise_not("dropped").alias("bits")))
        ).alias("keep"),
    )


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Hash each normalized line of at least ``min_chars`` characters, adding its input partition ID as ``salt``."""
    texts = docs.filter("doc_id IS NOT NULL").select(
        "doc_id",
        "text",
        F.xxhash64("text").alias("text_hash"),
        F.spark_partition_id().alias("salt"),
    )
    lines = texts.select(
        "doc_id",
        "text_hash",
        "salt",
        F.posexplode(_lines(F.col("text"))).alias("position", "line"),
    )
    long_lines = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).filter(
        F.length("line") >= min_chars
    )
    # lower() is much faster than translate(), but would also change non-ASCII letters.
    key = F.when(F.length("line") == F.octet_length("line"), F.lower("line"))
    normalized = long_lines.withColumn(
        "line",
        key.otherwise(F.translate("line", ASCII_UPPERCASE, ASCII_UPPERCASE.lower())),
    )
    return normalized.withColumns(
        {"high": F.xxhash64("line"), "low": F.xxhash64(F.lit(1), "line")}
    ).drop("line")


def _find_lines_to_drop(hashes: DataFrame, min_documents: int) -> DataFrame:
    """Rank each key's occurrences by descending ``doc_id`` and return the ones to drop.

    Keys are first ranked per salt to reduce skew from hot keys. Any occurrence whose rank there exceeds
    ``min_documents`` is always dropped, so only that many documents per salt enter the global ranking.
    """
    ranked_by_salt = _range_partition_and_rank(hashes, "high", "low", "salt")
    ranked_by_key = _range_partition_and_rank(
        ranked_by_salt.filter(F.col("place") <= min_documents), "high", "low"
    )
    with_counts = ranked_by_key.withColumn(
        "documents", F.max("place").over(Window.partitionBy("high", "low"))
    )
    duplicates = with_counts.filter(
        (F.col("documents") >= min_documents) & (F.col("place") > 1)
    )
    return ranked_by_salt.filter(F.col("place") > min_documents).unionByName(
        duplicates.drop("documents")
    )


def _range_partition_and_rank(hashes: DataFrame, *keys: str) -> DataFrame:
    """Range-partition by ``keys`` and add ``place``, the dense rank by descending ``doc_id`` within each key."""
    ordered = hashes.repartitionByRange(*keys).sortWithinPartitions(
        *keys, F.desc("doc_id"), "position"
    )
    return ordered.withColumn(
        "place",
        F.dense_rank().over(Window.partitionBy(*keys).orderBy(F.desc("doc_id"))),
    )


def _apply_keep_bitmap(lines: Column, bitmap: Column) -> Column:
    """Filter ``lines`` by a sparse bitmap, copying the ranges that no bitmap word covers as whole slices."""

    def end_offset(entry: Column) -> Column:
        return F.coalesce((entry.word + 1) * _WORD_BITS, F.lit(0))

    def select_lines(entry: Column, index: Column) -> Column:
        gap_start = end_offset(F.get(bitmap, index - 1))
        word_start = entry.word * _WORD_BITS
        selected = F.filter(
            F.slice(lines, word_start + 1, _WORD_BITS),
            lambda _, bit: F.getbit(entry.bits, bit) == 1,
        )
        return F.concat(F.slice(lines, gap_start + 1, word_start - gap_start), selected)

    trailing_lines = F.slice(
        lines, end_offset(F.element_at(bitmap, -1)) + 1, F.size(lines)
    )
    return F.concat(F.flatten(F.transform(bitmap, select_lines)), trailing_lines)
