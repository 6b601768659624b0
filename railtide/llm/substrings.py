"""Exact substring deduplication across documents, using one FM-index per shard.

Querying every shard with every document would be quadratic in corpus size, so passages are sharded
by content. A window's *anchor* is its minimizer: the half-window n-gram with the smallest hash.
Identical windows have the same anchor, and adjacent windows usually share one.

1. Documents are hash-partitioned into blocks, once. Each block emits its anchor hashes, which are
   aggregated to find those that occur more than once in the corpus.
2. The passages around those anchors are shuffled to the anchor's shard. The shard indexes its distinct
   passages and queries the index with every passage to find matches in earlier documents.
3. The matches are shuffled back to their blocks as word intervals and removed from the text.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railtide.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    to_list_array,
    mark_run_starts,
    lookup_sorted,
    find_true_runs,
    mix64,
    lengths_to_offsets,
    ranges,
    lengths_to_run_ids,
)
from railtide.llm.batches import columns_except, make_placeholder_names, release_memory
from railtide.llm.fm_index import FmIndex
from railtide.llm.words import Words, hash_ngrams, split_words

WINDOW_WORDS = 50
BLOCK_BYTES = 4 * 2**20
HOT_ANCHOR_THRESHOLD = 4096

_SHARDS_PER_BLOCK = 4
_BLOCKS_PER_BUCKET = 4
_VIEWS_PER_BATCH = 4096
_ANCHORS_SCHEMA = "bucket long, block long, anchors array<int>, counts array<int>"
_PASSAGES_SCHEMA = (
    "shard long, block long, doc_id long, first_word long, passage binary"
)
_MATCHES_SCHEMA = "block long, first_word long, n_words long"
_ADDED_COLUMNS_SCHEMA = "n_words long, n_removed long, removed array<struct<first_word: long, n_words: long>>"


class _Layout(NamedTuple):
    window: int
    buckets: int
    shards: int
    hot_anchor: int


def drop_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove from ``text`` every window of ``window_words`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against
    the original input, so only the first document containing a passage keeps it, including any repeats
    within that document. Surrounding text is unchanged. Adds ``n_words`` (before removal),
    ``n_removed`` and the ``removed`` spans, which use zero-based word offsets.

    All input rows are returned. Null text has no words and stays null. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching. Other columns
    are preserved unless their names collide with an added column.

    The remaining parameters only affect performance. A task holds about ``block_bytes`` of text at a
    time. Windows whose anchor occurs more than ``hot_anchor`` times are spread over all shards to limit skew.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    n_blocks = (
        docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    layout = _Layout(
        window_words,
        n_blocks // _BLOCKS_PER_BUCKET + 1,
        n_blocks * _SHARDS_PER_BLOCK,
        hot_anchor,
    )

    docs = docs.select(columns_except(docs, *added_schema.names))
    aliases = make_placeholder_names(docs)
    docs_with_block = docs.toDF(*aliases).withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
    )
    # Duplicate rows hash to the same block and collapse into one row. All three passes reuse this shuffle.
    blocks = (
        docs_with_block.repartition("block")
        .groupBy(*docs_with_block.columns)
        .agg(F.count("*").alias("copies"))
    )

    def group_by_block():
        return blocks.toDF(*blocks.columns).groupBy("block")

    anchors = group_by_block().applyInArrow(
        lambda block: _count_anchors(block, layout), _ANCHORS_SCHEMA
    )
    repeated = anchors.groupBy("bucket").applyInArrow(
        _find_repeated_anchors, _ANCHORS_SCHEMA
    )
    passages = (
        group_by_block()
        .cogroup(repeated.groupBy("block"))
        .applyInArrow(partial(_extract_passages, layout), _PASSAGES_SCHEMA)
    )
    matches = passages.groupBy("shard").applyInArrow(
        lambda shard: _search_shard(shard, window_words), _MATCHES_SCHEMA
    )
    deduplicated = (
        group_by_block()
        .cogroup(matches.groupBy("block"))
        .applyInArrow(_remove_matches, StructType([*blocks.schema, *added_schema]))
    )
    rows = deduplicated.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return rows.select(*aliases, *added_schema.names).toDF(
        *docs.columns, *added_schema.names
    )


def _read_block(block: pa.Table) -> tuple[pa.Table, Words]:
    """Sort and tokenize a block so that word offsets are consistent across passes."""
    release_memory()
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return block, split_words(*to_bytes_and_offsets(block["text"]))


def _find_anchor_runs(
    block: pa.Table, word_counts: np.ndarray, word_hashes: np.ndarray, layout: _Layout
) -> tuple[np.ndarray, ...]:
    """Return the first word offset, window count and anchor of each run of windows sharing an anchor.

    An anchor is encoded as its bucket id followed by 32 hash bits. Collisions only cause an extra search.
    """
    ngram_size = max(layout.window // 2, 1)
    ngrams_per_window = layout.window - ngram_size + 1
    min_hashes = hash_ngrams(word_hashes, ngram_size)
    span = 1
    while span < ngrams_per_window:
        step = min(span, ngrams_per_window - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    has_id = block["doc_id"].is_valid().to_numpy()
    window_starts = ranges(
        lengths_to_offsets(word_counts)[:-1],
        np.maximum(word_counts - layout.window + 1, 0) * has_id,
    )
    min_hashes = min_hashes[window_starts]
    run_starts = np.flatnonzero(
        mark_run_starts(min_hashes)
        | mark_run_starts(lengths_to_run_ids(word_counts)[window_starts])
    )
    # Only periodic text keeps the same anchor for more than ngrams_per_window consecutive windows.
    run_ids, first_word, sizes = _split_runs(
        window_starts[run_starts],
        np.diff(run_starts, append=len(window_starts)),
        ngrams_per_window,
    )
    return (
        first_word,
        sizes,
        (mix64(min_hashes[run_starts[run_ids]]) % np.uint64(layout.buckets << 32)).view(
            np.int64
        ),
    )


def _split_runs(
    starts: np.ndarray, sizes: np.ndarray, max_size: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    """Split runs into chunks of at most ``max_size`` and return each chunk's run id, start and size."""
    max_size = np.broadcast_to(max_size, len(sizes))
    chunk_counts = -(-sizes // max_size)
    run_ids = lengths_to_run_ids(chunk_counts)
    chunk_offsets = ranges(0, chunk_counts) * max_size[run_ids]
    return (
        run_ids,
        starts[run_ids] + chunk_offsets,
        np.minimum(sizes[run_ids] - chunk_offsets, max_size[run_ids]),
    )


def _pack_anchors(
    block_ids: np.ndarray, anchors: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack each run with the same block and bucket into one row, so shuffling an anchor costs about four bytes."""
    run_starts = np.flatnonzero(
        mark_run_starts(block_ids) | mark_run_starts(anchors >> 32)
    )
    sizes = np.diff(run_starts, append=len(anchors))
    list_columns = [
        to_list_array(values.astype(np.int32), sizes)
        for values in (anchors, np.minimum(counts, 2**31 - 1))
    ]
    return pa.table(
        [anchors[run_starts] >> 32, block_ids[run_starts], *list_columns],
        ["bucket", "block", "anchors", "counts"],
    )


def _unpack_anchors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row_idx = lengths_to_run_ids(pc.list_value_length(rows["anchors"]).to_numpy())
    anchors = rows["bucket"].to_numpy()[row_idx] << 32 | pc.list_flatten(
        rows["anchors"]
    ).to_numpy().view(np.uint32)
    return (
        rows["block"].to_numpy()[row_idx],
        anchors,
        pc.list_flatten(rows["counts"]).to_numpy(),
    )


def _count_anchors(block: pa.Table, layout: _Layout) -> pa.Table:
    block, words = _read_block(block)
    anchors, counts = np.unique(
        _find_anchor_runs(block, words.counts, words.hashes(), layout)[2],
        return_counts=True,
    )
    return _pack_anchors(
        np.full(len(anchors), block["block"][0].as_py()), anchors, counts
    )


def _find_repeated_anchors(bucket: pa.Table) -> pa.Table:
    """Return each block's anchors that occur more than once in the corpus, with their corpus-wide counts."""
    block_ids, anchors, counts = _unpack_anchors(bucket)
    anchor_idx = np.unique(anchors, return_inverse=True)[1]
    totals = np.bincount(anchor_idx, counts)[anchor_idx]
    return _pack_anchors(block_ids[totals > 1], anchors[totals > 1], totals[totals > 1])


def _extract_passages(layout: _Layout, block: pa.Table, repeated: pa.Table) -> pa.Table:
    """Extract the text of each run of windows with a repeated anchor and assign it to a shard."""
    block, words = _read_block(block)
    block_id = block["block"][0].as_py()
    word_hashes = words.hashes()
    first_word, sizes, anchors = _find_anchor_runs(
        block, words.counts, word_hashes, layout
    )
    _, repeated_anchors, totals = _unpack_anchors(repeated)
    order = np.argsort(repeated_anchors)
    repeated_runs, anchor_idx = lookup_sorted(repeated_anchors[order], anchors)
    is_hot = totals[order][anchor_idx] > layout.hot_anchor
    run_ids, first_word, sizes = _split_runs(
        first_word[repeated_runs],
        sizes[repeated_runs],
        np.where(is_hot, 1, layout.window),
    )
    anchors = anchors[repeated_runs][run_ids]
    window_hashes = (hash_ngrams(word_hashes, layout.window)[first_word] >> 2).view(
        np.int64
    )
    shard_keys = np.where(is_hot[run_ids], window_hashes, anchors)
    starts = words.starts[first_word]
    ends = words.ends[first_word + sizes + layout.window - 2]
    doc_ids = (
        block["doc_id"]
        .take(lengths_to_run_ids(words.counts)[first_word])
        .cast(pa.int64())
        .to_numpy()
    )

    # A very common passage would skew its shard, so only the block's first document containing it uses
    # the regular shard key. Later ones use a key salted by block id, with that first one as a reference.
    passage_ids = (
        _copy_byte_ranges(words.data, starts, ends).dictionary_encode().indices
    )
    _, first_occurrence, inverse = np.unique(
        passage_ids, return_index=True, return_inverse=True
    )
    is_duplicate = doc_ids > doc_ids[first_occurrence[inverse]]
    unsalted_idx = np.flatnonzero(~is_duplicate)
    reference_idx = np.unique(first_occurrence[inverse[is_duplicate]])
    # Merge consecutive duplicate windows from the same run into one passage before the shuffle.
    duplicate_starts, duplicate_ends, _ = find_true_runs(
        is_duplicate, np.flatnonzero(mark_run_starts(run_ids))
    )
    first_idx, last_idx = (
        np.concatenate([unsalted_idx, reference_idx, idx])
        for idx in (duplicate_starts, duplicate_ends - 1)
    )
    return pa.table(
        {
            "shard": np.append(
                shard_keys[unsalted_idx],
                anchors[first_idx[len(unsalted_idx) :]] + block_id,
            )
            % layout.shards,
            "block": np.full(len(first_idx), block_id),
            "doc_id": doc_ids[first_idx],
            "first_word": first_word[first_idx],
            "passage": _copy_byte_ranges(words.data, starts[first_idx], ends[last_idx]),
        }
    )


def _copy_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """Copy possibly overlapping byte ranges into a binary array."""
    if (starts[1:] >= ends[:-1]).all():
        with_gaps = to_binary_array(
            data, np.append(np.column_stack([starts, ends]), len(data))
        )
        return with_gaps.take(np.arange(0, len(with_gaps), 2))
    # Arrow allocates on the order of 100 bytes per flattened view, so flatten in batches to limit memory use.
    views = pa.LargeListViewArray.from_arrays(starts, ends - starts, data)
    chunks = [
        views.slice(offset, _VIEWS_PER_BATCH).flatten()
        for offset in range(0, len(views), _VIEWS_PER_BATCH)
    ]
    return to_binary_array(
        pa.concat_arrays(chunks).to_numpy(), lengths_to_offsets(ends - starts)
    )


def _search_shard(shard: pa.Table, window_words: int) -> pa.Table:
    """Return the intervals of a shard's passages that match at least ``window_words`` words in earlier documents."""
    doc_ranks = np.unique(shard["doc_id"], return_inverse=True)[1]
    passages = shard["passage"].combine_chunks().dictionary_encode()
    passage_ids = passages.indices.to_numpy()
    words = split_words(*to_bytes_and_offsets(passages.dictionary))
    symbols = (
        _copy_byte_ranges(words.data, words.starts, words.ends)
        .dictionary_encode()
        .indices.to_numpy()
        + 1
    )
    min_doc_ranks = np.full(len(words.counts), len(doc_ranks))
    np.minimum.at(min_doc_ranks, passage_ids, doc_ranks)
    index = FmIndex(symbols, words.counts, min_doc_ranks)

    lengths = words.counts[passage_ids]
    query_symbols = symbols[
        ranges(lengths_to_offsets(words.counts)[passage_ids], lengths)
    ]
    match_lengths = index.matching_statistics(query_symbols, lengths, doc_ranks)
    offsets = lengths_to_offsets(lengths)
    starts, ends, counts = find_true_runs(match_lengths >= window_words, offsets)
    row_idx = lengths_to_run_ids(counts)
    first_word = shard["first_word"].to_numpy()[row_idx] + starts - offsets[row_idx]
    n_words = ends - starts + window_words - 1
    return pa.table(
        {
            "block": shard["block"].take(row_idx),
            "first_word": first_word,
            "n_words": n_words,
        }
    )


def _remove_matches(block: pa.Table, matches: pa.Table) -> pa.Table:
    """Remove the matched words from a block's texts."""
    block, words = _read_block(block)
    match_starts = matches["first_word"].to_numpy()
    n_bins = len(words.starts) + 1
    coverage_deltas = np.bincount(match_starts, minlength=n_bins) - np.bincount(
        match_starts + matches["n_words"].to_numpy(), minlength=n_bins
    )
    is_removed = np.cumsum(coverage_deltas)[:-1] > 0
    word_offsets = lengths_to_offsets(words.counts)
    span_starts, span_ends, span_counts = find_true_runs(is_removed, word_offsets)
    span_offsets = lengths_to_offsets(span_counts)
    span_lengths = span_ends - span_starts

    starts = words.starts[span_starts]
    ends = words.ends[span_ends - 1]
    retained_bytes = to_bytes_and_offsets(
        _copy_byte_ranges(
            words.data, np.append(0, ends), np.append(starts, len(words.data))
        )
    )[0]
    texts = to_binary_array(
        retained_bytes,
        to_bytes_and_offsets(block["text"])[1]
        - lengths_to_offsets(ends - starts)[span_offsets],
    )
    texts = pc.if_else(block["text"].is_valid(), texts.view(pa.string()), None)
    removed_spans = [
        span_starts - np.repeat(word_offsets[:-1], span_counts),
        span_lengths,
    ]
    return (
        block.set_column(block.column_names.index("text"), "text", texts)
        .append_column("n_words", pa.array(words.counts))
        .append_column(
            "n_removed",
            pa.array(np.diff(lengths_to_offsets(span_lengths)[span_offsets])),
        )
        .append_column(
            "removed",
            to_list_array(
                pa.StructArray.from_arrays(removed_spans, ["first_word", "n_words"]),
                span_counts,
            ),
        )
    )
