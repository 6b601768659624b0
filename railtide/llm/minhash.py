"""Near-duplicate document detection using SuperMinHash, LSH banding, exact verification and union-find.

Documents with identical shingle sets are collapsed into one candidate. The smallest ID in each LSH
bucket is its *leader*, and all documents that share a bucket with a leader form its *candidate group*.
Groups are verified in bounded-size tiles, each of which emits a spanning forest instead of all pairs:

1. Compare each group member with the leader and the rest of its tile. This fully verifies single-tile
   groups and connects a cluster of near duplicates of any size at linear cost.
2. If a multi-tile group still spans several components, compare every member outside the largest
   component with all other members, so that no candidate is left unchecked.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtide.llm.arrays import (
    GOLDEN_GAMMA,
    to_bytes_and_offsets,
    to_list_array,
    mark_run_starts,
    mix64,
    lengths_to_offsets,
    ranges,
    lengths_to_run_ids,
)
from railtide.llm.batches import Columns, add_columns
from railtide.llm.components import EDGE_SCHEMA, connected_components, union_pairs
from railtide.llm.words import lower_ascii, hash_ngrams, split_words
from railtide.operators.joins import join_summary
from railtide.sources.workspace import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BANDS = 32
MAX_FALSE_NEGATIVE_RATE = 1e-5
TILE_SHINGLES = 2**18

_MAX_BAND_ROWS = 8
_TILE_DOCUMENTS = 256
_MATRIX_CELLS = 2**22


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    bands: int = BANDS,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Each text becomes a set of ``shingle_words``-word shingles, after splitting on ASCII whitespace and
    lowercasing A-Z; a shorter text is a single shingle. Sets with a Jaccard similarity of at least
    ``min_percent`` percent share an edge, and each connected component keeps its smallest ID. Every
    edge is verified on the full sets of 64-bit shingle hashes. A pair at the threshold shares no
    band, and so can be missed, with probability below ``MAX_FALSE_NEGATIVE_RATE``.

    Texts that are null or have no words never match. Rows that share an ID form one node with the
    edges of all their texts. A row with a null ID never matches, has a null component and is kept.
    Other columns are not read.
    """
    sketch_fn = partial(
        _compute_sketches,
        shingle_words=shingle_words,
        bands=bands,
        rows=choose_rows_per_band(min_percent, bands),
    )
    schema = "n_shingles long, set_high long, set_low long, buckets array<long>"
    with_sketches = add_columns(
        docs.select("doc_id", "text"), lambda: sketch_fn, schema, slice_bytes=2**18
    )
    sketches = materialize(with_sketches.drop("text"), "sketches")

    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    set_key = ["set_high", "set_low"]
    distinct_sets = valid_sketches.groupBy(*set_key).agg(
        F.min("doc_id").alias("first_id"),
        F.greatest(
            F.max("n_shingles") / tile_shingles, F.lit(1 / _TILE_DOCUMENTS)
        ).alias("load"),
        F.first("buckets").alias("set_buckets"),
    )
    exact_match_edges = join_summary(valid_sketches, distinct_sets, set_key).selectExpr(
        "doc_id AS node", "first_id AS neighbour"
    )
    members = materialize(_assign_leaders(distinct_sets), "followers")
    candidates = members.select(
        F.explode(F.array("leader", "doc_id")).alias("doc_id")
    ).distinct()
    texts = materialize(
        join_summary(
            docs.select("doc_id", "text"), candidates, ["doc_id"], "left_semi"
        ),
        "candidates",
    )

    def verify_tiles(assignments: DataFrame) -> DataFrame:
        tiled_texts = texts.join(assignments, "doc_id").repartition("tile").distinct()
        return tiled_texts.groupBy("tile").applyInArrow(
            lambda tile: _verify_candidates(tile, shingle_words, min_percent),
            EDGE_SCHEMA,
        )

    groups = members.groupBy("leader").agg(F.ceil(F.sum("load")).alias("parts"))
    components = connected_components(
        exact_match_edges.union(verify_tiles(_assign_leader_tiles(members, groups)))
    )
    multi_tile_members = join_summary(
        members, groups.filter("parts > 1").drop("parts"), ["leader"]
    )
    cross_component_tiles = materialize(
        _assign_cross_component_tiles(multi_tile_members, components), "seats"
    )
    if not cross_component_tiles.isEmpty():
        components = connected_components(
            verify_tiles(cross_component_tiles).union(components)
        )

    labelled = sketches.join(components, F.col("doc_id") == F.col("node"), "left")
    component = F.coalesce("component_id", "doc_id")
    is_representative = component.eqNullSafe(F.col("doc_id"))
    return labelled.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, with all columns, deduplicated on ``doc_id`` and ``text``."""
    duplicate_ids = (
        find_near_duplicates(docs, **options).filter("NOT kept").select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs.doc_id == duplicate_ids.doc_id, "left_anti"
    ).dropDuplicates(["doc_id", "text"])


def choose_rows_per_band(min_percent: int, bands: int) -> int:
    """Return the most rows per band that satisfy ``MAX_FALSE_NEGATIVE_RATE`` for a pair at the threshold."""
    for rows in range(_MAX_BAND_ROWS, 0, -1):
        if (
            0 < min_percent <= 100
            and (1 - (min_percent / 100) ** rows) ** bands <= MAX_FALSE_NEGATIVE_RATE
        ):
            return rows
    raise ValueError(f"{bands} bands cannot find a similarity of {min_percent} percent")


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingle hashes, and the number of hashes per text."""
    data, offsets = to_bytes_and_offsets(texts)
    words = split_words(lower_ascii(data), offsets)
    starts = lengths_to_offsets(np.maximum(words.counts, shingle_words))
    padded = np.zeros(starts[-1], np.uint64)
    padded[ranges(starts[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingles = hash_ngrams(padded, shingle_words)[ranges(starts[:-1], counts)]
    for text_shingles in np.split(shingles, lengths_to_offsets(counts)[1:-1]):
        text_shingles.sort()
    text_idx = lengths_to_run_ids(counts)
    is_first_occurrence = mark_run_starts(shingles) | mark_run_starts(text_idx)
    return shingles[is_first_occurrence], np.bincount(
        text_idx[is_first_occurrence], minlength=len(counts)
    )


def super_min_hash(elements: np.ndarray, sizes: np.ndarray, n_slots: int) -> np.ndarray:
    """Compute one signature per set using SuperMinHash (Ertl, 2017).

    Each element generates its own permutation of the slots and assigns the slot at rank ``j`` the value
    ``j`` plus a random fraction; each slot keeps its minimum. All elements advance one rank at a time,
    and a set stops early once all of its slots are filled, since later ranks only give larger values.
    """
    empty_sentinel = np.uint64(n_slots << 32)
    signatures = np.full((len(sizes), n_slots), empty_sentinel)
    active_sets = np.flatnonzero(sizes)
    signature_offsets = lengths_to_run_ids(sizes) * n_slots
    permutations = np.arange(n_slots, dtype=np.min_scalar_type(n_slots - 1))
    perm_offsets = np.zeros(len(elements), np.int64)
    for rank in range(n_slots):
        if not len(active_sets):
            break
        elements = elements + GOLDEN_GAMMA
        random_bits = mix64(elements)
        swap_idx = rank + ((random_bits >> 32).view(np.int64) * (n_slots - rank) >> 32)
        hash_values = random_bits & 0xFFFFFFFF | rank << 32
        np.minimum.at(
            signatures.reshape(-1),
            signature_offsets + permutations[perm_offsets + swap_idx],
            hash_values,
        )
        if not (
            has_empty_slots := (signatures[active_sets] == empty_sentinel).any(axis=1)
        ).all():
            is_active, active_sets = (
                np.repeat(has_empty_slots, sizes[active_sets]),
                active_sets[has_empty_slots],
            )
            state = elements, swap_idx, perm_offsets, signature_offsets
            elements, swap_idx, perm_offsets, signature_offsets = (
                values[is_active] for values in state
            )
        if rank == 0:
            # Large sets finish at rank 0, so only the elements of small sets need their own permutation.
            permutations = np.tile(permutations, len(elements))
            perm_offsets = np.arange(len(elements)) * n_slots
        permutations[perm_offsets + swap_idx] = permutations[perm_offsets + rank]
    return signatures


def _compute_sketches(
    texts: pa.Array, shingle_words: int, bands: int, rows: int
) -> Columns:
    """Compute each text's shingle count, a 128-bit digest of its shingle set, and its LSH bucket per band."""
    shingles, sizes = build_shingle_sets(texts, shingle_words)
    signatures = super_min_hash(shingles, sizes, bands * rows)
    salted = mix64(signatures + GOLDEN_GAMMA * np.arange(bands * rows, dtype=np.uint64))
    buckets = salted.reshape(-1, rows).sum(axis=1).view(np.int64)
    high, low = (
        np.diff(lengths_to_offsets(values.view(np.int64))[lengths_to_offsets(sizes)])
        for values in (shingles, mix64(shingles))
    )
    return {
        "n_shingles": sizes,
        "set_high": high,
        "set_low": low,
        "buckets": to_list_array(buckets, 0 * sizes + bands),
    }


def _assign_leaders(distinct_sets: DataFrame) -> DataFrame:
    """Return a row per group ``leader`` and member ``doc_id``, with the member's ``load`` as a fraction of a tile."""
    members = distinct_sets.select(
        F.col("first_id").alias("doc_id"),
        "load",
        F.explode("set_buckets").alias("bucket"),
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    with_leaders = join_summary(members, buckets.filter("leader < last"), ["bucket"])
    return (
        with_leaders.filter("leader < doc_id")
        .select("leader", "doc_id", "load")
        .distinct()
    )


def _hash_partition_id(partition_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(partition_count_col))


def _assign_leader_tiles(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Hash-partition each candidate group into tiles and replicate its leader to every tile."""
    partitioned = join_summary(members, groups, ["leader"]).select(
        "leader", _hash_partition_id("parts").alias("part"), "doc_id"
    )
    leaders = groups.selectExpr(
        "leader", "explode(sequence(0, parts - 1)) AS part", "leader AS doc_id"
    )
    return partitioned.union(leaders).select(
        F.xxhash64("leader", "part").alias("tile"), "doc_id"
    )


def _assign_cross_component_tiles(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Assign tiles that compare members outside a group's largest component with all other members.

    Members inside and outside that component are hash-partitioned separately, then each outside
    partition is paired with every partition in the group.
    """
    labelled = members.join(components, F.col("doc_id") == F.col("node"), "left")
    labelled = labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    component_loads = labelled.groupBy("leader", "component_id").agg(
        F.sum(F.col("load").cast("decimal(24,9)")).alias("load")
    )
    group_stats = component_loads.groupBy("leader").agg(
        F.max(F.struct("load", "component_id")).component_id.alias("largest"),
        F.ceil(F.max("load")).cast("long").alias("main_parts"),
        F.ceil(F.sum("load") - F.max("load")).cast("long").alias("stray_parts"),
    )
    is_outside_largest = F.col("component_id") != F.col("largest")
    partitioned = join_summary(
        labelled, group_stats.filter("stray_parts > 0"), ["leader"]
    ).select(
        "leader",
        "doc_id",
        F.when(is_outside_largest, _hash_partition_id("stray_parts"))
        .otherwise(F.col("stray_parts") + _hash_partition_id("main_parts"))
        .alias("part"),
        (
            F.col("stray_parts")
            + F.when(is_outside_largest, F.col("main_parts")).otherwise(0)
        ).alias("partners"),
    )
    paired = partitioned.withColumn(
        "partner", F.explode(F.expr("sequence(0, partners - 1)"))
    )
    return paired.selectExpr(
        "xxhash64(leader, least(part, partner), greatest(part, partner)) AS tile",
        "doc_id",
    )


def _verify_candidates(
    tile: pa.Table, shingle_words: int, min_percent: int
) -> pa.Table:
    """Check exact Jaccard similarity within a tile and return edges from documents to their local component roots."""
    shingles, sizes = build_shingle_sets(tile["text"], shingle_words)
    _, shingle_idx, doc_freq = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[shingle_idx] > 1
    row = lengths_to_run_ids(sizes)[is_shared]
    column = np.cumsum(doc_freq > 1)[shingle_idx[is_shared]] - 1
    intersections = np.zeros((len(sizes), len(sizes)))
    n_columns = np.count_nonzero(doc_freq > 1)
    block_width = _MATRIX_CELLS // len(sizes) + 1
    for start in range(0, n_columns, block_width):
        incidence = np.zeros(
            (len(sizes), min(block_width, n_columns - start)), np.float32
        )
        in_block = (column >= start) & (column < start + block_width)
        incidence[row[in_block], column[in_block] - start] = 1
        intersections += incidence @ incidence.T
    roots = np.arange(len(sizes))
    union_pairs(
        roots,
        *np.nonzero(
            (intersections > 0)
            & (
                100 * intersections
                >= min_percent * (sizes[:, None] + sizes - intersections)
            )
        ),
    )
    ids = tile["doc_id"].to_numpy().astype(np.int64)
    is_non_root = ids != ids[roots]
    return pa.table({"node": ids[is_non_root], "neighbour": ids[roots][is_non_root]})
