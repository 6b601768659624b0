"""Language identification using prediction by partial matching (PPM).

Each language is modeled by a tree of byte contexts and their next-byte counts. A text is assigned
to the language whose static (non-adaptive) model would encode it in the fewest bits.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.llm.arrays import to_bytes_and_offsets, lookup_sorted
from railtide.llm.batches import Columns, add_columns, release_memory

UNDETERMINED = "und"
MAX_ORDER = 3
MAX_NODES = 1_000_000
MIN_SCORE = 0.5
_STRETCH_BYTES = 2**20


class _Level(NamedTuple):
    """Statistics for the contexts of one order and their n-grams (a context plus the next byte)."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    # Total count of each context's next bytes in its parent (the context without its oldest byte).
    parent_totals: np.ndarray


class ContextTree:
    """PPM context tree for one language, using escape method C with symbol exclusion."""

    def __init__(self, orders: np.ndarray, grams: np.ndarray, counts: np.ndarray):
        self.levels: list[_Level] = []
        for order in range(orders.max() + 1):
            indices = np.flatnonzero(orders == order)
            indices = indices[np.argsort(grams[indices])]
            contexts, context_idx, distinct_counts = np.unique(
                grams[indices] >> 8, return_inverse=True, return_counts=True
            )
            parent_counts = np.zeros(len(indices))
            if order:
                parent = self.levels[-1]
                parent_counts = parent.counts[
                    np.searchsorted(
                        parent.grams, grams[indices] & _low_bytes_mask(order)
                    )
                ]
            totals = np.bincount(context_idx, counts[indices])
            parent_totals = np.bincount(context_idx, parent_counts)
            self.levels.append(
                _Level(
                    grams[indices],
                    counts[indices],
                    contexts,
                    totals,
                    distinct_counts,
                    parent_totals,
                )
            )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits, excluded_total, excluded_distinct = np.zeros((3, len(grams)))
        is_pending = np.ones(len(grams), bool)
        for order, level in reversed(list(enumerate(self.levels))):
            rows = np.flatnonzero(is_pending)
            context_found, context_idx = lookup_sorted(
                level.contexts, grams[rows] >> 8 & _low_bytes_mask(order)
            )
            rows = rows[context_found]
            gram_found, gram_idx = lookup_sorted(
                level.grams, grams[rows] & _low_bytes_mask(order + 1)
            )
            # Escaping from a context costs zero bits when all of its symbols are excluded.
            weight = np.maximum(level.kinds[context_idx] - excluded_distinct[rows], 1)
            total = level.totals[context_idx] - excluded_total[rows] + weight
            weight[gram_found] = level.counts[gram_idx]
            bits[rows] += np.log2(total / weight)
            excluded_total[rows], excluded_distinct[rows] = (
                level.parent_totals[context_idx],
                level.kinds[context_idx],
            )
            is_pending[rows[gram_found]] = False
        bits[is_pending] += np.log2(256 - excluded_distinct[is_pending])
        return bits


class LanguageModel(NamedTuple):
    """Language classifier with one PPM context tree per language."""

    trees: dict[str, ContextTree]
    max_order: int

    @classmethod
    def fit(
        cls, docs: DataFrame, max_order: int = MAX_ORDER, max_nodes: int = MAX_NODES
    ) -> "LanguageModel":
        """Fit one tree per ``lang`` on the byte n-grams of ``text``, with up to ``max_order`` bytes of context.

        Rows with a null in either column are ignored; duplicate rows are counted each time. The trees
        store at most ``max_nodes`` counts in total, which bounds the model size sent to each task.
        Beyond that, the least frequent n-grams are pruned and back off to shorter contexts.
        """
        if not 0 <= max_order <= 6:
            raise ValueError("max_order must lie between 0 and 6")
        max_order_counts = (
            docs.select("lang", "text")
            .dropna()
            .mapInArrow(
                partial(_count_ngrams, max_order=max_order),
                "lang string, gram long, count long",
            )
            .groupBy("lang", "gram")
            .agg(F.sum("count").alias("count"))
        )
        nodes = (
            max_order_counts.withColumn(
                "depth", F.explode(F.lit(list(range(max_order + 1))))
            )
            .groupBy(
                "lang",
                "depth",
                F.expr("gram % shiftleft(1L, 8 * (depth + 1))").alias("gram"),
            )
            .agg(F.sum("count").alias("count"))
        )
        # Every n-gram sorts after its suffixes, so the retained nodes still form valid trees.
        top_nodes = nodes.orderBy(
            F.col("depth") > 0, F.desc("count"), "depth", "lang", "gram"
        ).limit(max_nodes)
        trees = {
            lang: ContextTree(
                *(lang_nodes[name].to_numpy() for name in ("depth", "gram", "count"))
            )
            for lang, lang_nodes in top_nodes.toArrow().to_pandas().groupby("lang")
        }
        return cls(trees, max_order)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict the language of each full ``text``, adding ``lang_pred``, ``score`` and ``bits_per_byte``.

        The score is the language's posterior probability under a uniform prior; ties go to the
        language that sorts first. If the text is null or has no letters, or the model is empty, the
        result is ``und`` with score 0 and null ``bits_per_byte``. Rows are classified independently.
        Other columns are preserved unless an added column has the same name.
        """
        schema = "lang_pred string, score double, bits_per_byte double"
        return add_columns(
            docs, lambda: self._identify, schema, slice_bytes=4 * _STRETCH_BYTES
        )

    def keep_identified(
        self, docs: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Run ``identify`` and filter out rows that are ``und`` or score below ``min_score``."""
        return self.identify(docs).where(
            (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        bits = np.zeros((len(texts), len(self.trees)))
        for grams, rows, start_offsets in _iter_ngram_batches(texts, self.max_order):
            encoded = pc.dictionary_encode(grams)
            unique_grams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            for column, tree in enumerate(self.trees.values()):
                bits[rows, column] += np.add.reduceat(
                    tree.code_lengths(unique_grams)[indices], start_offsets
                )
        return bits

    def _identify(self, texts: pa.Array) -> Columns:
        language = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        bits_per_byte = np.full(len(texts), np.nan)
        if self.trees:
            has_letter = (
                pc.match_substring_regex(texts, r"\p{L}")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            texts = texts.filter(has_letter)
            bits = self.code_lengths(texts)
            min_bits = bits.min(axis=1)
            language[has_letter] = np.array(list(self.trees), object)[
                bits.argmin(axis=1)
            ]
            score[has_letter] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            bits_per_byte[has_letter] = min_bits / pc.binary_length(texts).to_numpy()
        return {
            "lang_pred": language,
            "score": score,
            "bits_per_byte": pa.array(bits_per_byte, from_pandas=True),
        }


def _low_bytes_mask(count: int) -> int:
    return (1 << 8 * count) - 1


def _iter_ngram_batches(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded-size batches of n-grams, each packing a byte with the ``order`` preceding bytes.

    Each batch includes the row indices of the texts it overlaps and their start offsets in the batch.
    Contexts at the start of a text are left-padded with 0xFF, which never occurs in UTF-8.
    """
    data, offsets = to_bytes_and_offsets(texts)
    padded = np.concatenate([np.zeros(order, np.uint8), data])
    for start in range(0, len(data), _STRETCH_BYTES):
        end = min(start + _STRETCH_BYTES, len(data))
        grams = np.zeros(end - start, np.int64)
        for shift in range(order + 1):
            grams <<= 8
            grams |= padded[start + shift : end + shift]
        for context_len in range(order):
            positions = offsets + context_len
            grams[
                positions[(positions >= start) & (positions < end)] - start
            ] |= _low_bytes_mask(order + 1) ^ _low_bytes_mask(context_len + 1)
        bounds = offsets.clip(start, end) - start
        rows = np.flatnonzero(np.diff(bounds))
        yield grams, rows, bounds[rows]


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], max_order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for grams, _, _ in _iter_ngram_batches(
                batch["text"].filter(pc.equal(batch["lang"], lang)), max_order
            ):
                gram, count = pc.value_counts(grams).flatten()
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(gram)), "gram": gram, "count": count}
                )
        release_memory()
