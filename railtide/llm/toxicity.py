"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

The lexicon is learned from the labels, so applying it to its own training texts would cause target
leakage. Labelled texts are therefore split into folds: training features use the out-of-fold lexicon,
and calibration uses out-of-fold margins. Inference uses the lexicon trained on all folds and the mean
margin of the per-fold models.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtide.llm.arrays import to_list_array, lengths_to_run_ids
from railtide.llm.batches import Columns, add_columns, iter_slices
from railtide.llm.calibrated_trees import BoostedTrees, BoostingSettings, Calibration
from railtide.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    compute_dense_features,
    normalize_words,
    hash_terms,
)
from railtide.sources.workspace import scratch_copy

THRESHOLD = 0.7
SAMPLE_ROWS = 50_000
LEXICON_TERMS = 20_000
FOLDS = 5

_MIN_TERM_WEIGHT = 0.12
_STANDARD_ERRORS = 2


class ToxicityModel(NamedTuple):
    """A learned lexicon, per-fold boosted trees, and a calibration that maps their mean margin to a probability."""

    lexicon: Lexicon
    trees: list[BoostedTrees]
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        lexicon_terms: int = LEXICON_TERMS,
        settings: BoostingSettings = BoostingSettings(),
    ) -> "ToxicityModel":
        """Train a model to predict ``labels.toxic`` (0 or 1) from ``docs.text``, joined on ``doc_id``.

        At most ``sample_rows`` labelled documents are sampled by id hash, and the lexicon keeps the top
        ``lexicon_terms`` terms by weight. Label rows containing a null are dropped, an id with conflicting
        labels is treated as toxic, and an id with multiple texts uses the one that sorts last.
        With only one class, the model scores every text as that label; with no labels, it scores 0.
        """
        labels_by_doc = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
        resolved_labels = labels_by_doc.agg(
            F.max(F.col("toxic").cast("int") > 0).alias("toxic")
        )
        sampled_labels = resolved_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            sample_rows
        )
        labelled_docs = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        # Assign folds by text hash so that duplicate texts cannot leak labels across folds.
        examples = labelled_docs.groupBy("doc_id", "toxic").agg(
            F.max("text").alias("text")
        )
        with scratch_copy(
            examples.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)))
        ) as examples:
            *fold_lexicons, lexicon = _train_lexicons(examples, lexicon_terms)
            schema = "doc_id long, fold long, toxic boolean, features array<double>"
            table = (
                examples.mapInArrow(
                    partial(_extract_features, lexicons=fold_lexicons), schema
                )
                .toArrow()
                .sort_by("doc_id")
            )

        features = (
            pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(FEATURES))
        )
        targets = table["toxic"].to_numpy().astype(float)
        folds = table["fold"].to_numpy()
        trees, margins = [], np.zeros(len(features))
        for fold in range(FOLDS):
            trees.append(
                BoostedTrees.fit(
                    features[folds != fold], targets[folds != fold], settings
                )
            )
            margins[folds == fold] = trees[-1].margins(features[folds == fold])
        return cls(lexicon, trees, Calibration.fit(margins, targets))

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score``, the toxicity probability of the full ``text``, and ``predicted``, 1 if ``score >= threshold``.

        Each row's score depends only on its text, and null text is treated as empty. Other columns are
        preserved unless their names collide with an added column.
        """
        return add_columns(
            docs,
            lambda: partial(self._score, threshold=threshold),
            "score double, predicted int",
        )

    def _score(self, texts: pa.Array, threshold: float) -> Columns:
        features = compute_dense_features(texts, self.lexicon)
        scores = self.calibration.probabilities(
            sum(trees.margins(features) for trees in self.trees) / len(self.trees)
        )
        return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}


def _train_lexicons(examples: DataFrame, max_terms: int) -> list[Lexicon]:
    """Return one lexicon per held-out fold, followed by the lexicon trained on all folds."""
    label_counts = examples.groupBy("fold", "toxic").count().collect()

    def compute_term_weight(held_out_fold: int) -> Column:
        """Weight a term by how far the Wilson lower bound of its toxicity rate exceeds the base rate."""
        train_counts = [row for row in label_counts if row.fold != held_out_fold]
        base_rate = (sum(row["count"] for row in train_counts if row.toxic) + 1) / (
            sum(row["count"] for row in train_counts) + 2
        )
        doc_freq = F.when(F.col("fold") != held_out_fold, F.col("texts")).otherwise(0)
        n_toxic = F.sum(doc_freq * F.col("toxic").cast("int"))
        n_total = F.sum(doc_freq)
        z_squared = _STANDARD_ERRORS**2
        margin = F.sqrt(
            z_squared
            * (
                n_toxic * (n_total - n_toxic) / F.greatest(n_total, F.lit(1))
                + z_squared / 4
            )
        )
        return (
            ((n_toxic + z_squared / 2 - margin) / (n_total + z_squared) - base_rate)
            / (1 - base_rate)
        ).alias(f"without_{held_out_fold}")

    term_counts = examples.mapInArrow(
        _count_terms, "fold long, toxic boolean, term long, texts long"
    )
    term_weights = term_counts.groupBy("term").agg(
        *map(compute_term_weight, range(FOLDS + 1))
    )
    max_weight = F.greatest(*term_weights.columns[1:])
    top_terms = (
        term_weights.filter(max_weight >= _MIN_TERM_WEIGHT)
        .orderBy(max_weight.desc(), "term")
        .limit(max_terms)
    )
    terms, *weight_columns = (
        column.to_numpy() for column in top_terms.toArrow().columns
    )
    return [
        Lexicon(
            terms[weights >= _MIN_TERM_WEIGHT], weights[weights >= _MIN_TERM_WEIGHT]
        )
        for weights in weight_columns
    ]


def _group_by_fold_and_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    for batch in batches:
        folds = batch["fold"].to_numpy()
        labels = batch["toxic"].to_numpy(zero_copy_only=False)
        for fold, toxic in sorted(set(zip(folds.tolist(), labels.tolist()))):
            yield fold, toxic, batch.filter((folds == fold) & (labels == toxic))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each term, by fold and label."""
    for fold, toxic, rows in _group_by_fold_and_label(batches):
        for texts in iter_slices(rows["text"]):
            words = normalize_words(texts)[0]
            for terms in hash_terms(words):
                occurrences = pa.table(
                    {"term": terms, "text": lengths_to_run_ids(words.counts)}
                )
                counts = occurrences.group_by("term", use_threads=False).aggregate(
                    [("text", "count_distinct")]
                )
                key_columns = {
                    "fold": np.full(len(counts), fold),
                    "toxic": np.full(len(counts), toxic),
                }
                count_columns = {
                    "term": counts["term"],
                    "texts": counts["text_count_distinct"],
                }
                yield from pa.table(key_columns | count_columns).to_batches()


def _extract_features(
    batches: Iterator[pa.RecordBatch], lexicons: list[Lexicon]
) -> Iterator[pa.RecordBatch]:
    for fold, _, rows in _group_by_fold_and_label(batches):
        features = np.concatenate(
            [
                compute_dense_features(texts, lexicons[fold])
                for texts in iter_slices(rows["text"])
            ]
        )
        key_columns = {
            "doc_id": rows["doc_id"].cast(pa.int64()),
            "fold": rows["fold"],
            "toxic": rows["toxic"],
        }
        yield pa.record_batch(
            key_columns
            | {
                "features": to_list_array(
                    features.ravel(), np.full(len(rows), len(FEATURES))
                )
            }
        )
