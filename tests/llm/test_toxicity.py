"""Tests for toxicity scoring. All insults and labels are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from railtide.llm.calibrated_trees import BoostedTrees, BoostingSettings, Calibration
from railtide.llm.queries import toxicity_scores
from railtide.llm.toxicity import ToxicityModel
from railtide.llm.toxicity_features import FEATURES, Lexicon, compute_dense_features
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    make_documents_df,
    with_conflicting_columns,
)

EMPTY_LEXICON = Lexicon(np.array([], np.int64), np.array([]))
LABELS_SCHEMA = "doc_id long, toxic int"


def extract_features(*texts: str | None) -> list[dict]:
    return [
        dict(zip(FEATURES, row))
        for row in compute_dense_features(pa.array(texts, pa.string()), EMPTY_LEXICON)
    ]


def test_features_handle_uppercase_and_obfuscation():
    (features,) = extract_features("YOU big «1d10t», sooo st*pid!!")
    assert (
        features["insult_density"] == 2 / 5
        and features["second_person_density"] == 1 / 5
    )
    assert (
        features["second_person_proximity"] == 1 / 2
        and features["addressed_term_density"] == 1 / 5
    )
    assert features["obfuscation_rate"] == 2 / 5
    rates = [
        features[f"{name}_rate"]
        for name in ("capital", "punctuation", "exclamation", "elongation")
    ]
    assert rates == [3 / 32, 4 / 32, 2 / 32, 1 / 32]


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["it is you", "idiot aa", "a4", "4a", *EDGE_CASE_TEXTS]
    assert extract_features(*texts) == [extract_features(text)[0] for text in texts]
    assert not any(extract_features(None)[0].values())


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).random((3000, 3))
    labels = (features[:, 0] > 0.6) & (features[:, 1] < 0.5) | (features[:, 0] < 0.1)
    trees = BoostedTrees.fit(
        features[:2000], labels[:2000].astype(float), BoostingSettings()
    )
    assert np.mean((trees.margins(features[2000:]) > 0) == labels[2000:]) > 0.97


def test_calibration_matches_isotonic_regression():
    rng = np.random.default_rng(1)
    margins = np.repeat(np.arange(12.0), 5)
    labels = (rng.random(60) < margins / 11).astype(float)
    expected = [
        max(
            min(labels[5 * first : 5 * last + 5].mean() for last in range(margin, 12))
            for first in range(margin + 1)
        )
        for margin in range(12)
    ]
    assert Calibration.fit(margins, labels).probabilities(
        np.arange(12.0)
    ) == pytest.approx(expected)


def test_model_learns_new_insults_and_detects_them_at_any_position(spark):
    rng = random.Random(1)

    def make_text(num_words: int, *insults: str) -> str:
        return " ".join(
            [
                *("".join(rng.choices("lmnaeiou", k=3)) for _ in range(num_words)),
                *insults,
            ]
        )

    rows = [
        (
            n,
            make_text(
                rng.choice([5, 50, 500]), *[f"zorkp{make_text(1)}"] * (n % 5 == 0)
            ),
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (777, 1),
        (400, 0),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, rows[5], (400, None)]), "toxic", "fold"
    )
    model = ToxicityModel.fit(
        docs_df,
        with_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA), "text"),
        sample_rows=300,
    )

    unseen_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, make_text(50_000)),
        (21, make_text(50_000, "zorkpest")),
        (None, "you Z0RKPY"),
    ] * 2
    scored_rows = model.score(
        with_conflicting_columns(make_documents_df(spark, unseen_rows), "score")
    ).collect()
    assert len(scored_rows) == len(unseen_rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert [row.doc_id for row in scored_rows if row.predicted] == [21, None] * 2


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(1, 1), (2, 1)], 1)])
def test_score_is_constant_for_empty_or_single_class_labels(spark, labels, score):
    docs_df = make_documents_df(spark, [(1, "some text"), (2, "other text")])
    model = ToxicityModel.fit(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert sort_rows(model.score(docs_df).select("score")) == [(score,)] * 2


def test_holdout_meets_precision_and_recall_without_label_leakage(
    spark, data_dir, tmp_path
):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    flipped_labels_df = labels_df.selectExpr(
        "doc_id", "IF(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    holdout_pdf = (
        toxicity_scores(spark, str(tmp_path))
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert list(holdout_pdf["predicted"]) == list(holdout_pdf["score"] >= 0.7)
    assert holdout_pdf["toxic"][holdout_pdf["predicted"] == 1].mean() > 0.9
    assert holdout_pdf["predicted"][holdout_pdf["toxic"] == 1].mean() > 0.7
