import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from railtide.llm import language
from railtide.llm.language import LanguageModel
from railtide.llm.queries import document_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    make_documents_df,
    with_conflicting_columns,
)

# Syllables for two synthetic test languages.
SYLLABLES = {
    "ka": ["ka", "ri", "to", "na ", "k"],
    "lö": ["lö", "sch", "en ", "ri", "ß"],
}


def generate_sentence(lang: str, seed: int, num_syllables: int = 30) -> str:
    return "".join(random.Random(seed).choices(SYLLABLES[lang], k=num_syllables))


TRAINING_ROWS = [
    (lang, generate_sentence(lang, seed, seed))
    for lang in SYLLABLES
    for seed in range(40)
]


def make_training_df(spark, rows=TRAINING_ROWS):
    return spark.createDataFrame(
        [*rows, (None, "no language"), ("xx", None)], "lang string, text string"
    ).coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(make_training_df(spark))


def reference_bits(lang: str, text: str, order: int = 3) -> float:
    def extract_ngrams(text: str) -> list[tuple[bytes, int]]:
        padded = b"\xff" * order + text.encode()
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    counts_by_context = defaultdict(Counter)
    for context, byte in (
        ngram
        for label, sample in TRAINING_ROWS
        if label == lang
        for ngram in extract_ngrams(sample)
    ):
        for backoff in range(order + 1):
            counts_by_context[context[backoff:]][byte] += 1
    bits = 0.0
    for context, byte in extract_ngrams(text):
        excluded = set()
        for backoff in range(order + 1):
            counts = {
                symbol: count
                for symbol, count in counts_by_context[context[backoff:]].items()
                if symbol not in excluded
            }
            if counts:
                bits -= math.log2(
                    counts.get(byte, len(counts)) / (sum(counts.values()) + len(counts))
                )
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("stretch_bytes", [7, 2**21])
def test_code_lengths_match_reference_ppm(model, monkeypatch, stretch_bytes):
    monkeypatch.setattr(language, "_STRETCH_BYTES", stretch_bytes)
    texts = [
        generate_sentence("ka", 100),
        "k",
        "",
        "ö",
        generate_sentence("lö", 101),
        "karisch?! 🚄 tolö",
    ]
    expected = [[reference_bits(lang, text) for lang in model.trees] for text in texts]
    np.testing.assert_allclose(model.code_lengths(pa.array(texts)), expected)


def test_edge_case_rows_are_identified_or_marked_undetermined(spark, model):
    mixed_language_text = generate_sentence("ka", 1, 2000) + generate_sentence(
        "lö", 2, 400_000
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, mixed_language_text),
        (None, "karito"),
        (None, "karito"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "score", "lang")
    result = model.identify(docs_df).collect()
    assert [row.doc_id for row in result if row.lang_pred == "und"] == [0, 1, 2, 5]
    assert all(
        (row.score == 0) if row.lang_pred == "und" else (0.5 <= row.score <= 1)
        for row in result
    )
    assert [row.lang_pred for row in result[-3:]] == ["lö", "ka", "ka"]
    assert model.keep_identified(docs_df).count() == len(rows) - 4


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs_df = make_documents_df(spark, [(1, "same")])
    tied_model = LanguageModel.fit(
        make_training_df(spark, [("b", "same"), ("a", "same")])
    )
    assert sort_rows(tied_model.identify(docs_df).select("lang_pred", "score")) == [
        ("a", 0.5)
    ]
    assert sort_rows(
        LanguageModel.fit(make_training_df(spark, []))
        .identify(docs_df)
        .select("lang_pred", "score")
    ) == [("und", 0)]


def test_pruned_model_distinguishes_languages(spark):
    pruned_model = LanguageModel.fit(make_training_df(spark), max_order=5, max_nodes=60)
    assert (
        sum(
            len(level.grams)
            for tree in pruned_model.trees.values()
            for level in tree.levels
        )
        == 60
    )
    assert list(
        pruned_model.code_lengths(
            pa.array([generate_sentence(lang, 99) for lang in SYLLABLES])
        ).argmin(axis=1)
    ) == [0, 1]


def test_identifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    masked_df = docs_df.selectExpr(
        "doc_id", "text", "IF(crc32(string(doc_id)) % 4 = 2, 'hidden', lang) AS lang"
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = (
        document_languages(spark, str(tmp_path))
        .filter("held_out")
        .join(docs_df, "doc_id")
        .collect()
    )
    assert (
        len(rows) > 200 and np.mean([row.lang_pred == row.lang for row in rows]) > 0.98
    )
