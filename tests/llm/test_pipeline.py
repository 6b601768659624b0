import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from railtide.llm.chunks import resolve_tokenizer_path
from railtide.llm.queries import BYTE_TOKENIZER
from railtide.sources.workspace import materialize
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    generate_text,
    token_ids,
    with_conflicting_columns,
)


def test_each_stage_applies_expected_changes_and_preserves_clean_documents(spark):
    rng = random.Random(1)
    footer = generate_text(rng, 12)
    passage = generate_text(rng, 60)
    original = generate_text(rng, 400)
    unique_text = generate_text(rng, 300)
    bodies = {doc_id: generate_text(rng, 40) for doc_id in range(10, 15)}
    texts = {
        1: None,
        2: "",
        3: "12 34 !",
        4: generate_text(rng, 20_000),
        5: "Short  and\n\nclean ",
        None: original,
        9: footer,
    }
    texts |= {doc_id: f"{body}\n{footer}" for doc_id, body in bodies.items()}
    texts |= {20: original, 21: original, 22: apply_random_edits(rng, original, 2)}
    texts |= {
        30: f"{generate_text(rng, 300)} {passage}",
        31: f"{passage} {unique_text}",
        32: passage,
    }
    docs_df = make_documents_df(spark, [*texts.items(), (20, original)]).withColumns(
        {
            "lang": F.when(F.col("doc_id") != 5, "en"),
            "n_chars": F.length("text").cast("long"),
        }
    )
    docs_df = with_conflicting_columns(
        docs_df, "score", "n_lines", "kept", "n_words", "ids"
    )
    expected_dtypes = docs_df.dtypes
    expected_changes = [
        ({1, 2, 3}, {}),
        ({9}, {doc_id: bodies[doc_id] for doc_id in range(10, 14)}),
        ({21, 22}, {}),
        ({32}, {31: f" {unique_text}"}),
    ]
    for (name, stage), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        docs_df = materialize(stage(spark, docs_df, ""), name)
        texts = {
            doc_id: text
            for doc_id, text in (texts | updated_texts).items()
            if doc_id not in dropped_ids
        }
        rows = docs_df.collect()
        assert docs_df.dtypes == expected_dtypes
        assert {row.doc_id: row.text for row in rows} == texts
        assert all(
            row.n_chars == len(row.text) and row.score == row.n_words == "extra"
            for row in rows
        )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    tokens_by_doc = {doc_id: [] for doc_id in texts}
    for row in (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, "").orderBy("piece").collect()
    ):
        tokens_by_doc[row.doc_id] += token_ids(row.ids)
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == texts


def test_language_identification_keeps_text_documents_without_labels(spark):
    docs_df = make_documents_df(spark, [(1, "text"), (2, "12"), (3, None)]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.identify_languages(spark, docs_df, "").collect()
    ] == [1]


def test_empty_corpus_returns_no_rows(spark, small_dir, tmp_path):
    pq.write_table(
        pq.read_schema(f"{small_dir}/documents.parquet").empty_table(),
        tmp_path / "documents.parquet",
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
