"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve the columns of ``docs``. Rows with a null id pass through the three deduplication stages
unchanged, except that identical rows are deduplicated. Every stage returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtide.llm.batches import apply_preserving_columns
from railtide.llm.chunks import resolve_tokenizer_path
from railtide.llm.language import LanguageModel
from railtide.llm.lines import WHITE_SPACE, drop_repeated_lines
from railtide.llm.minhash import drop_near_duplicates
from railtide.llm.packing import tokenize_and_split, pack_best_fit
from railtide.llm.queries import BYTE_TOKENIZER
from railtide.llm.substrings import drop_repeated_passages
from railtide.llm.tables import read_corpus_table
from railtide.sources.workspace import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier and drop texts that are null, have no letters or cannot be confidently classified.

    If no document has a language label, there is no training data and all texts containing a letter are kept.
    """
    model = LanguageModel.fit(docs)
    return (
        apply_preserving_columns(docs, model.keep_identified)
        if model.trees
        else docs.filter(F.col("text").rlike(r"\p{L}"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines shared by at least five documents, and drop documents left blank as a result."""
    deduped_df = apply_preserving_columns(
        docs, lambda df: _drop_emptied_docs(drop_repeated_lines(df), "n_dropped")
    )
    return _update_char_count(deduped_df)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (at least 80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document, and drop documents left blank as a result."""
    deduped_df = apply_preserving_columns(
        docs, lambda df: _drop_emptied_docs(drop_repeated_passages(df, 50), "n_removed")
    )
    return _update_char_count(deduped_df)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and split documents, returning each piece's token ``ids`` and position in a 1,024-token sequence."""
    packed_df = pack_best_fit(
        tokenize_and_split(docs, resolve_tokenizer_path(BYTE_TOKENIZER))
    )
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _drop_emptied_docs(docs: DataFrame, removed_count_col: str) -> DataFrame:
    return docs.filter(
        (F.col(removed_count_col) == 0) | (F.btrim("text", F.lit(WHITE_SPACE)) != "")
    )


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
