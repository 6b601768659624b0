"""Queries that apply the operators to a directory of tables and return compact results for comparing runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtide.llm.bpe import round_trip
from railtide.llm.chunks import resolve_tokenizer_path
from railtide.llm.embedding_dedup import find_similar_embeddings
from railtide.llm.language import LanguageModel
from railtide.llm.lines import drop_repeated_lines
from railtide.llm.minhash import find_near_duplicates
from railtide.llm.packing import tokenize_and_split, pack_best_fit
from railtide.llm.substrings import drop_repeated_passages
from railtide.llm.tables import read_corpus_table
from railtide.llm.top_k import quantize, top_inner_products
from railtide.llm.toxicity import ToxicityModel

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    model = ToxicityModel.fit(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return model.score(docs, threshold=0.7).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and return each piece's position and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(
        docs,
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
        capacity=1024,
        end_id=2,
    )
    return pack_best_fit(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=1024
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 85%."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, min_percent=85
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th embedding, after quantizing to steps of 1/256."""
    items = quantize(read_corpus_table(spark, data_dir, "embeddings"), scale=256)
    return top_inner_products(items.filter("vec_id % 50 = 0"), items, k=5)


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of its token IDs and decoded text."""
    round_tripped = round_trip(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    )
    return round_tripped.select(
        "doc_id",
        "n_tokens",
        _sha256("ids").alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of 40+ characters found in at least five documents, and hash the remaining text."""
    deduplicated = drop_repeated_lines(
        read_corpus_table(spark, data_dir, "documents"), min_chars=40, min_documents=5
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each embedding's neighbours with cosine similarity of at least 0.9, and find the connected components."""
    return find_similar_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    predictions = LanguageModel.fit(docs.filter(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 13-word span that occurs in a document with a smaller ID, and hash the remaining words."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = drop_repeated_passages(docs, window_words=13)
    normalized_text = F.trim(F.regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``; false for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _sha256(content: Column | str) -> Column:
    """Return the SHA-256 hex digest, treating null as empty."""
    return F.coalesce(F.sha2(content, 256), F.sha2(F.lit(""), 256))
