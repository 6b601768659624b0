"""Check that exact queries match their reference SQL in DuckDB and that all queries handle empty tables."""

import pyarrow.parquet as pq
import pytest

from railtide.llm import queries, sql
from tests.support import assert_same_rows, connect_duckdb

SQL_BY_QUERY = {
    queries.near_duplicate_documents: sql.NEAR_DUPLICATE_DOCUMENTS,
    queries.nearest_embeddings: sql.NEAREST_EMBEDDINGS,
    queries.repeated_lines: sql.REPEATED_LINES,
    queries.near_duplicate_embeddings: sql.NEAR_DUPLICATE_EMBEDDINGS,
    queries.repeated_passages: sql.REPEATED_PASSAGES,
}
QUERIES_WITHOUT_SQL = [
    queries.toxicity_scores,
    queries.packed_pieces,
    queries.token_round_trip,
    queries.document_languages,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_same_rows(
        query(spark, data_dir), connect_duckdb(data_dir).sql(SQL_BY_QUERY[query])
    )


@pytest.mark.parametrize("query", [*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL])
def test_query_returns_no_rows_for_empty_tables(spark, small_dir, tmp_path, query):
    for name in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}").empty_table(), tmp_path / name
        )
    assert query(spark, str(tmp_path)).collect() == []
