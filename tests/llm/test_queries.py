"""Tests that corpus queries match their reference SQL and handle empty tables."""

import duckdb
import pytest

from hirelake.llm import queries
from hirelake.llm.inputs import CORPUS_SCHEMAS
from hirelake.llm.statements import get_corpus_statement
from tests.llm.corpus import write_corpus
from tests.support import assert_matches_relation

QUERIES_WITH_SQL = ["archived_pages", "exact_copies", "near_copies", "url_verdicts"]
QUERIES_WITHOUT_SQL = [
    "domain_mix",
    "nearest_embeddings",
    "packed_pieces",
    "page_texts",
    "repeated_passages",
    "toxicity_scores",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, tables_dir, name):
    with duckdb.connect() as connection:
        for table in CORPUS_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{tables_dir}/{table}.parquet'"
            )
        expected = connection.sql(get_corpus_statement(name))
        assert_matches_relation(getattr(queries, name)(spark, tables_dir), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, tokenizer_dir, name):
    assert getattr(queries, name)(spark, write_corpus(tmp_path)).collect() == []
