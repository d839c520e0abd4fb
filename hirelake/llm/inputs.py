"""Corpus table schemas and helpers to read, deduplicate and filter operator inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.sources.tables import table_location

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}

# Broadcast id lists up to this many rows; use a shuffle join for larger ones.
MAX_BROADCAST_IDS = 2_000_000


def read_corpus_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read a table from ``tables_dir``. It should have at least its ``CORPUS_SCHEMAS`` columns."""
    return spark.read.parquet(table_location(tables_dir, table))


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null key and keep the maximum row per key, by struct ordering.

    The uniqueness check reads only the key column, so full rows are not shuffled if it is unique.
    """
    rows = rows.filter(F.col(key).isNotNull())
    if _is_unique_key(rows, key):
        return rows
    return rows.groupBy(key).agg(F.max(F.struct("*")).alias("row")).select("row.*")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id`` like :func:`select_document_texts`, but keep all columns."""
    docs = docs.filter("doc_id IS NOT NULL")
    if _is_unique_key(docs, "doc_id"):
        return docs
    max_text_row = F.max_by(F.struct("*"), F.coalesce("text", F.lit("")))
    return docs.groupBy("doc_id").agg(max_text_row.alias("row")).select("row.*")


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` (empty if null), then apply :func:`deduplicate_by_key`."""
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    return deduplicate_by_key(texts, "doc_id")


def filter_by_ids(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Keep rows whose ``doc_id`` is in ``doc_ids``, which should be cheap to evaluate twice."""
    return _join_on_ids(docs, doc_ids, "left_semi")


def exclude_ids(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``doc_ids``, which should be cheap to evaluate twice."""
    return _join_on_ids(docs, doc_ids, "left_anti")


def _is_unique_key(rows: DataFrame, key: str) -> bool:
    return rows.groupBy(key).count().filter("count > 1").count() == 0


def _join_on_ids(docs: DataFrame, doc_ids: DataFrame, how: str) -> DataFrame:
    ids = doc_ids.select(F.col("doc_id").alias("listed_id"))
    right_side = F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
    return docs.join(right_side, docs["doc_id"] == ids["listed_id"], how)
