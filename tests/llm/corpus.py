"""Synthetic test documents and edge cases that every operator must handle."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.inputs import CORPUS_SCHEMAS
from tests.support import to_arrow_table, create_df

# Column names that the operators themselves use.
CONFLICTING_COLUMNS = (
    "anchor block bucket chunk component copies count digest earlier group host keep_id kept "
    "listed_id n_bytes offset path payload piece place rank rate row rule salt score sequence_id "
    "size stripe templates verdict"
).split()

_SYLLABLES = "ka lo mi ne su ta ri vo pe du ña zé".split()


def generate_text(seed, num_words: int, syllables=_SYLLABLES) -> str:
    """Generate ``num_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def edge_case_documents(first_id: int = 1000) -> list[tuple]:
    """Return null, empty, blank and very long texts, a null ID, and duplicate rows and IDs."""
    long_text = generate_text("long", 30_000)
    texts = [
        None,
        "",
        " \t\n",
        "\r ",
        "x" * 70_000,
        *[long_text] * 2,
        long_text + " more",
        "\0",
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[5],
        (None, "no id"),
        (-5, "first version"),
        (-5, "second version"),
    ]


def texts_by_id(rows) -> dict[int, str]:
    """Map each non-null document ID to the text the operators process, sorted by ID."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame of IDs and texts, with extra columns to test for name collisions."""
    return with_conflicting_columns(create_df(spark, "doc_id long, text string", rows))


def write_corpus(folder, **tables) -> str:
    """Write all corpus tables, using empty tables for any not provided."""
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(schema, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_table_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()
