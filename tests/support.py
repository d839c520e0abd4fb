"""Helpers for building test data and comparing results."""

from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirelake.catalog import load_sql_statement
from hirelake.schemas import TABLE_SCHEMAS

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def parametrize_input_tables(*datasets: str):
    """Parametrize the ``folder`` fixture by dataset: generated, awkward, patterned or empty."""
    return pytest.mark.parametrize("folder", datasets, indirect=True)


def day(offset: float) -> datetime:
    """Return the timestamp ``offset`` days after 2025-01-06 00:00 (a Monday)."""
    return datetime(2025, 1, 6) + timedelta(days=offset)


def make_posting(
    job_id, job_hash="k", title="Dev", company="Acme", salary=None, skills=None, at=None
) -> tuple:
    """Build a ``raw_jobs`` row."""
    return job_id, job_hash, title, company, salary, skills, at


def make_card(
    run_day,
    row_no,
    job_hash,
    title="Dev",
    company="Acme",
    salary=None,
    skills=None,
    landed=None,
):
    """Build a ``scraped_jobs`` row; ``run_day`` and ``landed`` are day offsets."""
    return (
        day(run_day),
        row_no,
        job_hash,
        title,
        company,
        salary,
        skills,
        day(landed or run_day),
    )


def make_listing_page(*titles: str, salary: str = "Negotiable") -> str:
    """Build a synthetic HTML listing page with one job card per title."""
    details = f'<a class="text-rich-grey">Acme</a><div class="salary">{salary}</div>'
    return "".join(
        f'<div><h3 class="imt-3">{title}</h3>{details}</div>' for title in titles
    )


def to_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Convert rows to an Arrow table; ``schema`` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def write_tables(folder, **tables: Iterable[tuple]) -> str:
    """Write all input tables as Parquet; omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, rounding floats to 11 significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.11g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list(actual_rows - expected_rows)[:5]
    missing = list(expected_rows - actual_rows)[:5]
    assert not extra and not missing, f"unexpected: {extra}\nmissing: {missing}"


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the folder's input tables registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def fetch_sql_rows(folder: str, query_name: str, columns: str = "*") -> list[tuple]:
    """Run the named SQL query from the catalog in DuckDB and return its rows."""
    with connect_duckdb(folder) as connection:
        return connection.sql(
            f"SELECT {columns} FROM ({load_sql_statement(query_name)})"
        ).fetchall()


def assert_matches_sql(actual_df: DataFrame, folder: str, query_name: str) -> None:
    """Assert that ``actual_df`` has the same schema and rows as the named SQL query's result."""
    with connect_duckdb(folder) as connection:
        assert_matches_relation(
            actual_df, connection.sql(load_sql_statement(query_name))
        )


def assert_matches_relation(
    actual_df: DataFrame, expected: duckdb.DuckDBPyRelation
) -> None:
    expected_schema = list(zip(expected.columns, map(str, expected.types), strict=True))
    assert [
        (name, _DUCKDB_TYPES[dtype]) for name, dtype in actual_df.dtypes
    ] == expected_schema
    assert_rows(actual_df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan once ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
