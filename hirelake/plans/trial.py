"""Scratch tables for dry-running a job without modifying the live tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.plans.postings import PostingsTable, get_last_id
from hirelake.sources.scratch import scratch_location
from hirelake.sources.store import TableStore
from hirelake.sources.tables import read_table


def create_scratch_store(spark: SparkSession) -> TableStore:
    """Create an empty store that lasts until the application ends."""
    return TableStore(spark, scratch_location(spark, "store"))


def create_scratch_table(spark: SparkSession) -> PostingsTable:
    """Return an uninitialized postings table at a scratch location."""
    return PostingsTable(spark, scratch_location(spark, "postings"))


def copy_to_scratch_table(
    spark: SparkSession, tables_dir: str, keep_changes: bool = False
) -> PostingsTable:
    """Create a scratch postings table from a copy of ``raw_jobs`` in ``tables_dir``."""
    return create_scratch_table(spark).create(
        read_table(spark, tables_dir, "raw_jobs"), keep_changes
    )


def with_original_ids(table: PostingsTable) -> DataFrame:
    """Return the postings with :func:`original_id` as the first column."""
    return table.read().select(original_id(table), "*")


def original_id(table: PostingsTable, column: str = "id") -> Column:
    """Return a posting's id if it existed in the table's first version, otherwise null."""
    is_original = F.col(column) <= get_last_id(table.store.draft(version=1))
    return F.when(is_original, F.col(column)).alias("old_id")
