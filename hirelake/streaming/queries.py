"""Streaming jobs exposed as named queries. Each takes a session and an input table directory.

A query replays its input table in several micro-batches, runs the job to completion in a scratch
location, and returns the job's output table.
"""

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans.models import SALARY_MART, SKILL_MART
from hirelake.plans.trial import (
    create_scratch_store,
    copy_to_scratch_table,
    with_original_ids,
)
from hirelake.sources.tables import read_table, table_location
from hirelake.streaming import feeds, ingest, marts
from hirelake.streaming.increments import replay_as_stream


def stream_lake_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge each incoming lake file into the postings table exactly once.

    A posting's offer comes from the file with the latest timestamp, regardless of arrival order.
    """
    table = copy_to_scratch_table(spark, sf_dir)
    ingest.ingest_files(
        _replay_table(spark, sf_dir, "lake_files"), table
    ).awaitTermination()
    return with_original_ids(table)


def stream_upsert_out_of_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert incoming cards into the postings so that late runs never overwrite newer values."""
    table = copy_to_scratch_table(spark, sf_dir)
    ingest.ingest_cards(
        _replay_table(spark, sf_dir, "scraped_jobs"), table
    ).awaitTermination()
    return with_original_ids(table)


def stream_skill_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain skill demand counts, retracting skills that a posting no longer lists."""
    store = create_scratch_store(spark)
    marts.follow_skill_mart(
        _replay_table(spark, sf_dir, "scraped_jobs"), store
    ).awaitTermination()
    return store.read(SKILL_MART)


def stream_salary_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the salary mart using each posting's latest salary."""
    store = create_scratch_store(spark)
    marts.follow_salary_mart(
        _replay_table(spark, sf_dir, "scraped_jobs"), store
    ).awaitTermination()
    return store.read(SALARY_MART)


def stream_rolling_role_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct postings per role over a seven-day window that slides by one day."""
    store = create_scratch_store(spark)
    marts.follow_role_demand(
        _replay_table(spark, sf_dir, "scraped_jobs"), store
    ).awaitTermination()
    return store.read(marts.ROLE_DEMAND)


def stream_crawl_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain daily counts of blocked crawls and of fields missing due to markup changes."""
    store = create_scratch_store(spark)
    feeds.start_crawl_health_stream(
        _replay_table(spark, sf_dir, "crawl_pages"), store
    ).awaitTermination()
    return store.read(feeds.CRAWL_HEALTH)


def stream_new_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a feed of postings that have never been loaded into the warehouse."""
    store = create_scratch_store(spark)
    postings = read_table(spark, sf_dir, "raw_jobs")
    cards = _replay_table(spark, sf_dir, "scraped_jobs")
    feeds.start_new_postings_stream(cards, postings, store).awaitTermination()
    return store.read(feeds.NEW_POSTINGS)


def stream_salary_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Record each change to a posting's advertised salary.

    Observations without a minimum salary are skipped. A late-arriving run corrects adjacent rows.
    """
    store = create_scratch_store(spark)
    feeds.follow_salary_changes(
        _replay_table(spark, sf_dir, "scraped_jobs"), store
    ).awaitTermination()
    return store.read(feeds.SALARY_CHANGES)


def _replay_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return replay_as_stream(spark, table_location(tables_dir, table), table)
