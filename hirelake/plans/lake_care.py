"""Lake maintenance: quarantine, schema drift reports, compaction and warehouse reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.dedup import fill_missing_keys
from hirelake.schemas import MISSING, POSTING_FIELDS
from hirelake.sources.lake import (
    file_statuses,
    parse_files,
    filter_lake_files,
    scan_lake,
)
from hirelake.sources.scratch import materialize
from hirelake.sources.store import TableStore

SKIPPED_FILES = "skipped_files"
CARD_HISTORY = "card_history"


def quarantine_files(files: DataFrame, store: TableStore) -> DataFrame:
    """Return the parse status of every lake file and store the list of unreadable files."""
    statuses = materialize(
        file_statuses(parse_files(filter_lake_files(files), with_records=False))
    )
    store.publish(
        SKIPPED_FILES, statuses.filter("status != 'ok'").select("object_key", "status")
    )
    return statuses


def summarize_headers(files: DataFrame) -> DataFrame:
    """Return file and row counts, first and last run, and missing columns per distinct header."""
    header = F.col("header")
    missing_columns = F.array_except(F.lit(list(POSTING_FIELDS)), F.split(header, ","))
    return (
        parse_files(filter_lake_files(files), with_records=False)
        .groupBy(F.array_join(header, ",").alias("header"))
        .agg(
            F.count("row_count").alias("file_count"),
            F.sum("row_count").alias("row_count"),
            F.min("run_ts").alias("first_run_ts"),
            F.max("run_ts").alias("last_run_ts"),
        )
        .filter("file_count > 0")
        .withColumn("missing_columns", F.array_join(missing_columns, ","))
    )


def compact_lake(files: DataFrame, store: TableStore) -> DataFrame:
    """Compact the lake into one Parquet table partitioned by ``run_date``, and return it.

    Partitions for the dates in ``files`` are overwritten and the rest are kept, so pass complete
    days. Rebalancing writes a small partition as one file and splits a large one across tasks.
    """
    df = fill_missing_keys(scan_lake(files)).withColumn(
        "run_date", F.col("file_time").cast("date")
    )
    draft = store.draft()
    draft.replace_partitions(CARD_HISTORY, df.hint("rebalance", "run_date"), "run_date")
    draft.commit()
    return draft.read(CARD_HISTORY)


def summarize_history(history: DataFrame) -> DataFrame:
    """Count files, rows and distinct postings per date in the compacted history."""
    return history.groupBy("run_date").agg(
        F.count_if(F.col("row_no") == 1).alias("file_count"),
        F.count("*").alias("row_count"),
        F.count_distinct("job_hash").alias("posting_count"),
    )


def get_latest_versions(files: DataFrame) -> DataFrame:
    """Return each posting's latest lake row, flagged if a replay would store a different offer.

    A replay keeps the first row by file name, which is the oldest.
    """
    position = F.struct("object_key", "row_no")
    offer = F.struct("salary", "skills")
    row = F.struct("job_title", "company", "salary", "skills", "object_key", "row_no")
    return (
        fill_missing_keys(scan_lake(files))
        .groupBy("job_hash")
        .agg(
            F.max_by(row, position).alias("last"),
            F.min_by(offer, position).alias("first"),
        )
        .select("job_hash", "last.*", "first")
        .withColumn("differs_from_first", ~offer.eqNullSafe(F.col("first")))
        .drop("first")
    )


def reconcile(files: DataFrame, postings: DataFrame) -> DataFrame:
    """Compare salary and skills between the latest lake and warehouse rows for each key."""
    offer = F.struct(_blank_if_absent("salary"), _blank_if_absent("skills"))
    lake = get_latest_versions(files).select(
        "job_hash", "object_key", offer.alias("lake_offer")
    )
    warehouse = (
        postings.filter(F.col("job_hash").isNotNull())
        .groupBy("job_hash")
        .agg(F.max("id").alias("job_id"), F.max_by(offer, "id").alias("stored_offer"))
    )
    status = (
        F.when(F.col("job_id").isNull(), "lake_only")
        .when(F.col("object_key").isNull(), "warehouse_only")
        .when(F.col("lake_offer") == F.col("stored_offer"), "same")
        .otherwise("different")
    )
    joined = lake.join(warehouse, "job_hash", "full")
    return joined.select("job_hash", status.alias("status"), "job_id", "object_key")


def _blank_if_absent(name: str) -> Column:
    return F.when(F.col(name) != MISSING, F.col(name)).otherwise("").alias(name)
