"""Shared streaming utilities: sources and exactly-once micro-batch commits.

Runs can arrive days late and must still be processed, so no job sets a watermark. Instead, each
job's result is independent of input order and batch boundaries.
"""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelake.operators.joins import Lookup
from hirelake.sources.scratch import scratch_location
from hirelake.sources.store import Draft, RowFilter, TableStore
from hirelake.sources.tables import empty_dataframe, read_parquet, stream_parquet

REPLAY_MICRO_BATCHES = 3

# Columns that define the arrival order of each table's rows.
_ARRIVAL_ORDER = {
    "crawl_pages": ("run_ts", "page_no"),
    "scraped_jobs": ("landed_at", "run_ts", "row_no"),
    "lake_files": ("modified_at", "object_key"),
}


def replay_as_stream(
    spark: SparkSession,
    location: str,
    table: str,
    num_batches: int = REPLAY_MICRO_BATCHES,
) -> DataFrame:
    """Replay a stored table in about ``num_batches`` micro-batches, to backfill or test a job.

    A table with enough files is streamed in place. One with too few to use the whole cluster
    is first rewritten into more files, range-partitioned by arrival time.
    """
    df = read_parquet(spark, location, table)
    file_count = len(df.inputFiles())
    target_file_count = max(num_batches, spark.sparkContext.defaultParallelism)
    if file_count < target_file_count:
        location = scratch_location(spark, "arrivals")
        df.repartitionByRange(target_file_count, *_ARRIVAL_ORDER[table]).write.parquet(
            location
        )
        file_count = len(read_parquet(spark, location, table).inputFiles())
    return stream_parquet(spark, location, table, ceil(file_count / num_batches))


def start_stream(
    stream: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[Draft, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that writes each micro-batch to a draft via ``process_batch`` and commits it.

    The query stops once caught up, unless ``every`` sets a trigger interval (such as "5 minutes").
    It checkpoints to the store under ``name`` and resumes from there on restart. Each commit
    records its batch ID, so a batch that Spark replays after a crash is skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        draft = store.draft()
        if draft.marks.get(name) == [query_id, batch_id]:
            # Stateful operators only update their state if their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        process_batch(draft, batch_df)
        draft.marks[name] = [query_id, batch_id]
        draft.commit()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", store.folder / f"_streams/{name}")
        .trigger(**trigger)
        .foreachBatch(commit_batch)
        .start()
    )


def read_or_empty(
    draft: Draft,
    name: str,
    template_df: DataFrame,
    row_filter: RowFilter = lambda df: df,
) -> DataFrame:
    """Read a table, or return an empty one with ``template_df``'s schema if it does not exist."""
    return (
        draft.read(name, row_filter)
        if name in draft
        else empty_dataframe(draft.spark, template_df.schema)
    )


def union_with_stored(draft: Draft, name: str, incoming: Lookup) -> DataFrame:
    """Union incoming rows with stored rows for the same keys; ``is_new`` flags the incoming."""
    stored = read_or_empty(draft, name, incoming.rows, incoming.mentioned)
    new_rows = incoming.rows.withColumn("is_new", F.lit(True))
    return stored.withColumn("is_new", F.lit(False)).unionByName(new_rows)
