"""Incremental ingestion of scraped cards and lake files into the postings table.

Each micro-batch is reduced to one row per posting and merged by event time, so a late-arriving
run cannot overwrite newer values. Merge metadata is stored with the postings, so there is no
streaming state to size or recover.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelake.functions.postings import exceeds_length_limit
from hirelake.operators import merge
from hirelake.operators.dedup import fill_missing_keys
from hirelake.plans.loads import record_files
from hirelake.plans.postings import PostingsTable, merge_postings
from hirelake.session import shuffle_partitions, run_concurrently
from hirelake.sources.archive import combine_run_parts
from hirelake.sources.lake import (
    RAW_PREFIX,
    extract_file_rows,
    list_files,
    parse_files,
    filter_lake_files,
)
from hirelake.sources.scratch import checkpoint, materialize_with_count
from hirelake.sources.store import Draft
from hirelake.streaming.increments import start_stream

OVERLONG_CARDS = "overlong_cards"
INGESTED_FILES = "ingested_files"

_FILE_VERSION_COLUMNS = ["object_key", "modified_at", "size"]


def ingest_cards(
    cards: DataFrame, table: PostingsTable, every: str | None = None
) -> StreamingQuery:
    """Merge a stream of scraped cards, quarantining those that exceed warehouse length limits."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        rejected = batch_df.filter(exceeds_length_limit()).distinct()
        run_concurrently(
            draft.spark,
            lambda: _merge_valid_cards(draft, fill_missing_keys(batch_df)),
            lambda: draft.upsert(OVERLONG_CARDS, rejected, key=["run_ts", "row_no"]),
        )

    return start_stream(cards, table.store, "ingest_cards", process_batch, every)


def ingest_files(
    files: DataFrame, table: PostingsTable, every: str | None = None
) -> StreamingQuery:
    """Merge a stream of lake files, treating each file as a run.

    The run timestamp comes from the file name, falling back to the upload time. Parts of a run
    split by the archive are ordered as one file. Unreadable files and rows over the length limit
    are recorded as in a batch file load.
    """
    return start_stream(
        filter_lake_files(files), table.store, "ingest_files", _merge_files, every
    )


def ingest_lake(
    lake_path: str, table: PostingsTable, max_files: int | None = None
) -> int:
    """Merge new and modified lake files as :func:`ingest_files` does and return the file count.

    Spark's file source would miss hidden, empty and overwritten files, so ingested files are
    tracked in a table that is committed with the postings, in batches of about ``max_files``.
    """
    files = list_files(table.spark, lake_path, RAW_PREFIX)
    draft = table.store.draft()
    if INGESTED_FILES in draft:
        files = files.join(
            draft.read(INGESTED_FILES), _FILE_VERSION_COLUMNS, "left_anti"
        )
    files, file_count = materialize_with_count(
        checkpoint, files.repartition(shuffle_partitions(table.spark))
    )
    num_batches = ceil(file_count / (max_files or file_count or 1))
    for batch_index in range(num_batches):
        batch_df = files.filter(
            F.pmod(F.xxhash64("object_key"), F.lit(num_batches)) == batch_index
        )
        _merge_files(draft, batch_df)
        draft.upsert(
            INGESTED_FILES, batch_df.select(_FILE_VERSION_COLUMNS), key=["object_key"]
        )
        draft.commit()
    return file_count


def _merge_files(draft: Draft, files: DataFrame) -> None:
    parsed = checkpoint(parse_files(files))
    rows = fill_missing_keys(extract_file_rows(parsed))
    run_concurrently(
        draft.spark,
        lambda: _merge_valid_cards(
            draft, combine_run_parts(rows).withColumnRenamed("file_time", "run_ts")
        ),
        lambda: record_files(draft, parsed, rows),
    )


def _merge_valid_cards(draft: Draft, cards: DataFrame) -> None:
    merge_postings(
        draft,
        merge.collapse_by_event_time(cards.filter(~exceeds_length_limit())),
        merge.newest_wins,
    )
