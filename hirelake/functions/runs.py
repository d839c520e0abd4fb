"""Run names, calendar periods and card sort keys, all independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, avoiding time zone conversion."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def run_name(run_ts: Column) -> Column:
    """Format a run timestamp as its archive name, ``jobs_YYYYMMDD_HHMMSS``."""
    truncated_ts = F.substring(run_ts.cast("string"), 1, 19)
    return F.concat(F.lit("jobs_"), F.translate(truncated_ts, " -:", "_"))


def parse_run_time(object_key: Column) -> Column:
    """Parse the timestamp from a ``jobs_YYYYMMDD_HHMMSS.csv`` suffix; null if missing or invalid."""
    raw_ts = F.regexp_extract(
        object_key, r"jobs_((?!0000)[0-9]{8}_[0-9]{4}[0-5][0-9])\.csv\z", 1
    )
    iso_ts = F.regexp_replace(
        raw_ts, r"(....)(..)(..)_(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    )
    return F.nullif(iso_ts, F.lit("")).try_cast("timestamp_ntz")


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before a timestamp."""
    return F.trunc(timestamp.cast("date"), "week")


def month_start(timestamp: Column) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(timestamp.cast("date"), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional seconds, negative if ``end`` precedes ``start``."""
    return (end - start).cast("decimal(20,6)").cast("double")


def earliest_run_sort_key(*run_columns: str) -> Column:
    """Return a sort key whose minimum is the first card of the earliest run.

    Runs are ordered by ``run_columns``, and cards within a run by ``row_no``.
    """
    return F.struct(*run_columns, "row_no")


def latest_run_sort_key(*run_columns: str) -> Column:
    """Return a sort key whose maximum is the first card of the latest run."""
    return F.struct(*run_columns, (-1 - F.col("row_no")).alias("row_priority"))
