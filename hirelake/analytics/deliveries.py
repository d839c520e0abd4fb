"""Data quality checks for crawls: late arrivals, missed days and low-volume days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.runs import seconds_between
from hirelake.operators.dedup import fill_missing_keys


def summarize_late_arrivals(cards: DataFrame) -> DataFrame:
    """Return each run's completion delay and count of observations that arrived out of order."""
    arrivals = (
        fill_missing_keys(cards)
        .groupBy("run_ts", "job_hash")
        .agg(
            F.min_by("landed_at", "row_no").alias("landed"),
            F.max("landed_at").alias("complete"),
        )
    )
    # The frame includes the current row, which is harmless because the comparison is strict.
    newer_runs = Window.partitionBy("job_hash").orderBy(F.desc("run_ts"))
    return (
        arrivals.withColumn(
            "is_stale", F.min("landed").over(newer_runs) < F.col("landed")
        )
        .groupBy("run_ts")
        .agg(
            F.max("complete").alias("completed_at"),
            seconds_between(F.col("run_ts"), F.max("complete")).alias("delay_seconds"),
            F.count("*").alias("sighting_count"),
            F.count_if("is_stale").alias("stale_count"),
        )
    )


def detect_volume_anomalies(
    cards: DataFrame, days: int = 7, min_ratio: float = 0.5
) -> DataFrame:
    """Assign a posting volume ``status`` to every date from the first run to the last.

    A date is ``missed`` if it has no run, ``low`` if its count is below ``min_ratio`` times
    ``typical_count`` (a symptom of a blocked crawler), and ``ok`` otherwise. ``typical_count`` is
    the median over dates with runs in the preceding ``days``. The windows process one row per date.
    """
    daily_counts = (
        fill_missing_keys(cards)
        .groupBy(F.col("run_ts").cast("date").alias("day"))
        .agg(F.count_distinct("job_hash").alias("postings"))
    )
    fill_until = F.coalesce(
        F.date_sub(F.lead("day").over(Window.orderBy("day")), 1), "day"
    )
    posting_count = F.when(F.col("run_date") == F.col("day"), F.col("postings"))
    lookback_window = Window.orderBy("run_date").rowsBetween(-days, -1)
    status = (
        F.when(posting_count.isNull(), "missed")
        .when(posting_count < min_ratio * F.col("typical_count"), "low")
        .otherwise("ok")
    )
    return (
        daily_counts.withColumn("until", fill_until)
        .withColumn("run_date", F.explode(F.sequence("day", "until")))
        .withColumn(
            "typical_count", F.percentile(posting_count, 0.5).over(lookback_window)
        )
        .withColumns(
            {"posting_count": F.coalesce(posting_count, F.lit(0)), "status": status}
        )
        .select("run_date", "posting_count", "typical_count", "status")
    )
