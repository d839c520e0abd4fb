"""Posting history, reconstructed from scraped cards because the merge overwrites earlier values.

Cards are aggregated to run, day or month grain before any per-posting window is applied. A posting
has at most one observation per run, regardless of how many cards it has.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions import runs
from hirelake.operators.dedup import first_cards_per_run, fill_missing_keys
from hirelake.plans.models import (
    CATEGORY_COLUMNS,
    SALARY_ESTIMATE_COLUMNS,
    parse_salary_estimates,
    build_weighted_salary_mart,
    with_classes,
)

POSTING_VERSIONS_TABLE = "posting_versions"

# A posting that is not seen for longer than this is considered closed.
MAX_ABSENCE = timedelta(hours=168)


def build_posting_lifecycles(
    cards: DataFrame, max_absence: timedelta = MAX_ABSENCE
) -> DataFrame:
    """Return when and how often each posting was seen, and if it was open at the latest run."""
    latest_run = cards.agg(F.max("run_ts")).scalar()
    daily_stats = (
        first_cards_per_run(cards, "job_title", "company")
        .groupBy("job_hash", F.col("run_ts").cast("date"))
        .agg(
            F.min(F.struct("run_ts", "job_title", "company")).alias("first"),
            F.max("run_ts").alias("last_seen"),
            F.count("*").alias("runs_seen"),
        )
    )
    return (
        daily_stats.groupBy("job_hash")
        .agg(
            F.min("first").alias("first"),
            F.max("last_seen").alias("last_seen"),
            F.sum("runs_seen").alias("runs_seen"),
            F.count("*").alias("days_seen"),
        )
        .select(
            "job_hash",
            "first.job_title",
            "first.company",
            F.col("first.run_ts").alias("first_seen"),
            "last_seen",
            "runs_seen",
            "days_seen",
            (latest_run - F.col("last_seen") <= F.lit(max_absence)).alias("is_open"),
        )
    )


def build_posting_versions(cards: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each posting's salary and skills."""
    posting_window = Window.partitionBy("job_hash").orderBy("run_ts")
    tracked_values = F.struct("salary", "skills")
    version_starts = (
        first_cards_per_run(cards, "salary", "skills")
        .withColumns(
            {
                "is_start": ~tracked_values.eqNullSafe(
                    F.lag(tracked_values).over(posting_window)
                ),
                "position": F.row_number().over(posting_window),
                "end": F.count("*").over(Window.partitionBy("job_hash")) + 1,
            }
        )
        .filter("is_start")
    )
    next_start = F.coalesce(F.lead("position").over(posting_window), "end")
    return version_starts.select(
        "job_hash",
        F.row_number().over(posting_window).cast("bigint").alias("version_no"),
        "salary",
        "skills",
        F.col("run_ts").alias("valid_from"),
        F.lead("run_ts").over(posting_window).alias("valid_to"),
        (next_start - F.col("position")).alias("runs_seen"),
    )


def build_listing_periods(
    cards: DataFrame, max_absence: timedelta = MAX_ABSENCE
) -> DataFrame:
    """Sessionize each posting into listing periods; every period after the first is a repost."""
    posting_window = Window.partitionBy("job_hash").orderBy("run_ts")
    is_repost = F.col("run_ts") - F.lag("run_ts").over(posting_window) > F.lit(
        max_absence
    )
    return (
        first_cards_per_run(cards)
        .withColumn("spell_no", F.count_if(is_repost).over(posting_window) + 1)
        .groupBy("job_hash", "spell_no")
        .agg(
            F.min("run_ts").alias("started_at"),
            F.max("run_ts").alias("ended_at"),
            F.count("*").alias("runs_seen"),
        )
    )


def count_daily_active_postings(periods: DataFrame) -> DataFrame:
    """Count the listing periods that started, ended and were active on each date.

    Aggregates start and end events instead of exploding each period into days. The running total
    uses an unpartitioned window, but over only one row per date.
    """
    daily_changes = (
        periods.selectExpr(
            "stack(2, started_at, 1, 0, ended_at, 0, 1) AS (moment, opens, ends)"
        )
        .groupBy(F.col("moment").cast("date").alias("day"))
        .agg(F.sum("opens").alias("opened"), F.sum("ends").alias("ended"))
    )
    date_window = Window.orderBy("day")
    fill_until = F.coalesce(F.date_sub(F.lead("day").over(date_window), 1), "day")
    end_of_day_count = F.sum(F.col("opened") - F.col("ended")).over(date_window)
    is_event_date = (F.col("market_date") == F.col("day")).cast("int")
    return (
        daily_changes.withColumns({"until": fill_until, "overnight": end_of_day_count})
        .withColumn("market_date", F.explode(F.sequence("day", "until")))
        .withColumns(
            {name: F.col(name) * is_event_date for name in ("opened", "ended")}
        )
        .selectExpr("market_date", "opened", "ended", "overnight + ended AS open_count")
    )


def time_on_market(cards: DataFrame, max_absence: timedelta = MAX_ABSENCE) -> DataFrame:
    """Estimate the share of each role's postings that stay listed beyond ``days_listed`` days.

    Uses the Kaplan-Meier estimator with open postings right-censored at their last observation,
    since averaging only closed postings would omit the longest-running ones. Postings that may
    predate the first run are excluded because their age is unknown.
    """
    first_run = cards.agg(F.min("run_ts")).scalar()
    has_known_age = F.col("first_seen") - first_run > F.lit(max_absence)
    eligible_postings = build_posting_lifecycles(cards, max_absence).filter(
        has_known_age
    )
    # The windows process one row per (job_role, days_listed).
    role_window = Window.partitionBy("job_role")
    survival_rate = F.product(1 - F.col("closed_jobs") / F.col("observed_jobs"))
    return (
        with_classes(eligible_postings, "job_title")
        .groupBy("job_role", F.datediff("last_seen", "first_seen").alias("days_listed"))
        .agg(
            F.count("*").alias("jobs"),
            F.count_if(~F.col("is_open")).alias("closed_jobs"),
        )
        .withColumn(
            "observed_jobs",
            F.sum("jobs").over(role_window.orderBy(F.desc("days_listed"))),
        )
        .withColumn(
            "listed_share", survival_rate.over(role_window.orderBy("days_listed"))
        )
        .select(
            "job_role", "days_listed", "observed_jobs", "closed_jobs", "listed_share"
        )
    )


def compute_cohort_survival(cards: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of postings first seen in the same week."""
    posting_weeks = fill_missing_keys(cards).select(
        "job_hash", runs.week_start(F.col("run_ts")).alias("week")
    )
    weeks_later = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    return (
        posting_weeks.distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("job_hash")))
        .groupBy("cohort_week", weeks_later)
        .agg(F.count("*").alias("listed_jobs"))
        .withColumn(
            "cohort_jobs", F.max("listed_jobs").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("listed_share", F.col("listed_jobs") / F.col("cohort_jobs"))
    )


def build_monthly_salary_mart(cards: DataFrame) -> DataFrame:
    """Build a month-end snapshot of the salary mart for every month that has a run.

    A posting's salary is carried forward until the next month it is seen in. Postings are counted
    by category, salary and validity range first, so only the aggregates are exploded by month.
    """
    month = runs.month_start(F.col("run_ts"))
    posting_window = Window.partitionBy("job_hash").orderBy("since")
    salary_periods = (
        fill_missing_keys(cards)
        .groupBy("job_hash", month.alias("since"))
        .agg(
            F.min_by("job_title", runs.earliest_run_sort_key("run_ts")).alias(
                "job_title"
            ),
            F.max_by("salary", runs.latest_run_sort_key("run_ts")).alias("salary"),
        )
        .select(
            "since",
            F.add_months(F.lead("since").over(posting_window), -1).alias("until"),
            F.first("job_title").over(posting_window).alias("title"),
            *parse_salary_estimates(F.col("salary")),
        )
        .filter("min_salary_estimate IS NOT NULL")
    )
    months = cards.agg(F.collect_set(month)).scalar()
    valid_months = F.expr(
        "filter(months, month -> month BETWEEN since AND coalesce(until, month))"
    )
    salary_counts = (
        with_classes(salary_periods)
        .groupBy("since", "until", *CATEGORY_COLUMNS, *SALARY_ESTIMATE_COLUMNS)
        .agg(F.count("*").alias("job_count"))
        .withColumn("months", months)
        .withColumn("month_start", F.explode(valid_months))
    )
    return build_weighted_salary_mart(salary_counts, "month_start")
