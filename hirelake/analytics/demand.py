"""Demand for skills over time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.analytics.history import MAX_ABSENCE
from hirelake.functions.postings import is_known
from hirelake.functions.runs import month_start, week_start
from hirelake.functions.skills import skill_list
from hirelake.operators.dedup import first_cards_per_run, fill_missing_keys
from hirelake.operators.merge import collapse_by_event_time
from hirelake.operators.ranking import top_n
from hirelake.sources.scratch import materialize
from hirelake.sources.store import TableStore

REACH_SKETCHES_TABLE = "reach_sketches"

# 2**13 registers per sketch give a standard error of about 1.2% in at most 8 KB.
HLL_LG_CONFIG_K = 13


def compute_weekly_demand(cards: DataFrame) -> DataFrame:
    """Return the posting count, share of postings and previous week's count per week and skill."""
    weekly_skills = _collect_skills_per_period(
        cards, week_start(F.col("run_ts")).alias("week_start")
    )
    # Add an empty-string sentinel, never a real skill, to every posting to get the weekly totals.
    counts = materialize(
        weekly_skills.withColumn("skill_name", F.explode(F.array_prepend("skills", "")))
        .groupBy("week_start", "skill_name")
        .agg(F.count("*").alias("job_count"))
    )
    weekly_totals = counts.filter("skill_name = ''").selectExpr(
        "week_start", "job_count AS market"
    )
    previous_week = (
        Window.partitionBy("skill_name")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    # The totals have only one row per week, so they are safe to broadcast.
    return (
        counts.filter("skill_name != ''")
        .join(F.broadcast(weekly_totals), "week_start")
        .select(
            *counts.columns,
            (F.col("job_count") / F.col("market")).alias("job_share"),
            F.coalesce(F.sum("job_count").over(previous_week), F.lit(0)).alias(
                "previous_count"
            ),
        )
    )


def find_trending_skills(
    cards: DataFrame, days: int = 28, limit: int = 20
) -> DataFrame:
    """Return the top skills by posting increase in the last ``days`` versus the prior period."""
    (end_date,) = cards.agg(F.max("run_ts").cast("date")).first()

    def is_within_last(num_days: int) -> Column:
        """Compare ``run_ts`` with a constant so that predicate pushdown skips older files."""
        start_date = F.date_sub(F.lit(end_date).cast("date"), num_days - 1)
        return F.col("run_ts") >= start_date.cast("timestamp_ntz")

    period_skills = _collect_skills_per_period(
        cards.filter(is_within_last(2 * days)), is_within_last(days).alias("is_recent")
    )
    gains = (
        period_skills.withColumn("skill_name", F.explode("skills"))
        .groupBy("skill_name")
        .agg(
            F.count_if("is_recent").alias("recent_jobs"),
            F.count_if(~F.col("is_recent")).alias("earlier_jobs"),
        )
        .withColumn("gain", F.col("recent_jobs") - F.col("earlier_jobs"))
    )
    return top_n(
        gains.filter("gain > 0"), limit, [F.desc("gain"), "skill_name"], "skill_rank"
    )


def compute_open_demand(
    cards: DataFrame, max_absence: timedelta = MAX_ABSENCE
) -> DataFrame:
    """Count total and open postings per skill, using each posting's latest card.

    The warehouse never deletes a posting, so its skills mart also counts filled vacancies.
    """
    time_since_seen = cards.agg(F.max("run_ts")).scalar() - F.col("scraped_at")
    latest_cards = collapse_by_event_time(
        fill_missing_keys(cards).select("run_ts", "row_no", "job_hash", "skills")
    )
    return (
        latest_cards.withColumn("is_open", time_since_seen <= F.lit(max_absence))
        .withColumn("skill_name", F.explode(skill_list("skills")))
        .groupBy("skill_name")
        .agg(F.count("*").alias("job_count"), F.count_if("is_open").alias("open_jobs"))
        .withColumn("open_share", F.col("open_jobs") / F.col("job_count"))
    )


def store_reach_sketches(cards: DataFrame, store: TableStore) -> DataFrame:
    """Write HyperLogLog sketches of each skill's postings and companies per ``month``.

    Overwrites only the month partitions present in ``cards``, so pass complete months. Returns
    the stored table; any subset of its rows can be passed to :func:`estimate_reach`.
    """
    # Hash the values first because HLL sketches ignore empty strings.
    listings = fill_missing_keys(cards).select(
        month_start(F.col("run_ts")).alias("month"),
        F.xxhash64("job_hash").alias("posting"),
        F.when(is_known("company"), F.xxhash64("company")).alias("company"),
        "skills",
    )
    sketches = (
        listings.distinct()
        .withColumn("skill_name", F.explode(skill_list("skills")))
        .groupBy("month", "skill_name")
        .agg(
            F.hll_sketch_agg("posting", HLL_LG_CONFIG_K).alias("postings"),
            F.hll_sketch_agg("company", HLL_LG_CONFIG_K).alias("companies"),
        )
    )
    draft = store.draft()
    draft.replace_partitions(REACH_SKETCHES_TABLE, sketches, "month")
    draft.commit()
    return draft.read(REACH_SKETCHES_TABLE)


def estimate_reach(sketches: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Estimate distinct postings and companies per skill by merging the monthly sketches."""
    return sketches.groupBy("skill_name", *extra_group_cols).agg(
        F.hll_sketch_estimate(F.hll_union_agg("postings")).alias("posting_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("companies")).alias("company_estimate"),
    )


def estimate_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Apply :func:`estimate_reach` per month (``YYYY-MM``) and across all months (``all``)."""
    periods = F.array(F.substring(F.col("month").cast("string"), 1, 7), F.lit("all"))
    return estimate_reach(sketches.withColumn("period", F.explode(periods)), "period")


def _collect_skills_per_period(cards: DataFrame, period: Column) -> DataFrame:
    """Collect distinct ``skills`` per period and posting, using its first card in each run."""
    skill_lists = F.transform(F.collect_set("skills"), skill_list)
    skills = F.array_distinct(F.flatten(skill_lists)).alias("skills")
    return first_cards_per_run(cards, "skills").groupBy(period, "job_hash").agg(skills)
