"""Forecast weekly demand per skill using exponential smoothing.

A forecast is a weighted mean of a skill's weekly history, where each week has ``decay`` times the
weight of the next. All skills share one decay factor, because most have too few postings to tune
their own. The factor with the lowest backtest error on the final training weeks is selected.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.analytics.demand import compute_weekly_demand
from hirelake.functions.runs import week_start

DECAY_CANDIDATES = (0.2, 0.35, 0.5, 0.65, 0.8)

# Number of rolling-origin backtests, one week apart, used to compare decay factors.
NUM_BACKTESTS = 4


def backtest_demand(scraped_jobs: DataFrame, horizon: int = 2) -> DataFrame:
    """Forecast the latest ``horizon`` weeks from earlier data and return them with the actuals."""
    week_range = scraped_jobs.agg(
        week_start(F.min("run_ts")), week_start(F.max("run_ts"))
    ).first()
    first_week, last_week = (week or date.today() for week in week_range)
    weekly = compute_weekly_demand(scraped_jobs).select(
        "skill_name", "week_start", "job_count"
    )
    forecasts = forecast_demand(
        weekly, first_week, last_week - timedelta(weeks=horizon), horizon
    )
    return forecasts.join(weekly, ["skill_name", "week_start"], "left").select(
        "skill_name",
        "week_start",
        F.coalesce("job_count", F.lit(0)).alias("actual_jobs"),
        "forecast_jobs",
    )


def forecast_demand(
    weekly: DataFrame, first_week: date, last_week: date, horizon: int
) -> DataFrame:
    """Return ``forecast_jobs`` per skill for the ``horizon`` weeks after ``last_week``.

    Trains only on ``job_count`` from ``first_week`` through ``last_week``. Missing weeks for a
    skill are treated as zero.
    """
    num_weeks = (last_week - first_week).days // 7 + 1
    age = (F.datediff(F.lit(last_week), "week_start") / 7).cast("int").alias("age")
    history = weekly.select("skill_name", "job_count", age).filter(
        F.col("age").between(0, num_weeks - 1)
    )
    level = _smoothed_level(
        F.lit(_select_best_decay(history, num_weeks, horizon)), F.lit(0), num_weeks
    )
    forecast_weeks = [last_week + timedelta(weeks=step + 1) for step in range(horizon)]
    return (
        history.groupBy("skill_name")
        .agg(level.alias("forecast_jobs"))
        .withColumn("week_start", F.explode(F.lit(forecast_weeks)))
    )


def _smoothed_level(decay: Column, origin: Column, num_weeks: int) -> Column:
    """Build an aggregate for a skill's smoothed demand as of ``origin`` weeks before the last."""
    age = F.col("age") - origin
    weighted_sum = F.sum(
        F.when(age >= 0, F.col("job_count") * F.pow(decay, age)).otherwise(0)
    )
    return weighted_sum * (1 - decay) / (1 - F.pow(decay, num_weeks - origin))


def _select_best_decay(history: DataFrame, num_weeks: int, horizon: int) -> float:
    origins = list(range(horizon, min(horizon + NUM_BACKTESTS, num_weeks)))
    level = _smoothed_level(F.col("decay"), F.col("origin"), num_weeks)

    def absolute_error(step: int) -> Column:
        is_target = F.col("age") == F.col("origin") - step
        return F.abs(level - F.sum(F.when(is_target, F.col("job_count")).otherwise(0)))

    best = (
        history.withColumn("decay", F.explode(F.lit(list(DECAY_CANDIDATES))))
        .withColumn("origin", F.explode(F.lit(origins).cast("array<int>")))
        .groupBy("skill_name", "decay", "origin")
        .agg(sum(absolute_error(step + 1) for step in range(horizon)).alias("error"))
        .groupBy("decay")
        .agg(F.sum("error").alias("error"))
        .orderBy("error", "decay")
        .first()
    )
    return best.decay if best else DECAY_CANDIDATES[len(DECAY_CANDIDATES) // 2]
