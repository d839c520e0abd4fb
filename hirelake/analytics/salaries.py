"""Salary analytics and data quality audits for the salary mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions import salary
from hirelake.functions.runs import month_start, latest_run_sort_key
from hirelake.functions.skills import MIN_POSTINGS
from hirelake.operators.dedup import fill_missing_keys
from hirelake.operators.ranking import exact_quantiles
from hirelake.plans.models import (
    CATEGORY_COLUMNS,
    SALARY_ESTIMATE_COLUMNS,
    parse_salary_estimates,
    explode_skills,
    with_classes,
)
from hirelake.sources.scratch import materialize

TOTAL_LABEL = "(total)"
PERCENTILES = (10, 25, 50, 75, 90)


def filter_usd_postings(staging: DataFrame) -> DataFrame:
    """Return staged postings whose salary contains ``USD`` and has a minimum estimate."""
    return staging.filter("is_usd AND min_salary_estimate IS NOT NULL")


def convert_salaries_to_usd(
    postings: DataFrame, vnd_per_usd: float = salary.VND_PER_USD
) -> DataFrame:
    """Return each posting's currency and its salary bounds converted to USD."""
    min_usd, max_usd = salary.parse_usd_bounds(F.col("salary"), vnd_per_usd)
    return postings.select(
        F.col("id").alias("job_id"),
        salary.detect_currency(F.col("salary")).alias("currency"),
        min_usd.alias("min_usd"),
        max_usd.alias("max_usd"),
    )


def summarize_salary_texts(staging: DataFrame) -> DataFrame:
    """Return the staging parser's result and the posting count for each distinct salary text."""
    raw_salary = F.col("raw_salary")
    return (
        staging.groupBy(raw_salary)
        .agg(F.count("*").alias("job_count"))
        .select(
            raw_salary,
            salary.is_usd(raw_salary).alias("is_usd"),
            *parse_salary_estimates(raw_salary),
            salary.parse_outcome(raw_salary).alias("outcome"),
            "job_count",
        )
    )


def audit_salary_parsing(staging: DataFrame) -> DataFrame:
    """Count postings and distinct salary texts by staging parse outcome and USD flag."""
    return (
        summarize_salary_texts(staging)
        .groupBy("outcome", "is_usd")
        .agg(
            F.sum("job_count").alias("job_count"),
            F.count("raw_salary").alias("text_count"),
        )
    )


def compute_disclosure_rates(categories: DataFrame) -> DataFrame:
    """Compute the salary disclosure rate by role and level, with subtotals and a grand total."""
    counts = categories.groupBy(*CATEGORY_COLUMNS).agg(
        F.count("*").alias("jobs"), F.count("min_salary_estimate").alias("disclosed")
    )
    return (
        counts.cube(*CATEGORY_COLUMNS)
        .agg(
            F.sum("jobs").alias("job_count"), F.sum("disclosed").alias("disclosed_jobs")
        )
        .fillna(TOTAL_LABEL, CATEGORY_COLUMNS)
        .withColumn("disclosed_share", F.col("disclosed_jobs") / F.col("job_count"))
    )


def find_salary_outliers(
    categories: DataFrame, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return postings whose minimum salary is an outlier for their role and level.

    Outliers are more than ``iqr_multiplier`` interquartile ranges below Q1 or above Q3.
    """
    min_salary, q1, q3 = map(
        F.col, ("min_salary_estimate", "lower_quartile", "upper_quartile")
    )
    quartiles = exact_quantiles(
        categories,
        CATEGORY_COLUMNS,
        "min_salary_estimate",
        {"lower_quartile": 0.25, "upper_quartile": 0.75},
    )
    margin = iqr_multiplier * (q3 - q1)
    # Safe to broadcast: one row per role and level, so the taxonomies bound its size.
    return (
        categories.join(F.broadcast(quartiles), list(CATEGORY_COLUMNS))
        .filter(~min_salary.between(q1 - margin, q3 + margin))
        .select("job_id", *CATEGORY_COLUMNS, min_salary, q1, q3)
    )


def compute_medians_by_skill(staging: DataFrame) -> DataFrame:
    """Compute the exact median minimum and maximum salary per skill over USD postings."""
    bounds = explode_skills(
        filter_usd_postings(staging), *SALARY_ESTIMATE_COLUMNS
    ).unpivot("skill_name", list(SALARY_ESTIMATE_COLUMNS), "bound", "amount")
    medians = exact_quantiles(
        bounds, ["skill_name", "bound"], "amount", {"median": 0.5}
    )
    is_minimum = F.col("bound") == "min_salary_estimate"
    return medians.groupBy("skill_name").agg(
        F.max(F.when(is_minimum, F.col("value_count"))).alias("job_count"),
        F.max(F.when(is_minimum, F.col("median"))).alias("median_min_salary"),
        F.max(F.when(~is_minimum, F.col("median"))).alias("median_max_salary"),
    )


def compute_skill_premiums(
    staging: DataFrame,
    min_postings: int = MIN_POSTINGS,
    monthly_usd: tuple[float, float] = salary.PLAUSIBLE_USD_RANGE,
) -> DataFrame:
    """Compute each skill's salary premium, controlling for role and level.

    A skill's median salary mostly reflects its role and level mix. ``pay_ratio`` adjusts for that:
    it is the geometric mean, over the skill's postings, of the USD minimum divided by the geometric
    mean for the same role and level.
    Only minimums within ``monthly_usd`` count as monthly pay; pass ``(0, math.inf)`` to include all.
    """
    min_usd, _ = salary.parse_usd_bounds(F.col("raw_salary"))
    valid_salaries = materialize(
        with_classes(
            staging.filter(salary.detect_currency(F.col("raw_salary")).isNotNull())
        ).select("job_id", *CATEGORY_COLUMNS, "raw_skills", min_usd.alias("usd"))
    ).filter((F.col("usd") > 0) & F.col("usd").between(*monthly_usd))
    baselines = valid_salaries.groupBy(*CATEGORY_COLUMNS).agg(
        F.avg(F.log("usd")).alias("typical")
    )
    # Safe to broadcast: one row per role and level, so the taxonomies bound its size.
    with_baseline = valid_salaries.join(F.broadcast(baselines), list(CATEGORY_COLUMNS))
    return (
        explode_skills(
            with_baseline.withColumn("excess", F.log("usd") - F.col("typical")),
            "excess",
        )
        .groupBy("skill_name")
        .agg(
            F.count("*").alias("job_count"),
            F.round(F.exp(F.avg("excess")), 4).alias("pay_ratio"),
        )
        .filter(F.col("job_count") >= min_postings)
    )


def compute_salary_percentiles(
    categories: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Compute approximate percentiles of the minimum salary by role and level.

    The relative rank error is at most 1/``accuracy``.
    """
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    bands = (
        categories.filter("min_salary_estimate IS NOT NULL")
        .groupBy(*CATEGORY_COLUMNS)
        .agg(
            F.count("*").alias("job_count"),
            F.percentile_approx("min_salary_estimate", probabilities, accuracy).alias(
                "bands"
            ),
        )
    )
    columns = (
        F.col("bands")[i].alias(f"p{percentile}")
        for i, percentile in enumerate(PERCENTILES)
    )
    return bands.select(*CATEGORY_COLUMNS, "job_count", *columns)


def compute_pay_index(cards: DataFrame) -> DataFrame:
    """Compute the monthly median USD minimum salary and a fixed-weight (Laspeyres) pay index.

    Postings are deduplicated to their latest record per month. ``pay_index`` weights each role and
    level's median by its posting count in the first month (base = 100). Only groups present in both
    months (``matched_groups``) count, so a shift toward senior postings does not inflate the index.
    """
    latest_record = F.max_by(
        F.struct("job_title", "salary"), latest_run_sort_key("run_ts")
    )
    min_usd, _ = salary.parse_usd_bounds(F.col("salary"))
    monthly_postings = (
        fill_missing_keys(cards)
        .groupBy(month_start(F.col("run_ts")).alias("month_start"), "job_hash")
        .agg(latest_record.alias("latest"))
        .select("month_start", "latest.*")
        .transform(with_classes, "job_title")
        .select(
            "month_start",
            F.concat_ws("/", *CATEGORY_COLUMNS).alias("class"),
            min_usd.alias("usd"),
        )
    )
    valid_salaries = materialize(monthly_postings).filter("usd > 0")
    with_totals = valid_salaries.withColumn(
        "class", F.explode(F.array("class", F.lit(TOTAL_LABEL)))
    )
    medians = exact_quantiles(
        with_totals, ["month_start", "class"], "usd", {"median": 0.5}
    )
    medians = materialize(medians)
    is_total = F.col("class") == TOTAL_LABEL
    base_medians = medians.filter(
        F.col("month_start") == medians.agg(F.min("month_start")).scalar()
    )
    monthly_index = (
        medians.filter(~is_total)
        .join(
            base_medians.selectExpr("class", "value_count AS weight", "median AS base"),
            "class",
        )
        .groupBy("month_start")
        .agg(
            F.count("*").alias("matched_groups"),
            F.expr("100 * (sum(weight * median) / sum(weight * base)) AS pay_index"),
        )
    )
    return (
        medians.filter(is_total)
        .selectExpr("month_start", "value_count AS job_count", "median AS median_usd")
        .join(monthly_index, "month_start", "left")
        .fillna(0, "matched_groups")
    )
