"""The four warehouse models and their data quality checks.

::

    raw_jobs -> stg_jobs -> fct_skills
                         -> int_jobs_categorized -> fct_salary_by_role_level

Each function builds a lazy plan on its upstream model. Catalyst collapses the plans, so a mart
needs only one column-pruned scan and one shuffle of partial aggregates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions import salary
from hirelake.functions.skills import skill_list
from hirelake.functions.titles import LEVELS, ROLES, Taxonomy, classify, normalize_title
from hirelake.operators.checks import ModelChecks

STAGING = "stg_jobs"
CATEGORIZED = "int_jobs_categorized"
SKILL_MART = "fct_skills"
SALARY_MART = "fct_salary_by_role_level"

VIEWS = (STAGING, CATEGORIZED)
MARTS = (SKILL_MART, SALARY_MART)

CATEGORY_COLUMNS = ("job_role", "job_level")
SALARY_ESTIMATE_COLUMNS = ("min_salary_estimate", "max_salary_estimate")

CHECKS = (
    ModelChecks(STAGING, unique=("job_hash",), not_null=("job_hash", "title")),
    ModelChecks(SKILL_MART, not_null=("skill_name",)),
)


def parse_salary_estimates(salary_text: Column) -> list[Column]:
    """Parse salary text into the two ``SALARY_ESTIMATE_COLUMNS``."""
    return [
        salary.min_estimate(salary_text).alias("min_salary_estimate"),
        salary.max_estimate(salary_text).alias("max_salary_estimate"),
    ]


def build_staging(postings: DataFrame) -> DataFrame:
    """Build ``stg_jobs``: all postings, with columns renamed, text trimmed and salaries parsed."""
    return postings.select(
        F.col("id").alias("job_id"),
        "job_hash",
        F.trim("job_title").alias("title"),
        F.trim("company").alias("company_name"),
        F.col("salary").alias("raw_salary"),
        salary.is_usd(F.col("salary")).alias("is_usd"),
        *parse_salary_estimates(F.col("salary")),
        F.trim("skills").alias("raw_skills"),
        "scraped_at",
    )


def with_classes(
    rows: DataFrame,
    title: str = "title",
    levels: Taxonomy = LEVELS,
    roles: Taxonomy = ROLES,
) -> DataFrame:
    """Add ``job_level`` and ``job_role``, derived only from the title."""
    classes = {
        "job_level": classify("folded", levels),
        "job_role": classify("folded", roles),
    }
    return (
        rows.withColumn("folded", normalize_title(title))
        .withColumns(classes)
        .drop("folded")
    )


def build_categorized(staging: DataFrame) -> DataFrame:
    """Build ``int_jobs_categorized``: every posting with its salary estimates, level and role."""
    return with_classes(
        staging.select(
            "job_id", "job_hash", "title", "company_name", *SALARY_ESTIMATE_COLUMNS
        )
    )


def explode_skills(staging: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``job_id``, any ``extra_cols`` and ``skill_name`` per posting and distinct skill."""
    skill = F.explode(skill_list("raw_skills")).alias("skill_name")
    return staging.select("job_id", *extra_cols, skill)


def skill_mart(staging: DataFrame) -> DataFrame:
    """Build ``fct_skills``: the number of postings that list each skill.

    Skills are deduplicated within each row, which avoids the extra shuffle of a distinct count.
    """
    return (
        explode_skills(staging)
        .groupBy("skill_name")
        .agg(F.count("*").alias("job_count"))
    )


def salary_mart(categorized: DataFrame) -> DataFrame:
    """``fct_salary_by_role_level``: pay per role and level, over postings that state a minimum.

    Despite the column names, amounts count as parsed, whatever their currency.
    """
    return build_weighted_salary_mart(categorized.withColumn("job_count", F.lit(1)))


def build_weighted_salary_mart(offers: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Build the salary mart from pre-aggregated rows, weighted by ``job_count``."""
    weight = F.col("job_count")

    def rounded_mean(column: str) -> Column:
        weighted_sum = F.sum(F.col(column).cast("double") * weight)
        return F.round(weighted_sum / F.sum(F.when(F.col(column).isNotNull(), weight)))

    return (
        offers.filter(F.col("min_salary_estimate").isNotNull())
        .groupBy(*extra_group_cols, *CATEGORY_COLUMNS)
        .agg(
            F.sum(weight).alias("total_jobs"),
            rounded_mean("min_salary_estimate").alias("avg_min_salary_usd"),
            rounded_mean("max_salary_estimate").alias("avg_max_salary_usd"),
            F.max("max_salary_estimate").alias("highest_salary_offered_usd"),
        )
    )


def all_models(postings: DataFrame) -> dict[str, DataFrame]:
    """Return the four models as lazy DataFrames, keyed by name."""
    staging = build_staging(postings)
    categorized = build_categorized(staging)
    return {
        STAGING: staging,
        CATEGORIZED: categorized,
        SKILL_MART: skill_mart(staging),
        SALARY_MART: salary_mart(categorized),
    }
