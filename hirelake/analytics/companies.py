"""Company analytics: hiring profiles, name normalization and high-volume posters."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.postings import is_known
from hirelake.plans.models import explode_skills, with_classes
from hirelake.schemas import MISSING

# Matches lowercase legal forms: Vietnamese prefixes and English suffixes.
_LEGAL_FORM_PATTERN = (
    r"^công ty (?:tnhh |cổ phần )?|,? (?:co\.?,? ltd|ltd|jsc|llc|inc|corp)\.?$"
)


def build_hiring_profiles(staging: DataFrame) -> DataFrame:
    """Summarize postings, salary disclosure, top role and distinct skills per known company."""
    known_company_jobs = staging.filter(~F.col("company_name").isin("", MISSING))
    role_stats = (
        with_classes(known_company_jobs)
        .groupBy("company_name", "job_role")
        .agg(
            F.count("*").alias("jobs"),
            F.count("min_salary_estimate").alias("disclosed"),
            F.max("scraped_at").alias("scraped_at"),
        )
    )
    profiles = role_stats.groupBy("company_name").agg(
        F.sum("jobs").alias("job_count"),
        F.sum("disclosed").alias("disclosed_jobs"),
        F.count("*").alias("role_count"),
        F.min_by("job_role", F.struct(-F.col("jobs"), "job_role")).alias("top_role"),
        F.max("scraped_at").alias("last_scraped_at"),
    )
    skill_counts = (
        explode_skills(known_company_jobs, "company_name")
        .groupBy("company_name")
        .agg(F.count_distinct("skill_name").alias("skill_count"))
    )
    return (
        profiles.join(skill_counts, "company_name", "left")
        .fillna(0, "skill_count")
        .select(*profiles.columns[:-1], "skill_count", "last_scraped_at")
    )


def company_key(name: Column | str) -> Column:
    """Normalize a company name into a grouping key, or an empty string if the name is missing."""
    normalized = F.trim(F.regexp_replace(F.lower(name), r"[ \t\r\n\xA0]+", " "))
    key = F.regexp_replace(normalized, _LEGAL_FORM_PATTERN, "")
    return F.coalesce(F.nullif(key, F.lit(MISSING.lower())), F.lit(""))


def merge_company_names(staging: DataFrame) -> DataFrame:
    """Group company names that differ only in case, whitespace or legal form.

    Each name variant produces a different business key, so ``spelling_count`` shows where the
    warehouse may contain duplicate postings.
    """
    most_common_name = F.min_by(
        "company_name", F.struct(-F.col("count"), "company_name")
    )
    return (
        staging.groupBy("company_name")
        .count()
        .groupBy(company_key("company_name").alias("company_key"))
        .agg(
            most_common_name.alias("display_name"),
            F.count("*").alias("spelling_count"),
            F.sum("count").alias("job_count"),
        )
        .filter("company_key != ''")
    )


def find_dominant_companies(cards: DataFrame, inverse_support: int = 100) -> DataFrame:
    """Return companies with at least ``1 / inverse_support`` of the cards with a known company.

    The first pass finds frequent items using ``2 * inverse_support`` counters, with no false
    negatives. The second counts only those candidates, so neither pass shuffles the long tail.
    """
    company_names = cards.filter(is_known("company")).select("company")
    (candidates,) = company_names.freqItems(
        ["company"], support=1 / (2 * inverse_support)
    ).first()
    company = F.when(F.col("company").isin(candidates), F.col("company")).alias(
        "company"
    )
    return (
        company_names.groupBy(company)
        .agg(F.count("*").alias("card_estimate"))
        .withColumn("total_cards", F.sum("card_estimate").over(Window.partitionBy()))
        .filter(F.col("company").isNotNull())
        .filter(F.col("card_estimate") * inverse_support >= F.col("total_cards"))
    )
