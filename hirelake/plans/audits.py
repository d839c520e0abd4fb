"""Row-level audits that find postings and cards needing review or repair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.postings import (
    business_key,
    coalesce_business_key,
    exceeds_length_limit,
    fill_missing,
)
from hirelake.operators.checks import find_duplicate_values
from hirelake.operators.joins import join_totals
from hirelake.schemas import LENGTH_LIMITS
from hirelake.sources.scratch import materialize


def card_keys(cards: DataFrame) -> DataFrame:
    """Return each card's business key, flagging keys that were missing and had to be computed."""
    was_missing = F.col("job_hash").isNull().alias("was_missing")
    return cards.select(
        "run_ts", "row_no", coalesce_business_key().alias("job_hash"), was_missing
    ).distinct()


def failing_postings(postings: DataFrame) -> DataFrame:
    """Return one row per posting and failed staging check."""
    failed_checks = F.array(
        F.when(F.col("job_hash").isNull(), "job_hash_not_null"),
        F.when(F.col("untitled"), "title_not_null"),
        F.when(F.col("copies").isNotNull(), "job_hash_unique"),
    )
    keys = postings.select(
        F.col("id").alias("job_id"),
        "job_hash",
        F.col("job_title").isNull().alias("untitled"),
    )
    return (
        join_totals(keys, find_duplicate_values(keys, "job_hash"), "job_hash")
        .select(
            "job_id", F.explode(failed_checks).alias("check_name"), "job_hash", "copies"
        )
        .filter(F.col("check_name").isNotNull())
        .withColumn(
            "copies", F.when(F.col("check_name") == "job_hash_unique", F.col("copies"))
        )
    )


def valid_postings(postings: DataFrame) -> DataFrame:
    """Return the postings that pass every check in :func:`failing_postings`."""
    duplicate_keys = materialize(find_duplicate_values(postings, "job_hash"))
    non_null = postings.dropna(subset=["job_hash", "job_title"])
    return non_null.join(duplicate_keys, "job_hash", "left_anti").select(
        postings.columns
    )


def overlong_values(cards: DataFrame) -> DataFrame:
    """Return one row per card and column whose value exceeds the warehouse length limit."""
    lengths = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.length(name).alias("char_count"),
            F.lit(limit).alias("char_limit"),
        )
        for name, limit in LENGTH_LIMITS.items()
    )
    return (
        cards.filter(exceeds_length_limit())
        .select("run_ts", "row_no", F.inline(F.array(*lengths)))
        .filter("char_count > char_limit")
        .distinct()
    )


def find_invalid_keys(cards: DataFrame) -> DataFrame:
    """Find keys that do not match their title and company, or that collide across postings."""
    distinct_keys = materialize(
        cards.filter(F.col("job_hash").isNotNull())
        .select(
            "job_hash",
            *(fill_missing(name).alias(name) for name in ("job_title", "company"))
        )
        .distinct()
    )
    return (
        join_totals(
            distinct_keys, find_duplicate_values(distinct_keys, "job_hash"), "job_hash"
        )
        .withColumn("expected_hash", business_key())
        .withColumn("mismatched", F.col("job_hash") != F.col("expected_hash"))
        .withColumn("collides", F.col("copies").isNotNull())
        .filter("mismatched OR collides")
        .drop("copies")
    )
