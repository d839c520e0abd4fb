"""Deduplication of job cards.

These operators use aggregations rather than windows or sorts. Partial aggregation runs before the
shuffle, so a promoted posting that makes up a third of the input is shuffled as one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.postings import coalesce_business_key
from hirelake.schemas import POSTING_FIELDS


def fill_missing_keys(cards: DataFrame) -> DataFrame:
    """Compute ``job_hash`` for cards where it is missing."""
    return cards.withColumn("job_hash", coalesce_business_key())


def keep_first(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
    *aggregates: Column
) -> DataFrame:
    """Return the first row per key, plus any ``aggregates`` computed over all rows with that key."""
    values = F.struct(*(name for name in df.columns if name not in key_columns))
    sort_key = F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
    first_rows = df.groupBy(*key_columns).agg(
        F.min_by(values, sort_key).alias("first"), *aggregates
    )
    return first_rows.select(
        *key_columns, "first.*", *first_rows.columns[len(key_columns) + 1 :]
    )


def first_cards_per_run(cards: DataFrame, *fields: str) -> DataFrame:
    """Return ``run_ts``, ``job_hash`` and the given fields of the first card per run and posting."""
    key_columns = ("run_ts", "job_hash")
    if not fields:
        return fill_missing_keys(cards).select(*key_columns).distinct()
    projected = fill_missing_keys(cards).select(*key_columns, "row_no", *fields)
    return keep_first(projected, key_columns, ["row_no"]).drop("row_no")


def deduplicate_runs(cards: DataFrame) -> DataFrame:
    """Return the full first card per run and posting, with the distinct card count as ``copies``."""
    projected = fill_missing_keys(cards).select("run_ts", "row_no", *POSTING_FIELDS)
    key_columns = ["run_ts", "job_hash"]
    # The distinct count shuffles every card, so compute it separately to avoid shuffling wide rows.
    card_counts = projected.groupBy(key_columns).agg(
        F.count_distinct("row_no").alias("copies")
    )
    return keep_first(projected, key_columns, ["row_no"]).join(card_counts, key_columns)
