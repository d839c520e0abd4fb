"""Data marts maintained incrementally from a stream of cards.

Each job stores per-posting state. A micro-batch looks up only the postings it contains, retracts
their previous contributions and adds their current ones. The marts never need a full refresh, and
the state and mart are updated in a single commit.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelake.operators import merge
from hirelake.operators.dedup import fill_missing_keys
from hirelake.operators.joins import prepare_lookup
from hirelake.plans import models
from hirelake.plans.publishing import skill_deltas
from hirelake.session import run_concurrently
from hirelake.sources.scratch import checkpoint
from hirelake.sources.store import Draft, TableStore
from hirelake.streaming.increments import start_stream, union_with_stored, read_or_empty

ROLE_DEMAND = "rolling_role_demand"

_CURRENT_SKILLS = "current_skills"
_CURRENT_SALARIES = "current_salaries"
_OFFER_COUNTS = "offer_counts"
_ROLE_DAYS = "role_days"


def follow_skill_mart(
    cards: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain ``fct_skills`` using the skills on each posting's latest card."""

    def update_mart(draft: Draft, deltas: DataFrame) -> None:
        _update_counts(draft, models.SKILL_MART, skill_deltas(deltas))

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        _update_posting_state(draft, _CURRENT_SKILLS, batch_df, ["skills"], update_mart)

    return start_stream(cards, store, "skill_mart", process_batch, every)


def follow_salary_mart(
    cards: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain the salary mart using each posting's earliest title and latest salary.

    A max aggregate does not support retractions, so the job stores posting counts per distinct
    offer and derives the mart from them.
    """

    def update_mart(draft: Draft, deltas: DataFrame) -> None:
        offer_deltas = models.with_classes(deltas, "job_title").select(
            *models.CATEGORY_COLUMNS,
            *models.parse_salary_estimates(F.col("salary")),
            F.col("weight").cast("bigint").alias("job_count"),
        )
        _update_counts(draft, _OFFER_COUNTS, offer_deltas)
        draft.replace(
            models.SALARY_MART,
            models.build_weighted_salary_mart(draft.read(_OFFER_COUNTS)),
        )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        _update_posting_state(
            draft, _CURRENT_SALARIES, batch_df, ["job_title", "salary"], update_mart
        )

    return start_stream(cards, store, "salary_mart", process_batch, every)


def follow_role_demand(
    cards: DataFrame, store: TableStore, every: str | None = None, days: int = 7
) -> StreamingQuery:
    """Maintain exact distinct posting counts per role over sliding windows of ``days`` days."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        role_days = models.with_classes(
            fill_missing_keys(batch_df), "job_title"
        ).select("job_hash", "job_role", F.col("run_ts").cast("date").alias("day"))
        incoming = prepare_lookup(role_days.distinct(), "job_hash")
        added = checkpoint(
            _added_periods(union_with_stored(draft, _ROLE_DAYS, incoming), days)
        )
        deltas = (
            added.filter("first_period <= last_period")
            .groupBy("job_role", "first_period", "last_period")
            .agg(F.count("*").alias("job_count"))
            .withColumn(
                "period_start", F.explode(F.sequence("first_period", "last_period"))
            )
            .select("period_start", "job_role", "job_count")
        )
        run_concurrently(
            draft.spark,
            lambda: draft.append(
                _ROLE_DAYS, added.select(role_days.columns), bucket_by="job_hash"
            ),
            lambda: _update_counts(draft, ROLE_DEMAND, deltas),
        )

    return start_stream(cards, store, "role_demand", process_batch, every)


def _update_posting_state(
    draft: Draft,
    state_table: str,
    cards: DataFrame,
    fields: list[str],
    update_mart: Callable[[Draft, DataFrame], None],
) -> None:
    """Merge the cards' ``fields`` into ``state_table``; pass signed deltas to ``update_mart``."""
    projected = fill_missing_keys(cards).select("run_ts", "row_no", "job_hash", *fields)
    incoming = prepare_lookup(merge.collapse_by_event_time(projected), "job_hash")
    stored = read_or_empty(draft, state_table, incoming.rows, incoming.mentioned)
    merged = merge.compute_merge_changes(stored, incoming.rows, merge.newest_wins)
    changes = checkpoint(merged.filter(merge.is_change()))
    run_concurrently(
        draft.spark,
        lambda: draft.upsert(
            state_table, changes.select("after.*"), ["job_hash"], bucket_by="job_hash"
        ),
        lambda: update_mart(draft, merge.to_signed_deltas(changes)),
    )


def _update_counts(draft: Draft, name: str, deltas: DataFrame) -> None:
    draft.replace(
        name,
        merge.apply_count_deltas(
            read_or_empty(draft, name, deltas), deltas, "job_count"
        ),
    )


def _added_periods(role_days: DataFrame, days: int) -> DataFrame:
    """Return each posting's new days, with the range of start dates of the periods they add.

    A period is attributed to the posting's earliest day within it, and is new only if it contains
    none of the posting's previously stored days.
    """
    posting_window = Window.partitionBy("job_hash", "job_role")
    stored_day = F.when(~F.col("is_new"), F.col("day"))
    adjacent_days = {
        "previous": F.lag("day").over(posting_window.orderBy("day", "is_new")),
        "next_known": F.min(stored_day).over(posting_window.orderBy(F.desc("day"))),
    }
    period_bounds = {
        "first_period": F.greatest(
            F.date_sub("day", days - 1), F.date_add("previous", 1)
        ),
        "last_period": F.least("day", F.date_sub("next_known", days)),
    }
    added = role_days.withColumns(adjacent_days).filter(
        "is_new AND day IS DISTINCT FROM previous"
    )
    return added.withColumns(period_bounds)
