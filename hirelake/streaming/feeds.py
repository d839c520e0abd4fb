"""Monitoring feeds for crawl health, new postings and advertised salary changes."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelake.functions import salary
from hirelake.operators.dedup import keep_first, fill_missing_keys
from hirelake.operators.joins import prepare_lookup
from hirelake.operators.merge import unmatched_rows
from hirelake.plans.models import with_classes
from hirelake.schemas import MISSING
from hirelake.session import configured, run_concurrently
from hirelake.sources.pages import card_fields, parse_pages
from hirelake.sources.scratch import checkpoint
from hirelake.sources.store import TOMBSTONE, Draft, TableStore
from hirelake.streaming.increments import start_stream, union_with_stored

CRAWL_HEALTH = "crawl_health"
NEW_POSTINGS = "new_postings"
SALARY_CHANGES = "salary_changes"

_OLDEST_CARDS = "oldest_new_cards"
_OBSERVED_SALARIES = "sighted_salaries"


def start_crawl_health_stream(
    pages: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain daily counts of failed pages, empty pages and cards with missing fields.

    Empty pages suggest a blocked crawler; a rise in missing fields suggests a markup change.
    """

    def count_missing(field: str) -> Column:
        incomplete_cards = F.filter(
            "cards", lambda card: card_fields(card)[field] == MISSING
        )
        return F.sum(F.size(incomplete_cards)).alias(f"no_{field}")

    daily_metrics = (
        parse_pages(pages)
        .groupBy(F.col("run_ts").cast("date").alias("run_date"))
        .agg(
            F.count("*").alias("page_count"),
            F.count_if("failed").alias("failed_pages"),
            F.count_if(~F.col("failed") & (F.size("cards") == 0)).alias("empty_pages"),
            F.sum(F.size("cards")).alias("card_count"),
            *map(count_missing, ("company", "salary", "skills")),
        )
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.upsert(CRAWL_HEALTH, batch_df, key=["run_date"])

    # A query keeps the config it starts with. State here is one row per date and only partial sums
    # are shuffled, so use few partitions to avoid the overhead of a state store for each one.
    with configured(pages.sparkSession, {"spark.sql.shuffle.partitions": "2"}):
        return start_stream(daily_metrics, store, CRAWL_HEALTH, process_batch, every)


def start_new_postings_stream(
    cards: DataFrame, postings: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain a feed of postings not in ``postings``, deduplicated to each one's earliest card.

    A late-arriving run with an earlier card updates the entry. Nothing is stored for postings
    already in the warehouse, and there is no streaming state.
    """
    fields = ("job_title", "company", "salary")
    key = ["job_hash"]
    order_by = ["run_ts", "row_no"]

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        projected = fill_missing_keys(batch_df).select(*key, *order_by, *fields)
        incoming = prepare_lookup(keep_first(projected, key, order_by), "job_hash")
        unmatched = replace(
            incoming, rows=unmatched_rows(incoming.mentioned(postings), incoming.rows)
        )
        earliest = keep_first(
            union_with_stored(draft, _OLDEST_CARDS, unmatched),
            key,
            [*order_by, "is_new"],
        )
        updates = checkpoint(earliest.filter("is_new").drop("is_new"))
        entries = with_classes(updates, "job_title").select(
            "job_hash",
            F.col("run_ts").alias("first_seen"),
            *fields,
            "job_role",
            "job_level",
        )
        run_concurrently(
            draft.spark,
            lambda: draft.upsert(_OLDEST_CARDS, updates, key, bucket_by="job_hash"),
            lambda: draft.upsert(NEW_POSTINGS, entries, key, bucket_by="job_hash"),
        )

    return start_stream(cards, store, NEW_POSTINGS, process_batch, every)


def follow_salary_changes(
    cards: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Record each observation whose parsed salary differs from the posting's last stated salary.

    Runs can arrive out of order, so every observed salary is stored and a posting's changes are
    recomputed starting from its earliest observation in the micro-batch.
    """
    key = ["job_hash", "run_ts"]

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        projected = fill_missing_keys(batch_df).select(*key, "row_no", "salary")
        incoming = prepare_lookup(keep_first(projected, key, ["row_no"]), "job_hash")
        combined = union_with_stored(draft, _OBSERVED_SALARIES, incoming)
        source_flags = F.max("is_new").alias("arrived"), (~F.min("is_new")).alias(
            "was_known"
        )
        observations = checkpoint(keep_first(combined, key, ["row_no"], *source_flags))
        updates = observations.filter("arrived").select(projected.columns)
        run_concurrently(
            draft.spark,
            lambda: draft.upsert(_OBSERVED_SALARIES, updates, key),
            lambda: draft.upsert(
                SALARY_CHANGES,
                _salary_change_updates(observations),
                ["job_hash", "changed_at"],
            ),
        )

    return start_stream(cards, store, SALARY_CHANGES, process_batch, every)


def _salary_change_updates(observations: DataFrame) -> DataFrame:
    """Return the salary changes at or after each posting's earliest incoming observation.

    Previously stored observations in that range that are not changes produce tombstones.
    """
    posting_window = Window.partitionBy("job_hash").orderBy("run_ts")
    preceding_window = posting_window.rowsBetween(Window.unboundedPreceding, -1)
    low = salary.min_estimate(F.col("salary"))
    high = salary.max_estimate(F.col("salary"))
    old, new = F.col("old"), F.col("new")
    is_change = old.isNotNull() & new.isNotNull() & ~old.eqNullSafe(new)
    return (
        observations.withColumn("new", F.when(low.isNotNull(), F.array(low, high)))
        .withColumn("old", F.last("new", ignorenulls=True).over(preceding_window))
        .withColumn("is_affected", F.max("arrived").over(posting_window))
        .filter(F.col("is_affected") & (is_change | F.col("was_known")))
        .select(
            "job_hash",
            F.col("run_ts").alias("changed_at"),
            old[0].alias("old_min"),
            old[1].alias("old_max"),
            new[0].alias("new_min"),
            new[1].alias("new_max"),
            (~is_change).alias(TOMBSTONE),
        )
    )
