"""Upsert job cards into stored postings by business key.

Runs are first collapsed to one row per ``job_hash``, so even a backlog of a thousand runs needs
only one join with the stored table. The join returns only matched and inserted rows, each as a
pair of structs: ``before`` (null for an insert) and ``after``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.postings import is_known
from hirelake.functions.runs import latest_run_sort_key, earliest_run_sort_key
from hirelake.operators.dedup import first_cards_per_run

# New IDs are assigned independently in this many hash buckets, so no task processes all inserts.
ID_BUCKETS = 1 << 14

# Identity columns come from a posting's earliest card; offer columns come from its latest.
IDENTITY_COLUMNS = ("job_title", "company")
OFFER_COLUMNS = ("salary", "skills")

# Takes the stored and incoming rows for a key and returns the new value of each updated field.
MergePolicy = Callable[[Column, Column], dict[str, Column]]


def overwrite(stored: Column, incoming: Column) -> dict[str, Column]:
    """Overwrite the offer and event-time columns, even if the incoming values are null or older."""
    return {
        name: incoming[name] for name in (*OFFER_COLUMNS, "scraped_at", "last_card")
    }


def keep_known(stored: Column, incoming: Column) -> dict[str, Column]:
    """Like :func:`overwrite`, but keep the stored salary or skills if the new value is missing."""
    offer_updates = {
        name: F.when(is_known(incoming[name]), incoming[name]).otherwise(stored[name])
        for name in OFFER_COLUMNS
    }
    return overwrite(stored, incoming) | offer_updates


def newest_wins(stored: Column, incoming: Column) -> dict[str, Column]:
    """Merge :func:`collapse_by_event_time` rows, with the same result for any order or batching.

    ``first_card`` and ``last_card`` track which cards a row's values came from. A row loaded by
    other means has neither: it keeps its identity columns, and its offer columns are overwritten
    by any card that is not older than its ``scraped_at``.
    """
    is_stale = (incoming.scraped_at < stored.scraped_at) | (
        incoming.last_card <= stored.last_card
    )
    has_earlier_card = incoming.first_card < stored.first_card
    offer_updates = {
        name: F.when(is_stale, stored[name]).otherwise(incoming[name])
        for name in (*OFFER_COLUMNS, "scraped_at", "last_card")
    }
    identity_updates = {
        name: F.when(has_earlier_card, incoming[name]).otherwise(stored[name])
        for name in (*IDENTITY_COLUMNS, "first_card")
    }
    return offer_updates | identity_updates


def collapse_runs(cards: DataFrame) -> DataFrame:
    """Collapse keyed ``cards`` into one batch equivalent to applying their runs chronologically."""
    return collapse_by_event_time(cards).drop("first_card", "last_card")


def collapse_runs_ignoring_missing(cards: DataFrame) -> DataFrame:
    """Like :func:`collapse_runs`, but for the :func:`keep_known` policy.

    Each offer column takes its latest non-missing value, falling back to its earliest value.
    """
    earliest = F.min_by(F.struct(*IDENTITY_COLUMNS, *OFFER_COLUMNS), "run_ts")
    last_known = {
        name: F.max_by(name, F.when(is_known(name), F.col("run_ts")))
        for name in OFFER_COLUMNS
    }
    return (
        first_cards_per_run(cards, *IDENTITY_COLUMNS, *OFFER_COLUMNS)
        .groupBy("job_hash")
        .agg(
            *(earliest[name].alias(name) for name in IDENTITY_COLUMNS),
            *(
                F.coalesce(last_known[name], earliest[name]).alias(name)
                for name in OFFER_COLUMNS
            ),
            F.max("run_ts").alias("scraped_at"),
        )
    )


def collapse_by_event_time(cards: DataFrame) -> DataFrame:
    """Return one row per posting with its earliest identity columns and latest offer columns.

    If the cards have an ``object_key``, it breaks ties on run timestamp: the greater key is newer.
    ``job_hash`` must be populated. Identity and offer columns absent from the input are omitted.
    """
    if "object_key" not in cards.columns:
        cards = cards.withColumn("object_key", F.lit(""))
    run_columns = ("run_ts", "object_key")
    identity_columns, offer_columns = (
        [n for n in names if n in cards.columns]
        for names in (IDENTITY_COLUMNS, OFFER_COLUMNS)
    )
    earliest = F.min(
        F.struct(
            earliest_run_sort_key(*run_columns).alias("first_card"), *identity_columns
        )
    )
    latest = F.max(
        F.struct(latest_run_sort_key(*run_columns).alias("last_card"), *offer_columns)
    )
    return (
        cards.groupBy("job_hash")
        .agg(earliest.alias("oldest"), latest.alias("newest"))
        .select("job_hash", "oldest.*", "newest.*")
        .withColumn("scraped_at", F.col("last_card.run_ts"))
    )


def compute_merge_changes(
    stored: DataFrame, incoming: DataFrame, policy: MergePolicy
) -> DataFrame:
    """Return ``before`` and ``after`` structs for each matched or inserted row, using one join."""
    target = stored.select("job_hash", F.struct(*stored.columns).alias("before"))
    source = incoming.select(
        "job_hash", _to_aligned_struct(stored, incoming).alias("incoming")
    )
    before = F.col("before")
    updates = policy(before, F.col("incoming"))
    updated_row = F.struct(
        *(updates.get(name, before[name]).alias(name) for name in stored.columns)
    )
    after = F.when(before.isNull(), F.col("incoming")).otherwise(updated_row)
    return source.join(target, "job_hash", "left").select(
        "before", after.alias("after")
    )


def is_change() -> Column:
    """Return whether a row from :func:`compute_merge_changes` was inserted or modified."""
    return ~F.col("before").eqNullSafe(F.col("after"))


def unmatched_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming rows whose key is not in the stored table."""
    return incoming.join(stored.select("job_hash").distinct(), "job_hash", "left_anti")


def generate_id(
    last_id: int, *key_columns: Column | str, among: Column | None = None
) -> Column:
    """Generate unique surrogate IDs above ``last_id`` for rows with distinct ``key_columns``.

    If ``among`` is given, the rows matching it are numbered separately, and their IDs are unique
    only within that subset. IDs depend only on the set of keys, so task retries assign the same IDs.
    """
    bucket = F.pmod(F.xxhash64(*key_columns), F.lit(ID_BUCKETS))
    window = Window.partitionBy([bucket] if among is None else [bucket, among]).orderBy(
        *key_columns
    )
    row_index = F.row_number().over(window).cast("bigint") - 1
    return F.lit(last_id).cast("bigint") + 1 + row_index * ID_BUCKETS + bucket


def to_signed_deltas(changes: DataFrame) -> DataFrame:
    """Expand changes into rows with a signed ``weight``: -1 for ``before`` and +1 for ``after``."""
    deltas = F.array(
        F.struct(F.col("before").alias("row"), F.lit(-1).alias("weight")),
        F.struct(F.col("after").alias("row"), F.lit(1).alias("weight")),
    )
    return (
        changes.select(F.inline(deltas))
        .filter("row IS NOT NULL")
        .select("row.*", "weight")
    )


def apply_count_deltas(
    counts: DataFrame, deltas: DataFrame, count_column: str
) -> DataFrame:
    """Add signed ``deltas`` to a table of counts, dropping the rows that reach zero."""
    key_columns = [name for name in counts.columns if name != count_column]
    totals = (
        counts.unionByName(deltas)
        .groupBy(*key_columns)
        .agg(F.sum(count_column).alias(count_column))
    )
    return totals.filter(F.col(count_column) != 0)


def _to_aligned_struct(stored: DataFrame, df: DataFrame) -> Column:
    """Build a struct from ``df`` with the fields of ``stored``, filling missing columns with null."""
    available_columns = set(df.columns)
    return F.struct(
        *(
            (
                F.col(field.name)
                if field.name in available_columns
                else F.lit(None).cast(field.dataType).alias(field.name)
            )
            for field in stored.schema
        )
    )
