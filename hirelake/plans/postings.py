"""The stored postings table: the current state that every load merges into."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators import merge
from hirelake.operators.dedup import fill_missing_keys
from hirelake.operators.joins import prepare_lookup
from hirelake.schemas import POSTING_COLUMNS, TABLE_SCHEMAS
from hirelake.session import run_concurrently
from hirelake.sources.scratch import checkpoint, materialize_with_metric
from hirelake.sources.store import Draft, TableStore
from hirelake.sources.tables import empty_dataframe

POSTINGS = "raw_jobs"
CHANGES = "changes"

# The source cards for each posting's values. Stored with the posting but hidden from readers.
_PROVENANCE_COLUMNS = {
    "first_card": "struct<run_ts: timestamp_ntz, object_key: string, row_no: bigint>",
    "last_card": "struct<run_ts: timestamp_ntz, object_key: string, row_priority: bigint>",
}

_LAST_ID = "last_id"
_CHANGES_KEPT_SINCE = "changes_kept_since"


@dataclass(frozen=True)
class MergeCounts:
    """Counts of postings received, postings inserted and existing rows updated by a merge."""

    received: int
    inserted: int
    changed: int


class PostingsTable:
    """The postings table at a given location, with its load journals and quarantine tables."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.store = TableStore(spark, location)

    def create(
        self, df: DataFrame | None = None, keep_changes: bool = False
    ) -> "PostingsTable":
        """Create the table, empty or from existing postings. It must not already exist.

        With ``keep_changes``, every merge also writes to the change feed for :func:`changes_since`.
        """
        draft = self.store.draft()
        if POSTINGS in draft:
            raise FileExistsError(f"{self.store.folder.uri} already holds postings")
        if keep_changes:
            draft.marks[_CHANGES_KEPT_SINCE] = draft.version
        df = empty_dataframe(self.spark, TABLE_SCHEMAS[POSTINGS]) if df is None else df
        replace_postings(draft, df.select(*POSTING_COLUMNS))
        draft.commit()
        return self

    def create_if_absent(self) -> "PostingsTable":
        return self if POSTINGS in self.store.draft() else self.create()

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current postings, or the snapshot at an earlier store ``version``."""
        return self.store.draft(version).read(POSTINGS).select(*POSTING_COLUMNS)

    def repair_keys(self) -> None:
        """Rewrite the table with one row per business key; see :func:`deduplicate_postings`."""
        draft = self.store.draft()
        replace_postings(draft, deduplicate_postings(draft.read(POSTINGS)))
        draft.commit()


def merge_postings(
    draft: Draft, incoming: DataFrame, policy: merge.MergePolicy
) -> MergeCounts:
    """Upsert one row per ``job_hash`` into the draft's postings, writing only the incoming keys.

    Matched rows keep their id; unmatched rows are inserted with ids above any assigned so far. The
    merge is idempotent: repeating it with the same rows changes nothing and writes nothing.
    """
    lookup = prepare_lookup(incoming, "job_hash")
    is_insert = F.isnull("before")
    merged = merge.compute_merge_changes(
        draft.read(POSTINGS, only=lookup.mentioned), lookup.rows, policy
    )
    new_id = merge.generate_id(
        get_last_id(draft), "after.job_hash", "before.id", among=is_insert
    )
    after_with_id = F.col("after").withField("id", F.coalesce("before.id", "fresh_id"))
    merged, (inserted, changed, max_id) = materialize_with_metric(
        checkpoint,
        merged.withColumn("fresh_id", new_id).select(
            "before", after_with_id.alias("after")
        ),
        F.struct(
            F.count_if(is_insert), F.count_if(merge.is_change()), F.max("after.id")
        ),
    )
    if _CHANGES_KEPT_SINCE in draft.marks:
        draft.append(
            CHANGES,
            _build_change_feed(merged).withColumn("version", F.lit(draft.version + 1)),
        )
    if changed:
        draft.upsert(
            POSTINGS, merged.select("after.*"), key=["id"], bucket_by="job_hash"
        )
    _advance_last_id(draft, max_id)
    return MergeCounts(lookup.count, inserted, changed - inserted)


def replace_postings(draft: Draft, df: DataFrame) -> None:
    """Overwrite the draft's postings with ``df``. Previously assigned ids are never reused."""
    provenance = (
        name if name in df.columns else F.lit(None).cast(data_type).alias(name)
        for name, data_type in _PROVENANCE_COLUMNS.items()
    )
    postings = df.select(*POSTING_COLUMNS, *provenance)
    _, max_id = run_concurrently(
        draft.spark,
        lambda: draft.replace(POSTINGS, postings, bucket_by="job_hash"),
        lambda: df.agg(F.max("id")).first()[0],
    )
    _advance_last_id(draft, max_id)
    if _CHANGES_KEPT_SINCE in draft.marks:
        draft.marks[_CHANGES_KEPT_SINCE] = draft.version + 1


def get_last_id(draft: Draft) -> int:
    """Return the id high-water mark. New postings are assigned ids above it."""
    return draft.marks.get(_LAST_ID, 0)


def changes_since(draft: Draft, version: int) -> DataFrame | None:
    """Return one row per insert, or update to salary or skills, merged after ``version``.

    Returns ``None`` if the change feed does not cover that range; the consumer must then do a
    full refresh.
    """
    if CHANGES not in draft or version < draft.marks[_CHANGES_KEPT_SINCE]:
        return None
    return draft.read(CHANGES).filter(F.col("version") > version)


def deduplicate_postings(postings: DataFrame) -> DataFrame:
    """Fill missing keys and deduplicate by key, following the same rules as a merge.

    The id and identity columns come from the row with the lowest id, and the offer columns from
    the most recently scraped row. ``merged_rows`` is the number of input rows for the key.
    """
    first = F.min_by(F.struct("id", *merge.IDENTITY_COLUMNS), "id")
    last = F.max_by(
        F.struct(*merge.OFFER_COLUMNS, "scraped_at"), F.struct("scraped_at", "id")
    )
    return (
        fill_missing_keys(postings)
        .groupBy("job_hash")
        .agg(
            first.alias("first"), last.alias("last"), F.count("*").alias("merged_rows")
        )
        .select("job_hash", "first.*", "last.*", "merged_rows")
        .select(*POSTING_COLUMNS, "merged_rows")
    )


def _advance_last_id(draft: Draft, max_written_id: int | None) -> None:
    draft.marks[_LAST_ID] = max(get_last_id(draft), max_written_id or 0)


def _build_change_feed(changes: DataFrame) -> DataFrame:
    before, after = F.col("before"), F.col("after")
    same_offer = before.salary.eqNullSafe(after.salary) & before.skills.eqNullSafe(
        after.skills
    )
    return changes.filter(before.isNull() | ~same_offer).select(
        before.id.alias("old_id"),
        after.job_hash.alias("job_hash"),
        F.when(before.isNull(), "insert").otherwise("update").alias("change_type"),
        before.salary.alias("old_salary"),
        after.salary.alias("new_salary"),
        before.skills.alias("old_skills"),
        after.skills.alias("new_skills"),
        after.scraped_at.alias("scraped_at"),
    )
