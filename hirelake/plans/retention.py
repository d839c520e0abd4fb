"""Retention for the postings table: archive stale postings and restore them when relisted.

The table and archive are separate stores, so a move takes two commits: copy, then delete. A failure
between them loses no data but leaves rows in both stores. The next run detects the in-progress
flag in the archive's commit metadata and removes the duplicates before doing anything else.
"""

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.joins import prepare_lookup
from hirelake.plans import loads
from hirelake.plans.postings import POSTINGS, PostingsTable, replace_postings
from hirelake.plans.publishing import build_models
from hirelake.schemas import POSTING_COLUMNS
from hirelake.sources.scratch import materialize_with_count, materialize
from hirelake.sources.store import TOMBSTONE, TableStore

RETENTION = timedelta(days=30)

# Retired postings (in the archive store) and all ids ever restored (in the postings store).
RETIRED = "retired_jobs"
RESTORED_IDS = "restored_ids"

_MOVE_IN_PROGRESS = "moving"


@dataclass(frozen=True)
class RetentionResult:
    """Counts of archived and restored rows, and the load result if cards were loaded."""

    retired: int
    restored: int
    load: loads.RunLoad | None


def load_and_retire(
    cards: DataFrame | None,
    table: PostingsTable,
    archive: TableStore,
    mart_store: TableStore,
    retention: timedelta = RETENTION,
) -> RetentionResult:
    """Archive stale rows before and after merging any ``cards``; rebuild marts from active rows.

    A row is stale if its ``scraped_at`` is more than ``retention`` before the table's latest; rows
    with a null timestamp never are. Relisted postings are restored first so the merge matches them.
    """
    _recover_interrupted_move(table, archive)
    retired_count = _retire_stale_postings(table, archive, retention)
    restored_count = 0
    load = None
    if cards is not None:
        restored_count = _restore_postings(cards, table, archive)
        load = loads.load_runs(cards, table)
        retired_count += _retire_stale_postings(table, archive, retention)
    build_models(table.read(), mart_store)
    result = RetentionResult(retired_count, restored_count, load)
    logging.getLogger(__name__).info("%s", result)
    return result


def all_postings(table: PostingsTable, archive: TableStore) -> DataFrame:
    """Return active and archived postings with ``stored_in`` and ``was_restored`` columns."""
    snapshot = table.store.draft()
    postings = table.read().withColumn("stored_in", F.lit("active"))
    if RETIRED in archive.draft():
        postings = postings.union(
            archive.read(RETIRED).select(*POSTING_COLUMNS, F.lit("archive"))
        )
    if RESTORED_IDS not in snapshot:
        return postings.withColumn("was_restored", F.lit(False))
    restored_ids = snapshot.read(RESTORED_IDS).withColumn("was_restored", F.lit(True))
    return postings.join(restored_ids, "id", "left").fillna(False, "was_restored")


def _retire_stale_postings(
    table: PostingsTable, archive: TableStore, retention: timedelta
) -> int:
    draft = table.store.draft()
    postings = draft.read(POSTINGS)
    age = postings.agg(F.max("scraped_at")).scalar() - F.col("scraped_at")
    is_stale = (age > F.lit(retention)).eqNullSafe(True)
    stale_postings, count = materialize_with_count(
        materialize, postings.filter(is_stale)
    )
    if count:
        _commit_archive(archive, stale_postings, moving=True)
        replace_postings(draft, postings.filter(~is_stale))
        draft.commit()
        _commit_archive(archive, None, moving=False)
    return count


def _restore_postings(
    cards: DataFrame, table: PostingsTable, archive: TableStore
) -> int:
    archive_snapshot = archive.draft()
    draft = table.store.draft()
    if RETIRED not in archive_snapshot:
        return 0
    accepted = loads.accepted_cards(cards, materialize(loads.run_journal(cards)))
    lookup = prepare_lookup(accepted.select("job_hash").distinct(), "job_hash")
    relisted = archive_snapshot.read(RETIRED, only=lookup.mentioned).join(
        lookup.rows, "job_hash", "left_semi"
    )
    relisted, count = materialize_with_count(materialize, relisted)
    if count:
        _commit_archive(archive, None, moving=True)
        replace_postings(draft, draft.read(POSTINGS).unionByName(relisted))
        draft.upsert(RESTORED_IDS, relisted.select("id"), key=["id"])
        draft.commit()
        _commit_archive(
            archive, relisted.withColumn(TOMBSTONE, F.lit(True)), moving=False
        )
    return count


def _recover_interrupted_move(table: PostingsTable, archive: TableStore) -> None:
    """After an interrupted move, delete archived rows that are also in the active table."""
    archive_snapshot = archive.draft()
    if archive_snapshot.marks.get(_MOVE_IN_PROGRESS):
        duplicates = archive_snapshot.read(RETIRED).join(
            table.read(), "id", "left_semi"
        )
        _commit_archive(
            archive, duplicates.withColumn(TOMBSTONE, F.lit(True)), moving=False
        )


def _commit_archive(
    archive: TableStore, changes: DataFrame | None, moving: bool
) -> None:
    draft = archive.draft()
    if changes is not None:
        draft.upsert(RETIRED, changes, key=["id"])
    draft.marks[_MOVE_IN_PROGRESS] = moving
    draft.commit()
