"""Test archiving and restoring stale postings."""

from itertools import count

import pytest

from hirelake.plans import queries, retention
from hirelake.plans.models import SKILL_MART
from hirelake.sources.store import Draft, TableStore
from tests.support import assert_rows, make_card, day, create_df, make_posting

EXISTING_POSTINGS = [
    make_posting(1, "latest", skills="Go", at=day(40)),
    make_posting(2, "twins", "Stale twin", at=day(9)),
    make_posting(3, "twins", "Twin at the limit", at=day(10)),
    make_posting(4, "timeless"),
    make_posting(9, "gone", skills="Cobol", at=day(0)),
]
CARDS = [
    make_card(45, 1, "twins"),
    make_card(45, 2, "new"),
    make_card(46, 1, "gone", salary="9" * 101),
]


@pytest.mark.parametrize(
    "failing_commit", [2, 6], ids=["while retiring", "while restoring"]
)
def test_retry_after_interrupted_move_does_not_lose_or_duplicate_rows(
    spark, table, store, tmp_path, monkeypatch, failing_commit
):
    table.create(create_df(spark, "raw_jobs", EXISTING_POSTINGS))
    mart_store = TableStore(spark, str(tmp_path / "marts"))
    original_commit = Draft.commit
    commit_counter = count(1)

    def flaky_commit(draft):
        if next(commit_counter) == failing_commit:
            raise ConnectionError("a failure made up for the test")
        original_commit(draft)

    monkeypatch.setattr(Draft, "commit", flaky_commit)
    with pytest.raises(ConnectionError):
        retention.load_and_retire(
            create_df(spark, "scraped_jobs", CARDS), table, store, mart_store
        )
    assert table.read().join(store.read(retention.RETIRED), "id").count()
    retention.load_and_retire(
        create_df(spark, "scraped_jobs", CARDS), table, store, mart_store
    )

    postings_df = retention.all_postings(table, store)
    assert_rows(
        postings_df.selectExpr(
            "least(id, 10)", "job_title", "stored_in", "was_restored"
        ),
        [
            (1, "Dev", "active", False),
            (2, "Stale twin", "active", True),
            (3, "Twin at the limit", "active", False),
            (4, "Dev", "active", False),
            (9, "Dev", "archive", False),
            (10, "Dev", "active", False),
        ],
    )
    assert_rows(mart_store.read(SKILL_MART), [("Go", 1)])
