"""Test that streaming results match batch results regardless of arrival order."""

import random
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from hirelake.plans.models import SALARY_MART, SKILL_MART
from hirelake.plans.trial import with_original_ids
from hirelake.sources.archive import archive_cards
from hirelake.sources.store import Draft
from hirelake.sources.tables import stream_parquet
from hirelake.streaming import feeds, ingest, marts
from tests.crashes import fail_once
from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    assert_rows,
    make_card,
    day,
    create_df,
    make_listing_page,
    make_posting,
    write_tables,
)

EXISTING_POSTINGS = [
    make_posting(1, "a", at=day(99)),
    make_posting(2, "a"),
    make_posting(5, "b", at=day(6)),
    make_posting(7, None),
]


def generate_shuffled_cards():
    """Generate many shuffled cards for a few postings, so runs and their duplicates span micro-batches."""
    rng = random.Random(3)
    cards = [
        make_card(
            run,
            row_no,
            rng.choice([*"abcdefghijkl", None]),
            rng.choice(["Senior PHP Dev", "iOS Intern", "Tester", None]),
            salary=rng.choice([None, "N/A", "1", "1 - 5", "2 - 900", "-7", "8" * 101]),
            skills=rng.choice([None, "N/A", "Go", "Go, C", f"Only{run}"]),
        )
        for run in (0, 1, 6, 7, 13, 14, 17, 25)
        for row_no in range(12)
    ]
    cards += cards[::5]
    rng.shuffle(cards)
    return cards


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that writes rows to a new file and returns a stream over its directory."""
    input_dir = tmp_path / "inbox"
    file_counter = count()
    input_dir.mkdir()

    def add_batch(rows, table_name="scraped_jobs"):
        if rows:
            pq.write_table(to_arrow_table(table_name, rows), input_dir / "_uploading")
            (input_dir / "_uploading").rename(
                input_dir / f"{next(file_counter)}.parquet"
            )
        return stream_parquet(spark, str(input_dir), table_name)

    return add_batch


def run_with_crashes(
    start_query, add_batch, rows, monkeypatch, table_name="scraped_jobs"
):
    """Stream rows in three batches, injecting one failure before a commit and one right after a commit."""
    start_query(add_batch(rows[0::3], table_name)).awaitTermination()
    for batch, after_commit in ((rows[1::3], False), (rows[2::3], True)):
        fail_once(monkeypatch, Draft, "commit", after_commit)
        with pytest.raises(StreamingQueryException, match="ConnectionError"):
            start_query(add_batch(batch, table_name)).awaitTermination()
    start_query(add_batch([], table_name)).awaitTermination()


def test_card_ingest_handles_out_of_order_data_and_crashes(
    spark, arrive, table, tmp_path, monkeypatch
):
    cards = generate_shuffled_cards()
    table.create(create_df(spark, "raw_jobs", EXISTING_POSTINGS))
    run_with_crashes(
        lambda stream: ingest.ingest_cards(stream, table), arrive, cards, monkeypatch
    )

    folder = write_tables(tmp_path, scraped_jobs=cards, raw_jobs=EXISTING_POSTINGS)
    assert_matches_sql(with_original_ids(table).drop("id"), folder, "cards_ingested")
    overlong_cards = {card for card in cards if len(card[5] or "") > 100}
    assert_rows(table.store.read(ingest.OVERLONG_CARDS), overlong_cards)
    early_keys, final_keys = (
        {row[:2] for row in table.read(version).collect()} for version in (2, 4)
    )
    assert early_keys <= final_keys and len(dict(final_keys)) == len(final_keys)


def test_crawl_health_counts_each_page_exactly_once(arrive, store, monkeypatch):
    pages = [
        (day(1), 1, "u", 200, make_listing_page("a", "b", salary="N/A")),
        (day(0), 1, "u", 403, make_listing_page("a")),
        (day(1), 2, "u", 200, ""),
        (day(1.5), 1, "u", 200, "<h3 class=imt-3>a</h3><a class=itag>Go</a>"),
        (day(1.5), 2, "u", None, None),
    ]
    run_with_crashes(
        lambda s: feeds.start_crawl_health_stream(s, store),
        arrive,
        pages,
        monkeypatch,
        "crawl_pages",
    )
    assert_rows(
        store.read(feeds.CRAWL_HEALTH),
        [(day(0).date(), 1, 1, 0, 0, 0, 0, 0), (day(1).date(), 4, 1, 1, 3, 1, 3, 2)],
    )


def test_late_arriving_run_updates_salary_change_timestamp(arrive, store):
    def process_cards(*cards):
        feeds.follow_salary_changes(arrive(cards), store).awaitTermination()
        return store.read(feeds.SALARY_CHANGES).select(
            "changed_at", "old_min", "new_min"
        )

    assert_rows(
        process_cards(
            make_card(0, 1, "a", salary="1"), make_card(2, 1, "a", salary="2")
        ),
        [(day(2), 1, 2)],
    )
    assert_rows(process_cards(make_card(1, 5, "a", salary="2")), [(day(1), 1, 2)])
    assert_rows(
        process_cards(make_card(1, 4, "a", salary="Negotiable")), [(day(2), 1, 2)]
    )


def test_query_with_trigger_interval_keeps_running(arrive, store):
    query = marts.follow_skill_mart(arrive([]), store, every="100 milliseconds")
    try:
        for run, skill in enumerate(["Go", "Zig"]):
            arrive([make_card(run, 1, "a", skills=skill)])
            # The first call can return after a directory listing that began before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_rows(store.read(SKILL_MART), [(skill, 1)])
    finally:
        query.stop()


@pytest.mark.parametrize("rows_per_file", [2, 100])
def test_run_deduplication_keeps_first_card_regardless_of_file_split(
    spark, table, tmp_path, rows_per_file
):
    cards = [
        make_card(0, n, "ab"[n % 4 > 0], f"Title {n}", salary=str(n)) for n in range(5)
    ]
    archive_cards(
        create_df(spark, "scraped_jobs", cards), str(tmp_path / "lake"), rows_per_file
    )
    ingest.ingest_lake(str(tmp_path / "lake"), table.create(), max_files=2)
    assert_rows(
        table.read().select("job_title", "salary"), [("Title 0", "0"), ("Title 1", "1")]
    )
