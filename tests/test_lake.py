"""Tests for reading and writing the CSV lake. All files are synthetic, including corrupt ones."""

import csv
import io
import random
import tracemalloc
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelake.plans import lake_care, queries
from hirelake.sources import archive, lake
from hirelake.sources.files import Folder
from hirelake.sources.records import RECORDS_PER_PART, split_file
from hirelake.sources.tables import read_table
from tests.support import (
    assert_rows,
    make_card,
    day,
    create_df,
    parametrize_input_tables,
)


def split_records(body: bytes) -> dict:
    """Parse CSV bytes and return the file status and all records, header first."""
    parts = list(split_file(lambda: io.BytesIO(body)))
    records = [record for part in parts for record in part.get("records", [])]
    return {"status": parts[0]["status"], "records": [parts[0].get("header"), *records]}


@pytest.mark.parametrize(
    ("body", "status"),
    [
        (b"a,b\n\xff", "bad_encoding"),
        ("a,b".encode("utf-16"), "bad_encoding"),
        (b"\xef", "bad_encoding"),
        (b"", "empty"),
        (b"\xef\xbb\xbf\r\n\n", "empty"),
        (b'a\n"b', "open_quote"),
        (b'a\n1,2\n"b""', "open_quote"),
        (b'a\n"\nend', "open_quote"),
        (b"a,b\n1,2,", "surplus_fields"),
        (b"a,b", "ok"),
        (b"end", "ok"),
        (b'a,b\r1\r\n\r\nx"y,\\', "ok"),
    ],
)
def test_file_status(body, status):
    assert split_records(body)["status"] == status


def test_fields_have_no_size_limit():
    assert split_records(b"a\n" + b"x" * 1_000_000)["records"][1] == ["x" * 1_000_000]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.text('a,"\r\n\\ é'), min_size=2, max_size=2), min_size=1))
def test_csv_records_round_trip(records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert split_records(buffer.getvalue().encode()) == {
        "status": "ok",
        "records": records,
    }


def test_large_file_is_split_in_bounded_memory(tmp_path):
    csv_path = tmp_path / "large.csv"
    csv_path.write_text("a,b\n" + "".join(f"{n},{'x' * 200}\n" for n in range(100_000)))
    tracemalloc.start()
    parts = split_file(lambda: csv_path.open("rb"))
    part_offsets = [(part["rows_before"], int(part["records"][0][0])) for part in parts]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert part_offsets == [(n, n) for n in range(0, 100_000, RECORDS_PER_PART)]
    assert peak_bytes < csv_path.stat().st_size / 2


def test_discovers_all_csv_files_regardless_of_name_or_size(spark, tmp_path):
    large_csv = "job_hash\n" + "k\n" * (2 * RECORDS_PER_PART + 1)
    bodies = {
        "_export.csv": large_csv,
        "_old/.deep/c.csv": "a\n1",
        ".b.csv": large_csv + "1,2",
    }
    bodies["empty.csv"] = ""
    for name, body in (bodies | {"notes.txt": "a\n1"}).items():
        (tmp_path / "raw" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw" / name).write_text(body)
    files_df = lake.list_files(spark, str(tmp_path), lake.RAW_PREFIX)
    assert_rows(
        lake.parse_files(files_df, with_records=False).select(
            "object_key", "status", "records"
        ),
        [
            ("raw/_export.csv", "ok", None),
            ("raw/_old/.deep/c.csv", "ok", None),
            ("raw/.b.csv", "surplus_fields", None),
            ("raw/empty.csv", "empty", None),
        ],
    )
    expected_row_numbers = [(n,) for n in [1, *range(1, 2 * RECORDS_PER_PART + 2)]]
    assert_rows(lake.scan_lake(files_df).select("row_no"), expected_row_numbers)


def test_columns_are_resolved_by_header_per_file(spark):
    bodies = {
        "raw/a.csv": b'\xef\xbb\xbfskills,x,job_title,skills\n"Go, C",1," Dev\n",Rust\n\nNULL\n""',
        "raw/sub/b.csv": b"job_hash,Company,salary\nk,Acme, N/A",
        "raw/bad.csv": b"job_hash\nk,surplus",
        "raw/c.CSV": b"job_hash\nk",
        "other/raw/d.csv": b"job_hash\nk",
    }
    files_df = create_df(
        spark, "lake_files", [(key, day(0), body) for key, body in bodies.items()]
    )
    assert_rows(
        lake.scan_lake(files_df).drop("file_time"),
        [
            ("raw/a.csv", 1, None, " Dev\n", None, None, "Go, C"),
            ("raw/a.csv", 2, None, None, None, None, None),
            ("raw/a.csv", 3, None, None, None, None, None),
            ("raw/sub/b.csv", 1, "k", None, None, " N/A", None),
        ],
    )


def test_archive_round_trip_preserves_special_characters(spark, tmp_path):
    tokens = [*'",\n\r\\ \t#ệ💰\ufeff\0', "\r\n", "N/A"]
    rng = random.Random(0)
    values = ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(2000)]
    rows = [values[start : start + 5] for start in range(0, len(values), 5)]
    rows.append([None] * 5)
    cards = [make_card(0, n * 10**9, *row) for n, row in enumerate(rows)]
    archive.archive_cards(create_df(spark, "scraped_jobs", cards * 2), str(tmp_path))

    expected = [(n, *(value or None for value in row)) for n, row in enumerate(rows, 1)]
    assert_rows(
        archive.read_archive(spark, str(tmp_path)).drop("run_name", "run_ts"), expected
    )
    with open(
        tmp_path / "raw/jobs_20250106_000000.csv", encoding="utf-8", newline=""
    ) as file:
        assert next(csv.reader(file)) == [
            "job_hash",
            "job_title",
            "company",
            "salary",
            "skills",
        ]


def test_splitting_large_run_preserves_row_order(spark, tmp_path):
    subsecond_offset = timedelta(microseconds=5) / timedelta(days=1)
    cards = [make_card(0, n, f"k{n}") for n in range(-3, 25)] + [
        make_card(subsecond_offset, 1, "k25")
    ]
    archive.archive_cards(
        create_df(spark, "scraped_jobs", cards), str(tmp_path), rows_per_file=2
    )

    assert len(list((tmp_path / "raw/jobs_20250106_000000").glob("*.csv"))) > 10
    archived_df = archive.read_archive(spark, str(tmp_path)).select(
        "run_ts", "record_no", "job_hash"
    )
    assert_rows(archived_df, [(day(0), n + 4, f"k{n}") for n in range(-3, 26)])


def test_run_with_sparse_row_numbers_is_split_by_position(spark, tmp_path):
    cards_df = create_df(
        spark, "scraped_jobs", [make_card(0, n * 10**6, f"k{n}") for n in range(300)]
    )
    archive.archive_cards(cards_df, str(tmp_path), rows_per_file=100)
    assert len(list((tmp_path / "raw").rglob("*.csv"))) == 3


def test_rewriting_run_replaces_only_that_run(spark, tmp_path):
    initial_cards = [
        make_card(0, 1, "old"),
        make_card(0, 9, "old"),
        make_card(1, 1, "other"),
    ]
    archive.archive_cards(
        create_df(spark, "scraped_jobs", initial_cards), str(tmp_path), rows_per_file=1
    )
    archive.archive_cards(
        create_df(spark, "scraped_jobs", [make_card(0, 1, "new")]), str(tmp_path)
    )

    archived_df = archive.read_archive(spark, str(tmp_path))
    assert_rows(archived_df.select("job_hash"), [("new",), ("other",)])
    assert len(list(tmp_path.glob("replaced/*/raw/jobs_20250106_000000/*.csv"))) == 2
    assert not list(tmp_path.glob("_staging*"))


def test_single_file_runs_are_published_by_executors(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(Folder, "move")
    monkeypatch.delattr(Folder, "glob")
    cards = [make_card(run, n, f"k{n}") for run in range(40) for n in (2, 1)]
    assert (
        archive.archive_cards(create_df(spark, "scraped_jobs", cards), str(tmp_path))
        == 40
    )

    body = b"job_hash,job_title,company,salary,skills\nk1,Dev,Acme,,\nk2,Dev,Acme,,\n"
    expected = {f"jobs_{day(run):%Y%m%d_%H%M%S}.csv": body for run in range(40)}
    assert {
        file.name: file.read_bytes() for file in (tmp_path / "raw").iterdir()
    } == expected


def test_archive_is_idempotent_on_task_retry(spark, tmp_path, monkeypatch):
    archive.archive_cards(
        create_df(spark, "scraped_jobs", [make_card(0, 1, "old")]), str(tmp_path)
    )
    publish = archive._publish_whole
    monkeypatch.setattr(
        archive, "_publish_whole", lambda *args: publish(*args) | publish(*args)
    )
    cards_df = create_df(
        spark, "scraped_jobs", [make_card(0, 1, "new"), make_card(1, 1, "other")]
    )
    assert archive.archive_cards(cards_df, str(tmp_path)) == 2

    archived_df = archive.read_archive(spark, str(tmp_path))
    assert_rows(archived_df.select("job_hash"), [("new",), ("other",)])
    (replaced_file,) = tmp_path.glob("replaced/*/raw/*.csv")
    assert "old" in replaced_file.read_text()


def test_replacing_run_leaves_no_stale_checksum(spark, tmp_path):
    root = Folder(spark, str(tmp_path))
    object_key = "raw/jobs_20250106_000000.csv"
    root.create_text(object_key, "job_hash\nold\n")
    archive.archive_cards(
        create_df(spark, "scraped_jobs", [make_card(0, 1, "new")]), str(tmp_path)
    )
    assert root.read_text(object_key).splitlines()[1:] == ["new,Dev,Acme,,"]


@parametrize_input_tables("generated", "awkward")
def test_archive_round_trip_preserves_all_runs(spark, folder):
    cards = sorted(set(read_table(spark, folder, "scraped_jobs").collect()))
    archived_rows = sorted(queries.lake_roundtrip(spark, folder).collect())
    # Run names encode the timestamp with only second precision.
    expected = [
        (card.run_ts.replace(microsecond=0), *(value or None for value in card[2:7]))
        for card in cards
    ]
    assert [row[2:] for row in archived_rows] == expected


def test_compaction_overwrites_only_input_dates(spark, store):
    def compact_and_summarize(*files):
        history_df = lake_care.compact_lake(
            create_df(spark, "lake_files", files), store
        )
        return lake_care.summarize_history(history_df)

    timestamped_file = ("raw/jobs_20250101_120000.csv", day(9), b"job_title\na\na")
    compact_and_summarize(timestamped_file, ("raw/export.csv", day(0), b"job_title\nb"))
    summary_df = compact_and_summarize(
        timestamped_file, ("raw/jobs_20250101_130000.csv", day(9), b"job_title\nc")
    )
    assert_rows(summary_df, [(date(2025, 1, 1), 2, 3, 2), (day(0).date(), 1, 1, 1)])
