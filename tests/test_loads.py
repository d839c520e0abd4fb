"""Tests for postings table loads, with a pure-Python per-run upsert as the reference."""

import random
from itertools import groupby

import pytest
from hirelake.operators.merge import generate_id
from hirelake.sources.archive import read_archive
from hirelake.sources.lake import RAW_PREFIX, list_files
from tests.support import assert_rows, make_card, day, make_posting

EXISTING_POSTINGS = [
    make_posting(3, "a", "Old title", salary="1", skills="Go", at=day(99)),
    make_posting(8, "a", "Twin", salary="N/A"),
    make_posting(20, None, "Keyless", salary="3"),
    make_posting(21, "untouched", salary="4"),
]


def generate_random_cards(seed):
    rng = random.Random(seed)
    values = [None, "N/A", "", "x", "y"]
    cards = [
        make_card(
            run,
            n,
            rng.choice("abcdefgh"),
            f"Title {run}",
            "Co",
            *rng.choices(values, k=2),
        )
        for run in range(6)
        for n in range(7)
    ]
    oversized_duplicate = make_card(1, 99, cards[7][2], salary="9" * 101)
    return [
        *cards,
        *cards[:5],
        oversized_duplicate,
        make_card(5, 99, "z", company="C" * 256),
    ]


def upsert_row_by_row(cards, skip_missing_values):
    table = [list(row) for row in EXISTING_POSTINGS]
    for run_ts, run_cards in groupby(
        sorted(cards, key=lambda c: c[:2]), key=lambda c: c[0]
    ):
        batch = {c[2]: c[2:7] for c in reversed(list(run_cards))}.values()
        if any(len(c[2]) > 255 or len(c[3] or "") > 100 for c in batch):
            continue
        for job_hash, title, company, *update_values in batch:
            matches = [row for row in table if row[1] == job_hash]
            for row in matches:
                for index, value in zip((4, 5), update_values, strict=True):
                    if not skip_missing_values or value not in (None, "N/A"):
                        row[index] = value
                row[6] = run_ts
            if not matches:
                table.append([None, job_hash, title, company, *update_values, run_ts])
    return table


def test_new_ids_are_unique_and_independent_of_partitioning(spark):
    keys_df = spark.range(50_000).selectExpr("string(id) AS job_hash")
    rows = keys_df.withColumn("id", generate_id(10, "job_hash")).collect()
    assert len({row.id for row in rows}) == len(rows)
    assert (
        10 < min(row.id for row in rows) < max(row.id for row in rows) < 10 * len(rows)
    )
    assert_rows(
        keys_df.repartition(3).withColumn("id", generate_id(10, "job_hash")), rows
    )


def test_create_raises_if_table_exists(table):
    with pytest.raises(FileExistsError):
        table.create().create()
