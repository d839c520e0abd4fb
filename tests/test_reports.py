"""Test reports against hand-computed results."""

import math
from datetime import date

import pytest

from hirelake.analytics import queries, salaries
from hirelake.plans.queries import stg_jobs
from tests.support import assert_rows, make_card, day, make_posting, write_tables

BACKEND = "Backend Engineer"

# `a` is seen again after exactly a week and reappears after a gap, `b` closes, `c` reappears and
# `d` is new. Day 30 is in February.
OBSERVATIONS = [
    (0, "a", "100", "Go"),
    (7, "a", "200", "Go"),
    (30, "a", "300 - 400", "Go, C"),
    (10, "b", "500", "C"),
    (12, "b", "500", "C"),
    (10, "c", None, "Zig"),
    (30, "c", None, "Zig"),
    (30, "d", "N/A", "Zig"),
]
EXPECTED_FLOWS = {
    0: (1, 0, 1),
    7: (0, 1, 1),
    10: (2, 1, 2),
    11: (0, 0, 1),
    12: (0, 1, 1),
    30: (3, 3, 3),
}
EXPECTED_HISTORY = {
    "listing_spells": [
        ("a", 1, day(0), day(7), 2),
        ("a", 2, day(30), day(30), 1),
        ("b", 1, day(10), day(12), 2),
        ("c", 1, day(10), day(10), 1),
        ("c", 2, day(30), day(30), 1),
        ("d", 1, day(30), day(30), 1),
    ],
    "daily_open_postings": [
        (day(n).date(), *EXPECTED_FLOWS.get(n, (0, 0, int(n < 7)))) for n in range(31)
    ],
    "time_on_market": [
        (BACKEND, 0, 3, 0, 1.0),
        (BACKEND, 2, 2, 1, 0.5),
        (BACKEND, 20, 1, 0, 0.5),
    ],
    "open_skill_demand": [("Go", 1, 1, 1.0), ("C", 2, 1, 0.5), ("Zig", 2, 2, 1.0)],
    "rising_skills": [(1, "C", 2, 0, 2), (2, "Zig", 2, 0, 2)],
    "salary_mart_as_of": [
        (date(2025, 1, 1), BACKEND, "All Levels", 2, 350.0, None, None),
        (date(2025, 2, 1), BACKEND, "All Levels", 2, 400.0, 400.0, 400),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_HISTORY)
def test_posting_history_reports(spark, tmp_path, name):
    cards = [
        make_card(run, row_no, key, "PHP Dev", salary=salary, skills=skills)
        for row_no, (run, key, salary, skills) in enumerate(OBSERVATIONS)
    ]
    same_run_duplicate = make_card(30, 99, "a", "Tester", salary="9", skills="Go")
    folder = write_tables(
        tmp_path, scraped_jobs=[*cards, *cards[:3], same_run_duplicate]
    )
    assert_rows(getattr(queries, name)(spark, folder), EXPECTED_HISTORY[name])


def test_late_cards_are_stale_when_newer_version_arrived_first(spark, tmp_path):
    cards = [
        make_card(0, 1, "a", landed=2),
        make_card(0, 2, "b", landed=3),
        make_card(1, 1, "a", landed=1.5),
    ]
    assert_rows(
        queries.late_arrival_report(spark, write_tables(tmp_path, scraped_jobs=cards)),
        [(day(0), day(3), 259_200.0, 2, 1), (day(1), day(1.5), 43_200.0, 1, 0)],
    )


def test_alerts_flag_missed_and_low_volume_crawls(spark, tmp_path):
    keys_by_run = {0: "abcdd", 2: "a", 3: "ab"}
    cards = [
        make_card(run, n, key)
        for run, keys in keys_by_run.items()
        for n, key in enumerate(keys)
    ]
    expected = [(4, None, "ok"), (0, 4.0, "missed"), (1, 4.0, "low"), (2, 2.5, "ok")]
    assert_rows(
        queries.crawl_volume_alerts(spark, write_tables(tmp_path, scraped_jobs=cards)),
        [(day(n).date(), *row) for n, row in enumerate(expected)],
    )


def test_pay_premiums_are_relative_to_geometric_mean_of_monthly_pay(spark, tmp_path):
    offers = [("4000 USD", "Go"), ("$1k", "C")] * 5 + [
        ("2000 USD", "Rare"),
        ("90000 USD", "Go"),
    ]
    rows = [
        make_posting(n, salary=pay, skills=skill)
        for n, (pay, skill) in enumerate(offers)
    ]
    folder = write_tables(tmp_path, raw_jobs=rows)
    assert_rows(
        queries.skill_pay_premium(spark, folder), [("Go", 5, 2.0), ("C", 5, 0.5)]
    )
    unfiltered_df = salaries.compute_skill_premiums(
        stg_jobs(spark, folder), monthly_usd=(0, math.inf)
    )
    assert_rows(unfiltered_df.drop("pay_ratio"), [("Go", 6), ("C", 5)])


def test_company_name_variants_are_normalized(spark, tmp_path):
    names = [
        "Acme",
        " Acme",
        "ACME  Co., Ltd",
        "Công ty TNHH Acme",
        "Acme Labs",
        "n/a",
        "",
        None,
    ]
    folder = write_tables(
        tmp_path, raw_jobs=[make_posting(n, company=c) for n, c in enumerate(names)]
    )
    assert_rows(
        queries.fold_company_names(spark, folder),
        [("acme", "Acme", 3, 4), ("acme labs", "Acme Labs", 1, 1)],
    )


def test_pay_index_controls_for_seniority_mix(spark, tmp_path):
    offers = [
        (0, "Junior", 100),
        (0, "Junior", 300),
        (0, "Senior", 600),
        (0, "Lead", 0),
    ]
    offers += [
        (30, "Junior", 250),
        (30, "Senior", 600),
        (30, "Senior", 600),
        (60, "Lead", 900),
    ]
    cards = [
        make_card(r, n, f"k{n}", t, salary=f"${pay}")
        for n, (r, t, pay) in enumerate(offers)
    ]
    expected = [(3, 300.0, 2, 100.0), (3, 600.0, 2, 110.0), (1, 900.0, 0, None)]
    assert_rows(
        queries.like_for_like_pay_index(
            spark, write_tables(tmp_path, scraped_jobs=cards)
        ),
        [(date(2025, month, 1), *row) for month, row in enumerate(expected, 1)],
    )
