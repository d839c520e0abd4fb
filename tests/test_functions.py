"""Tests for row-level column expressions, using hand-computed expected values."""

import unicodedata
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from hirelake.functions import runs, salary
from hirelake.functions.postings import business_key, exceeds_length_limit
from hirelake.functions.skills import skill_list, spelling_key
from hirelake.functions.titles import Rule, Taxonomy, title_words
from hirelake.plans.models import with_classes
from tests.support import create_df, make_posting

OTHER_ROLE = "Software Engineer / Other"


def evaluate_expressions(spark, inputs, *expressions, kind="string"):
    """Evaluate the expressions on each input as column ``x`` and return results keyed by input."""
    df = create_df(spark, f"x {kind}", [(value,) for value in inputs]).select(
        "x", *expressions
    )
    return {
        row[0]: row[1] if len(expressions) == 1 else row[1:] for row in df.collect()
    }


def test_staging_parses_salary_digits_around_first_hyphen(spark):
    expected = {
        "1,000 - 2,000 USD": (True, 1000, 2000),
        "Up to 900$": (False, 900, None),
        "$1,000-$2,500": (False, 1000, 2500),
        "20 - 30 triệu": (False, 20, 30),
        "1,000 – 2,000 USD": (True, 10002000, None),
        "1.5k - 2k USD": (True, 15, 2),
        "500 - 600 - 700 usd": (False, 500, 600),
        "-500 USD": (True, None, 500),
        "2147483647 - 2147483648": (False, 2147483647, None),
        "0000000000000000000007": (False, 7, None),
        "١٢٣ USD": (True, None, None),
        "Negotiable": (False, None, None),
        "": (False, None, None),
        None: (False, None, None),
    }
    x = F.col("x")
    expressions = salary.is_usd(x), salary.min_estimate(x), salary.max_estimate(x)
    assert evaluate_expressions(spark, expected, *expressions) == expected


def test_salary_parse_outcomes(spark):
    expected = {
        None: "no_number",
        "a - b - 3": "no_number",
        "1 - 99999999999": "overflow",
        "50.000.000 – 88.000.000": "overflow",
        "900 – 1,200": "fused",
        "1 - 2,000 USD + 13th month": "fused",
        "1, 2": "fused",
        "1,.2": "min_only",
        "- 900": "max_only",
        "2 - 1": "inverted",
        "1,000. - 1,000 USD": "range",
    }
    assert (
        evaluate_expressions(spark, expected, salary.parse_outcome(F.col("x")))
        == expected
    )


def test_usd_bounds_handle_units_and_currencies(spark):
    expected = {
        "1,000 – 2,000 USD": ("USD", 1000, 2000),
        "2K - 1.5k usd": ("USD", 1500, 2000),
        "1,5k$": ("USD", 1500, None),
        "1.250k $": ("USD", 1_250_000, None),
        "$1,234.5": ("USD", 1234.5, None),
        "1.2.3456 USD": ("USD", 12.3456, None),
        "1..2 USD": ("USD", 1, 2),
        "  UP TO 900$": ("USD", None, 900),
        "- 900 USD": ("USD", None, 900),
        "up to 5 or 3 or 9 USD": ("USD", 3, 5),
        "20 - 30 TRIỆU ($)": ("VND", 800, 1200),
        "50.000.000 VND": ("VND", 2000, None),
        "Paid in USD": ("USD", None, None),
        "500 - 600": (None, None, None),
        None: (None, None, None),
    }
    x = F.col("x")
    assert (
        evaluate_expressions(
            spark, expected, salary.detect_currency(x), *salary.parse_usd_bounds(x)
        )
        == expected
    )


def test_first_matching_rule_determines_level_and_role(spark):
    expected = {
        "  Senior Data Engineer ": ("Senior", "Data Engineer"),
        "Fresher Java Developer": ("Fresher", "Backend Engineer"),
        "Developer Java ": ("All Levels", OTHER_ROLE),
        "THỰC TẬP DE": ("Intern", OTHER_ROLE),
        unicodedata.normalize("NFD", "Thực tập PHP"): (
            "All Levels",
            "Backend Engineer",
        ),
        "International Sales": ("Intern", OTHER_ROLE),
        "Jr Tester": ("Junior", "QA / QC / Tester"),
        "Sr. QA": ("All Levels", OTHER_ROLE),
        "\tSr Dev": ("All Levels", OTHER_ROLE),
        "Senior Lead QA Engineer": ("Senior", "QA / QC / Tester"),
        "BA Manager": ("Manager", "Data Analyst / BA"),
        "ML Engineer": ("All Levels", OTHER_ROLE),
        "Principal ML Engineer": ("Lead", "Data Scientist / AI"),
        "Fullstack React": ("All Levels", "Frontend Engineer"),
        "Full-Stack Engineer": ("All Levels", "Fullstack Engineer"),
        "iOS Dev": ("All Levels", "Mobile Developer"),
        "System Analyst": ("All Levels", "DevOps / Cloud"),
        "Scrum Master": ("All Levels", "Product Manager / PO"),
        "Recruiter": ("All Levels", "UI/UX Designer"),
        None: ("All Levels", OTHER_ROLE),
    }
    titles_df = create_df(spark, "title string", [(title,) for title in expected])
    assert {row.title: row[1:] for row in with_classes(titles_df).collect()} == expected


def test_custom_taxonomy_overrides_default_roles(spark):
    work_modes = Taxonomy(
        (Rule("Remote", at_start=("[remote]",)), Rule("Hybrid", ("50%",))), "Office"
    )
    titles_df = create_df(
        spark, "title string", [("[REMOTE] 50%",), ("Dev [remote] 50%",), ("Dev 50",)]
    )
    labels = [
        row.job_role for row in with_classes(titles_df, roles=work_modes).collect()
    ]
    assert labels == ["Remote", "Hybrid", "Office"]


def test_skill_list_splits_trims_and_deduplicates(spark):
    expected = {
        "Python, Python , python": ["Python", "python"],
        " C++,,Machine  Learning ,\tGo": ["C++", "Machine  Learning", "\tGo"],
        "Java,N/A": ["Java", "N/A"],
        "N/A,": ["N/A"],
        " N/A ": [],
        ", ,": [],
        None: [],
    }
    assert evaluate_expressions(spark, expected, skill_list("x")) == expected


def test_spelling_variants_normalize_to_same_key(spark):
    keys = evaluate_expressions(
        spark, ["NodeJS", "Node.js", "node\N{NO-BREAK SPACE}-js\t"], spelling_key("x")
    )
    assert set(keys.values()) == {"nodejs"}


def test_title_tokenization(spark):
    expected = {
        "C++/C# dev, DEV_2 (Kỹ sư)": ["c++", "c#", "dev", "2", "kỹ", "sư"],
        None: [],
    }
    assert evaluate_expressions(spark, expected, title_words("x")) == expected


def test_null_and_placeholder_produce_same_business_key(spark):
    keys = evaluate_expressions(spark, [None, "N/A"], business_key("x", "x"))
    assert set(keys.values()) == {"4c027c7df35b58d42c743dacee36a5a4"}


@pytest.mark.parametrize(("length", "expected"), [(100, False), (101, True)])
def test_length_limits_count_code_points(spark, length, expected):
    df = create_df(
        spark, "raw_jobs", [make_posting(1, title=None, salary="💰" * length)]
    )
    assert df.select(exceeds_length_limit()).first()[0] is expected


def test_run_time_is_parsed_only_from_valid_filenames(spark):
    expected = {
        "raw/jobs_20250309_023000.csv": datetime(2025, 3, 9, 2, 30),
        "raw/old/myjobs_20240229_235959.csv": datetime(2024, 2, 29, 23, 59, 59),
        "raw/jobs_20250229_000000.csv": None,
        "raw/jobs_20250101_240000.csv": None,
        "raw/jobs_20250101_000060.csv": None,
        "raw/jobs_20250101_000000.csv\n": None,
        "raw/jobs_20250101_000000_final.csv": None,
    }
    assert (
        evaluate_expressions(spark, expected, runs.parse_run_time(F.col("x")))
        == expected
    )


def test_timestamp_functions_ignore_dst_gap(spark):
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, 0, 250_000)
    x = F.col("x")
    midnight = runs.timestamp_ntz_literal(datetime(2025, 3, 9))
    expressions = (
        runs.run_name(x),
        runs.week_start(x),
        runs.seconds_between(midnight, x),
    )
    assert evaluate_expressions(
        spark, [dst_gap_ts], *expressions, kind="timestamp_ntz"
    ) == {dst_gap_ts: ("jobs_20250309_023000", date(2025, 3, 3), 9000.25)}
