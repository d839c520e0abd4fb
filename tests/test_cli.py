"""End-to-end tests of the CLI commands against the local filesystem."""

import json

import pytest

from hirelake import cli
from hirelake.plans.postings import PostingsTable
from tests.support import (
    assert_rows,
    make_card,
    day,
    create_df,
    make_listing_page,
    make_posting,
)

CARDS = [
    make_card(0, 1, "a", salary="1", skills="Go"),
    make_card(1, 1, "a", salary="2", skills="N/A"),
]
PAGES = [(day(0), 1, "u", 200, make_listing_page("PHP Dev", "Tester", salary="5 - 7"))]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands each extra positional ``x`` to ``--x=<tmp_path>/x``."""

    def run_command(command, /, *path_options, **options):
        options |= {option: tmp_path / option for option in path_options}
        flags = (f"--{key.replace('_', '-')}={value}" for key, value in options.items())
        return cli.main([command, *(flag.removesuffix("=True") for flag in flags)])

    create_df(spark, "scraped_jobs", CARDS).write.parquet(str(tmp_path / "cards"))
    create_df(spark, "crawl_pages", PAGES).write.parquet(str(tmp_path / "pages"))
    return run_command


@pytest.fixture
def postings(spark, tmp_path):
    return (
        lambda *columns: PostingsTable(spark, str(tmp_path / "table"))
        .read()
        .select(*columns)
    )


def test_daily_run_then_rebuild_from_lake(spark, run, tmp_path, capsys):
    assert run("daily", "pages", "lake", "table", "marts") == 0
    assert json.loads(capsys.readouterr().out)["load"]["inserted"] == 2

    rebuild_paths = {"table": tmp_path / "new table", "marts": tmp_path / "new marts"}
    assert run("rebuild", "lake", **rebuild_paths) == 0
    statement = (
        "SELECT job_role, highest_salary_offered_usd FROM fct_salary_by_role_level"
    )
    run("sql", "output", statement=statement, **rebuild_paths)
    result_df = spark.read.parquet(str(tmp_path / "output"))
    assert_rows(result_df, [("Backend Engineer", 7), ("QA / QC / Tester", 7)])


def test_checks_fail_until_keys_are_repaired(spark, run, tmp_path, capsys):
    create_df(spark, "raw_jobs", [make_posting(1), make_posting(2)]).write.parquet(
        str(tmp_path / "postings")
    )
    run("create-table", "table", "postings", keep_changes=True)
    assert run("publish", "table", "marts") == cli.EXIT_CHECKS_FAILED
    assert run("build", "table", "marts") == 0
    assert run("check", "table", "marts") == cli.EXIT_CHECKS_FAILED
    run("repair-keys", "table")
    run("refresh-skills", "table", "marts")
    assert run("check", "table", "marts") == 0

    capsys.readouterr()
    run("list-unused", store=tmp_path / "table")
    assert len(capsys.readouterr().out.splitlines()) == 1


def test_load_csv_ignores_subdirectories(run, postings, tmp_path):
    (tmp_path / "folder/old").mkdir(parents=True)
    (tmp_path / "folder/50% of it.csv").write_text("job_title\nLoaded")
    (tmp_path / "folder/old/a.csv").write_text("job_title\nIgnored")
    run("load-csv", "folder", "table", batch_time=day(3).isoformat())
    assert_rows(postings("job_title", "scraped_at"), [("Loaded", day(3))])


def test_archives_ingests_and_compacts_cards(spark, run, postings, tmp_path):
    run("archive", "cards", "lake")
    run("load-lake", "lake", "table", batch_time=day(0).isoformat())
    assert_rows(postings("salary", "skills"), [("1", "Go")])
    run("load-runs", "cards", "table", keep_known=True)
    assert_rows(postings("salary", "skills"), [("2", "Go")])
    run("ingest-cards", "cards", "table")
    assert_rows(postings("salary", "skills"), [("2", "N/A")])
    run("ingest-lake", "lake", "table", max_files=1)
    assert_rows(postings("salary", "skills"), [("2", None)])

    run("inspect-lake", "lake", "store")
    run("compact-lake", "lake", "store")
    run("export", "store", "output", name="card_history")
    assert spark.read.parquet(str(tmp_path / "output")).count() == 2


def test_streaming_jobs_run_sequentially_on_shared_store(run, store):
    run("create-table", "table")
    run("follow-cards", "cards", "store", job="salary-changes")
    run("follow-new-postings", "cards", "table", "store")
    run("follow-crawl", "pages", "store")
    for table_name in ("salary_changes", "new_postings", "crawl_health"):
        assert store.read(table_name).count() == 1


def test_builds_history_and_estimates_reach(spark, run, store, tmp_path):
    run("build-history", "cards", "store")
    assert_rows(
        store.read("posting_versions").select("version_no", "salary"),
        [(1, "1"), (2, "2")],
    )
    run("sketch-reach", "cards", "store")
    run("reach", "store", "output", first_month="2024-12", last_month="2025-01")
    assert_rows(spark.read.parquet(str(tmp_path / "output")), [("Go", 1, 1)])


def test_models_are_shown_in_order_and_exported(run, spark, tmp_path, capsys):
    skills = ", ".join(f"Skill{n:03d}" for n in range(cli.MAX_DISPLAY_ROWS))
    rows = [
        make_posting(1, "a", skills=f"{skills}, Zig", at=day(-40)),
        make_posting(2, "b", skills="Zig"),
    ]
    create_df(spark, "raw_jobs", rows).write.parquet(str(tmp_path / "postings"))
    run("create-table", "table", "postings")
    run("export-model", "table", model="fct_skills")
    stdout = capsys.readouterr().out
    assert (
        stdout.index("Zig")
        < stdout.index("Skill000")
        < stdout.index("only showing top 100")
    )

    run("retire", "table", "archive", "marts", "cards", days=7)
    run("export-model", "table", "marts", "to", model="stg_jobs")
    (csv_path,) = (tmp_path / "to/stg_jobs").glob("*.csv")
    assert [line[:4] for line in csv_path.read_text().splitlines()] == [
        "job_",
        "1,a,",
        "2,b,",
    ]
    run("publish-views", "table")
    assert "int_jobs_categorized" in (tmp_path / "table/views.sql").read_text()
