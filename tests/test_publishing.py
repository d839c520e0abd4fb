import pytest

from hirelake.plans import daily, publishing
from hirelake.plans.models import SALARY_MART, SKILL_MART
from hirelake.plans.postings import PostingsTable
from hirelake.sources.files import Folder
from hirelake.sources.store import Draft, TableStore
from tests.crashes import fail_once
from tests.support import assert_rows, day, create_df, make_listing_page, make_posting

VALID_POSTINGS = [
    make_posting(1, "a", salary="1 - 4", skills="Go"),
    make_posting(2, "b", salary="2", skills="Go, C"),
]
EXPECTED_SKILLS = [("Go", 2), ("C", 1)]
EXPECTED_SALARIES = [("Software Engineer / Other", "All Levels", 2, 2.0, 4.0, 4)]


def test_rebuild_replaces_marts_and_registers_all_models(spark, store):
    for _ in range(2):
        publishing.build_models(create_df(spark, "raw_jobs", VALID_POSTINGS), store)
    assert_rows(spark.table("fct_skills"), EXPECTED_SKILLS)
    assert_rows(spark.table("fct_salary_by_role_level"), EXPECTED_SALARIES)
    assert (
        spark.sql("FROM stg_jobs JOIN int_jobs_categorized USING (job_id)").count() == 2
    )


def test_failed_build_leaves_both_marts_unchanged(spark, store, monkeypatch):
    publishing.build_models(create_df(spark, "raw_jobs", VALID_POSTINGS), store)
    fail_once(monkeypatch, Draft, "replace")
    with pytest.raises(ConnectionError):
        publishing.build_models(create_df(spark, "raw_jobs", []), store)
    assert_rows(store.read(SKILL_MART), EXPECTED_SKILLS)
    assert_rows(store.read(SALARY_MART), EXPECTED_SALARIES)


def test_failed_checks_block_mart_publication(spark, store):
    invalid_df = create_df(
        spark,
        "raw_jobs",
        [*VALID_POSTINGS, make_posting(3, "a", None, salary="9", skills="Zig")],
    )
    assert publishing.publish_if_valid(invalid_df, store) == 2
    assert SKILL_MART not in store.draft()
    assert (
        publishing.publish_if_valid(create_df(spark, "raw_jobs", VALID_POSTINGS), store)
        == 0
    )
    assert publishing.publish_if_valid(invalid_df, store) == 2

    assert_rows(store.read(SKILL_MART), EXPECTED_SKILLS)
    assert_rows(store.read(SALARY_MART), EXPECTED_SALARIES)
    assert store.read(publishing.CHECK_REPORTS).count() == 12
    failed_df = (
        publishing.read_latest_report(store)
        .filter("NOT passed")
        .select("column_name", "check_name")
    )
    assert_rows(failed_df, [("job_hash", "unique"), ("title", "not_null")])


@pytest.fixture
def run_daily(spark, table, store, tmp_path):
    pages_df = create_df(
        spark,
        "crawl_pages",
        [(day(0), 1, "u", 200, make_listing_page("Dev", salary="5"))],
    )
    table.create(create_df(spark, "raw_jobs", [make_posting(1, None)]))
    return lambda: daily.run_daily(
        pages_df, str(tmp_path / "lake"), table, store, retry_delay=0
    )


def test_daily_run_retries_stage_and_publishes_despite_failed_checks(
    run_daily, store, monkeypatch
):
    fail_once(monkeypatch, daily, "build_models")
    result = run_daily()
    assert (result.load.inserted, result.failed_checks) == (1, 1)
    assert store.read(SALARY_MART).first().avg_min_salary_usd == 5


def test_daily_run_raises_after_second_failure(run_daily, store, monkeypatch):
    for _ in range(2):
        fail_once(monkeypatch, daily, "load_crawl")
    with pytest.raises(ConnectionError):
        run_daily()
    assert store.version() == 0


def test_daily_run_rename_count_is_independent_of_backlog_size(
    spark, tmp_path, monkeypatch
):
    def count_renames(num_runs: int) -> int:
        move_calls.clear()
        pages = [
            (day(run), 1, "u", 200, make_listing_page(f"Dev {run}", salary="5"))
            for run in range(num_runs)
        ]
        lake = tmp_path / f"lake{num_runs}"
        mart_store = TableStore(spark, str(tmp_path / f"marts{num_runs}"))
        table = PostingsTable(spark, str(tmp_path / f"postings{num_runs}")).create()
        daily.run_daily(
            create_df(spark, "crawl_pages", pages),
            str(lake),
            table,
            mart_store,
            retry_delay=0,
        )
        assert len(list(lake.glob("raw/*.csv"))) == num_runs
        assert mart_store.read(SALARY_MART).first().total_jobs == num_runs
        return len(move_calls)

    move_calls, original_move = [], Folder.move
    monkeypatch.setattr(
        Folder, "move", lambda *args: move_calls.append(original_move(*args))
    )
    assert count_renames(30) == count_renames(1)
