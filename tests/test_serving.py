"""Test the outputs published for external consumers: views, exports and the star schema."""

import csv

import pytest

from hirelake.functions.titles import Rule, Taxonomy
from hirelake.plans import exports, models, queries, star, views
from hirelake.session import configured
from tests.support import (
    create_df,
    make_posting,
)


def test_republishing_replaces_script_and_catalog_views(spark, table):
    table.create(create_df(spark, "raw_jobs", [make_posting(1, title="Dev's")]))
    views.publish_views(table, "default")
    views.publish_views(
        table, "default", roles=Taxonomy((Rule("It's new", ("v's",)),), "None")
    )
    for session in (
        views.create_views_session(spark, table.store.folder.uri),
        spark.newSession(),
    ):
        assert session.table(models.CATEGORIZED).first().job_role == "It's new"
    for name in models.VIEWS:
        spark.sql(f"DROP VIEW default.{name}")


def test_multi_file_export_is_sorted_and_fully_overwritten(spark, tmp_path):
    def export_and_read(rows) -> list[list[list[str]]]:
        mart_df = create_df(spark, "skill_name string, job_count bigint", rows)
        exports.export_model(models.SKILL_MART, mart_df, str(tmp_path))
        exported_df = exports.read_export(
            spark, models.SKILL_MART, str(tmp_path), mart_df.schema
        )
        assert [row[1:] for row in sorted(exported_df.collect())] == rows[::-1]
        files = sorted((tmp_path / models.SKILL_MART).glob("*.csv"))
        return [
            list(csv.reader(file.open(encoding="utf-8", newline=""))) for file in files
        ]

    rows = [(f'"{n}"\\\r\n\tệ', n) for n in range(40)]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        files = export_and_read(rows)
    assert len(files) > 1 and all(
        file[0] == ["skill_name", "job_count"] for file in files
    )
    assert [(name, int(count)) for file in files for name, count in file[1:]] == rows[
        ::-1
    ]
    assert export_and_read([("N/A", 1)]) == [
        [["skill_name", "job_count"], ["N/A", "1"]]
    ]


def test_surrogate_keys_are_stable_and_referential_integrity_is_enforced(spark, store):
    def build_employer_ids(*companies) -> dict:
        rows = [
            make_posting(n, company=name, skills="Go")
            for n, name in enumerate(companies)
        ]
        star.build_star(create_df(spark, "raw_jobs", rows), store)
        return dict(
            store.read(star.EMPLOYERS).select("company_key", "employer_id").collect()
        )

    initial_ids = build_employer_ids("Beta", "Gamma")
    rebuilt_ids = build_employer_ids("Alpha", "GAMMA Ltd", None)
    assert (rebuilt_ids["gamma"], rebuilt_ids[""]) == (
        initial_ids["gamma"],
        initial_ids[""],
    )
    assert rebuilt_ids["alpha"] not in initial_ids.values()

    draft = store.draft()
    draft.append(star.SKILLS, draft.read(star.SKILLS))
    with pytest.raises(star.ReferentialIntegrityError, match="skill_id .* 2 rows"):
        star.check_references(draft)
