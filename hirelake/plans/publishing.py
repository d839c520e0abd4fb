"""Publish the models: persist marts as tables, register views, and store data quality reports."""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.skills import skill_list
from hirelake.operators.checks import run_checks
from hirelake.operators.merge import apply_count_deltas
from hirelake.plans import models
from hirelake.plans.models import MARTS, SALARY_MART, SKILL_MART
from hirelake.plans.postings import POSTINGS, PostingsTable, changes_since
from hirelake.session import run_concurrently
from hirelake.sources.scratch import checkpoint, materialize_with_metric
from hirelake.sources.store import Draft, TableStore

# One row per check and attempt; ``version`` is the mart store commit that recorded it.
CHECK_REPORTS = "check_reports"

# Commit metadata key for the postings version that the stored skills mart reflects, if known.
_SKILL_MART_SOURCE = "skill_mart_source"

log = logging.getLogger(__name__)


def build_models(postings: DataFrame, mart_store: TableStore) -> dict[str, DataFrame]:
    """Overwrite both marts in one commit and register all four models as temporary views."""
    draft = mart_store.draft()
    model_dfs = _write_marts(draft, postings)
    draft.commit()
    return _register_views(model_dfs)


def register_models(
    postings: DataFrame, mart_store: TableStore
) -> dict[str, DataFrame]:
    """Register the views over ``postings`` and the stored marts as temporary views."""
    return _register_views(
        _with_stored_marts(models.all_models(postings), mart_store.draft())
    )


def check_models(postings: DataFrame, mart_store: TableStore) -> int:
    """Validate the published models, store the report, and return the number of failed checks."""
    draft = mart_store.draft()
    failed_count = _write_report(
        draft, _with_stored_marts(models.all_models(postings), draft)
    )
    draft.commit()
    return failed_count


def publish_if_valid(postings: DataFrame, mart_store: TableStore) -> int:
    """Stage both marts and publish them atomically only if all checks pass (write-audit-publish).

    The report is stored either way. Returns the number of failed checks.
    """
    draft = mart_store.draft()
    failed_count = _write_report(draft, _write_marts(draft, postings))
    if failed_count:
        draft.discard(*MARTS)
    draft.commit()
    return failed_count


def read_latest_report(mart_store: TableStore) -> DataFrame:
    """Return the results of the most recent data quality run."""
    reports = mart_store.read(CHECK_REPORTS)
    return reports.filter(F.col("version") == reports.agg(F.max("version")).scalar())


def refresh_skill_mart(table: PostingsTable, mart_store: TableStore) -> None:
    """Incrementally update the skills mart from the postings changed since its last refresh.

    The mart is committed together with its source version, so no change is applied twice. Falls
    back to a full rebuild if the change history is unavailable.
    """
    source = table.store.draft()
    draft = mart_store.draft()
    current_source = [table.store.folder.uri, source.version]
    last_uri, last_version = draft.marks.get(_SKILL_MART_SOURCE, (None, None))
    if [last_uri, last_version] == current_source:
        return
    changes = (
        changes_since(source, last_version)
        if last_uri == table.store.folder.uri
        else None
    )
    if changes is None:
        mart = models.skill_mart(models.build_staging(source.read(POSTINGS)))
    else:
        weighted = changes.selectExpr(
            "stack(2, old_skills, -1, new_skills, 1) AS (skills, weight)"
        )
        mart = apply_count_deltas(
            draft.read(SKILL_MART), skill_deltas(weighted), "job_count"
        )
    draft.replace(SKILL_MART, mart)
    draft.marks[_SKILL_MART_SOURCE] = current_source
    draft.commit()


def skill_deltas(weighted_skills: DataFrame) -> DataFrame:
    """Explode ``skills`` rows with a ``weight`` of +1 or -1 into per-skill count deltas."""
    skill = F.explode(skill_list("skills")).alias("skill_name")
    return weighted_skills.select(
        skill, F.col("weight").cast("bigint").alias("job_count")
    )


def summarize_models(model_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each model's materialization (view or table), row count and posting total."""
    jobs_per_row = {SKILL_MART: F.col("job_count"), SALARY_MART: F.col("total_jobs")}
    summaries = (
        df.agg(
            F.lit(name).alias("model"),
            F.lit("table" if name in MARTS else "view").alias("materialized"),
            F.count("*").alias("row_count"),
            F.coalesce(F.sum(jobs_per_row.get(name, F.lit(1))), F.lit(0)).alias(
                "job_total"
            ),
        )
        for name, df in model_dfs.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def _write_marts(draft: Draft, postings: DataFrame) -> dict[str, DataFrame]:
    model_dfs = models.all_models(postings)
    run_concurrently(
        draft.spark, *(partial(draft.replace, name, model_dfs[name]) for name in MARTS)
    )
    draft.marks.pop(_SKILL_MART_SOURCE, None)
    return _with_stored_marts(model_dfs, draft)


def _with_stored_marts(
    model_dfs: dict[str, DataFrame], snapshot: Draft
) -> dict[str, DataFrame]:
    return model_dfs | {name: snapshot.read(name) for name in MARTS}


def _register_views(model_dfs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    for name, df in model_dfs.items():
        df.createOrReplaceTempView(name)
    return model_dfs


def _write_report(draft: Draft, model_dfs: Mapping[str, DataFrame]) -> int:
    report = run_checks(model_dfs, models.CHECKS).withColumn(
        "version", F.lit(draft.version + 1)
    )
    report, failed_count = materialize_with_metric(
        checkpoint, report, F.count_if(~F.col("passed"))
    )
    draft.append(CHECK_REPORTS, report)
    if failed_count:
        log.warning(
            "%d data checks failed; see the table %s", failed_count, CHECK_REPORTS
        )
    return failed_count
