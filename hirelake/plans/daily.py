"""The two end-to-end jobs: the scheduled daily run, and recovery from the lake."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame

from hirelake.plans.loads import FileLoad, RunLoad, load_crawl, load_files
from hirelake.plans.postings import PostingsTable
from hirelake.plans.publishing import build_models, check_models
from hirelake.sources.lake import filter_lake_files
from hirelake.sources.store import TableStore

RETRY_DELAY_SECONDS = 300

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class DailyRunResult:
    """The load result and the number of failed data quality checks on the rebuilt models."""

    load: RunLoad | FileLoad
    failed_checks: int


def run_daily(
    pages: DataFrame,
    lake: str,
    table: PostingsTable,
    marts: TableStore,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> DailyRunResult:
    """Load crawled pages, rebuild the models, then run their data quality checks.

    Each stage starts only after the previous one succeeds and is retried once on failure. All
    stages are idempotent, so an interrupted job can simply be rerun. Failed checks do not roll
    back the marts; use ``publish_if_valid`` to publish only when the checks pass.
    """
    load_result = _run_with_retry(
        "load", lambda: load_crawl(pages, lake, table), retry_delay
    )
    _run_with_retry("build", lambda: build_models(table.read(), marts), retry_delay)
    failed_checks = _run_with_retry(
        "check", lambda: check_models(table.read(), marts), retry_delay
    )
    return DailyRunResult(load_result, failed_checks)


def rebuild(
    files: DataFrame, table: PostingsTable, marts: TableStore, batch_time: datetime
) -> DailyRunResult:
    """Recreate a lost postings table from the lake's files, then rebuild and check the models."""
    load_result = load_files(
        filter_lake_files(files), table.create_if_absent(), batch_time
    )
    build_models(table.read(), marts)
    return DailyRunResult(load_result, check_models(table.read(), marts))


def _run_with_retry(name: str, stage: Callable[[], Result], delay: float) -> Result:
    try:
        return stage()
    except Exception:
        log.exception("stage %s failed; trying once more in %g seconds", name, delay)
    time.sleep(delay)
    return stage()
