"""Intermediate results in the shared folder named by ``spark.checkpoint.dir``.

Both kinds cut the lineage and survive the loss of executors. A *checkpoint* is the cheaper to make.
A *materialized* result is a Parquet table: later steps read only the columns they need, and the
optimizer knows its true size, so it broadcasts the table in joins only if it really is small.
"""

import tempfile
from collections.abc import Callable
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.session import is_local_mode
from hirelake.sources.files import TemporaryFolder

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(_application_folder(f"file:{tempfile.gettempdir()}"))
    return sc.getCheckpointDir()


def scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder that is cleaned up when the application ends."""
    return f"{_application_folder(get_shared_folder(spark))}/{prefix}-{uuid4().hex}"


@cache
def _application_folder(parent: str) -> str:
    folder = TemporaryFolder(SparkSession.active(), parent, "hirelake")
    folder.remove_at_exit()
    return folder.uri


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and read them back."""
    location = scratch_location(rows.sparkSession, "step")
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder."""
    folder = get_shared_folder(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return rows.checkpoint()


def materialize_with_metric(
    materializer: Materializer, rows: DataFrame, metric: Column
) -> tuple[DataFrame, Any]:
    """Checkpoint or materialize ``rows``; return the result and ``metric`` aggregated over it."""
    materialized = materializer(rows)
    return materialized, materialized.agg(metric).first()[0]


def materialize_with_count(
    materializer: Materializer, rows: DataFrame
) -> tuple[DataFrame, int]:
    """Call :func:`materialize_with_metric` with the row count as the metric."""
    return materialize_with_metric(materializer, rows, F.count("*"))
