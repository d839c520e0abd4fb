"""Declarative data quality checks on the columns of named models."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ModelChecks:
    """Uniqueness and not-null constraints on a model's columns."""

    model: str
    unique: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of ``column``, with their counts as ``copies``."""
    counts = df.groupBy(column).agg(F.count("*").alias("copies"))
    return counts.filter(F.col(column).isNotNull() & (F.col("copies") > 1))


def run_checks(
    models: Mapping[str, DataFrame], checks: Sequence[ModelChecks]
) -> DataFrame:
    """Return one row per check, with its number of ``failures`` and whether it ``passed``.

    A uniqueness check counts duplicated values; a not-null check counts rows.
    """
    results = (
        result
        for spec in checks
        for result in _count_failures(models[spec.model], spec)
    )
    return reduce(DataFrame.unionByName, results).withColumn(
        "passed", F.col("failures") == 0
    )


def _count_failures(df: DataFrame, checks: ModelChecks) -> Iterator[DataFrame]:
    """Yield one aggregation per uniqueness check and one for all of the model's not-null checks."""

    def build_result(column: str, check_name: str, failures: Column) -> Column:
        return F.struct(
            F.lit(checks.model).alias("model"),
            F.lit(column).alias("column_name"),
            F.lit(check_name).alias("check_name"),
            failures.alias("failures"),
        )

    def aggregate_results(source: DataFrame, results: list[Column]) -> DataFrame:
        return source.agg(F.array(results).alias("verdicts")).select(
            F.inline("verdicts")
        )

    for column in checks.unique:
        yield aggregate_results(
            find_duplicate_values(df, column),
            [build_result(column, "unique", F.count("*"))],
        )
    if checks.not_null:
        null_counts = {
            column: F.count_if(F.col(column).isNull()) for column in checks.not_null
        }
        yield aggregate_results(
            df,
            [build_result(column, "not_null", n) for column, n in null_counts.items()],
        )
