"""Named queries for the ML models. Each takes a SparkSession and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.learning import forecast, pay, roles, segments, substitutes, tags
from hirelake.plans.models import build_staging
from hirelake.sources.tables import read_table, ensure_parallelism


def predict_missing_salary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict pay for every posting with a model trained on stated salaries.

    ``data_split`` is ``train``, ``test`` (stated, but held out) or ``unknown``.
    """
    return pay.estimate_pay(_staging(spark, sf_dir))


def learn_job_role(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each posting's role with a model trained on manually reviewed labels.

    ``data_split`` is ``train``, ``test`` (labelled, but held out) or ``unlabeled``.
    """
    return roles.predict_roles(
        _staging(spark, sf_dir), read_table(spark, sf_dir, "role_labels")
    )


def suggest_missing_skills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest the top three skill tags for untagged postings, based on the title.

    Untagged postings have ``data_split`` set to ``unknown``. A fifth of the tagged postings are
    held out as ``test`` to evaluate the suggestions.
    """
    return tags.suggest_skills(_staging(spark, sf_dir))


def skill_substitutes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return up to five substitutes per skill, such as competing frameworks.

    ``score`` is the product of ``similarity`` (similar job contexts), ``avoidance`` (low
    co-occurrence) and ``likeness`` (similar prominence). Skills with no close match are omitted.
    """
    return substitutes.find_substitutes(_staging(spark, sf_dir))


def job_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster postings by their skills into twelve market segments."""
    return segments.segment_postings(
        build_staging(read_table(spark, sf_dir, "raw_jobs"))
    )


def forecast_skill_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each skill's demand for the latest two weeks from the preceding weeks."""
    return forecast.backtest_demand(read_table(spark, sf_dir, "scraped_jobs"))


def _staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_staging(ensure_parallelism(read_table(spark, tables_dir, "raw_jobs")))
