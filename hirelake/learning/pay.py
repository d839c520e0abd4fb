"""Estimate pay for the many postings with no stated salary.

Seniority, role, skills and employer have multiplicative effects on pay, so the model is a ridge
regression on the log of the minimum salary.
"""

from math import log

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.salary import PLAUSIBLE_USD_RANGE, parse_usd_bounds
from hirelake.learning import features
from hirelake.operators.graphs import ConvergenceError
from hirelake.sources.scratch import checkpoint, materialize_with_metric

NUM_FEATURES = 1 << 16

# L2 regularization strength, as a pseudo-count of postings in which a term has no effect.
PRIOR_POSTINGS = 2.0


def estimate_pay(
    staging: DataFrame, tolerance: float = 1e-3, max_steps: int = 1000
) -> DataFrame:
    """Return each posting's stated minimum salary, if plausible, and its predicted salary.

    Training stops when the relative change in loss falls below ``tolerance``.
    Postings in the ``test`` split are held out for evaluation.
    """
    label = F.col("label")
    postings, (label_count, label_mean, label_stddev) = materialize_with_metric(
        checkpoint,
        _build_examples(staging),
        F.struct(F.count(label), F.avg(label), F.stddev_pop(label)),
    )
    log_min, log_max = map(log, PLAUSIBLE_USD_RANGE)
    if label_stddev:
        # MLlib averages the loss over rows and divides the penalty by the label standard deviation.
        reg_param = PRIOR_POSTINGS * label_stddev / label_count
        model = LinearRegression(
            regParam=reg_param, standardization=False, maxIter=max_steps, tol=tolerance
        ).fit(postings.filter(label.isNotNull()))
        if model.summary.totalIterations >= max_steps:
            raise ConvergenceError(
                f"the pay model is still improving after {max_steps} steps"
            )
        predictions = model.transform(postings)
    else:
        predictions = postings.withColumn(
            "prediction", F.lit(label_mean or (log_min + log_max) / 2)
        )
    estimate = F.exp(F.least(F.greatest("prediction", F.lit(log_min)), F.lit(log_max)))
    return predictions.select(
        "job_id", "data_split", "known_usd", estimate.alias("predicted_usd")
    )


def _build_examples(staging: DataFrame) -> DataFrame:
    """Build ``features`` for every posting, setting ``label`` on training rows only."""
    min_salary, _ = parse_usd_bounds(F.col("raw_salary"))
    terms = F.concat(
        features.title_terms("title"),
        features.skill_terms("raw_skills"),
        features.company_terms("company_name"),
    )
    return (
        features.with_features(staging, terms, NUM_FEATURES)
        .select("job_id", "features", min_salary.alias("stated"))
        .withColumn(
            "known_usd",
            F.when(F.col("stated").between(*PLAUSIBLE_USD_RANGE), F.col("stated")),
        )
        .withColumn(
            "data_split", features.data_split(F.isnotnull("known_usd"), "unknown")
        )
        .withColumn("label", F.when(F.col("data_split") == "train", F.log("known_usd")))
    )
