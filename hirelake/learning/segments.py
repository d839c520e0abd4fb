"""Derive market segments by unsupervised clustering of postings on their skills."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.skills import MIN_POSTINGS
from hirelake.operators.graphs import ConvergenceError
from hirelake.plans.models import explode_skills, skill_mart
from hirelake.sources.scratch import checkpoint, materialize_with_count, materialize


def segment_postings(
    staging: DataFrame,
    segments: int = 12,
    seed: int = 0,
    tolerance: float = 0.01,
    max_steps: int = 1000,
) -> DataFrame:
    """Assign a ``segment`` to each posting with a skill that meets the ``MIN_POSTINGS`` threshold.

    Runs k-means on vectors with one dimension per such skill, until no centroid moves by more than
    ``tolerance``. Identical vectors are deduplicated and weighted by their count, and are always
    assigned to the same segment.
    """
    frequent_skills = skill_mart(staging).filter(F.col("job_count") >= MIN_POSTINGS)
    frequent_skills, vocab_size = materialize_with_count(materialize, frequent_skills)
    posting_skills = checkpoint(
        explode_skills(staging)
        .join(frequent_skills, "skill_name", "left_semi")
        .groupBy("job_id")
        .agg(F.sort_array(F.collect_list("skill_name")).alias("skills"))
        .withColumn("skill_count", F.size("skills"))
    )
    skill_sets, num_skill_sets = materialize_with_count(
        checkpoint, posting_skills.groupBy("skills").count()
    )
    if num_skill_sets < 2:
        return posting_skills.select("job_id", "skill_count", F.lit(0).alias("segment"))
    vectorizer = CountVectorizer(
        inputCol="skills", outputCol="features", vocabSize=vocab_size
    ).fit(skill_sets)
    model = KMeans(
        k=min(segments, num_skill_sets),
        initMode="random",
        maxIter=max_steps,
        tol=tolerance,
        seed=seed,
        weightCol="count",
        predictionCol="segment",
    ).fit(vectorizer.transform(skill_sets))
    if model.summary.numIter >= max_steps:
        raise ConvergenceError(f"the segments are still moving after {max_steps} steps")
    return model.transform(vectorizer.transform(posting_skills)).select(
        "job_id", "skill_count", "segment"
    )
