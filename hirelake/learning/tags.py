"""Suggest skill tags for untagged postings based on their titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.skills import skill_list
from hirelake.learning import features
from hirelake.operators.ranking import top_n_per_group
from hirelake.sources.scratch import materialize

# Smoothing pseudo-count: extra postings assumed to contain the term but not the skill.
PRIOR_POSTINGS = 5


def suggest_skills(staging: DataFrame, limit: int = 3) -> DataFrame:
    """Predict the most likely skills for untagged and held-out postings from the title alone.

    A skill's score is its highest listing rate across the title's terms. Only a term's top
    ``limit`` skills can therefore be suggested, so the model stores only those.
    """
    terms = features.title_terms("title").alias("terms")
    postings = materialize(
        staging.select(
            "job_id", terms, skill_list("raw_skills").alias("skills")
        ).withColumn("data_split", features.data_split(F.size("skills") > 0, "unknown"))
    )
    # Add an empty term to every training title to capture the most frequent skills overall.
    training = postings.filter("data_split = 'train'").withColumn(
        "term", F.explode(F.array_prepend("terms", ""))
    )
    term_skills = training.select("term", F.explode("skills").alias("skill_name"))
    counts = term_skills.groupBy("term", "skill_name").agg(F.count("*").alias("listed"))
    top_skills = top_n_per_group(
        counts, ["term"], limit, [F.desc("listed"), "skill_name"], "position"
    )
    rate = (F.col("listed") / (F.col("count") + PRIOR_POSTINGS)).alias("rate")
    model = materialize(
        top_skills.join(training.groupBy("term").count(), "term").select(
            "term", "skill_name", rate
        )
    )
    postings_to_score = postings.filter("data_split != 'train'")
    # Attach the few fallback skills as a scalar subquery; a join would skew all rows onto one key.
    fallback_skills = model.filter("term = ''").agg(
        F.collect_list(F.struct("skill_name", "rate"))
    )
    scores = (
        postings_to_score.select(
            "job_id", "data_split", F.explode("terms").alias("term")
        )
        .join(model, "term")
        .drop("term")
        .union(
            postings_to_score.withColumn("fallback", fallback_skills.scalar()).select(
                "job_id", "data_split", F.inline("fallback")
            )
        )
        .groupBy("job_id", "data_split", "skill_name")
        .agg(F.max("rate").alias("score"))
    )
    order_by = [F.desc("score"), "skill_name"]
    return top_n_per_group(
        scores, ["job_id"], limit, order_by, "suggestion_rank"
    ).select("job_id", "suggestion_rank", "data_split", "skill_name")
