"""Classify roles using manually reviewed labels, including titles the keyword rules miss.

The model is naive Bayes over title terms and skills. It trains in one pass and is robust to a few
mislabelled rows. The counts are stored in a table and joined to postings, so the model scales to
any number of terms and roles.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.learning import features
from hirelake.session import shuffle_partitions, run_concurrently
from hirelake.sources.scratch import checkpoint, materialize

# Additive smoothing: pseudo-counts for each (role, term) pair and for each role's term total.
SMOOTHING = 0.1
PRIOR_TERMS = 1000


def predict_roles(staging: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each posting with its label, if any, and the role predicted from its title and skills.

    Predicts the most likely role among those seen with any of the posting's terms, falling back to
    the most frequent role. Postings in the ``test`` split are held out for evaluation.
    """
    terms = F.concat(features.title_terms("title"), features.skill_terms("raw_skills"))
    split = features.data_split(F.isnotnull("reviewed_role"), "unlabeled")
    postings = staging.join(labels, "job_id", "left").withColumn("data_split", split)
    training = checkpoint(
        postings.filter("data_split = 'train'")
        .select("reviewed_role", terms)
        .toDF("role", "terms")
    )
    # Every term starts at the role's `unseen` log probability; `evidence` corrects observed terms.
    evidence = F.log1p(F.count("*") / SMOOTHING).alias("evidence")
    unseen_log_prob = F.log(SMOOTHING / (F.sum(F.size("terms")) + PRIOR_TERMS)).alias(
        "unseen"
    )
    log_prior = F.log(F.count("*")).alias("prior")
    by_term_role = training.select("role", F.explode("terms").alias("term")).groupBy(
        "term", "role"
    )
    term_weights, role_stats = run_concurrently(
        staging.sparkSession,
        lambda: materialize(by_term_role.agg(evidence)),
        lambda: materialize(training.groupBy("role").agg(log_prior, unseen_log_prob)),
    )
    best_role = F.expr("max(struct(prior + length * unseen + evidence, role)).role")
    majority_class = role_stats.orderBy(F.desc("prior"), "role").first()
    posting_cols = ["job_id", "data_split", "reviewed_role"]
    # As long as the model is small enough to broadcast, both aggregations reuse this shuffle.
    return (
        postings.repartition(shuffle_partitions(staging.sparkSession), "job_id")
        .select(*posting_cols, terms.alias("terms"))
        .select(
            *posting_cols,
            F.size("terms").alias("length"),
            F.explode_outer("terms").alias("term")
        )
        .join(term_weights, "term", "left")
        .groupBy(*posting_cols, "length", "role")
        .agg(F.sum("evidence").alias("evidence"))
        .join(role_stats, "role", "left")
        .groupBy(posting_cols)
        .agg(
            F.coalesce(best_role, F.lit(majority_class and majority_class.role)).alias(
                "predicted_role"
            )
        )
    )
