"""Find substitute skills, such as competing frameworks.

Substitutes appear in similar job contexts but rarely co-occur. They also have similar prominence:
a language that appears in job titles is replaced by another such language, and a database listed
as a secondary skill by another database. Complements, such as a language and its framework, also
share contexts but co-occur more often than chance. Spelling variants of a skill are merged.

Job context is derived from titles only. A posting's other tags would be misleading, since each
substitute comes with its own stack.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.analytics.skills import build_normalized_skills_mart
from hirelake.functions.skills import MIN_POSTINGS, skill_keys, spelling_key
from hirelake.functions.titles import LEVELS, ROLES, title_words
from hirelake.operators import baskets
from hirelake.operators.joins import join_totals
from hirelake.operators.neighbours import sorted_neighbourhood_pairs
from hirelake.operators.ranking import top_n_per_group
from hirelake.plans.models import with_classes
from hirelake.session import configured, shuffle_partitions
from hirelake.sources.scratch import (
    materialize_with_count,
    materialize,
    materialize_with_metric,
)

MINHASH_ROUNDS = 24
NEIGHBOUR_WINDOW = 6

# Broadcast up to this many candidate pairs; use a shuffle join above the threshold.
MAX_BROADCAST_PAIRS = 1_000_000

_SKETCH_SIZE = 3
_WEIGHTS_PER_TASK = 500_000

# Lets a join skip the shuffle when both inputs are co-partitioned on just one of the join keys.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Expected co-occurrence count at which two skills that never co-occur get an avoidance of 0.5.
_UNCERTAINTY_FACTOR = 2


def find_substitutes(
    staging: DataFrame,
    limit: int = 5,
    min_similarity: float = 0.35,
    min_score: float = 0.1,
) -> DataFrame:
    """Return the top substitutes per skill, omitting skills with no sufficiently similar match.

    ``similarity`` is the cosine similarity of the skills' role and title-word vectors.
    ``avoidance`` is near 1 if they never co-occur despite a high expected count, and 0 if they
    co-occur as often as expected by chance. ``likeness`` is 1 if they have equal posting counts and
    title mention rates. ``score`` is the product of the three.
    """
    classified = with_classes(staging).select(
        "job_id", "title", "job_role", skill_keys("raw_skills").alias("skills")
    )
    postings, num_postings = materialize_with_metric(
        materialize, classified, F.count_if(F.size("skills") > 0)
    )
    postings = postings.filter(F.size("skills") > 0)
    skills = materialize(_compute_skill_stats(staging, postings))
    profiles = materialize(_build_context_vectors(postings, skills, num_postings))

    skill_baskets = baskets.to_baskets(postings, "job_id", F.col("skills"))
    cooccurrences = baskets.pair_counts(
        baskets.filter_basket_items(skill_baskets, skills.selectExpr("skill AS item"))
    )
    expected = F.col("jobs") / num_postings * F.col("other_jobs")
    factors = {
        "avoidance": (expected - F.coalesce("shared_jobs", F.lit(0)))
        / (expected + _UNCERTAINTY_FACTOR),
        "likeness": _ratio_similarity("jobs", "other_jobs")
        * _ratio_similarity("named", "other_named"),
    }
    # Similarity is in [0, 1], so the other factors bound the score and let us prune pairs early.
    candidates = materialize(
        _find_candidate_pairs(profiles)
        .join(
            cooccurrences.toDF("skill", "other", "shared_jobs"),
            ["skill", "other"],
            "left",
        )
        .join(skills, "skill")
        .join(skills.toDF("other", "other_name", "other_jobs", "other_named"), "other")
        .withColumns(factors)
        .filter(F.expr("greatest(avoidance * likeness, 0)") >= min_score)
    )
    scored_pairs = (
        _with_similarity(candidates.select("skill", "other"), profiles)
        .filter(F.col("similarity") >= min_similarity)
        .join(candidates, ["skill", "other"])
        .withColumn("score", F.expr("similarity * avoidance * likeness"))
        .filter(F.col("score") >= min_score)
        .selectExpr(
            "*",
            "stack(2, name, other_name, other_name, name) AS (skill_name, substitute)",
        )
    )
    order_by = [F.desc("score"), "substitute"]
    return top_n_per_group(
        scored_pairs, ["skill_name"], limit, order_by, "substitute_rank"
    ).select(
        "skill_name", "substitute_rank", "substitute", "similarity", *factors, "score"
    )


def _compute_skill_stats(staging: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each frequent skill's name, job count and smoothed title mention rate (``named``)."""
    normalized = postings.withColumn("title", spelling_key("title"))
    title_skills = normalized.select("title", F.explode("skills").alias("skill"))
    title_mentions = title_skills.groupBy("skill").agg(
        F.expr("count_if(contains(title, skill)) AS titles")
    )
    return (
        build_normalized_skills_mart(staging)
        .filter(F.col("job_count") >= MIN_POSTINGS)
        .selectExpr("skill_key AS skill", "display_name AS name", "job_count AS jobs")
        .join(title_mentions, "skill")
        .selectExpr("skill", "name", "jobs", "(titles + 1) / (jobs + 2) AS named")
    )


def _build_context_vectors(
    postings: DataFrame, skills: DataFrame, num_postings: int
) -> DataFrame:
    """Build each skill's profile: a unit vector of weights by ``context`` (role or title word).

    A context is weighted by how far its rate in the skill's postings exceeds its overall rate,
    which downweights generic words. Seniority words, skill names and the default role are excluded.
    """
    level_words = [word.strip() for rule in LEVELS.rules for word in rule.anywhere]
    words = F.array_except(title_words("title"), F.lit(level_words))
    contexts = F.array_remove(F.array_append(words, F.col("job_role")), ROLES.default)
    posting_contexts = postings.select("skills", F.explode(contexts).alias("context"))
    context_counts = (
        posting_contexts.groupBy("context")
        .agg(F.count("*").alias("context_jobs"))
        .join(skills.selectExpr("skill AS context"), "context", "left_anti")
    )
    by_context_skill = posting_contexts.withColumn(
        "skill", F.explode("skills")
    ).groupBy("context", "skill")
    excess_rates = (
        join_totals(
            by_context_skill.agg(F.count("*").alias("shared_jobs")),
            context_counts,
            "context",
        )
        .join(skills, "skill")
        .selectExpr(
            "skill",
            "context",
            f"shared_jobs / jobs - context_jobs / {num_postings} AS excess",
        )
        .filter("excess > 0")
    )
    norms = excess_rates.groupBy("skill").agg(
        F.expr("sqrt(sum(excess * excess)) AS length")
    )
    return join_totals(excess_rates, norms, "skill").selectExpr(
        "skill", "context", "excess / length AS weight"
    )


def _find_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Return pairs (``skill`` < ``other``) whose weighted MinHash sketches sort close together."""
    uniform_sample = (F.pmod(F.xxhash64("draw", "context"), F.lit(1 << 30)) + 0.5) / (
        1 << 30
    )
    # Each draw samples one context with probability equal to its squared weight.
    sampled_hash = F.min_by(
        F.hash("draw", "context"), -F.log(uniform_sample) / F.col("weight") ** 2
    )
    # Repartition by skill first so the exploded draws are aggregated without a shuffle.
    sketches = (
        profiles.repartition(shuffle_partitions(profiles.sparkSession), "skill")
        .withColumn(
            "draw", F.expr(f"explode(sequence(0, {MINHASH_ROUNDS * _SKETCH_SIZE - 1}))")
        )
        .groupBy("skill", "draw")
        .agg(sampled_hash.alias("winner"))
        .groupBy(
            F.col("skill").alias("entry"),
            (F.col("draw") % MINHASH_ROUNDS).alias("round"),
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("draw", "winner")))["winner"].alias(
                "sketch"
            )
        )
    )
    return (
        sorted_neighbourhood_pairs(sketches, NEIGHBOUR_WINDOW)
        .filter("entry != other")
        .selectExpr("least(entry, other) AS skill", "greatest(entry, other) AS other")
        .distinct()
    )


def _with_similarity(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute cosine similarity for the materialized ``pairs`` that share a context.

    Profiles are partitioned by context once. Each task computes partial dot products, which avoids
    reshuffling a profile for every pair it belongs to.
    """
    spark = pairs.sparkSession
    paired_skills = pairs.selectExpr("explode(array(skill, other)) AS skill").distinct()
    weights, num_weights = materialize_with_count(
        materialize, profiles.join(paired_skills, "skill", "left_semi")
    )
    num_partitions = max(shuffle_partitions(spark), num_weights // _WEIGHTS_PER_TASK)
    weights = weights.repartition(num_partitions, "context")
    other_weights = weights.toDF("other", "context", "other_weight").hint(
        "shuffle_hash"
    )
    if pairs.count() <= MAX_BROADCAST_PAIRS:
        pairs = F.broadcast(pairs)
    # Round to nine decimals so floating-point summation order cannot affect tie-breaking.
    cosine = F.round(F.sum(F.col("weight") * F.col("other_weight")), 9)
    with configured(spark, _COPARTITIONED_JOIN_CONF):
        return materialize(
            weights.join(pairs, "skill")
            .join(other_weights, ["other", "context"])
            .groupBy("skill", "other")
            .agg(cosine.alias("similarity"))
        )


def _ratio_similarity(first: str, second: str) -> Column:
    """Score two positive columns as 1 when equal, approaching 0 as their ratio diverges."""
    return 2 * F.least(first, second) / (F.col(first) + F.col(second))
