"""Skill demand and co-occurrence analytics."""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.skills import MIN_POSTINGS, skill_list, spelling_key
from hirelake.operators import baskets, graphs
from hirelake.operators.neighbours import find_nearest_neighbours
from hirelake.operators.ranking import top_n_per_group
from hirelake.plans.models import with_classes
from hirelake.sources.scratch import materialize, materialize_with_metric


def rank_skills_by_role(staging: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top skills per role and the share of the role's postings that list each."""
    # Prepend an empty-string sentinel to count all postings per role. It never collides with a
    # real skill and always ranks first.
    skills = F.explode(F.array_prepend(skill_list("raw_skills"), "")).alias(
        "skill_name"
    )
    counts = (
        with_classes(staging)
        .select("job_role", skills)
        .groupBy("job_role", "skill_name")
        .agg(F.count("*").alias("job_count"))
    )
    order_by = [F.desc("job_count"), "skill_name"]
    role_job_count = F.max("job_count").over(Window.partitionBy("job_role"))
    return (
        top_n_per_group(counts, ["job_role"], limit + 1, order_by, "position")
        .select(
            "job_role",
            (F.col("position") - 1).alias("skill_rank"),
            "skill_name",
            "job_count",
            (F.col("job_count") / role_job_count).alias("role_share"),
        )
        .filter("skill_rank > 0")
    )


def build_normalized_skills_mart(staging: DataFrame) -> DataFrame:
    """Build the skills mart by normalized key, displaying each skill's most frequent spelling."""
    keys, index = F.col("keys"), F.col("index")
    # Count only the first spelling when a posting lists a skill several times. Duplicates are
    # rare, so skip the array search when all keys are distinct.
    is_first = F.col("all_differ") | (F.array_position(keys, keys[index]) == index + 1)
    spelling_counts = (
        staging.select(skill_list("raw_skills").alias("names"))
        .withColumn("keys", F.transform("names", spelling_key))
        .withColumn("all_differ", F.size(F.array_distinct(keys)) == F.size(keys))
        # Use an outer explode, or Spark would split every list again to pre-filter empty arrays.
        .select(
            keys, "all_differ", F.posexplode_outer("names").alias("index", "skill_name")
        )
        .groupBy(keys[index].alias("skill_key"), "skill_name")
        .agg(F.count("*").alias("listed"), F.count_if(is_first).alias("listed_first"))
    )
    return (
        spelling_counts.groupBy("skill_key").agg(
            F.min_by("skill_name", F.struct(-F.col("listed"), "skill_name")).alias(
                "display_name"
            ),
            F.count("*").alias("spelling_count"),
            F.sum("listed_first").alias("job_count"),
        )
        # Filter on the display name: a predicate on the key would be pushed down to the scan
        # and also duplicate work.
        .filter(spelling_key("display_name") != "")
    )


def build_skill_baskets(staging: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct skill sets as baskets and the number of postings with any skill."""
    skill_baskets = baskets.to_baskets(staging, "job_id", skill_list("raw_skills"))
    return materialize_with_metric(
        materialize, skill_baskets, F.coalesce(F.sum("weight"), F.lit(0))
    )


def find_skill_pairs(staging: DataFrame, min_postings: int = MIN_POSTINGS) -> DataFrame:
    """Return co-occurring skill pairs with their posting count and ``lift``."""
    skill_baskets, posting_count = build_skill_baskets(staging)
    frequent_skills = materialize(
        baskets.item_counts(skill_baskets).filter(F.col("weight") >= min_postings)
    )
    pair_counts = baskets.pair_counts(
        baskets.filter_basket_items(skill_baskets, frequent_skills)
    )
    lift = (
        F.col("job_count")
        * float(posting_count)
        / (F.col("jobs_a").cast("double") * F.col("jobs_b"))
    )
    return (
        pair_counts.toDF("skill_a", "skill_b", "job_count")
        .filter(F.col("job_count") >= min_postings)
        .join(frequent_skills.toDF("skill_a", "jobs_a"), "skill_a")
        .join(frequent_skills.toDF("skill_b", "jobs_b"), "skill_b")
        .select("skill_a", "skill_b", "job_count", lift.alias("lift"))
    )


def find_frequent_skill_sets(
    staging: DataFrame, support_divisor: int = 200, max_size: int = 4
) -> DataFrame:
    """Return skill itemsets with support of at least 1/``support_divisor`` among postings with skills."""
    skill_baskets, posting_count = build_skill_baskets(staging)
    itemsets = baskets.frequent_itemsets(
        skill_baskets,
        max(MIN_POSTINGS, ceil(posting_count / support_divisor)),
        max_size,
    )
    return itemsets.select(
        F.array_join("items", ", ").alias("bundle"),
        F.size("items").alias("bundle_size"),
        F.col("weight").alias("job_count"),
    )


def centrality(staging: DataFrame) -> DataFrame:
    """Compute each skill's PageRank in the co-occurrence graph, weighted by shared postings."""
    skill_baskets, _ = build_skill_baskets(staging)
    edges = baskets.pair_counts(skill_baskets).toDF("node_a", "node_b", "weight")
    return graphs.pagerank(edges).toDF("skill_name", "partner_count", "centrality")


def detect_skill_communities(staging: DataFrame) -> DataFrame:
    """Detect communities in the skill co-occurrence graph."""
    edges = find_skill_pairs(staging).drop("lift").toDF("node_a", "node_b", "weight")
    return graphs.communities(edges).toDF("skill_name", "community", "link_weight")


def find_similar_postings(staging: DataFrame, limit: int = 5) -> DataFrame:
    """Return each posting's nearest neighbours by skill overlap."""
    posting_skills = staging.select("job_id", skill_list("raw_skills")).toDF(
        "row_id", "items"
    )
    return find_nearest_neighbours(posting_skills, limit).toDF(
        "job_id", "similar_job_id", "match_rank", "similarity"
    )
