"""Detect reposts that get a new business key because the title was slightly reworded.

Postings from one company with the same set of title tokens share a *title variant*. Similarity is
computed between variants rather than postings, so repeated postings add no extra comparisons.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.titles import title_words
from hirelake.operators.graphs import connected_components
from hirelake.operators.joins import join_totals
from hirelake.operators.near_duplicates import similar_pairs, spanning_pairs
from hirelake.schemas import MISSING
from hirelake.session import shuffle_partitions
from hirelake.sources.scratch import checkpoint, materialize
from hirelake.sources.tables import ensure_parallelism

MIN_SIMILARITY = Fraction(4, 5)

# Target postings per block. Large variants are split into blocks to spread pairing across tasks.
BLOCK_SIZE = 200

_TITLE_VARIANT_COLUMNS = ["scope", "items"]


def find_near_duplicate_pairs(
    staging: DataFrame, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Return same-company posting pairs whose title Jaccard similarity is at least ``threshold``.

    Output size is quadratic in a vacancy's repost count; :func:`cluster_reposts` avoids this.
    """
    titles = _tokenize_titles(staging).filter("scope IS NOT NULL")
    variants = _deduplicate_titles(titles)
    variants = variants.withColumn("blocks", F.ceil(F.col("postings") / BLOCK_SIZE))
    members = materialize(
        titles.join(variants, _TITLE_VARIANT_COLUMNS).select(
            "set_id", F.pmod(F.xxhash64("job_id"), "blocks").alias("block"), "job_id"
        )
    )
    self_pairs = variants.filter("postings > 1").select("set_id", "set_id", F.lit(1.0))
    blocks = variants.selectExpr("set_id", "explode(sequence(0, blocks - 1))")
    pairs = (
        similar_pairs(variants, threshold)
        .union(self_pairs)
        .join(blocks.toDF("set_a", "block_a"), "set_a")
        .join(blocks.toDF("set_b", "block_b"), "set_b")
    )
    num_partitions = shuffle_partitions(staging.sparkSession)
    for side in "ab":
        keys = [f"set_{side}", f"block_{side}"]
        pairs = pairs.repartition(num_partitions, *keys).join(
            members.toDF(*keys, f"job_{side}"), keys
        )
    return pairs.filter("set_a != set_b OR job_a < job_b").selectExpr(
        "least(job_a, job_b) AS job_id_a",
        "greatest(job_a, job_b) AS job_id_b",
        "similarity",
    )


def cluster_reposts(
    staging: DataFrame, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Cluster postings by the connected components of the near-duplicate graph.

    ``family_id`` is the cluster's lowest ``job_id``; unmatched postings form singleton clusters.
    """
    titles = _tokenize_titles(staging)
    variants = _deduplicate_titles(titles.filter("scope IS NOT NULL"))
    components = connected_components(
        spanning_pairs(variants, threshold).toDF("node_a", "node_b")
    )
    clusters = materialize(
        variants.join(components.toDF("set_id", "chain"), "set_id", "left").select(
            *_TITLE_VARIANT_COLUMNS,
            "postings",
            F.coalesce("chain", "set_id").alias("family"),
        )
    )
    sizes = clusters.groupBy("family").agg(F.sum("postings").alias("size"))
    return titles.join(
        join_totals(clusters, sizes, "family"), _TITLE_VARIANT_COLUMNS, "left"
    ).select(
        "job_id",
        F.coalesce("family", "job_id").alias("family_id"),
        F.coalesce("size", F.lit(1)).alias("family_size"),
    )


def _tokenize_titles(staging: DataFrame) -> DataFrame:
    """Tokenize titles and set ``scope`` to the company, or null if either is missing or empty."""
    company = F.lower("company_name")
    is_comparable = ~company.isin("", MISSING.lower()) & (F.size("items") > 0)
    tokenized = staging.withColumn("items", F.sort_array(title_words("title")))
    return checkpoint(
        tokenized.select(
            "job_id", F.when(is_comparable, company).alias("scope"), "items"
        )
    )


def _deduplicate_titles(titles: DataFrame) -> DataFrame:
    """Return distinct title variants with posting counts, identified by their lowest ``job_id``."""
    agg_exprs = F.min("job_id").alias("set_id"), F.count("*").alias("postings")
    return ensure_parallelism(
        materialize(titles.groupBy(_TITLE_VARIANT_COLUMNS).agg(*agg_exprs))
    )
