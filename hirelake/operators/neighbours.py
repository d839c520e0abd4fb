"""Approximate nearest neighbours by Jaccard similarity, with a fixed candidate count per set.

Each round applies a new random permutation to the items and sorts the sets by their first few
items. Two sets share the first item with a probability equal to their similarity (MinHash), so
similar sets sort close together. Exact similarity is computed only within a small window around
each set. This adapts to the data like an LSH forest (Bawa et al., WWW 2005): when many sets share
a frequent item, later items break the tie, so no bucket needs an all-pairs comparison.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.operators.near_duplicates import jaccard
from hirelake.operators.ranking import top_n_per_group
from hirelake.session import shuffle_partitions
from hirelake.sources.scratch import checkpoint, materialize
from hirelake.sources.tables import ensure_parallelism

NUM_ROUNDS = 16
NEIGHBOUR_WINDOW_SIZE = 8

_SKETCH_SIZE = 8


def find_nearest_neighbours(df: DataFrame, k: int) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbours of each ``row_id`` by its ``items``.

    Returns ``row_id``, ``neighbour_id``, ``rank`` and the exact ``similarity``, which is always
    positive. ``items`` must be an array of distinct values.
    """
    items = F.sort_array(F.transform("items", lambda item: F.xxhash64(item)))
    df = checkpoint(df.select("row_id", items.alias("items")))
    # Rows with identical items have the same neighbours, so k + 1 rows per item set are enough.
    sets = materialize(
        top_n_per_group(
            df.filter("size(items) > 0"), ["items"], k + 1, ["row_id"], "position"
        )
        .groupBy("items")
        .agg(F.min("row_id").alias("set_id"), F.collect_list("row_id").alias("members"))
    )
    self_pairs = sets.selectExpr("set_id", "set_id AS partner", "1D AS similarity")
    order = [F.desc("similarity"), "partner"]
    nearest = top_n_per_group(
        score_candidates(sets).distinct(), ["set_id"], k, order, "position"
    )
    entry = F.expr("struct(-similarity, neighbour_id, similarity)")
    top_neighbours = materialize(
        nearest.drop("position")
        .union(self_pairs)
        .join(
            sets.selectExpr("set_id AS partner", "explode(members) AS neighbour_id"),
            "partner",
        )
        .groupBy("set_id")
        .agg(F.slice(F.sort_array(F.collect_list(entry)), 1, k + 1).alias("nearest"))
        .join(sets, "set_id")
    )
    neighbours = F.filter(
        "nearest", lambda candidate: candidate.neighbour_id != F.col("row_id")
    )
    return (
        df.join(top_neighbours, "items")
        .select(
            "row_id", F.posexplode(F.slice(neighbours, 1, k)).alias("index", "entry")
        )
        .selectExpr(
            "row_id", "entry.neighbour_id", "index + 1 AS rank", "entry.similarity"
        )
    )


def score_candidates(sets: DataFrame) -> DataFrame:
    """Return candidate (``set_id``, ``partner``, ``similarity``) rows, including duplicates."""
    hashes = F.sort_array(F.transform("items", lambda item: F.hash("round", item)))
    sketches = (
        ensure_parallelism(sets)
        .withColumn("round", F.explode(F.sequence(F.lit(1), F.lit(NUM_ROUNDS))))
        .withColumn(
            "sketch", F.array_prepend(F.slice(hashes, 1, _SKETCH_SIZE), F.col("round"))
        )
        .selectExpr("sketch", "struct(set_id, items) AS entry")
    )
    return (
        sorted_neighbourhood_pairs(sketches, NEIGHBOUR_WINDOW_SIZE)
        .withColumn("similarity", jaccard("entry.items", "other.items"))
        .selectExpr("""stack(2, entry.set_id, other.set_id, similarity,
                        other.set_id, entry.set_id, similarity)
               AS (set_id, partner, similarity)""")
        .filter("similarity > 0 AND set_id != partner")
    )


def sorted_neighbourhood_pairs(df: DataFrame, window_size: int) -> DataFrame:
    """Pair each ``entry`` with the next ``window_size`` entries by ``sketch``, as ``other``.

    Rows are range-partitioned evenly, even when many sketches are equal. Entries are paired only
    within a partition.
    """
    df = checkpoint(df.withColumn("lot", F.xxhash64("sketch", "entry")))
    order = "sketch", "lot"
    partitioned = df.repartitionByRange(shuffle_partitions(df.sparkSession), *order)
    window = Window.partitionBy("stretch").orderBy(*order)
    next_entries = F.array(
        *(F.lead("entry", i).over(window) for i in range(1, window_size + 1))
    )
    return (
        partitioned.withColumn("stretch", F.spark_partition_id())
        .select("entry", next_entries.alias("others"))
        .select("entry", F.explode("others").alias("other"))
        .filter("other IS NOT NULL")
    )
