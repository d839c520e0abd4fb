"""Market basket analysis: co-occurrence counts and frequent itemsets.

The input is a table of *baskets*: a unique ``basket_id``, a sorted array of distinct ``items``,
and a ``weight`` counting the rows with exactly those items. Combinations are generated within each
row and feed directly into partial aggregation. There is no self-join on items, so even an item
that appears in a third of all baskets causes no join skew.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.sources.scratch import materialize

# Baskets with more items than this are split into tiles to spread pair counting across tasks.
TILE_SIZE = 256


def to_baskets(rows: DataFrame, id_column: str, items: Column) -> DataFrame:
    """Group rows by non-empty itemset, using the minimum ``id_column`` as the basket ID."""
    return (
        rows.groupBy(F.sort_array(items).alias("items"))
        .agg(F.min(id_column).alias("basket_id"), F.count("*").alias("weight"))
        .filter(F.size("items") > 0)
    )


def item_counts(baskets: DataFrame) -> DataFrame:
    """Return the total ``weight`` of the baskets containing each ``item``."""
    items = baskets.select(F.explode("items").alias("item"), "weight")
    return items.groupBy("item").agg(F.sum("weight").alias("weight"))


def filter_basket_items(baskets: DataFrame, items: DataFrame) -> DataFrame:
    """Keep only the given items in each basket, dropping baskets that become empty."""
    return (
        baskets.select("basket_id", "weight", F.explode("items").alias("item"))
        .join(items, "item", "left_semi")
        .groupBy("basket_id", "weight")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )


def pair_counts(baskets: DataFrame) -> DataFrame:
    """Return the total ``weight`` of the baskets containing each pair, with ``item_a < item_b``."""
    size = F.size("items")
    untiled = baskets.filter(size <= TILE_SIZE).selectExpr(
        "items AS left", "items AS right", "weight"
    )
    tile_starts = F.sequence(F.lit(1), size, F.lit(TILE_SIZE))
    tiled = (
        baskets.filter(size > TILE_SIZE)
        .select("*", F.explode(tile_starts).alias("first"))
        .select(
            "*", F.explode(F.sequence("first", size, F.lit(TILE_SIZE))).alias("second")
        )
        .select(
            *(F.slice("items", start, TILE_SIZE) for start in ("first", "second")),
            "weight"
        )
        .repartition(baskets.sparkSession.sparkContext.defaultParallelism)
    )
    return (
        untiled.union(tiled)
        .select(F.explode("left").alias("item_a"), "right", "weight")
        .select("item_a", F.explode("right").alias("item_b"), "weight")
        .filter("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(F.sum("weight").alias("weight"))
    )


def frequent_itemsets(baskets: DataFrame, min_weight: int, max_size: int) -> DataFrame:
    """Return all sets of 2 to ``max_size`` ``items`` with weighted support of at least ``min_weight``.

    Itemsets grow one item at a time, and only frequent ones are extended. MLlib's FP-growth has no
    size limit: a few baskets sharing forty items would make it enumerate 2**40 itemsets.
    """
    frequent_items = materialize(
        item_counts(baskets).filter(F.col("weight") >= min_weight)
    )
    pruned = materialize(
        filter_basket_items(baskets, frequent_items).filter(F.size("items") > 1)
    )
    prefixes = _extend_prefixes(
        pruned.selectExpr("slice(items, 1, 0) AS items", "items AS rest", "weight")
    )
    levels = []
    for _ in range(2, max_size + 1):
        candidates = _extend_prefixes(prefixes)
        support = candidates.groupBy("items").agg(F.sum("weight").alias("weight"))
        levels.append(materialize(support.filter(F.col("weight") >= min_weight)))
        prefixes = candidates.join(levels[-1], "items", "left_semi")
    return reduce(DataFrame.union, levels)


def _extend_prefixes(prefixes: DataFrame) -> DataFrame:
    """Extend ``items`` with each element of ``rest``; the elements after it become the new ``rest``."""
    return prefixes.select("*", F.posexplode("rest").alias("index", "item")).select(
        F.concat("items", F.array("item")).alias("items"),
        F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest"),
        "weight",
    )
