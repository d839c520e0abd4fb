"""Exact Jaccard similarity join for finding near-duplicate sets.

The input has a unique ``set_id``, a ``scope`` within which sets are compared, and a sorted,
non-empty array of distinct ``items``. No two rows in a scope have the same items. The threshold
must be at least 0.5.

Two near-duplicate sets become equal after a few items are dropped from each. Short sets therefore
enumerate these subsets (*cores*) and are joined on the core and the number of dropped items. Every
joined row is a true match, so the cost scales with the output, not quadratically with the scope.

Long sets have too many cores to enumerate. Their items are hashed into parts, so a few differences
affect only a few parts, and they are joined on signatures of what remains after dropping whole
parts (Arasu, Ganti and Kaushik, VLDB 2006). A signature covers at least half of a section's parts,
so unrelated sets rarely become candidates, however frequent their items are.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.dedup import keep_first
from hirelake.operators.joins import join_totals
from hirelake.sources.scratch import checkpoint

MAX_SHORT_SET_SIZE = 14

_CORE_HASH_COLUMNS = ("core_high", "core_low")

# A long set is split into sections with this many parts each. A signature drops at most half.
_NUM_PARTS = 8
_MAX_DROPPED_PARTS = _NUM_PARTS // 2


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two arrays: intersection size over union size."""
    overlap = F.size(F.array_intersect(left, right))
    return overlap / (F.size(left) + F.size(right) - overlap)


def similar_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs ``set_a`` < ``set_b`` within a scope with ``similarity`` >= threshold."""
    cores = _generate_cores(sets, threshold)
    ranked = _sort_items_by_frequency(sets, threshold)
    short_pairs = _join_on_cores(cores, cores, threshold)
    matches = _canonicalize_pairs(
        short_pairs.union(_join_on_signatures(ranked, ranked, threshold))
    )
    return matches.groupBy("set_a", "set_b").agg(
        F.max("similarity").alias("similarity")
    )


def spanning_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a subset of :func:`similar_pairs` with the same connected components.

    Equivalent sets are joined through one representative, so a million variants of a set produce
    only a million edges. Short sets are equivalent on a core they share. Long sets of equal size
    are equivalent if they differ only in items that no other set has.
    """
    cores = _generate_cores(sets, threshold)
    ranked = _sort_items_by_frequency(sets, threshold)
    core_representatives = cores.groupBy(*_CORE_HASH_COLUMNS, "size", "dropped").agg(
        F.min("set_id").alias("set_id")
    )
    short_pairs = _join_on_cores(
        cores, core_representatives.hint("rebalance"), threshold
    )

    size = F.size("items")
    shared = F.slice("items", F.col("unshared") + 1, size)
    group_key = F.struct(
        size, F.when(size > MAX_SHORT_SET_SIZE, shared).otherwise(F.col("items"))
    )
    keyed_sets = ranked.withColumn("kind", group_key)
    representatives = checkpoint(
        keep_first(keyed_sets, ["scope", "kind"], ["set_id"]).drop("kind")
    )
    long_pairs = _join_on_signatures(ranked, representatives, threshold).union(
        _join_on_signatures(representatives, ranked, threshold)
    )
    matches = _canonicalize_pairs(short_pairs.union(long_pairs))
    return matches.drop("similarity").distinct()


def _max_missing_items(size: Column, threshold: Fraction) -> Column:
    """Return the maximum number of a set's items that a similar set can be missing."""
    return F.floor(size * (1 - threshold).numerator / (1 - threshold).denominator).cast(
        "int"
    )


def _generate_cores(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Enumerate the cores of each short set, with their ``size`` and ``dropped`` item count.

    A core is shuffled as a 128-bit fingerprint of its scope and items, in ``_CORE_HASH_COLUMNS``.
    """
    core = F.col("core")
    dropped = F.col("dropped")
    position = F.col("position")
    size = F.size(core)
    # Items are dropped from left to right; position 0 means no further items are dropped.
    can_drop = position.between(1, size) & (
        dropped < _max_missing_items(size + dropped, threshold)
    )
    choices = F.when(
        can_drop, F.array_prepend(F.sequence(position, size), 0)
    ).otherwise(F.lit([0]))
    reduced_core = F.concat(
        F.slice(core, 1, position - 1), F.slice(core, position + 1, size)
    )
    updates = {
        "core": F.when(position > 0, reduced_core).otherwise(core),
        "dropped": dropped + (position > 0).cast("int"),
    }
    cores = sets.filter(F.size("items") <= MAX_SHORT_SET_SIZE).selectExpr(
        "scope", "set_id", "items AS core", "0 AS dropped", "1 AS position"
    )
    for _ in range(int(MAX_SHORT_SET_SIZE * (1 - threshold))):
        cores = cores.withColumn("position", F.explode(choices)).withColumns(updates)
    fingerprint = F.xxhash64("scope", core), F.xxhash64(core, "scope")
    return cores.select(*fingerprint, "set_id", size, dropped).toDF(
        *_CORE_HASH_COLUMNS, "set_id", "size", "dropped"
    )


def _join_on_cores(
    cores: DataFrame, partners: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join each core to partners that dropped at most as many items and meet the threshold."""
    size, dropped = F.col("size"), F.col("dropped")
    drop_ratio = (1 - threshold) / threshold
    max_dropped = F.floor(size * drop_ratio.numerator / drop_ratio.denominator).cast(
        "int"
    )
    partner_dropped = F.explode(
        F.sequence(F.lit(0), F.least(dropped, max_dropped - dropped))
    )
    partner_cores = partners.filter(2 * dropped <= max_dropped).selectExpr(
        *_CORE_HASH_COLUMNS, "dropped AS partner_dropped", "set_id AS partner"
    )
    # Spark underestimates the size of exploded tables, so hint a merge join to prevent a broadcast.
    return (
        cores.filter(dropped > 0)
        .withColumn("partner_dropped", partner_dropped)
        .join(partner_cores.hint("merge"), [*_CORE_HASH_COLUMNS, "partner_dropped"])
        .selectExpr(
            "set_id",
            "partner",
            "size / (size + dropped + partner_dropped) AS similarity",
        )
    )


def _sort_items_by_frequency(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the sets that could match a long set, with items sorted rarest first per scope.

    ``unshared`` counts the items that appear in no other eligible set.
    """
    eligible = sets.filter(
        F.size("items") >= ceil((MAX_SHORT_SET_SIZE + 1) * threshold)
    )
    exploded = eligible.select("scope", "set_id", F.explode("items").alias("item"))
    return checkpoint(
        join_totals(
            exploded, exploded.groupBy("scope", "item").count(), ["scope", "item"]
        )
        .groupBy("scope", "set_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "item")))["item"].alias(
                "items"
            ),
            F.count_if(F.col("count") == 1).cast("int").alias("unshared"),
        )
    )


def _join_on_signatures(
    ranked: DataFrame, partners: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join each long set to partners of equal or smaller size that meet the threshold."""
    return (
        long_set_candidates(ranked, partners, threshold)
        .distinct()
        .join(ranked.select("set_id", "items"), "set_id")
        .join(
            partners.selectExpr("set_id AS partner", "items AS partner_items"),
            "partner",
        )
        .select(
            "set_id", "partner", jaccard("items", "partner_items").alias("similarity")
        )
        .filter(F.col("similarity") >= float(threshold))
    )


def long_set_candidates(
    ranked: DataFrame, partners: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each long ``set_id`` with each ``partner`` no larger, once per shared signature."""
    size = F.size("items")
    can_match = F.col("unshared") <= _max_missing_items(size, threshold)

    def max_distance(larger_size: Column) -> Column:
        """Return the maximum Hamming distance between similar sets, given the larger size."""
        ratio = 2 * (1 - threshold) / (1 + threshold)
        return F.floor(larger_size * ratio.numerator / ratio.denominator)

    max_size = F.floor(size * threshold.denominator / threshold.numerator)
    min_size = F.greatest(size, F.lit(MAX_SHORT_SET_SIZE + 1))
    distances = F.sequence(max_distance(min_size), max_distance(max_size))
    long_sets = ranked.filter(can_match & (size > MAX_SHORT_SET_SIZE))
    probes = _generate_signatures(long_sets, F.array(max_distance(size)))
    index = _generate_signatures(partners.filter(can_match), distances).toDF(
        "signature", "partner", "smaller"
    )
    return (
        probes.join(index.hint("merge"), "signature")
        .filter("set_id != partner AND smaller <= size")
        .filter(
            F.col("smaller") * threshold.denominator
            >= F.col("size") * threshold.numerator
        )
        .select("set_id", "partner")
    )


def _generate_signatures(sets: DataFrame, distances: Column) -> DataFrame:
    """Generate signatures so that sets within one of the Hamming ``distances`` share at least one.

    By the pigeonhole principle, some section has at most the average number of differences, and
    they affect at most that many of its parts.
    """

    def build_layout(distance: Column) -> Column:
        min_sections = F.floor(distance / (_MAX_DROPPED_PARTS + 1)) + 1
        sections = F.pow(2, F.ceil(F.log2(min_sections))).cast("int")
        dropped = (distance / sections).cast("int")
        return F.struct(sections.alias("sections"), dropped.alias("dropped"))

    def hash_part(part_index: int) -> Column:
        def xor_if_in_part(acc: Column, item: Column) -> Column:
            item_part = (
                F.pmod(item, F.col("sections") * _NUM_PARTS)
                - F.col("section") * _NUM_PARTS
            )
            return F.when(item_part == part_index, acc.bitwiseXOR(item)).otherwise(acc)

        return F.aggregate("hashes", F.lit(0).cast("bigint"), xor_if_in_part)

    masks = [
        [mask for mask in range(1 << _NUM_PARTS) if mask.bit_count() == dropped]
        for dropped in range(_MAX_DROPPED_PARTS + 1)
    ]
    xor_expr = " ^ ".join(
        f"if(getbit(mask, {n}) = 0, parts[{n}], 0)" for n in range(_NUM_PARTS)
    )
    signature = F.xxhash64("scope", "sections", "section", "mask", F.expr(xor_expr))
    return (
        sets.withColumn("hashes", F.transform("items", lambda item: F.xxhash64(item)))
        .select("*", F.inline(F.array_distinct(F.transform(distances, build_layout))))
        .withColumn("section", F.expr("explode(sequence(0, sections - 1))"))
        .withColumn("parts", F.array(*map(hash_part, range(_NUM_PARTS))))
        .withColumn(
            "mask",
            F.expr(f"explode(from_json('{masks}', 'array<array<int>>')[dropped])"),
        )
        .select(signature.alias("signature"), "set_id", F.size("hashes").alias("size"))
    )


def _canonicalize_pairs(matches: DataFrame) -> DataFrame:
    return matches.filter("set_id != partner").selectExpr(
        "least(set_id, partner) AS set_a",
        "greatest(set_id, partner) AS set_b",
        "similarity",
    )
