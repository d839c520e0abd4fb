"""Match titles against user-defined taxonomies stored in a rules table.

A rule has a ``taxonomy``, a ``label`` and a literal ``pattern``. A title matches if it contains the
pattern or, with ``at_start``, starts with it. Matching is case-insensitive. Within a taxonomy, the
matching rule with the lowest ``priority`` takes precedence, with ties broken by lowest ``rule_id``.
"""

import json
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hirelake.functions.titles import normalize_title

# Rule tables up to this size are inlined into the query plan; larger ones are joined.
MAX_INLINE_RULES = 500

# Length of the pattern prefix (the anchor) used as the join key.
_ANCHOR_LENGTH = 4

_MATCHES_TYPE = "array<struct<priority: int, rule_id: bigint, label: string>>"


def match_rules(rows: DataFrame, rules: DataFrame, title: str) -> DataFrame:
    """Return one row per input row and ``taxonomy``, with the matching rules in ``matches``.

    Matches are structs of ``priority``, ``rule_id`` and ``label``, in precedence order. A null
    title is treated as empty. The input rows must be distinct.
    """
    df = rows.withColumn("folded", F.coalesce(normalize_title(title), F.lit("")))
    rules = rules.withColumn("pattern", F.lower("pattern"))
    rule_rows = rules.take(MAX_INLINE_RULES + 1)
    can_inline = 0 < len(rule_rows) <= MAX_INLINE_RULES
    return (
        _match_inline(df, rule_rows) if can_inline else _match_with_join(df, rules)
    ).drop("folded")


def _match_inline(df: DataFrame, rules: list[Row]) -> DataFrame:
    """Evaluate all rules as column expressions, avoiding a shuffle."""
    title, no_match = F.col("folded"), F.lit(-1)

    def find_matches(group: list[Row]) -> Column:
        conditions = (
            (F.startswith if rule.at_start else F.contains)(title, F.lit(rule.pattern))
            for rule in group
        )
        indices = [
            F.coalesce(F.when(cond, i), no_match) for i, cond in enumerate(conditions)
        ]
        structs = F.from_json(
            F.lit(json.dumps([rule.asDict() for rule in group])), _MATCHES_TYPE
        )
        return F.transform(
            F.array_remove(F.array(indices), no_match), lambda i: structs[i]
        )

    sorted_rules = sorted(rules, key=attrgetter("taxonomy", "priority", "rule_id"))
    taxonomies = [
        F.struct(
            F.lit(name).alias("taxonomy"), find_matches(list(group)).alias("matches")
        )
        for name, group in groupby(sorted_rules, attrgetter("taxonomy"))
    ]
    return df.select("*", F.inline(F.array(taxonomies)))


def _match_with_join(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each title's character n-grams to rule prefixes, then check the full patterns."""
    title = F.col("folded")
    starts = F.sequence(F.lit(1), F.greatest(F.length(title), F.lit(1)))
    lengths = F.sequence(F.lit(1), F.lit(_ANCHOR_LENGTH))
    ngrams = F.transform(
        starts, lambda pos: F.transform(lengths, lambda n: title.substr(pos, n))
    )
    anchors = F.array_remove(F.array_distinct(F.flatten(ngrams)), "")
    rule_index = rules.withColumn("anchor", F.substring("pattern", 1, _ANCHOR_LENGTH))
    match = F.struct("priority", "rule_id", "label")
    matched = (
        df.withColumn("anchor", F.explode(anchors))
        .join(rule_index, "anchor")
        .filter("if(at_start, startswith(folded, pattern), contains(folded, pattern))")
        .select(*df.columns, "taxonomy", F.array(match).alias("matches"))
    )
    # Every title gets a row per taxonomy, including any empty patterns, which always match. There
    # is only one entry per taxonomy, so use a scalar subquery instead of a join on a constant key.
    catch_all = F.collect_list(F.when(F.col("pattern") == "", match)).alias("matches")
    taxonomies = (
        rules.groupBy("taxonomy").agg(catch_all).agg(F.collect_list(F.struct("*")))
    )
    defaults = df.withColumn("taxonomies", taxonomies.scalar())
    return (
        matched.union(defaults.select(*df.columns, F.inline("taxonomies")))
        .groupBy(*df.columns, "taxonomy")
        .agg(F.sort_array(F.flatten(F.collect_list("matches"))).alias("matches"))
    )
