"""Allow or block URLs by host and path rules, using only built-in Spark functions.

Each URL is expanded into the candidate *expressions* that a rule could match: a host suffix paired
with a path prefix. Expressions are equi-joined to rules on a prefix of their SHA-256 digests, and
each match is then verified against the full digest.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERDICTS = ("allow", "block")

# Broadcast rules up to this size. Larger rule sets use a salted shuffle join, replicating each rule
# `NUM_SALT_BUCKETS` times to spread the skew from popular host suffixes across tasks.
MAX_BROADCAST_BYTES = 64 << 20
NUM_SALT_BUCKETS = 32

_BYTES_PER_RULE = 160


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a small (``verdict``, ``host``, ``path``) table. Read large rule sets from files."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return each ``page_id`` with its ``host``, ``path``, best-matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased; the path follows up to ``?`` or ``#``. A rule (``verdict``, ``host``, ``path``)
    matches URLs on its host or any subdomain whose path starts with the rule's path. The longest
    rule takes precedence, with ties broken by the longer host, then by ``block``. If none matches,
    ``rule`` is null and the verdict is ``default``. ``prefix_bytes`` sets the join key length and
    does not affect the result.

    A null URL, or one without ``://``, has an empty host and path; URL length is unlimited. Rows
    are deduplicated by id, host and path, and null ids are treated like any other id. Rules without
    a host or a valid verdict are ignored, and a null rule path is treated as empty. Extra columns
    are ignored, and empty input yields no rows.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 32:
        raise ValueError(
            "default must be 'allow' or 'block', and prefix_bytes from 1 to 32"
        )
    rules = rules.filter(
        F.col("verdict").isin(*VERDICTS) & (F.col("host") != "")
    ).select(
        "verdict",
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    # Safe to collect: both lists hold distinct lengths, so the longest rule bounds their size.
    host_depths, path_lengths, estimated_bytes = rules.agg(
        F.collect_set(F.size(_host_labels(F.col("host")))),
        F.collect_set(F.length("path")),
        F.sum(F.octet_length(F.concat("host", "path")) + _BYTES_PER_RULE),
    ).first()
    rule_name = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule_name), F.length("host"), "verdict", rule_name.alias("rule")
    )
    hashed_rules = rules.select(
        _digest(F.col("host"), F.col("path")).alias("listed"),
        precedence.alias("precedence"),
    )
    url_expressions = pages.select("page_id", *split_url(F.col("url"))).withColumn(
        "digest",
        F.explode_outer(
            _url_expression_digests(sorted(host_depths), sorted(path_lengths))
        ),
    )
    join_condition = F.substring("digest", 1, prefix_bytes) == F.substring(
        "listed", 1, prefix_bytes
    )
    if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES:
        hashed_rules = F.broadcast(hashed_rules)
    else:
        hashed_rules = hashed_rules.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
        )
        join_condition &= F.pmod(
            F.hash("page_id", "host", "path"), F.lit(NUM_SALT_BUCKETS)
        ) == F.col("salt")
    best_match = F.max(F.when(F.col("digest") == F.col("listed"), F.col("precedence")))
    return (
        url_expressions.join(hashed_rules, join_condition, "left")
        .groupBy("page_id", "host", "path")
        .agg(
            best_match.rule.alias("rule"),
            F.coalesce(best_match.verdict, F.lit(default)).alias("verdict"),
        )
    )


def split_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into ``host`` and ``path`` columns, both empty if it is null or has no scheme."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def _url_expression_digests(host_depths: list[int], path_lengths: list[int]) -> Column:
    """Hash a URL's (host suffix, path prefix) pairs at the depths and lengths used by the rules."""
    host, path = F.col("host"), F.col("path")

    def filter_sizes(sizes: list[int], max_size: Column) -> Column:
        return F.filter(F.lit(sizes).cast("array<int>"), lambda size: size <= max_size)

    def hash_expressions_at_depth(depth: Column) -> Column:
        suffix = F.call_function("substring_index", host, F.lit("."), -depth)
        prefix_lengths = filter_sizes(path_lengths, F.length(path))
        return F.transform(
            prefix_lengths, lambda length: _digest(suffix, F.left(path, length))
        )

    return F.flatten(
        F.transform(
            filter_sizes(host_depths, F.size(_host_labels(host))),
            hash_expressions_at_depth,
        )
    )


def _digest(host: Column, path: Column) -> Column:
    # '#' is a safe delimiter because it never appears in a URL's host or path.
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))


def _host_labels(host: Column) -> Column:
    return F.split(host, r"\.")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
