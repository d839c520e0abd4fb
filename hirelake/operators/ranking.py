"""Top-k reports and exact quantiles, without sorting any unbounded group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.sources.scratch import materialize


def top_n(
    df: DataFrame, limit: int, order: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows, with ``rank_col`` first. Each task keeps only that many."""
    row_number = F.row_number().over(Window.orderBy(*order)).alias(rank_col)
    return df.orderBy(*order).limit(limit).select(row_number, "*")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    limit: int,
    order: Sequence[Column | str],
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their row number in ``rank_col``.

    Spark also applies limits of up to 1000 before the shuffle, so groups can be any size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles and ``value_count`` of integers or positive doubles.

    Spark's built-in exact percentile collects a group's values in one task. This instead counts
    each distinct value and ranks in two steps: across buckets, then within each bucket. A bucket
    spans 65,536 32-bit integers, or doubles within 0.1% of each other. Null values are ignored;
    the grouping ``keys`` must not be null.
    """
    is_double = dict(df.dtypes)[column] == "double"
    bucket = F.floor(1000 * F.log("value")) if is_double else F.shiftright("value", 16)
    counts = materialize(
        df.filter(F.col(column).isNotNull())
        .groupBy(*keys, F.col(column).alias("value"))
        .agg(F.count("*").alias("copies"))
        .withColumn("band", bucket)
    )
    group_window = Window.partitionBy(*keys)
    buckets = (
        counts.groupBy(*keys, "band")
        .agg(F.sum("copies").alias("size"))
        .withColumn(
            "below", F.sum("size").over(group_window.orderBy("band")) - F.col("size")
        )
        .withColumn("value_count", F.sum("size").over(group_window))
    )
    bucket_window = Window.partitionBy(*keys, "band").orderBy("value")
    ranked = counts.join(buckets, [*keys, "band"]).withColumn(
        "last_position", F.col("below") + F.sum("copies").over(bucket_window) - 1
    )

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("last_position") >= position, F.col("value"))).cast(
            "double"
        )

    def compute_quantile(probability: float) -> Column:
        position = (F.col("value_count") - 1) * probability
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        interpolated = low + (position - F.floor(position)) * (high - low)
        return F.when(low == high, low).otherwise(interpolated)

    return ranked.groupBy(*keys, "value_count").agg(
        *(
            compute_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        )
    )
