"""Read and write bucketed Parquet folders, so joins on the bucket column avoid a shuffle.

Spark only supports bucketing through its catalog, so a folder is registered as an external table
just long enough to plan the read or write. Dropping the table leaves the data files intact.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_bucketed(
    df: DataFrame, location: str, bucket_col: str, num_buckets: int
) -> None:
    """Write ``df`` to a new bucketed folder. Rebalancing splits skewed buckets across tasks."""
    bucket_id = F.pmod(F.hash(bucket_col), F.lit(num_buckets)).alias("_bucket")
    rebalanced = df.select("*", bucket_id).hint("rebalance", "_bucket").drop("_bucket")
    with _temp_table_name(df.sparkSession) as name:
        rebalanced.write.bucketBy(num_buckets, bucket_col).saveAsTable(
            name, "parquet", path=location
        )


def read_bucketed(
    spark: SparkSession,
    location: str,
    schema: StructType,
    bucket_col: str,
    num_buckets: int,
) -> DataFrame:
    """Read a folder written by :func:`write_bucketed` with the same bucket column and count."""
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({bucket_col}) INTO {num_buckets} BUCKETS LOCATION {sql_string_literal(location)}"
        )
        return spark.table(name)


def sql_string_literal(value: str) -> str:
    """Quote and escape ``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"hirelake_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
