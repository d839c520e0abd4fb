"""Readers for the Parquet input tables, using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelake.schemas import TABLE_SCHEMAS


def read_parquet(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read a Parquet file or directory using the schema of ``table``."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(location)


def stream_parquet(
    spark: SparkSession, location: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory using the schema of ``table``.

    Each micro-batch reads up to ``max_files`` files. No file is skipped because of its age.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "maxFileAge", "36500d"
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(location)


def table_location(tables_dir: str, table: str) -> str:
    """Return the path of ``table`` in the input directory."""
    return f"{tables_dir}/{table}.parquet"


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read one table from the input directory."""
    return read_parquet(spark, table_location(tables_dir, table), table)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits across all cores, before expensive per-row work.

    Streams and inputs with enough partitions are returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    )
    return spark.range(0).limit(0).select(*null_columns)
