"""Full, sorted CSV exports of the models for analysts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelake.plans import models
from hirelake.sources.archive import RFC_4180_OPTIONS
from hirelake.sources.files import Folder, TemporaryFolder, sort_part_files
from hirelake.sources.lake import extract_file_rows, list_files, parse_files
from hirelake.sources.scratch import materialize


def sort_model(name: str, df: DataFrame) -> DataFrame:
    """Apply a model's defined sort order. Other tables are returned unchanged."""
    if name == models.SKILL_MART:
        return df.orderBy(F.desc("job_count"), "skill_name")
    if name == models.SALARY_MART:
        return df.orderBy(*models.CATEGORY_COLUMNS)
    return df.orderBy("job_id") if name in models.VIEWS else df


def export_model(name: str, df: DataFrame, location: str) -> None:
    """Write a model to the folder ``name`` as CSV files with headers, ordered by file name.

    The folder is staged and moved into place once complete. Any previous export is moved to the
    sibling ``replaced/`` folder.
    """
    root = Folder(df.sparkSession, location)
    with TemporaryFolder(df.sparkSession, root.uri, "_staging") as staging:
        writer = sort_model(name, df).write.options(**RFC_4180_OPTIONS)
        writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
            staging / "parts"
        )
        staging.make(name)
        for index, part_file in enumerate(sort_part_files(staging.glob("parts/*.csv"))):
            staging.move(part_file, f"{name}/{index:09d}.csv")
        root.set_aside(name)
        root.move(f"{staging.name}/{name}", name)


def read_export(
    spark: SparkSession, name: str, location: str, schema: StructType
) -> DataFrame:
    """Read an export, cast it to ``schema`` and prepend each row's position as ``record_no``."""
    files = list_files(spark, location, name)
    # The unpartitioned window holds only one row per file.
    offset = F.sum("row_count").over(Window.orderBy("object_key")) - F.col("row_count")
    offsets = parse_files(files, with_records=False).select(
        "object_key", offset.alias("before")
    )
    return (
        extract_file_rows(
            parse_files(files), null_tokens=("",), fields=tuple(schema.names)
        )
        .join(materialize(offsets), "object_key")
        .select(
            (F.col("before") + F.col("row_no")).alias("record_no"),
            *(F.col(field.name).cast(field.dataType) for field in schema),
        )
    )
