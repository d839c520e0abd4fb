"""Read job cards from the lake's CSV files, which have varying headers and may be malformed.

Spark's CSV reader maps columns by position and accepts or rejects individual records. The lake needs
columns mapped by name per file, malformed files skipped entirely, and each record's position. Files
are therefore represented as rows of ``object_key``, ``modified_at`` and either ``body`` or ``root``,
and each task parses its own files. Parsing needs no shuffle, regardless of the number of schemas.
"""

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hirelake.functions.runs import parse_run_time
from hirelake.schemas import POSTING_FIELDS
from hirelake.session import shuffle_partitions
from hirelake.sources.files import Folder
from hirelake.sources.records import RECORDS_PER_PART, split_file
from hirelake.sources.scratch import checkpoint
from hirelake.sources.storage import iter_file_openers, list_folder_entries
from hirelake.sources.tables import ensure_parallelism

# Lake prefix under which runs are stored.
RAW_PREFIX = "raw/"

# Common missing-value markers in CSV exports; each is read as null.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_FILE_FIELDS = [("object_key", pa.string()), ("modified_at", pa.timestamp("us"))]
_LISTING_SCHEMA = pa.schema([*_FILE_FIELDS, ("size", pa.int64())])
_PARTS_SCHEMA = pa.schema(
    [
        *_FILE_FIELDS,
        ("status", pa.string()),
        ("row_count", pa.int64()),
        ("header", pa.list_(pa.string())),
        ("rows_before", pa.int64()),
        ("records", pa.list_(pa.list_(pa.string()))),
    ]
)


def list_files(spark: SparkSession, location: str, prefix: str = "") -> DataFrame:
    """List ``.csv`` files under ``prefix`` with their ``size``, keyed by path relative to ``location``.

    Spark's file sources skip empty files and names that start with ``_`` or ``.``, so the listing
    runs in tasks: one lists the top-level folder, then its subfolders are listed in parallel.
    """
    root = Folder(spark, location)
    if not root.exists(prefix):
        raise FileNotFoundError(root / prefix)

    def expand_folders(batches: Iterator[pa.RecordBatch], uri: str, recursive: bool):
        for batch in batches:
            yield batch.filter(batch["size"].is_valid())
            for folder in (
                batch["object_key"].filter(batch["size"].is_null()).to_pylist()
            ):
                entries = list(list_folder_entries(uri, folder, recursive))
                yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)

    schema = from_arrow_schema(_LISTING_SCHEMA, prefer_timestamp_ntz=True)
    seed_entry = F.struct(F.lit(prefix), F.lit(None), F.lit(None)).cast(schema)
    entries = spark.range(1, numPartitions=1).select(
        F.inline_outer(F.array(seed_entry))
    )
    for recursive in (False, True):
        entries = (
            entries.mapInArrow(
                partial(expand_folders, uri=root.uri, recursive=recursive), schema
            )
            .where("size IS NULL OR endswith(object_key, '.csv')")
            .repartition(shuffle_partitions(spark), "object_key")
        )
    return checkpoint(entries).withColumn("root", F.lit(root.uri))


def filter_lake_files(files: DataFrame) -> DataFrame:
    """Filter to the lake's data files: every ``.csv`` under ``raw/``."""
    key = F.col("object_key")
    return files.where(key.startswith(RAW_PREFIX) & key.endswith(".csv"))


def filter_files_in_folder(files: DataFrame, prefix: str) -> DataFrame:
    """Filter to the ``.csv`` files directly under ``prefix``, which must end with a slash."""
    key = F.col("object_key")
    return files.where(
        key.startswith(prefix) & key.rlike(rf"\A{re.escape(prefix)}[^/]*\.csv\z")
    )


def parse_files(files: DataFrame, with_records: bool = True) -> DataFrame:
    """Parse each file and return its ``status`` and, if ``ok``, its ``header`` and ``row_count``.

    The other statuses are ``bad_encoding``, ``empty``, ``open_quote`` and ``surplus_fields``.
    ``run_ts`` is parsed from the file name; ``file_time`` is the same but falls back to the upload
    time. If ``with_records`` is set, each file yields one row per part, with a few thousand
    ``records`` and their offset ``rows_before``. This bounds task memory for listed files of any size.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, buffered_count = [], 0
        for metadata, open_file in iter_file_openers(batches):
            for part in split_file(open_file, with_records):
                parts.append(metadata | part)
                buffered_count += 1 + len(part.get("records", ()))
                if buffered_count >= RECORDS_PER_PART:
                    yield pa.RecordBatch.from_pylist(parts, _PARTS_SCHEMA)
                    parts, buffered_count = [], 0
        yield pa.RecordBatch.from_pylist(parts, _PARTS_SCHEMA)

    return (
        ensure_parallelism(files)
        .mapInArrow(
            parse_partition, from_arrow_schema(_PARTS_SCHEMA, prefer_timestamp_ntz=True)
        )
        .withColumn("run_ts", parse_run_time(F.col("object_key")))
        .withColumn("file_time", F.coalesce("run_ts", "modified_at"))
    )


def file_statuses(parsed_files: DataFrame) -> DataFrame:
    """Return the status, record count and run timestamp of each parsed file."""
    return parsed_files.where("rows_before = 0").select(
        "object_key", "status", "row_count", "run_ts"
    )


def extract_file_rows(
    parsed_files: DataFrame,
    null_tokens: tuple[str, ...] = NULL_TOKENS,
    fields: tuple[str, ...] = POSTING_FIELDS,
) -> DataFrame:
    """Explode valid files into rows of ``object_key``, ``row_no``, ``file_time`` and ``fields``.

    Fields are matched to each file's header by exact name. Missing columns, missing trailing
    values and ``null_tokens`` all become null.
    """
    positions = {
        name: F.array_position("header", name).cast("int") - 1 for name in fields
    }
    raw_values = {name: F.get("record", name) for name in fields}
    tokens = F.lit(list(null_tokens))
    values = {
        name: F.when(~F.array_contains(tokens, F.col(name)), F.col(name))
        for name in raw_values
    }
    return (
        parsed_files.withColumns(positions)
        .select("*", F.posexplode("records").alias("index", "record"))
        .withColumns(raw_values)
        .withColumns(values)
        .selectExpr(
            "object_key", "rows_before + index + 1 AS row_no", "file_time", *fields
        )
    )


def scan_lake(files: DataFrame) -> DataFrame:
    """Read the rows of all valid files in the lake."""
    return extract_file_rows(parse_files(filter_lake_files(files)))
