"""Write each run's raw cards to the data lake as CSV, named by run timestamp.

A run is normally written to ``raw/jobs_YYYYMMDD_HHMMSS.csv``. A run too large for one task is
written in parallel to a folder of that name with numbered part files. Files are written to a
staging folder and then renamed, so readers never see a partial run. Only new and changed runs are
written.

Single-file runs are renamed by the task that writes them, which avoids per-run work on the driver.
The driver only moves folders, which Arrow's file systems cannot do on an object store.
"""

from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.functions.runs import run_name
from hirelake.schemas import POSTING_FIELDS
from hirelake.session import shuffle_partitions
from hirelake.sources.files import (
    REPLACED_FOLDER,
    Folder,
    TemporaryFolder,
    sort_part_files,
)
from hirelake.sources.lake import RAW_PREFIX, extract_file_rows, list_files, parse_files
from hirelake.sources.scratch import checkpoint, materialize, materialize_with_metric
from hirelake.sources.storage import file_system, publish_file

ROWS_PER_FILE = 50_000

_ARCHIVE_FILE_PATTERN = (
    rf"\A{RAW_PREFIX}(jobs_[0-9_]{{15}})(?:/([0-9]{{9}})_\1)?\.csv\z"
)
_CARD_ORDER = ("run", "run_ts", "row_no")
_PARALLEL_RENAMES = 8

# Spark writer options for CSV with a header that round-trips through any RFC 4180 reader.
RFC_4180_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def archive_cards(
    cards: DataFrame, lake: str, rows_per_file: int = ROWS_PER_FILE
) -> int:
    """Deduplicate and archive scraped cards; see :func:`archive_runs`."""
    deduplicated = cards.select("run_ts", "row_no", *POSTING_FIELDS).distinct()
    return archive_runs(materialize(deduplicated), lake, rows_per_file)


def archive_runs(
    cards: DataFrame, lake: str, rows_per_file: int = ROWS_PER_FILE
) -> int:
    """Archive the runs in ``cards`` in ``row_no`` order; return how many were added or replaced.

    A run that is already archived with the same cards is skipped. If the cards differ, the previous
    version is moved to ``replaced/``.
    """
    spark = cards.sparkSession
    root = Folder(spark, lake)
    cards = cards.select("run_ts", "row_no", *POSTING_FIELDS)
    cards = cards.withColumn("run", run_name(F.col("run_ts")))
    runs = cards.groupBy("run").agg(F.count("*").alias("cards"))
    if root.exists(RAW_PREFIX):
        archived_files = checkpoint(
            _list_archived_files(spark, lake).join(runs, "run", "left_semi")
        )
        if not archived_files.isEmpty():
            runs = runs.join(
                _find_unchanged_runs(cards, archived_files), "run", "left_anti"
            )
    root.make(RAW_PREFIX)
    runs, (run_count, max_cards) = materialize_with_metric(
        materialize, runs, F.struct(F.count("*"), F.max("cards"))
    )
    if not run_count:
        return 0

    def publish_run(name: str, part_files: list[str]) -> None:
        source, target = _assemble_run(root, staging.name, name, part_files)
        for previous_path in (f"{RAW_PREFIX}{name}.csv", f"{RAW_PREFIX}{name}"):
            root.set_aside(previous_path)
        root.move(source, RAW_PREFIX + target)

    is_small = F.col("cards") <= rows_per_file
    small_runs, large_runs = (
        cards.join(runs.filter(cond), "run", "left_semi")
        for cond in (is_small, ~is_small)
    )
    with TemporaryFolder(spark, root.uri, "_staging") as staging:
        staged_files = _publish_whole(small_runs, root.uri, staging.name)
        if max_cards > rows_per_file:
            staged_files |= _stage_in_parts(
                large_runs, root, staging.name, rows_per_file
            )
        with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
            list(pool.map(publish_run, staged_files.keys(), staged_files.values()))
    return run_count


def read_archive(spark: SparkSession, lake: str) -> DataFrame:
    """Read the archived cards exactly as written, numbered from 1 within each run name."""
    return _read_records(_list_archived_files(spark, lake)).withColumnRenamed(
        "run", "run_name"
    )


def combine_run_parts(rows: DataFrame) -> DataFrame:
    """Rewrite ``object_key`` and ``row_no`` so a multi-part run appears as one ordered file."""
    combined_cols = {
        "object_key": F.expr(
            f"if(part IS NULL, object_key, concat('{RAW_PREFIX}', run, '.csv'))"
        ),
        "row_no": F.expr("shiftleft(coalesce(part, 0L), 32) + row_no"),
    }
    return _with_run_and_part(rows).withColumns(combined_cols).drop("run", "part")


def _read_records(files: DataFrame) -> DataFrame:
    part_files = parse_files(files.filter("part IS NOT NULL"), with_records=False)
    run_window = Window.partitionBy("run_ts").orderBy("object_key")
    row_offset = F.sum("row_count").over(run_window) - F.col("row_count")
    offsets = materialize(
        part_files.select("object_key", row_offset.alias("rows_before"))
    )
    return (
        extract_file_rows(parse_files(files), null_tokens=("",))
        .join(offsets, "object_key", "left")
        .select(
            run_name(F.col("file_time")).alias("run"),
            (F.col("row_no") + F.coalesce("rows_before", F.lit(0))).alias("record_no"),
            F.col("file_time").alias("run_ts"),
            *POSTING_FIELDS,
        )
    )


def _find_unchanged_runs(cards: DataFrame, files: DataFrame) -> DataFrame:
    """Return the runs whose archived files match ``cards`` in both content and order."""
    # Number the cards per bucket and add an offset, so no window partition holds an entire large run.
    bucket = F.expr("struct(run_ts, floor(row_no / 65536))")
    bucketed = cards.join(files, "run", "left_semi").withColumn("band", bucket)
    row_offset = F.sum("count").over(Window.partitionBy("run").orderBy("band")) - F.col(
        "count"
    )
    offsets = bucketed.groupBy("run", "band").count().withColumn("before", row_offset)
    bucket_row_no = F.row_number().over(
        Window.partitionBy("run", "band").orderBy("row_no")
    )
    incoming = bucketed.join(offsets, ["run", "band"]).withColumn(
        "record_no", F.col("before") + bucket_row_no
    )
    hash_inputs = [
        F.concat_ws(":", F.lit(name), F.nullif(name, F.lit("")))
        for name in POSTING_FIELDS
    ]
    return (
        incoming.unionByName(_read_records(files), allowMissingColumns=True)
        .groupBy("run")
        .agg(F.bit_xor(F.xxhash64("record_no", *hash_inputs)).alias("difference"))
        .filter("difference = 0")
    )


def _list_archived_files(spark: SparkSession, lake: str) -> DataFrame:
    return _with_run_and_part(list_files(spark, lake, RAW_PREFIX)).filter("run != ''")


def _with_run_and_part(rows: DataFrame) -> DataFrame:
    run, part = (
        F.regexp_extract("object_key", _ARCHIVE_FILE_PATTERN, group) for group in (1, 2)
    )
    return rows.withColumns(
        {"run": run, "part": F.when(part != "", part.cast("bigint"))}
    )


def _publish_whole(
    cards: DataFrame, lake_uri: str, staging: str
) -> dict[str, list[str]]:
    """Write each run as a single file on the executors and rename it into the lake.

    Return the staged files of runs whose target path conflicts with an existing folder. Spark's
    built-in writer is avoided because it would create a folder per run and commit them sequentially.
    """
    header = ",".join(POSTING_FIELDS)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = file_system(lake_uri)
        attempt_id = uuid4().hex
        backup_folder = f"{root}/{REPLACED_FOLDER}/{attempt_id}/{RAW_PREFIX}".rstrip(
            "/"
        )
        fs.create_dir(f"{root}/{staging}/{attempt_id}")
        rows = (zip(*batch.to_pydict().values(), strict=True) for batch in batches)
        for run, lines in groupby(chain.from_iterable(rows), itemgetter(0)):
            staged_path = f"{staging}/{attempt_id}/{run}.csv"
            target_path = f"{root}/{RAW_PREFIX}{run}"
            with fs.open_output_stream(f"{root}/{staged_path}") as file:
                file.write("\n".join([header, *map(itemgetter(1), lines), ""]).encode())
            target_infos = fs.get_file_info([target_path, f"{target_path}.csv"])
            if any(info.type == FileType.Directory for info in target_infos):
                yield pa.record_batch({"run": [run], "file": [staged_path]})
            else:
                publish_file(
                    fs, f"{root}/{staged_path}", f"{target_path}.csv", backup_folder
                )

    csv_line = F.to_csv(F.struct(*POSTING_FIELDS), RFC_4180_OPTIONS)
    pending_runs = (
        cards.repartition(shuffle_partitions(cards.sparkSession), "run")
        .sortWithinPartitions(*_CARD_ORDER)
        .select("run", csv_line.alias("line"))
        .mapInArrow(write_partition, "run string, file string")
    )
    return {run: [file] for run, file in pending_runs.collect()}


def _stage_in_parts(
    cards: DataFrame, root: Folder, staging: str, rows_per_file: int
) -> dict[str, list[str]]:
    """Stage large runs as range-partitioned part files; return each run's files."""
    partitioned = cards.repartitionByRange(*_CARD_ORDER).sortWithinPartitions(
        *_CARD_ORDER
    )
    writer = partitioned.select("run", *POSTING_FIELDS).write.partitionBy("run")
    writer.options(maxRecordsPerFile=rows_per_file, **RFC_4180_OPTIONS).csv(
        root / f"{staging}/parts"
    )
    return _parts_by_run(root.glob(f"{staging}/parts/*/*.csv"))


def _parts_by_run(files: list[str]) -> dict[str, list[str]]:
    """Group staged part files by run name, preserving card order."""
    files_by_run = defaultdict(list)
    for file in sort_part_files(files):
        files_by_run[file.split("/")[-2].removeprefix("run=")].append(file)
    return files_by_run


def _assemble_run(
    root: Folder, staging: str, name: str, part_files: list[str]
) -> tuple[str, str]:
    """Assemble a run as one staged file or folder; return its path and its target name in the lake."""
    if len(part_files) == 1:
        return part_files[0], f"{name}.csv"
    folder = f"{staging}/{name}"
    root.make(folder)
    for part_no, part_file in enumerate(part_files):
        root.move(part_file, f"{folder}/{part_no:09d}_{name}.csv")
    return folder, name
