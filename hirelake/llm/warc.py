"""Indexed WARC archives that support reading selected records without scanning the files.

An archive is a directory containing ``records/*.warc.gz`` and a Parquet ``index`` with one row per
record. Tasks write and read records through Arrow file systems (shared disks, S3, GCS, HDFS). The
index is the source of truth for the archive's contents and is committed by Spark, so a failed or
retried task can leave an orphaned file, but never a missing or duplicate record.
"""

import hashlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hirelake.llm.arrays import bounded_slices
from hirelake.llm.inputs import deduplicate_by_key
from hirelake.llm.warc_records import (
    DamagedArchive,
    WarcRecord,
    decode_record,
    encode_record,
)
from hirelake.operators.joins import join_totals
from hirelake.sources.files import Folder
from hirelake.sources.scratch import materialize
from hirelake.sources.storage import file_system

# One task reads all selected records in a byte range of a file, about TARGET_READ_BYTES at a time.
READ_RANGE_BYTES = 1 << 20
TARGET_READ_BYTES = 8 << 20

_PAGE_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
]
_BYTE_RANGE_FIELDS = [
    ("file", pa.string()),
    ("offset", pa.int64()),
    ("length", pa.int64()),
]
_INDEX_SCHEMA = pa.schema(
    [
        *_PAGE_FIELDS,
        ("digest", pa.string()),
        ("payload_bytes", pa.int64()),
        *_BYTE_RANGE_FIELDS,
    ]
)
_RECORDS_SCHEMA = pa.schema([*_PAGE_FIELDS, ("payload", pa.binary())])


class ByteRange(NamedTuple):
    """A byte range within an archive file."""

    file: str
    offset: int
    length: int


def write_archive(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) to a new archive and return its index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    ID becomes a ``response`` and the others become ``revisit`` records that refer to it. Smaller
    payloads are always responses. Files roll over once they reach ``file_bytes``. The write fails
    if the location already has an index.

    The payload is the untruncated HTML in UTF-8; null becomes empty. The index stores the URL
    unchanged, while the record uses ``about:blank`` for a missing URL and escapes spaces and
    control characters. Rows with a null ID are dropped, and for duplicate IDs the row that sorts
    last by URL and HTML is kept. Other columns are ignored. Empty input produces an empty archive.
    """
    spark = pages.sparkSession
    folder = Folder(spark, location)
    records_uri = folder / "records"
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    pages = deduplicate_by_key(pages, "page_id")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_files(batches, records_uri, file_bytes, warc_date)

    records = pages.join(
        materialize(_find_revisits(pages, min_revisit_bytes)), "page_id", "left"
    )
    records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        folder / "index"
    )
    return read_index(spark, location)


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """Read the index: each record's ``page_id``, ``url``, ``record_type``, ``refers_to``, payload
    ``digest`` (SHA-256), ``payload_bytes``, and byte range (``file``, ``offset``, ``length``).
    """
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        Folder(spark, location) / "index"
    )


def read_records(
    index_rows: DataFrame, location: str, max_gap: int = 32 << 10
) -> DataFrame:
    """Read the archived record for each of the given index rows.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` and the full ``payload``. A
    revisit's payload is read from its response, even if that response is not selected. Records at
    most ``max_gap`` bytes apart are fetched in one read. A payload digest mismatch fails the job.
    """
    spark = index_rows.sparkSession
    records_uri = Folder(spark, location) / "records"
    byte_range = F.struct(*ByteRange._fields)
    responses = read_index(spark, location).where("record_type = 'response'")
    responses = responses.select(
        F.col("page_id").alias("refers_to"), byte_range.alias("source")
    )
    requested = index_rows.select(
        "url", "refers_to", "digest", "payload_bytes", byte_range.alias("place")
    )
    resolved = (
        requested.where("refers_to IS NULL")
        .withColumn("source", F.col("place"))
        .unionByName(requested.join(responses, "refers_to"))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(
                batch["payload_bytes"].to_numpy(), TARGET_READ_BYTES
            ):
                yield _read_entries(batch[row_slice].to_pylist(), records_uri, max_gap)

    # Partition by each record's own byte range, so many revisits of one response do not cause skew.
    return (
        resolved.repartition(
            F.col("place.file"), F.expr(f"place.offset div {READ_RANGE_BYTES}")
        )
        .sortWithinPartitions("place.file", "place.offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))
    )


def coalesce_ranges(
    ranges: Iterable[ByteRange], max_gap: int
) -> Iterator[list[ByteRange]]:
    """Sort distinct ranges and group nearby ones into reads of up to about ``TARGET_READ_BYTES``."""
    group: list[ByteRange] = []
    for byte_range in sorted(set(ranges)):
        if group and (
            byte_range.file != group[-1].file
            or byte_range.offset - group[-1].offset - group[-1].length > max_gap
            or byte_range.offset - group[0].offset > TARGET_READ_BYTES
        ):
            yield group
            group = []
        group.append(byte_range)
    if group:
        yield group


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``page_id`` of each duplicate payload and the original page it ``refers_to``."""
    large_pages = pages.where(F.length("payload") >= min_bytes)
    digests = materialize(
        large_pages.selectExpr("page_id", "unhex(sha2(payload, 256)) AS digest")
    )
    originals = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    return (
        join_totals(digests, originals, "digest")
        .where("page_id != refers_to")
        .drop("digest")
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str, file_bytes: int, warc_date: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages to uniquely named files and yield their index rows."""
    fs, folder = file_system(uri)
    chunks = (
        batch[start : start + 256]
        for batch in batches
        for start in range(0, len(batch), 256)
    )
    pages = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    for first_page in pages:
        file_name = f"{uuid4().hex}.warc.gz"
        offset = 0
        entries = []
        fs.create_dir(folder)
        with fs.open_output_stream(f"{folder}/{file_name}", compression=None) as file:
            for page in chain([first_page], pages):
                entry, encoded = _build_entry_and_record(page, warc_date)
                file.write(encoded)
                entries.append(
                    entry | ByteRange(file_name, offset, len(encoded))._asdict()
                )
                offset += len(encoded)
                if offset >= file_bytes:
                    break
                if len(entries) == 10_000:
                    yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)
                    entries = []
        yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)


def _build_entry_and_record(page: dict, warc_date: str) -> tuple[dict, bytes]:
    payload = page.pop("payload")
    is_response = page["refers_to"] is None
    record = WarcRecord(
        page["page_id"],
        "response" if is_response else "revisit",
        page["refers_to"],
        hashlib.sha256(payload).hexdigest(),
        payload if is_response else b"",
    )
    page.update(
        record_type=record.record_type, digest=record.digest, payload_bytes=len(payload)
    )
    return page, encode_record(record, page["url"], len(payload), warc_date)


def _read_entries(entries: list[dict], uri: str, max_gap: int) -> pa.RecordBatch:
    range_pairs = [
        (ByteRange(**entry["place"]), ByteRange(**entry["source"])) for entry in entries
    ]
    records = dict(_fetch_records(chain.from_iterable(range_pairs), uri, max_gap))
    rows = []
    for entry, (record_range, payload_range) in zip(entries, range_pairs):
        record = records[record_range]
        payload = records[payload_range].payload
        if not entry["digest"] == record.digest == hashlib.sha256(payload).hexdigest():
            raise DamagedArchive(
                f"the payload at {record_range} does not match its digest"
            )
        rows.append(record._asdict() | {"url": entry["url"], "payload": payload})
    return pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _fetch_records(
    ranges: Iterable[ByteRange], uri: str, max_gap: int
) -> Iterator[tuple[ByteRange, WarcRecord]]:
    fs, folder = file_system(uri)
    for file_name, groups in groupby(
        coalesce_ranges(ranges, max_gap), lambda group: group[0].file
    ):
        with fs.open_input_file(f"{folder}/{file_name}") as file:
            for group in groups:
                start, stop = group[0].offset, group[-1].offset + group[-1].length
                data = memoryview(file.read_at(stop - start, start))
                for byte_range in group:
                    yield byte_range, decode_record(
                        data[byte_range.offset - start :][: byte_range.length]
                    )
