"""Validate a CSV file and split it into batches of records using bounded memory."""

import csv
import io
import sys
from collections.abc import Callable, Iterator
from itertools import chain, islice
from typing import BinaryIO

from pyspark import cloudpickle

# Pickle this module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORDS_PER_PART = 4096

# Sentinel line appended to the input. It parses as a separate record unless a quote is unclosed.
_END_MARKER = "end"


def split_file(
    open_file: Callable[[], BinaryIO], with_records: bool = True
) -> Iterator[dict]:
    """Validate a CSV file and yield one or more parts, each with the file's ``status``.

    If the status is ``ok``, each part also has the file's ``header`` and ``row_count`` and, if
    requested, its own ``records`` and their offset ``rows_before``. The whole file must be validated
    before any record is emitted, so multi-part files are read twice.
    """
    first_batch = []
    last_record = None
    count = 0
    max_fields = 0
    try:
        for records in _iter_record_batches(open_file):
            first_batch, last_record = first_batch or records, records[-1]
            count, max_fields = count + len(records), max(
                max_fields, *map(len, records)
            )
    except UnicodeDecodeError:
        status = "bad_encoding"
    else:
        errors = {"open_quote": last_record != [_END_MARKER], "empty": count == 1}
        errors["surplus_fields"] = max_fields > len(first_batch[0])
        status = next(filter(errors.get, errors), "ok")
    metadata = {"status": status, "rows_before": 0}
    if status == "ok":
        metadata |= {"header": first_batch[0], "row_count": count - 2}
    if not with_records or not metadata.get("row_count"):
        yield metadata
        return
    all_records = (
        first_batch
        if count == len(first_batch)
        else chain.from_iterable(_iter_record_batches(open_file))
    )
    data_rows = islice(all_records, 1, count - 1)
    for offset in range(0, count - 2, RECORDS_PER_PART):
        yield metadata | {
            "rows_before": offset,
            "records": list(islice(data_rows, RECORDS_PER_PART)),
        }


def _iter_record_batches(
    open_file: Callable[[], BinaryIO],
) -> Iterator[list[list[str]]]:
    """Yield a file's non-empty records, followed by the end marker, in bounded batches."""
    csv.field_size_limit(sys.maxsize)
    with io.TextIOWrapper(open_file(), "utf-8", newline="") as stream:
        lines = chain(
            [stream.readline().removeprefix("\N{BYTE ORDER MARK}")],
            stream,
            ["\n", _END_MARKER],
        )
        records = filter(None, csv.reader(lines))
        while batch := list(islice(records, RECORDS_PER_PART)):
            yield batch
