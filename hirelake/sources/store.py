"""Parquet table store with atomic multi-table commits.

Plain Parquet cannot be overwritten safely: readers see partial writes, and a failed job leaves
nothing to roll back to. Each write therefore goes to a new folder, and a small versioned commit
file then lists the folders that make up each table. Readers use the latest commit.

A table consists of a *base* plus *patches*. A patch contains only the rows that one write inserted
or updated, so a small merge into a large table writes little data. A large table's base is bucketed
to avoid shuffling it on reads and merges. Written folders are immutable and never deleted;
:meth:`TableStore.unused_folders` lists candidates for cleanup by a retention job.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Sequence
from copy import deepcopy
from dataclasses import asdict, dataclass, field, fields
from posixpath import basename, dirname
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelake.session import shuffle_partitions
from hirelake.sources.buckets import read_bucketed, write_bucketed
from hirelake.sources.files import Folder

# Optional boolean column in an upsert: true deletes the stored row with that key.
TOMBSTONE = "withdrawn"

# Patches are compacted above this count, and merged into the base above this fraction of its size.
MAX_PATCHES = 16
MAX_PATCH_SHARE = 0.2

# Store layout: one `<table>/write_id=<id>/` folder per write, plus the commit files.
WRITE_ID = "write_id"
COMMITS_FOLDER = "_commits"

RowFilter = Callable[[DataFrame], DataFrame]


class ConcurrentCommitError(RuntimeError):
    """Another job committed first. Nothing was published, so the job is safe to retry."""


@dataclass
class _Table:
    schema: dict
    base: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    # Bucket column and bucket count, if the base is bucketed.
    bucketing: list = field(default_factory=list)

    @classmethod
    def of(cls, state: dict) -> "_Table":
        field_names = {table_field.name for table_field in fields(cls)}
        return cls(
            **{name: value for name, value in state.items() if name in field_names}
        )


class TableStore:
    """A storage location containing named tables. Supports a single writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)

    def version(self) -> int:
        """Return the latest commit version without listing the commit files."""

        def is_uncommitted(version: int) -> bool:
            return not self.folder.exists(_commit_file(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_uncommitted)

    def draft(self, version: int | None = None) -> "Draft":
        """Open a read/write draft at the given commit version, by default the latest."""
        return Draft(self, self.version() if version is None else version)

    def read(self, name: str) -> DataFrame:
        """Read a table's current snapshot. Later commits do not affect the returned DataFrame."""
        return self.draft().read(name)

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table, commit, and return the stored result."""
        draft = self.draft()
        draft.replace(name, rows)
        draft.commit()
        return draft.read(name)

    def unused_folders(self) -> list[str]:
        """List folders referenced only by earlier commits, failed jobs or a running job."""
        referenced = self.draft().folders()
        referenced |= {dirname(folder) for folder in referenced}
        all_folders = self.folder.glob(f"*/{WRITE_ID}=*")
        return [
            self.folder / folder for folder in all_folders if folder not in referenced
        ]


class Draft:
    """A transaction on a store. Changes are invisible to other readers until :meth:`commit`.

    Different tables may be written from different threads. ``marks`` is committed along with the
    tables; jobs record their progress there to make restarts idempotent.
    """

    def __init__(self, store: TableStore, version: int):
        self.spark = store.spark
        self.version = version
        self._folder = store.folder
        state = (
            json.loads(self._folder.read_text(_commit_file(version))) if version else {}
        )
        self._tables = {
            name: _Table.of(table) for name, table in state.get("tables", {}).items()
        }
        self._committed = deepcopy(self._tables)
        self.marks: dict = state.get("marks", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        return sorted(self._tables)

    def folders(self) -> set[str]:
        return {
            folder
            for table in self._tables.values()
            for folder in table.base + table.patches
        }

    def read(self, name: str, only: RowFilter = lambda rows: rows) -> DataFrame:
        """Read a table, including this draft's uncommitted changes.

        The ``only`` filter is applied before patches are resolved, so excluded rows are never
        shuffled. It must keep or drop all versions of a row consistently.
        """
        if name not in self:
            raise LookupError(
                f"no table {name} at {self._folder.uri}, which holds {self.names()}"
            )
        table = self._tables[name]
        rows = only(self._base(name))
        if table.patches:
            patches = only(self._scan(name, table.patches))
            if table.key:
                join_keys = table.bucketing[:1] or table.key
                rows = rows.join(patches.select(join_keys), join_keys, "left_anti")
            rows = rows.unionByName(_latest_patch_rows(patches, table))
        not_deleted = ~F.col(TOMBSTONE).eqNullSafe(True)
        return rows.filter(not_deleted).select(StructType.fromJson(table.schema).names)

    def replace(self, name: str, rows: DataFrame, bucket_by: str | None = None) -> None:
        """Overwrite the table with ``rows``, optionally bucketed by a downstream join key."""
        folder = self._new_folder(name)
        table = _Table(rows.drop(TOMBSTONE).schema.jsonValue(), [folder])
        if bucket_by:
            table.bucketing = [bucket_by, shuffle_partitions(self.spark)]
            write_bucketed(rows, self._folder / folder, *table.bucketing)
        else:
            rows.write.parquet(self._folder / folder)
        self._tables[name] = table
        if bucket_by and not self._folder.has(f"{folder}/*.parquet"):
            # An empty bucketed write produces no files, but other readers need one for the schema.
            self.replace(name, rows.limit(0))

    def replace_partitions(self, name: str, rows: DataFrame, column: str) -> None:
        """Overwrite only the ``column`` partitions that are present in ``rows``."""
        folder = self._write(name, rows, column)
        existing = self._tables[name].base if name in self else []
        written = self._folder.glob(f"{folder}/{column}=*")
        partitions = {
            basename(partition): partition for partition in existing + written
        }
        self._tables[name] = _Table(rows.schema.jsonValue(), list(partitions.values()))

    def append(self, name: str, rows: DataFrame, bucket_by: str | None = None) -> None:
        """Append rows to a table that has no key."""
        self.upsert(name, rows, (), bucket_by)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        bucket_by: str | None = None,
    ) -> None:
        """Upsert ``rows`` by ``key``, which must be unique and non-null.

        A bucketed base is matched on the bucket column alone. In that case ``rows`` must have no
        nulls in that column, and must include all of the table's rows for each value present.
        """
        table = self._tables.get(name)
        # An empty base is never bucketed.
        if (
            not table
            or not (table.patches or table.bucketing)
            and self._base(name).isEmpty()
        ):
            self.replace(name, rows, bucket_by)
            return
        table.key = list(key)
        table.patches.append(self._write(name, rows))
        if len(table.patches) > MAX_PATCHES:
            self._fold_patches(name)

    def discard(self, *names: str) -> None:
        """Roll back this draft's uncommitted changes to the given tables."""
        for name in names:
            self._tables.pop(name, None)
            if name in self._committed:
                self._tables[name] = deepcopy(self._committed[name])

    def commit(self) -> None:
        """Publish all changes atomically."""
        tables = {name: asdict(table) for name, table in self._tables.items()}
        state = json.dumps({"tables": tables, "marks": self.marks})
        try:
            self._folder.create_text(_commit_file(self.version + 1), state)
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self._folder.uri} has changed meanwhile"
            ) from error
        self.version += 1
        self._committed = deepcopy(self._tables)

    def _fold_patches(self, name: str) -> None:
        table = self._tables[name]
        base_size, patch_size = (
            sum(map(self._folder.size, paths)) for paths in (table.base, table.patches)
        )
        if patch_size > MAX_PATCH_SHARE * base_size:
            self.replace(name, self.read(name), *table.bucketing[:1])
        else:
            compacted = _latest_patch_rows(self._scan(name, table.patches), table)
            table.patches = []
            table.patches = [self._write(name, compacted)]

    def _new_folder(self, name: str) -> str:
        """Return a unique folder path that sorts after the table's existing patches."""
        patch_index = len(self._tables[name].patches) if name in self else 0
        return (
            f"{name}/{WRITE_ID}={self.version + 1:010d}-{patch_index:03d}-{uuid4().hex}"
        )

    def _write(self, name: str, rows: DataFrame, *partition_by: str) -> str:
        folder = self._new_folder(name)
        rows.write.parquet(self._folder / folder, partitionBy=partition_by)
        return folder

    def _base(self, name: str) -> DataFrame:
        table = self._tables[name]
        if not table.bucketing:
            return self._scan(name, table.base).drop(WRITE_ID)
        schema = StructType.fromJson(table.schema).add(TOMBSTONE, "boolean")
        return read_bucketed(
            self.spark, self._folder / table.base[0], schema, *table.bucketing
        )

    def _scan(self, name: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[name].schema)
        reader = self.spark.read.schema(
            schema.add(TOMBSTONE, "boolean").add(WRITE_ID, "string")
        )
        if folders:
            reader = reader.option("basePath", self._folder / name)
        return reader.parquet(*(self._folder / folder for folder in folders))


def _commit_file(version: int) -> str:
    return f"{COMMITS_FOLDER}/{version:010d}.json"


def _latest_patch_rows(patches: DataFrame, table: _Table) -> DataFrame:
    """Return the latest version of each row in the table's patches."""
    key = table.key
    if key and len(table.patches) > 1:
        values = F.struct(*(name for name in patches.columns if name not in key))
        latest_row = F.max_by(values, WRITE_ID).alias("row")
        patches = patches.groupBy(key).agg(latest_row).select(*key, "row.*")
    return patches.drop(WRITE_ID)
