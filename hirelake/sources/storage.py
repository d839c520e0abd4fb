"""Access files from executors through Arrow's file systems: shared disks, S3, GCS and HDFS."""

import io
import re
import sys
from collections.abc import Callable, Iterator
from datetime import UTC
from functools import cache, partial
from posixpath import split
from typing import BinaryIO

from pyarrow import RecordBatch
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle

# Pickle this module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def list_folder_entries(root_uri: str, folder: str, recursive: bool) -> Iterator[dict]:
    """List ``folder`` under the root, including hidden and empty files. Folders have a null ``size``."""
    fs, root = file_system(root_uri)
    selector = FileSelector(f"{root}/{folder}".rstrip("/"), recursive=recursive)
    for entry in fs.get_file_info(selector):
        is_file = entry.type == FileType.File
        if is_file or (entry.type == FileType.Directory and not recursive):
            yield {
                "object_key": entry.path[len(root) + 1 :],
                "modified_at": entry.mtime
                and entry.mtime.astimezone(UTC).replace(tzinfo=None),
                "size": entry.size if is_file else None,
            }


def publish_file(
    fs: FileSystem, staged_path: str, target_path: str, backup_folder: str
) -> None:
    """Rename a staged file to ``target_path``, first moving any existing file to ``backup_folder``.

    A target with identical content is left unchanged, so task retries are idempotent.
    """
    folder, name = split(target_path)
    # On local disks Hadoop keeps a checksum sidecar; a stale one would fail validation of the new file.
    staged_info, target_info, crc_info = fs.get_file_info(
        [staged_path, target_path, f"{folder}/.{name}.crc"]
    )
    if target_info.is_file and target_info.size == staged_info.size:
        with fs.open_input_file(staged_path) as staged_file, fs.open_input_file(
            target_path
        ) as target_file:
            if staged_file.read() == target_file.read():
                return
    for info in (crc_info, target_info):
        if info.is_file:
            fs.create_dir(backup_folder)
            fs.move(info.path, f"{backup_folder}/{info.base_name}")
    fs.move(staged_path, target_path)


def iter_file_openers(
    batches: Iterator[RecordBatch],
) -> Iterator[tuple[dict, Callable[[], BinaryIO]]]:
    """Yield each file's metadata and a callable that opens its ``body`` or its path under ``root``."""
    cached_file_system = cache(file_system)
    for batch in batches:
        for index, metadata in enumerate(
            batch.select(["object_key", "modified_at"]).to_pylist()
        ):
            if "body" in batch.column_names:
                yield metadata, partial(io.BytesIO, batch["body"][index].as_py())
            else:
                fs, root = cached_file_system(batch["root"][index].as_py())
                yield metadata, partial(
                    fs.open_input_file, f"{root}/{metadata['object_key']}"
                )
