"""Listing real folders as a DataFrame, on the executors.

Names may hold any character and may start with ``_`` or ``.``, and empty
files count, all of which Spark's own file sources skip.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from storeroom.sources.paths import open_path

BATCH_ROWS = 10_000
LISTING = pa.schema(
    [("path", pa.string()), ("kind", pa.string()), ("modified_at", pa.timestamp("us", "UTC")), ("size_bytes", pa.int64())]
)


@dataclass
class FolderPartition(InputPartition):
    folder: str
    recursive: bool


class FolderReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.folders = json.loads(options["folders"])
        self.recursive = options.get("recursive", "false") == "true"

    def partitions(self) -> Sequence[FolderPartition]:
        """One per folder; a recursive listing also has one per subfolder, which lists all below it."""
        found = []
        for folder in self.folders:
            found.append(FolderPartition(folder, False))
            if self.recursive:
                found += [FolderPartition(path, True) for path, info in _entries(folder, False) if info.type == fs.FileType.Directory]
        return found

    def read(self, partition: FolderPartition) -> Iterator[pa.RecordBatch]:
        rows = []
        for path, info in _entries(partition.folder, partition.recursive):
            is_folder = info.type == fs.FileType.Directory
            modified = None if info.mtime_ns is None else info.mtime_ns // 1000
            rows.append((path, "folder" if is_folder else "file", modified, None if is_folder else info.size))
            if len(rows) == BATCH_ROWS:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)


class FolderListing(DataSource):
    """(path, kind, modified_at, size_bytes) of what lies in the folders that option ``folders`` names as a JSON array."""

    @classmethod
    def name(cls) -> str:
        return "folder_listing"

    def schema(self) -> str:
        return "path string, kind string, modified_at timestamp, size_bytes bigint"

    def reader(self, schema) -> FolderReader:
        return FolderReader(self.options)


def _entries(folder: str, recursive: bool) -> Iterator[tuple[str, fs.FileInfo]]:
    """Everything in ``folder`` with its path written the way the folder's is."""
    disk, place = open_path(folder)
    for info in disk.get_file_info(fs.FileSelector(place, recursive=recursive)):
        yield posixpath.join(folder, posixpath.relpath(info.path, place)), info


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), LISTING)], schema=LISTING)


def list_folders(spark: SparkSession, folders: Sequence[str], recursive: bool = False) -> DataFrame:
    """Files and folders directly in ``folders``, or at any depth, as (path, kind, modified_at, size_bytes).

    ``kind`` is ``file`` or ``folder``; folders have no size.  A folder that
    doesn't exist is an error.
    """
    spark.dataSource.register(FolderListing)
    reader = spark.read.format("folder_listing").option("folders", json.dumps(list(folders)))
    return reader.option("recursive", str(recursive).lower()).load()
