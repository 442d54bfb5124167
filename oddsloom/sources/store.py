"""Versioned output tables with atomic writes.

Overwriting a folder in place deletes the old rows before the new ones are committed. Each write therefore goes to a
new numbered subfolder, which becomes visible to readers only once Spark has written its ``_SUCCESS`` marker::

    comparison_matrix/whole-000001/      superseded
    comparison_matrix/whole-000002/      latest full snapshot
    comparison_matrix/changes-000003/    superseded
    comparison_matrix/merged-000004/     compacted deltas since the snapshot
    comparison_matrix/changes-000005/    delta with upserted rows for some keys
    comparison_matrix/changes-000006/    no marker: the write was interrupted, so it is ignored

This module never deletes files. Each table supports only one writer at a time.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from oddsloom.operators.ranking import keep_newest_in_one_pass

log = logging.getLogger(__name__)

_VERSION_FOLDER_PATTERN = re.compile(r"(?:whole|merged|changes)-(\d+)")
_VERSION_COLUMN = "_version"


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location on any storage that Spark supports."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains Spark's ``_SUCCESS`` marker."""
    fs, path = resolve_hadoop_path(spark, f"{folder}/_SUCCESS")
    return fs.exists(path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches the glob pattern."""
    fs, path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(path))


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or the total size of a folder's contents."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, path = resolve_hadoop_path(spark, folder)
    return (
        sorted(entry.getPath().getName() for entry in fs.listStatus(path))
        if fs.exists(path)
        else []
    )


class StoredTable:
    """A versioned, folder-backed table that is overwritten in full on each write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._schema = schema
        self._format = file_format
        self._options = {
            **(options or {}),
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows, read back from storage."""
        return self._write("whole", self._next_version(), df, partition_by)

    def read(self) -> DataFrame:
        """Read the current table. A table with a declared schema reads as empty before its first write."""
        folders = self.current_folders()
        if not folders and self._schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        return self._load(folders)

    def exists(self) -> bool:
        """Return whether the table has at least one committed write."""
        return bool(self.current_folders())

    def current_folders(self) -> list[str]:
        """Return the folders of the latest committed snapshot and its active committed deltas, oldest first."""
        folders: list[str] = []
        for _, name in reversed(self._versions()):
            is_merged = (
                folders
                and folders[0].startswith(f"{self.path}/merged")
                and not name.startswith("whole")
            )
            if not is_merged and is_write_complete(self.spark, f"{self.path}/{name}"):
                folders.insert(0, f"{self.path}/{name}")
                if name.startswith("whole"):
                    break
        return folders

    def superseded_folders(self) -> list[str]:
        """Return the version folders older than the current snapshot, which a retention policy may delete."""
        folders = [f"{self.path}/{name}" for _, name in self._versions()]
        current = self.current_folders()
        return folders[: folders.index(current[0])] if current else []

    def _versions(self) -> list[tuple[int, str]]:
        matches = map(
            _VERSION_FOLDER_PATTERN.fullmatch, list_folder(self.spark, self.path)
        )
        return sorted((int(match[1]), match[0]) for match in matches if match)

    def _next_version(self) -> int:
        return max((version for version, _ in self._versions()), default=0) + 1

    def _write(
        self,
        version_type: str,
        version: int,
        df: DataFrame,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        folder = f"{self.path}/{version_type}-{version:06d}"
        df.write.save(
            folder,
            self._format,
            partitionBy=list(partition_by) or None,
            **self._options,
        )
        log.info("Wrote %s", folder)
        self._schema = df.schema
        return self._load([folder])

    def _load(self, folders: list[str]) -> DataFrame:
        return self.spark.read.load(
            folders, self._format, self._schema, **self._options
        )


class KeyedTable(StoredTable):
    """A merge-on-read Parquet table that can replace all rows for a key without rewriting other keys.

    Each key's rows come from the latest version containing that key. Upserts are therefore idempotent, so a stream
    can safely replay a micro-batch after a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        compact_after: int = 16,
    ) -> None:
        super().__init__(spark, path)
        self.key = list(key)
        self._compact_after = compact_after

    def declare(self, schema: StructType | str) -> None:
        """Set the table schema so that the table can be read before its first write."""
        fields = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).fields
        self._schema = StructType(list(fields)).add(_VERSION_COLUMN, "integer")

    def upsert(self, df: DataFrame) -> DataFrame:
        """Atomically replace all rows for the keys in ``df`` and return the written rows, read back from storage."""
        if len(folders := self.current_folders()) > self._compact_after:
            self._compact(folders)
        return self._write("changes", self._next_version(), df)

    def _compact(self, folders: list[str]) -> None:
        """Merge the deltas into one version. The snapshot is rewritten only once they reach half its size."""
        base_size, *delta_sizes = (
            get_size_bytes(self.spark, folder) for folder in folders
        )
        if (
            folders[0].startswith(f"{self.path}/whole")
            and 2 * sum(delta_sizes) < base_size
        ):
            self._write("merged", self._next_version(), self._load(folders[1:]))
        else:
            self.replace(self._load(folders))

    def _write(
        self,
        version_type: str,
        version: int,
        df: DataFrame,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a version with each file sorted by key, so that key lookups can skip most row groups."""
        versioned_df = df.sortWithinPartitions(*self.key).withColumn(
            _VERSION_COLUMN, lit(version)
        )
        return super()._write(version_type, version, versioned_df, partition_by)

    def _load(self, folders: list[str]) -> DataFrame:
        """Load the latest rows per key. Only deltas are ranked; the snapshot may be far larger and is anti-joined."""
        if len(folders) <= 1:
            return super()._load(folders).drop(_VERSION_COLUMN)
        deltas = [
            folder for folder in folders if not folder.startswith(f"{self.path}/whole")
        ]
        df = keep_newest_in_one_pass(super()._load(deltas), self.key, _VERSION_COLUMN)
        if folders[0] not in deltas:
            keys_df = (
                super()
                ._load(deltas)
                .selectExpr(*(f"{name} AS _changed_{name}" for name in self.key))
                .distinct()
            )
            join_condition = expr(
                " AND ".join(f"{name} <=> _changed_{name}" for name in self.key)
            )
            df = df.unionByName(
                super()._load(folders[:1]).join(keys_df, join_condition, "left_anti")
            )
        return df.drop(_VERSION_COLUMN)


def get_error_report_table(spark: SparkSession, out_dir: str, name: str) -> StoredTable:
    """Return the table in which a job records its rejected input."""
    return StoredTable(spark, f"{out_dir}/reports/{name}")


def write_error_report(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Overwrite a job's error report with the rows that have a non-null ``problem``."""
    return get_error_report_table(df.sparkSession, out_dir, name).replace(
        df.filter("problem IS NOT NULL")
    )
