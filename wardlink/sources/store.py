"""Parquet table storage with atomic commits.

Each write goes to a new folder and is then committed by adding a manifest entry that lists the
table's current folders. A job that fails midway leaves the previous version readable. Nothing is
overwritten, and folders from other runs are never deleted. Each table allows one writer at a time.

    <root>/<table>/data/<random name>/    Parquet files of one write
    <root>/<table>/manifest/<n>.json      table version after the n-th commit
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlink.operators.groups import first_per_key, union_all
from wardlink.sources.files import SharedFileSystem
from wardlink.sources.scratch import new_scratch_path

# Above MAX_FOLDERS, the newest folders are compacted. An older folder is included only if the newer
# ones total at least MERGE_SHARE of its size, so small writes never rewrite a large folder.
MAX_FOLDERS = 16
MERGE_SHARE = 0.5

_written_in_this_run: set[str] = set()

RowFilter = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Version:
    """A manifest entry. Rows in later `folders` replace earlier rows with the same `key`."""

    label: str
    schema: dict
    folders: list[str]
    key: list[str]


class TableStore:
    """Reads and writes tables under `root`, which defaults to a new shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or new_scratch_path(spark, "tables")
        self._files = SharedFileSystem(spark, self.root)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        *,
        label: str = "",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Replace the table's contents with `rows`. `label` tags the commit; see `labels`."""
        folder = self._write(table, rows, partition_by)
        self._commit(table, Version(label, rows.schema.jsonValue(), [folder], []))

    def upsert(
        self, table: str, rows: DataFrame, key: Sequence[str], *, label: str = ""
    ) -> None:
        """Insert or replace rows by their unique, non-null `key`, writing only those rows."""
        self._extend(table, rows.sortWithinPartitions(*key), key, label)

    def append(self, table: str, rows: DataFrame, *, label: str = "") -> None:
        """Append rows and adopt their schema. New columns are null for existing rows."""
        self._extend(table, rows, [], label)

    def read(self, table: str, only: RowFilter = _identity) -> DataFrame:
        """Read the latest committed version of the table.

        `only` filters rows by key. It is applied to each folder before any shuffle.
        """
        current = self._current(table)
        if current is None:
            raise FileNotFoundError(f"No finished table {table} under {self.root}")
        return self._rows(table, current, only)

    def label(self, table: str) -> str | None:
        """Return the label of the table's latest commit, or None if it has no commits."""
        current = self._current(table)
        return current.label if current else None

    def labels(self, table: str) -> list[str]:
        """Return the labels of all commits, oldest first."""
        return [self._version(table, entry).label for entry in self._entries(table)]

    def unused_folders(self, table: str) -> list[str]:
        """List superseded or uncommitted folders, which can be deleted when no job is running."""
        current = self._current(table)
        folders = self._files.names(f"{self.root}/{table}/data")
        referenced = current.folders if current else []
        return [
            self._data_path(table, folder)
            for folder in folders
            if folder not in referenced
        ]

    def discard_own_unused(self, table: str) -> None:
        """Delete the unused folders written by this run. They must have no active readers."""
        for folder in _written_in_this_run.intersection(self.unused_folders(table)):
            self._files.discard(folder)

    def _extend(
        self, table: str, rows: DataFrame, key: Sequence[str], label: str
    ) -> None:
        current = self._current(table)
        folders = [*(current.folders if current else []), self._write(table, rows)]
        version = Version(label, rows.schema.jsonValue(), folders, list(key))
        if len(folders) > MAX_FOLDERS:
            sizes = [
                self._files.size(self._data_path(table, folder)) for folder in folders
            ]
            start = len(folders) - 2
            while start > 0 and sum(sizes[start:]) >= MERGE_SHARE * sizes[start - 1]:
                start -= 1
            merged = self._rows(table, replace(version, folders=folders[start:])).hint(
                "rebalance"
            )
            merged = merged.sortWithinPartitions(*key) if key else merged
            version = replace(
                version, folders=[*folders[:start], self._write(table, merged)]
            )
        self._commit(table, version)

    def _rows(
        self, table: str, version: Version, only: RowFilter = _identity
    ) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        base, *deltas = (
            only(self.spark.read.schema(schema).parquet(self._data_path(table, folder)))
            for folder in version.folders
        )
        if not version.key:
            base = union_all([base, *deltas])
        elif deltas:
            ranked_deltas = (
                df.selectExpr("*", f"{-n} AS _age") for n, df in enumerate(deltas)
            )
            latest = first_per_key(
                union_all(ranked_deltas), version.key, ["_age"]
            ).drop("_age")
            base = base.join(union_all(deltas), version.key, "anti").unionByName(latest)
        return base.select(*schema.names)

    def _write(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        folder = uuid.uuid4().hex
        _written_in_this_run.add(self._data_path(table, folder))
        rows.write.parquet(
            self._data_path(table, folder), partitionBy=list(partition_by)
        )
        return folder

    def _commit(self, table: str, version: Version) -> None:
        entries = self._entries(table)
        version_number = int(entries[-1].removesuffix(".json")) + 1 if entries else 1
        path = f"{self.root}/{table}/manifest/{version_number:010d}.json"
        self._files.create(path, json.dumps(asdict(version)))

    def _current(self, table: str) -> Version | None:
        entries = self._entries(table)
        return self._version(table, entries[-1]) if entries else None

    def _version(self, table: str, entry: str) -> Version:
        return Version(
            **json.loads(self._files.read(f"{self.root}/{table}/manifest/{entry}"))
        )

    def _entries(self, table: str) -> list[str]:
        names = self._files.names(f"{self.root}/{table}/manifest")
        return [name for name in names if name.endswith(".json")]

    def _data_path(self, table: str, folder: str) -> str:
        return f"{self.root}/{table}/data/{folder}"
