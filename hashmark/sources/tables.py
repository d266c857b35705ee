"""File-based tables with atomic, idempotent writes.

Spark's overwrite mode deletes a folder before writing to it, and its append mode leaves partial output on
failure. Here each write goes to a new, numbered folder and becomes visible only once its commit marker exists::

    <root>/000000000007-<token>/part-*.parquet
    <root>/_commits/000000000007-<token>

Callers that supply a commit number, such as a streaming batch ID, can safely retry: the write is skipped
if that number is already committed. Nothing is deleted automatically: ``unused_folders`` lists what a retention
job may remove, and a long-running writer can call ``remove_superseded``. Concurrent writers are not supported.
"""

import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from hashmark.functions.columns import to_ddl
from hashmark.session import create_local_df
from hashmark.sources.filesystem import (
    create_marker,
    list_names,
    escape_glob,
    delete_owned_folder,
)

COMMIT_NAME_PATTERN = re.compile(r"(\d{12})-[0-9a-f]{32}")

# Callback that writes a DataFrame to a new folder.
type Save = Callable[[DataFrame, str], None]


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. This write was not committed and can be retried."""


class StoredTable(ABC):
    """A table stored as numbered commits under one root. Subclasses decide which commits are current."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: Mapping[str, str] | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.columns = columns
        self.file_format = file_format

    def commits(self) -> dict[int, str]:
        """Return the committed folders keyed by commit number, oldest first."""
        matches = map(
            COMMIT_NAME_PATTERN.fullmatch,
            sorted(list_names(self.spark, f"{self.root}/_commits")),
        )
        return {int(match[1]): f"{self.root}/{match[0]}" for match in matches if match}

    @abstractmethod
    def folders(self) -> list[str]:
        """Return the folders that hold the table's current data."""

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        folders = self.folders()
        reader = self.spark.read.format(self.file_format)
        if self.columns is not None:
            if not folders:
                return create_local_df(self.spark, [], self.columns)
            reader = reader.schema(to_ddl(self.columns))
        elif not folders:
            raise FileNotFoundError(f"No table has been stored in {self.root}")
        return reader.load([escape_glob(folder) for folder in folders])

    def written_folders(self) -> list[str]:
        """Return the folders of all writes, whether current, superseded or uncommitted."""
        names = filter(COMMIT_NAME_PATTERN.fullmatch, list_names(self.spark, self.root))
        return [f"{self.root}/{name}" for name in sorted(names)]

    def unused_folders(self) -> list[str]:
        """Return the folders of superseded and uncommitted writes. Call only when no write is in progress."""
        return sorted(set(self.written_folders()) - set(self.folders()))

    def _write(
        self,
        rows: DataFrame,
        commits: Mapping[int, str],
        number: int | None,
        save: Save | None,
    ) -> str:
        """Write and commit ``rows``, failing if the table has changed since the ``commits`` they were computed from."""
        if number is None:
            number = max(commits, default=-1) + 1
        name = f"{number:012d}-{uuid.uuid4().hex}"
        if save:
            save(rows, f"{self.root}/{name}")
        else:
            rows.write.format(self.file_format).save(f"{self.root}/{name}")
        if self.commits() != commits:
            raise ConcurrentWriteError(self.root)
        create_marker(self.spark, f"{self.root}/_commits/{name}")
        return f"{self.root}/{name}"


class SnapshotTable(StoredTable):
    """A table where each write is a full overwrite and may change the schema."""

    _own_folders: tuple[str, ...] = ()

    def replace(
        self, rows: DataFrame, number: int | None = None, save: Save | None = None
    ) -> str:
        """Overwrite the table with ``rows`` and return the committed folder."""
        commits = self.commits()
        if number in commits:
            return commits[number]
        self._own_folders += (self._write(rows, commits, number, save),)
        return self._own_folders[-1]

    def update(
        self, transform: Callable[[DataFrame], DataFrame], number: int | None = None
    ) -> None:
        """Apply ``transform`` to the current snapshot and commit the result."""
        commits = self.commits()
        if number not in commits:
            self._own_folders += (
                self._write(transform(self.read()), commits, number, None),
            )

    def folders(self) -> list[str]:
        return list(self.commits().values())[-1:]

    def remove_superseded(self) -> None:
        """Delete superseded snapshots written by this instance. DataFrames that reference them may then fail.

        The previous snapshot is retained because a stream that replays its last batch reads it again.
        """
        for folder in self._own_folders[:-2]:
            delete_owned_folder(self.spark, folder)
        self._own_folders = self._own_folders[-2:]


class AppendTable(StoredTable):
    """An append-only table."""

    def append(
        self, rows: DataFrame, number: int | None = None, save: Save | None = None
    ) -> str:
        """Append ``rows`` and return the committed folder."""
        commits = self.commits()
        if number in commits:
            return commits[number]
        return self._write(
            rows.select(*self.columns) if self.columns else rows, commits, number, save
        )

    def folders(self) -> list[str]:
        return list(self.commits().values())
