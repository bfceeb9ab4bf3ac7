"""Atomic writes across multiple Parquet tables.

Every write goes to a new numbered folder and is committed by a marker file that is created last::

    root/rev-000002/mutations/*.parquet
    root/rev-000002/classes/*.parquet
    root/_log/000002.full

A *full* revision replaces all earlier ones; a *delta* appends to them. A job that fails midway leaves
no commit marker, so the previous state stays readable. Nothing is deleted here; ``obsolete`` lists the
folders that a retention job may remove. Each root supports only one writer at a time.
"""

from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from deedflow.sources.folders import Folder


class Revision:
    """An uncommitted revision that is being written."""

    def __init__(self, folder: Folder, number: int, full: bool):
        self.folder = folder
        self.number = number
        self.full = full

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_rows: int | None = None,
    ) -> DataFrame:
        """Write one table as Snappy Parquet, with at most ``file_rows`` rows per file, and read it back."""
        path = self.folder.child(name).path
        writer = (
            df.write.option("maxRecordsPerFile", file_rows) if file_rows else df.write
        )
        writer.parquet(path, partitionBy=list(partition_by), compression="snappy")
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def write_all(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, Sequence[str]] | None = None,
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently and read them back."""
        with ThreadPoolExecutor(len(tables)) as pool:
            futures = {
                name: pool.submit(
                    inheritable_thread_target(df.sparkSession)(self.write),
                    name,
                    df,
                    (partition_by or {}).get(name, ()),
                )
                for name, df in tables.items()
            }
        return {name: future.result() for name, future in futures.items()}


class RevisionStore:
    """Manages the revisions and commit log under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self._log = self.root.child("_log")
        # Commit log state, cached from the last time the markers were read.
        self._last_begun = 0
        self._labels: dict[int, str] = {}
        self._abandoned: list[int] = []

    @contextmanager
    def begin(self, full: bool = False, label: str = "") -> Iterator[Revision]:
        """Start a new revision and commit it when the block exits without an error."""
        self._catch_up()
        number = self._last_begun + 1
        self._log.mark(f"{number:06d}.begun")
        yield Revision(self.folder(number), number, full)
        self._log.mark(
            ".".join(
                filter(None, [f"{number:06d}", "full" if full else "delta", label])
            )
        )

    def current(self) -> list[int]:
        """Return the revisions in the current snapshot: the latest full revision and all later deltas."""
        self._catch_up()
        return list(self._labels)

    def previous(self) -> int:
        """Return the revision committed before the latest one, or 0 if there is none."""
        earlier_numbers = range(max(self.current(), default=0) - 1, 0, -1)
        return next(
            (number for number in earlier_numbers if number not in self._abandoned), 0
        )

    def has(self, label: str) -> bool:
        """Return whether any current revision was committed with this label."""
        self._catch_up()
        return label in self._labels.values()

    def since(self, label: str) -> list[int]:
        """Return the current revisions starting at the latest one with this label, or all of them if none has it."""
        current = self.current()
        start = max(
            (number for number in current if self._labels[number] == label), default=0
        )
        return [number for number in current if number >= start]

    def is_committed(self, revision: Column) -> Column:
        """Return a predicate that is true for revision numbers that were ever committed."""
        return (revision <= max(self.current(), default=0)) & ~revision.isin(
            self._abandoned
        )

    def folder(self, number: int) -> Folder:
        """Return the folder that holds a revision's tables."""
        return self.root.child(f"rev-{number:06d}")

    def paths(
        self, name: str, revision_numbers: Sequence[int] | None = None
    ) -> list[str]:
        """Return a table's existing paths in the given revisions, which default to the current ones."""
        table_folders = (
            self.folder(number).child(name)
            for number in (
                self.current() if revision_numbers is None else revision_numbers
            )
        )
        return [folder.path for folder in table_folders if folder.exists()]

    def read(
        self,
        name: str,
        schema: StructType | str | None = None,
        revision_numbers: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read a table from its ``paths``. A table that was never written reads as empty if ``schema`` is given."""
        paths = self.paths(name, revision_numbers)
        if paths:
            return (
                self.spark.read if schema is None else self.spark.read.schema(schema)
            ).parquet(*paths)
        if schema is None:
            raise FileNotFoundError(
                f"{self.root.path} holds no committed table {name!r}"
            )
        return self.spark.createDataFrame([], schema).filter("false")

    def obsolete(self) -> list[str]:
        """Return the folders of superseded and abandoned revisions, which no new reader needs."""
        current = set(self.current())
        stored_numbers = (
            int(name.removeprefix("rev-")) for name in self.root.names("rev-[0-9]*")
        )
        latest = max(current, default=0)
        return [
            self.folder(number).path
            for number in stored_numbers
            if number < latest and number not in current
        ]

    def _catch_up(self) -> None:
        """Refresh the cached state from new markers. The log is append-only, so it is listed in full only once."""
        names, number = [] if self._last_begun else self._log.names(), self._last_begun
        while number and (new_names := self._log.names(f"{number:06d}.*")):
            names, number = names + new_names, number + 1
        markers = sorted(
            (int(number), *rest)
            for number, *rest in (name.split(".", 2) for name in names)
        )
        for number, state, *label in markers:
            self._last_begun = number
            last_committed = next(reversed(self._labels), 0)
            if state != "begun" and number > last_committed:
                self._abandoned += range(last_committed + 1, number)
                if state == "full":
                    self._labels = {}
                self._labels[number] = "".join(label)
