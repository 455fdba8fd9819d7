"""A store of Parquet or text tables with atomic commits.

Spark writes each change to a new directory, and a small commit file then lists the directories that make up
each table. Readers use the latest commit file. As a result, a failed job leaves the previous snapshot intact,
a replaced table has no stale rows, and no file is overwritten while a query is reading it.
A store supports one writer at a time. Data is never deleted here; `Store.unused_folders` lists what can be removed.
"""

import copy
import json
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from theragraph.sources.filesystem import FileSystem

COMMIT_COLUMN = "commit"
# Tiered compaction factor: this many directories in one tier are compacted into one in the next. This keeps the
# directory count low, and each row is rewritten only a few times as the table grows.
FOLDERS_PER_MERGE = 16


@dataclass(frozen=True)
class Table:
    """Storage definition for a table.

    A table with a `fold` is merge-on-read: upserts are appended, so their cost scales with the change rather than
    the table. `fold` merges rows from multiple commits into the current state and may order by COMMIT_COLUMN.
    Rows within a single commit must already be merged.
    """

    name: str
    schema: str
    partition_by: str | None = None
    fold: Callable[[DataFrame], DataFrame] | None = None
    file_format: str = "parquet"


class Store:
    """The tables under `root`, as of the latest commit loaded or written by this instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, root)
        self._commits = f"{self.root}/commits"
        self._state: dict[str, Any] = {"version": 0, "tables": {}, "notes": {}}
        if latest_commit := self._files.last_match(f"{self._commits}/*.json"):
            self._state = json.loads(self._files.read_line(latest_commit))

    @property
    def notes(self) -> dict[str, Any]:
        """Progress metadata committed with the tables."""
        return dict(self._state["notes"])

    @property
    def is_blank(self) -> bool:
        """Whether the store has no commits."""
        return not self._state["version"]

    def folders(self, table: Table) -> list[str]:
        """Return the table's data directories in the current snapshot."""
        return [
            f"{self.root}/{table.name}/{name}"
            for name in self._state["tables"].get(table.name, {})
        ]

    def unused_folders(self, table: Table) -> list[str]:
        """Return superseded and orphaned directories, which are safe to delete while no job is using the store."""
        table_dir = f"{self.root}/{table.name}"
        return sorted(
            {f"{table_dir}/{name}" for name in self._files.names(table_dir)}
            - set(self.folders(table))
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table's current snapshot. Later commits do not affect the returned DataFrame."""
        return _read(self, table, self._state["tables"].get(table.name, {}))

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the stored result."""
        with self.transaction() as txn:
            return txn.replace(table, df)

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Open a multi-table transaction that commits atomically if the context exits without an error."""
        state = copy.deepcopy(self._state)
        state["version"] += 1
        yield Transaction(self, state["version"], state["tables"], state["notes"])
        self._files.publish_line(
            self._commits, f"{state['version']:010d}.json", json.dumps(state)
        )
        self._state = state


class Transaction:
    """Staged, uncommitted changes. `tables` maps each table's directories to the number of appends they contain."""

    def __init__(
        self,
        store: Store,
        version: int,
        tables: dict[str, dict[str, int]],
        notes: dict[str, Any],
    ):
        self.notes = notes
        self._store = store
        self._version = version
        self._tables = tables

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Stage an overwrite of the table and return the written rows."""
        self._tables[table.name] = {}
        return self.append(table, df)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Stage an append, compact directories if needed, and return the appended rows."""
        append_counts = self._tables.setdefault(table.name, {})
        new_dir = self._write(table, df)
        append_counts[new_dir] = 1
        while len(append_counts) >= FOLDERS_PER_MERGE:
            recent_dirs = list(append_counts)[-FOLDERS_PER_MERGE:]
            if append_counts[recent_dirs[0]] > append_counts[recent_dirs[-1]]:
                break
            compacted_dir = self._write(table, _read(self._store, table, recent_dirs))
            append_counts[compacted_dir] = sum(
                append_counts.pop(name) for name in recent_dirs
            )
        return _read(self._store, table, [new_dir])

    def mark(self, table: Table, name: str) -> None:
        """Create a blank marker file in the table's most recently written directory."""
        latest_dir = (
            f"{self._store.root}/{table.name}/{list(self._tables[table.name])[-1]}"
        )
        FileSystem(self._store.spark, latest_dir).publish_line(latest_dir, name, "")

    def _write(self, table: Table, df: DataFrame) -> str:
        dir_name = f"{COMMIT_COLUMN}={self._version:010d}-{uuid.uuid4().hex}"
        writer = df.select(*StructType.fromDDL(table.schema).names).write.option(
            "maxRecordsPerFile", 0
        )
        writer.save(
            f"{self._store.root}/{table.name}/{dir_name}",
            table.file_format,
            partitionBy=table.partition_by,
        )
        return dir_name


def _read(store: Store, table: Table, dir_names: Collection[str]) -> DataFrame:
    if not dir_names:
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        return store.spark.createDataFrame([], table.schema).limit(0)
    table_dir = f"{store.root}/{table.name}"
    reader = store.spark.read.schema(f"{table.schema}, {COMMIT_COLUMN} string")
    df = reader.load(
        [f"{table_dir}/{name}" for name in dir_names],
        table.file_format,
        basePath=table_dir,
    )
    if table.fold and len(dir_names) > 1:
        df = table.fold(df)
    return df.drop(COMMIT_COLUMN)
