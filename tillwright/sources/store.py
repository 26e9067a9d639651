"""Output tables with atomic commits.

A job writes plain Parquet to new folders and then publishes a small commit file, which
lists the live folders of every table and records the job's progress::

    <root>/<table>/write=<id>/[<column>=<value>/]part-*.parquet
    <root>/_commits/<number>.json

Files are never overwritten, so an interrupted job always leaves the last commit readable and its
progress consistent with its data. A store supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwright.errors import CommitConflictError
from tillwright.session import session_settings
from tillwright.sources.files import Location
from tillwright.sources.scratch import new_scratch_path, unique_name
from tillwright.sources.tables import create_small_dataframe

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_UNPARTITIONED = ""

# Writing many partitions is bound by file-open overhead rather than data size, so keep all cores in use.
_PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}


@dataclass(frozen=True)
class Table:
    """An output table definition, optionally partitioned by a date or integer column."""

    name: str
    schema: str
    partition_by: str | None = None

    @cached_property
    def struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, order and cast the columns of ``df`` to match the table schema."""
        return df.selectExpr(
            *(
                f"CAST(`{f.name}` AS {f.dataType.simpleString()}) `{f.name}`"
                for f in self.struct
            )
        )

    def partitions_of(self, df: DataFrame) -> list:
        """Collect the distinct partition values of ``df``, at most one per partition folder."""
        return [row[0] for row in df.select(self.partition_by).distinct().collect()]

    def current_rows(self, snapshot: Snapshot, stored: DataFrame) -> DataFrame:
        """Return the rows visible to readers, given the rows stored in the table's own folders."""
        return stored

    def folder_name(self, partition: object) -> str:
        return (
            f"{self.partition_by}={_NULL_PARTITION if partition is None else partition}"
        )


class Snapshot:
    """A view of a store's tables and job progress as of one commit."""

    def __init__(self, root: Location, commit: dict):
        self._root = root
        self._tables: dict[str, dict[str, list[str]]] = commit["tables"]
        self.progress: dict = commit["progress"]

    def folders(self, table: Table, partitions: Iterable | None = None) -> list[str]:
        """List the live folders of a table or the given partitions, relative to the store root."""
        live = self._tables.get(table.name, {})
        names = (
            live
            if partitions is None
            else {table.folder_name(value) for value in partitions}
        )
        return [folder for name in sorted(names) for folder in live.get(name, [])]

    def read(self, table: Table, partitions: Iterable | None = None) -> DataFrame:
        """Read a table or the given partitions. The result is empty if nothing has been written yet."""
        return table.current_rows(self, self.read_folders(table, partitions))

    def read_folders(
        self, table: Table, partitions: Iterable | None = None
    ) -> DataFrame:
        """Read the raw rows stored in the table's own live folders."""
        spark = self._root.spark
        paths = [f"{self._root}/{folder}" for folder in self.folders(table, partitions)]
        if not paths:
            return create_small_dataframe(spark, [], table.schema)
        reader = spark.read.schema(table.schema).option(
            "basePath", f"{self._root}/{table.name}"
        )
        return table.conform(reader.parquet(*paths))


class Transaction(Snapshot):
    """A set of writes that commit atomically, with read-your-writes semantics."""

    def __init__(self, root: Location, commit: dict, written_folders: set[str]):
        super().__init__(root, commit)
        self._written = written_folders

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table."""
        live = self._tables.setdefault(table.name, {})
        for name, folder in self._write(table, df).items():
            live.setdefault(name, []).append(folder)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Iterable | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite a table, or only the given partitions, with ``df``.

        Set ``arranged`` to skip the shuffle when ``df`` is already partitioned for the desired file layout.
        """
        live = self._tables.setdefault(table.name, {})
        new_folders = self._write(table, df, arranged)
        replaced = (
            {*live, *new_folders}
            if partitions is None
            else set(map(table.folder_name, partitions))
        )
        if unexpected_partitions := new_folders.keys() - replaced:
            raise ValueError(
                f"rows for {sorted(unexpected_partitions)} lie outside the partitions being replaced"
            )
        unchanged = {
            name: folders for name, folders in live.items() if name not in replaced
        }
        self._tables[table.name] = unchanged | {
            name: [folder] for name, folder in new_folders.items()
        }

    def replace_with_rows(self, table: Table, rows: Sequence[Sequence]) -> None:
        """Overwrite a table with a few in-memory rows, such as model weights, in a single file."""
        self.replace(
            table,
            create_small_dataframe(self._root.spark, rows, table.schema).coalesce(1),
        )

    def clear(self, table: Table) -> None:
        """Truncate a table."""
        self._tables[table.name] = {}

    def _write(
        self, table: Table, df: DataFrame, arranged: bool = False
    ) -> dict[str, str]:
        folder = f"{table.name}/write={unique_name('w')}"
        target = self._root / folder
        conformed = table.conform(df)
        if table.partition_by is None:
            conformed.write.parquet(target.path)
            new_folders = {_UNPARTITIONED: folder}
        else:
            # Rebalancing writes one file per small partition and splits skewed partitions across tasks.
            with session_settings(df.sparkSession, _PARALLEL_WRITE_CONF):
                balanced = (
                    conformed
                    if arranged
                    else conformed.hint("rebalance", table.partition_by)
                )
                balanced.write.partitionBy(table.partition_by).parquet(target.path)
            new_folders = {
                name: f"{folder}/{name}" for name in target.folders() if "=" in name
            }
        self._written.update(new_folders.values())
        return new_folders


class TableStore:
    """A transactional store of output tables under ``root``, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Location(spark, root or new_scratch_path(spark, "store"))
        self._version = 0
        self._written: set[str] = set()

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the store at its latest commit."""
        return Snapshot(self.root, self._last_commit())

    def read(self, table: Table, partitions: Iterable | None = None) -> DataFrame:
        """Read the committed rows of a table or the given partitions."""
        return self.snapshot().read(table, partitions)

    @property
    def progress(self) -> dict:
        """The job progress recorded in the latest commit."""
        return self.snapshot().progress

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits its writes and progress on exit, unless the block raises."""
        commit = self._last_commit()
        target = self._commit_file(self._version + 1)
        yield Transaction(self.root, commit, self._written)
        temp_file = self.root / "_commits" / unique_name("draft")
        temp_file.create_text(json.dumps(commit))
        try:
            temp_file.rename(target)
        except FileExistsError:
            raise CommitConflictError(
                f"another job wrote to {self.root} meanwhile; run this one again"
            ) from None

    def superseded_folders(self, table: Table) -> list[str]:
        """List the table's folders that the latest commit does not reference, relative to the store root."""
        all_folders = [
            f"{table.name}/{write}" for write in (self.root / table.name).folders()
        ]
        if table.partition_by:
            all_folders = [
                f"{write}/{name}"
                for write in all_folders
                for name in (self.root / write).folders()
            ]
        live = set(self.snapshot().folders(table))
        return [folder for folder in all_folders if folder not in live]

    def purge(self, table: Table) -> list[str]:
        """Delete the superseded folders written by this instance and return those left by earlier runs."""
        superseded = self.superseded_folders(table)
        for folder in self._written.intersection(superseded):
            (self.root / folder).remove()
        return [folder for folder in superseded if folder not in self._written]

    def retire(self, table: Table) -> None:
        """Archive a table's superseded folders so that plain Parquet readers do not see duplicate rows.

        The folders are moved to ``<root>/_retired``. All reads of older commits must have finished.
        """
        for folder in self.superseded_folders(table):
            (self.root / f"_retired/{folder.rpartition('/')[0]}").make_folder()
            (self.root / folder).rename(self.root / f"_retired/{folder}")

    def _commit_file(self, version: int) -> Location:
        return self.root / f"_commits/{version:010d}.json"

    def _last_commit(self) -> dict:
        # Commit versions are contiguous, so exponential search finds the latest without listing files.
        stride = 1
        while stride:
            if self._commit_file(self._version + stride).exists():
                self._version += stride
                stride *= 2
            else:
                stride //= 2
        if self._version == 0:
            return {"tables": {}, "progress": {}}
        return json.loads(self._commit_file(self._version).read_text())
