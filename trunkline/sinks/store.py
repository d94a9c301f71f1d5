"""Job output tables stored as plain Parquet with atomic commits.

Overwriting Parquet in place corrupts the table if the job fails midway. Instead, every write goes
to a new directory, and a small JSON commit file lists the directories that make up each table. Tables
partitioned by day are updated per partition; other partitions are neither read nor written.

Files are never deleted, so readers of an older commit are safe. A store supports one writing job at a time.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trunkline.filesystem import HadoopDirectory
from trunkline.operators.ids import Ids
from trunkline.workspace import resolve_output_dir

UNDATED_PARTITION = "undated"
_COMMITS_DIR = "_commits"
_DAY = len("YYYY-MM-DD")
_HOUR = len("YYYY-MM-DDTHH")


@dataclass(frozen=True)
class Table:
    """An output table definition, partitioned by day if ``day_of`` names a date or timestamp column.

    Set ``by_hour`` for frequent small writes, so that each write does not have to read the whole day.
    """

    name: str
    schema: str
    day_of: str | None = None
    by_hour: bool = False

    def day(self) -> Column:
        """Return the partition value expression: ``YYYY-MM-DD``, or ``YYYY-MM-DDTHH`` with ``by_hour``."""
        timestamp_expr = f"replace(string({self.day_of or 'NULL'}), ' ', 'T')"
        return F.expr(
            f"coalesce(left({timestamp_expr}, {_HOUR if self.by_hour else _DAY}), '{UNDATED_PARTITION}')"
        )

    def days_in(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values in ``df``. The result is bounded by date range, not data volume."""
        return {day for (day,) in df.select(self.day()).distinct().collect()}

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by day so that a small partition becomes one file and a large one is split across tasks."""
        return (
            df.withColumn("day", self.day()).hint("rebalance", "day")
            if self.day_of
            else df
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, order and cast the columns of ``df`` to match the table schema."""
        schema = StructType.fromDDL(self.schema)
        return df.select(schema.names).to(schema)


class Store:
    """The tables in one output directory.

    Changes are visible to this instance immediately, and to other readers after ``commit``.
    """

    def __init__(self, spark: SparkSession, output: str | None = None):
        self.spark = spark
        self._folder = HadoopDirectory(spark, resolve_output_dir(spark, output))
        self.uri = self._folder.uri
        commit_file = self._folder.last_match(f"{_COMMITS_DIR}/*.json")
        state = (
            json.loads(self._folder.read_text(f"{_COMMITS_DIR}/{commit_file}"))
            if commit_file
            else {}
        )
        self._version: int = state.get("version", 0)
        self._parts: dict[str, dict[str, list[str]]] = state.get("tables", {})
        self._id_ranges: dict[str, list[int] | None] = state.get("id_ranges", {})
        self.last_batches: dict[str, int] = state.get("last_batches", {})

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self._parts

    def days(self, table: Table) -> set[str]:
        """Return the table's daily and hourly partition values."""
        return set(self._parts.get(table.name, ()))

    def read(self, table: Table, days: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions that overlap the given days or hours."""
        return self._scan(table, self._folders(table, days))

    def sharing_ids(
        self, table: Table, batch_df: DataFrame, id_column: str
    ) -> DataFrame:
        """Return the stored rows whose ``id_column`` value also occurs in ``batch_df``.

        Min/max ID statistics are computed once per directory and used to skip directories that cannot match,
        so ``id_column`` must be the same for all calls on a table.
        """
        paths = self._folders(table)
        if unindexed_paths := [path for path in paths if path not in self._id_ranges]:
            parent_dir = F.regexp_extract(
                "_metadata.file_path",
                f"({table.name}/[0-9a-f]+(/day=[^/]+)?)/[^/]+$",
                1,
            )
            ranges_df = (
                self._scan(table, unindexed_paths)
                .groupBy(parent_dir)
                .agg(F.array(F.min(id_column), F.max(id_column)))
            )
            self._id_ranges |= dict.fromkeys(unindexed_paths) | dict(
                ranges_df.collect()
            )
        nonempty_paths = [path for path in paths if self._id_ranges[path]]
        if not nonempty_paths:
            return self._scan(table, [])
        ids = Ids.of(batch_df, id_column)
        return ids.select(
            self._scan(
                table,
                [
                    path
                    for path in nonempty_paths
                    if ids.overlap(*self._id_ranges[path])
                ],
            )
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows and return them as read back from the new files.

        New rows usually span only a day or two, so they are written without a shuffle.
        """
        new_paths = self._write(table, df)
        partitions = self._parts.setdefault(table.name, {})
        for day, path in new_paths.items():
            partitions.setdefault(day, []).append(path)
        return self._scan(table, list(new_paths.values()))

    def append_new(self, table: Table, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append only the rows whose keys are not yet in the target partitions, making reruns idempotent."""
        if self.has(table):
            days = table.days_in(df) if table.day_of else None
            df = df.join(self.read(table, days), list(keys), "left_anti")
        return self.append(table, df)

    def replace(
        self, table: Table, df: DataFrame, days: Collection[str] | None = None
    ) -> None:
        """Overwrite the whole table with ``df``, or only the partitions that overlap ``days``."""
        partitions = {
            day: self._parts[table.name][day]
            for day in self.days(table) - self._overlapping(table, days)
        }
        for day, path in self._write(table, table.gathered(df)).items():
            partitions[day] = [*partitions.get(day, ()), path]
        self._parts[table.name] = partitions

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        keys: Sequence[str],
        days: Collection[str] | None = None,
    ) -> None:
        """Upsert ``df`` on ``keys``. With ``days``, only those partitions are searched for existing rows."""
        if self.has(table):
            unmatched_df = self.read(table, days).join(df, list(keys), "left_anti")
            df = unmatched_df.unionByName(table.conform(df))
        self.replace(table, df, days)

    def compact(self, table: Table, days: Collection[str]) -> None:
        """Compact the small writes of past days into one directory per partition, which also keeps commits small."""
        self.replace(table, self.read(table, days), days)

    def superseded(self) -> list[str]:
        """List unreferenced directories, which a retention job can delete while no other job is running."""
        referenced_paths = self._used_folders()
        write_paths = (
            f"{name}/{write_id}"
            for name in self._parts
            for write_id in self._folder.names(name)
        )
        leaf_paths = (
            leaf
            for path in write_paths
            for leaf in self._day_folders(path).values() or [path]
        )
        return [
            f"{self.uri}/{leaf}" for leaf in leaf_paths if leaf not in referenced_paths
        ]

    def commit(self) -> None:
        """Atomically publish all changes, together with the streaming progress in ``last_batches``."""
        self._version += 1
        state = {
            "version": self._version,
            "last_batches": self.last_batches,
            "tables": self._parts,
            "id_ranges": {
                path: self._id_ranges[path]
                for path in self._used_folders() & self._id_ranges.keys()
            },
        }
        self._folder.create_text(
            f"{_COMMITS_DIR}/{self._version:012d}.json", json.dumps(state)
        )

    def _overlapping(self, table: Table, days: Collection[str] | None) -> set[str]:
        if days is None:
            return self.days(table)
        covering = {*days, *(day[:_DAY] for day in days)}
        return {
            partition
            for partition in self.days(table)
            if partition in covering or partition[:_DAY] in days
        }

    def _folders(self, table: Table, days: Collection[str] | None = None) -> list[str]:
        return [
            path
            for day in sorted(self._overlapping(table, days))
            for path in self._parts[table.name][day]
        ]

    def _used_folders(self) -> set[str]:
        return {
            path
            for partitions in self._parts.values()
            for paths in partitions.values()
            for path in paths
        }

    def _write(self, table: Table, df: DataFrame) -> dict[str, str]:
        """Write ``df`` to a new directory and return a mapping from partition value to relative path."""
        path = f"{table.name}/{uuid4().hex}"
        df = table.conform(df)
        if table.day_of is None:
            df.write.parquet(f"{self.uri}/{path}")
            return {UNDATED_PARTITION: path}
        df.withColumn("day", table.day()).write.partitionBy("day").parquet(
            f"{self.uri}/{path}"
        )
        return self._day_folders(path)

    def _day_folders(self, path: str) -> dict[str, str]:
        names = [name for name in self._folder.names(path) if name.startswith("day=")]
        return {name.removeprefix("day="): f"{path}/{name}" for name in names}

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], table.schema).limit(0)
        reader = self.spark.read.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(f"{self.uri}/{path}" for path in paths))
