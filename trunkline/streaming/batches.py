"""Applies a stream to a store, one micro-batch per commit.

A watermark drops late rows and delays the latest windows. These feeds can tolerate neither, so their
state is kept in time-partitioned tables. A batch reads and rewrites only the hours that it touches,
and executors hold no state that could grow or be lost.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trunkline.filesystem import HadoopDirectory
from trunkline.operators.frames import deduplicate, apply_by_key, union_all
from trunkline.sinks.store import Store, Table
from trunkline.workspace import checkpoint, resolve_output_dir

_CHECKPOINT_DIR = "_progress"
_HOUR = timedelta(hours=1)
# A batch that touches more hours is treated as a bulk load and partitioned by day, giving fewer, larger files.
_MAX_HOURLY_PARTS = 30
# Each task writes its own files, so small batches use few tasks to avoid small files.
_MIN_ROWS_PER_WRITER = 100_000


def run_writer(
    writer: DataStreamWriter, name: str, output: str, every: str | None
) -> None:
    """Process the available data and stop, or keep running if ``every`` is a trigger interval like ``5 minutes``.

    The stream's checkpoint is stored in ``output`` under its ``name``, and later runs resume from it.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer.option("checkpointLocation", f"{output}/{_CHECKPOINT_DIR}/{name}").trigger(
        **trigger
    ).start().awaitTermination()


def run_stream(
    stream: DataFrame,
    apply_batch: Callable[[Store, DataFrame], None],
    result_table: Table,
    output: str | None,
    every: str | None = None,
) -> Store:
    """Apply each micro-batch to the store in ``output``, identifying the stream by the name of ``result_table``.

    All tables of a batch are committed together with the batch id. Spark replays the last batch after
    a restart; if it was already committed, it is skipped, so each row is applied exactly once.
    """
    spark = stream.sparkSession
    output = resolve_output_dir(spark, output)
    has_checkpoint = HadoopDirectory(spark, output).exists(
        f"{_CHECKPOINT_DIR}/{result_table.name}"
    )
    if result_table.name in Store(spark, output).last_batches and not has_checkpoint:
        raise RuntimeError(
            f"{output} holds {result_table.name}, but not the progress of the stream that wrote it"
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store(batch.sparkSession, output)
        if batch_id > store.last_batches.get(result_table.name, -1):
            apply_batch(store, batch)
            store.last_batches[result_table.name] = batch_id
            store.commit()

    run_writer(
        stream.writeStream.foreachBatch(commit_batch), result_table.name, output, every
    )
    return Store(spark, output)


@dataclass(frozen=True)
class Hours:
    """The set of hours that a batch touches in a table's ``day_of`` column. A late row adds only its own hour."""

    starts: frozenset[datetime]

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Hours":
        """Collect the distinct hours of a column. Their number is bounded by the time range, not the row count."""
        hours = df.selectExpr(f"left(string({column}), 13)").dropna().distinct()
        return cls(
            frozenset(datetime.fromisoformat(hour) for (hour,) in hours.collect())
        )

    @classmethod
    def stored(
        cls, store: Store, table: Table, start: datetime, end: datetime = datetime.max
    ) -> "Hours":
        """Return the hours in which a table may have rows from ``start`` (inclusive) to ``end`` (exclusive)."""
        hours = (
            datetime.fromisoformat(partition) + offset * _HOUR
            for partition in store.days(table)
            for offset in range(1 if "T" in partition else 24)
        )
        return cls(
            frozenset(hour for hour in hours if start - hour < _HOUR and hour < end)
        )

    def __bool__(self) -> bool:
        return bool(self.starts)

    def widened(self, before: int, after: int = 0) -> "Hours":
        return Hours(
            frozenset(
                start + offset * _HOUR
                for start in self.starts
                for offset in range(-before, after + 1)
            )
        )

    def read(self, store: Store, table: Table) -> DataFrame:
        """Read the table's rows in these hours."""
        return store.read(table, self._names()).filter(self._cover(table))

    def append(self, store: Store, table: Table, df: DataFrame) -> DataFrame:
        """Append rows that fall in these hours, and return them as read back from the new files."""
        return store.append(self._filing(table), df)

    def replace(self, store: Store, table: Table, df: DataFrame) -> None:
        """Overwrite the table's rows in these hours with the rows of ``df`` in the same hours."""
        unaffected_rows = store.read(table, self._names()).filter(~self._cover(table))
        store.replace(
            self._filing(table),
            unaffected_rows.union(table.conform(df).filter(self._cover(table))),
            self._names(),
        )

    def _names(self) -> set[str]:
        return {start.isoformat(timespec="hours") for start in self.starts}

    def _filing(self, table: Table) -> Table:
        return replace(table, by_hour=len(self.starts) <= _MAX_HOURLY_PARTS)

    def _cover(self, table: Table) -> Column:
        """Build a predicate with one range per run of consecutive hours, so that scans can skip row groups."""
        range_starts = sorted(
            start for start in self.starts if start - _HOUR not in self.starts
        )
        range_ends = sorted(
            start + _HOUR for start in self.starts if start + _HOUR not in self.starts
        )
        predicates = (
            f"{table.day_of} >= TIMESTAMP_NTZ '{start}' AND {table.day_of} < TIMESTAMP_NTZ '{end}'"
            for start, end in zip(range_starts, range_ends)
        )
        return F.expr(" OR ".join(predicates) or "false")


def find_new_rows(
    store: Store,
    table: Table,
    df: DataFrame,
    key: str,
    group_columns: Sequence[str] = (),
) -> tuple[DataFrame, Hours]:
    """Return the deduplicated rows whose ``key`` is not in the table, and the hours that all input rows fall in.

    Duplicates share a timestamp, so only the keys stored for those hours are looked up.
    With ``group_columns``, ``apply_by_key`` partitions the rows by those columns instead of by key. Each group is
    then stored together, so partial aggregation reduces it to one row before a shuffle.
    """
    hours = Hours.of(df, table.day_of)
    stored_rows = hours.read(store, table)
    if not group_columns:
        return deduplicate(df, key).join(stored_rows, key, "left_anti"), hours

    def filter_new_rows(combined: DataFrame) -> DataFrame:
        is_stored = F.max("_stored").over(Window.partitionBy(*group_columns, key))
        return (
            deduplicate(combined, *group_columns, key, "_stored")
            .withColumn("_stored", is_stored)
            .filter("_stored IS NULL")
        )

    stored_keys = stored_rows.select(
        *group_columns, key, F.lit(True).alias("_stored")
    ).dropna(subset=key)
    new_rows = apply_by_key(
        union_all([df, stored_keys]),
        group_columns,
        filter_new_rows,
        half_tasks=True,
        min_task_rows=_MIN_ROWS_PER_WRITER,
    )
    return new_rows.drop("_stored"), hours


def append_new_rows(
    store: Store,
    table: Table,
    df: DataFrame,
    key: str,
    group_columns: Sequence[str] = (),
) -> tuple[DataFrame, Hours]:
    """Append the rows selected by ``find_new_rows``, and return them with the input's hours."""
    new_rows, hours = find_new_rows(store, table, df, key, group_columns)
    return hours.append(store, table, new_rows), hours


def merge_aggregates(
    store: Store, table: Table, deltas: DataFrame, keys: Sequence[str], count: str
) -> None:
    """Merge ``deltas`` into a table of sums grouped by ``keys``, deleting groups whose ``count`` drops to 0."""
    deltas = checkpoint(table.conform(deltas))
    days = table.days_in(deltas)
    sums = [
        F.sum(name).cast(data_type).alias(name)
        for name, data_type in deltas.dtypes
        if name not in keys
    ]
    totals = store.read(table, days).union(deltas).groupBy(*keys).agg(*sums)
    store.replace(table, totals.filter(F.col(count) > 0), days)
