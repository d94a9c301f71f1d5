"""Small helpers for composing DataFrames."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trunkline.workspace import get_task_slots

NUM_SALTS = 4096
_NUM_BUCKETS = 4096
_MIN_HOT_KEY_ROWS = 1000


def first_per_key(
    rows: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by``.

    Spark plans this as a window group limit on both sides of the shuffle, so each task emits one row
    per key. Even a key with a third of all rows is reduced to a few rows before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def deduplicate(rows: DataFrame, *keys: str) -> DataFrame:
    """Keep one row for each distinct combination of ``keys``.

    When nearly every key is unique, this takes half the time of ``dropDuplicates`` or ``distinct``,
    and only the columns used downstream are shuffled. Apply filters first: they are not pushed down past it.
    """
    return first_per_key(rows, keys, keys)


def apply_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    *,
    half_tasks: bool = False,
    min_task_rows: int = 10_000,
) -> DataFrame:
    """Repartition by ``keys`` and apply ``transform``, so that all of its steps share one shuffle.

    ``transform`` must never combine rows with different ``keys``. Repartitioning would send a hot key to
    a single task, so the keys are first scanned and counted in a fixed number of hash buckets. Buckets that
    exceed the average by a task's share of rows skip the repartition and rely on the transform's own
    shuffles, which reduce or split them.

    For transforms whose steps hold memory concurrently, ``half_tasks`` halves the number of rows per task,
    down to about ``min_task_rows``.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_NUM_BUCKETS))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = total_rows / _NUM_BUCKETS + max(
        total_rows / num_partitions, _MIN_HOT_KEY_ROWS
    )
    is_hot = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold]
    )
    partition_args = (
        [min(2 * num_partitions, total_rows // min_task_rows + 1)] if half_tasks else []
    )
    return transform(
        rows.filter(~is_hot).repartition(*partition_args, *keys)
    ).unionByName(transform(rows.filter(is_hot)))


def rebalance_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan evenly if it has fewer partitions than there are task slots.

    Pages compress so well that one split can take minutes to parse. Only the partitioning changes: the
    same rows are returned at any input size, including duplicates. A large scan is returned unchanged.
    """
    num_slots = get_task_slots(df.sparkSession)
    return df if df.rdd.getNumPartitions() >= num_slots else df.repartition(num_slots)


def look_up(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join of possibly skewed ``rows`` to ``lookup_df``, which has one row per key.

    Adaptive execution splits a hot key only if both sides are shuffled for the join itself, and an
    aggregate on the same keys normally is not. The null-safe comparison forces that shuffle.

    Struct fields already compare null-safely, so rows that ``apply_by_key`` partitioned by a struct key
    are not shuffled again.
    """
    aliases = {key: f"_known_{key}" for key in keys}
    struct_cols = {
        field.name
        for field in rows.schema
        if isinstance(field.dataType, StructType) and not field.nullable
    }
    join_condition = F.expr(
        " AND ".join(
            f"{key} {'=' if key in struct_cols else '<=>'} {aliases[key]}"
            for key in keys
        )
    )
    return rows.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has one row per key, using a salted join key.

    ``rows`` is read twice and should have few columns. The salt is a hash of ``spread_by``, and each lookup
    row is replicated only for the salts that occur with its key. A key with a third of the rows is
    therefore spread across many tasks, regardless of the session configuration.
    """
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALTS))
    )
    replicated_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def with_columns_no_pushdown(rows: DataFrame, **values: Column) -> DataFrame:
    """Add columns that are evaluated once per row by blocking predicate pushdown.

    Spark pushes a downstream filter below a plain projection by inlining the projected expression,
    which re-parses a page for every reference. Filters on a generator's output are not pushed down.
    """
    fields = (value.alias(name) for name, value in values.items())
    return rows.select("*", F.inline(F.array(F.struct(*fields))))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
