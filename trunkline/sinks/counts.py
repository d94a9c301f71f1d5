"""Store ``sip_counts`` as a regular input table so that reports and streams can read it as it grows.

The table is append-only, and all counts for a route and period are written to the same file. An interrupted
load therefore leaves only complete periods, and the next load appends just the missing ones.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trunkline.filesystem import HadoopDirectory
from trunkline.functions.clock import wall_clock
from trunkline.operators.ordered import in_order
from trunkline.sinks.store import Store, Table
from trunkline.sources.tables import SCHEMAS
from trunkline.workspace import checkpoint

COUNTS_WITH_LINEAGE = Table(
    "sip_counts", f"{SCHEMAS['sip_counts']}, poll_id bigint, pos int, point_no int"
)
LAST_COUNT_ID = Table("last_count_id", "count_id bigint")

_ROUTE_PERIOD_KEY = ["server", "route_id", "ts"]
_POINT_KEY = ["poll_id", "pos", "point_no"]
_NUMBERING_BLOCKS = 4096


class CountTable:
    """The ``sip_counts`` table in a store's directory, seeded from ``initial`` if it does not exist."""

    def __init__(self, store: Store, initial: Callable[[], DataFrame]):
        store_dir = HadoopDirectory(store.spark, store.uri)
        name = f"{COUNTS_WITH_LINEAGE.name}.parquet"
        self._store = store
        self._uri = f"{store_dir.uri}/{name}"
        if not store_dir.exists(name):
            with store_dir.scratch() as temp_dir:
                initial().write.parquet(f"{store_dir.uri}/{temp_dir}/{name}")
                store_dir.publish(f"{temp_dir}/{name}", name)

    def read(self) -> DataFrame:
        return self._store.spark.read.schema(COUNTS_WITH_LINEAGE.schema).parquet(
            self._uri
        )

    def lacking(self, routes_df: DataFrame) -> DataFrame:
        """Return the routes with no stored counts for their server, ID and period, scanning only their time range."""
        min_ts, max_ts = routes_df.agg(F.min("ts"), F.max("ts")).first()
        if min_ts is None:
            return routes_df
        stored_df = self.read().filter(
            F.col("ts").between(wall_clock(min_ts), wall_clock(max_ts))
        )
        return routes_df.join(
            stored_df.select(_ROUTE_PERIOD_KEY).distinct(),
            _ROUTE_PERIOD_KEY,
            "left_anti",
        )

    def add(self, counts_df: DataFrame) -> DataFrame:
        """Append counts with new consecutive IDs and return the rows as read back from the table."""
        counts_df = checkpoint(counts_df)
        num_rows = counts_df.count()
        if not num_rows:
            return self.read().limit(0)
        first_id = self._free_ids(num_rows)
        bucket = F.pmod(F.xxhash64(*_POINT_KEY), F.lit(_NUMBERING_BLOCKS))
        numbered_df = in_order(
            counts_df, [], _POINT_KEY, bucket, totals={"before": "1"}
        )
        output_df = COUNTS_WITH_LINEAGE.conform(
            numbered_df.withColumn("count_id", F.col("before") + first_id)
        )
        output_df.repartition(*_ROUTE_PERIOD_KEY).write.option(
            "maxRecordsPerFile", 0
        ).parquet(self._uri, "append")
        appended_df = self.read().filter(
            F.col("count_id").between(first_id, first_id + num_rows - 1)
        )
        self._store.replace(
            LAST_COUNT_ID, appended_df.agg(F.max("count_id").alias("count_id"))
        )
        return appended_df

    def _free_ids(self, num_ids: int) -> int:
        """Return the start of a range of ``num_ids`` unused IDs.

        The range lies above the stored IDs, or below them if it would overflow a bigint. Filtering on
        the last assigned ID lets the scan skip files that contain only lower IDs.
        """
        ids_df = self.read().select("count_id")
        last_assigned = self._store.read(LAST_COUNT_ID).first()
        candidates_df = (
            ids_df.filter(F.col("count_id") >= last_assigned.count_id)
            if last_assigned
            else ids_df
        )
        max_id = candidates_df.agg(F.max("count_id")).first()[0] or 0
        return (
            max_id + 1
            if max_id + num_ids < 2**63
            else ids_df.agg(F.min("count_id")).first()[0] - num_ids
        )
