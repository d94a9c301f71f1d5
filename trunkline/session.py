"""Spark session configuration for jobs run from the command line."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A fetched page can be half a megabyte, so the default of 4,096 rows per batch would use gigabytes of memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # A load or micro-batch has more stages than the default 100 cache entries and would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Speculative execution of a fetch task would double the load on the remote server.
    "spark.speculation": "false",
    # The alert stream keeps every count of its open windows in state, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("trunkline").config(
        map=SETTINGS | (overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
