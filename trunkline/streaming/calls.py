"""Streaming job that ingests call records and maintains hourly traffic aggregates."""

from pyspark.sql import DataFrame, SparkSession

from trunkline.operators.calls.usage import hourly_traffic
from trunkline.sinks.store import Store, Table
from trunkline.sources.tables import SCHEMAS, stream_table
from trunkline.streaming.batches import merge_aggregates, run_stream, find_new_rows
from trunkline.workspace import run_concurrently

CALLS = Table("calls", SCHEMAS["call_records"], day_of="started_at")
# Calls arrive close to stored_at regardless of their start time, so partitioning by it keeps a batch's ids together.
LANDED_CALL_IDS = Table(
    "landed_call_ids", "call_id bigint, stored_at timestamp_ntz", day_of="stored_at"
)
HOURLY_TRAFFIC = Table(
    "hourly_traffic",
    """server string, hour_start timestamp_ntz, attempts bigint, answered bigint, talk_seconds bigint,
    charge decimal(22,5), late_calls bigint""",
    day_of="hour_start",
)


def cdr_hourly_traffic_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest each call exactly once and maintain hourly traffic per server. A late call updates its hour's totals."""
    calls = stream_table(spark, data_dir, "call_records", files_per_batch)
    return run_stream(calls, _apply_call_batch, HOURLY_TRAFFIC, output, every).read(
        HOURLY_TRAFFIC
    )


def _apply_call_batch(store: Store, batch: DataFrame) -> None:
    new_calls, hours = find_new_rows(store, LANDED_CALL_IDS, batch, "call_id")
    appended_calls = store.append(CALLS, new_calls)
    run_concurrently(
        store.spark,
        lambda: hours.append(store, LANDED_CALL_IDS, appended_calls),
        lambda: merge_aggregates(
            store,
            HOURLY_TRAFFIC,
            hourly_traffic(appended_calls),
            ["server", "hour_start"],
            count="attempts",
        ),
    )
