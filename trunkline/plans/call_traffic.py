"""Jobs that analyse call records from the switches. Records are deduplicated so that each call counts once."""

from pyspark.sql import DataFrame, SparkSession

from trunkline.operators.calls import distributions, failover, usage
from trunkline.sinks.store import Store, Table
from trunkline.sources.tables import read_table
from trunkline.workspace import checkpoint, run_concurrently

CALLEE_SKETCHES = Table(
    "callee_sketches",
    "device_id bigint, call_day date, attempts bigint, sketch binary",
    day_of="call_day",
)
SKETCHED_CALLS = Table(
    "sketched_calls", "call_id bigint, stored_at timestamp_ntz", day_of="stored_at"
)


def cdr_device_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's daily usage and month-to-date charge."""
    return usage.compute_device_daily_usage(read_table(spark, data_dir, "call_records"))


def cdr_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's peak number of concurrent channels, for trunk sizing."""
    return usage.compute_peak_concurrency(read_table(spark, data_dir, "call_records"))


def cdr_route_busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each route's busiest hour per day and its load in erlangs, for capacity planning."""
    return usage.find_route_busy_hour(read_table(spark, data_dir, "call_records"))


def cdr_redial_bursts(
    spark: SparkSession, data_dir: str, *, gap_minutes: int = 5, min_attempts: int = 3
) -> DataFrame:
    """Find bursts of redials from a device to the same number, which lower ASR regardless of route quality."""
    return usage.find_redial_bursts(
        read_table(spark, data_dir, "call_records"), gap_minutes, min_attempts
    )


def call_failover_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace failover attempts back to their root call, to show final outcomes and routing loops."""
    return failover.build_failover_chains(read_table(spark, data_dir, "call_records"))


def call_failover_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts and answered calls per pair of failed and backup routes, to help order failover lists."""
    return failover.count_failover_pairs(read_table(spark, data_dir, "call_records"))


def cdr_distinct_callees(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Estimate each device's distinct callee count, per day and overall.

    Daily sketches are persisted, so any date range can be aggregated later without rescanning the calls.
    Only unprocessed calls are merged into the daily sketches. The result covers the days present in the input.
    """
    calls = checkpoint(
        distributions.get_dialled_numbers(read_table(spark, data_dir, "call_records"))
    )
    store = Store(spark, output)
    days, new_calls = CALLEE_SKETCHES.days_in(calls), calls
    if store.has(SKETCHED_CALLS):
        new_calls = calls.join(
            store.read(SKETCHED_CALLS, SKETCHED_CALLS.days_in(calls)),
            "call_id",
            "left_anti",
        )
    sketches = distributions.callee_sketches(
        new_calls, earlier=store.read(CALLEE_SKETCHES, days)
    )
    run_concurrently(
        spark,
        lambda: store.replace(CALLEE_SKETCHES, sketches, days),
        lambda: store.append(SKETCHED_CALLS, new_calls),
    )
    store.commit()
    return distributions.distinct_callees(store.read(CALLEE_SKETCHES, days))


def cdr_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail call durations per route name, to identify carriers that drop calls early."""
    return distributions.compute_duration_quantiles(
        read_table(spark, data_dir, "call_records")
    )


def cdr_frequent_callees(
    spark: SparkSession, data_dir: str, *, one_in: int = 1000
) -> DataFrame:
    """Find heavy hitters: callees that receive a disproportionate share of all call attempts."""
    return distributions.find_frequent_callees(
        read_table(spark, data_dir, "call_records"), one_in
    )
