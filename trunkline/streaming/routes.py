"""Streaming jobs that monitor route quality from SIP response counts.

A count is late if it was collected more than ten minutes after its period ended. Lateness depends on
the row's timestamps, not on processing time, so micro-batch boundaries and restarts don't affect results.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trunkline.functions.clock import PERIOD_MINUTES, minutes, wall_clock
from trunkline.operators.frames import union_all
from trunkline.operators.routes.asr import (
    LOW_ASR_THRESHOLD,
    ROUTE_KEY,
    flag_low_asr_routes,
    aggregate_route_totals,
    with_code_and_period,
)
from trunkline.operators.routes.incidents import ROUTE_PERIOD_KEY, alert_transitions
from trunkline.operators.routes.reports import render_server_report
from trunkline.operators.routes.trends import sliding_hours
from trunkline.sinks.store import Store, Table
from trunkline.sources.tables import SCHEMAS, stream_table
from trunkline.streaming.batches import Hours, append_new_rows, run_stream
from trunkline.workspace import checkpoint, run_concurrently

GRACE_MINUTES = 10
# Alert state snapshots lag the latest count by this margin, so that a delayed file can still be processed from them.
_TIME_MARGIN = timedelta(hours=1)

LATE_COUNTS = Table("late_counts", SCHEMAS["sip_counts"], day_of="collected_at")
WINDOW_ALERTS = Table(
    "window_alerts",
    """window_start timestamp_ntz, window_end timestamp_ntz, server string, route string, total bigint,
    answered bigint, asr double, code_summary string""",
    day_of="window_start",
)
WINDOW_REPORTS = Table(
    "window_reports",
    "window_start timestamp_ntz, server string, subject string, html string",
    day_of="window_start",
)
SLIDING_HOUR_WINDOWS = Table(
    "sliding_hours",
    """server string, window_start timestamp_ntz, window_end timestamp_ntz, total bigint, answered bigint,
    asr double, routes bigint""",
    day_of="window_start",
)
ALERT_STATE_TRANSITIONS = Table(
    "alert_transitions",
    "server string, route string, period_start timestamp_ntz, transition string, asr double",
    day_of="period_start",
)
ALERT_STATES = Table(
    "alert_states",
    "server string, route string, period_start timestamp_ntz, asr double, as_of timestamp_ntz",
    day_of="as_of",
)


def is_late() -> Column:
    """Return a predicate that is true for counts collected after the grace period."""
    return F.col("collected_at") > F.col("period_start") + minutes(
        PERIOD_MINUTES + GRACE_MINUTES
    )


def filter_on_time_counts(counts: DataFrame) -> DataFrame:
    """Return on-time counts with at least one call, with ``with_code_and_period`` applied."""
    return with_code_and_period(counts.filter("calls > 0")).filter(~is_late())


def counts_table_for(result_table: Table) -> Table:
    """Return the table of on-time counts ingested for ``result_table``.

    Each stream has its own counts table because streams may share a store.
    """
    schema = "count_id bigint, server string, route string, period_start timestamp_ntz, code string, calls bigint"
    return Table(f"{result_table.name}_counts", schema, day_of="period_start")


def _land_counts(
    store: Store, batch: DataFrame, result_table: Table, groups: Sequence[str] = ()
) -> Hours:
    """Append the micro-batch's new on-time counts and return the affected hours."""
    return append_new_rows(
        store,
        counts_table_for(result_table),
        filter_on_time_counts(batch),
        "count_id",
        groups,
    )[1]


def _read_route_period_totals(
    store: Store, hours: Hours, result_table: Table
) -> DataFrame:
    return aggregate_route_totals(
        hours.read(store, counts_table_for(result_table)), ROUTE_PERIOD_KEY
    )


def asr_monitor_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    threshold: float = LOW_ASR_THRESHOLD,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flag low-ASR routes in 20-minute tumbling windows and render a report per server and window.

    A route is flagged in every window where it is below the threshold. Late counts are written to
    ``LATE_COUNTS`` and excluded from the results.
    """

    def apply_batch(store: Store, batch: DataFrame) -> None:
        affected_hours, _ = run_concurrently(
            store.spark,
            lambda: _land_counts(store, batch, WINDOW_ALERTS),
            lambda: append_new_rows(
                store,
                LATE_COUNTS,
                with_code_and_period(batch).filter(is_late()),
                "count_id",
            ),
        )
        if affected_hours:
            keys = ["server", "window_start"]
            window_end = F.col("window_start") + minutes(PERIOD_MINUTES)
            counts = affected_hours.read(
                store, counts_table_for(WINDOW_ALERTS)
            ).withColumnRenamed("period_start", "window_start")
            low_asr_routes = flag_low_asr_routes(counts, [*keys, "route"], threshold)
            affected_hours.replace(
                store,
                WINDOW_ALERTS,
                low_asr_routes.withColumn("window_end", window_end),
            )
            server_windows = (
                counts.select(keys).distinct().withColumn("reported_at", window_end)
            )
            reports = render_server_report(
                server_windows,
                affected_hours.read(store, WINDOW_ALERTS),
                keys,
                threshold,
            )
            affected_hours.replace(store, WINDOW_REPORTS, reports)

    counts = stream_table(spark, data_dir, "sip_counts", files_per_batch)
    return (
        run_stream(counts, apply_batch, WINDOW_ALERTS, output, every)
        .read(WINDOW_ALERTS)
        .drop("code_summary")
    )


def asr_sliding_hour_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each server's ASR over one-hour windows that slide every 20 minutes."""

    def apply_batch(store: Store, batch: DataFrame) -> None:
        if affected_hours := _land_counts(
            store, batch, SLIDING_HOUR_WINDOWS, groups=["period_start", *ROUTE_KEY]
        ):
            period_totals = _read_route_period_totals(
                store, affected_hours.widened(before=1, after=1), SLIDING_HOUR_WINDOWS
            )
            affected_hours.widened(before=1).replace(
                store, SLIDING_HOUR_WINDOWS, sliding_hours(period_totals)
            )

    counts = stream_table(spark, data_dir, "sip_counts", files_per_batch)
    return run_stream(counts, apply_batch, SLIDING_HOUR_WINDOWS, output, every).read(
        SLIDING_HOUR_WINDOWS
    )


def route_alert_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    threshold: float = LOW_ASR_THRESHOLD,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Record one transition when a route's ASR drops below the threshold and one when it recovers.

    A route's state consists of its last two periods. State is snapshotted after each micro-batch so
    that open alerts survive restarts, and each day's last snapshot is retained for out-of-order counts.
    """

    def apply_batch(store: Store, batch: DataFrame) -> None:
        if affected_hours := _land_counts(store, batch, ALERT_STATE_TRANSITIONS):
            first_hour = min(affected_hours.starts)
            last_hour = max(affected_hours.starts)
            resume_at = _last_snapshot_time(store, first_hour)
            snapshot_hours = Hours.stored(
                store, ALERT_STATES, resume_at, resume_at + timedelta(hours=1)
            )
            replay_hours = Hours.stored(
                store, counts_table_for(ALERT_STATE_TRANSITIONS), resume_at
            )
            period_dfs = [
                snapshot_hours.read(store, ALERT_STATES),
                _read_route_period_totals(store, replay_hours, ALERT_STATE_TRANSITIONS),
            ]
            periods = checkpoint(union_all(period_dfs).select(*ROUTE_PERIOD_KEY, "asr"))
            snapshot_at = max(last_hour - _TIME_MARGIN, resume_at)
            stale_days = {
                day
                for day in store.days(ALERT_STATES)
                if day >= str(min(first_hour, snapshot_at).date())
            }
            run_concurrently(
                store.spark,
                lambda: replay_hours.replace(
                    store,
                    ALERT_STATE_TRANSITIONS,
                    alert_transitions(periods, threshold),
                ),
                lambda: store.replace(
                    ALERT_STATES,
                    _compute_state_before(periods, snapshot_at),
                    stale_days,
                ),
            )

    counts = stream_table(spark, data_dir, "sip_counts", files_per_batch)
    return run_stream(counts, apply_batch, ALERT_STATE_TRANSITIONS, output, every).read(
        ALERT_STATE_TRANSITIONS
    )


def _last_snapshot_time(store: Store, cutoff: datetime) -> datetime:
    """Return the latest state snapshot time at or before ``cutoff``, or ``datetime.min`` if there is none.

    That snapshot contains only periods that start before ``cutoff``.
    """
    days = sorted(day for day in store.days(ALERT_STATES) if day <= str(cutoff.date()))
    eligible_snapshots = store.read(ALERT_STATES, days[-2:]).filter(
        F.col("as_of") <= wall_clock(cutoff)
    )
    return eligible_snapshots.agg(F.max("as_of")).first()[0] or datetime.min


def _compute_state_before(periods: DataFrame, as_of: datetime) -> DataFrame:
    latest_first = Window.partitionBy(*ROUTE_KEY).orderBy(F.desc("period_start"))
    prior_periods = periods.withColumn("as_of", wall_clock(as_of)).filter(
        "period_start < as_of"
    )
    return prior_periods.withColumn(
        "from_end", F.row_number().over(latest_first)
    ).filter("from_end <= 2")
