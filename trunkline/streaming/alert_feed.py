"""An append-only feed of low-ASR alerts, for consumers such as mailers that cannot handle retractions.

A window closes once the watermark passes it. Spark's built-in watermark tracks the maximum event time
and silently drops late rows. This custom watermark tracks each batch's median period, which is robust
to outlier timestamps, and every excluded count is written to a quarantine table.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trunkline.functions.clock import PERIOD_MINUTES, minutes, wall_clock
from trunkline.operators.routes.asr import (
    LOW_ASR_THRESHOLD,
    is_low_asr,
    aggregate_route_totals,
    with_code_and_period,
)
from trunkline.operators.routes.incidents import ROUTE_PERIOD_KEY
from trunkline.sinks.store import Store, Table
from trunkline.sources.tables import SCHEMAS, stream_table
from trunkline.streaming.batches import Hours, append_new_rows, run_stream
from trunkline.streaming.routes import counts_table_for, is_late

ALERT_FEED = Table(
    "alert_feed",
    """window_start timestamp_ntz, window_end timestamp_ntz, server string, route string, total bigint,
    answered bigint, asr double""",
    day_of="window_start",
)
QUARANTINED_COUNTS = Table(
    "alert_feed_set_aside",
    f"{SCHEMAS['sip_counts']}, reason string",
    day_of="collected_at",
)
WATERMARK = Table("alert_feed_watermark", "first_open timestamp_ntz")

_PERIOD = timedelta(minutes=PERIOD_MINUTES)
_UPPER_MEDIAN_QUANTILE = 0.501


def asr_alert_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    threshold: float = LOW_ASR_THRESHOLD,
    keep_open: bool = False,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each window's low-ASR routes once, when the window closes, and never update them.

    A window closes when half of a batch is at least two periods newer. The remaining windows close at the end
    of the input; pass ``keep_open`` to leave them open for a later run. Counts are quarantined
    as ``dated_ahead`` (the period starts after the collection time), ``late`` or ``window_closed``.
    """

    def apply_batch(store: Store, batch: DataFrame) -> None:
        watermark = _read_watermark(store)
        quarantine_reason = F.when(
            F.col("period_start") > F.col("collected_at"), "dated_ahead"
        ).when(is_late(), "late")
        counts = with_code_and_period(batch.filter("calls > 0")).withColumn(
            "reason", quarantine_reason
        )
        new_counts, _ = append_new_rows(
            store,
            counts_table_for(ALERT_FEED),
            counts.filter("reason IS NULL"),
            "count_id",
        )
        behind_watermark = counts.join(
            new_counts.filter(F.col("period_start") < wall_clock(watermark)),
            "count_id",
            "left_semi",
        )
        quarantined = (
            counts.filter("reason IS NOT NULL")
            .unionByName(behind_watermark)
            .fillna({"reason": "window_closed"})
        )
        append_new_rows(store, QUARANTINED_COUNTS, quarantined, "count_id")
        median_period = new_counts.agg(
            F.percentile_approx("period_start", _UPPER_MEDIAN_QUANTILE)
        ).first()[0]
        if median_period and median_period - watermark > _PERIOD:
            _close_windows(store, watermark, median_period - _PERIOD, threshold)

    counts_stream = stream_table(spark, data_dir, "sip_counts", files_per_batch)
    store = run_stream(counts_stream, apply_batch, ALERT_FEED, output, every)
    if not keep_open:
        watermark = _read_watermark(store)
        if (
            latest_period := _read_counts_between(store, watermark, datetime.max)
            .agg(F.max("period_start"))
            .first()[0]
        ):
            _close_windows(store, watermark, latest_period + _PERIOD, threshold)
            store.commit()
    return store.read(ALERT_FEED)


def _read_watermark(store: Store) -> datetime:
    return (
        store.read(WATERMARK).first().first_open
        if store.has(WATERMARK)
        else datetime.min
    )


def _read_counts_between(store: Store, start: datetime, end: datetime) -> DataFrame:
    counts = Hours.stored(store, counts_table_for(ALERT_FEED), start, end).read(
        store, counts_table_for(ALERT_FEED)
    )
    return counts.filter(
        (F.col("period_start") >= wall_clock(start))
        & (F.col("period_start") < wall_clock(end))
    )


def _close_windows(
    store: Store, start: datetime, end: datetime, threshold: float
) -> None:
    alerts = aggregate_route_totals(
        _read_counts_between(store, start, end), ROUTE_PERIOD_KEY
    ).filter(is_low_asr(threshold))
    window_columns = {
        "window_start": F.col("period_start"),
        "window_end": F.col("period_start") + minutes(PERIOD_MINUTES),
    }
    store.append(ALERT_FEED, alerts.withColumns(window_columns))
    store.replace(
        WATERMARK,
        store.spark.range(1, numPartitions=1).select(
            wall_clock(end).alias("first_open")
        ),
    )
