"""Traffic and capacity metrics from the switches' call records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trunkline.functions.clock import (
    floor_minutes,
    hour_start,
    minutes,
    seconds_between,
)
from trunkline.functions.measures import MONEY_TOTAL_TYPE, sum_money, percent, total
from trunkline.operators.frames import deduplicate

IS_ANSWERED = "sip_code = 200"
HAS_TALK_TIME = f"{IS_ANSWERED} AND duration_s > 0"
LATE_AFTER_MINUTES = 10


def deduplicate_calls(
    calls: DataFrame, *columns: Column | str, within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate calls by ``call_id``, keeping only that key, the ``within`` columns and ``columns``.

    Calls that ``apply_by_key`` has already partitioned by the ``within`` columns are not shuffled again.
    """
    return deduplicate(calls.select("call_id", *within, *columns), *within, "call_id")


def _talk_seconds() -> Column:
    return F.expr(f"if({HAS_TALK_TIME}, duration_s, NULL)")


def _ended_at() -> Column:
    return F.timestamp_add("SECOND", "duration_s", "started_at")


def compute_device_daily_usage(calls: DataFrame) -> DataFrame:
    """Compute attempts, answer ratio, talk time, charge and month-to-date charge per device and day."""
    call_day = F.to_date("started_at").alias("call_day")
    answered_count = F.count_if(F.expr(IS_ANSWERED))
    daily = (
        deduplicate_calls(
            calls, "device_id", call_day, "sip_code", "duration_s", "charge"
        )
        .groupBy("device_id", "call_day")
        .agg(
            F.count("*").alias("attempts"),
            answered_count.alias("answered"),
            percent(answered_count, F.count("*")).alias("asr"),
            total(_talk_seconds()).alias("talk_seconds"),
            F.avg(_talk_seconds()).alias("mean_talk_s"),
            sum_money("charge").alias("charge"),
        )
    )
    month_window = Window.partitionBy(
        "device_id", F.trunc("call_day", "month")
    ).orderBy("call_day")
    return daily.withColumn(
        "month_to_date_charge",
        F.sum("charge").over(month_window).cast(MONEY_TOTAL_TYPE),
    )


def hourly_traffic(calls: DataFrame) -> DataFrame:
    """Aggregate traffic per server and hour. ``calls`` must already be deduplicated."""
    is_late = F.col("stored_at") > F.col("hour_start") + minutes(
        60 + LATE_AFTER_MINUTES
    )
    return (
        calls.withColumn("hour_start", hour_start("started_at"))
        .groupBy("server", "hour_start")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.expr(IS_ANSWERED)).alias("answered"),
            total(_talk_seconds()).alias("talk_seconds"),
            sum_money("charge").alias("charge"),
            F.count_if(is_late).alias("late_calls"),
        )
    )


def compute_peak_concurrency(calls: DataFrame) -> DataFrame:
    """Compute each device's peak number of concurrent channels and when it was first reached.

    A sweep line over start and end events runs per hour, splitting a busy device into many small sorts.
    Each hour is reduced to its net change and local peak, which a second sweep over the hours combines.
    """
    answered_calls = calls.filter(f"device_id IS NOT NULL AND {HAS_TALK_TIME}")
    deltas = (
        deduplicate_calls(
            answered_calls, "device_id", "started_at", _ended_at().alias("ended_at")
        )
        .selectExpr(
            "device_id", "stack(2, started_at, 1, ended_at, -1) AS (instant, change)"
        )
        .groupBy("device_id", "instant")
        .agg(F.sum("change").alias("change"), F.expr("count_if(change > 0) AS calls"))
        .withColumn("hour", hour_start("instant"))
    )

    def aggregate_peak(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("calls").alias("calls"),
            F.sum("change").alias("change"),
            F.max("level").alias("level"),
            F.expr("min_by(instant, struct(-level, instant)) AS instant"),
        )

    hour_window = Window.partitionBy("device_id", "hour").orderBy("instant")
    hourly_peaks = aggregate_peak(
        deltas.withColumn("level", F.sum("change").over(hour_window)),
        "device_id",
        "hour",
    )
    level_at_hour_start = F.sum("change").over(
        Window.partitionBy("device_id").orderBy("hour")
    ) - F.col("change")
    peaks = aggregate_peak(
        hourly_peaks.withColumn("level", F.col("level") + level_at_hour_start),
        "device_id",
    )
    return peaks.selectExpr(
        "device_id",
        "calls AS answered_calls",
        "level AS peak_channels",
        "instant AS peak_at",
    )


def find_route_busy_hour(calls: DataFrame) -> DataFrame:
    """Find each route's busiest clock hour per day, splitting a call's talk time across the hours it overlaps."""
    answered_calls = calls.filter(
        f"server IS NOT NULL AND route IS NOT NULL AND {HAS_TALK_TIME}"
    )
    spanned_hours = F.sequence("hour", "ended_at", minutes(60))
    overlap = seconds_between(
        F.greatest("started_at", "hour"),
        F.least("ended_at", F.col("hour") + minutes(60)),
    )
    hourly = (
        deduplicate_calls(
            answered_calls,
            "server",
            "route",
            "started_at",
            _ended_at().alias("ended_at"),
        )
        .withColumn("hour", hour_start("started_at"))
        .withColumn("hour", F.explode(spanned_hours))
        .filter("hour < ended_at")
        .groupBy("server", "route", "hour")
        .agg(F.sum(overlap).alias("seconds"))
    )
    return hourly.groupBy(
        "server", "route", F.to_date("hour").alias("traffic_day")
    ).agg(
        F.expr("min_by(hour, struct(-seconds, hour)) AS busy_hour"),
        F.expr("double(max(seconds)) / 3600 AS erlangs"),
        F.expr("double(sum(seconds)) AS day_seconds"),
    )


def find_redial_bursts(
    calls: DataFrame, gap_minutes: int = 5, min_attempts: int = 3
) -> DataFrame:
    """Sessionize calls per device and callee into bursts with at most ``gap_minutes`` between consecutive calls.

    Calls in the same time bucket of that length always belong to one burst. Pre-aggregating each bucket
    leaves a few hundred rows a day to sort, even for a dialler stuck on one number.
    """
    session_keys = ["device_id", "callee"]
    dialled = calls.filter(
        "device_id IS NOT NULL AND callee IS NOT NULL AND prior_call_id IS NULL"
    )
    time_buckets = (
        deduplicate_calls(dialled, *session_keys, "started_at", "sip_code")
        .groupBy(*session_keys, floor_minutes("started_at", gap_minutes))
        .agg(
            F.min("started_at").alias("first_at"),
            F.max("started_at").alias("last_at"),
            F.count("*").alias("attempts"),
            F.count_if(F.expr(IS_ANSWERED)).alias("answered"),
        )
    )
    time_window = Window.partitionBy(*session_keys).orderBy("first_at")
    is_new_burst = F.col("first_at") > F.lag("last_at").over(time_window) + minutes(
        gap_minutes
    )
    return (
        time_buckets.withColumn("burst", F.count_if(is_new_burst).over(time_window))
        .groupBy(*session_keys, "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("attempts").alias("attempts"),
            F.sum("answered").alias("answered"),
        )
        .filter(F.col("attempts") >= min_attempts)
        .drop("burst")
    )
