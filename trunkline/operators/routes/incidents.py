"""Analyze low-ASR alerts: their duration, fault scope and affected devices."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trunkline.functions.clock import PERIOD_MINUTES, minutes, period_start
from trunkline.functions.measures import percent, total
from trunkline.operators.calls.usage import deduplicate_calls
from trunkline.operators.frames import apply_by_key, look_up
from trunkline.operators.routes.asr import (
    ANSWERED_CODE,
    LOW_ASR_THRESHOLD,
    ROUTE_KEY,
    answered_calls,
    prepare_counts,
    is_low_asr,
    compute_route_asr,
)

ROUTE_PERIOD_KEY = [*ROUTE_KEY, "period_start"]


def alert_transitions(
    periods: DataFrame, threshold: float = LOW_ASR_THRESHOLD
) -> DataFrame:
    """Return the periods in which a route's alert is ``opened`` or ``closed``.

    An alert opens on a low-ASR period and closes on the second consecutive healthy one. It is therefore
    open exactly when one of the last two periods was low, so those two are the only state needed per route.
    """
    route_window = Window.partitionBy(*ROUTE_KEY).orderBy("period_start")
    is_low, is_low_lag1, is_low_lag2 = (
        F.lag(is_low_asr(threshold), offset, False).over(route_window)
        for offset in range(3)
    )
    was_open = is_low_lag1 | is_low_lag2
    is_open = is_low | is_low_lag1
    transition = F.when(is_open & ~was_open, "opened").when(
        was_open & ~is_open, "closed"
    )
    return periods.select(
        *ROUTE_PERIOD_KEY, transition.alias("transition"), "asr"
    ).filter("transition IS NOT NULL")


def find_outage_episodes(
    counts: DataFrame, threshold: float = LOW_ASR_THRESHOLD, max_gap_minutes: int = 60
) -> DataFrame:
    """Group a route's consecutive low-ASR periods into episodes, each with its most frequent failure code.

    An episode ends at a healthy period or a gap longer than ``max_gap_minutes``. The windows operate on
    one row per period and code. ``lag`` reaches the previous period only from a period's first row, so
    only that row can start an episode, and the running count's range frame includes the whole period.
    """
    period_window = (
        Window.partitionBy(*ROUTE_KEY)
        .orderBy("period_start")
        .rangeBetween(Window.currentRow, Window.currentRow)
    )
    route_window = Window.partitionBy(*ROUTE_KEY).orderBy("period_start")
    within_max_gap = F.col("period_start") <= F.lag("period_start").over(
        route_window
    ) + minutes(max_gap_minutes)
    continues_episode = F.coalesce(
        F.lag(is_low_asr(threshold)).over(route_window) & within_max_gap, F.lit(False)
    )
    failure_sort_key = F.when(
        F.col("code") != ANSWERED_CODE, F.struct(-F.col("calls"), "code")
    )
    return (
        prepare_counts(counts)
        .groupBy(*ROUTE_PERIOD_KEY, "code")
        .agg(F.sum("calls").alias("calls"))
        .withColumn(
            "asr",
            percent(
                F.sum(answered_calls()).over(period_window),
                F.sum("calls").over(period_window),
            ),
        )
        .withColumns(
            {
                "starts": ~continues_episode,
                "period_no": F.dense_rank().over(route_window),
            }
        )
        .filter(is_low_asr(threshold))
        .withColumn("episode", F.count_if("starts").over(route_window))
        .groupBy(*ROUTE_KEY, "episode", "code")
        .agg(
            F.sum("calls").alias("calls"),
            F.min("period_start").alias("first_start"),
            F.max("period_start").alias("last_start"),
            F.min("period_no").alias("first_no"),
            F.max("period_no").alias("last_no"),
        )
        .groupBy(*ROUTE_KEY, "episode")
        .agg(
            F.min("first_start").alias("episode_start"),
            (F.max("last_start") + minutes(PERIOD_MINUTES)).alias("episode_end"),
            F.expr("max(last_no) - min(first_no) + 1L AS periods"),
            F.sum("calls").alias("total"),
            F.sum(answered_calls()).alias("answered"),
            F.min_by("code", failure_sort_key).alias("main_code"),
        )
        .drop("episode")
    )


def fault_scope(counts: DataFrame, threshold: float = LOW_ASR_THRESHOLD) -> DataFrame:
    """Classify each low-ASR period as a ``local``, ``carrier`` or ``unknown`` fault.

    Peers are routes with the same name on other servers. Their metrics are the route name's totals
    minus the server's own, which avoids a pairwise join between servers.
    """
    periods = compute_route_asr(counts, "period_start")
    cross_server_totals = periods.groupBy("route", "period_start").agg(
        (F.count("*") - 1).alias("peers"),
        (F.count_if(is_low_asr(threshold)) - 1).alias("low_peers"),
        F.sum("total").alias("all_total"),
        F.sum("answered").alias("all_answered"),
    )
    peer_asr = percent(F.expr("all_answered - answered"), F.expr("all_total - total"))
    scope = (
        F.when(peer_asr < threshold, "carrier")
        .when(peer_asr >= threshold, "local")
        .otherwise("unknown")
    )
    return look_up(
        periods.filter(is_low_asr(threshold)),
        cross_server_totals,
        ["route", "period_start"],
    ).select(
        *ROUTE_PERIOD_KEY,
        "total",
        "peers",
        "low_peers",
        peer_asr.alias("peer_asr"),
        scope.alias("fault_scope"),
    )


def sweep_thresholds(
    counts: DataFrame,
    thresholds: Sequence[int] = (2, 5, 10, 20),
    min_calls: Sequence[int] = (1, 10, 50),
) -> DataFrame:
    """Count the alerts that each combination of threshold and minimum call volume would have raised."""
    rule_structs = ", ".join(
        f"struct({threshold:d}, {volume:d})"
        for threshold, volume in product({*thresholds}, {*min_calls})
    )
    rules_expr = f"inline(array({rule_structs})) AS (threshold, min_calls)"
    alerts = (
        compute_route_asr(counts, "period_start")
        .filter(f"100 * answered < {max(thresholds):d} * total")
        .selectExpr("*", rules_expr)
        .filter("total >= min_calls AND 100 * answered < threshold * total")
    )
    all_rules = counts.sparkSession.sql(f"SELECT {rules_expr}")
    return (
        alerts.unionByName(all_rules, allowMissingColumns=True)
        .groupBy("threshold", "min_calls")
        .agg(
            F.count("total").alias("alerts"),
            F.count_distinct(*ROUTE_KEY).alias("routes"),
            F.count_distinct("server", "period_start").alias("reports"),
            total(F.expr("total - answered")).alias("unanswered_calls"),
        )
    )


def compute_device_impact(
    counts: DataFrame, calls: DataFrame, threshold: float = LOW_ASR_THRESHOLD
) -> DataFrame:
    """Summarize call outcomes for each device that placed calls on a route while it was flagged.

    Duplicates share a route and period, so each table's shuffle on those keys also serves for deduplication.
    """
    route_period = F.struct(*ROUTE_PERIOD_KEY).alias("route_period")
    flagged = (
        compute_route_asr(counts, "period_start", one_shuffle=True)
        .filter(is_low_asr(threshold))
        .select(route_period, "asr")
    )

    def join_flagged_periods(df: DataFrame) -> DataFrame:
        unique_calls = deduplicate_calls(
            df, "device_id", "started_at", "sip_code", within=["route_period"]
        )
        return look_up(unique_calls, flagged, ["route_period"], "left")

    is_affected = F.isnotnull("asr")
    device_calls = calls.filter("device_id IS NOT NULL").withColumn(
        "period_start", period_start("started_at")
    )
    per_route = (
        apply_by_key(
            device_calls.select("*", route_period),
            ["route_period"],
            join_flagged_periods,
            half_tasks=True,
        )
        .groupBy(
            "device_id",
            is_affected.alias("hit"),
            *(F.when(is_affected, F.col("route_period")[name]) for name in ROUTE_KEY),
        )
        .agg(
            F.count("*").alias("calls"),
            F.expr("count_if(sip_code IS DISTINCT FROM 200) AS unanswered"),
            F.min("started_at").alias("first_at"),
            F.max("started_at").alias("last_at"),
        )
    )
    per_device = per_route.groupBy("device_id").agg(
        F.sum("calls").alias("attempts"),
        F.expr("sum(calls) FILTER (WHERE hit) AS hit_calls"),
        F.expr("sum(unanswered) FILTER (WHERE hit) AS hit_unanswered"),
        F.expr("count_if(hit) AS hit_routes"),
        F.expr("min(first_at) FILTER (WHERE hit) AS first_hit_at"),
        F.expr("max(last_at) FILTER (WHERE hit) AS last_hit_at"),
    )
    return per_device.filter("hit_routes > 0")
