"""Analyze each server's poll history for route list changes and gaps in monitoring coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trunkline.functions.clock import hour_start, seconds_between
from trunkline.operators.frames import with_columns_no_pushdown
from trunkline.operators.ordered import in_order
from trunkline.operators.routes.pages import (
    MONITOR_POLL_FILTER,
    SUCCESSFUL_POLL_FILTER,
    parse_route_options,
)
from trunkline.workspace import checkpoint


def detect_route_list_changes(polls: DataFrame) -> DataFrame:
    """Return the routes added, removed or renamed since the server's previous poll with a non-empty route list."""
    parsed_polls = with_columns_no_pushdown(
        polls.filter(SUCCESSFUL_POLL_FILTER), listed=parse_route_options()
    ).filter("size(listed) > 0")
    # If an id is listed more than once, keep its first name.
    names_expr = "map_from_entries(filter(listed, (route, i) -> array_position(ids, route.route_id) = i + 1)) AS names"
    snapshots = parsed_polls.withColumn("ids", F.col("listed.route_id")).selectExpr(
        "poll_id", "server", "started_at", names_expr
    )
    with_previous = in_order(
        checkpoint(snapshots),
        keys=["server"],
        order=["started_at", "poll_id"],
        block=hour_start("started_at"),
        previous={"old_names": "names"},
    )
    name_pairs = F.map_zip_with(
        "old_names", "names", lambda _, old, new: F.array(old, new)
    )
    return (
        with_previous.select("*", F.explode(name_pairs).alias("route_id", "pair"))
        .filter("pair[0] IS DISTINCT FROM pair[1]")
        .selectExpr(
            "poll_id",
            "route_id",
            "server",
            "started_at AS changed_at",
            "nvl2(pair[0], nvl2(pair[1], 'renamed', 'removed'), 'added') AS change_kind",
            "pair[0] AS old_route",
            "pair[1] AS new_route",
        )
    )


def compute_poll_coverage(servers: DataFrame, polls: DataFrame) -> DataFrame:
    """Compute each server's covered minutes, overlapping minutes and longest gap from its monitor polls.

    Runs a sweep line over period start and end events, bounded by two sentinel events at the ends of
    the overall time span of all polls.
    """
    span = polls.agg(
        F.array(
            F.min("period_start"),
            F.greatest(F.max("period_end"), F.min("period_start")),
        )
    )
    boundary_events = servers.select(
        "server", F.explode(span.scalar()).alias("instant"), F.lit(0).alias("change")
    )
    monitor_polls = polls.filter(MONITOR_POLL_FILTER)
    events = (
        monitor_polls.filter(f"{SUCCESSFUL_POLL_FILTER} AND period_start < period_end")
        .selectExpr(
            "server", "stack(2, period_start, 1, period_end, -1) AS (instant, change)"
        )
        .unionByName(boundary_events)
        .groupBy("server", "instant")
        .agg(F.sum("change").alias("change"))
    )
    intervals = in_order(
        events,
        keys=["server"],
        order=["instant"],
        block=F.to_date("instant"),
        totals={"watchers": "change"},
        previous={"since": "instant"},
    )

    def aggregate_minutes(condition: str, agg_func=F.sum) -> Column:
        seconds = F.when(
            F.expr(condition), seconds_between(F.col("since"), F.col("instant"))
        )
        return agg_func(seconds).cast("double") / 60

    coverage = intervals.groupBy("server").agg(
        aggregate_minutes("watchers >= 1").alias("covered_minutes"),
        aggregate_minutes("watchers >= 2").alias("overlap_minutes"),
        aggregate_minutes("watchers = 0", F.max).alias("longest_gap_minutes"),
    )
    poll_counts = monitor_polls.groupBy("server").agg(
        F.count("*").alias("polls"),
        F.expr(f"count_if(NOT {SUCCESSFUL_POLL_FILTER}) AS failed_polls"),
    )
    return (
        servers.select("server")
        .join(poll_counts, "server", "left")
        .join(coverage, "server", "left")
        .fillna(0)
    )
