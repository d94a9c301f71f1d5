"""Streaming job that aggregates route call counts from polls and their chart pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trunkline.operators.frames import union_all
from trunkline.operators.paging import join_unique_pages
from trunkline.operators.routes.pages import (
    SCHEDULED_POLL_FILTER,
    PAGE_KEY,
    SUCCESSFUL_POLL_FILTER,
    parse_chart_points,
    explode_chart_points,
    parse_route_options,
)
from trunkline.sinks.store import Store, Table
from trunkline.sources.tables import stream_table
from trunkline.streaming.batches import Hours, run_stream
from trunkline.workspace import checkpoint, run_concurrently

POLLS = Table(
    "polls",
    """poll_id bigint, server string, period_start timestamp_ntz, started_at timestamp_ntz,
    routes array<struct<route_id: string, route: string>>""",
    day_of="period_start",
)
CHARTS = Table(
    "charts",
    "poll_id bigint, route_id string, fetched_at timestamp_ntz, points array<struct<label: string, calls: bigint>>",
    day_of="fetched_at",
)
ROUTE_COUNTS = Table(
    "route_counts",
    "server string, period_start timestamp_ntz, route string, sip_label string, calls bigint",
    day_of="period_start",
)


def sip_page_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain call counts by server, period, route and label, counting each scheduled period once.

    Only the earliest successful scheduled poll per server and period is used, so duplicate and manual
    polls are ignored. A page that arrives before its poll is stored and joined once the poll arrives.
    """
    scheduled_polls = stream_table(
        spark, data_dir, "sip_polls", files_per_batch
    ).filter(f"{SCHEDULED_POLL_FILTER} AND {SUCCESSFUL_POLL_FILTER}")
    polls = scheduled_polls.select(
        "poll_id",
        "server",
        "period_start",
        "started_at",
        parse_route_options().alias("routes"),
    )
    pages = stream_table(spark, data_dir, "sip_pages", files_per_batch)
    combined_stream = union_all(
        [
            polls,
            pages.select(*PAGE_KEY, "fetched_at", parse_chart_points().alias("points")),
        ]
    )
    return run_stream(
        combined_stream, _apply_page_batch, ROUTE_COUNTS, output, every
    ).read(ROUTE_COUNTS)


def _apply_page_batch(store: Store, batch: DataFrame) -> None:
    """Append new polls and charts, then recompute route counts for the affected hours.

    Both input tables are append-only and are joined on ``poll_id``, so either side may arrive first.
    """
    batch = checkpoint(batch)
    new_polls = batch.filter("server IS NOT NULL")
    new_charts = batch.filter("size(points) > 0")
    existing_polls = store.sharing_ids(POLLS, new_charts, "poll_id")
    affected_hours = Hours.of(
        new_polls.select("period_start").union(existing_polls.select("period_start")),
        "period_start",
    )
    run_concurrently(
        store.spark,
        lambda: affected_hours.append(store, POLLS, new_polls),
        lambda: store.append(CHARTS, new_charts),
    )
    if affected_hours:
        polls = affected_hours.read(store, POLLS)
        affected_hours.replace(
            store,
            ROUTE_COUNTS,
            _aggregate_period_counts(
                polls, store.sharing_ids(CHARTS, polls, "poll_id")
            ),
        )


def _aggregate_period_counts(polls: DataFrame, charts: DataFrame) -> DataFrame:
    routes = (
        polls.groupBy("server", "period_start")
        .agg(
            F.expr(
                "min_by(struct(poll_id, routes), struct(started_at, poll_id)) AS earliest"
            )
        )
        .select(
            "server", "period_start", "earliest.poll_id", F.inline("earliest.routes")
        )
    )
    points = explode_chart_points(join_unique_pages(charts, routes, PAGE_KEY))
    return points.groupBy("server", "period_start", "route", "sip_label").agg(
        F.sum("calls").alias("calls")
    )
