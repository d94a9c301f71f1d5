"""Jobs that process raw switch pages: the route monitor, the hourly export and their health checks."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trunkline.functions.clock import wall_clock
from trunkline.operators.ids import Ids
from trunkline.operators.routes import export, pages, polls
from trunkline.operators.routes.asr import LOW_ASR_THRESHOLD, flag_low_asr_routes
from trunkline.operators.routes.pages import (
    MONITOR_POLL_FILTER,
    SCHEDULED_POLL_FILTER,
    SUCCESSFUL_POLL_FILTER,
)
from trunkline.operators.routes.reports import render_server_report
from trunkline.sinks.counts import CountTable
from trunkline.sinks.files import partition_by_segment, write_files
from trunkline.sinks.store import Store, Table
from trunkline.sources.csv_files import file_number_expr, read_numbered_csv
from trunkline.sources.remote import PageSource, ReplaySource
from trunkline.sources.scans import LandingZone, scan_route_pages
from trunkline.sources.tables import read_pages, read_table
from trunkline.workspace import checkpoint, run_concurrently, resolve_output_dir

FAILED_POLLS = Table(
    "failed_polls",
    "poll_id bigint, server string, started_at timestamp_ntz, http_status int, fetch_error string",
)
FAILED_ROUTES = Table(
    "failed_routes",
    "poll_id bigint, pos int, route_id string, route string, outcome string, fetch_error string",
)
POLL_REPORTS = Table(
    "poll_reports",
    "poll_id bigint, server string, reported_at timestamp_ntz, subject string, html string",
    day_of="reported_at",
)


def sip_route_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each server's routes from its report page, using the monitor's parsing rules."""
    routes = pages.extract_sip_routes(read_table(spark, data_dir, "sip_polls"))
    return routes.select("poll_id", "pos", "server", "route_id", "route")


def sip_count_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract call counts per response label from the chart scripts of landed route pages."""
    return pages.sip_counts(read_pages(spark, data_dir, "sip_pages"))


def sip_page_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    source: PageSource | None = None,
) -> DataFrame:
    """Fetch and land one page per route listed in a monitor poll, and return each route's outcome.

    Failed polls are recorded and do not block other polls. Without a ``source``, ``sip_pages`` is replayed.
    """
    monitor_polls = read_table(spark, data_dir, "sip_polls").filter(MONITOR_POLL_FILTER)
    source = source or ReplaySource(
        {"sip_pages": read_table(spark, data_dir, "sip_pages")}
    )
    store = Store(spark, output)
    store.append_new(FAILED_POLLS, pages.failed_polls(monitor_polls), ["poll_id"])
    store.commit()
    routes = pages.extract_sip_routes(monitor_polls).join(
        read_table(spark, data_dir, "sip_servers"), "server"
    )
    outcomes = scan_route_pages(LandingZone(spark, store.uri), routes, source)
    return outcomes.select(
        "poll_id", "pos", "server", "route_id", "outcome", "fetch_error"
    )


def sip_server_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify polls as failed, empty or with data, and count failed routes that could mask an alert."""
    return pages.sip_server_status(
        read_table(spark, data_dir, "sip_servers"),
        read_table(spark, data_dir, "sip_polls"),
        read_pages(spark, data_dir, "sip_pages"),
    )


def sip_monitor_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    threshold: float = LOW_ASR_THRESHOLD,
    since: datetime | None = None,
) -> DataFrame:
    """Run the route monitor from raw pages to reports, for both scheduled and manual polls.

    Exactly one report is stored per successful poll, even on reruns. Failed polls and routes are
    recorded. Returns the flagged routes, plus one row with null route columns for each successful
    poll that has none. With ``since``, the files of earlier polls and their pages are skipped.
    """
    poll_filter = F.expr(MONITOR_POLL_FILTER)
    page_filter = F.lit(True)
    if since is not None:
        poll_filter &= F.col("started_at") >= wall_clock(since)
        # Allow a one-day margin for executors whose clocks use a different time zone.
        page_filter = F.col("fetched_at") >= wall_clock(since - timedelta(days=1))
    monitor_polls = read_table(spark, data_dir, "sip_polls").filter(poll_filter)
    route_pages = read_pages(spark, data_dir, "sip_pages", page_filter)
    routes = pages.extract_sip_routes(monitor_polls).select(
        "poll_id", "pos", "route_id", "route"
    )
    outcomes = checkpoint(pages.get_route_outcomes(routes, route_pages))
    successful_polls = monitor_polls.filter(SUCCESSFUL_POLL_FILTER).selectExpr(
        "poll_id", "server", "started_at AS reported_at"
    )

    store = Store(spark, output)
    flagged_routes, *_ = run_concurrently(
        spark,
        lambda: checkpoint(
            flag_low_asr_routes(
                pages.explode_chart_points(outcomes), ["poll_id", "route"], threshold
            )
        ),
        lambda: store.append_new(
            FAILED_POLLS, pages.failed_polls(monitor_polls), ["poll_id"]
        ),
        lambda: store.append_new(
            FAILED_ROUTES, outcomes.filter(pages.is_route_failed()), ["poll_id", "pos"]
        ),
    )
    store.append_new(
        POLL_REPORTS,
        render_server_report(successful_polls, flagged_routes, ["poll_id"], threshold),
        ["poll_id"],
    )
    store.commit()
    return successful_polls.drop("reported_at").join(flagged_routes, "poll_id", "left")


def sip_counts_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Append the counts from landed route pages to ``sip_counts`` in ``output``, and return the new rows.

    The table is seeded from ``data_dir``, after which ``output`` serves as the data directory for all route
    reports and streams. Each server and period uses its earliest successful scheduled poll. Each route and
    period is loaded once, and only pages for those still missing are parsed, so a late-arriving page is
    picked up by the next load. Failed polls and routes are recorded. ``since`` skips earlier periods.
    """
    store = Store(spark, output)
    count_table = CountTable(
        store, initial=lambda: read_table(spark, data_dir, "sip_counts")
    )
    since_filter = F.col("period_start") >= wall_clock(since or datetime.min)
    scheduled_polls = read_table(spark, data_dir, "sip_polls").filter(
        F.expr(SCHEDULED_POLL_FILTER) & since_filter
    )
    pending_routes = checkpoint(
        count_table.lacking(checkpoint(pages.get_earliest_poll_routes(scheduled_polls)))
    )
    route_pages = Ids.of(pending_routes, "poll_id").narrow(
        read_pages(spark, data_dir, "sip_pages")
    )
    outcomes = checkpoint(pages.get_route_outcomes(pending_routes, route_pages))
    new_counts, *_ = run_concurrently(
        spark,
        lambda: count_table.add(pages.to_sip_counts(outcomes)),
        lambda: store.append_new(
            FAILED_POLLS, pages.failed_polls(scheduled_polls), ["poll_id"]
        ),
        lambda: store.append_new(
            FAILED_ROUTES, outcomes.filter(pages.is_route_failed()), ["poll_id", "pos"]
        ),
    )
    store.commit()
    return new_counts


def sip_hourly_csv_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Export the response counts of each hourly poll as ``csv/rotas_ID.csv``, and read them back.

    Only those polls' pages are parsed. With ``since``, the files of earlier polls are left unchanged.
    """
    since_filter = F.col("started_at") >= wall_clock(since or datetime.min)
    hourly_polls = (
        read_table(spark, data_dir, "sip_polls")
        .filter(f"{export.EXPORT_POLL_FILTER} AND {SUCCESSFUL_POLL_FILTER}")
        .filter(since_filter)
    )
    poll_ids = Ids.of(hourly_polls, "poll_id")
    blocks = export.csv_blocks(
        hourly_polls, poll_ids.narrow(read_pages(spark, data_dir, "sip_pages"))
    )
    csv_dir = f"{resolve_output_dir(spark, output)}/csv"
    write_files(partition_by_segment(blocks, "pos"), csv_dir, header=export.CSV_HEADER)
    file_filter = (
        f"{file_number_expr('_metadata.file_name')} >= {poll_ids.ranges[0][0]}"
        if poll_ids.count
        else "false"
    )
    records = read_numbered_csv(
        spark, csv_dir, export.CSV_SCHEMA, file_filter, multiLine=True, lineSep="\n"
    )
    return (
        hourly_polls.select("poll_id", export.file_name().alias("file_name"))
        .join(records, "file_name")
        .drop("file_name")
    )


def route_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect routes that were added, removed or renamed between a server's polls."""
    return polls.detect_route_list_changes(read_table(spark, data_dir, "sip_polls"))


def sip_poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time coverage, gaps and overlaps of each server's monitor polls."""
    return polls.compute_poll_coverage(
        read_table(spark, data_dir, "sip_servers"),
        read_table(spark, data_dir, "sip_polls"),
    )
