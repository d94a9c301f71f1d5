"""Ingestion job that fetches pages from all three remote systems and lands them as raw tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trunkline.functions.clock import get_previous_day_bounds
from trunkline.functions.measures import total
from trunkline.operators.calls.requests import parse_request_ranges
from trunkline.operators.frames import union_all
from trunkline.operators.routes.export import extract_select_routes
from trunkline.operators.routes.pages import SUCCESSFUL_POLL_FILTER, extract_sip_routes
from trunkline.sources import scans
from trunkline.sources.remote import PageSource
from trunkline.sources.tables import PAGE_KEYS, read_table
from trunkline.workspace import checkpoint, run_concurrently


@dataclass(frozen=True)
class Remotes:
    """Page sources for the call store, voice switches and campaign portal. Unset sources are skipped."""

    calls: PageSource | None = None
    routes: PageSource | None = None
    campaigns: PageSource | None = None


def remote_page_landing(
    spark: SparkSession,
    data_dir: str,
    *,
    remotes: Remotes,
    as_of: datetime,
    poll_origin: str = "cron",
    accounts: Sequence[str] = (),
    backfill: Sequence[date] = (),
    for_csv: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Fetch the pages of all export requests, servers and portal accounts, and land them as raw tables.

    The switches are polled for the monitor (``cron`` or ``manual``) or the hourly export (``browser``).
    The portal is scraped for the day before ``as_of``, or from the earliest to the latest ``backfill`` day.
    Its pages feed the loads or, with ``for_csv``, the CSV exports. ``accounts`` defaults to the
    previously scraped accounts.

    The three systems are queried concurrently, and a restart fetches only pages that have not landed yet.
    Returns this run's page, failed page and byte counts per raw table and scan (request, poll or run).
    """
    landing_zone = scans.LandingZone(spark, output)

    def ingest_calls(source: PageSource) -> None:
        valid_requests = parse_request_ranges(
            read_table(spark, data_dir, "cdr_requests")
        ).filter("problem IS NULL")
        scans.scan_call_pages(landing_zone, valid_requests, source)

    def ingest_routes(source: PageSource) -> None:
        servers = read_table(spark, data_dir, "sip_servers")
        polls = scans.poll_servers(
            landing_zone, servers, source, as_of, poll_origin
        ).filter(SUCCESSFUL_POLL_FILTER)
        routes = (
            extract_select_routes(polls)
            if poll_origin == "browser"
            else extract_sip_routes(polls)
        )
        scans.scan_route_pages(landing_zone, routes.join(servers, "server"), source)

    def ingest_campaigns(source: PageSource) -> None:
        if backfill:
            origin = "range_csv" if for_csv else "backfill"
            period = datetime.combine(min(backfill), time.min), datetime.combine(
                max(backfill), time(23, 59)
            )
        else:
            origin = "daily_csv" if for_csv else "daily"
            period = get_previous_day_bounds(as_of)
        if accounts:
            accounts_df = spark.createDataFrame(zip(accounts), "account string")
        else:
            accounts_df = read_table(spark, data_dir, "campaign_pages")
        scans.scan_campaign_pages(
            landing_zone,
            checkpoint(scans.build_campaign_runs(accounts_df, origin, *period, as_of)),
            source,
        )

    source_by_task = {
        ingest_calls: remotes.calls,
        ingest_routes: remotes.routes,
        ingest_campaigns: remotes.campaigns,
    }
    run_concurrently(
        spark,
        *(partial(task, source) for task, source in source_by_task.items() if source),
    )
    page_stats = union_all(
        pages.select(
            F.lit(table).alias("raw_table"),
            F.col(PAGE_KEYS[table][0]).alias("scan_id"),
            F.expr("body IS NULL OR http_status IS DISTINCT FROM 200 AS failed"),
            F.octet_length("body").alias("size"),
        )
        for table, pages in landing_zone.fetched
    )
    return page_stats.groupBy("raw_table", "scan_id").agg(
        F.count("*").alias("pages"),
        F.count_if("failed").alias("failed_pages"),
        total("size").alias("body_bytes"),
    )
