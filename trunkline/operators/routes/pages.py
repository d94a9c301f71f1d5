"""Extract routes and response counts from the switches' report pages using the monitor's parsing rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trunkline.functions.markup import decode_entities
from trunkline.functions.measures import total
from trunkline.functions.text import WHITESPACE_PATTERN, strip
from trunkline.operators.frames import deduplicate, first_per_key, union_all
from trunkline.operators.paging import join_unique_pages
from trunkline.operators.routes.asr import extract_response_code

PAGE_KEY = ["poll_id", "route_id"]
RESPONSE_COLUMNS = ["http_status", "body", "fetch_error"]
MONITOR_POLL_FILTER = "origin IN ('cron', 'manual')"
SCHEDULED_POLL_FILTER = "origin = 'cron'"
SUCCESSFUL_POLL_FILTER = "http_status <=> 200"

# Patterns in the switches' pages: a route option, a chart point and the no-data message.
ROUTE_OPTION_PATTERN = r'<option value="([0-9]+)"[^>\n]*>([^\n]*?)</option>'
CHART_POINT_PATTERN = rf"name:{WHITESPACE_PATTERN}*'([^']+)'{WHITESPACE_PATTERN}*,{WHITESPACE_PATTERN}*y:{WHITESPACE_PATTERN}*([0-9]+)"
NO_DATA_MARKER = "Nenhum registro"


def _extract_matches(pattern: str, fields: str) -> Column:
    """Extract both capture groups of every match in ``body`` as an array of structs with the two ``fields``."""
    groups = (F.regexp_extract_all("body", F.lit(pattern), group) for group in (1, 2))
    return F.arrays_zip(*groups).try_cast(f"array<struct<{fields}>>")


def extract_points(pattern: str) -> Column:
    """Extract a page's ``label`` and ``calls`` pairs from the two capture groups of ``pattern``."""
    return _extract_matches(pattern, "label: string, calls: bigint")


def parse_route_options() -> Column:
    """Parse ``route_id`` and ``route`` pairs from single-line options anywhere on a poll's page, except id 0.

    Names are trimmed, but their HTML entities are not decoded. Duplicate options are kept.
    """
    options = _extract_matches(ROUTE_OPTION_PATTERN, "route_id: string, route: string")
    routes = F.filter(options, lambda option: option["route_id"] != "0")
    return F.transform(
        routes, lambda option: option.withField("route", strip(option["route"]))
    )


def parse_chart_points() -> Column:
    """Parse a page's undecoded ``label`` and ``calls`` pairs with calls above zero; null if it reports no data."""
    positive_points = F.filter(
        extract_points(CHART_POINT_PATTERN), lambda point: point["calls"] > 0
    )
    return F.when(~F.col("body").contains(NO_DATA_MARKER), positive_points)


def extract_sip_routes(polls: DataFrame) -> DataFrame:
    """Return one row per route of each successful poll, with the poll's columns, ``pos``, ``route_id`` and ``route``."""
    exploded = polls.filter(SUCCESSFUL_POLL_FILTER).select(
        "*", F.posexplode(parse_route_options()).alias("pos", "listed")
    )
    return exploded.select("*", "listed.*").drop("listed", *RESPONSE_COLUMNS)


def sip_counts(pages: DataFrame) -> DataFrame:
    """Return one row per chart point of each deduplicated page, with its label decoded."""
    charts = deduplicate(pages.withColumn("points", parse_chart_points()), *PAGE_KEY)
    return charts.select("*", F.posexplode("points").alias("point_no", "point")).select(
        *PAGE_KEY,
        "point_no",
        decode_entities("point.label").alias("sip_label"),
        "point.calls",
        F.col("fetched_at").alias("collected_at"),
    )


def get_route_outcomes(routes: DataFrame, pages: DataFrame) -> DataFrame:
    """Join each listed route to its page's ``outcome``, ``fetched_at``, ``fetch_error`` and chart ``points``.

    Pages are projected to those columns before the join, so page bodies are never shuffled.
    """
    outcome = F.when(F.isnull("body"), "failed").when(
        F.col("body").contains(NO_DATA_MARKER), "no_data"
    )
    parsed_columns = {
        "outcome": outcome.otherwise("fetched"),
        "points": parse_chart_points(),
    }
    parsed_pages = pages.withColumns(parsed_columns).select(
        *PAGE_KEY, *parsed_columns, "fetched_at", "fetch_error"
    )
    return join_unique_pages(parsed_pages, routes, PAGE_KEY, "left").fillna(
        {"outcome": "missing"}
    )


def is_route_failed() -> Column:
    """Return whether a route's ``outcome`` indicates that no page was received."""
    return F.col("outcome").isin("missing", "failed")


def explode_chart_points(outcomes: DataFrame) -> DataFrame:
    """Explode each row's ``points`` into coded counts with a decoded ``sip_label``."""
    points = outcomes.select("*", F.inline("points")).withColumn(
        "sip_label", decode_entities("label")
    )
    return points.withColumn("code", extract_response_code("sip_label")).drop(
        "points", "label"
    )


def get_earliest_poll_routes(polls: DataFrame) -> DataFrame:
    """Return the routes of the earliest successful poll per server and period, with the period start as ``ts``."""
    parsed_polls = polls.filter(SUCCESSFUL_POLL_FILTER).withColumn(
        "routes", parse_route_options()
    )
    earliest_polls = first_per_key(
        parsed_polls, ["server", "period_start"], ["started_at", "poll_id"]
    )
    exploded = earliest_polls.selectExpr(
        "poll_id", "server", "period_start AS ts", "posexplode(routes) AS (pos, listed)"
    )
    return exploded.select("*", "listed.*").drop("listed")


def to_sip_counts(outcomes: DataFrame) -> DataFrame:
    """Explode the points from ``get_route_outcomes`` into ``sip_counts`` rows, with ``point_no`` but without ids."""
    points = outcomes.select("*", F.posexplode("points").alias("point_no", "point"))
    count_columns = {
        "sip_label": decode_entities("point.label"),
        "calls": F.col("point.calls"),
    }
    counts = points.withColumns(count_columns).withColumnRenamed(
        "fetched_at", "collected_at"
    )
    return counts.drop("points", "point", "outcome", "fetch_error")


def failed_polls(polls: DataFrame) -> DataFrame:
    """Return the polls whose login or route list request failed."""
    return polls.filter(f"NOT {SUCCESSFUL_POLL_FILTER}").drop("body")


def sip_server_status(
    servers: DataFrame, polls: DataFrame, pages: DataFrame
) -> DataFrame:
    """Report whether each monitor poll failed, was empty or returned data, and count its failed routes.

    An empty poll with failed routes appears healthy in the reports even though its data is incomplete.
    """
    polls = polls.filter(MONITOR_POLL_FILTER)
    route_calls = F.aggregate(
        "points.calls", F.lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    poll_stats = (
        get_route_outcomes(extract_sip_routes(polls), pages)
        .groupBy("poll_id")
        .agg(
            F.count("*").alias("routes"),
            F.count_if(is_route_failed()).alias("failed_routes"),
            total(route_calls).alias("calls"),
        )
    )
    status = f"""CASE WHEN poll_id IS NULL THEN 'not_polled' WHEN NOT {SUCCESSFUL_POLL_FILTER} THEN 'failed'
                      WHEN calls > 0 THEN 'data' ELSE 'empty' END AS status"""
    # Use inner and anti joins: with a single outer join, Spark could not split a skewed server's polls.
    polled_servers = servers.join(polls.join(poll_stats, "poll_id", "left"), "server")
    unpolled_servers = servers.join(
        polls.select("server").distinct(), "server", "left_anti"
    )
    count_columns = ["routes", "failed_routes", "calls"]
    return (
        union_all([polled_servers, unpolled_servers])
        .selectExpr("server", "poll_id", status, *count_columns)
        .fillna(0, count_columns)
    )
