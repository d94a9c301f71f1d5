"""The hourly export, which parses the switches' pages with different rules than the monitor.

It reads every route selector option that has a value, including id 0, and decodes its name.
Chart points must match the exact spacing; zero counts are kept and labels are not decoded.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trunkline.functions.csv_text import quote_field, join_lines
from trunkline.functions.markup import ElementFinder, strip_tags
from trunkline.operators.paging import PAGES_PER_BLOCK, join_unique_pages
from trunkline.operators.routes.pages import RESPONSE_COLUMNS, PAGE_KEY, extract_points

EXPORT_POLL_FILTER = "origin = 'browser'"

# The route selector's element id, the chart point pattern, and the columns of the exported files.
ROUTE_SELECT_ID = "txtRota"
CHART_POINT_PATTERN = r"name:'([^']+)', y:([0-9]+)"
CSV_HEADER = "rota,sip_code,quantidade\n"
CSV_SCHEMA = "rota string, sip_code string, quantidade bigint"

_SELECT = ElementFinder("select")
_OPTION = ElementFinder("option")


def file_name() -> Column:
    """Return the name of a poll's export file."""
    return F.format_string("rotas_%d.csv", "poll_id")


def _parse_select_options(bodies: pa.Array) -> pa.Array:
    def parse_options(body: str | None) -> list[list[str]]:
        options = _OPTION.by_attribute(_SELECT.with_id(body, ROUTE_SELECT_ID), "value")
        return [
            [value, strip_tags(content).strip()] for value, content in options if value
        ]

    return pa.array(
        map(parse_options, bodies.to_pylist()), pa.list_(pa.list_(pa.string()))
    )


def extract_select_routes(polls: DataFrame) -> DataFrame:
    """Return one row per option that has a value, with its poll's columns, ``pos``, ``route_id`` and ``route``."""
    options = F.arrow_udf(_parse_select_options, "array<array<string>>")("body")
    exploded = polls.select("*", F.posexplode(options).alias("pos", "option"))
    return exploded.selectExpr("*", "option[0] AS route_id", "option[1] AS route").drop(
        "option", *RESPONSE_COLUMNS
    )


def csv_blocks(polls: DataFrame, pages: DataFrame) -> DataFrame:
    """Build the CSV lines of each poll's file for ``write_files``, one block per route.

    Text fields are always quoted. Every poll also gets an empty block, so a poll with no counts still gets a header.
    """

    def format_line(point: Column) -> Column:
        return F.concat_ws(
            ",",
            quote_field(F.col("route")),
            quote_field(point["label"]),
            point["calls"].cast("string"),
        )

    charts = pages.select(
        *PAGE_KEY, extract_points(CHART_POINT_PATTERN).alias("points")
    )
    counts = join_unique_pages(charts, extract_select_routes(polls), PAGE_KEY)
    return (
        counts.unionByName(
            polls.select("poll_id", F.lit(0).alias("pos")), allowMissingColumns=True
        )
        .withColumn("points", F.coalesce("points", F.array()))
        .select(
            file_name().alias("file"),
            F.expr(f"pos div {PAGES_PER_BLOCK} AS segment"),
            "pos",
            join_lines(F.transform("points", format_line), "\n").alias("text"),
            F.size("points").alias("records"),
        )
    )
