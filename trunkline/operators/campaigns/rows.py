"""Parse and deduplicate scraped rows, which have ``run_id``, ``page_no``, ``row_no`` and string ``cells``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trunkline.functions.measures import sum_money, total
from trunkline.functions.parsing import brazilian_amount, parse_integer, portal_time
from trunkline.functions.text import WHITESPACE_PATTERN, strip
from trunkline.operators.frames import first_per_key, with_columns_no_pushdown
from trunkline.workspace import broadcast_if_small, checkpoint

_RUN, _PLACE = ("run_id",), ("page_no", "row_no")
ROW_KEY = [*_RUN, *_PLACE]

# The portal's columns, in order. The last is optional; campaigns without a status are finished.
CELL_NAMES = [
    "campaign_id",
    "type_name",
    "name",
    "cost_center",
    "client",
    "registered_at",
    "file_count",
    "sent",
    "blacklisted",
    "errors",
    "amount",
    "status",
]
DEFAULT_STATUS = "Finalizada"
MIN_CELLS = len(CELL_NAMES) - 1
AMOUNT_CELL_INDEX = CELL_NAMES.index("amount")
COUNT_COLUMNS = ["file_count", "sent", "blacklisted", "errors"]


def is_campaign(cells: Column | str) -> Column:
    """Check whether a row has enough cells to be a campaign rather than a heading or a note."""
    return F.size(cells) >= MIN_CELLS


def _get_cell(name: str) -> Column:
    return F.get("cells", CELL_NAMES.index(name))


def _parse_campaign_id() -> Column:
    return parse_integer(_get_cell("campaign_id"), "bigint")


def parse_campaign_rows(rows: DataFrame) -> DataFrame:
    """Add a typed column per cell, and ``reject_reason``: the name of the first column that fails to parse."""
    parsed_columns = {
        "campaign_id": _parse_campaign_id(),
        "registered_at": portal_time(_get_cell("registered_at")),
        **{name: parse_integer(_get_cell(name), "int") for name in COUNT_COLUMNS},
        "amount": brazilian_amount(_get_cell("amount")),
    }
    string_columns = {
        name: _get_cell(name) for name in CELL_NAMES if name not in parsed_columns
    }
    string_columns["status"] = F.coalesce(
        string_columns["status"], F.lit(DEFAULT_STATUS)
    )
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN '{name}'" for name in parsed_columns
    )
    typed_rows = with_columns_no_pushdown(rows.drop("campaign_id"), **parsed_columns)
    return typed_rows.withColumns(
        {**string_columns, "reject_reason": F.expr(f"CASE {null_checks} END")}
    )


def _first_row_per_id(
    rows: DataFrame, within: Sequence[str] = _RUN, order: Sequence[str] = _PLACE
) -> DataFrame:
    """Keep the first row per run and ``campaign_id``. Rows with a null id are deduplicated by position instead."""
    keyed_rows = rows.withColumn(
        "_alone", F.when(F.isnull("campaign_id"), F.struct(*order))
    )
    return first_per_key(keyed_rows, ["campaign_id", *within, "_alone"], order).drop(
        "_alone"
    )


def deduplicate_campaigns(
    rows: DataFrame, within: Sequence[str] = _RUN, order: Sequence[str] = _PLACE
) -> DataFrame:
    """Keep the first row of each campaign within a run or file, and all rows without a parseable id.

    Deduplication runs before the other cells are validated, so a malformed row shadows a later valid one.
    """
    campaign_rows = rows.filter(is_campaign("cells")).withColumn(
        "campaign_id", _parse_campaign_id()
    )
    return _first_row_per_id(campaign_rows, within, order)


def get_accepted_rows(rows: DataFrame) -> DataFrame:
    """Return the typed rows that a run loads: the first row of each campaign, if it is valid."""
    return (
        parse_campaign_rows(deduplicate_campaigns(rows))
        .filter("reject_reason IS NULL")
        .drop("reject_reason", "cells")
    )


def get_latest_rows(accepted: DataFrame) -> DataFrame:
    """Return each campaign's typed values from its highest ``run_id``, with its lowest as ``first_run_id``."""
    latest = accepted.groupBy("campaign_id").agg(
        F.max_by(F.struct(*CELL_NAMES[1:]), "run_id").alias("latest"),
        F.max("run_id").alias("run_id"),
        F.min("run_id").alias("first_run_id"),
    )
    return latest.select("campaign_id", "latest.*", "run_id", "first_run_id")


def resolve_type_ids(campaigns: DataFrame, types: DataFrame) -> DataFrame:
    """Add the highest ``type_id`` whose trimmed name exactly matches ``type_name``, or null if none does."""
    type_lookup = types.groupBy(strip("type_name").alias("type_name")).agg(
        F.max("type_id").alias("type_id")
    )
    return campaigns.join(broadcast_if_small(type_lookup), "type_name", "left")


def find_unknown_types(accepted: DataFrame, types: DataFrame) -> DataFrame:
    """Return unmatched type names, with campaign counts and amounts from each campaign's latest row.

    ``likely_type_id`` is a type whose name differs only in case or whitespace, if there is one.
    """
    normalized_name = F.lower(
        F.regexp_replace("type_name", WHITESPACE_PATTERN, "")
    ).alias("loose_name")
    candidate_types = types.groupBy(normalized_name).agg(
        F.max("type_id").alias("likely_type_id")
    )
    return (
        resolve_type_ids(get_latest_rows(accepted), types)
        .filter("type_id IS NULL")
        .groupBy("type_name", normalized_name)
        .agg(F.count("*").alias("campaigns"), sum_money("amount").alias("amount"))
        .join(candidate_types, "loose_name", "left")
        .drop("loose_name")
    )


def summarize_load(rows: DataFrame) -> DataFrame:
    """Count skipped, duplicate, rejected and accepted rows per page, per run and overall."""
    validated = parse_campaign_rows(rows).select(
        *ROW_KEY,
        F.when(is_campaign("cells"), F.col("campaign_id")).alias("campaign_id"),
        F.when(is_campaign("cells"), F.isnull("reject_reason")).alias("valid"),
    )
    validated = checkpoint(validated.distinct())
    outcomes = _first_row_per_id(validated).selectExpr(
        *ROW_KEY,
        "int(valid IS NULL) AS skipped",
        "int(NOT valid) AS rejected",
        "int(valid) AS accepted",
    )
    counts = validated.selectExpr(*ROW_KEY, "1 AS rows_seen").unionByName(
        outcomes, allowMissingColumns=True
    )
    # Add a placeholder row so the rollup emits a grand total even when the input is empty.
    counts = counts.unionByName(
        rows.sparkSession.sql("SELECT 0 AS rows_seen"), allowMissingColumns=True
    )
    level = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'page' WHEN 1 THEN 'run' ELSE 'all' END AS level"
    )
    return (
        counts.rollup("run_id", "page_no")
        .agg(
            level,
            *(
                total(name).alias(name)
                for name in ("rows_seen", "skipped", "rejected", "accepted")
            ),
        )
        .filter("rows_seen > 0 OR level = 'all'")
        .selectExpr(
            "level",
            "run_id",
            "page_no",
            "rows_seen",
            "skipped",
            "rows_seen - skipped - rejected - accepted AS duplicates",
            "rejected",
            "accepted",
        )
    )
