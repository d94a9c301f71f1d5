"""Format call records as CSV. A request's first record determines its columns and their order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trunkline.functions.clock import file_stamp
from trunkline.functions.csv_text import CRLF, csv_line, join_lines
from trunkline.operators.calls.envelopes import (
    PAGE_KEY,
    failure_reason,
    parse_envelopes,
    reaches_total,
)
from trunkline.operators.ordered import in_order
from trunkline.operators.paging import (
    page_block,
    filter_to_last_page,
    join_unique_pages,
    find_stop_pages,
)

_COMPLETE = "complete"
_HAS_RECORDS = "failure IS NULL AND record_count > 0"


def page_shapes(pages: DataFrame) -> DataFrame:
    """Return one row per page with the metadata needed to validate an export, without the records.

    ``first_keys`` holds the keys of the page's first record, and ``all_keys`` the union across its records.
    """
    page_metadata = parse_envelopes(pages).select(
        *PAGE_KEY,
        "failure",
        failure_reason().alias("reason"),
        reaches_total().alias("reaches_total"),
        F.size("records").alias("record_count"),
        F.expr("array_distinct(map_keys(get(records, 0))) AS first_keys"),
        F.expr(
            "array_distinct(flatten(transform(records, record -> map_keys(record)))) AS all_keys"
        ),
    )
    return page_metadata.distinct()


def header_line() -> Column:
    """Format the ``header`` column as a CSV line."""
    return csv_line(F.col("header"), F.size("header"))


def record_line(record: Column) -> Column:
    """Format a record as a CSV line in ``header`` order. Missing values become empty fields."""
    return csv_line(F.transform("header", lambda key: record[key]), F.size("header"))


def archive_name(requested_at: Column) -> Column:
    """Build the archive file name, ``cdr_YYYYMMDD_HHMMSS.zip``."""
    return F.concat(F.lit("cdr_"), file_stamp(requested_at), F.lit(".zip"))


def _with_headers(
    page_metadata: DataFrame, refused: DataFrame | None = None
) -> DataFrame:
    """Add each request's ``header``, the ``first_keys`` of its first page, and drop requests in ``refused``."""
    headers = page_metadata.groupBy("request_id").agg(
        F.expr("coalesce(min_by(first_keys, page_no), array()) AS header"),
        F.max("page_no").alias("final_page"),
    )
    if refused is not None:
        headers = headers.join(refused, "request_id", "left_anti")
    return filter_to_last_page(page_metadata, headers, "request_id", "final_page")


def export_outcomes(requests: DataFrame, page_metadata: DataFrame) -> DataFrame:
    """Determine each request's status: ``PENDING`` if it has no pages, otherwise ``SUCCESS`` or ``FAILURE``.

    Pages are read from 0 to ``last_page``, the first that is empty or reaches the total. ``failure``
    is the first error encountered: a missing or invalid page, or a record with a key that the first
    record lacks.
    """
    extra_key = F.get(F.array_except("all_keys", "header"), 0)
    stop_reason = F.coalesce(
        "failure",
        F.when(extra_key.isNotNull(), "extra_key"),
        F.when(F.expr("record_count = 0 OR reaches_total"), _COMPLETE),
    )
    checked_pages = _with_headers(page_metadata.filter("page_no >= 0")).withColumns(
        {"stop_reason": stop_reason, "reason": F.nvl2("failure", "reason", extra_key)}
    )
    stop_pages = find_stop_pages(checked_pages, "request_id")
    scan_summary = (
        filter_to_last_page(
            checked_pages.drop("stop_reason"), stop_pages, "request_id", "stop_page"
        )
        .groupBy("request_id", "header")
        .agg(
            F.sum("record_count").alias("record_count"),
            F.expr("max(reason) FILTER (WHERE page_no = stop_page) AS reason"),
        )
    )
    succeeded = F.col("stop_reason") == _COMPLETE
    return requests.join(
        stop_pages.join(scan_summary, "request_id", "left"), "request_id", "left"
    ).select(
        "request_id",
        F.when(succeeded, "SUCCESS")
        .when(~succeeded, "FAILURE")
        .otherwise("PENDING")
        .alias("status"),
        F.when(~succeeded, F.col("stop_reason")).alias("failure"),
        F.when(succeeded, F.col("record_count")).alias("record_count"),
        F.when(succeeded, F.col("header")).alias("header"),
        F.when(succeeded, archive_name(F.col("requested_at"))).alias("archive_name"),
        F.col("stop_page").alias("last_page"),
        "reason",
    )


def build_export_blocks(
    pages: DataFrame, page_metadata: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Build the CSV text of the successful requests, one block per page, for ``write_files``.

    Each request gets its own directory, since requests made in the same second share an archive name.
    """
    successful = outcomes.filter("status = 'SUCCESS'").select(
        "request_id", "header", "archive_name", "last_page"
    )
    export_pages = filter_to_last_page(
        page_metadata.select(PAGE_KEY).filter("page_no >= 0"),
        successful,
        "request_id",
        "last_page",
    )
    lines = F.transform("records", record_line)
    needs_header = F.expr("page_no = 0 AND size(records) > 0")
    return parse_envelopes(join_unique_pages(pages, export_pages, PAGE_KEY)).select(
        F.expr("'request_id=' || request_id || '/' || archive_name AS file"),
        page_block().alias("segment"),
        "page_no",
        F.concat_ws(CRLF, F.when(needs_header, header_line()), join_lines(lines)).alias(
            "text"
        ),
        F.size("records").alias("records"),
    )


def extra_keys(page_metadata: DataFrame) -> DataFrame:
    """Return, per request, each key that appears in some record but not in the first record."""
    extra_key = F.explode(F.array_except("all_keys", "header")).alias("extra_key")
    return (
        _with_headers(page_metadata.filter(_HAS_RECORDS))
        .select("request_id", extra_key)
        .distinct()
    )


def project_cdr_lines(
    pages: DataFrame, page_metadata: DataFrame, refused: DataFrame
) -> DataFrame:
    """Return numbered CSV lines from all valid pages of the requests not in ``refused``; line 0 is the header."""
    accepted = _with_headers(page_metadata.filter(_HAS_RECORDS), refused)
    page_offsets = in_order(
        accepted.select(*PAGE_KEY, "header", "record_count"),
        keys=["request_id"],
        order=["page_no"],
        block=page_block(),
        totals={"lines_before": "record_count"},
    )
    lines = F.array_prepend(F.transform("records", record_line), header_line())
    return (
        parse_envelopes(join_unique_pages(pages, page_offsets, PAGE_KEY))
        .select(
            "request_id", "lines_before", F.posexplode(lines).alias("place", "csv_line")
        )
        .filter("place > 0 OR lines_before = 0")
        .selectExpr("request_id", "lines_before + place AS line_no", "csv_line")
    )
