"""Parse the call store's JSON pages, whose records have no fixed schema.

A page's body is an envelope: an object with integer ``error``, string ``reason``, integer
``total_records`` and ``data``, a list of records. A page is valid if its HTTP status is 200 and its
envelope's ``error`` is 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trunkline.operators.frames import deduplicate, with_columns_no_pushdown
from trunkline.operators.paging import (
    MISSING_PAGE,
    filter_to_last_page,
    find_stop_pages,
)

PAGE_KEY = ["request_id", "page_no"]

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
# Matches up to the next integer -0 that is neither inside a string nor the value of an envelope field.
_NEGATIVE_ZERO_PATTERN = r'\G((?:[^"-]++|"(?:error|reason|total_records)"\s*+:\s*+-|"(?:[^"\\]++|\\.)*+"|-(?!0[\s,}])|(?<=[eE])-)*+)-0'


def _quote_negative_zero(body: Column) -> Column:
    """Quote ``-0`` to preserve it; it is the only integer literal that the JSON parser normalizes."""
    return F.when(
        body.rlike(r"-0[\s,}]"),
        F.regexp_replace(body, _NEGATIVE_ZERO_PATTERN, '$1"-0"'),
    ).otherwise(body)


def parse_envelopes(pages: DataFrame, value_type: str = "string") -> DataFrame:
    """Parse ``body`` and replace it with ``failure``, ``reason``, ``total_records`` and ``records``.

    ``failure`` is null for a valid page, otherwise ``http``, ``malformed`` or ``api``. ``records`` is an
    array of maps in source key order, with string or variant values depending on ``value_type``.
    """
    envelope_schema = f"error: bigint, reason: variant, total_records: bigint, data: array<map<string, {value_type}>>"
    body = (
        _quote_negative_zero(F.col("body")) if value_type == "string" else F.col("body")
    )
    # The parser ignores content after an object. Wrap the body in an array between two sentinels to detect it.
    wrapped = F.concat(F.lit('{"items":[{"marker":1},'), body, F.lit(',{"marker":2}]}'))
    parsed = F.from_json(
        wrapped,
        f"items array<struct<{envelope_schema}, marker: string>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    failure_sql = """
        CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http'
             WHEN parsed.corrupt IS NOT NULL OR size(parsed.items) <> 3 OR envelope IS NULL
               OR array(parsed.items[0].marker, parsed.items[2].marker) IS DISTINCT FROM array('1', '2')
               OR schema_of_variant(envelope.reason) NOT IN ('STRING', 'VOID')
               OR exists(envelope.data, record -> record IS NULL) THEN 'malformed'
             WHEN envelope.error IS DISTINCT FROM 0 THEN 'api' END"""
    return (
        with_columns_no_pushdown(pages, parsed=parsed)
        .withColumn("envelope", F.get("parsed.items", 1))
        .selectExpr(
            *pages.drop("body").columns,
            f"{failure_sql} AS failure",
            "try_cast(envelope.reason AS string) AS reason",
            "envelope.total_records",
            "coalesce(envelope.data, array()) AS records",
        )
    )


def get_valid_pages(pages: DataFrame, value_type: str = "string") -> DataFrame:
    """Return the valid pages, parsed. Deduplication runs first, while each body is still a compact string."""
    ok_pages = deduplicate(pages.filter("http_status = 200"), *PAGE_KEY)
    return parse_envelopes(ok_pages, value_type).filter("failure IS NULL")


def failure_reason() -> Column:
    """Return the fetch, parse or API error message for a parsed page that is invalid."""
    return F.expr("""
        CASE failure WHEN 'http' THEN coalesce(fetch_error, 'HTTP ' || http_status, 'no answer')
                     WHEN 'malformed' THEN 'the body is no envelope'
                     WHEN 'api' THEN reason END""")


def unsound_pages(pages: DataFrame) -> DataFrame:
    """Return one row per invalid page, with its HTTP status and failure reason."""
    invalid_pages = parse_envelopes(pages).filter("failure IS NOT NULL")
    return invalid_pages.select(
        *PAGE_KEY, "http_status", "failure", failure_reason().alias("reason")
    ).distinct()


def explode_cdr_records(pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per record, with the page's columns, ``row_no`` and the ``record`` map."""
    valid_pages = get_valid_pages(pages)
    return valid_pages.select(
        "*", F.posexplode("records").alias("row_no", "record")
    ).drop("records")


def reaches_total() -> Column:
    """Check whether a parsed page is the last according to its ``total_records``. A null total counts as 0."""
    return F.expr("(page_no + 1L) * page_size >= coalesce(total_records, 0)")


def page_facts(pages: DataFrame) -> DataFrame:
    """Return pagination metadata per page: its ``record_count``, and a ``stop_reason`` if the scan ends there.

    A scan ends at a page that failed, is empty or reaches the reported total.
    ``last_announced`` is the last page number implied by this page's total.
    """
    stop_reason = (
        F.when(F.isnotnull("failure"), "failed")
        .when(F.size("records") == 0, "empty")
        .when(reaches_total(), "total_reached")
    )
    facts = parse_envelopes(pages).select(
        *PAGE_KEY,
        F.when(F.isnull("failure"), F.size("records")).alias("record_count"),
        stop_reason.alias("stop_reason"),
        F.expr(
            "(greatest(total_records, 1) - 1) div greatest(page_size, 1) AS last_announced"
        ),
    )
    return facts.filter("page_no >= 0").distinct()


def scanned_pages(facts: DataFrame) -> DataFrame:
    """Filter ``page_facts`` to the pages a scan from page 0 reads, adding a row if it stops at a missing page."""
    stop_pages = find_stop_pages(facts, "request_id")
    present = filter_to_last_page(
        facts, stop_pages.drop("stop_reason"), "request_id", "stop_page"
    ).drop("stop_page")
    missing = stop_pages.filter(F.col("stop_reason") == MISSING_PAGE).withColumnRenamed(
        "stop_page", "page_no"
    )
    return present.unionByName(missing, allowMissingColumns=True)
