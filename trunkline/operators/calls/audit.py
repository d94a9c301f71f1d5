"""Data quality checks on exports from the call store."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trunkline.operators.calls.envelopes import (
    PAGE_KEY,
    parse_envelopes,
    get_valid_pages,
)
from trunkline.operators.frames import deduplicate
from trunkline.operators.paging import filter_to_last_page
from trunkline.workspace import checkpoint


def check_export_completeness(pages: DataFrame) -> DataFrame:
    """Reconcile the totals reported by each request's valid page 0 with the records received in its valid pages."""
    valid_pages = parse_envelopes(pages.filter("http_status = 200")).filter(
        "failure IS NULL"
    )
    page_stats = valid_pages.selectExpr(
        *PAGE_KEY,
        "page_size",
        "total_records",
        "size(records) AS record_count",
        "array_compact(transform(records, record -> record['call_id'])) AS call_ids",
    )
    page_stats = checkpoint(deduplicate(page_stats, *PAGE_KEY))
    expected_pages_sql = (
        "if(total_records > 0, (total_records - 1) div greatest(page_size, 1) + 1, 0)"
    )
    expected_counts = page_stats.groupBy("request_id").agg(
        F.expr("max(total_records) FILTER (WHERE page_no = 0) AS announced"),
        F.expr(f"max({expected_pages_sql}) FILTER (WHERE page_no = 0) AS pages_due"),
        F.max("page_no").alias("final_page"),
    )
    received_counts = (
        filter_to_last_page(
            page_stats,
            expected_counts.filter("pages_due IS NOT NULL"),
            "request_id",
            "final_page",
        )
        .groupBy("request_id", "announced", "pages_due")
        .agg(
            F.sum("record_count").alias("delivered"),
            F.expr(
                "pages_due - count_if(page_no >= 0 AND page_no < pages_due) AS missing_pages"
            ),
        )
    )
    duplicate_counts = (
        page_stats.select("request_id", F.explode("call_ids").alias("call_id"))
        .groupBy("request_id")
        .agg(F.expr("count(*) - count(DISTINCT call_id) AS repeated"))
    )
    return (
        received_counts.join(duplicate_counts, "request_id", "left")
        .fillna({"repeated": 0})
        .selectExpr(
            "request_id",
            "announced",
            "delivered",
            "repeated",
            "missing_pages",
            "delivered <=> announced AND repeated = 0 AND missing_pages = 0 AS is_complete",
        )
    )


def detect_schema_drift(pages: DataFrame) -> DataFrame:
    """Count the records containing each field per fetch day, broken down by JSON value type."""
    fields = (
        get_valid_pages(pages, value_type="variant")
        .selectExpr("date(fetched_at) AS fetch_day", "explode(records) AS record")
        .selectExpr(
            "fetch_day", "posexplode_outer(record) AS (place, field_name, value)"
        )
        .withColumn("kind", F.schema_of_variant("value"))
    )
    # Count each record exactly once: under its first field, or under a null field name if it has none.
    field_stats = fields.groupBy("fetch_day", "field_name").agg(
        F.expr("count_if(coalesce(place, 0) = 0) AS records"),
        F.count("*").alias("present"),
        F.expr("count_if(kind = 'VOID') AS null_values"),
        F.expr("count_if(kind = 'STRING') AS string_values"),
        F.expr(
            "count_if(kind IN ('BIGINT', 'DOUBLE') OR startswith(kind, 'DECIMAL')) AS number_values"
        ),
    )
    return (
        field_stats.withColumn(
            "records", F.sum("records").over(Window.partitionBy("fetch_day"))
        )
        .withColumn(
            "other_values",
            F.expr("present - null_values - string_values - number_values"),
        )
        .filter("field_name IS NOT NULL")
    )
