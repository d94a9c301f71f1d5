"""Tests that each deterministic batch job returns the same rows as its reference SQL query."""

import pytest
from trunkline.plans import (
    route_quality,
    route_quality_sql,
)
from trunkline.sources.tables import read_table


def test_server_report_matches_sql_excluding_html(matches_sql):
    def build_report_without_html(spark, tables):
        return route_quality.sip_server_report(spark, tables).drop("html")

    matches_sql(build_report_without_html, route_quality_sql.SERVER_REPORT_ROWS)


PAGE_JOBS = """
    cdr_page_scan cdr_page_records cdr_csv_projection cdr_export_job cdr_export_completeness cdr_schema_drift
    cdr_archive_merge sip_count_extract sip_server_status sip_monitor_job sip_hourly_csv_export campaign_row_extract
    campaign_page_summary campaign_footer_check campaign_load_gaps campaign_typed_rows campaign_load_summary
    campaign_csv_export campaign_daily_csv_export campaign_daily_load campaign_backfill_load
""".split()
