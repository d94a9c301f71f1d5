"""DuckDB reference queries for the campaign load jobs."""

from trunkline.plans.campaign_scrapes_sql import (
    RUN_STOPS_CTE,
    SCRAPED_ROWS_CTE,
    TYPE_IDS_SUBQUERY,
    TYPED_ROWS_CTE,
    VALUE_COLUMNS,
    page_rows_cte,
)


def batch(source_table: str) -> str:
    """Build the ``batch`` CTE: each campaign's latest row in ``source_table``, in the history table's schema."""
    return f"""
    batch AS (
        SELECT campaign_id, {VALUE_COLUMNS.replace("type_name", "type_id")} FROM {source_table} LEFT JOIN {TYPE_IDS_SUBQUERY} USING (type_name)
        QUALIFY run_id = max(run_id) OVER (PARTITION BY campaign_id))"""


MERGED_HISTORY = "SELECT * FROM campaign_history ANTI JOIN batch USING (campaign_id) UNION ALL SELECT * FROM batch"

HISTORY_AFTER_NIGHTLY_RUNS = f"""
WITH {page_rows_cte("origin = 'daily'")}, {TYPED_ROWS_CTE}, {RUN_STOPS_CTE}, {batch("loaded")} {MERGED_HISTORY}
"""

BACKFILL_REPORT = f"""
WITH {page_rows_cte("origin = 'backfill'")}, {TYPED_ROWS_CTE}, {RUN_STOPS_CTE},
effects AS (
    SELECT run_id, page_no, run_id = min(run_id) OVER (PARTITION BY campaign_id)
           AND campaign_id NOT IN (SELECT campaign_id FROM campaign_history) AS is_new
    FROM loaded)
SELECT run_id, strftime(first_day, '%Y-%m-%dT%H:%M -> ') || strftime(last_day, '%Y-%m-%dT%H:%M') AS period_label,
       count(DISTINCT page_no) AS pages_loaded, count(is_new) AS processed,
       count(*) FILTER (is_new) AS inserted, count(*) FILTER (NOT is_new) AS overwritten
FROM (SELECT DISTINCT run_id, first_day, last_day FROM portal) LEFT JOIN effects USING (run_id) GROUP BY 1, 2
"""

HISTORY_AFTER_SCRAPED_ROWS = f"""
WITH {SCRAPED_ROWS_CTE}, {TYPED_ROWS_CTE}, {batch("accepted")}
SELECT *, CAST(registered_at AS DATE) AS registered_day FROM ({MERGED_HISTORY})
"""
