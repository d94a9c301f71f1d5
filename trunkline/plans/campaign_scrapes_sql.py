"""DuckDB reference queries that define the expected output of the campaign scrape jobs."""

from trunkline.plans.text_sql import (
    WHITESPACE_PATTERN,
    amount,
    cast_if_matches,
    strip_html,
    contents,
    strip_whitespace,
)

_INTEGER_PATTERN = "[+-]?[0-9]+"
_TIMESTAMP_PATTERN = r"(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}) \d\d?:\d\d?:\d\d?"
_TABLE_HTML_EXPR = r"""regexp_extract(regexp_replace(body, '(?s)<!--.*?-->', '', 'g'),
    '(?is)<table[^>]*\sid=["'']?table_id\b.*?</table>')"""

VALUE_COLUMNS = "type_name, name, cost_center, client, registered_at, file_count, sent, blacklisted, errors, amount, status"
SCRAPED_ROWS_CTE = "scraped AS (SELECT DISTINCT * FROM campaign_rows)"
TYPE_IDS_SUBQUERY = f"(SELECT {strip_whitespace('type_name')} AS type_name, max(type_id) AS type_id FROM campaign_types GROUP BY 1)"


def page_rows_cte(condition: str = "true") -> str:
    """Build the CTEs ``portal`` (one row per page) and ``scraped`` (one row per HTML table row)."""
    return f"""
    portal AS (
        SELECT *, coalesce({contents(contents("markup", "tbody") + "[1]", "tr")}, []) AS trs,
               list_transform({contents(contents("markup", "tfoot") + "[1]", "tr")},
                              lambda r: {strip_html("r")}) AS footers,
               coalesce(final_url ILIKE '%login%', false) AS expired
        FROM (SELECT DISTINCT *, {_TABLE_HTML_EXPR} AS markup FROM campaign_pages WHERE {condition})),
    scraped AS (
        SELECT run_id, page_no, row_no, list_transform({contents("tr", "td")}, lambda c: {strip_html("c")}) AS cells
        FROM (SELECT run_id, page_no, CAST(generate_subscripts(trs, 1) - 1 AS INT) AS row_no, unnest(trs) AS tr
              FROM portal))"""


TYPED_ROWS_CTE = f"""
typed AS (
    SELECT *, {cast_if_matches("cells[1]", _INTEGER_PATTERN, "BIGINT")} AS campaign_id,
           cells[2] AS type_name, cells[3] AS name, cells[4] AS cost_center, cells[5] AS client,
           if(regexp_full_match(cells[6], '{_TIMESTAMP_PATTERN}'),
              try_strptime(cells[6], ['%Y-%m-%d %H:%M:%S', '%d/%m/%Y %H:%M:%S']), NULL) AS registered_at,
           {cast_if_matches("cells[7]", _INTEGER_PATTERN, "INT")} AS file_count,
           {cast_if_matches("cells[8]", _INTEGER_PATTERN, "INT")} AS sent,
           {cast_if_matches("cells[9]", _INTEGER_PATTERN, "INT")} AS blacklisted,
           {cast_if_matches("cells[10]", _INTEGER_PATTERN, "INT")} AS errors,
           {amount("cells[11]")} AS amount, coalesce(cells[12], 'Finalizada') AS status
    FROM scraped WHERE len(cells) >= 11),
judged AS (
    SELECT *, CASE WHEN campaign_id IS NULL THEN 'campaign_id' WHEN registered_at IS NULL THEN 'registered_at'
                   WHEN file_count IS NULL THEN 'file_count' WHEN sent IS NULL THEN 'sent'
                   WHEN blacklisted IS NULL THEN 'blacklisted' WHEN errors IS NULL THEN 'errors'
                   WHEN amount IS NULL THEN 'amount' END AS reject_reason,
           campaign_id IS NULL
             OR row_number() OVER (PARTITION BY run_id, campaign_id ORDER BY page_no, row_no) = 1 AS is_first
    FROM typed),
accepted AS (SELECT * FROM judged WHERE is_first AND reject_reason IS NULL)"""

RUN_STOPS_CTE = """
stops AS (
    SELECT run_id, CAST(page_no AS INT) AS stop_page,
           CASE WHEN fetched_at IS NULL THEN 'missing_page'
                WHEN fresh IS NULL THEN CASE WHEN body IS NULL THEN 'fetch_failed' WHEN expired THEN 'login'
                                             WHEN len(trs) = 0 THEN 'no_rows' ELSE 'nothing_new' END
                WHEN len(trs) < page_size THEN 'short_page' END AS stop_reason
    FROM (SELECT run_id, unnest(range(max(page_no) + 2)) AS page_no FROM portal GROUP BY run_id)
    LEFT JOIN portal USING (run_id, page_no)
    LEFT JOIN (SELECT run_id, page_no, count(*) AS fresh FROM accepted GROUP BY 1, 2) USING (run_id, page_no)
    WHERE stop_reason IS NOT NULL QUALIFY page_no = min(page_no) OVER (PARTITION BY run_id)),
loaded AS (SELECT a.* FROM accepted a JOIN stops USING (run_id) WHERE page_no <= stop_page)"""

RUN_ENDS = f"""
WITH {page_rows_cte("origin IN ('daily', 'backfill')")}, {TYPED_ROWS_CTE}, {RUN_STOPS_CTE}
SELECT *, (SELECT count(*) FROM loaded WHERE loaded.run_id = stops.run_id) AS new_rows FROM stops
"""

EXTRACTED_ROWS = f"WITH {page_rows_cte()} SELECT * FROM scraped WHERE len(cells) >= 11"

PAGE_SUMMARIES = f"""
WITH {page_rows_cte()}
SELECT run_id, page_no, len(trs) AS raw_row_count,
       (SELECT count(*) FROM scraped s
        WHERE s.run_id = p.run_id AND s.page_no = p.page_no AND len(cells) >= 11) AS row_count,
       footers[1] AS footer_1, footers[2] AS footer_2, expired AS session_expired
FROM portal p
"""

FOOTER_DIFFERENCES = rf"""
WITH {page_rows_cte()},
stated AS (
    SELECT run_id, page_no, CAST(sum({amount(r"regexp_extract(footer, '.*(R\$.*)', 1)")}) AS DECIMAL(22,5)) AS total
    FROM (SELECT run_id, page_no, unnest(footers[1:2]) AS footer FROM portal) GROUP BY 1, 2),
amounts AS (SELECT *, {amount("cells[11]")} AS amount FROM scraped WHERE len(cells) >= 11)
SELECT run_id, page_no, total AS footer_amount, CAST(coalesce(sum(amount), 0) AS DECIMAL(22,5)) AS rows_amount,
       count(row_no) - count(amount) AS bad_amounts, CAST(total - rows_amount AS DECIMAL(22,5)) AS difference
FROM stated LEFT JOIN amounts USING (run_id, page_no) WHERE total IS NOT NULL GROUP BY 1, 2, 3
"""

UNCOVERED_DAYS = f"""
WITH {page_rows_cte("origin IN ('daily', 'backfill')")},
good AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY page_no) - 1 = page_no AS unbroken
    FROM portal WHERE http_status = 200 AND body IS NOT NULL AND NOT expired),
due AS (
    SELECT account, unnest(generate_series(min(first_day)::DATE, max(last_day)::DATE, INTERVAL 1 DAY))::DATE AS d
    FROM portal GROUP BY account),
uncovered AS (
    SELECT *, d - CAST(row_number() OVER (PARTITION BY account ORDER BY d) AS INT) AS stretch FROM due
    WHERE NOT EXISTS (SELECT 1 FROM good g WHERE g.account = due.account AND unbroken AND len(trs) < page_size
                      AND d BETWEEN first_day::DATE AND last_day::DATE))
SELECT account, min(d) AS gap_start, max(d) AS gap_end, CAST(count(*) AS INT) AS gap_days
FROM uncovered GROUP BY account, stretch
"""

DEDUPLICATED_ROWS = f"""
WITH {SCRAPED_ROWS_CTE}, {TYPED_ROWS_CTE} SELECT run_id, page_no, row_no, campaign_id, cells FROM judged WHERE is_first
"""

ROWS_WITH_TYPES = f"""
WITH {SCRAPED_ROWS_CTE}, {TYPED_ROWS_CTE}
SELECT run_id, page_no, row_no, campaign_id, {VALUE_COLUMNS}, reject_reason FROM judged WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT run_id, page_no, row_no, reject_reason FROM judged WHERE reject_reason IS NOT NULL
"""

RESOLVED_TYPES = f"""
WITH {SCRAPED_ROWS_CTE}, {TYPED_ROWS_CTE}
SELECT run_id, page_no, row_no, type_name, type_id FROM typed LEFT JOIN {TYPE_IDS_SUBQUERY} USING (type_name)
"""

UNKNOWN_TYPES = f"""
WITH {SCRAPED_ROWS_CTE}, {TYPED_ROWS_CTE},
latest AS (SELECT * FROM accepted QUALIFY run_id = max(run_id) OVER (PARTITION BY campaign_id))
SELECT type_name, count(*) AS campaigns, CAST(sum(amount) AS DECIMAL(22,5)) AS amount,
       (SELECT max(type_id) FROM campaign_types t
        WHERE lower(regexp_replace(t.type_name, '{WHITESPACE_PATTERN}', '', 'g'))
            = lower(regexp_replace(latest.type_name, '{WHITESPACE_PATTERN}', '', 'g'))) AS likely_type_id
FROM latest ANTI JOIN {TYPE_IDS_SUBQUERY} USING (type_name) GROUP BY type_name
"""

LOAD_SUMMARY = f"""
WITH {SCRAPED_ROWS_CTE}, {TYPED_ROWS_CTE}
SELECT ['page', 'run', NULL, 'all'][grouping(run_id, page_no) + 1] AS level, run_id, page_no, count(*) AS rows_seen,
       count(*) FILTER (is_first IS NULL) AS skipped, count(*) FILTER (NOT is_first) AS duplicates,
       count(*) FILTER (is_first AND reject_reason IS NOT NULL) AS rejected,
       count(*) FILTER (is_first AND reject_reason IS NULL) AS accepted
FROM scraped LEFT JOIN judged USING (run_id, page_no, row_no) GROUP BY ROLLUP (run_id, page_no)
"""

EXPORTED_RECORDS = f"""
WITH {page_rows_cte("origin = 'range_csv'")}
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY page_no, row_no) AS line_no,
       cells[1] AS id_campanha, cells[2] AS tipo, cells[3] AS nome, cells[4] AS centro_custo, cells[5] AS cliente,
       cells[6] AS registro, cells[7] AS arquivo, cells[8] AS envios, cells[9] AS blacklist, cells[10] AS erros,
       cells[11] AS valor, coalesce(cells[12], '') AS status
FROM scraped WHERE len(cells) >= 11 AND run_id NOT IN (SELECT run_id FROM portal WHERE body IS NULL OR expired)
"""

DAILY_FILES = f"""
WITH {page_rows_cte("origin = 'daily_csv'")},
runs AS (
    SELECT account, CAST(first_day AS DATE) AS export_day, run_id, bool_or(body IS NULL OR expired) AS failed,
           (SELECT count(*) FROM scraped s WHERE s.run_id = p.run_id AND len(cells) >= 11) AS n
    FROM portal p GROUP BY 1, 2, 3)
SELECT account, export_day, max(run_id) FILTER (NOT failed) AS run_id,
       if(bool_and(failed), NULL, strftime(export_day, 'historico_%Y%m%d.csv')) AS file_name,
       arg_max(n, run_id) FILTER (NOT failed) AS row_count, count(*) FILTER (failed) AS failed_runs
FROM runs GROUP BY 1, 2
"""
