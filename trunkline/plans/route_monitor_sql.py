"""DuckDB reference queries that define the expected output of the route monitor jobs."""

from trunkline.plans.route_quality_sql import CODE_EXPR, low_asr_query
from trunkline.plans.text_sql import WHITESPACE_PATTERN, decoded, strip_whitespace


def _unnest_matches(
    text_expr: str,
    pattern: str,
    position_alias: str,
    group1_alias: str,
    group2_alias: str,
) -> str:
    """Build a select list that yields one row per regex match, with its 1-based position and two capture groups."""
    group_exprs = [
        f"regexp_extract_all({text_expr}, '{pattern}', {group})" for group in (1, 2)
    ]
    return (
        f"generate_subscripts({group_exprs[0]}, 1) AS {position_alias},"
        f" unnest({group_exprs[0]}) AS {group1_alias}, unnest({group_exprs[1]}) AS {group2_alias}"
    )


_OPTION_MATCHES = _unnest_matches(
    "body", r'<option value="(\d+)".*?>(.*?)</option>', "place", "route_id", "name"
)
_POINT_MATCHES = _unnest_matches(
    "body",
    rf"name:{WHITESPACE_PATTERN}*''([^'']+)''{WHITESPACE_PATTERN}*,{WHITESPACE_PATTERN}*y:{WHITESPACE_PATTERN}*(\d+)",
    "place",
    "label",
    "y",
)

ROUTES_CTE = f"""
routes AS (
    SELECT poll_id, CAST(row_number() OVER (PARTITION BY poll_id ORDER BY place) - 1 AS INT) AS pos, server,
           route_id, {strip_whitespace("name")} AS route
    FROM (SELECT poll_id, server, {_OPTION_MATCHES} FROM sip_polls WHERE http_status = 200) WHERE route_id <> '0')"""

POINTS_CTE = f"""
charts AS (SELECT DISTINCT * FROM sip_pages),
points AS (
    SELECT poll_id, route_id,
           CAST(row_number() OVER (PARTITION BY poll_id, route_id ORDER BY place) - 1 AS INT) AS point_no,
           {decoded("label")} AS sip_label, CAST(y AS BIGINT) AS calls, fetched_at AS collected_at
    FROM (SELECT poll_id, route_id, fetched_at, {_POINT_MATCHES} FROM charts WHERE NOT contains(body, 'Nenhum registro'))
    WHERE calls > 0)"""

_MONITOR_POLLS_CTE = (
    "monitored AS (SELECT * FROM sip_polls WHERE origin IN ('cron', 'manual'))"
)

LISTED_ROUTES = f"WITH {ROUTES_CTE} SELECT * FROM routes"

CHART_POINTS = f"WITH {POINTS_CTE} SELECT * FROM points"

SCHEDULED_POLLS_CTE = """
scheduled AS (
    SELECT poll_id, period_start FROM sip_polls WHERE origin = 'cron' AND http_status = 200
    QUALIFY row_number() OVER (PARTITION BY server, period_start ORDER BY started_at, poll_id) = 1)"""

NEW_COUNTS = f"""
WITH {ROUTES_CTE}, {POINTS_CTE}, {SCHEDULED_POLLS_CTE}
SELECT server, route_id, route, sip_label, calls, ts, collected_at, poll_id, pos, point_no
FROM scheduled s (poll_id, ts) JOIN routes USING (poll_id) JOIN points USING (poll_id, route_id)
ANTI JOIN sip_counts USING (server, route_id, ts)
"""

ROUTE_OUTCOMES = f"""
WITH {ROUTES_CTE}, {POINTS_CTE}, {_MONITOR_POLLS_CTE}
SELECT poll_id, pos, server, route_id,
       CASE WHEN fetched_at IS NULL THEN 'missing' WHEN body IS NULL THEN 'failed'
            WHEN contains(body, 'Nenhum registro') THEN 'no_data' ELSE 'fetched' END AS outcome, fetch_error
FROM routes SEMI JOIN monitored USING (poll_id) SEMI JOIN sip_servers USING (server)
LEFT JOIN charts USING (poll_id, route_id)
"""

POLL_STATUSES = f"""
WITH {ROUTES_CTE}, {POINTS_CTE}, {_MONITOR_POLLS_CTE},
tallies AS (
    SELECT server, poll_id, http_status, (SELECT count(*) FROM routes r WHERE r.poll_id = m.poll_id) AS routes,
           (SELECT count(*) FROM routes r LEFT JOIN charts c USING (poll_id, route_id)
            WHERE r.poll_id = m.poll_id AND c.body IS NULL) AS failed_routes,
           (SELECT CAST(coalesce(sum(calls), 0) AS BIGINT) FROM routes r JOIN points USING (poll_id, route_id)
            WHERE r.poll_id = m.poll_id) AS calls
    FROM sip_servers LEFT JOIN monitored m USING (server))
SELECT server, poll_id,
       CASE WHEN poll_id IS NULL THEN 'not_polled' WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN calls > 0 THEN 'data' ELSE 'empty' END AS status, routes, failed_routes, calls
FROM tallies
"""

MONITOR_FINDINGS = f"""
WITH {ROUTES_CTE}, {POINTS_CTE}, {_MONITOR_POLLS_CTE},
coded AS (SELECT poll_id, route, calls, {CODE_EXPR} FROM routes JOIN points USING (poll_id, route_id))
SELECT poll_id, server, route, total, answered, asr, code_summary
FROM monitored LEFT JOIN ({low_asr_query("coded", "poll_id, route")}) USING (poll_id) WHERE http_status = 200
"""

_SELECT_HTML_EXPR = (
    """regexp_extract(body, '(?s)<select[^>]* id="txtRota".*?</select>')"""
)
_EXPORT_OPTION_MATCHES = _unnest_matches(
    _SELECT_HTML_EXPR,
    '(?s)<option[^>]* value="([^"]+)"[^>]*>(.*?)</option>',
    "pos",
    "route_id",
    "name",
)
_EXPORT_POINT_MATCHES = _unnest_matches(
    "body", r"name:''([^'']+)'', y:(\d+)", "place", "label", "y"
)

HOURLY_EXPORT_LINES = f"""
WITH options AS (SELECT poll_id, {_EXPORT_OPTION_MATCHES} FROM sip_polls WHERE origin = 'browser' AND http_status = 200),
pairs AS (SELECT poll_id, route_id, {_EXPORT_POINT_MATCHES} FROM (SELECT DISTINCT * FROM sip_pages))
SELECT poll_id, row_number() OVER (PARTITION BY poll_id ORDER BY pos, place) AS line_no,
       {strip_whitespace(decoded("name"))} AS rota, label AS sip_code, CAST(y AS BIGINT) AS quantidade
FROM options JOIN pairs USING (poll_id, route_id)
"""

ROUTE_LIST_CHANGES = f"""
WITH {ROUTES_CTE},
names AS (SELECT poll_id, route_id, arg_min(route, pos) AS route FROM routes GROUP BY 1, 2),
steps AS (
    SELECT poll_id, server, started_at, lag(poll_id) OVER (PARTITION BY server ORDER BY started_at, poll_id) AS prior
    FROM sip_polls SEMI JOIN names USING (poll_id) QUALIFY prior IS NOT NULL),
olds AS (SELECT s.poll_id, route_id, route AS old_route FROM steps s JOIN names n ON n.poll_id = s.prior)
SELECT poll_id, route_id, server, started_at AS changed_at,
       CASE WHEN old_route IS NULL THEN 'added' WHEN route IS NULL THEN 'removed' ELSE 'renamed' END AS change_kind,
       old_route, route AS new_route
FROM olds FULL JOIN names USING (poll_id, route_id) JOIN steps USING (poll_id)
WHERE old_route IS DISTINCT FROM route
"""

POLL_COVERAGE = f"""
WITH {_MONITOR_POLLS_CTE},
watches AS (SELECT * FROM monitored WHERE http_status = 200 AND period_start < period_end),
marks AS (
    SELECT server, unnest([period_start, period_end]) AS mark FROM watches
    UNION
    SELECT server, unnest((SELECT [min(period_start), max(period_end)] FROM sip_polls)) FROM sip_servers),
stretches AS (
    SELECT server, epoch(lead(mark) OVER (PARTITION BY server ORDER BY mark) - mark) / 60 AS length,
           (SELECT count(*) FROM watches w
            WHERE w.server = m.server AND period_start <= mark AND mark < period_end) AS depth
    FROM marks m)
SELECT server, (SELECT count(*) FROM monitored p WHERE p.server = s.server) AS polls,
       (SELECT count(*) FROM monitored p
        WHERE p.server = s.server AND http_status IS DISTINCT FROM 200) AS failed_polls,
       coalesce(sum(length) FILTER (depth >= 1), 0) AS covered_minutes,
       coalesce(sum(length) FILTER (depth >= 2), 0) AS overlap_minutes,
       coalesce(max(length) FILTER (depth = 0), 0) AS longest_gap_minutes
FROM stretches s SEMI JOIN sip_servers USING (server) GROUP BY server
"""
