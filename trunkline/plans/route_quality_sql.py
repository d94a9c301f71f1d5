"""DuckDB SQL queries that define the expected output of the route-quality jobs."""

from trunkline.plans.call_traffic_sql import CALLS_CTE

CODE_EXPR = "nullif(regexp_extract(sip_label, '[0-9]{3}'), '') AS code"
COUNTS_CTE = f"""
counts AS (
    SELECT DISTINCT *, {CODE_EXPR}, time_bucket(INTERVAL 20 MINUTE, ts) AS period_start, CAST(ts AS DATE) AS call_day
    FROM sip_counts WHERE calls > 0)"""
ASR_AGGREGATES = """CAST(sum(calls) AS BIGINT) AS total,
    CAST(coalesce(sum(calls) FILTER (code = '200'), 0) AS BIGINT) AS answered, answered / total * 100 AS asr"""

_PERIODS_CTE = f"periods AS (SELECT server, route, period_start, {ASR_AGGREGATES} FROM counts GROUP BY 1, 2, 3)"
_DAYS_CTE = f"days AS (SELECT server, route, call_day, {ASR_AGGREGATES} FROM counts GROUP BY 1, 2, 3)"


def low_asr_query(counts_table: str, group_keys: str) -> str:
    """Build a query for the groups in ``counts_table`` with an ASR below 5%, each with its SIP code summary."""
    return f"""
    SELECT {group_keys}, {ASR_AGGREGATES},
           coalesce(string_agg(printf('%s: %.1f%%', code, calls / everything * 100), ' | ' ORDER BY calls DESC, code),
                    '') AS code_summary
    FROM (SELECT {group_keys}, code, sum(calls) AS calls, sum(sum(calls)) OVER (PARTITION BY {group_keys}) AS everything
          FROM {counts_table} GROUP BY {group_keys}, code)
    GROUP BY {group_keys} HAVING asr < 5"""


PERIOD_ASR = f"WITH {COUNTS_CTE}, {_PERIODS_CTE} SELECT * FROM periods"

LOW_ASR_ROUTES = f"WITH {COUNTS_CTE} SELECT server, route, {ASR_AGGREGATES} FROM counts GROUP BY 1, 2 HAVING asr < 5"

CODE_SHARES = f"""
WITH {COUNTS_CTE},
codes AS (SELECT server, route, code, CAST(sum(calls) AS BIGINT) AS calls FROM counts GROUP BY 1, 2, 3),
totals AS (SELECT server, route, CAST(sum(calls) AS BIGINT) AS total FROM counts GROUP BY 1, 2)
SELECT *, calls / total * 100 AS pct FROM codes JOIN totals USING (server, route) WHERE code IS NOT NULL
"""

DAILY_CODE_SUMMARIES = f"""
WITH {COUNTS_CTE} SELECT * EXCLUDE (answered) FROM ({low_asr_query("counts", "server, route, call_day")})
"""

TRAILING_COUNTS = """
SELECT DISTINCT lookback_minutes, count_id, period_end - to_minutes(lookback_minutes) AS period_start, period_end,
       server, route, sip_label, calls
FROM (SELECT *, unnest([20, 60]) AS lookback_minutes, TIMESTAMP '2026-03-01 00:00:00' AS period_end FROM sip_counts)
WHERE ts >= period_start AND ts < period_end
"""

SERVER_REPORT_ROWS = f"""
WITH {COUNTS_CTE},
latest AS (SELECT * FROM counts WHERE period_start = TIMESTAMP '2026-03-02 10:40:00'),
listed AS (
    SELECT server, list([route, total::VARCHAR, answered::VARCHAR, printf('%.2f%%', asr), code_summary]
                        ORDER BY asr DESC, route) AS report_rows
    FROM ({low_asr_query("latest", "server, route")}) GROUP BY server)
SELECT server, 'Monitor SIP - ' || server || ' - ASR abaixo de 5%' AS subject, coalesce(report_rows, []) AS report_rows
FROM sip_servers LEFT JOIN listed USING (server)
"""

ASR_ROLLUP = f"""
WITH {COUNTS_CTE}, {_DAYS_CTE},
levels AS (SELECT *, unnest(['route', 'server', 'route_name', 'network']) AS level FROM days)
SELECT call_day, level, if(level IN ('route', 'server'), server, NULL) AS server,
       if(level IN ('route', 'route_name'), route, NULL) AS route,
       CAST(sum(total) AS BIGINT) AS total, CAST(sum(answered) AS BIGINT) AS answered,
       sum(answered) / sum(total) * 100 AS asr, count(*) FILTER (levels.asr < 5) AS low_routes
FROM levels GROUP BY 1, 2, 3, 4
"""

DAILY_TRENDS = f"""
WITH {COUNTS_CTE}, {_DAYS_CTE}
SELECT server, route, d.call_day, d.total, d.asr, max(e.asr) FILTER (e.call_day = d.call_day - 1) AS previous_asr,
       sum(e.answered) / sum(e.total) * 100 AS asr_3d,
       CAST(rank() OVER (PARTITION BY server, d.call_day ORDER BY d.asr, d.total DESC, route) AS INT) AS worst_rank
FROM days d JOIN days e USING (server, route)
WHERE e.call_day BETWEEN d.call_day - 2 AND d.call_day GROUP BY 1, 2, 3, 4, 5
"""

ASR_ANOMALIES = f"""
WITH {COUNTS_CTE}, {_PERIODS_CTE},
baselines AS (
    SELECT server, route, (sum(answered) + 1) / (sum(total) + 2) AS p
    FROM periods WHERE period_start < DATE '2026-03-02' GROUP BY 1, 2 HAVING sum(total) >= 100)
SELECT server, route, period_start, total, answered, p * 100 AS baseline_asr,
       (answered - total * p) / sqrt(total * p * (1 - p)) AS z_score
FROM periods JOIN baselines USING (server, route) WHERE period_start >= DATE '2026-03-02' AND z_score < -3
"""

NETWORK_EFFECTIVENESS = f"""
WITH {COUNTS_CTE}, {_DAYS_CTE},
users AS (
    SELECT server, route, call_day,
           CAST(sum(if(code IN ('480', '486', '487', '600', '603'), calls, 0)) AS BIGINT) AS ended_by_users
    FROM counts GROUP BY 1, 2, 3)
SELECT server, route, call_day, total, answered, ended_by_users, asr, (answered + ended_by_users) / total * 100 AS ner,
       if(asr < 5, if(ended_by_users > (total - answered) / 2, 'users', 'network'), NULL) AS low_asr_cause
FROM days JOIN users USING (server, route, call_day)
"""

ASR_RECONCILIATION = f"""
WITH {COUNTS_CTE}, {_DAYS_CTE}, {CALLS_CTE},
recorded AS (
    SELECT server, route, CAST(started_at AS DATE) AS call_day, count(*) AS n,
           count(*) FILTER (sip_code = 200) / count(*) * 100 AS cdr_asr
    FROM calls WHERE server IS NOT NULL AND route IS NOT NULL GROUP BY 1, 2, 3)
SELECT server, route, call_day, coalesce(total, 0) AS counted_total, asr AS counted_asr,
       coalesce(n, 0) AS cdr_total, cdr_asr,
       CASE WHEN total IS NULL OR n IS NULL THEN 'one_sided' WHEN asr < 5 THEN if(cdr_asr < 5, 'both_low', 'counts_low')
            ELSE if(cdr_asr < 5, 'cdr_low', 'healthy') END AS verdict
FROM days FULL JOIN recorded USING (server, route, call_day)
"""

OUTAGE_EPISODES = f"""
WITH {COUNTS_CTE}, {_PERIODS_CTE},
marked AS (
    SELECT *, (lag(asr) OVER w < 5 AND period_start - lag(period_start) OVER w <= INTERVAL 1 HOUR) IS TRUE AS goes_on
    FROM periods WINDOW w AS (PARTITION BY server, route ORDER BY period_start)),
members AS (
    SELECT server, route, period_start, max(if(goes_on, NULL, period_start)) OVER w AS episode_start
    FROM marked WHERE asr < 5 WINDOW w AS (PARTITION BY server, route ORDER BY period_start)),
detailed AS (
    SELECT *, sum(calls) OVER (PARTITION BY server, route, episode_start, code) AS code_calls
    FROM members JOIN counts USING (server, route, period_start))
SELECT * EXCLUDE (asr) FROM (
    SELECT server, route, episode_start, max(period_start) + INTERVAL 20 MINUTE AS episode_end,
           count(DISTINCT period_start) AS periods, {ASR_AGGREGATES},
           first(code ORDER BY code_calls DESC, code) FILTER (code <> '200') AS main_code
    FROM detailed GROUP BY 1, 2, 3)
"""

FAULT_SCOPES = f"""
WITH {COUNTS_CTE}, {_PERIODS_CTE}
SELECT a.server, a.route, a.period_start, a.total, count(b.server) AS peers, count(*) FILTER (b.asr < 5) AS low_peers,
       sum(b.answered) / sum(b.total) * 100 AS peer_asr,
       CASE WHEN peers = 0 THEN 'unknown' WHEN peer_asr < 5 THEN 'carrier' ELSE 'local' END AS fault_scope
FROM periods a LEFT JOIN periods b ON a.route = b.route AND a.period_start = b.period_start AND a.server <> b.server
WHERE a.asr < 5 GROUP BY 1, 2, 3, 4
"""

ALERTS_BY_RULE = f"""
WITH {COUNTS_CTE}, {_PERIODS_CTE},
rules AS (SELECT *, unnest([1, 10, 50]) AS min_calls FROM (SELECT unnest([2, 5, 10, 20]) AS threshold))
SELECT threshold, min_calls, count(total) AS alerts, count(DISTINCT (server, route)) FILTER (total > 0) AS routes,
       count(DISTINCT (server, period_start)) FILTER (total > 0) AS reports,
       CAST(coalesce(sum(total - answered), 0) AS BIGINT) AS unanswered_calls
FROM rules LEFT JOIN periods ON total >= min_calls AND 100 * answered < threshold * total GROUP BY 1, 2
"""

IMPACTED_DEVICES = f"""
WITH {COUNTS_CTE}, {_PERIODS_CTE}, {CALLS_CTE},
marked AS (
    SELECT *, EXISTS (SELECT 1 FROM periods p WHERE asr < 5 AND p.server = c.server AND p.route = c.route
                      AND period_start = time_bucket(INTERVAL 20 MINUTE, started_at)) AS hit
    FROM calls c WHERE device_id IS NOT NULL)
SELECT device_id, count(*) AS attempts, count(*) FILTER (hit) AS hit_calls,
       count(*) FILTER (hit AND sip_code IS DISTINCT FROM 200) AS hit_unanswered,
       count(DISTINCT (server, route)) FILTER (hit) AS hit_routes,
       min(started_at) FILTER (hit) AS first_hit_at, max(started_at) FILTER (hit) AS last_hit_at
FROM marked GROUP BY device_id HAVING bool_or(hit)
"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE {COUNTS_CTE},
pairs AS (SELECT DISTINCT server, route_id, route FROM sip_counts),
reach AS (
    SELECT server, route, route AS other FROM pairs
    UNION
    SELECT r.server, r.route, b.route FROM reach r JOIN pairs a ON a.server = r.server AND a.route = r.other
    JOIN pairs b ON b.server = a.server AND b.route_id = a.route_id),
names AS (SELECT server, route, min(other) AS group_name FROM reach GROUP BY 1, 2),
totals AS (SELECT server, route_id, route, {ASR_AGGREGATES} FROM counts GROUP BY 1, 2, 3)
SELECT server, route_id, route, group_name, count(*) OVER w AS group_size,
       CAST(coalesce(sum(total) OVER w, 0) AS BIGINT) AS group_total,
       CAST(coalesce(sum(answered) OVER w, 0) AS BIGINT) AS group_answered
FROM pairs JOIN names USING (server, route) LEFT JOIN totals USING (server, route_id, route)
WINDOW w AS (PARTITION BY server, group_name)
"""
