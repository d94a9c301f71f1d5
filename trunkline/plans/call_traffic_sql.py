"""DuckDB reference queries for the call traffic jobs."""

CALLS_CTE = "calls AS (SELECT DISTINCT * FROM call_records)"

_ANSWERED_CALLS_CTE = """
talks AS (
    SELECT *, started_at + to_seconds(duration_s) AS ended_at FROM calls WHERE sip_code = 200 AND duration_s > 0)"""

DEVICE_STATEMENTS = f"""
WITH {CALLS_CTE},
days AS (
    SELECT device_id, CAST(started_at AS DATE) AS call_day, count(*) AS attempts,
           count(*) FILTER (sip_code = 200) AS answered, answered / attempts * 100 AS asr,
           CAST(coalesce(sum(duration_s) FILTER (sip_code = 200 AND duration_s > 0), 0) AS BIGINT) AS talk_seconds,
           avg(duration_s) FILTER (sip_code = 200 AND duration_s > 0) AS mean_talk_s,
           CAST(coalesce(sum(charge), 0) AS DECIMAL(22,5)) AS charge
    FROM calls GROUP BY 1, 2)
SELECT *, CAST(sum(charge) OVER w AS DECIMAL(22,5)) AS month_to_date_charge
FROM days WINDOW w AS (PARTITION BY device_id, date_trunc('month', call_day) ORDER BY call_day)
"""

PEAK_CHANNELS = f"""
WITH {CALLS_CTE}, {_ANSWERED_CALLS_CTE},
events AS (
    SELECT device_id, started_at AS moment, 1 AS step FROM talks UNION ALL SELECT device_id, ended_at, -1 FROM talks),
levels AS (SELECT *, sum(step) OVER (PARTITION BY device_id ORDER BY moment) AS busy FROM events)
SELECT device_id, count(*) AS answered_calls, CAST(max(busy) AS BIGINT) AS peak_channels,
       first(moment ORDER BY busy DESC, moment) AS peak_at
FROM levels WHERE step = 1 AND device_id IS NOT NULL GROUP BY device_id
"""

BUSY_HOURS = f"""
WITH {CALLS_CTE}, {_ANSWERED_CALLS_CTE},
pieces AS (SELECT *, unnest(range(date_trunc('hour', started_at), ended_at, INTERVAL 1 HOUR)) AS h FROM talks),
loads AS (
    SELECT server, route, h,
           sum(epoch_us(least(ended_at, h + INTERVAL 1 HOUR)) - epoch_us(greatest(started_at, h))) / 1e6 AS secs
    FROM pieces WHERE server IS NOT NULL AND route IS NOT NULL GROUP BY ALL)
SELECT server, route, CAST(h AS DATE) AS traffic_day, first(h ORDER BY secs DESC, h) AS busy_hour,
       max(secs) / 3600 AS erlangs, sum(secs) AS day_seconds
FROM loads GROUP BY ALL
"""

REDIAL_BURSTS = f"""
WITH {CALLS_CTE},
marked AS (
    SELECT *, started_at - lag(started_at) OVER (PARTITION BY device_id, callee ORDER BY started_at) AS pause
    FROM calls WHERE device_id IS NOT NULL AND callee IS NOT NULL AND prior_call_id IS NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 300 SECOND) OVER w AS burst
    FROM marked WINDOW w AS (PARTITION BY device_id, callee ORDER BY started_at))
SELECT device_id, callee, min(started_at) AS first_at, max(started_at) AS last_at, count(*) AS attempts,
       count(*) FILTER (sip_code = 200) AS answered
FROM numbered GROUP BY device_id, callee, burst HAVING count(*) >= 3
"""

FAILOVER_CHAINS = f"""
WITH RECURSIVE {CALLS_CTE},
chain AS (
    SELECT call_id AS root_call_id, call_id, 0 AS steps FROM calls c
    WHERE NOT EXISTS (SELECT 1 FROM calls p WHERE p.call_id = c.prior_call_id)
    UNION ALL
    SELECT root_call_id, c.call_id, steps + 1 FROM chain JOIN calls c ON c.prior_call_id = chain.call_id)
SELECT root_call_id, count(*) AS attempts, max(steps) AS depth, count(DISTINCT route) AS routes_tried,
       coalesce(bool_or(sip_code = 200), false) AS was_answered, max(started_at) AS last_attempt_at
FROM chain JOIN calls USING (call_id) GROUP BY root_call_id HAVING count(*) > 1
"""

FAILOVER_PAIRS = f"""
WITH {CALLS_CTE}
SELECT p.server, p.route AS from_route, c.route AS to_route, count(*) AS attempts,
       count(*) FILTER (c.sip_code = 200) AS answered, answered / attempts * 100 AS asr
FROM calls c JOIN calls p ON c.prior_call_id = p.call_id GROUP BY 1, 2, 3
"""

EXACT_DISTINCT_CALLEES = f"""
WITH {CALLS_CTE}
SELECT ['device_day', 'device', NULL, 'all'][grouping(device_id, call_day) + 1] AS level, device_id, call_day,
       count(*) AS attempts, count(DISTINCT callee) AS distinct_callees
FROM (SELECT *, CAST(started_at AS DATE) AS call_day FROM calls)
WHERE device_id IS NOT NULL AND callee IS NOT NULL GROUP BY ROLLUP (device_id, call_day)
"""

TALK_TIME_QUANTILES = f"""
WITH {CALLS_CTE},
sorted AS (
    SELECT route, count(*) AS n, list(duration_s ORDER BY duration_s) AS d
    FROM calls WHERE route IS NOT NULL AND sip_code = 200 AND duration_s >= 0 GROUP BY route)
SELECT route, n AS answered_calls, d[(50 * n + 99) // 100] AS p50_s, d[(90 * n + 99) // 100] AS p90_s,
       d[(99 * n + 99) // 100] AS p99_s, d[n] AS max_s
FROM sorted
"""

FREQUENT_CALLEES = f"""
WITH {CALLS_CTE}
SELECT callee, count(*) AS estimated_attempts, CAST(sum(count(*)) OVER () AS BIGINT) AS all_attempts
FROM calls WHERE callee IS NOT NULL GROUP BY callee
QUALIFY estimated_attempts * 1000 >= all_attempts
"""
