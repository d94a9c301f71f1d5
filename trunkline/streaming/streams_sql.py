"""DuckDB reference queries for the expected output of each stream once all input has been processed."""

from trunkline.plans.call_traffic_sql import CALLS_CTE
from trunkline.plans.campaign_loads_sql import MERGED_HISTORY, batch
from trunkline.plans.campaign_scrapes_sql import (
    RUN_STOPS_CTE,
    SCRAPED_ROWS_CTE,
    TYPED_ROWS_CTE,
    page_rows_cte,
)
from trunkline.plans.route_monitor_sql import (
    POINTS_CTE,
    ROUTES_CTE,
    SCHEDULED_POLLS_CTE,
)
from trunkline.plans.route_quality_sql import COUNTS_CTE, ASR_AGGREGATES

_ON_TIME_COUNTS_CTE = f"{COUNTS_CTE}, timely AS (SELECT * FROM counts WHERE collected_at <= period_start + INTERVAL 30 MINUTE)"

LOW_ASR_WINDOWS = f"""
WITH {_ON_TIME_COUNTS_CTE}
SELECT period_start AS window_start, period_start + INTERVAL 20 MINUTE AS window_end, server, route, {ASR_AGGREGATES}
FROM timely GROUP BY 1, 2, 3, 4 HAVING asr < 5
"""

CLOSED_LOW_ASR_WINDOWS = LOW_ASR_WINDOWS.replace(
    "FROM timely", "FROM timely WHERE period_start <= collected_at"
)

SLIDING_HOUR_ASR = f"""
WITH {_ON_TIME_COUNTS_CTE}
SELECT server, period_start - to_minutes(back) AS window_start, period_start + to_minutes(60 - back) AS window_end,
       {ASR_AGGREGATES}, count(DISTINCT route) AS routes
FROM (SELECT *, unnest([0, 20, 40]) AS back FROM timely) GROUP BY 1, 2, 3
"""

ALERT_TRANSITIONS = f"""
WITH RECURSIVE {_ON_TIME_COUNTS_CTE},
periods AS (
    SELECT *, row_number() OVER (PARTITION BY server, route ORDER BY period_start) AS n
    FROM (SELECT server, route, period_start, {ASR_AGGREGATES} FROM timely GROUP BY 1, 2, 3)),
states AS (
    SELECT DISTINCT server, route, 0::BIGINT AS n, false AS is_open, 0 AS good_run, NULL::VARCHAR AS transition
    FROM periods
    UNION ALL
    SELECT p.server, p.route, p.n, asr < 5 OR (is_open AND good_run = 0), if(asr < 5, 0, good_run + 1),
           CASE WHEN NOT is_open AND asr < 5 THEN 'opened' WHEN is_open AND asr >= 5 AND good_run = 1 THEN 'closed' END
    FROM states s JOIN periods p ON p.server = s.server AND p.route = s.route AND p.n = s.n + 1)
SELECT server, route, period_start, transition, asr FROM states JOIN periods USING (server, route, n)
WHERE transition IS NOT NULL
"""

SCHEDULED_COUNTS = f"""
WITH {ROUTES_CTE}, {POINTS_CTE}, {SCHEDULED_POLLS_CTE}
SELECT server, period_start, route, sip_label, CAST(sum(calls) AS BIGINT) AS calls
FROM scheduled JOIN routes USING (poll_id) JOIN points USING (poll_id, route_id) GROUP BY 1, 2, 3, 4
"""

HOURLY_TRAFFIC = f"""
WITH {CALLS_CTE}
SELECT server, date_trunc('hour', started_at) AS hour_start, count(*) AS attempts,
       count(*) FILTER (sip_code = 200) AS answered,
       CAST(coalesce(sum(duration_s) FILTER (sip_code = 200 AND duration_s > 0), 0) AS BIGINT) AS talk_seconds,
       CAST(coalesce(sum(charge), 0) AS DECIMAL(22,5)) AS charge,
       count(*) FILTER (stored_at > date_trunc('hour', started_at) + INTERVAL 70 MINUTE) AS late_calls
FROM calls GROUP BY 1, 2
"""

HISTORY_AFTER_ALL_RUNS = f"""
WITH {page_rows_cte("origin IN ('daily', 'backfill')")}, {TYPED_ROWS_CTE}, {RUN_STOPS_CTE}, {batch("loaded")} {MERGED_HISTORY}
"""

DAILY_SPEND = f"""
WITH {SCRAPED_ROWS_CTE}, {TYPED_ROWS_CTE}, {batch("accepted")}
SELECT client, CAST(registered_at AS DATE) AS registered_day, count(*) AS campaigns,
       CAST(sum(sent) AS BIGINT) AS sent, CAST(sum(amount) AS DECIMAL(22,5)) AS amount
FROM batch GROUP BY 1, 2
"""
