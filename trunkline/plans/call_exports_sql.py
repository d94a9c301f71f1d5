"""DuckDB reference queries for the call export jobs."""

from trunkline.plans.text_sql import DECIMAL_PATTERN, cast_if_matches

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"

_RANGES_CTE = f"""
typed_requests AS (
    SELECT request_id, nullif(device_id, 0) AS device_filter, length(time_end) = 5 AS whole_minute,
           {cast_if_matches("date_ini", _DATE_PATTERN, "DATE")} AS d0, {cast_if_matches("date_end", _DATE_PATTERN, "DATE")} AS d1,
           {cast_if_matches("coalesce(nullif(time_ini, ''), '00:00')", _TIME_PATTERN + "(:[0-5][0-9])?", "TIME")} AS t0,
           {cast_if_matches("coalesce(nullif(time_end, ''), '23:59:59')", _TIME_PATTERN + "(:[0-5][0-9])?", "TIME")} AS t1
    FROM cdr_requests),
ranges AS (
    SELECT request_id, device_filter, d0 + t0 AS first,
           d1 + t1 + if(whole_minute, INTERVAL 1 MINUTE, INTERVAL 1 SECOND) AS beyond,
           CASE WHEN d0 IS NULL THEN 'date_ini' WHEN d1 IS NULL THEN 'date_end' WHEN t0 IS NULL THEN 'time_ini'
                WHEN t1 IS NULL THEN 'time_end' WHEN beyond <= first THEN 'empty_range' END AS problem
    FROM typed_requests)"""

_PAGES_CTE = """
bodies AS (SELECT DISTINCT * EXCLUDE (body), if(json_valid(body), body, NULL) AS doc FROM cdr_pages),
opened AS (
    SELECT *, coalesce(json_extract(doc, '$.data[*]'), []) AS records,
           TRY_CAST(doc ->> 'total_records' AS BIGINT) AS total_records,
           (page_no + 1) * CAST(page_size AS BIGINT) >= coalesce(total_records, 0) AS is_last,
           CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT'
                  OR json_type(doc, 'error') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                  OR json_type(doc, 'total_records') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                  OR json_type(doc, 'reason') NOT IN ('NULL', 'VARCHAR')
                  OR json_type(doc, 'data') NOT IN ('NULL', 'ARRAY')
                  OR len(list_filter(records, lambda r: json_type(r) IS DISTINCT FROM 'OBJECT')) > 0 THEN 'malformed'
                WHEN (doc ->> 'error') IS DISTINCT FROM '0' THEN 'api' END AS failure
    FROM bodies),
sound AS (SELECT * FROM opened WHERE failure IS NULL),
recs AS (
    SELECT request_id, page_no, fetched_at, CAST(generate_subscripts(records, 1) - 1 AS INT) AS row_no,
           unnest(records) AS rec
    FROM sound)"""

_PAGINATION_CTE = """
walk AS (
    SELECT w.request_id, CAST(w.page_no AS INT) AS page_no, o.page_no IS NULL AS missing,
           o.* EXCLUDE (request_id, page_no)
    FROM (SELECT request_id, unnest(range(max(page_no) + 2)) AS page_no FROM opened GROUP BY 1) w
    LEFT JOIN opened o ON w.request_id = o.request_id AND w.page_no = o.page_no)"""

VALIDATED_REQUESTS = f"""
WITH {_RANGES_CTE}
SELECT request_id, if(problem IS NULL, first, NULL) AS range_start, if(problem IS NULL, beyond, NULL) AS range_end,
       device_filter, problem
FROM ranges
"""

REQUEST_SIZES = f"""
WITH {_RANGES_CTE},
calls AS (SELECT DISTINCT * FROM call_records),
matches AS (
    SELECT request_id, c.* FROM ranges JOIN calls c ON started_at >= first AND started_at < beyond
    WHERE device_filter IS NULL
    UNION ALL
    SELECT request_id, c.* FROM ranges JOIN calls c ON device_id = device_filter
    WHERE started_at >= first AND started_at < beyond)
SELECT request_id, count(call_id) AS call_count,
       CAST(coalesce(sum(duration_s) FILTER (duration_s > 0), 0) AS BIGINT) AS talk_seconds,
       CAST(coalesce(sum(charge), 0) AS DECIMAL(22,5)) AS charge
FROM ranges LEFT JOIN matches USING (request_id)
WHERE coalesce(problem, 'empty_range') = 'empty_range'
GROUP BY request_id
"""

SCANNED_PAGES = f"""
WITH {_PAGES_CTE}, {_PAGINATION_CTE}
SELECT request_id, page_no, CAST(if(missing OR failure IS NOT NULL, NULL, len(records)) AS INT) AS record_count,
       CASE WHEN missing THEN 'missing_page' WHEN failure IS NOT NULL THEN 'failed'
            WHEN len(records) = 0 THEN 'empty' WHEN is_last THEN 'total_reached' END AS stop_reason
FROM walk SEMI JOIN cdr_requests USING (request_id)
QUALIFY page_no <= min(if(stop_reason IS NULL, NULL, page_no)) OVER (PARTITION BY request_id)
"""

PAGE_RECORDS = f"""
WITH {_PAGES_CTE}
SELECT request_id, page_no, row_no, json_keys(rec) AS field_names, json_extract_string(rec, '$.*') AS field_values
FROM recs
"""

CSV_LINES = rf"""
WITH {_PAGES_CTE},
numbered AS (
    SELECT request_id, rec, row_number() OVER w AS line_no, json_keys(first(rec) OVER w) AS header
    FROM recs WINDOW w AS (PARTITION BY request_id ORDER BY page_no, row_no)),
accepted AS (
    SELECT * FROM numbered QUALIFY bool_and(list_has_all(header, json_keys(rec))) OVER (PARTITION BY request_id)),
lines AS (
    SELECT request_id, 0 AS line_no, header AS fields FROM accepted WHERE line_no = 1
    UNION ALL
    SELECT request_id, line_no, list_transform(header, lambda k: coalesce(rec ->> ('/' || k), '')) FROM accepted)
SELECT request_id, line_no, array_to_string(list_transform(fields, lambda f:
           if(regexp_matches(f, '[,"\r\n]') OR fields = [''], '"' || replace(f, '"', '""') || '"', f)), ',') AS csv_line
FROM lines
"""

EXPORT_OUTCOMES = f"""
WITH {_PAGES_CTE}, {_PAGINATION_CTE},
headed AS (
    SELECT *, coalesce(json_keys(first(records[1]) OVER w), []) AS keys, sum(len(records)) OVER w AS so_far
    FROM walk WINDOW w AS (PARTITION BY request_id ORDER BY page_no)),
stops AS (
    SELECT *, CASE WHEN missing THEN 'missing_page' WHEN failure IS NOT NULL THEN failure
                   WHEN len(list_filter(records, lambda r: NOT list_has_all(keys, json_keys(r)))) > 0 THEN 'extra_key'
                   WHEN len(records) = 0 OR is_last THEN 'ok' END AS stop
    FROM headed WHERE stop IS NOT NULL
    QUALIFY page_no = min(page_no) OVER (PARTITION BY request_id))
SELECT request_id, CASE WHEN stop IS NULL THEN 'PENDING' WHEN stop = 'ok' THEN 'SUCCESS' ELSE 'FAILURE' END AS status,
       nullif(stop, 'ok') AS failure, CAST(if(stop = 'ok', so_far, NULL) AS BIGINT) AS record_count,
       if(stop = 'ok', keys, NULL) AS header,
       if(stop = 'ok', strftime(requested_at, 'cdr_%Y%m%d_%H%M%S.zip'), NULL) AS archive_name
FROM cdr_requests LEFT JOIN stops USING (request_id)
"""

CALLS_IN_PERIOD = """
SELECT call_id, started_at, device_id, nullif(server, '') AS server, nullif(route, '') AS route,
       nullif(caller, '') AS caller, nullif(callee, '') AS callee, sip_code, duration_s, charge,
       nullif(extra, '') AS extra
FROM call_records
WHERE started_at >= TIMESTAMP '2026-02-27 08:30:00' AND started_at < TIMESTAMP '2026-03-01 18:01:00'
"""

EXPORT_COMPLETENESS = f"""
WITH {_PAGES_CTE},
tallies AS (
    SELECT request_id, total_records AS announced,
           (SELECT count(*) FROM recs r WHERE r.request_id = s.request_id) AS delivered,
           (SELECT count(rec ->> 'call_id') - count(DISTINCT rec ->> 'call_id')
            FROM recs r WHERE r.request_id = s.request_id) AS repeated,
           CAST(ceil(greatest(total_records, 0) / page_size) AS BIGINT)
             - (SELECT count(*) FROM sound o
                WHERE o.request_id = s.request_id AND o.page_no * s.page_size < s.total_records) AS missing_pages
    FROM sound s WHERE page_no = 0)
SELECT *, delivered IS NOT DISTINCT FROM announced AND repeated = 0 AND missing_pages = 0 AS is_complete FROM tallies
"""

FIELD_PROFILES = f"""
WITH {_PAGES_CTE},
dated AS (SELECT CAST(fetched_at AS DATE) AS fetch_day, rec, count(*) OVER (PARTITION BY fetch_day) AS n FROM recs),
fields AS (SELECT fetch_day, n, unnest(json_keys(rec)) AS field_name, unnest(json_type(rec, '$.*')) AS kind FROM dated)
SELECT fetch_day, field_name, n AS records, count(*) AS present,
       count(*) FILTER (kind = 'NULL') AS null_values, count(*) FILTER (kind = 'VARCHAR') AS string_values,
       count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_values,
       count(*) FILTER (kind IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS other_values
FROM fields GROUP BY ALL
"""

LATEST_CALLS = f"""
WITH {_PAGES_CTE},
typed AS (
    SELECT {cast_if_matches("rec ->> 'call_id'", "-?[0-9]+", "BIGINT")} AS call_id,
           {cast_if_matches("rec ->> 'started_at'", f"{_DATE_PATTERN} {_TIME_PATTERN}:[0-5][0-9]", "TIMESTAMP")} AS started_at,
           {cast_if_matches("rec ->> 'device_id'", "-?[0-9]+", "BIGINT")} AS device_id,
           rec ->> 'caller' AS caller, rec ->> 'callee' AS callee,
           {cast_if_matches("rec ->> 'sip_code'", "-?[0-9]+", "INT")} AS sip_code,
           {cast_if_matches("rec ->> 'duration_s'", "-?[0-9]+", "INT")} AS duration_s,
           {cast_if_matches("rec ->> 'charge'", DECIMAL_PATTERN, "DECIMAL(12,5)")} AS charge,
           (fetched_at, request_id, page_no, row_no) AS version
    FROM recs)
SELECT * EXCLUDE (version), count(*) OVER (PARTITION BY call_id) AS times_seen
FROM typed WHERE call_id IS NOT NULL AND started_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY version DESC) = 1
"""
