"""DuckDB reference queries for the campaign history reports."""

from trunkline.plans.campaign_loads_sql import batch
from trunkline.plans.campaign_scrapes_sql import (
    SCRAPED_ROWS_CTE,
    TYPED_ROWS_CTE,
    VALUE_COLUMNS,
)
from trunkline.plans.text_sql import strip_whitespace

NEWEST_CAMPAIGNS = """
SELECT CAST(row_number() OVER (ORDER BY registered_at DESC NULLS LAST, campaign_id DESC) AS INT) AS list_position, *
FROM campaign_history QUALIFY list_position <= 100
"""

CAMPAIGNS_FOR_DAY = """
SELECT *, '2026-02-28T00:00 -> 2026-02-28T23:59' AS period_label
FROM campaign_history WHERE CAST(registered_at AS DATE) = DATE '2026-02-28'
"""

CLIENT_BILLS = """
WITH levels AS (
    SELECT *, unnest(['cost_center', 'client', 'month']) AS level FROM campaign_history WHERE registered_at IS NOT NULL)
SELECT CAST(date_trunc('month', registered_at) AS DATE) AS billing_month, level,
       if(level = 'month', NULL, client) AS client, if(level = 'cost_center', cost_center, NULL) AS cost_center,
       count(*) AS campaigns, CAST(coalesce(sum(sent), 0) AS BIGINT) AS sent,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22,5)) AS amount,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) / nullif(sum(sent), 0) AS unit_price
FROM levels GROUP BY 1, 2, 3, 4
"""

TOP_CLIENTS = """
WITH spend AS (
    SELECT CAST(date_trunc('month', registered_at) AS DATE) AS billing_month, client,
           CAST(sum(amount) AS DECIMAL(22,5)) AS amount
    FROM campaign_history WHERE client IS NOT NULL AND registered_at IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2),
ranked AS (
    SELECT billing_month, client, CAST(rank() OVER (w ORDER BY amount DESC, client) AS INT) AS client_rank, amount,
           amount::DOUBLE / nullif(sum(amount) OVER w, 0)::DOUBLE * 100 AS share_pct
    FROM spend WINDOW w AS (PARTITION BY billing_month))
SELECT a.*, b.client_rank AS previous_rank
FROM ranked a LEFT JOIN ranked b ON a.client = b.client AND a.billing_month = b.billing_month + INTERVAL 1 MONTH
WHERE a.client_rank <= 10
"""

WEEKLY_DELIVERY_RATES = f"""
SELECT CAST(date_trunc('week', registered_at) AS DATE) AS week_start, type_id, {strip_whitespace("type_name")} AS type_name,
       count(*) AS campaigns, CAST(sum(file_count) AS BIGINT) AS recipients,
       sum(sent) / nullif(recipients, 0) * 100 AS sent_pct,
       sum(blacklisted) / nullif(recipients, 0) * 100 AS blacklisted_pct,
       sum(errors) / nullif(recipients, 0) * 100 AS error_pct
FROM campaign_history LEFT JOIN campaign_types USING (type_id)
WHERE COLUMNS(['registered_at', 'file_count', 'sent', 'blacklisted', 'errors']) IS NOT NULL GROUP BY 1, 2, 3
"""

PRICE_OUTLIERS = """
WITH prices AS (
    SELECT campaign_id, type_id, amount::DOUBLE / sent AS unit_price
    FROM campaign_history WHERE type_id IS NOT NULL AND amount IS NOT NULL AND sent > 0),
usual AS (
    SELECT type_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS usual_price FROM prices GROUP BY 1)
SELECT campaign_id, type_id, unit_price, usual_price FROM prices JOIN usual USING (type_id)
WHERE usual_price > 0 AND (unit_price > 3 * usual_price OR unit_price < usual_price / 3)
"""

AUDIT_FINDINGS = """
WITH checked AS (
    SELECT campaign_id, unnest([
        if(client IS NULL OR registered_at IS NULL OR surplus IS NULL OR amount IS NULL OR status IS NULL,
           'missing_value', NULL),
        if((type_id IN (SELECT type_id FROM campaign_types)) IS NOT TRUE, 'unknown_type', NULL),
        if(least(file_count, sent, blacklisted, errors) < 0 OR amount < 0, 'negative_value', NULL),
        if(surplus > 0, 'over_delivered', NULL),
        if(surplus < 0 AND status IS DISTINCT FROM 'Cancelada', 'unfinished', NULL)]) AS finding, client
    FROM (SELECT *, sent::BIGINT + blacklisted + errors - file_count AS surplus FROM campaign_history))
SELECT * FROM checked WHERE finding IS NOT NULL
"""

_COLUMN_DIFFS = ", ".join(
    f"if(b.{c} IS DISTINCT FROM h.{c}, '{c}', NULL)"
    for c in VALUE_COLUMNS.split(", ")[1:]
)

STALE_CAMPAIGNS = f"""
WITH {SCRAPED_ROWS_CTE}, {TYPED_ROWS_CTE}, {batch("accepted")}
SELECT b.campaign_id, if(h.campaign_id IS NULL, 'missing', 'changed') AS finding,
       list_filter([{_COLUMN_DIFFS}], lambda c: c IS NOT NULL AND h.campaign_id IS NOT NULL) AS changed_columns,
       CAST(b.amount - coalesce(h.amount, 0) AS DECIMAL(13,5)) AS amount_delta
FROM batch b LEFT JOIN campaign_history h ON b.campaign_id = h.campaign_id
WHERE finding = 'missing' OR len(changed_columns) > 0
"""

CAMPAIGN_STATES = f"""
WITH {SCRAPED_ROWS_CTE}, {TYPED_ROWS_CTE},
changes AS (
    SELECT * FROM accepted
    QUALIFY ({VALUE_COLUMNS}) IS DISTINCT FROM lag(({VALUE_COLUMNS})) OVER (PARTITION BY campaign_id ORDER BY run_id))
SELECT campaign_id, CAST(row_number() OVER w AS INT) AS version_no, run_id, fetched_at AS valid_from,
       lead(fetched_at) OVER w AS valid_to, {VALUE_COLUMNS}
FROM changes WINDOW w AS (PARTITION BY campaign_id ORDER BY run_id)
"""
