"""Row builders for the input tables, with sensible defaults. All content is synthetic test data."""

import itertools
import json
from datetime import datetime, timedelta

NOON = datetime(2026, 3, 1, 12)
_ids = itertools.count(1_000_000)


def time_after_noon(minutes: float = 0, seconds: float = 0) -> datetime:
    """Return ``NOON`` plus the given offset."""
    return NOON + timedelta(minutes=minutes, seconds=seconds)


def call(call_id=None, started_at=NOON, **columns) -> dict:
    return {
        "call_id": next(_ids) if call_id is None else call_id,
        "started_at": started_at,
        "stored_at": started_at,
        "device_id": 1,
        "server": "S1",
        "route": "A",
        "callee": "555",
        "sip_code": 200,
        "duration_s": 60,
    } | columns


def request(request_id, **columns) -> dict:
    period = {"date_ini": "2026-03-01", "date_end": "2026-03-01"}
    return {"request_id": request_id, "requested_at": NOON} | period | columns


def envelope(records, total=None, error=0) -> str:
    return json.dumps({"error": error, "total_records": total, "data": records})


def cdr_page(request_id, page_no, body, **columns) -> dict:
    defaults = {"page_size": 2, "fetched_at": NOON, "http_status": 200}
    return (
        {"request_id": request_id, "page_no": page_no, "body": body}
        | defaults
        | columns
    )


def server(name) -> dict:
    return {"server": name, "base_url": f"https://{name.lower()}.example"}


def count(route, sip_label, calls, ts=NOON, **columns) -> dict:
    defaults = {
        "count_id": next(_ids),
        "server": "S1",
        "route_id": route,
        "collected_at": ts + timedelta(minutes=21),
    }
    return (
        {"route": route, "sip_label": sip_label, "calls": calls, "ts": ts}
        | defaults
        | columns
    )


def route_select_html(*routes: tuple[str, str]) -> str:
    options = "".join(
        f'<option value="{route_id}">{name}</option>\n' for route_id, name in routes
    )
    return f'<select id="txtRota">{options}</select>'


def poll(poll_id, body, **columns) -> dict:
    period = {
        "started_at": time_after_noon(20),
        "period_start": NOON,
        "period_end": time_after_noon(20),
    }
    return (
        {
            "poll_id": poll_id,
            "body": body,
            "server": "S1",
            "origin": "cron",
            "http_status": 200,
        }
        | period
        | columns
    )


def chart_html(*points: tuple[str, int]) -> str:
    return (
        "<script>draw(["
        + ",".join(f"{{name:'{label}', y:{calls}}}" for label, calls in points)
        + "])</script>"
    )


def sip_page(poll_id, route_id, body, **columns) -> dict:
    return {
        "poll_id": poll_id,
        "route_id": route_id,
        "body": body,
        "fetched_at": time_after_noon(21),
        "http_status": 200,
    } | columns


def cells(campaign_id, **overrides) -> list[str]:
    """Return the 11 cells of a valid campaign row. Overrides with new keys, such as ``status``, append extra cells."""
    defaults = {
        "type_name": "Texto",
        "name": "Promo",
        "cost_center": "CC1",
        "client": "Cliente A",
        "registered_at": "2026-02-12 08:30:00",
        "file_count": "100",
        "sent": "90",
        "blacklisted": "4",
        "errors": "6",
        "amount": "R$ 1.234,56",
    }
    return [str(campaign_id), *(defaults | overrides).values()]


def scraped_row(run_id, row_no, row_cells, page_no=0) -> dict:
    return {
        "run_id": run_id,
        "page_no": page_no,
        "row_no": row_no,
        "fetched_at": time_after_noon(run_id),
        "cells": row_cells,
    }


def portal_table_html(*rows: list[str], footers=()) -> str:
    body_html = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>\n" for row in rows
    )
    footer_html = "".join(f"<tr>{footer}</tr>" for footer in footers)
    return f'<table id="table_id"><tbody>{body_html}</tbody><tfoot>{footer_html}</tfoot></table>'


def portal_page(run_id, page_no, body, **columns) -> dict:
    return {
        "run_id": run_id,
        "page_no": page_no,
        "body": body,
        "account": "main",
        "origin": "daily",
        "first_day": datetime(2026, 2, 12),
        "last_day": datetime(2026, 2, 12, 23, 59),
        "page_size": 3,
        "fetched_at": NOON,
        "http_status": 200,
    } | columns


def campaign(campaign_id, **columns) -> dict:
    return {
        "campaign_id": campaign_id,
        "type_id": 1,
        "name": "Old",
        "registered_at": datetime(2026, 2, 1, 9),
    } | columns


CAMPAIGN_TYPES = [{"type_id": 1, "type_name": " Texto "}]
