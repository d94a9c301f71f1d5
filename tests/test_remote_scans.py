"""Tests for live scans, using fake remote systems that log each request."""

import io
import json
import time
from datetime import date
from email import message_from_string
from itertools import pairwise
from urllib.request import BaseHandler
from urllib.response import addinfourl

import pytest

from tests.builders import (
    time_after_noon,
    cells,
    chart_html,
    poll,
    portal_page,
    portal_table_html,
    request,
    route_select_html,
    server,
)
from tests.support import append_rows, to_sorted_rows
from trunkline.plans import call_exports, campaign_scrapes, route_monitor
from trunkline.plans.landing import Remotes, remote_page_landing
from trunkline.sinks.store import Store
from trunkline.sources.http import HttpFetcher
from trunkline.sources.remote import LiveSource, Response
from trunkline.sources.tables import read_table


class RecordingSourceFactory:
    """Factory for live sources that log each request to a file."""

    def __init__(self, log_path):
        self.log = log_path

    def source(self, handler, pause=0.0, **options) -> LiveSource:
        log_path = str(self.log)

        def fetch(host, params):
            with open(log_path, "a") as file:
                file.write(
                    json.dumps({"host": host, "time": time.time(), "params": params})
                    + "\n"
                )
            return handler(host, params)

        return LiveSource(fetch, pause, backoff=0, **options)

    def asks(self) -> list[dict]:
        return [json.loads(line) for line in self.log.read_text().splitlines()]


@pytest.fixture
def remote(tmp_path):
    return RecordingSourceFactory(tmp_path / "asks.log")


def call_store():
    """Return a fake CDR API handler that paginates 12,500 calls, or 3 when filtered by device."""

    def handle_request(host, params):
        total = 3 if "device_id" in params else 12_500
        start = int(params["start"])
        records = [
            {"id": call_id}
            for call_id in range(start, min(start + int(params["limit"]), total))
        ]
        return Response(
            200, json.dumps({"error": 0, "total_records": total, "data": records})
        )

    return handle_request


def test_cdr_scan_sends_period_and_device_filters_and_fetches_each_page_once(
    spark, data, output, remote
):
    append_rows(
        data,
        cdr_requests=[
            request(1, device_id=0, time_ini="08:30"),
            request(2, device_id=7),
        ],
    )
    source = remote.source(call_store(), connections=3)
    for _ in range(2):
        scan_df = call_exports.cdr_page_scan(spark, data, output=output, source=source)
        full_pages = [(1, page_no, 1000, None) for page_no in range(12)]
        assert to_sorted_rows(scan_df) == [
            *full_pages,
            (1, 12, 500, "total_reached"),
            (2, 0, 3, "total_reached"),
        ]
    sent_params = [entry["params"] for entry in remote.asks()]
    base_params = {
        "date_ini": "2026-03-01",
        "date_end": "2026-03-01",
        "time_end": "",
        "limit": "1000",
    }
    assert len(sent_params) == 14
    assert base_params | {"time_ini": "08:30", "start": "12000"} in sent_params
    assert base_params | {"time_ini": "", "start": "0", "device_id": "7"} in sent_params


def test_sip_scan_fetches_routes_sequentially_and_continues_after_failure(
    spark, data, output, remote
):
    # The credentials in this error are dummy test values.
    def fake_switch(host, params):
        if params["txtRota"] == "2":
            raise TimeoutError(
                "no answer from https://admin:hunter2@s1.example/data with key opensesame"
            )
        return None if params["txtRota"] == "4" else Response(200, "Nenhum registro")

    routes = route_select_html(
        ("3", "C"), ("2", "B"), ("1", "A"), ("4", "D"), ("3", "C")
    )
    polls = [poll(1, routes), poll(2, None, server="S2", http_status=503)]
    append_rows(data, sip_servers=[server("S1"), server("S2")], sip_polls=polls)
    source = remote.source(fake_switch, pause=0.1, secrets=["opensesame"])
    assert to_sorted_rows(
        route_monitor.sip_page_scan(spark, data, output=output, source=source),
        "pos",
        "outcome",
    ) == list(enumerate(["no_data", "failed", "no_data", "missing", "no_data"]))
    request_log = remote.asks()
    assert [entry["params"].pop("txtRota") for entry in request_log] == [
        "3",
        "2",
        "2",
        "2",
        "1",
        "4",
    ]
    assert list(request_log[0]["params"].values()) == [
        "01/03/2026",
        "01/03/2026",
        "12:00",
        "12:20",
    ]
    assert all(
        later["time"] - earlier["time"] >= 0.1
        for earlier, later in pairwise(request_log)
    )
    errors_df = read_table(spark, output, "sip_pages").select("fetch_error").dropna()
    assert to_sorted_rows(errors_df) == [
        ("TimeoutError: no answer from <address> with key ***",)
    ]
    assert to_sorted_rows(
        Store(spark, output).read(route_monitor.FAILED_POLLS), "server"
    ) == [("S2",)]


def test_campaign_scan_detects_ignored_offset_and_expired_session(
    spark, data, output, remote
):
    repeated_page = portal_table_html(cells(1), cells(2), cells(3))

    # The credentials in this URL are dummy test values.
    def fake_portal(account, params):
        if account == "expiring" and params["start"] != "0":
            return Response(200, "<form>", "https://user:hunter2@portal.example/login")
        return Response(200, repeated_page)

    append_rows(
        data,
        campaign_pages=[
            portal_page(1, 0, None),
            portal_page(2, 0, None, account="expiring"),
        ],
    )
    scan_df = campaign_scrapes.campaign_page_scan(
        spark, data, output=output, source=remote.source(fake_portal)
    )
    assert to_sorted_rows(scan_df) == [(1, 1, "nothing_new", 3), (2, 1, "login", 3)]
    assert to_sorted_rows(
        Store(spark, output).read(campaign_scrapes.INTERRUPTED_RUNS)
    ) == [(2, 1, "login")]
    expected_params = {
        "first_day": "2026-02-12T00:00",
        "last_day": "2026-02-12T23:59",
        "start": "3",
        "length": "3",
    }
    assert expected_params in [entry["params"] for entry in remote.asks()]
    urls_df = (
        read_table(spark, output, "campaign_pages")
        .select("final_url")
        .dropna()
        .distinct()
    )
    assert to_sorted_rows(urls_df) == [("https://portal.example/login",)]


def test_landing_retries_transient_failures_and_redacts_secrets(
    spark, data, output, remote
):
    # The credentials here are dummy test values.
    body = '{"error":0,"data":[{"callee":"5511912345678","pin":1234,"echo":"key=opensesame"}]}'
    outcomes = [TimeoutError(), Response(503, "busy"), Response(200, body)]

    def flaky_cdr_api(host, params):
        if isinstance(outcome := outcomes.pop(0), Exception):
            raise outcome
        return outcome

    redirect = Response(
        200,
        "<form>",
        "https://portal.example/app;sid=77?token=abc&view=LoginForm#key=k",
    )
    remotes = Remotes(
        calls=remote.source(flaky_cdr_api, secrets=["1234", "opensesame"]),
        campaigns=remote.source(lambda account, params: redirect),
    )
    append_rows(data, cdr_requests=[request(1)])
    remote_page_landing(
        spark,
        data,
        remotes=remotes,
        as_of=time_after_noon(0),
        accounts=["main"],
        output=output,
    )
    assert to_sorted_rows(read_table(spark, output, "cdr_pages"), "body") == [
        (body.replace("opensesame", "***"),)
    ]
    redacted_url = "https://portal.example/app;sid=***?token=***&view=login#key=***"
    assert to_sorted_rows(read_table(spark, output, "campaign_pages"), "final_url") == [
        (redacted_url,)
    ]


def test_landing_feeds_both_csv_exports(spark, data, remote):
    table_html = portal_table_html(cells(5))
    options = {
        "remotes": Remotes(
            campaigns=remote.source(lambda *_: Response(200, table_html))
        ),
        "as_of": time_after_noon(0),
    }
    remote_page_landing(
        spark, data, accounts=["b", "a"], for_csv=True, output=data, **options
    )
    remote_page_landing(
        spark, data, backfill=[date(2026, 2, 1)], for_csv=True, output=data, **options
    )
    daily_df = campaign_scrapes.campaign_daily_csv_export(spark, data)
    assert to_sorted_rows(daily_df, "account", "file_name") == [
        (account, "historico_20260228.csv") for account in "ab"
    ]
    assert to_sorted_rows(
        campaign_scrapes.campaign_csv_export(spark, data), "id_campanha"
    ) == [("5",), ("5",)]


@pytest.mark.parametrize(
    ("post", "echo"),
    [(False, "/list?token=t&page=%C3%A9 None"), (True, "/list b'token=t&page=%C3%A9'")],
)
def test_http_fetcher_authenticates_once_and_returns_http_errors_as_responses(
    post, echo
):
    class EchoHandler(BaseHandler):
        """Stub handler that echoes the request in a 503 response without using the network."""

        def default_open(self, req):
            body = io.BytesIO(f"{req.selector} {req.data}".encode())
            response = addinfourl(body, message_from_string(""), req.full_url, 503)
            response.msg = "busy"
            return response

    authenticated_hosts = []

    # The token is a dummy test value.
    def authenticate(session, host):
        authenticated_hosts.append(host)
        session.add_handler(EchoHandler())
        return {"token": "t"}

    fetch = HttpFetcher(
        lambda host, params: f"https://{host}.example/list", authenticate, post=post
    )
    assert [fetch("a", {"page": "é"}) for _ in range(2)] == [
        (503, echo, "https://a.example/list")
    ] * 2
    assert authenticated_hosts == ["a"]
