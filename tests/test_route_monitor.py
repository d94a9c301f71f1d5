"""Tests for the route monitor's rules and reports, using hand-computed expected values."""

from pathlib import Path

import pytest

from tests.builders import (
    time_after_noon,
    chart_html,
    count,
    poll,
    route_select_html,
    server,
    sip_page,
)
from tests.support import append_rows, to_sorted_rows
from trunkline.plans import route_monitor, route_quality
from trunkline.sinks.store import Store

CALLS_BY_ROUTE = {
    "A": [("200 OK", 1), ("486 Ocupado", 29), ("503 Indisponível", 2)],
    "B": [("200 OK", 5), ("486 Ocupado", 95)],
    "<C>": [("503 Indisponível", 8), ("Sem código", 2)],
    "D": [("SIP 2001", 3), ("200 OK", 1), ("202 Aceito", 4)],
    "E": [("Erro 50", 1234)],
}
EDGE_CASE_OPTIONS_HTML = """<select id="txtRota"><option value="">Todas</option><option value="0">Nenhuma</option>
<option value="7" selected>\xa0Rota A </option><option value="00">Zero</option><option value="9">B &amp; "C"</option>
<option class="x" value="10">Attr</option><OPTION value='abc'>Texto</OPTION><option value="11">Duas
linhas</option></select><select><option value="25">Outside</option></select>"""
EDGE_CASE_CHART = """[{name:'200 OK', y:3},{name: '404 N&atilde;o' , y: 12.9},{name:'486 &amp;', y:0},
{name:"503", y:4},{name:'487', y:-2}]"""


@pytest.fixture
def counts(spark, data):
    rows = [
        count(route, label, calls)
        for route, points in CALLS_BY_ROUTE.items()
        for label, calls in points
    ]
    return append_rows(
        data, sip_counts=rows * 2, sip_servers=[server("S1"), server("S2")]
    )


def test_asr_threshold_is_exclusive_and_configurable(spark, counts):
    assert to_sorted_rows(
        route_quality.low_asr_routes(spark, counts), "route", "asr"
    ) == [("<C>", 0), ("A", 3.125), ("E", 0)]
    assert route_quality.low_asr_routes(spark, counts, threshold=5.5).count() == 4


def test_server_reports(spark, counts):
    flagged, healthy = (
        route_quality.sip_server_report(spark, counts, as_of=time_after_noon(20, 42))
        .sort("server")
        .collect()
    )
    assert flagged.subject == "Monitor SIP - S1 - ASR abaixo de 5%"
    assert flagged.report_rows == [
        ["A", "32", "1", "3.12%", "486: 90.6% | 503: 6.2% | 200: 3.1%"],
        ["<C>", "10", "0", "0.00%", "503: 80.0%"],
        ["E", "1234", "0", "0.00%", ""],
    ]
    assert (
        "<th>Rota</th><th>Total</th><th>Completas</th><th>ASR</th><th>SIP</th>"
        in flagged.html
    )
    assert "01/03/2026 12:20" in flagged.html and "<td>&lt;C&gt;</td>" in flagged.html
    assert "Nenhuma" not in flagged.html
    assert (
        healthy.report_rows == []
        and "Nenhuma rota com ASR abaixo de 5%" in healthy.html
    )


def test_monitor_and_export_apply_different_parsing_rules(spark, data, output):
    pages = [
        sip_page(1, "9", EDGE_CASE_CHART),
        sip_page(1, "abc", chart_html(("180", 1)) + "Nenhum registro"),
    ]
    append_rows(
        data,
        sip_polls=[
            poll(1, EDGE_CASE_OPTIONS_HTML, origin="browser"),
            poll(2, None, origin="browser"),
        ],
        sip_pages=pages,
    )
    route_rows = to_sorted_rows(
        route_monitor.sip_route_list(spark, data), "pos", "route_id", "route"
    )
    assert route_rows == [
        (0, "7", "Rota A"),
        (1, "00", "Zero"),
        (2, "9", 'B &amp; "C"'),
        (3, "25", "Outside"),
    ]
    counts_df = route_monitor.sip_count_extract(spark, data)
    assert to_sorted_rows(counts_df, "sip_label", "calls") == [
        ("200 OK", 3),
        ("404 Não", 12),
    ]

    route_monitor.sip_hourly_csv_export(spark, data, output=output)
    expected_csv = 'rota,sip_code,quantidade\n"B & ""C""","200 OK",3\n"B & ""C""","486 &amp;",0\n"Texto","180",1\n'
    assert Path(output, "csv/rotas_1.csv").read_bytes() == expected_csv.encode()
    assert Path(output, "csv/rotas_2.csv").read_bytes() == b"rota,sip_code,quantidade\n"

    append_rows(data, sip_pages=[sip_page(1, "11", chart_html(("603", 2)))])
    route_monitor.sip_hourly_csv_export(spark, data, output=output)
    assert (
        Path(output, "csv/rotas_1.csv").read_bytes()
        == f'{expected_csv}"Duas\nlinhas","603",2\n'.encode()
    )


def test_monitor_reports_each_poll_once_and_records_failures(spark, data, output):
    routes_html = route_select_html(("1", "A"), ("1", "A"), ("2", "B"), ("3", "C"))
    append_rows(
        data,
        sip_polls=[
            poll(1, routes_html),
            poll(2, None, server="S2", http_status=None, fetch_error="timed out"),
        ],
        sip_pages=[
            sip_page(1, "1", chart_html(("486", 3))),
            sip_page(1, "2", None, fetch_error="reset"),
        ],
    )
    flagged_df = route_monitor.sip_monitor_job(spark, data, output=output)
    assert to_sorted_rows(flagged_df) == [(1, "S1", "A", 6, 0, 0, "486: 100.0%")]

    append_rows(
        data,
        sip_polls=[
            poll(
                3, route_select_html(), origin="manual", started_at=time_after_noon(30)
            )
        ],
    )
    route_monitor.sip_monitor_job(spark, data, output=output, threshold=7.5)
    latest_df = route_monitor.sip_monitor_job(
        spark, data, output=output, since=time_after_noon(30)
    )
    assert to_sorted_rows(latest_df) == [(3, "S1", None, None, None, None, None)]
    store = Store(spark, output)
    assert to_sorted_rows(
        store.read(route_monitor.POLL_REPORTS), "poll_id", "subject"
    ) == [
        (1, "Monitor SIP - S1 - ASR abaixo de 5%"),
        (3, "Monitor SIP - S1 - ASR abaixo de 7.5%"),
    ]
    assert to_sorted_rows(
        store.read(route_monitor.FAILED_POLLS), "poll_id", "fetch_error"
    ) == [(2, "timed out")]
    failed_routes = to_sorted_rows(
        store.read(route_monitor.FAILED_ROUTES), "route", "outcome", "fetch_error"
    )
    assert failed_routes == [("B", "failed", "reset"), ("C", "missing", None)]


def test_identity_groups_follow_transitive_renames_per_server(spark, data):
    edges = [("1", "D"), ("1", "B"), ("2", "B"), ("2", "E"), ("3", "E"), ("3", "A")]
    rows = [count(route, "200", 1, route_id=route_id) for route_id, route in edges]
    append_rows(
        data, sip_counts=[*rows, count("D", "200", 0, route_id="3", server="S2")]
    )
    groups_df = (
        route_quality.route_identity_groups(spark, data)
        .drop("route_id", "route")
        .distinct()
    )
    assert to_sorted_rows(groups_df) == [("S1", "A", 6, 6, 6), ("S2", "D", 1, 0, 0)]
