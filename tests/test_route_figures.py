"""Tests for route job metrics, using hand-computed expected values at boundary conditions."""

from datetime import date, datetime

import pytest

from tests.builders import (
    time_after_noon,
    call,
    chart_html,
    count,
    poll,
    route_select_html,
    server,
    sip_page,
)
from tests.support import append_rows, to_sorted_rows
from trunkline.operators.routes.trends import sliding_hours
from trunkline.plans import route_monitor, route_quality

DAY, NEXT_DAY = date(2026, 3, 1), date(2026, 3, 2)


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    """Return a job runner over a small dataset. On S1, route A has an ASR of exactly 5% at noon and then fails."""
    duplicate_row = count("A", "Interno 2004", 1, time_after_noon(19, 59))
    counts = [
        duplicate_row,
        duplicate_row,
        count("A", "488 após 200", 15, route_id="other id"),
        count("A", "Erro 50", 4),
        count("A", "503", 10, time_after_noon(20)),
        count("A", "486", 10, time_after_noon(80)),
        count("A", "202 Em fila", 10, time_after_noon(160)),
        count("A", "200", 50, time_after_noon(1440)),
        count("A", "200", 10, time_after_noon(20), server="S2"),
        count("a", "Erro 50", 40),
        count("idle", "200", 0),
    ]
    calls = [
        call(1, time_after_noon(19, 59)),
        call(2, time_after_noon(20), sip_code=None),
        call(3, time_after_noon(99)),
        call(4, time_after_noon(40), route="B"),
    ]
    route_list_html = route_select_html(
        ("0", "Todas"), ("00", "\xa0A &amp;  B "), ("7", "C"), ("7", "D"), ("8", "E")
    )
    polls = [
        poll(
            1,
            route_list_html
            + '<option class="x" value="9">F</option><option value="9">G\n</option>',
        ),
        poll(2, None, http_status=None, started_at=time_after_noon(30)),
        poll(
            3,
            route_select_html(*zip("789", "DEF")),
            started_at=time_after_noon(40),
            period_start=time_after_noon(20),
            period_end=time_after_noon(40),
        ),
        poll(
            4,
            "",
            origin="manual",
            started_at=time_after_noon(55),
            period_start=time_after_noon(35),
            period_end=time_after_noon(55),
        ),
        poll(5, "", origin="browser", server="S2", period_end=time_after_noon(120)),
    ]
    chart_points = "name: '486 Ocupa&ccedil;&atilde;o' ,y: 12.9 name:'0',y:0 name:\"x\",y:1 name:'-',y:-1 name:'200',y:3"
    no_data_page = sip_page(3, "7", chart_html(("200", 1)) + "Nenhum registro")
    pages = [
        *[sip_page(1, "7", chart_points)] * 2,
        sip_page(1, "8", None),
        no_data_page,
    ]
    tables = {
        "sip_counts": counts,
        "call_records": calls,
        "sip_polls": polls,
        "sip_pages": pages,
    }
    data = append_rows(
        str(tmp_path_factory.mktemp("routes")),
        sip_servers=[server("S1"), server("S2")],
        **tables
    )
    return lambda job, *columns, **options: to_sorted_rows(
        job(spark, data, **options), *columns
    )


def test_period_asr_aggregates_across_route_ids_and_counts_uncoded_labels(result):
    assert result(route_quality.route_asr) == [
        ("S1", "A", time_after_noon(0), 20, 1, 5),
        ("S1", "A", time_after_noon(20), 10, 0, 0),
        ("S1", "A", time_after_noon(80), 10, 0, 0),
        ("S1", "A", time_after_noon(160), 10, 0, 0),
        ("S1", "A", time_after_noon(1440), 50, 50, 100),
        ("S1", "a", time_after_noon(0), 40, 0, 0),
        ("S2", "A", time_after_noon(20), 10, 10, 100),
    ]


def test_code_share_denominator_includes_uncoded_labels(result):
    code_counts = [("200", 51), ("202", 10), ("486", 10), ("488", 15), ("503", 10)]
    expected = [("S1", "A", code, calls, 100, calls) for code, calls in code_counts] + [
        ("S2", "A", "200", 10, 10, 100)
    ]
    assert result(route_quality.route_code_share) == expected


def test_code_summary_breaks_ties_by_code_and_may_be_empty(result):
    summary = "488: 30.0% | 202: 20.0% | 486: 20.0% | 503: 20.0% | 200: 2.0%"
    assert result(route_quality.route_code_summary) == [
        ("S1", "A", DAY, 50, 2, summary),
        ("S1", "a", DAY, 40, 0, ""),
    ]


def test_trailing_period_includes_start_and_excludes_end(result):
    actual = result(
        route_quality.sip_trailing_period,
        "lookback_minutes",
        "period_start",
        "sip_label",
        as_of=time_after_noon(80, 59),
    )
    assert actual == [
        (60, time_after_noon(20), "200"),
        (60, time_after_noon(20), "503"),
    ]


def test_rollup_computes_asr_as_ratio_of_sums(result):
    actual = result(
        route_quality.route_asr_rollup,
        "call_day",
        "level",
        "server",
        "route",
        "total",
        "asr",
        "low_routes",
    )
    assert actual[0] == (DAY, "network", None, None, 100, 11, 2)
    assert actual[4] == (DAY, "route_name", None, "A", 60, pytest.approx(1100 / 60), 1)


def test_daily_trend_lookback_uses_calendar_days(result):
    assert result(route_quality.route_asr_daily_trend)[:3] == [
        ("S1", "A", DAY, 50, 2, None, 2, 2),
        ("S1", "A", NEXT_DAY, 50, 100, 2, 51, 1),
        ("S1", "a", DAY, 40, 0, None, 0, 1),
    ]


def test_outage_episode_merges_periods_up_to_one_hour_apart(result):
    assert result(route_quality.route_outage_episodes) == [
        ("S1", "A", time_after_noon(20), time_after_noon(100), 2, 20, 0, "486"),
        ("S1", "A", time_after_noon(160), time_after_noon(180), 1, 10, 0, "202"),
        ("S1", "a", time_after_noon(0), time_after_noon(20), 1, 40, 0, None),
    ]


def test_fault_scope_is_local_when_peers_are_healthy(result):
    assert result(route_quality.route_fault_scope)[:2] == [
        ("S1", "A", time_after_noon(20), 10, 1, 0, 100, "local"),
        ("S1", "A", time_after_noon(80), 10, 0, 0, None, "unknown"),
    ]


def test_threshold_sweep_is_exclusive_on_asr_and_inclusive_on_volume(result):
    actual = {row[:2]: row[2:] for row in result(route_quality.asr_threshold_sweep)}
    assert (actual[5, 10], actual[10, 10], actual[10, 50]) == (
        (4, 2, 4, 70),
        (5, 2, 4, 89),
        (0, 0, 0, 0),
    )


def test_sip_counts_are_reconciled_with_cdrs_per_day(result):
    actual = result(
        route_quality.route_asr_cdr_check,
        "server",
        "route",
        "counted_total",
        "cdr_total",
        "verdict",
    )
    assert actual[:3] == [
        ("S1", "A", 50, 0, "one_sided"),
        ("S1", "A", 50, 3, "counts_low"),
        ("S1", "B", 0, 1, "one_sided"),
    ]


def test_device_impact_includes_calls_at_start_of_flagged_period(result):
    assert result(route_quality.outage_device_impact) == [
        (1, 4, 2, 1, 1, time_after_noon(20), time_after_noon(99))
    ]


def test_device_impact_handles_duplicates_nulls_and_empty_route_names(spark, data):
    counts = [
        count("A", "486", 20),
        *[count("A", "200", 1)] * 2,
        count("", "no code", 1),
        count("B", "486", 0),
    ]
    affected_calls = [
        call(None, time_after_noon(1), sip_code=None),
        call(None, time_after_noon(1), sip_code=None),
        call(None, time_after_noon(2), route=""),
    ]
    unaffected_calls = [
        call(server=None),
        call(route=None),
        call(route="B"),
        call(None, time_after_noon(20)),
    ]
    append_rows(
        data,
        sip_counts=counts,
        call_records=[
            *affected_calls,
            *unaffected_calls,
            call(device_id=None),
            call(device_id=2, route=None),
        ],
    )
    append_rows(data, sip_counts=[], call_records=[*affected_calls, *unaffected_calls])
    assert to_sorted_rows(route_quality.outage_device_impact(spark, data)) == [
        (1, 7, 3, 2, 2, time_after_noon(1), time_after_noon(2))
    ]


def test_sliding_windows_count_distinct_routes_across_midnight_gaps_duplicates_and_nulls(
    spark,
):
    midnight = 720
    route_offsets = [
        ("S1", "A", -20),
        ("S1", "A", 20),
        ("S1", "A", 20),
        ("S1", "", 0),
        ("S1", None, 40),
        (None, "A", 0),
    ]
    periods_df = spark.createDataFrame(
        [
            *(
                (server_name, route, time_after_noon(midnight + offset), 1, 0)
                for server_name, route, offset in route_offsets
            ),
            ("S1", "B", None, 1, 0),
        ],
        "server string, route string, period_start timestamp_ntz, total long, answered long",
    )
    expected = [(None, offset, 1, 1) for offset in (-40, -20, 0)]
    expected += [("S1", -60, 1, 1), ("S1", -40, 2, 2), ("S1", -20, 4, 2)]
    expected += [("S1", 0, 4, 2), ("S1", 20, 3, 1), ("S1", 40, 1, 0)]
    actual = to_sorted_rows(
        sliding_hours(periods_df), "server", "window_start", "total", "routes"
    )
    assert actual == [
        (server_name, time_after_noon(midnight + offset), total, routes)
        for server_name, offset, total, routes in expected
    ]
    assert sliding_hours(periods_df.limit(0)).isEmpty()


def test_network_effectiveness_counts_busy_responses_as_successful(result):
    actual = result(
        route_quality.route_network_effectiveness,
        "server",
        "route",
        "call_day",
        "ner",
        "low_asr_cause",
    )
    assert actual[:2] == [
        ("S1", "A", DAY, 22, "network"),
        ("S1", "A", NEXT_DAY, 100, None),
    ]


def test_anomaly_detection_requires_baseline_of_100_calls(spark, data):
    baseline_counts = [
        count("A", "200", 50),
        count("A", "486", 50),
        count("B", "200", 99),
    ]
    current_counts = [
        count(route, "486", calls, datetime(2026, 3, 2, calls))
        for route in "AB"
        for calls in (9, 16)
    ]
    anomalies_df = route_quality.route_asr_anomalies(
        spark, append_rows(data, sip_counts=baseline_counts + current_counts)
    )
    assert to_sorted_rows(anomalies_df) == [
        ("S1", "A", datetime(2026, 3, 2, 16), 16, 0, 50, -4)
    ]


def test_route_list_trims_names_and_preserves_duplicates_and_html_entities(result):
    assert result(route_monitor.sip_route_list, "poll_id", "pos", "route_id", "route")[
        :5
    ] == [
        (1, 0, "00", "A &amp;  B"),
        (1, 1, "7", "C"),
        (1, 2, "7", "D"),
        (1, 3, "8", "E"),
        (3, 0, "7", "D"),
    ]


def test_count_extraction_decodes_labels_and_keeps_only_positive_counts(result):
    expected = [
        (1, "7", 0, "486 Ocupação", 12, time_after_noon(21)),
        (1, "7", 1, "200", 3, time_after_noon(21)),
    ]
    assert result(route_monitor.sip_count_extract) == expected


def test_server_status_distinguishes_empty_from_failed(result):
    assert result(route_monitor.sip_server_status) == [
        ("S1", 1, "data", 4, 2, 30),
        ("S1", 2, "failed", 0, 0, 0),
        ("S1", 3, "empty", 3, 2, 0),
        ("S1", 4, "empty", 0, 0, 0),
        ("S2", None, "not_polled", 0, 0, 0),
    ]


def test_failed_poll_does_not_mark_routes_as_removed(result):
    assert result(
        route_monitor.route_list_changes,
        "poll_id",
        "route_id",
        "change_kind",
        "old_route",
        "new_route",
    ) == [
        (3, "00", "removed", "A &amp;  B", None),
        (3, "7", "renamed", "C", "D"),
        (3, "9", "added", None, "F"),
    ]


def test_adjacent_poll_periods_do_not_count_as_overlapping(result):
    assert result(route_monitor.sip_poll_coverage) == [
        ("S1", 4, 1, 55, 5, 65),
        ("S2", 0, 0, 0, 0, 120),
    ]
