"""Boundary tests for the call jobs' metrics, with hand-computed expected values."""

from datetime import date
from decimal import Decimal

import pytest

from tests.builders import time_after_noon, call, cdr_page, envelope, request
from tests.support import append_rows, to_sorted_rows
from trunkline.plans import call_exports, call_traffic

DAY, NEXT_DAY = date(2026, 3, 1), date(2026, 3, 2)


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    """Return a function that runs a job on a small shared dataset, where device 1 redials and device 2's calls fail over."""
    calls = [
        *[call(1, time_after_noon(0), duration_s=300, charge=Decimal("0.5"))] * 2,
        call(2, time_after_noon(5), duration_s=600),
        call(3, time_after_noon(10), sip_code=None),
        call(4, time_after_noon(15, 1), duration_s=-1),
        call(5, time_after_noon(710), duration_s=1500, callee="556"),
        call(6, time_after_noon(721), duration_s=300, callee="557", charge=Decimal(2)),
        call(11, time_after_noon(1), device_id=2, sip_code=503, prior_call_id=99),
        call(
            10,
            time_after_noon(2),
            device_id=2,
            sip_code=503,
            prior_call_id=11,
            route="B",
        ),
        call(12, time_after_noon(3), device_id=2, duration_s=0, prior_call_id=10),
        call(
            13,
            time_after_noon(4),
            device_id=None,
            sip_code=486,
            prior_call_id=13,
            route="B",
        ),
    ]
    requests = [
        request(1, device_id=0, time_ini="12:00", time_end="12:15"),
        request(2, device_id=1, time_end="12:15:00"),
        request(3, time_ini="13:00", time_end="12:00"),
        request(4, date_ini="2026-02-30"),
    ]
    pages = [
        cdr_page(1, 0, envelope([{"call_id": 1}, {"call_id": None}], total=5)),
        cdr_page(1, 2, envelope([{"call_id": "1"}, {"call_id": None}], total=5)),
        *[cdr_page(2, 0, envelope([{"call_id": 1}], total=1))] * 2,
        cdr_page(3, 0, envelope([])),
    ]
    data_dir = append_rows(
        str(tmp_path_factory.mktemp("calls")),
        call_records=calls,
        cdr_requests=requests,
        cdr_pages=pages,
    )
    return lambda job, **options: to_sorted_rows(job(spark, data_dir, **options))


def test_request_end_time_includes_its_full_minute_or_second(result):
    assert result(call_exports.cdr_request_batch) == [
        (1, 8, 1140, 0.5),
        (2, 3, 960, 0.5),
        (3, 0, 0, 0),
    ]


def test_completeness_counts_duplicates_and_missing_pages(result):
    expected = [
        (1, 5, 4, 1, 1, False),
        (2, 1, 1, 0, 0, True),
        (3, None, 0, 0, 0, False),
    ]
    assert result(call_exports.cdr_export_completeness) == expected


def test_daily_usage_includes_month_to_date_charge(result):
    assert result(call_traffic.cdr_device_daily_usage)[:3] == [
        (None, DAY, 1, 0, 0, 0, None, 0, 0),
        (1, DAY, 5, 4, 80, 2400, 800, 0.5, 0.5),
        (1, NEXT_DAY, 1, 1, 100, 300, 300, 2, 2.5),
    ]


def test_back_to_back_calls_are_not_concurrent(result):
    assert result(call_traffic.cdr_peak_concurrency) == [
        (1, 4, 2, time_after_noon(721))
    ]


def test_talk_time_is_split_at_midnight(result):
    assert result(call_traffic.cdr_route_busy_hour) == [
        ("S1", "A", DAY, time_after_noon(0), 0.25, 1500),
        ("S1", "A", NEXT_DAY, time_after_noon(720), pytest.approx(1 / 3), 1200),
    ]


def test_redial_burst_allows_gaps_up_to_300_seconds(result):
    assert result(call_traffic.cdr_redial_bursts) == [
        (1, "555", time_after_noon(0), time_after_noon(10), 3, 2)
    ]


def test_failover_chains_start_at_missing_prior_call_and_exclude_cycles(result):
    assert result(call_traffic.call_failover_chains) == [
        (11, 3, 2, 2, True, time_after_noon(3))
    ]


def test_failover_pairs_count_recoveries_per_route_pair(result):
    expected = [
        ("S1", "A", "B", 1, 0, 0),
        ("S1", "B", "A", 1, 1, 100),
        ("S1", "B", "B", 1, 0, 0),
    ]
    assert result(call_traffic.call_failover_pairs) == expected


def test_duration_quantiles_are_not_interpolated(result):
    assert result(call_traffic.cdr_duration_quantiles) == [
        ("A", 5, 300, 1500, 1500, 1500)
    ]


def test_frequent_callee_threshold_is_inclusive(result):
    assert result(call_traffic.cdr_frequent_callees, one_in=9) == [("555", 8, 10)]
    assert len(result(call_traffic.cdr_frequent_callees, one_in=10)) == 3
