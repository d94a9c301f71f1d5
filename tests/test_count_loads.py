"""End-to-end tests for loading raw route pages into the SIP counts table and its downstream reports."""

import pytest

from tests.builders import (
    time_after_noon,
    chart_html,
    count,
    poll,
    route_select_html,
    sip_page,
)
from tests.support import append_rows, snapshot_files, to_sorted_rows
from trunkline.plans import route_monitor, route_monitor_sql, route_quality
from trunkline.sinks.store import Store
from trunkline.sources.tables import read_table
from trunkline.streaming.routes import asr_monitor_stream

STORED_COUNT = count("Old", "200", 9, route_id="3", count_id=70)


@pytest.fixture
def data(spark, data):
    """Write two polls of the same period. Route 1 is listed twice, route 2 has no page yet and route 3 is already loaded."""
    routes_html = route_select_html(("1", "A"), ("2", "B"), ("3", "C"), ("1", "A"))
    polls = [
        poll(5, routes_html),
        poll(4, routes_html, started_at=time_after_noon(22)),
        poll(6, None, server="S2", http_status=500),
    ]
    pages = [
        sip_page(n, route, chart_html(("200", 0), ("486 &amp;", n)))
        for n in (4, 5, 5)
        for route in "13"
    ]
    return append_rows(
        data, sip_polls=polls, sip_pages=pages, sip_counts=[STORED_COUNT]
    )


def test_inserted_counts_match_sql(matches_sql):
    def load_without_ids(spark, data_dir):
        return route_monitor.sip_counts_load(spark, data_dir).drop("count_id")

    matches_sql(load_without_ids, route_monitor_sql.NEW_COUNTS)


@pytest.mark.parametrize("in_place", [False, True])
def test_load_is_idempotent_and_feeds_downstream_reports(spark, data, output, in_place):
    output = data if in_place else output
    inserted_df = route_monitor.sip_counts_load(spark, data, output=output)
    assert to_sorted_rows(inserted_df.drop("count_id")) == [
        ("S1", "1", "A", "486 &", 5, time_after_noon(0), time_after_noon(21), 5, pos, 0)
        for pos in (0, 3)
    ]
    store = Store(spark, output)
    assert to_sorted_rows(store.read(route_monitor.FAILED_POLLS), "poll_id") == [(6,)]
    assert to_sorted_rows(
        store.read(route_monitor.FAILED_ROUTES), "route_id", "outcome"
    ) == [("2", "missing")]

    files_before = snapshot_files(f"{output}/sip_counts.parquet")
    assert route_monitor.sip_counts_load(spark, data, output=output).isEmpty()
    assert snapshot_files(f"{output}/sip_counts.parquet") == files_before

    append_rows(
        data,
        sip_pages=[
            sip_page(5, "2", chart_html(("503", 1)), fetched_at=time_after_noon(90))
        ],
    )
    assert to_sorted_rows(
        route_monitor.sip_counts_load(spark, data, output=output), "count_id", "route"
    ) == [(73, "B")]
    assert to_sorted_rows(
        read_table(spark, output, "sip_counts"), "count_id", "calls"
    ) == [(70, 9), (71, 5), (72, 5), (73, 1)]
    assert to_sorted_rows(
        route_quality.low_asr_routes(spark, output), "route", "total"
    ) == [("A", 10), ("B", 1)]
    assert to_sorted_rows(asr_monitor_stream(spark, output), "route", "total") == [
        ("A", 10)
    ]


def test_restart_does_not_duplicate_counts_even_at_max_count_id(
    spark, data, output, monkeypatch
):
    def interrupt_commit(store):
        raise KeyboardInterrupt

    append_rows(data, sip_counts=[STORED_COUNT | {"count_id": 2**63 - 1}])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Store, "commit", interrupt_commit)
        route_monitor.sip_counts_load(spark, data, output=output)
    append_rows(data, sip_pages=[sip_page(5, "2", chart_html(("503", 1)))])
    route_monitor.sip_counts_load(spark, data, output=output)
    assert to_sorted_rows(read_table(spark, output, "sip_counts"), "count_id") == [
        (67,),
        (68,),
        (69,),
        (70,),
        (2**63 - 1,),
    ]
