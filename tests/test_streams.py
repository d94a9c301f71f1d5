"""Tests that streaming jobs match their reference SQL regardless of micro-batch boundaries and restarts."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import EdgeCaseTableGenerator
from tests.builders import (
    CAMPAIGN_TYPES,
    time_after_noon,
    call,
    campaign,
    cells,
    count,
    portal_page,
    portal_table_html,
    scraped_row,
)
from tests.support import (
    append_rows,
    assert_matches_sql,
    snapshot_files,
    to_sorted_rows,
)
from trunkline.sinks.history import LOAD_RUNS, REJECTED_ROWS
from trunkline.sinks.store import Store
from trunkline.streaming import (
    alert_feed,
    calls,
    campaigns,
    route_pages,
    routes,
    streams_sql,
)

STREAMS = {
    routes.asr_monitor_stream: (streams_sql.LOW_ASR_WINDOWS, ["sip_counts"]),
    routes.asr_sliding_hour_stream: (streams_sql.SLIDING_HOUR_ASR, ["sip_counts"]),
    routes.route_alert_stream: (streams_sql.ALERT_TRANSITIONS, ["sip_counts"]),
    route_pages.sip_page_stream: (
        streams_sql.SCHEDULED_COUNTS,
        ["sip_polls", "sip_pages"],
    ),
    calls.cdr_hourly_traffic_stream: (streams_sql.HOURLY_TRAFFIC, ["call_records"]),
    campaigns.campaign_incremental_load: (
        streams_sql.HISTORY_AFTER_ALL_RUNS,
        ["campaign_pages"],
    ),
    campaigns.campaign_spend_stream: (streams_sql.DAILY_SPEND, ["campaign_rows"]),
}
parametrize_streams = pytest.mark.parametrize(
    "job", STREAMS, ids=lambda job: job.__name__
)


@parametrize_streams
def test_stream_matches_reference_sql(matches_sql, job):
    matches_sql(job, STREAMS[job][0])


@parametrize_streams
def test_result_is_unaffected_by_out_of_order_batches_and_crashes_around_commit(
    spark, data, output, monkeypatch, job
):
    sql, streamed_tables = STREAMS[job]
    tables = EdgeCaseTableGenerator(seed=2).tables()
    append_rows(
        data,
        **{name: rows for name, rows in tables.items() if name not in streamed_tables},
    )
    for batch_index in range(3):
        append_rows(
            data, **{name: tables[name][batch_index::3] for name in streamed_tables}
        )

    original_commit = Store.commit
    outcomes = iter(["commit", "stop before", "stop after"])

    def flaky_commit(store):
        outcome = next(outcomes, "commit")
        if outcome != "stop before":
            original_commit(store)
        if outcome != "commit":
            raise InterruptedError(outcome)

    monkeypatch.setattr(Store, "commit", flaky_commit)
    for outcome in ("stop before", "stop after"):
        with pytest.raises(
            StreamingQueryException, match=f"InterruptedError: {outcome}"
        ):
            job(spark, data, output=output, files_per_batch=1)
    assert_matches_sql(job(spark, data, output=output, files_per_batch=1), data, sql)


@pytest.mark.parametrize(
    "job", [routes.route_alert_stream, routes.asr_sliding_hour_stream]
)
def test_batches_with_short_time_ranges_merge_with_adjacent_batches(spark, data, job):
    sorted_counts = sorted(
        EdgeCaseTableGenerator(seed=3).tables()["sip_counts"], key=lambda row: row["ts"]
    )
    batches = [
        sorted_counts[start : start + 230]
        for start in range(0, len(sorted_counts), 230)
    ]
    batches.append(batches.pop(-2))
    for batch in batches:
        append_rows(data, sip_counts=batch)
    assert_matches_sql(job(spark, data, files_per_batch=1), data, STREAMS[job][0])


def test_monitor_quarantines_late_counts_and_reports_every_window_with_traffic(
    spark, data, output
):
    late_count = count(
        "A", "200", 99, time_after_noon(5), collected_at=time_after_noon(30, 1)
    )
    on_time_count = count(
        "A", "486", 1, time_after_noon(19, 59), collected_at=time_after_noon(30)
    )
    append_rows(
        data,
        sip_counts=[
            on_time_count,
            late_count,
            count("A", "200", 1, time_after_noon(20)),
        ],
    )
    routes.asr_monitor_stream(spark, data, output=output)
    first_day_files = snapshot_files(f"{output}/window_reports", "*.parquet")

    append_rows(
        data, sip_counts=[late_count, count("A", "200", 1, time_after_noon(1440))]
    )
    assert to_sorted_rows(routes.asr_monitor_stream(spark, data, output=output)) == [
        (time_after_noon(0), time_after_noon(20), "S1", "A", 1, 0, 0)
    ]
    store = Store(spark, output)
    assert to_sorted_rows(store.read(routes.LATE_COUNTS), "calls") == [(99,)]
    reports_df = store.read(routes.WINDOW_REPORTS).selectExpr(
        "window_start", "html LIKE '%Nenhuma rota%'"
    )
    assert to_sorted_rows(reports_df) == [
        (time_after_noon(0), False),
        (time_after_noon(20), True),
        (time_after_noon(1440), True),
    ]
    assert (
        len(snapshot_files(f"{output}/window_reports", "*.parquet"))
        == len(first_day_files) + 1
    )


def test_sliding_hour_deduplicates_counts_within_and_across_batches(
    spark, data, output
):
    duplicate = count("A", "200", 1)
    null_route = count(None, None, 2)
    null_server = count("A", "486", 4, server=None)
    ignored = [
        count("B", "200", 0),
        count("B", "200", 8, collected_at=time_after_noon(31)),
        count("B", "200", 8) | {"ts": None},
    ]
    for batch in [
        [duplicate] * 1500 + [null_route],
        [],
        ignored,
        [duplicate] * 1500 + [null_route, null_server, null_server],
    ]:
        append_rows(data, sip_counts=batch)
    windows_df = routes.asr_sliding_hour_stream(
        spark, data, output=output, files_per_batch=1
    )
    assert (
        to_sorted_rows(windows_df, "server", "total", "answered", "routes")
        == [(None, 4, 0, 1)] * 3 + [("S1", 3, 1, 1)] * 3
    )
    assert (
        Store(spark, output)
        .read(routes.counts_table_for(routes.SLIDING_HOUR_WINDOWS))
        .count()
        == 3
    )


def test_open_alert_persists_across_restarts_and_days_without_data(spark, data, output):
    for day, label in [(1, "486"), (3, "200"), (9, "200")]:
        append_rows(data, sip_counts=[count("A", label, 1, datetime(2026, 3, day))])
        alerts_df = routes.route_alert_stream(spark, data, output=output)
    expected = [(datetime(2026, 3, 1), "opened"), (datetime(2026, 3, 9), "closed")]
    assert to_sorted_rows(alerts_df, "period_start", "transition") == expected

    append_rows(data, sip_counts=[count("A", "200", 1, datetime(2026, 3, 5))])
    corrected_df = routes.route_alert_stream(spark, data, output=output)
    assert to_sorted_rows(corrected_df, "period_start", "transition") == [
        expected[0],
        (datetime(2026, 3, 5), "closed"),
    ]


def test_streams_can_share_output_directory(spark, data, output):
    append_rows(data, sip_counts=[count("A", "486", 1)])
    assert routes.asr_sliding_hour_stream(spark, data, output=output).count() == 3
    assert routes.route_alert_stream(spark, data, output=output).count() == 1


def test_stream_with_missing_checkpoint_raises(spark, data, output):
    store = Store(spark, output)
    store.last_batches[calls.HOURLY_TRAFFIC.name] = 0
    store.commit()
    with pytest.raises(RuntimeError, match="progress"):
        calls.cdr_hourly_traffic_stream(
            spark, append_rows(data, call_records=[call()]), output=output
        )


def test_calls_are_deduplicated_and_partitioned_by_day(spark, data, output):
    append_rows(data, call_records=[call(1), call(1), call(2, time_after_noon(1440))])
    append_rows(data, call_records=[call(1), call(3, stored_at=time_after_noon(71))])
    hourly_df = calls.cdr_hourly_traffic_stream(
        spark, data, output=output, files_per_batch=1
    )
    assert to_sorted_rows(hourly_df, "hour_start", "attempts", "late_calls") == [
        (time_after_noon(0), 2, 1),
        (time_after_noon(1440), 1, 0),
    ]
    assert to_sorted_rows(
        Store(spark, output).read(calls.CALLS, ["2026-03-01"]), "call_id"
    ) == [(1,), (3,)]


def test_incremental_load_skips_duplicate_empty_invalid_key_and_trailing_pages(
    spark, data, output
):
    first_page = portal_page(
        1, 0, portal_table_html(cells(1), cells("?"), cells(2, sent="x")), last_day=None
    )
    second_page = portal_page(
        1, 1, portal_table_html(cells("01", name="Again"), cells(3)), last_day=None
    )
    trailing_page = portal_page(
        1, 2, portal_table_html(cells(4), cells("unread")), last_day=None
    )
    invalid_key_pages = [
        portal_page(*key, portal_table_html(cells(5), cells("?")))
        for key in [(None, 0), (2, None), (2, -1)]
    ]
    append_rows(
        data,
        campaign_types=CAMPAIGN_TYPES,
        campaign_history=[campaign(1), campaign(2), campaign(None)],
    )
    append_rows(
        data,
        campaign_pages=[
            second_page,
            second_page,
            trailing_page,
            portal_page(3, 0, None),
            *invalid_key_pages,
        ],
    )
    append_rows(data, campaign_pages=[])
    append_rows(data, campaign_pages=[first_page, first_page, second_page])

    history_df = campaigns.campaign_incremental_load(
        spark, data, output=output, files_per_batch=1
    )
    assert to_sorted_rows(history_df, "campaign_id", "name") == [
        (None, "Old"),
        (1, "Promo"),
        (2, "Old"),
        (3, "Promo"),
    ]
    store = Store(spark, output)
    rejected = to_sorted_rows(store.read(REJECTED_ROWS), "reject_reason", "cells")
    assert rejected == [("campaign_id", cells("?")), ("sent", cells(2, sent="x"))]
    load_runs = to_sorted_rows(
        store.read(LOAD_RUNS), "run_id", "stop_reason", "processed"
    )
    assert load_runs == [
        (1, "short_page", 2),
        (2, "missing_page", 0),
        (3, "fetch_failed", 0),
    ]
    assert store.read(campaigns.PARSED_PAGES).count() == 8


def test_late_malformed_row_restores_previous_version(spark, data, output):
    def ingest_and_get_spend(row):
        append_rows(data, campaign_rows=[row])
        return to_sorted_rows(
            campaigns.campaign_spend_stream(spark, data, output=output),
            "client",
            "amount",
        )

    assert ingest_and_get_spend(
        scraped_row(1, 0, cells(7, client="Old", amount="1"))
    ) == [("Old", Decimal(1))]
    assert ingest_and_get_spend(
        scraped_row(2, 1, cells(7, client="New", amount="2"))
    ) == [("New", Decimal(2))]
    assert ingest_and_get_spend(scraped_row(2, 0, cells(7, amount="?"))) == [
        ("Old", Decimal(1))
    ]


def test_alert_feed_contains_closed_windows(matches_sql):
    matches_sql(alert_feed.asr_alert_feed, streams_sql.CLOSED_LOW_ASR_WINDOWS)


def test_alert_feed_emits_each_window_once_across_restarts(spark, data, output):
    first_count = count("A", "486", 1, time_after_noon(0))
    for batch, expected_alerts in [
        ([first_count], []),
        (
            [
                first_count,
                count("A", "503", 2, time_after_noon(1)),
                count("A", "200", 1, time_after_noon(40)),
            ],
            [(time_after_noon(0), 3)],
        ),
        (
            [first_count, count("A", "200", 1, time_after_noon(80))],
            [(time_after_noon(0), 3)],
        ),
    ]:
        append_rows(data, sip_counts=batch)
        feed_df = alert_feed.asr_alert_feed(spark, data, output=output, keep_open=True)
        assert to_sorted_rows(feed_df, "window_start", "total") == expected_alerts


def test_outlier_timestamps_do_not_suppress_alerts_and_final_windows_close(
    spark, data, output
):
    month_ahead = time_after_noon(30 * 1440)
    future_counts = [
        count("X", "200", 1, month_ahead, collected_at=time_after_noon(21)),
        count("X", "200", 2, month_ahead),
    ]
    append_rows(
        data,
        sip_counts=[
            count("A", "486", 1, time_after_noon(0)),
            count("B", "200", 1, time_after_noon(0)),
            *future_counts,
        ],
    )
    for minutes in (20, 40, 60):
        append_rows(data, sip_counts=[count("A", "486", 1, time_after_noon(minutes))])
    late_counts = [
        count("A", "200", 3, time_after_noon(0)),
        count("A", "200", 4, time_after_noon(60), collected_at=time_after_noon(91)),
    ]
    append_rows(
        data, sip_counts=[count("A", "486", 1, time_after_noon(80)), *late_counts]
    )

    def get_window_starts(**options):
        feed_df = alert_feed.asr_alert_feed(
            spark, data, output=output, files_per_batch=1, **options
        )
        return [start for (start,) in to_sorted_rows(feed_df, "window_start")]

    assert get_window_starts(keep_open=True) == [
        time_after_noon(0),
        time_after_noon(20),
        time_after_noon(40),
    ]
    assert (
        get_window_starts()
        == get_window_starts()
        == [time_after_noon(minutes) for minutes in range(0, 100, 20)]
    )
    quarantined_df = Store(spark, output).read(alert_feed.QUARANTINED_COUNTS)
    assert to_sorted_rows(quarantined_df, "calls", "reason") == [
        (1, "dated_ahead"),
        (3, "window_closed"),
        (4, "late"),
    ]
