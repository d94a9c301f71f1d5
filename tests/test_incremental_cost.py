"""A further batch or run costs what it brings, not what is already stored."""

from collections import Counter, defaultdict
from datetime import date, datetime
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    CAMPAIGN_TYPES,
    time_after_noon,
    call,
    campaign,
    cdr_page,
    cells,
    chart_html,
    count,
    envelope,
    poll,
    portal_page,
    portal_table_html,
    request,
    route_select_html,
    scraped_row,
    sip_page,
)
from tests.support import (
    append_rows,
    assert_matches_sql,
    snapshot_files,
    to_sorted_rows,
)
from tests.test_streams import STREAMS
from trunkline.operators import ids
from trunkline.operators.calls import export as call_export
from trunkline.operators.campaigns import export as campaign_export
from trunkline.operators.routes import export as route_export
from trunkline.plans import call_exports, campaign_scrapes, route_monitor
from trunkline.sinks.store import Store
from trunkline.sources import scans
from trunkline.workspace import run_concurrently

NUM_BATCHES = 20


def make_incremental_batch(number: int) -> dict[str, list[dict]]:
    """An hour of calls, counts and pages and a day of campaigns. Each table also brings one late row."""

    def hour(batch: int) -> datetime:
        return time_after_noon(60 * (batch - 12))

    def registered(batch: int, place: int) -> list[str]:
        return cells(
            1000 * batch + place,
            registered_at=str(time_after_noon(1440 * batch)),
            sent=str(number),
        )

    now = hour(number)
    day = time_after_noon(1440 * number)
    long_ago = number // 2
    scraped = [
        *(registered(number, place) for place in range(5)),
        registered(long_ago, 0),
        cells("?"),
    ]
    page = portal_page(
        number,
        0,
        portal_table_html(*scraped),
        page_size=9,
        last_day=day,
        fetched_at=day,
    )
    counts = [count(route, "486", 1, now) for route in "ABCDEFGH"]
    charts = [
        sip_page(1000 * number, route, chart_html(("486", 1))) for route in "12345"
    ]
    return {
        "call_records": [
            *(call(None, now) for _ in range(30)),
            call(None, hour(long_ago), stored_at=now),
        ],
        "sip_counts": [*counts, count("A", "200", 1, hour(long_ago), collected_at=now)],
        "sip_polls": [
            poll(
                1000 * number,
                route_select_html(*zip("123456", "ABCDEF")),
                period_start=now,
            )
        ],
        "sip_pages": [
            *charts,
            sip_page(1000 * (number - 2), "6", chart_html(("200", 1))),
        ],
        "campaign_pages": [page],
        "campaign_rows": [
            scraped_row(number, place, row) for place, row in enumerate(scraped)
        ],
    }


def test_the_twentieth_batch_opens_and_writes_about_as_much_as_the_fifth(
    spark, data, tmp_path, monkeypatch
):
    append_rows(data, campaign_types=CAMPAIGN_TYPES, campaign_history=[])
    for number in range(NUM_BATCHES):
        append_rows(data, **make_incremental_batch(number))
    opened = defaultdict(set)
    costs = defaultdict(list)
    scan, commit = Store._scan, Store.commit

    def noting_scan(store, table, folders):
        opened[store.uri].update(folders)
        return scan(store, table, folders)

    def noting_commit(store):
        added = store._used_folders() - Store(spark, store.uri)._used_folders()
        root = Path(urlparse(store.uri).path)
        files = [
            file
            for folder in opened.pop(store.uri, set()) | added
            for file in (root / folder).glob("*.parquet")
        ]
        costs[root.name].append(
            Counter(
                files=len(files),
                rows=sum(pq.read_metadata(file).num_rows for file in files),
            )
        )
        commit(store)

    def run(job):
        result = job(
            spark, data, output=str(tmp_path / job.__name__), files_per_batch=1
        )
        assert_matches_sql(result, data, STREAMS[job][0])

    monkeypatch.setattr(Store, "_scan", noting_scan)
    monkeypatch.setattr(Store, "commit", noting_commit)
    run_concurrently(spark, *(partial(run, job) for job in STREAMS))
    growth = {
        (name, measure): (batches[4][measure], batches[NUM_BATCHES - 1][measure])
        for name, batches in costs.items()
        for measure in ("files", "rows")
    }
    assert len(costs) == len(STREAMS) and not {
        key: pair for key, pair in growth.items() if pair[1] > 1.5 * pair[0]
    }


@pytest.fixture
def pages_given(monkeypatch):
    """Notes the scan ids of the pages that a function gets from now on, as its argument at ``place``."""

    def watch(module, function: str, key: str, place: int = 0) -> set:
        original, seen = getattr(module, function), set()

        def noting(*arguments):
            seen.update(scan_id for (scan_id,) in to_sorted_rows(arguments[place], key))
            return original(*arguments)

        monkeypatch.setattr(module, function, noting)
        return seen

    return watch


@pytest.mark.parametrize(
    ("job", "module", "parser"),
    [
        (call_exports.cdr_export_job, call_export, "page_shapes"),
        (call_exports.cdr_page_scan, scans, "page_facts"),
    ],
)
def test_the_pages_of_a_finished_request_are_not_parsed_again(
    spark, data, output, pages_given, job, module, parser
):
    def ask(*request_ids):
        pages = [
            cdr_page(request_id, 0, envelope([{"id": 1}])) for request_id in request_ids
        ]
        return job(
            spark,
            append_rows(data, cdr_requests=map(request, request_ids), cdr_pages=pages),
            output=output,
        )

    ask(1, 3)
    parsed = pages_given(module, parser, "request_id")
    assert to_sorted_rows(ask(2), "request_id", "record_count") == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]
    assert parsed == {2}


def test_the_hourly_export_parses_and_rewrites_only_its_due_polls(
    spark, data, output, pages_given
):
    listing = route_select_html(("1", "A"))
    hourly = partial(poll, body=listing, origin="browser")
    polls = [hourly(1), poll(2, listing), hourly(3, started_at=time_after_noon(80))]
    append_rows(
        data,
        sip_polls=polls,
        sip_pages=[
            sip_page(poll_id, "1", chart_html(("200", 1))) for poll_id in (1, 2, 3)
        ],
    )
    parsed = pages_given(route_export, "csv_blocks", "poll_id", place=1)
    route_monitor.sip_hourly_csv_export(spark, data, output=output)
    before = snapshot_files(output)
    assert to_sorted_rows(
        route_monitor.sip_hourly_csv_export(
            spark, data, output=output, since=time_after_noon(80)
        ),
        "poll_id",
    ) == [(3,)]
    assert parsed == {1, 3}
    assert [name for name, _ in snapshot_files(output).items() - before.items()] == [
        "csv/rotas_3.csv"
    ]


def test_the_daily_export_shuffles_only_the_new_day(spark, data, output, pages_given):
    def export(day, **options):
        page = portal_page(
            day,
            0,
            portal_table_html(cells(1)),
            origin="daily_csv",
            first_day=datetime(2026, 2, day),
        )
        append_rows(data, campaign_pages=[page])
        return to_sorted_rows(
            campaign_scrapes.campaign_daily_csv_export(
                spark, data, output=output, **options
            ),
            "run_id",
        )

    export(1)
    shuffled = pages_given(campaign_export, "csv_blocks", "run_id")
    assert (export(2), shuffled) == ([(1,), (2,)], {2})
    assert export(3, since=date(2026, 2, 3)) == [(3,)]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_one_old_id_does_not_widen_a_batchs_ranges(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(ids, "MAX_BROADCAST_ROWS", broadcast_rows)
    wanted = ids.Ids.of(
        spark.createDataFrame(zip([5, 9000, 9002, 9002, None]), "id long"), "id"
    )
    assert wanted.ranges == [(5, 5), (9000, 9002)] and not wanted.overlap(6, 8999)
    assert to_sorted_rows(wanted.select(spark.range(10_000))) == [
        (5,),
        (9000,),
        (9002,),
    ]
    extremes = spark.createDataFrame(zip([-(2**63), 2**63 - 1]), "id long")
    assert ids.Ids.of(extremes, "id").select(extremes).count() == 2
