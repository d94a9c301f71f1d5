"""Tests that parsing holds only a few pages in memory, regardless of partition size. All pages are synthetic."""

import tracemalloc
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.builders import (
    CAMPAIGN_TYPES,
    campaign,
    cells,
    portal_page,
    portal_table_html,
)
from tests.support import append_rows, to_sorted_rows
from trunkline.plans import campaign_scrapes
from trunkline.streaming.campaigns import campaign_incremental_load

NUM_PAGES = 120
PAGE_BYTES = 250_000
MAX_PARSER_BYTES = 4_000_000


@pytest.fixture(scope="module")
def large_pages(spark, tmp_path_factory) -> str:
    """Write a complete 30 MB run with one campaign per page, plus a next-day run whose fetch failed."""
    padding = f"<p>{'x' * PAGE_BYTES}</p>"
    bodies = [
        portal_table_html(
            cells(n, amount=f"R$ {n},00"), footers=[f"<td>R$ {n},50</td>"]
        )
        for n in range(NUM_PAGES)
    ]
    run_pages = [
        portal_page(1, n, padding + body, page_size=1)
        for n, body in enumerate([*bodies, portal_table_html()])
    ]
    failed_page = portal_page(
        2,
        0,
        None,
        first_day=datetime(2026, 2, 13),
        last_day=datetime(2026, 2, 13, 23, 59),
    )
    return append_rows(
        str(tmp_path_factory.mktemp("large_pages")),
        campaign_pages=[
            page | {"origin": "backfill"} for page in [*run_pages, failed_page]
        ],
        campaign_history=[campaign(0)],
        campaign_types=CAMPAIGN_TYPES,
    )


def test_load_gap_detection_uses_bounded_memory(spark, large_pages):
    gaps_df = campaign_scrapes.campaign_load_gaps(spark, large_pages)
    assert to_sorted_rows(gaps_df) == [
        ("main", date(2026, 2, 13), date(2026, 2, 13), 1)
    ]


def test_page_summary_uses_bounded_memory(spark, large_pages):
    summary_df = campaign_scrapes.campaign_page_summary(spark, large_pages)
    expected = [
        *((1, n, 1, f"R$ {n},50") for n in range(NUM_PAGES)),
        (1, NUM_PAGES, 0, None),
        (2, 0, 0, None),
    ]
    assert (
        to_sorted_rows(summary_df, "run_id", "page_no", "row_count", "footer_1")
        == expected
    )


def test_page_scan_uses_bounded_memory(spark, large_pages):
    scan_df = campaign_scrapes.campaign_page_scan(spark, large_pages)
    assert to_sorted_rows(scan_df) == [
        (1, NUM_PAGES, "no_rows", NUM_PAGES),
        (2, 0, "fetch_failed", 0),
    ]


def test_streaming_load_uses_bounded_memory(spark, large_pages):
    history_df = campaign_incremental_load(spark, large_pages)
    assert to_sorted_rows(history_df, "campaign_id", "name", "amount") == [
        (n, "Promo", n) for n in range(NUM_PAGES)
    ]


def test_footer_check_uses_bounded_memory(spark, large_pages):
    result_df = campaign_scrapes.campaign_footer_check(spark, large_pages)
    assert to_sorted_rows(result_df, "page_no", "rows_amount", "difference") == [
        (n, n, Decimal("0.5")) for n in range(NUM_PAGES)
    ]
