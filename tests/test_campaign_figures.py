"""Boundary tests for the campaign jobs' metrics, with hand-computed expected values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.builders import (
    time_after_noon,
    campaign,
    cells,
    portal_page,
    portal_table_html,
    scraped_row,
)
from tests.support import append_rows, to_sorted_rows
from trunkline.plans import campaign_reports, campaign_scrapes

JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)


def billed_campaign(campaign_id, client, amount, **overrides) -> dict:
    defaults = {
        "file_count": 10,
        "sent": 10,
        "blacklisted": 0,
        "errors": 0,
        "status": "Finalizada",
        "cost_center": "",
    }
    return campaign(
        campaign_id, client=client, amount=Decimal(amount), **defaults | overrides
    )


def days(first_day: int, last_day: int) -> dict:
    return {
        "first_day": datetime(2026, 2, first_day),
        "last_day": datetime(2026, 2, last_day, 23, 59),
    }


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    """Return a function that runs a job on a small shared dataset."""
    history = [
        billed_campaign(1, "b", 20, registered_at=datetime(2026, 1, 31, 23, 59, 59)),
        billed_campaign(2, "b", 60, file_count=20, errors=5),
        billed_campaign(3, "b", 1, cost_center=None, blacklisted=1),
        billed_campaign(4, "B", 61),
        billed_campaign(
            5,
            None,
            -2,
            type_id=9,
            sent=0,
            status="Cancelada",
            registered_at=datetime(2026, 2, 2),
        ),
    ]
    types = [(1, "\tTexto\xa0"), (2, "Texto"), (3, "Voz  IA"), (4, None)]
    rows = [
        *[scraped_row(1, 0, cells(2))] * 2,
        scraped_row(1, 1, cells(7, sent="2.480")),
        scraped_row(1, 2, ["7"]),
        scraped_row(1, 0, cells("007"), page_no=1),
        scraped_row(1, 1, cells("s/n", type_name="texto"), page_no=1),
        scraped_row(2, 0, cells("02", registered_at="12/2/2026 8:30:0")),
        scraped_row(3, 0, cells(2, amount="61", type_name="Voz IA")),
        scraped_row(3, 1, cells(8, amount="0,5")),
    ]
    footers = [
        "<th>Total</th><td>R$ 9 R$ 1.000,00</td>",
        "<td> R$  2,5 </td>",
        "<td>R$ 99</td>",
    ]
    pages = [
        *[
            portal_page(
                1,
                0,
                portal_table_html(
                    cells(1), cells(2, amount="?"), ["x"], footers=footers
                ),
                **days(1, 2)
            )
        ]
        * 2,
        portal_page(2, 0, portal_table_html(), **days(3, 4)),
        portal_page(3, 0, None, final_url="https://portal.example/LOGIN", **days(6, 6)),
    ]
    data_dir = append_rows(
        str(tmp_path_factory.mktemp("campaigns")),
        campaign_history=history,
        campaign_types=[
            {"type_id": type_id, "type_name": name} for type_id, name in types
        ],
        campaign_rows=rows,
        campaign_pages=pages,
    )
    return lambda job, *columns: to_sorted_rows(job(spark, data_dir), *columns)


def test_page_summary_includes_first_two_footers(result):
    assert result(campaign_scrapes.campaign_page_summary) == [
        (1, 0, 3, 2, "TotalR$ 9 R$ 1.000,00", "R$ 2,5", False),
        (2, 0, 0, 0, None, None, False),
        (3, 0, 0, 0, None, None, True),
    ]


def test_footer_amount_is_parsed_after_last_currency_symbol(result):
    expected = [(1, 0, Decimal("1002.5"), Decimal("1234.56"), 1, Decimal("-232.06"))]
    assert result(campaign_scrapes.campaign_footer_check) == expected


def test_run_with_incomplete_pagination_leaves_load_gap(result):
    expected = [
        ("main", date(2026, 2, first_day), date(2026, 2, first_day + 1), 2)
        for first_day in (1, 5)
    ]
    assert result(campaign_scrapes.campaign_load_gaps) == expected


def test_deduplication_keeps_first_row_even_if_malformed(result):
    actual = result(
        campaign_scrapes.campaign_first_seen,
        "run_id",
        "page_no",
        "row_no",
        "campaign_id",
    )
    assert actual[:4] == [(1, 0, 0, 2), (1, 0, 1, 7), (1, 1, 1, None), (2, 0, 0, 2)]


def test_load_summary_counts_each_row_under_one_outcome(result):
    actual = result(campaign_scrapes.campaign_load_summary)
    assert actual[0] == ("all", None, None, 8, 1, 1, 2, 4)
    assert actual[1:3] == [("page", 1, 0, 3, 1, 0, 1, 1), ("page", 1, 1, 2, 0, 1, 1, 0)]
    assert ("run", 1, None, 5, 1, 1, 2, 1) in actual


def test_type_lookup_matches_names_exactly_and_picks_highest_id(result):
    actual = set(result(campaign_scrapes.campaign_type_lookup, "type_name", "type_id"))
    assert actual == {("Texto", 2), ("texto", None), ("Voz IA", None)}


def test_unknown_type_gets_suggested_id(result):
    assert result(campaign_scrapes.campaign_unknown_types) == [("Voz IA", 1, 61, 3)]


def test_billing_distinguishes_nulls_empty_strings_and_subtotals(result):
    assert [
        row[1:]
        for row in result(campaign_reports.campaign_client_billing)
        if row[0] == FEBRUARY
    ] == [
        ("client", None, None, 1, 0, -2, None),
        ("client", "B", None, 1, 10, 61, 6.1),
        ("client", "b", None, 2, 20, 61, 3.05),
        ("cost_center", None, "", 1, 0, -2, None),
        ("cost_center", "B", "", 1, 10, 61, 6.1),
        ("cost_center", "b", None, 1, 10, 1, 0.1),
        ("cost_center", "b", "", 1, 10, 60, 6),
        ("month", None, None, 4, 30, 120, 4),
    ]


def test_tied_clients_rank_by_code_point(result):
    expected = [
        (JANUARY, "b", 1, 20, 100, None),
        (FEBRUARY, "B", 1, 61, 50, None),
        (FEBRUARY, "b", 2, 61, 50, 1),
    ]
    assert result(campaign_reports.campaign_top_clients) == expected


def test_delivery_rates_use_weekly_totals_starting_on_monday(result):
    expected = [
        (date(2026, 1, 26), 1, "Texto", 4, 50, 80, 2, 10),
        (date(2026, 2, 2), 9, None, 1, 10, 0, 0, 0),
    ]
    assert result(campaign_reports.campaign_delivery_by_type) == expected


def test_price_at_exactly_three_times_lower_median_is_not_an_outlier(result):
    assert result(campaign_reports.campaign_price_outliers) == [
        (3, 1, 0.1, 2),
        (4, 1, 6.1, 2),
    ]


def test_history_audit_lists_each_finding(result):
    assert result(
        campaign_reports.campaign_history_audit, "campaign_id", "finding"
    ) == [
        (2, "unfinished"),
        (3, "over_delivered"),
        (5, "missing_value"),
        (5, "negative_value"),
        (5, "unknown_type"),
    ]


def test_stale_history_lists_changed_columns(result):
    changed_columns = "name cost_center client registered_at file_count sent blacklisted errors amount".split()
    assert result(campaign_reports.campaign_stale_history) == [
        (2, "changed", changed_columns, 1),
        (8, "missing", [], 0.5),
    ]


def test_formatting_only_change_does_not_create_new_version(result):
    actual = result(
        campaign_reports.campaign_versions,
        "campaign_id",
        "version_no",
        "run_id",
        "valid_from",
        "valid_to",
    )
    assert actual == [
        (2, 1, 1, time_after_noon(1), time_after_noon(3)),
        (2, 2, 3, time_after_noon(3), None),
        (8, 1, 3, time_after_noon(3), None),
    ]
