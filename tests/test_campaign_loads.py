"""Tests for the output of the campaign load and export jobs, with hand-computed expected values."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.builders import (
    CAMPAIGN_TYPES,
    time_after_noon,
    campaign,
    cells,
    portal_page,
    portal_table_html,
    scraped_row,
)
from tests.support import append_rows, snapshot_files, to_sorted_rows
from trunkline.plans import campaign_scrapes
from trunkline.sinks.history import REJECTED_ROWS
from trunkline.sinks.store import Store

HEADER = "id_campanha,tipo,nome,centro_custo,cliente,registro,arquivo,envios,blacklist,erros,valor,status\r\n"
RECORD = 'Texto,Promo,CC1,Cliente A,2026-02-12 08:30:00,100,90,4,6,"R$ 1.234,56"'


@pytest.fixture
def data(spark, data):
    """Write input tables with one campaign type and three historical campaigns with distinct dates (one null)."""
    history = [
        campaign(99, registered_at=None),
        campaign(100),
        campaign(102, registered_at=datetime(2026, 2, 2)),
    ]
    return append_rows(data, campaign_types=CAMPAIGN_TYPES, campaign_history=history)


def test_type_casting_quarantines_rejected_rows_with_raw_cells(spark, data, output):
    invalid_cells = cells(1, errors="", amount="?")
    append_rows(
        data,
        campaign_rows=[
            scraped_row(1, 0, invalid_cells),
            scraped_row(1, 0, invalid_cells),
            scraped_row(1, 1, cells(1)),
        ],
    )
    campaign_scrapes.campaign_typed_rows(spark, data, output=output)
    assert to_sorted_rows(Store(spark, output).read(REJECTED_ROWS)) == [
        (1, 0, 0, "errors", invalid_cells, time_after_noon(1))
    ]


def test_range_export_writes_one_file_per_successful_run(spark, data, output):
    pages = [
        portal_page(
            1, 1, portal_table_html(cells(1, status="Pausada", thirteenth="cut"))
        ),
        portal_page(1, 0, portal_table_html(cells("s/n"), ["too short"])),
        portal_page(2, 0, portal_table_html()),
        portal_page(3, 0, portal_table_html(cells(1))),
        portal_page(3, 1, "<form>", final_url="https://portal.example/Login"),
        portal_page(4, 0, None),
    ]
    append_rows(data, campaign_pages=[page | {"origin": "range_csv"} for page in pages])
    campaign_scrapes.campaign_csv_export(spark, data, output=output)
    assert {
        name: Path(output, "csv", name).read_bytes().decode()
        for name in snapshot_files(f"{output}/csv")
    } == {
        "historico_1.csv": f"{HEADER}s/n,{RECORD},\r\n1,{RECORD},Pausada\r\n",
        "historico_2.csv": HEADER,
    }
    failed_df = Store(spark, output).read(campaign_scrapes.FAILED_EXPORTS)
    assert to_sorted_rows(failed_df, "run_id", "failure") == [
        (3, "session_expired"),
        (4, "fetch_failed"),
    ]


def test_daily_export_overwrites_only_its_own_file(spark, data, output):
    def make_page(run_id, day, body):
        return portal_page(
            run_id,
            0,
            body,
            origin="daily_csv",
            account="../a",
            first_day=datetime(2026, 2, day),
        )

    append_rows(
        data,
        campaign_pages=[
            make_page(1, 11, portal_table_html(cells(1))),
            make_page(2, 12, portal_table_html(cells(2))),
        ],
    )
    campaign_scrapes.campaign_daily_csv_export(spark, data, output=output)
    files_before = snapshot_files(f"{output}/csv")
    append_rows(
        data,
        campaign_pages=[
            make_page(3, 12, portal_table_html(cells(3))),
            make_page(4, 12, None),
        ],
    )
    summary_df = campaign_scrapes.campaign_daily_csv_export(spark, data, output=output)
    assert to_sorted_rows(summary_df, "run_id", "row_count", "failed_runs") == [
        (1, 1, 0),
        (3, 1, 1),
    ]
    ((changed_file, _),) = (
        snapshot_files(f"{output}/csv").items() - files_before.items()
    )
    assert changed_file == "account=..%2Fa/historico_20260212.csv"
    assert (
        Path(output, "csv", changed_file).read_bytes().decode()
        == f"{HEADER}3,{RECORD},\r\n"
    )
