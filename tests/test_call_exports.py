"""Tests for the output, input validation and idempotency of the call export jobs."""

import csv
import io
import zipfile
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.builders import time_after_noon, call, cdr_page, envelope, request
from tests.support import append_rows, snapshot_files, to_sorted_rows
from trunkline.operators.calls.requests import ExportRequest
from trunkline.operators.paging import PAGES_PER_BLOCK
from trunkline.plans import call_exports as jobs
from trunkline.sinks.store import Store

ARCHIVE_NAME = "cdr_20260301_120000.zip"


def read_zipped_csv(path: Path) -> str:
    with zipfile.ZipFile(path) as archive:
        assert archive.namelist() == [f"{path.stem}.csv"]
        return archive.read(f"{path.stem}.csv").decode()


@pytest.fixture
def answered_requests(spark, data):
    """Write eight requests with the same timestamp and their response pages. Only the first three succeed."""
    pages = [
        cdr_page(1, 0, envelope([{"id": 1, "to": "a,b"}, {"id": 2}], total=3)),
        cdr_page(1, 1, envelope([{"to": 'é"', "id": 3}], total=3)),
        cdr_page(1, 2, envelope([{"past": "the end"}], total=3)),
        cdr_page(2, 0, envelope([], total=0)),
        cdr_page(3, 0, envelope([{"id": None}])),
        cdr_page(4, 0, envelope([{"id": 1}, {"id": 2, "to": "x"}], total=2)),
        cdr_page(5, 0, '{"error":1,"reason":"bad range"}'),
        cdr_page(6, 0, envelope([{"id": 1}]), http_status=500),
        cdr_page(7, 0, envelope([{"id": 1}, {"id": 2}], total=9)),
    ]
    return append_rows(
        data, cdr_requests=map(request, range(1, 9)), cdr_pages=pages * 2
    )


def test_export_writes_one_archive_per_successful_request(
    spark, answered_requests, output
):
    jobs.cdr_export_job(spark, answered_requests, output=output)
    csv_by_archive = {
        name: read_zipped_csv(Path(output, "archives", name))
        for name in snapshot_files(f"{output}/archives")
    }
    assert csv_by_archive == {
        f"request_id=1/{ARCHIVE_NAME}": 'id,to\r\n1,"a,b"\r\n2,\r\n3,"é"""\r\n',
        f"request_id=2/{ARCHIVE_NAME}": "",
        f"request_id=3/{ARCHIVE_NAME}": 'id\r\n""\r\n',
    }
    outcomes_df = Store(spark, output).read(jobs.EXPORT_OUTCOMES)
    assert to_sorted_rows(outcomes_df, "request_id", "status", "failure", "reason")[
        3:
    ] == [
        (4, "FAILURE", "extra_key", "to"),
        (5, "FAILURE", "api", "bad range"),
        (6, "FAILURE", "http", "HTTP 500"),
        (7, "FAILURE", "missing_page", None),
        (8, "PENDING", None, None),
    ]


def test_export_rerun_writes_only_missing_archives(spark, answered_requests, output):
    jobs.cdr_export_job(spark, answered_requests, output=output)
    files_before = snapshot_files(output, "*.zip")
    append_rows(answered_requests, cdr_pages=[cdr_page(7, 1, envelope([]))])
    outcomes_df = jobs.cdr_export_job(spark, answered_requests, output=output)
    assert dict(
        snapshot_files(output, "*.zip").items() - files_before.items()
    ).keys() == {f"archives/request_id=7/{ARCHIVE_NAME}"}
    assert outcomes_df.filter("status = 'SUCCESS'").count() == 4
    assert Store(spark, output).read(jobs.EXPORT_OUTCOMES).count() == 8


def test_export_preserves_row_order_across_page_blocks(spark, data, output):
    num_pages = 3 * PAGES_PER_BLOCK
    pages = [
        cdr_page(
            1, n, envelope([{"id": 2 * n}, {"id": 2 * n + 1}], total=2 * num_pages)
        )
        for n in range(num_pages)
    ]
    append_rows(data, cdr_requests=[request(1)], cdr_pages=pages[::-1])
    jobs.cdr_export_job(spark, data, output=output)
    expected_lines = ["id", *map(str, range(2 * num_pages))]
    assert (
        read_zipped_csv(Path(output, "archives/request_id=1", ARCHIVE_NAME)).split()
        == expected_lines
    )
    assert to_sorted_rows(
        jobs.cdr_csv_projection(spark, data), "line_no", "csv_line"
    ) == list(enumerate(expected_lines))


def test_invalid_pages_are_quarantined_or_raise_in_strict_mode(
    spark, answered_requests, output
):
    jobs.cdr_page_records(spark, answered_requests, output=output)
    quarantined_df = Store(spark, output).read(jobs.INVALID_PAGES)
    assert to_sorted_rows(quarantined_df) == [
        (5, 0, 200, "api", "bad range"),
        (6, 0, 500, "http", "HTTP 500"),
    ]
    with pytest.raises(ValueError, match="bad range|HTTP 500"):
        jobs.cdr_page_records(spark, answered_requests, strict=True)


def test_rejects_trailing_content_after_json_envelope(spark, data, output):
    suffixes = [" \n", "]} <html>502", '],"x":[1', ",{}]}", "}", ",null", "{}"]
    pages = [
        cdr_page(request_id, 0, envelope([{"id": 1}]) + suffix)
        for request_id, suffix in enumerate(suffixes)
    ]
    append_rows(data, cdr_requests=map(request, range(len(suffixes))), cdr_pages=pages)
    outcomes = to_sorted_rows(
        jobs.cdr_export_job(spark, data, output=output), "request_id", "failure"
    )
    assert outcomes == list(enumerate([None, *["malformed"] * 6]))
    assert to_sorted_rows(jobs.cdr_page_records(spark, data), "request_id") == [(0,)]


def test_json_integer_literals_are_preserved_verbatim(spark, data):
    body = '{"error": -0, "data": [{"a":-0,"b": "x\\":-0,", "c":-10,"d":1e-0,"e":123456789012345678901,"f":-0 }]}'
    values = (
        jobs.cdr_page_records(
            spark, append_rows(data, cdr_pages=[cdr_page(1, 0, body)])
        )
        .first()
        .field_values
    )
    assert values == ["-0", 'x":-0,', "-10", "1.0", "123456789012345678901", "-0"]


def test_projection_reports_extra_keys(spark, answered_requests, output):
    jobs.cdr_csv_projection(spark, answered_requests, output=output)
    assert to_sorted_rows(Store(spark, output).read(jobs.EXTRA_KEYS)) == [
        (1, "past"),
        (4, "to"),
    ]


def test_invalid_requests_are_quarantined(spark, data, output):
    append_rows(
        data,
        cdr_requests=[
            request(1),
            request(2, time_end="24:00"),
            request(3, date_end="2026-02-28"),
        ],
    )
    jobs.cdr_request_validation(spark, data, output=output)
    rejected_df = Store(spark, output).read(jobs.REJECTED_REQUESTS)
    assert to_sorted_rows(rejected_df, "request_id", "problem") == [
        (2, "time_end"),
        (3, "empty_range"),
    ]


def test_schema_drift_distinguishes_value_types(spark, data):
    values = [None, "12", 12, 1.5, 1e300, 10**30, True, [1], {"a": 1}]
    append_rows(
        data,
        cdr_pages=[cdr_page(1, 0, envelope([{}, *({"k": value} for value in values)]))],
    )
    assert to_sorted_rows(jobs.cdr_schema_drift(spark, data)) == [
        (time_after_noon().date(), "k", 10, 9, 1, 1, 4, 3)
    ]


@pytest.fixture
def export(spark, data, output):
    """Write two files of call records and return a function that exports them with a fixed export timestamp."""
    append_rows(
        data,
        call_records=[
            call(1, time_after_noon(0), extra='a,"b"\r\n\\'),
            call(2, time_after_noon(1, 59.5), device_id=2),
        ],
    )
    append_rows(
        data,
        call_records=[
            call(3, time_after_noon(1), device_id=None),
            call(4, time_after_noon(2)),
        ],
    )

    def run_export(time_end="12:01", device_id=None, **options):
        export_request = ExportRequest(
            "2026-03-01", "2026-03-01", "", time_end, device_id
        )
        return jobs.cdr_period_export(
            spark,
            data,
            request=export_request,
            exported_at=time_after_noon(),
            output=output,
            **options,
        )

    return run_export


def test_period_export_is_idempotent_and_not_overwritten_by_another_request(
    export, output
):
    assert to_sorted_rows(export(), "call_id") == [(1,), (2,), (3,)]
    files_before = snapshot_files(output)
    assert len(files_before) == 2 and all(
        Path(name).name.startswith("cdr_20260301_120000") for name in files_before
    )
    assert to_sorted_rows(export(device_id=2), "call_id") == [(2,)]
    assert to_sorted_rows(export(), "call_id") == [(1,), (2,), (3,)]
    assert len(snapshot_files(output).items() - files_before.items()) == 1


def test_period_export_writes_single_archive(export, output):
    export(single_archive=True)
    (name,) = snapshot_files(output)
    records = list(
        csv.DictReader(io.StringIO(read_zipped_csv(Path(output, name)), newline=""))
    )
    assert {record["call_id"]: record["extra"] for record in records} == {
        "1": 'a,"b"\r\n\\',
        "2": "",
        "3": "",
    }


def test_period_export_without_calls_writes_one_empty_csv(export, output):
    assert export(device_id=9).isEmpty()
    assert [read_zipped_csv(Path(output, name)) for name in snapshot_files(output)] == [
        ""
    ]


def test_period_export_rejects_invalid_request(export):
    with pytest.raises(ValueError, match=": time_end"):
        export(time_end="25:00")


def test_archive_merge_is_incremental_and_idempotent(spark, data, output):
    def make_record(call_id, day, charge):
        return {
            "call_id": call_id,
            "started_at": f"2026-02-0{day} 10:00:00",
            "charge": charge,
        }

    def run_merge():
        return to_sorted_rows(
            jobs.cdr_archive_merge(spark, data, output=output),
            "call_id",
            "charge",
            "times_seen",
        )

    append_rows(
        data,
        cdr_pages=[
            cdr_page(
                1,
                0,
                envelope(
                    [
                        make_record(1, 1, "1"),
                        make_record(2, 2, "1"),
                        make_record(3, 3, "1"),
                        {},
                    ]
                ),
            )
        ],
    )
    first_result = run_merge()
    files_before = snapshot_files(f"{output}/call_archive", "*.parquet")
    assert run_merge() == first_result
    assert snapshot_files(f"{output}/call_archive", "*.parquet") == files_before

    newer_page = cdr_page(
        2, 0, envelope([make_record("1", 4, "2")]), fetched_at=time_after_noon(1)
    )
    older_page = cdr_page(
        3, 0, envelope([make_record(2, 2, "3")]), fetched_at=datetime(2026, 1, 1)
    )
    append_rows(data, cdr_pages=[newer_page, older_page])
    assert run_merge() == [(1, Decimal(2), 2), (2, Decimal(1), 2), (3, Decimal(1), 1)]
    store = Store(spark, output)
    assert store.days(jobs.CALL_ARCHIVE) == {"2026-02-02", "2026-02-03", "2026-02-04"}
    assert to_sorted_rows(store.read(jobs.INVALID_RECORDS), "row_no", "problem") == [
        (3, "call_id")
    ]
