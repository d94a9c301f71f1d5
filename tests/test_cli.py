"""Tests for the command-line interface."""

from datetime import date

import pytest

from tests.builders import call, count
from tests.support import append_rows, snapshot_files, to_sorted_rows
from trunkline import cli


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    assert "low_asr_routes" in parser.format_help()
    for job_name in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job_name, "--help"])
        assert f"trunkline {job_name}" in capsys.readouterr().out


def test_as_of_argument_is_required(capsys):
    with pytest.raises(SystemExit):
        cli.main(["campaign_previous_day", "in"])
    assert "required: --as-of" in capsys.readouterr().err


def test_save_option_writes_result_as_parquet(spark, data, output):
    append_rows(data, sip_counts=[count("A", "200", 1), count("A", "486", 9)])
    cli.main(["low_asr_routes", data, "--threshold", "10.5", "--save", output])
    assert to_sorted_rows(spark.read.parquet(output)) == [("S1", "A", 10, 1, 10)]


def test_export_request_is_parsed_from_json(spark, data, output, capsys):
    append_rows(data, call_records=[call(4711)])
    request_json = (
        '{"date_ini": "2026-03-01", "date_end": "2026-03-01", "device_id": 1}'
    )
    cli.main(
        [
            "cdr_period_export",
            data,
            "--request",
            request_json,
            "--exported-at",
            "2026-03-05T06:07",
            "--output",
            output,
        ]
    )
    assert (
        snapshot_files(output, "cdr_20260305_060700*.zip")
        and "4711" in capsys.readouterr().out
    )
