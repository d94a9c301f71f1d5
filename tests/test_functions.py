"""Tests for column expressions and markup helpers, on edge cases that Spark's defaults would mishandle."""

import csv
import io
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from trunkline.functions import clock, markup, parsing
from trunkline.functions.csv_text import csv_line
from trunkline.functions.measures import percent, format_percent
from trunkline.functions.text import WHITESPACE_PATTERN, WHITESPACE_CHARS, strip

# This local time does not exist in the test session's time zone because of a DST transition.
DST_GAP_TIME = datetime(2018, 11, 4, 0, 30)


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each input to its expected value."""

    def assert_expression(expression, expected: dict, input_type: str = "string"):
        input_df = spark.createDataFrame(
            [(value,) for value in expected], f"value {input_type}"
        )
        assert (
            dict(
                zip(
                    expected,
                    (
                        row[0]
                        for row in input_df.select(expression(F.col("value"))).collect()
                    ),
                )
            )
            == expected
        )

    return assert_expression


def test_parse_integer_accepts_only_optional_sign_and_ascii_digits(check):
    valid = {"0101": 101, "+7": 7, "-0": 0, "2147483647": 2**31 - 1}
    invalid = dict.fromkeys(
        ["2.480", "", " 1", "1\n", "1_000", "1e3", "٣", "2147483648", "+", None]
    )
    check(lambda text: parsing.parse_integer(text, "int"), valid | invalid)


def test_parses_brazilian_amounts(check):
    valid = {
        "R$\xa01.234,56": "1234.56",
        "0.05": "5",
        "R$ -1,000005": "-1.00001",
        "9.999.999,999994": "9999999.99999",
    }
    invalid = dict.fromkeys(
        ["", "R$ --", "-R$ 1,00", "1,2,3", "nan", "1e3", "9.999.999,999995"]
    )
    check(
        parsing.brazilian_amount,
        {text: Decimal(value) for text, value in valid.items()} | invalid,
    )


def test_portal_timestamps_are_validated_and_timezone_naive(check):
    valid = {
        "4/11/2018 0:30:0": DST_GAP_TIME,
        "2024-2-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    }
    out_of_range = [
        "2026-02-29 1:1:1",
        "2026-02-12 24:00:00",
        "2026-02-12 23:59:60",
        "0000-01-01 0:0:0",
    ]
    malformed = [
        "2026-02-12",
        "2026-02-12T08:30:00",
        "12/02/26 08:30:00",
        "2026-02-12 08:30:00.5",
    ]
    check(parsing.portal_time, valid | dict.fromkeys(out_of_range + malformed))


def test_wall_clock_arithmetic_ignores_session_timezone(check):
    periods = {
        DST_GAP_TIME: datetime(2018, 11, 4, 0, 20),
        datetime(1969, 1, 1, 0, 19, 59): datetime(1969, 1, 1),
    }
    check(lambda _: clock.period_start("value"), periods, "timestamp_ntz")
    check(
        clock.file_stamp,
        {DST_GAP_TIME.replace(microsecond=5): "20181104_003000"},
        "timestamp_ntz",
    )


def test_lookback_and_previous_day_bounds_cross_midnight():
    as_of = datetime(2026, 3, 1, 0, 5, 42)
    assert clock.get_lookback_bounds(as_of, 20) == (
        datetime(2026, 2, 28, 23, 45),
        datetime(2026, 3, 1, 0, 5),
    )
    assert clock.get_previous_day_bounds(as_of) == (
        datetime(2026, 2, 28),
        datetime(2026, 2, 28, 23, 59),
    )


def test_whitespace_definition_matches_in_spark_and_python(check):
    check(
        strip, {f"{WHITESPACE_CHARS}a \xa0b\u200b{WHITESPACE_CHARS}": "a \xa0b\u200b"}
    )
    all_chars = "".join(map(chr, range(0xD800)))
    check(
        lambda text: F.array_join(
            F.regexp_extract_all(text, F.lit(WHITESPACE_PATTERN), 0), ""
        ),
        {all_chars: WHITESPACE_CHARS},
    )


def test_format_percent_rounds_exact_double_half_to_even(spark):
    ratios_df = (
        spark.range(1, 400)
        .union(spark.range(2000, 40_001, 2000))
        .selectExpr("id", "explode(sequence(0, 60)) n")
    )
    formatted_cols = [
        format_percent(percent("n", "id"), decimals) for decimals in (1, 2)
    ]
    for total, part, one_decimal, two_decimals in (
        ratios_df.filter("n <= id").select("*", *formatted_cols).collect()
    ):
        assert (one_decimal, two_decimals) == (
            f"{part / total * 100:.1f}%",
            f"{part / total * 100:.2f}%",
        )


def test_csv_line_matches_stdlib_csv_writer(check):
    def format_with_stdlib(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    records = [
        ("a", None, ""),
        ("",),
        (None,),
        (),
        (' "x" ', "a,b", "c\\", "d\re", "f\ng"),
        ("", ""),
    ]
    expected = {fields: format_with_stdlib(fields) for fields in records}
    check(
        lambda fields_col: csv_line(fields_col, F.size(fields_col)),
        expected,
        "array<string>",
    )


def test_html_entities_are_decoded_once(check):
    expected = {
        "N&atilde;o &#237;&#xF3;": "Não íó",
        "&amp;lt;": "&lt;",
        "a & b": "a & b",
        None: None,
    }
    check(markup.decode_entities, expected)


@pytest.mark.parametrize(
    "start_tag",
    [
        '<table id="t">',
        "<TABLE class='a > b' ID='t'>",
        "<table\nid = t >",
        '<table title="id=x" id="t">',
    ],
)
def test_finds_element_by_id_regardless_of_attribute_syntax(start_tag):
    false_matches = '<!-- <table id="t">no</table> --><script>"<table id=t>no"</script><table data-id="t" id="T">no</table>'
    assert (
        markup.ElementFinder("table").with_id(
            f"{false_matches}{start_tag}yes</table>", "t"
        )
        == "yes"
    )


def test_cells_are_delimited_only_by_td_tags():
    row = '<td title="</td>"> a<br><b title="</td>">b</b>&nbsp;\n c </TD><td>1 < 2<td></td><tdx>no</tdx>'
    assert [
        markup.extract_clean_text(cell)
        for cell in markup.ElementFinder("td").contents(row)
    ] == ["ab c", "1 < 2", ""]


@pytest.mark.parametrize(
    "attribute",
    ['title="a<!--b"', "title='a>b<!--'", 'title="<script>"', "title=a<!--b"],
)
def test_comment_and_script_markers_in_attributes_are_ignored(attribute):
    page = f'<table id="t"><tr><td {attribute}>1</td></tr><!-- <tr><td title="x">2 --><tr><td>3</td></tr></table>'
    table = markup.ElementFinder("table").with_id(page, "t")
    assert [
        markup.extract_clean_text(row)
        for row in markup.ElementFinder("tr").contents(table)
    ] == ["1", "3"]
