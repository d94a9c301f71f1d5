"""Compute the answer-seizure ratio (ASR): the percentage of a route's calls that end in code 200.

Routes are keyed by server and name, so ids that share a name are merged, but never across servers. Most
operators here take coded counts: grouping columns plus a response ``code`` and its number of ``calls``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trunkline.functions.clock import period_start, get_lookback_bounds, wall_clock
from trunkline.functions.measures import percent, format_percent
from trunkline.operators.frames import deduplicate, apply_by_key

LOW_ASR_THRESHOLD = 5.0
ANSWERED_CODE = "200"
ROUTE_KEY = ("server", "route")


def extract_response_code(label: Column | str) -> Column:
    """Extract a label's first three consecutive digits, or null. For example, ``Interno 2004`` gives 200."""
    return F.regexp_substr(label, F.lit("[0-9]{3}"))


def answered_calls() -> Column:
    """Return ``calls`` if the code is 200, otherwise 0. Other 2xx codes do not count as answered."""
    return F.expr(f"if(code = '{ANSWERED_CODE}', calls, 0)")


def with_code_and_period(counts: DataFrame) -> DataFrame:
    """Add each count's response ``code``, ``period_start`` and ``call_day``."""
    return counts.withColumns(
        {
            "code": extract_response_code("sip_label"),
            "period_start": period_start("ts"),
            "call_day": F.to_date("ts"),
        }
    )


def prepare_counts(counts: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Keep counts with calls, deduplicate them and apply ``with_code_and_period``.

    Duplicates match in every column, so they can be dropped within ``apply_by_key``, sharing a shuffle
    with a downstream aggregation on ``group_keys``.
    """
    counts = counts.filter("calls > 0")
    if not group_keys:
        return with_code_and_period(deduplicate(counts, "count_id"))
    coded_counts = with_code_and_period(counts)
    return apply_by_key(
        coded_counts,
        group_keys,
        lambda df: deduplicate(df, *group_keys, "count_id"),
        half_tasks=True,
    )


def aggregate_route_totals(coded_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``total``, ``answered`` and unrounded ``asr`` per ``keys``. The total includes labels with no code."""
    totals = coded_counts.groupBy(*keys).agg(
        F.sum("calls").alias("total"), F.sum(answered_calls()).alias("answered")
    )
    return totals.withColumn("asr", percent("answered", "total"))


def compute_route_asr(
    counts: DataFrame, *grain: str, one_shuffle: bool = False
) -> DataFrame:
    """Prepare raw counts and apply ``aggregate_route_totals`` per server, route and ``grain``.

    ``one_shuffle`` saves a shuffle at the cost of a second scan of the keys. Use it when the grain is
    so fine that aggregation barely reduces the row count.
    """
    keys = [*ROUTE_KEY, *grain]
    return aggregate_route_totals(
        prepare_counts(counts, keys if one_shuffle else ()), keys
    )


def is_low_asr(threshold: float = LOW_ASR_THRESHOLD) -> Column:
    """Return whether ``asr`` is strictly below the threshold, regardless of call volume."""
    return F.col("asr") < threshold


def count_calls_by_code(coded_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum calls per ``keys`` and code, adding the group's ``total``, ``answered`` and ``asr`` to each row.

    Labels with no code are grouped under null, so a group has at most 1,001 rows.
    """
    group_window = Window.partitionBy(*keys)
    return (
        coded_counts.groupBy(*keys, "code")
        .agg(F.sum("calls").alias("calls"))
        .withColumns(
            {
                "total": F.sum("calls").over(group_window),
                "answered": F.sum(answered_calls()).over(group_window),
            }
        )
        .withColumn("asr", percent("answered", "total"))
    )


def compute_code_shares(coded_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each code's percentage of its group. Labels with no code count in the total but get no row."""
    code_counts = count_calls_by_code(coded_counts, keys).filter("code IS NOT NULL")
    return code_counts.select(
        *keys, "code", "calls", "total", percent("calls", "total").alias("pct")
    )


def flag_low_asr_routes(
    coded_counts: DataFrame, keys: Sequence[str], threshold: float = LOW_ASR_THRESHOLD
) -> DataFrame:
    """Return the groups with a low ASR, each with a ``code_summary`` like ``486: 90.6% | 503: 6.2%``."""
    share_text = F.concat(
        "code", F.lit(": "), format_percent(percent("calls", "total"), 1)
    )
    sorted_shares = F.sort_array(
        F.collect_list(F.struct(-F.col("calls"), share_text.alias("share")))
    )
    return (
        count_calls_by_code(coded_counts, keys)
        .filter(is_low_asr(threshold))
        .groupBy(*keys, "total", "answered", "asr")
        .agg(F.array_join(sorted_shares["share"], " | ").alias("code_summary"))
    )


def filter_trailing_period(
    counts: DataFrame, as_of: datetime, lookback_minutes: int
) -> DataFrame:
    """Keep counts from the last ``lookback_minutes`` whole minutes before ``as_of``.

    Adds the window bounds as ``period_start`` and ``period_end``.
    """
    start, end = map(wall_clock, get_lookback_bounds(as_of, lookback_minutes))
    period_counts = counts.filter((F.col("ts") >= start) & (F.col("ts") < end))
    return period_counts.withColumns({"period_start": start, "period_end": end})
