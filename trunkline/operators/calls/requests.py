"""Parse the time range and device filter of export requests, and select the matching calls."""

from dataclasses import asdict, astuple, dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trunkline.functions.clock import wall_clock
from trunkline.functions.measures import sum_money, total
from trunkline.functions.parsing import parse_iso_date, parse_seconds_of_day
from trunkline.operators.frames import deduplicate, look_up, union_all
from trunkline.operators.ordered import in_order

ALL_DEVICES = 0
_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class ExportRequest:
    """A continuous time range (``YYYY-MM-DD`` with optional ``HH:MM[:SS]``) and an optional device filter."""

    date_ini: str
    date_end: str
    time_ini: str | None = None
    time_end: str | None = None
    device_id: int | None = None

    def fingerprint(self) -> str:
        """Return a short hash that identifies this request, for use in directory names."""
        return sha256(repr(astuple(self)).encode()).hexdigest()[:12]


def parse_request_ranges(requests: DataFrame) -> DataFrame:
    """Add ``range_start``, the exclusive ``range_end``, ``device_filter`` and ``problem``.

    An explicit end time includes its whole second or minute; omitted times default to the whole day.
    ``problem`` names the first malformed field, or is ``empty_range``; in both cases the bounds are null.
    """

    def offset_or_default(field: str, offset: Column, default: int) -> Column:
        return F.when(F.expr(f"coalesce({field}, '') = ''"), default).otherwise(offset)

    time_ini = F.col("time_ini")
    time_end = F.col("time_end")
    end_precision_s = F.when(F.length(time_end) == len("HH:MM"), 60).otherwise(1)
    parsed_columns = {
        "_date_ini": parse_iso_date(F.col("date_ini")),
        "_date_end": parse_iso_date(F.col("date_end")),
        "_time_ini": offset_or_default("time_ini", parse_seconds_of_day(time_ini), 0),
        "_time_end": offset_or_default(
            "time_end",
            parse_seconds_of_day(time_end) + end_precision_s,
            _SECONDS_PER_DAY,
        ),
    }
    start = F.timestamp_add("SECOND", "_time_ini", "_date_ini")
    end = F.timestamp_add("SECOND", "_time_end", "_date_end")
    validation_error = F.coalesce(
        *(F.when(F.isnull(name), name.removeprefix("_")) for name in parsed_columns),
        F.when(end <= start, "empty_range"),
    )
    range_columns = {
        "range_start": F.when(validation_error.isNull(), start),
        "range_end": F.when(validation_error.isNull(), end),
        "device_filter": F.nullif("device_id", F.lit(ALL_DEVICES)),
        "problem": validation_error,
    }
    return (
        requests.withColumns(parsed_columns)
        .withColumns(range_columns)
        .drop(*parsed_columns)
    )


def filter_calls_by_request(calls: DataFrame, request: ExportRequest) -> DataFrame:
    """Return the calls that match one request. Its bounds are collected as literals for predicate pushdown."""
    request_df = calls.sparkSession.sql(
        "SELECT string(:date_ini) AS date_ini, string(:date_end) AS date_end, string(:time_ini) AS time_ini,"
        " string(:time_end) AS time_end, bigint(:device_id) AS device_id",
        asdict(request),
    )
    bounds = parse_request_ranges(request_df).first()
    if bounds.problem:
        raise ValueError(f"cannot serve {request}: {bounds.problem}")
    started_at = F.col("started_at")
    calls = calls.filter(started_at >= wall_clock(bounds.range_start))
    calls = calls.filter(started_at < wall_clock(bounds.range_end))
    return (
        calls
        if bounds.device_filter is None
        else calls.filter(F.col("device_id") == bounds.device_filter)
    )


def compute_request_sizes(requests: DataFrame, calls: DataFrame) -> DataFrame:
    """Compute the call count, talk time and charge that each well-formed request would export.

    A range join of requests to calls would emit every matching pair. Instead, a request's size is the
    cumulative total of its device's calls at the range end, minus the total at the range start.
    """
    ranges = parse_request_ranges(requests)
    bounds = ranges.filter("problem IS NULL").selectExpr(
        "request_id",
        f"coalesce(device_filter, {ALL_DEVICES}) AS scope",
        "stack(2, range_start, -1, range_end, 1) AS (instant, sign)",
    )
    totals_at_bounds = look_up(
        bounds, _compute_cumulative_totals(bounds, calls), ["scope", "instant"]
    )
    empty_ranges = ranges.filter("problem = 'empty_range'").select("request_id")
    return (
        union_all([totals_at_bounds, empty_ranges])
        .groupBy("request_id")
        .agg(
            total(F.expr("sign * call_count")).alias("call_count"),
            total(F.expr("sign * talk_seconds")).alias("talk_seconds"),
            sum_money(F.expr("sign * charge")).alias("charge"),
        )
    )


def _compute_cumulative_totals(bounds: DataFrame, calls: DataFrame) -> DataFrame:
    """For each distinct ``scope`` and ``instant`` in ``bounds``, total the scope's calls before that instant.

    A call counts towards its device's scope and the all-devices scope. Bounds are whole seconds, so calls
    are pre-aggregated per second, which caps even the busiest scope at 86,400 rows a day.
    """
    scoped_calls = (
        deduplicate(calls, "call_id")
        .withColumn("instant", F.window("started_at", "1 second")["start"])
        .withColumn(
            "scope",
            F.expr(f"explode(array({ALL_DEVICES}, nullif(device_id, {ALL_DEVICES})))"),
        )
        .filter("scope IS NOT NULL")
    )
    per_second = (
        union_all([scoped_calls, bounds])
        .groupBy("scope", "instant", F.isnotnull("call_id").alias("is_call"))
        .agg(
            F.count("call_id").alias("call_count"),
            total(F.expr("greatest(duration_s, 0)")).alias("talk_seconds"),
            sum_money("charge").alias("charge"),
        )
    )
    measures = {name: name for name in ("call_count", "talk_seconds", "charge")}
    cumulative = in_order(
        per_second,
        ["scope"],
        ["instant", "is_call"],
        block=F.to_date("instant"),
        totals=measures,
    )
    return cumulative.filter("NOT is_call")
