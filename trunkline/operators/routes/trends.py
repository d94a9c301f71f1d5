"""Answer-seizure ratio (ASR) trends over time and across the network.

Window functions here run over daily or per-period aggregates, so a route's row count is bounded
by the time range rather than by its call volume.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trunkline.functions.clock import PERIOD_MINUTES, minutes, wall_clock
from trunkline.functions.measures import percent, total
from trunkline.operators.calls.usage import IS_ANSWERED, deduplicate_calls
from trunkline.operators.ordered import in_order
from trunkline.operators.routes.asr import (
    LOW_ASR_THRESHOLD,
    ROUTE_KEY,
    answered_calls,
    prepare_counts,
    is_low_asr,
    compute_route_asr,
)

# SIP response codes for calls that reached the destination but were ended by the callee or cancelled by the caller.
USER_FAILURE_CODES = ("480", "486", "487", "600", "603")


def compute_asr_rollup(
    counts: DataFrame, threshold: float = LOW_ASR_THRESHOLD
) -> DataFrame:
    """Compute daily ASR per route, per server, per route name across servers and for the whole network."""
    level_expr = """CASE WHEN grouping(server) = 0 THEN if(grouping(route) = 0, 'route', 'server')
                    ELSE if(grouping(route) = 0, 'route_name', 'network') END AS level"""
    grouping_sets = [
        ["call_day", *ROUTE_KEY],
        ["call_day", "server"],
        ["call_day", "route"],
        ["call_day"],
    ]
    totals = (
        compute_route_asr(counts, "call_day")
        .groupingSets(grouping_sets, "call_day", *ROUTE_KEY)
        .agg(
            F.expr(level_expr),
            F.sum("total").alias("total"),
            F.sum("answered").alias("answered"),
            F.count_if(is_low_asr(threshold)).alias("low_routes"),
        )
    )
    asr = percent("answered", "total").alias("asr")
    return totals.select(
        "call_day", "level", *ROUTE_KEY, "total", "answered", asr, "low_routes"
    )


def sliding_hours(period_totals: DataFrame) -> DataFrame:
    """Compute each server's ASR over one-hour windows that slide by one period, from per-route period totals.

    Rows are repartitioned by server and window start day before they are expanded into windows.
    Each route is counted only at its first period in a window, which avoids a shuffle for a distinct count.
    """
    window_start_days = F.array(
        F.to_date(F.col("period_start") - minutes(60 - PERIOD_MINUTES)),
        F.to_date("period_start"),
    )
    route_window = Window.partitionBy("server", "day", "route").orderBy("period_start")
    is_first_route_period = F.expr(
        "route IS NOT NULL AND (period_before IS NULL OR period_before < window.start)"
    )
    hourly_asr = (
        period_totals.withColumn("day", F.explode(F.array_distinct(window_start_days)))
        .repartition("server", "day")
        .withColumn("period_before", F.lag("period_start").over(route_window))
        .select(
            "*", F.window("period_start", "60 minutes", f"{PERIOD_MINUTES} minutes")
        )
        .filter("date(window.start) = day")
        .groupBy("server", "window")
        .agg(
            F.sum("total").alias("total"),
            F.sum("answered").alias("answered"),
            percent(F.sum("answered"), F.sum("total")).alias("asr"),
            F.count_if(is_first_route_period).alias("routes"),
        )
    )
    return hourly_asr.selectExpr(
        "*", "window.start AS window_start", "window.end AS window_end"
    ).drop("window")


def compute_daily_trend(counts: DataFrame) -> DataFrame:
    """Compute each route's daily, previous-day and rolling three-day ASR, ranked worst first within its server."""
    daily_window = Window.partitionBy(*ROUTE_KEY).orderBy(F.unix_date("call_day"))
    three_day_window = daily_window.rangeBetween(-2, 0)
    ranked = in_order(
        compute_route_asr(counts, "call_day").withColumn(
            "busiest_first", -F.col("total")
        ),
        keys=["server", "call_day"],
        order=["asr", "busiest_first", "route"],
        block=F.ceil(F.col("asr") / 5),
        totals={"worse_routes": "1"},
    )
    return ranked.select(
        *ROUTE_KEY,
        "call_day",
        "total",
        "asr",
        F.max("asr").over(daily_window.rangeBetween(-1, -1)).alias("previous_asr"),
        percent(
            F.sum("answered").over(three_day_window),
            F.sum("total").over(three_day_window),
        ).alias("asr_3d"),
        F.expr("int(worse_routes + 1) AS worst_rank"),
    )


def detect_asr_anomalies(
    counts: DataFrame, since: date, min_calls: int = 100, z_limit: float = -3.0
) -> DataFrame:
    """Return periods from ``since`` onward whose z-score against the route's baseline ASR is below ``z_limit``.

    The baseline is the answer rate before ``since``, with Laplace smoothing (one extra answer and one extra
    failure) so that it is never 0 or 1. Routes with fewer than ``min_calls`` baseline calls are excluded.
    """
    is_baseline = F.col("period_start") < wall_clock(since)
    route_window = Window.partitionBy(*ROUTE_KEY)
    baseline_cols = {
        f"{name}_before": F.sum(F.when(is_baseline, F.col(name))).over(route_window)
        for name in ("total", "answered")
    }
    return (
        compute_route_asr(counts, "period_start")
        .withColumns(baseline_cols)
        .filter(~is_baseline & (F.col("total_before") >= min_calls))
        .withColumn("p", F.expr("(answered_before + 1) / (total_before + 2)"))
        .selectExpr(
            *ROUTE_KEY,
            "period_start",
            "total",
            "answered",
            "p * 100 AS baseline_asr",
            "(answered - total * p) / sqrt(total * p * (1 - p)) AS z_score",
        )
        .filter(F.col("z_score") < z_limit)
    )


def compute_network_effectiveness(
    counts: DataFrame, threshold: float = LOW_ASR_THRESHOLD
) -> DataFrame:
    """Compute each route's daily network effectiveness ratio (NER).

    ``ner`` is the percentage of calls that reached the destination, whether answered or not.
    On low-ASR days, ``low_asr_cause`` is ``users`` if most unanswered calls were ended by users,
    which suggests a problem with the dialled numbers, and ``network`` otherwise.
    """
    user_failure_calls = F.when(F.col("code").isin(*USER_FAILURE_CODES), F.col("calls"))
    cause = F.expr("if(2 * ended_by_users > total - answered, 'users', 'network')")
    return (
        prepare_counts(counts)
        .groupBy(*ROUTE_KEY, "call_day")
        .agg(
            F.sum("calls").alias("total"),
            F.sum(answered_calls()).alias("answered"),
            total(user_failure_calls).alias("ended_by_users"),
        )
        .withColumn("asr", percent("answered", "total"))
        .withColumn("ner", percent(F.expr("answered + ended_by_users"), "total"))
        .withColumn("low_asr_cause", F.when(is_low_asr(threshold), cause))
    )


def reconcile_asr_with_cdr(
    counts: DataFrame, calls: DataFrame, threshold: float = LOW_ASR_THRESHOLD
) -> DataFrame:
    """Compare scraped ASR with CDR-derived ASR per route and day, classifying the result in ``verdict``."""
    join_keys = [*ROUTE_KEY, "call_day"]
    scraped_asr = compute_route_asr(counts, "call_day").selectExpr(
        *join_keys, "total AS counted_total", "asr AS counted_asr"
    )
    routed_calls = calls.filter("server IS NOT NULL AND route IS NOT NULL")
    cdr_asr = (
        deduplicate_calls(
            routed_calls,
            *ROUTE_KEY,
            F.to_date("started_at").alias("call_day"),
            "sip_code",
        )
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("cdr_total"),
            percent(F.count_if(F.expr(IS_ANSWERED)), F.count("*")).alias("cdr_asr"),
        )
    )
    is_scraped_low = F.col("counted_asr") < threshold
    is_cdr_low = F.col("cdr_asr") < threshold
    verdict = (
        F.when(is_scraped_low.isNull() | is_cdr_low.isNull(), "one_sided")
        .when(is_scraped_low & is_cdr_low, "both_low")
        .when(is_scraped_low, "counts_low")
        .when(is_cdr_low, "cdr_low")
        .otherwise("healthy")
    )
    joined = scraped_asr.join(cdr_asr, join_keys, "full").fillna(
        0, ["counted_total", "cdr_total"]
    )
    return joined.withColumn("verdict", verdict)
