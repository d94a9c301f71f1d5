"""Jobs that compute route quality metrics from stored response counts.

ASR, the answer-seizure ratio, is the percentage of calls that end in SIP code 200. Counts that
were stored more than once are deduplicated.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from trunkline.functions.clock import PERIOD_MINUTES, wall_clock
from trunkline.operators.frames import union_all
from trunkline.operators.routes import asr, identity, incidents, reports, trends
from trunkline.operators.routes.asr import LOW_ASR_THRESHOLD, ROUTE_KEY
from trunkline.sources.tables import read_table


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sip_counts")


def route_asr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total calls, answered calls and ASR per route and 20-minute period."""
    return asr.compute_route_asr(_counts(spark, data_dir), "period_start")


def low_asr_routes(
    spark: SparkSession, data_dir: str, *, threshold: float = LOW_ASR_THRESHOLD
) -> DataFrame:
    """Find the routes on each server whose ASR over the whole history is below the threshold."""
    return asr.compute_route_asr(_counts(spark, data_dir)).filter(
        asr.is_low_asr(threshold)
    )


def route_code_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break each route's calls down by response code, as counts and shares."""
    return asr.compute_code_shares(
        asr.prepare_counts(_counts(spark, data_dir)), ROUTE_KEY
    )


def route_code_summary(
    spark: SparkSession, data_dir: str, *, threshold: float = LOW_ASR_THRESHOLD
) -> DataFrame:
    """Return each day's low-ASR routes with a one-line summary of response codes by descending share."""
    prepared_counts = asr.prepare_counts(_counts(spark, data_dir))
    return asr.flag_low_asr_routes(
        prepared_counts, [*ROUTE_KEY, "call_day"], threshold
    ).drop("answered")


def sip_trailing_period(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = datetime(2026, 3, 1, 0, 0, 42),
    lookback_minutes: Sequence[int] = (PERIOD_MINUTES, 60),
) -> DataFrame:
    """Select the counts in each lookback window before ``as_of``, by default 20 minutes (monitor) and 60 (export)."""
    counts = _counts(spark, data_dir)
    columns = [
        "count_id",
        "period_start",
        "period_end",
        *ROUTE_KEY,
        "sip_label",
        "calls",
    ]
    lookback_dfs = [
        asr.filter_trailing_period(counts, as_of, minutes).selectExpr(
            f"{minutes:d} AS lookback_minutes", *columns
        )
        for minutes in lookback_minutes
    ]
    return union_all(lookback_dfs).distinct()


def sip_server_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = datetime(2026, 3, 2, 11),
    threshold: float = LOW_ASR_THRESHOLD,
) -> DataFrame:
    """Render each server's low-ASR email report for the 20 minutes before ``as_of``."""
    recent_counts = asr.filter_trailing_period(
        _counts(spark, data_dir), as_of, PERIOD_MINUTES
    )
    flagged_routes = asr.flag_low_asr_routes(
        asr.prepare_counts(recent_counts), ROUTE_KEY, threshold
    )
    servers = read_table(spark, data_dir, "sip_servers").withColumn(
        "reported_at", wall_clock(as_of)
    )
    server_reports = reports.render_server_report(
        servers, flagged_routes, ["server"], threshold
    )
    return server_reports.select("server", "subject", "report_rows", "html")


def route_asr_rollup(
    spark: SparkSession, data_dir: str, *, threshold: float = LOW_ASR_THRESHOLD
) -> DataFrame:
    """Roll up daily ASR by route, server, route name and the whole network in one table."""
    return trends.compute_asr_rollup(_counts(spark, data_dir), threshold)


def route_asr_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's day-over-day ASR trend and rank the worst routes of each server."""
    return trends.compute_daily_trend(_counts(spark, data_dir))


def route_asr_anomalies(
    spark: SparkSession, data_dir: str, *, since: date = date(2026, 3, 2)
) -> DataFrame:
    """Flag sharp drops below a route's baseline ASR, which the fixed threshold misses."""
    return trends.detect_asr_anomalies(_counts(spark, data_dir), since)


def route_network_effectiveness(
    spark: SparkSession, data_dir: str, *, threshold: float = LOW_ASR_THRESHOLD
) -> DataFrame:
    """Distinguish routes with network failures from routes whose callees do not answer."""
    return trends.compute_network_effectiveness(_counts(spark, data_dir), threshold)


def route_asr_cdr_check(
    spark: SparkSession, data_dir: str, *, threshold: float = LOW_ASR_THRESHOLD
) -> DataFrame:
    """Reconcile the scraped ASR with the ASR computed from call records, per route and day."""
    return trends.reconcile_asr_with_cdr(
        _counts(spark, data_dir), read_table(spark, data_dir, "call_records"), threshold
    )


def route_outage_episodes(
    spark: SparkSession, data_dir: str, *, threshold: float = LOW_ASR_THRESHOLD
) -> DataFrame:
    """Group repeated alerts into outage episodes with a start, an end and a top failure code."""
    return incidents.find_outage_episodes(_counts(spark, data_dir), threshold)


def route_fault_scope(
    spark: SparkSession, data_dir: str, *, threshold: float = LOW_ASR_THRESHOLD
) -> DataFrame:
    """Classify each alert as a server fault or a carrier fault."""
    return incidents.fault_scope(_counts(spark, data_dir), threshold)


def asr_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that alternative thresholds and minimum volumes would have raised."""
    return incidents.sweep_thresholds(_counts(spark, data_dir))


def outage_device_impact(
    spark: SparkSession, data_dir: str, *, threshold: float = LOW_ASR_THRESHOLD
) -> DataFrame:
    """Measure the impact of low-ASR routes on each affected customer device."""
    return incidents.compute_device_impact(
        _counts(spark, data_dir), read_table(spark, data_dir, "call_records"), threshold
    )


def route_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve route identities across renames and reused ids, to evaluate each over its full history."""
    return identity.build_identity_groups(_counts(spark, data_dir))
