"""Reporting, billing and audit jobs for the campaign history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trunkline.functions.clock import get_previous_day_bounds
from trunkline.operators.campaigns import billing, history
from trunkline.sinks.history import read_current_history, read_recent_history
from trunkline.sinks.store import Store, Table
from trunkline.sources.tables import read_table

CAMPAIGN_VERSIONS = Table(
    "campaign_versions",
    """campaign_id bigint, version_no int, run_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz,
    type_name string, name string, cost_center string, client string, registered_at timestamp_ntz,
    file_count int, sent int, blacklisted int, errors int, amount decimal(12,5), status string""",
)


def latest_campaigns(
    spark: SparkSession, data_dir: str, *, count: int = 100
) -> DataFrame:
    """List the most recently registered campaigns."""
    return history.latest_campaigns(read_recent_history(spark, data_dir, count), count)


def campaign_range(
    spark: SparkSession, data_dir: str, *, first: datetime, last: datetime
) -> DataFrame:
    """Select the campaigns registered between ``first`` and ``last`` inclusive, at minute granularity."""
    return history.campaign_period(
        read_current_history(spark, data_dir, (first.date(), last.date())), first, last
    )


def campaign_previous_day(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = datetime(2026, 3, 1, 0, 5, 42)
) -> DataFrame:
    """Select the campaigns registered on the day before ``as_of``, the period covered by the nightly jobs."""
    day_start, day_end = get_previous_day_bounds(as_of)
    return campaign_range(spark, data_dir, first=day_start, last=day_end)


def campaign_client_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate campaigns, messages and amounts per month, client and cost center, for invoicing."""
    return billing.compute_client_billing(read_current_history(spark, data_dir))


def campaign_top_clients(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Rank each month's top clients by amount, with their share of the total and their previous month's rank."""
    return billing.rank_top_clients(read_current_history(spark, data_dir), count)


def campaign_delivery_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly delivery, blacklist and error rates per campaign type."""
    return billing.compute_delivery_rates_by_type(
        read_current_history(spark, data_dir),
        read_table(spark, data_dir, "campaign_types"),
    )


def campaign_price_outliers(
    spark: SparkSession, data_dir: str, *, factor: float = 3.0
) -> DataFrame:
    """Find campaigns whose price per message differs from their type's median by more than a factor of ``factor``."""
    return billing.find_price_outliers(read_current_history(spark, data_dir), factor)


def campaign_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check campaigns for missing values, unknown types and inconsistent counts."""
    return history.history_audit(
        read_current_history(spark, data_dir),
        read_table(spark, data_dir, "campaign_types"),
    )


def campaign_stale_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find history rows that are missing or stale relative to the portal, as the nightly load never reloads a day."""
    return history.stale_history(
        read_table(spark, data_dir, "campaign_rows"),
        read_current_history(spark, data_dir),
    )


def campaign_versions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Store each campaign's versions as an SCD Type 2 table, preserving the states that the upsert overwrites."""
    store = Store(spark, output)
    store.replace(
        CAMPAIGN_VERSIONS,
        history.campaign_versions(read_table(spark, data_dir, "campaign_rows")),
    )
    store.commit()
    return store.read(CAMPAIGN_VERSIONS)
