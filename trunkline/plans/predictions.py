"""Jobs that train models on data before ``since`` and predict from that date onward.

Each prediction is returned with its actual outcome, so the result can be used to evaluate the model.
Models are saved to ``output``, from which the ``score`` functions in ``trunkline.models`` load them.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trunkline.functions.clock import wall_clock
from trunkline.models import (
    answers,
    delivery_errors,
    failure_profiles,
    low_asr,
    traffic,
)
from trunkline.operators.routes.asr import (
    LOW_ASR_THRESHOLD,
    ROUTE_KEY,
    compute_route_asr,
)
from trunkline.sinks.history import read_current_history
from trunkline.sinks.store import Store
from trunkline.sources.tables import read_table
from trunkline.workspace import checkpoint


def _split_by_date(
    df: DataFrame, column: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows before ``cutoff`` and the rows on or after it."""
    return df.filter(F.col(column) < wall_clock(cutoff)), df.filter(
        F.col(column) >= wall_clock(cutoff)
    )


def call_answer_model(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = date(2026, 3, 2),
    output: str | None = None,
) -> DataFrame:
    """Predict at dial time the probability that a call is answered, to guide route selection."""
    train_df, test_df = _split_by_date(
        read_table(spark, data_dir, "call_records"), "started_at", since
    )
    store = Store(spark, output)
    answers.train(store, answers.label_calls(train_df))
    return answers.score(store, answers.label_calls(test_df)).select(
        "call_id", "was_answered", "p_answered"
    )


def campaign_error_model(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = date(2026, 2, 1),
    output: str | None = None,
) -> DataFrame:
    """Predict a campaign's delivery errors before it is sent, to warn about low-quality recipient lists."""
    finished_campaigns = delivery_errors.get_finished_campaigns(
        read_current_history(spark, data_dir)
    )
    train_df, test_df = _split_by_date(finished_campaigns, "registered_at", since)
    store = Store(spark, output)
    delivery_errors.train(store, train_df)
    return delivery_errors.score(store, test_df).select(
        "campaign_id", "errors", "predicted_errors"
    )


def server_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = date(2026, 3, 2),
    output: str | None = None,
) -> DataFrame:
    """Forecast one day of each server's call volume in 20-minute periods, to help detect anomalies."""
    server_traffic = checkpoint(
        traffic.aggregate_server_traffic(read_table(spark, data_dir, "sip_counts"))
    )
    train_df, test_df = _split_by_date(server_traffic, "period_start", since)
    store = Store(spark, output)
    traffic.train(store, train_df)
    forecasts = traffic.forecast(store, train_df.select("server").distinct(), since)
    forecasts_with_actuals = forecasts.join(test_df, ["server", "period_start"], "left")
    return forecasts_with_actuals.select(
        "server", "period_start", "actual_calls", "forecast_calls"
    )


def route_low_asr_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = date(2026, 3, 2),
    threshold: float = LOW_ASR_THRESHOLD,
    output: str | None = None,
) -> DataFrame:
    """Predict whether a route will have low ASR in its next period, based on its earlier periods."""
    period_asr = compute_route_asr(
        read_table(spark, data_dir, "sip_counts"), "period_start"
    )
    train_df, test_df = _split_by_date(
        checkpoint(low_asr.with_features(period_asr, threshold)), "period_start", since
    )
    store = Store(spark, output)
    low_asr.train(store, train_df)
    return low_asr.score(store, test_df).select(
        *ROUTE_KEY, "period_start", "was_low", "p_low"
    )


def route_failure_profiles(
    spark: SparkSession, data_dir: str, *, clusters: int = 4, output: str | None = None
) -> DataFrame:
    """Cluster routes by their distribution of failure codes, such as busy, congested or blocked."""
    profiles = failure_profiles.build_route_profiles(
        read_table(spark, data_dir, "sip_counts")
    )
    return failure_profiles.cluster_routes(Store(spark, output), profiles, clusters)
