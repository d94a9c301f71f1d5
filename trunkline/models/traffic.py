"""Forecast calls per server and 20-minute period as the server's baseline times network-wide daily seasonality."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trunkline.functions.clock import PERIOD_MINUTES, minutes, wall_clock
from trunkline.models.rates import Factor, RateModel
from trunkline.operators.routes.asr import prepare_counts
from trunkline.sinks.store import Store

# Most servers are polled once an hour, so the shared seasonality has hourly granularity. A server's own
# estimate for a period outweighs the prior once thousands of calls have been observed in that period.
TRAFFIC_MODEL = RateModel(
    "traffic_model",
    [
        Factor("hour", {"hour": "int"}, prior=1.0),
        Factor("server", {"server": "string"}, prior=1.0),
        Factor(
            "own_rhythm", {"server": "string", "minute_of_day": "int"}, prior=2000.0
        ),
    ],
)


def aggregate_server_traffic(counts: DataFrame) -> DataFrame:
    """Sum ``actual_calls`` per server and observed period. Periods without counts are missing, not zero."""
    return (
        prepare_counts(counts)
        .groupBy("server", "period_start")
        .agg(F.sum("calls").alias("actual_calls"))
    )


def _with_time_of_day(periods: DataFrame) -> DataFrame:
    return periods.selectExpr(
        "*",
        "hour(period_start) AS hour",
        "hour(period_start) * 60 + minute(period_start) AS minute_of_day",
    )


def train(store: Store, traffic: DataFrame) -> None:
    """Fit the model on the output of ``aggregate_server_traffic`` and save it to the store."""
    TRAFFIC_MODEL.fit(
        store,
        _with_time_of_day(traffic).selectExpr(
            "*", "1 AS trials", "actual_calls AS events"
        ),
    )


def forecast(store: Store, servers: DataFrame, day: date) -> DataFrame:
    """Return ``forecast_calls`` for each server in ``servers`` and each period of ``day``."""
    midnight = wall_clock(day)
    periods = F.sequence(
        midnight, midnight + minutes(24 * 60 - 1), minutes(PERIOD_MINUTES)
    )
    server_periods = _with_time_of_day(
        servers.select("server", F.explode(periods).alias("period_start"))
    )
    return TRAFFIC_MODEL.predict(store, server_periods).selectExpr(
        "server", "period_start", "rate AS forecast_calls"
    )
