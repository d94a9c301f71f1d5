"""Predict the probability that a call is answered from features available at dial time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trunkline.models.rates import Factor, RateModel
from trunkline.operators.calls.usage import deduplicate_calls
from trunkline.sinks.store import Store

# The route is the strongest predictor; a device that dials low-quality lists lowers the probability on any route.
ANSWER_MODEL = RateModel(
    "answer_model",
    [
        Factor("route", {"server": "string", "route": "string"}, prior=2.0),
        Factor("device", {"device_id": "bigint"}, prior=40.0),
    ],
)


def label_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate calls and return the model's features with the ``was_answered`` label."""
    return deduplicate_calls(
        calls,
        "server",
        "route",
        "device_id",
        F.expr("sip_code <=> 200 AS was_answered"),
    )


def train(store: Store, labelled_calls: DataFrame) -> None:
    """Fit the model on the output of ``label_calls`` and save it to the store."""
    ANSWER_MODEL.fit(
        store,
        labelled_calls.selectExpr("*", "1 AS trials", "int(was_answered) AS events"),
    )


def score(store: Store, calls: DataFrame) -> DataFrame:
    """Add ``p_answered`` using the stored model. Requires ``server``, ``route`` and ``device_id`` columns."""
    return (
        ANSWER_MODEL.predict(store, calls)
        .withColumn("p_answered", F.least("rate", F.lit(1.0)))
        .drop("rate")
    )
