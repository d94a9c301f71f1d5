"""Predict a campaign's delivery error count from features available before it is sent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trunkline.models.rates import Factor, RateModel
from trunkline.sinks.store import Store

# Errors depend mostly on the quality of a client's lists. Client names are matched case-insensitively.
ERROR_MODEL = RateModel(
    "error_model",
    [
        Factor("type", {"type_id": "bigint"}, prior=1.0),
        Factor("client", {"client_key": "string"}, prior=1.0),
    ],
)


def get_finished_campaigns(history: DataFrame) -> DataFrame:
    """Return finished, non-empty campaigns with a known error count."""
    return history.filter(
        "status = 'Finalizada' AND file_count > 0 AND errors IS NOT NULL"
    )


def _with_client_key(campaigns: DataFrame) -> DataFrame:
    return campaigns.withColumn("client_key", F.lower("client"))


def train(store: Store, finished_campaigns: DataFrame) -> None:
    """Fit and save the model, weighting campaigns by the square root of their size so large ones do not dominate."""
    examples = _with_client_key(finished_campaigns).selectExpr(
        "*",
        "sqrt(file_count) AS trials",
        "least(greatest(errors, 0), file_count) / sqrt(file_count) AS events",
    )
    ERROR_MODEL.fit(store, examples)


def score(store: Store, campaigns: DataFrame) -> DataFrame:
    """Add ``predicted_errors``, between 0 and ``file_count``, using the stored model."""
    predictions = ERROR_MODEL.predict(store, _with_client_key(campaigns))
    return predictions.withColumn(
        "predicted_errors", F.expr("least(rate, 1) * file_count")
    ).drop("rate", "client_key")
