"""Predict whether a route will be flagged for low ASR in its next period, using logistic regression on its history."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trunkline.operators.routes.asr import LOW_ASR_THRESHOLD, ROUTE_KEY, is_low_asr
from trunkline.sinks.store import Store, Table

FEATURES = (
    "usually_low",
    "low_at_this_hour",
    "last_answer_rate",
    "last_was_low",
    "silent_by_chance",
)
WEIGHTS_TABLE = Table(
    "low_asr_model", ", ".join(f"{name} double" for name in ("intercept", *FEATURES))
)

# Priors for a route with no history.
_PRIOR_LOW_SHARE = 0.2
_PRIOR_ANSWER_RATE = 0.25


def with_features(
    periods: DataFrame, threshold: float = LOW_ASR_THRESHOLD
) -> DataFrame:
    """Add the ``was_low`` label and ``FEATURES`` to per-period route totals. Features use only earlier periods.

    The features distinguish three causes of low ASR: a consistently poor route, an ongoing outage, and
    call volume so low that no call is answered by chance.
    """
    route_window = Window.partitionBy(*ROUTE_KEY).orderBy("period_start")
    history_window = route_window.rowsBetween(Window.unboundedPreceding, -1)
    lag_window = route_window.rowsBetween(-1, -1)
    same_hour_window = history_window.partitionBy(*ROUTE_KEY, F.hour("period_start"))
    low_flag = is_low_asr(threshold).cast("int")
    one = F.lit(1)

    def window_sum(value: Column | str, window) -> Column:
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    def smoothed_ratio(
        numerator: Column | str,
        denominator: Column | str,
        window,
        prior: Column | float,
        prior_weight: int,
    ) -> Column:
        return (window_sum(numerator, window) + prior * prior_weight) / (
            window_sum(denominator, window) + prior_weight
        )

    def logit(probability: Column) -> Column:
        return -F.log(1 / probability - 1)

    low_share = smoothed_ratio(low_flag, one, history_window, _PRIOR_LOW_SHARE, 1)
    answer_rate = smoothed_ratio(
        "answered", "total", history_window, _PRIOR_ANSWER_RATE, 2
    )
    expected_calls = smoothed_ratio(
        "total", one, same_hour_window, window_sum("total", lag_window) + 1, 1
    )
    return periods.withColumns(
        {
            "was_low": is_low_asr(threshold),
            "usually_low": logit(low_share),
            "low_at_this_hour": logit(
                smoothed_ratio(low_flag, one, same_hour_window, low_share, 2)
            ),
            "last_answer_rate": logit(
                smoothed_ratio("answered", "total", lag_window, answer_rate, 5)
            ),
            "last_was_low": window_sum(low_flag, lag_window)
            * F.log1p(window_sum("total", lag_window)),
            "silent_by_chance": logit(
                0.01 + 0.98 * F.pow(1 - answer_rate, expected_calls)
            ),
        }
    )


def train(store: Store, features_df: DataFrame) -> None:
    """Fit the weights on the output of ``with_features`` and save them to the store.

    Weights are rounded to six decimals to mask floating-point differences caused by task order. If the data
    does not contain both classes, the model falls back to each route's historical share of low periods.
    """
    examples = features_df.select(
        array_to_vector(F.array(*FEATURES)).alias("features"),
        F.col("was_low").cast("double").alias("label"),
    )
    if features_df.selectExpr("bool_or(was_low) AND NOT bool_and(was_low)").first()[0]:
        model = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-4
        ).fit(examples)
        weights = [model.intercept, *model.coefficients]
    else:
        weights = [0, *(name == "usually_low" for name in FEATURES)]
    weights_sql = ", ".join(
        f"{weight:.6f}D AS {name}"
        for name, weight in zip(("intercept", *FEATURES), weights)
    )
    store.replace(WEIGHTS_TABLE, store.spark.sql(f"SELECT {weights_sql}"))
    store.commit()


def score(store: Store, features_df: DataFrame) -> DataFrame:
    """Add ``p_low`` to the output of ``with_features`` using the stored weights."""
    weights = store.read(WEIGHTS_TABLE).first()
    if weights is None:
        raise LookupError(f"{store.uri} holds no {WEIGHTS_TABLE.name}")
    margin = sum(F.col(name) * weights[name] for name in FEATURES) + weights.intercept
    return features_df.withColumn("p_low", 1 / (1 + F.exp(-margin)))
