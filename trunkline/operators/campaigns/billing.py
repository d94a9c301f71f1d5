"""Campaign billing and delivery metrics by client and by type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trunkline.functions.measures import sum_money, percent, total
from trunkline.functions.text import strip
from trunkline.operators.campaigns.rows import COUNT_COLUMNS
from trunkline.workspace import broadcast_if_small, checkpoint

_BILLING_MONTH = "trunc(date(registered_at), 'month')"
_MEDIAN_ACCURACY = 10_000


def compute_client_billing(history: DataFrame) -> DataFrame:
    """Aggregate campaigns, messages and amounts per month, client and cost center, with subtotals."""
    keys = ["billing_month", "client", "cost_center"]
    level_sql = "CASE grouping_id() WHEN 0 THEN 'cost_center' WHEN 1 THEN 'client' ELSE 'month' END AS level"
    return (
        history.filter("registered_at IS NOT NULL")
        .withColumn("billing_month", F.expr(_BILLING_MONTH))
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            F.expr(level_sql),
            F.count("*").alias("campaigns"),
            total("sent").alias("sent"),
            sum_money("amount").alias("amount"),
        )
        .select(
            "billing_month",
            "level",
            "client",
            "cost_center",
            "campaigns",
            "sent",
            "amount",
        )
        .withColumn("unit_price", F.expr("try_divide(double(amount), sent)"))
    )


def rank_top_clients(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` clients by spend, with their share and their previous month's rank.

    This avoids ranking all clients. Each task keeps only its local top N before the shuffle, and a top
    client's previous rank is one plus the number of clients that outranked it in that month.
    """
    spend = checkpoint(
        history.dropna(subset=["client", "registered_at", "amount"])
        .groupBy(F.expr(_BILLING_MONTH).alias("billing_month"), "client")
        .agg(sum_money("amount").alias("amount"))
    )
    rank_window = Window.partitionBy("billing_month").orderBy(
        F.desc("amount"), "client"
    )
    top_clients = spend.withColumn(
        "client_rank", F.row_number().over(rank_window)
    ).filter(F.col("client_rank") <= top_n)

    previous_keys = top_clients.select(
        F.add_months("billing_month", -1).alias("billing_month"), "client"
    )
    previous_spend = spend.join(previous_keys, ["billing_month", "client"]).toDF(
        "billing_month", "leader", "bar"
    )
    ranks_higher = "amount > bar OR (amount = bar AND client < leader)"
    previous_ranks = (
        spend.join(broadcast_if_small(checkpoint(previous_spend)), "billing_month")
        .groupBy(
            F.add_months("billing_month", 1).alias("billing_month"),
            F.col("leader").alias("client"),
        )
        .agg(F.expr(f"int(count_if({ranks_higher}) + 1) AS previous_rank"))
    )
    month_totals = spend.groupBy("billing_month").agg(
        F.expr("double(sum(amount)) AS month_amount")
    )
    share = percent(F.expr("double(amount)"), "month_amount").alias("share_pct")
    return (
        top_clients.join(month_totals, "billing_month")
        .join(previous_ranks, ["billing_month", "client"], "left")
        .select(
            "billing_month", "client", "client_rank", "amount", share, "previous_rank"
        )
    )


def compute_delivery_rates_by_type(history: DataFrame, types: DataFrame) -> DataFrame:
    """Compute weekly delivery, blacklist and error rates per type, from sums rather than per-campaign rates."""
    rates = {
        "sent_pct": "sent",
        "blacklisted_pct": "blacklisted",
        "error_pct": "errors",
    }
    weekly = (
        history.dropna(subset=["registered_at", *COUNT_COLUMNS])
        .groupBy(F.expr("trunc(date(registered_at), 'week') AS week_start"), "type_id")
        .agg(
            F.count("*").alias("campaigns"),
            F.sum("file_count").alias("recipients"),
            *(
                percent(F.sum(numerator), F.sum("file_count")).alias(name)
                for name, numerator in rates.items()
            ),
        )
    )
    return weekly.join(types, "type_id", "left").select(
        "week_start",
        "type_id",
        strip("type_name").alias("type_name"),
        "campaigns",
        "recipients",
        *rates,
    )


def find_price_outliers(history: DataFrame, factor: float = 3.0) -> DataFrame:
    """Find campaigns whose price per message is more than ``factor`` times above or below their type's median."""
    prices = history.filter(
        "type_id IS NOT NULL AND amount IS NOT NULL AND sent > 0"
    ).selectExpr("campaign_id", "type_id", "double(amount) / sent AS unit_price")
    medians = broadcast_if_small(
        checkpoint(_exact_lower_medians(prices).filter("usual_price > 0"))
    )
    price = F.col("unit_price")
    median_price = F.col("usual_price")
    outliers = prices.join(medians, "type_id").filter(
        (price > median_price * factor) | (price < median_price / factor)
    )
    return outliers.select("campaign_id", "type_id", "unit_price", "usual_price")


def _exact_lower_medians(prices: DataFrame) -> DataFrame:
    """Compute the exact lower median price per type without a full sort.

    A quantile sketch gives lower and upper bounds that are guaranteed to contain the median. Clamping
    prices to these bounds preserves the median and leaves only a few distinct values in the histogram.
    """
    margin = 2 / _MEDIAN_ACCURACY
    approx_quantiles = F.percentile_approx(
        "unit_price", [0.5 - margin, 0.5 + margin], _MEDIAN_ACCURACY
    )
    bounds = broadcast_if_small(
        checkpoint(prices.groupBy("type_id").agg(approx_quantiles.alias("bracket")))
    )
    clamped = F.expr("least(greatest(unit_price, bracket[0]), bracket[1]) AS price")
    histogram = prices.join(bounds, "type_id").groupBy("type_id", clamped).count()
    type_window = Window.partitionBy("type_id")
    reaches_median = 2 * F.sum("count").over(type_window.orderBy("price")) >= F.sum(
        "count"
    ).over(type_window)
    upper_half = histogram.withColumn("past_middle", reaches_median).filter(
        "past_middle"
    )
    return upper_half.groupBy("type_id").agg(F.min("price").alias("usual_price"))
