"""Failover chains: sequences of call attempts in which each retries a failed one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trunkline.functions.measures import percent
from trunkline.operators.calls.usage import IS_ANSWERED, deduplicate_calls
from trunkline.operators.frames import look_up
from trunkline.operators.graphs import find_roots
from trunkline.workspace import checkpoint_to_parquet


def build_failover_chains(calls: DataFrame) -> DataFrame:
    """Return one row per dialled call that failed over, with the size, depth and outcome of its chain.

    A call whose prior call is unknown is the root of its own chain. Calls that lead into a cycle are excluded.
    """
    prior_ids = calls.filter("prior_call_id IS NOT NULL").selectExpr(
        "prior_call_id AS call_id", "true AS is_prior"
    )
    # Most calls are not part of a failover, so filter them out before the graph traversal.
    failover_calls = checkpoint_to_parquet(
        deduplicate_calls(calls, "prior_call_id", "route", "sip_code", "started_at")
        .join(prior_ids.distinct(), "call_id", "left")
        .filter("is_prior OR prior_call_id IS NOT NULL")
    )
    edges = failover_calls.filter("prior_call_id IS NOT NULL").selectExpr(
        "call_id AS node", "prior_call_id AS parent"
    )
    matched_edges = look_up(
        edges,
        failover_calls.filter("is_prior").selectExpr("call_id AS parent"),
        ["parent"],
    )
    return (
        failover_calls.join(
            find_roots(matched_edges), F.col("call_id") == F.col("node"), "left"
        )
        .groupBy(F.coalesce("root", "call_id").alias("root_call_id"))
        .agg(
            F.count("*").alias("attempts"),
            F.max("steps").cast("int").alias("depth"),
            F.count_distinct("route").alias("routes_tried"),
            F.expr(f"count_if({IS_ANSWERED}) > 0 AS was_answered"),
            F.max("started_at").alias("last_attempt_at"),
        )
        .filter("attempts > 1")
    )


def count_failover_pairs(calls: DataFrame) -> DataFrame:
    """Count failover attempts, and how many were answered, per server, source route and target route."""
    retries = deduplicate_calls(
        calls.filter("prior_call_id IS NOT NULL"), "prior_call_id", "route", "sip_code"
    )
    prior_calls = deduplicate_calls(calls, "server", "route").toDF(
        "prior_call_id", "server", "from_route"
    )
    return (
        look_up(retries, prior_calls, ["prior_call_id"])
        .groupBy("server", "from_route", F.col("route").alias("to_route"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.expr(IS_ANSWERED)).alias("answered"),
        )
        .withColumn("asr", percent("answered", "attempts"))
    )
