"""Resolve route identity across renames and reused ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trunkline.operators.frames import deduplicate, look_up
from trunkline.operators.graphs import connected_components
from trunkline.operators.routes.asr import (
    ROUTE_KEY,
    aggregate_route_totals,
    with_code_and_period,
)
from trunkline.workspace import checkpoint


def build_identity_groups(counts: DataFrame) -> DataFrame:
    """Return each (id, name) pair on a server with the totals of its identity group.

    A group contains all pairs linked transitively by a shared id or name. Only ids with multiple names
    produce edges, so the graph stays small as long as renames are rare.
    """
    keys = ["server", "route_id", "route"]
    coded_counts = deduplicate(with_code_and_period(counts), "count_id").withColumn(
        "calls", F.expr("greatest(calls, 0)")
    )
    pair_totals = checkpoint(
        aggregate_route_totals(coded_counts, keys).withColumn(
            "node", F.struct(*ROUTE_KEY)
        )
    )
    min_node_per_id = pair_totals.groupBy("server", "route_id").agg(
        F.min("node").alias("b")
    )
    edges = look_up(pair_totals, min_node_per_id, ["server", "route_id"]).selectExpr(
        "node AS a", "b"
    )
    labeled_pairs = pair_totals.join(
        connected_components(edges), "node", "left"
    ).withColumn("group_name", F.coalesce("root.route", "route"))
    group_totals = labeled_pairs.groupBy("server", "group_name").agg(
        F.count("*").alias("group_size"),
        F.sum("total").alias("group_total"),
        F.sum("answered").alias("group_answered"),
    )
    return look_up(labeled_pairs, group_totals, ["server", "group_name"]).select(
        *keys, "group_name", "group_size", "group_total", "group_answered"
    )
