"""Root finding and connected components in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trunkline.operators.frames import salted_join
from trunkline.workspace import checkpoint_to_parquet


def find_roots(parent_links: DataFrame) -> DataFrame:
    """Follow ``node`` to ``parent`` links to each root, returning ``node``, ``root`` and ``steps``.

    A node has at most one parent, and a root has none. Nodes that lead into a cycle are excluded.
    Uses pointer jumping, so the distance covered doubles with each iteration. The joins are salted
    because most nodes may share one root. ``parent_links`` must be cheap to read.
    """
    pending = parent_links.selectExpr(
        "node", "parent AS root", "1L AS steps", "false AS arrived"
    )
    resolved = pending.limit(0)
    while True:
        pointers = resolved.unionByName(pending).toDF(
            "root", "next_root", "next_steps", "next_arrived"
        )
        updated = salted_join(
            pending, pointers, "root", spread_by="node", how="left"
        ).selectExpr(
            "node",
            "coalesce(next_root, root) AS root",
            "steps + coalesce(next_steps, 0) AS steps",
            "coalesce(next_arrived, true) AS arrived",
        )
        updated = checkpoint_to_parquet(updated)
        resolved = resolved.unionByName(updated.filter("arrived"))
        pending = updated.filter("NOT arrived")
        # If an iteration resolves no nodes, all remaining nodes lead into cycles.
        if not updated.selectExpr("bool_or(arrived) AND NOT bool_and(arrived)").first()[
            0
        ]:
            return resolved.drop("arrived")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes connected by ``a``-``b`` edges with the smallest node in their component.

    Returns ``node`` and ``root`` for every node except the roots themselves. Each iteration links every
    node to its smallest lower neighbour and contracts the resulting trees into single nodes.
    """

    def normalize_edges(df: DataFrame) -> DataFrame:
        oriented = df.filter("a <> b").selectExpr(
            "greatest(a, b) AS a", "least(a, b) AS b"
        )
        return checkpoint_to_parquet(oriented.distinct())

    def relabel(
        df: DataFrame, column: str, salt_column: str, roots: DataFrame
    ) -> DataFrame:
        root_mapping = roots.select("node", "root").toDF(column, "merged_into")
        joined = salted_join(
            df, root_mapping, column, spread_by=salt_column, how="left"
        )
        return joined.withColumn(column, F.coalesce("merged_into", column)).drop(
            "merged_into"
        )

    edges = normalize_edges(edges)
    contractions = []
    while not edges.isEmpty():
        parent_links = edges.groupBy("a").agg(F.min("b")).toDF("node", "parent")
        contractions.append(find_roots(parent_links).select("node", "root"))
        edges = normalize_edges(
            relabel(
                relabel(edges, "a", "b", contractions[-1]).distinct(),
                "b",
                "a",
                contractions[-1],
            )
        )
    labels = contractions.pop() if contractions else edges.toDF("node", "root")
    for contraction in reversed(contractions):
        labels = checkpoint_to_parquet(
            relabel(contraction, "root", "node", labels)
        ).unionByName(labels)
    return labels.select("node", "root")
