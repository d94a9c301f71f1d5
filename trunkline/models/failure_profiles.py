"""Cluster routes by their failure code distribution using k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trunkline.operators.frames import look_up
from trunkline.operators.routes.asr import ANSWERED_CODE, ROUTE_KEY, prepare_counts
from trunkline.sinks.store import Store, Table
from trunkline.workspace import checkpoint, run_concurrently

CLUSTER_PROFILES = Table(
    "cluster_profiles", "cluster_no int, code string, share double"
)
UNCODED = "uncoded"
_NUM_RESTARTS = 4
_MIN_TASKS = 4
_ROUTES_PER_TASK = 100_000


def build_route_profiles(counts: DataFrame, min_failed_calls: int = 50) -> DataFrame:
    """Compute ``shares``, the fraction of failed calls per code, for routes with at least ``min_failed_calls``."""
    failures = (
        prepare_counts(counts)
        .fillna({"code": UNCODED})
        .filter(F.col("code") != ANSWERED_CODE)
    )
    return (
        failures.groupBy(*ROUTE_KEY, "code")
        .agg(F.sum("calls").alias("calls"))
        .groupBy(*ROUTE_KEY)
        .agg(
            F.sum("calls").alias("failed_calls"),
            F.expr("map_from_entries(collect_list((code, calls))) AS codes"),
        )
        .filter(F.col("failed_calls") >= min_failed_calls)
        .selectExpr(
            *ROUTE_KEY,
            "failed_calls",
            "transform_values(codes, (code, calls) -> calls / failed_calls) AS shares",
        )
    )


def cluster_routes(
    store: Store, profiles: DataFrame, num_clusters: int = 4
) -> DataFrame:
    """Return each route's ``cluster_no`` and ``distance`` to its centroid, and save the centroids to the store."""
    profiles = checkpoint(profiles)
    # Safe to collect: codes have three digits, so this list has at most 1,001 entries.
    codes = sorted(
        code
        for (code,) in profiles.select(F.explode(F.map_keys("shares")))
        .distinct()
        .collect()
    )
    profile = F.array(
        *(F.expr(f"coalesce(shares['{code}'], 0)") for code in codes)
    ).cast("array<double>")
    assignments = _assign_clusters(
        profiles.withColumn("profile", profile), num_clusters
    )

    exploded_shares = assignments.select(
        "cluster_no", F.posexplode("profile").alias("place", "share")
    )
    mean_shares = exploded_shares.groupBy(
        "cluster_no", F.get(F.lit(codes), "place").cast("string").alias("code")
    ).agg(F.expr("double(avg(CAST(share AS decimal(20,18)))) AS share"))
    store.replace(CLUSTER_PROFILES, mean_shares)
    store.commit()

    centroid_expr = F.expr("sort_array(collect_list((code, share))).share AS mean")
    centroids = store.read(CLUSTER_PROFILES).groupBy("cluster_no").agg(centroid_expr)
    squared_diffs_sql = "zip_with(profile, mean, (own, usual) -> pow(own - usual, 2))"
    distance_sql = f"sqrt(aggregate({squared_diffs_sql}, 0D, (sum, square) -> sum + square)) AS distance"
    return look_up(assignments, centroids, ["cluster_no"]).selectExpr(
        *ROUTE_KEY, "failed_calls", "cluster_no", distance_sql
    )


def _assign_clusters(routes: DataFrame, num_clusters: int) -> DataFrame:
    """Add ``cluster_no`` by running k-means on ``profile``.

    A single run can converge to a poor local optimum, so the best of several restarts is kept. For
    reproducibility, seeds, partitioning and row order are fixed, and clusters are numbered in centroid order.
    """
    num_routes = routes.count()
    if num_routes == 0:
        return routes.withColumn("cluster_no", F.lit(0))
    repartitioned = routes.repartition(
        _MIN_TASKS + num_routes // _ROUTES_PER_TASK, *ROUTE_KEY
    ).sortWithinPartitions(*ROUTE_KEY)
    features_df = checkpoint(
        repartitioned.withColumn("features", array_to_vector("profile"))
    )
    fit_jobs = [
        partial(
            KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-6).fit, features_df
        )
        for seed in range(_NUM_RESTARTS)
    ]
    best_model = min(
        run_concurrently(routes.sparkSession, *fit_jobs),
        key=lambda model: float(f"{model.summary.trainingCost:.9g}"),
    )
    centroids = [centroid.round(9).tolist() for centroid in best_model.clusterCenters()]
    cluster_numbers = F.lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    return best_model.transform(features_df).withColumn(
        "cluster_no", F.get(cluster_numbers, "prediction")
    )
