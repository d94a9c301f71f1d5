"""Distribution statistics for callees and call durations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trunkline.functions.measures import total
from trunkline.operators.calls.usage import IS_ANSWERED, deduplicate_calls
from trunkline.operators.frames import deduplicate, union_all

# 2^13 registers give a standard error of about 1.2%.
HLL_LG_CONFIG_K = 13
PERCENTILES = (50, 90, 99)


def get_dialled_numbers(calls: DataFrame) -> DataFrame:
    """Return deduplicated calls that have a device and a callee, with ``call_day`` and a hashed ``callee``."""
    dialled = calls.filter("device_id IS NOT NULL AND callee IS NOT NULL")
    # Hash the callee because HLL sketches ignore empty strings.
    columns = [
        "call_id",
        "stored_at",
        "device_id",
        "date(started_at) AS call_day",
        "xxhash64(callee) AS callee",
    ]
    return deduplicate(dialled.selectExpr(*columns), "call_id")


def _sketch_merge_aggs() -> list[Column]:
    return [
        total("attempts").alias("attempts"),
        F.hll_union_agg("sketch").alias("sketch"),
    ]


def callee_sketches(dialled: DataFrame, earlier: DataFrame) -> DataFrame:
    """Build attempt counts and a HyperLogLog callee ``sketch`` per device and day, merged with ``earlier``."""
    group_keys = ["device_id", "call_day"]
    sketch = F.hll_sketch_agg("callee", HLL_LG_CONFIG_K).alias("sketch")
    new_sketches = dialled.groupBy(group_keys).agg(
        F.count("*").alias("attempts"), sketch
    )
    return (
        new_sketches.unionByName(earlier).groupBy(group_keys).agg(*_sketch_merge_aggs())
    )


def distinct_callees(sketches: DataFrame) -> DataFrame:
    """Estimate distinct callees per device and day, per device and overall, from any set of daily sketches."""
    levels = {
        "device_day": sketches,
        "device": sketches.groupBy("device_id").agg(*_sketch_merge_aggs()),
        "all": sketches.agg(*_sketch_merge_aggs()),
    }
    result = union_all(
        df.withColumn("level", F.lit(level)) for level, df in levels.items()
    )
    estimate = F.hll_sketch_estimate("sketch").alias("distinct_callees")
    return result.select("level", "device_id", "call_day", "attempts", estimate)


def compute_duration_quantiles(calls: DataFrame) -> DataFrame:
    """Compute the exact median and tail percentiles of talk time per route name.

    Durations are whole seconds, so each route's histogram stays small regardless of call volume.
    """
    answered = calls.filter(f"route IS NOT NULL AND {IS_ANSWERED} AND duration_s >= 0")
    histogram = (
        deduplicate_calls(answered, "route", "duration_s")
        .groupBy("route", "duration_s")
        .count()
    )
    route_window = Window.partitionBy("route")
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("count").over(route_window.orderBy("duration_s")),
            "calls": F.sum("count").over(route_window),
        }
    )
    quantiles = (
        F.expr(
            f"min(duration_s) FILTER (WHERE reached * 100 >= calls * {percentile}) AS p{percentile}_s"
        )
        for percentile in PERCENTILES
    )
    return cumulative_counts.groupBy("route").agg(
        F.sum("count").alias("answered_calls"),
        *quantiles,
        F.max("duration_s").alias("max_s"),
    )


def find_frequent_callees(calls: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return the callees that receive at least ``1 / one_in`` of all attempts.

    Deduplication already requires a shuffle, and partial aggregation reduces a hot key to one row per
    task before the next one, so exact counts cost little more than a sketch would.
    """
    dialled = deduplicate_calls(calls.filter("callee IS NOT NULL"), "callee")
    counts = dialled.groupBy("callee").agg(F.count("*").alias("estimated_attempts"))
    counts_with_total = counts.withColumn(
        "all_attempts", counts.agg(F.sum("estimated_attempts")).scalar()
    )
    return counts_with_total.filter(
        F.col("estimated_attempts") * one_in >= F.col("all_attempts")
    )
