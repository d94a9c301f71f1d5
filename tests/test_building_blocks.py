"""Tests for the generic operators, checked against plain Python reference implementations."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan, to_sorted_rows
from trunkline.operators.frames import deduplicate, with_columns_no_pushdown
from trunkline.operators.graphs import connected_components, find_roots
from trunkline.operators.paging import find_stop_pages


def test_duplicates_are_dropped_before_shuffle(spark):
    deduplicated_df = deduplicate(spark.range(1000).selectExpr("id % 3 AS key"), "key")
    assert to_sorted_rows(deduplicated_df) == [(0,), (1,), (2,)]
    assert "Partial" in get_physical_plan(deduplicated_df).partition("Exchange")[2]


def test_filter_does_not_recompute_no_pushdown_column(spark):
    digests_df = with_columns_no_pushdown(
        spark.range(3), digest=F.md5(F.col("id").cast("string"))
    )
    assert (
        get_physical_plan(digests_df.filter("digest > 'a' AND digest < 'f'")).count(
            "md5("
        )
        == 1
    )


def test_pagination_ends_at_first_stop_reason_or_missing_page(spark):
    pages = [
        *[
            ("stops", 0, None),
            ("stops", 1, "empty"),
            ("stops", 1, "empty"),
            ("stops", 2, "failed"),
        ],
        *[("gap", 0, None), ("gap", 2, "empty")],
        *[("no start", -1, "failed"), ("no start", 2**31 - 1, None)],
        ("runs out", 0, None),
    ]
    stop_pages_df = find_stop_pages(
        spark.createDataFrame(pages, "scan string, page_no int, stop_reason string"),
        "scan",
    )
    assert to_sorted_rows(stop_pages_df) == [
        ("gap", 1, "missing_page"),
        ("no start", 0, "missing_page"),
        ("runs out", 1, "missing_page"),
        ("stops", 1, "empty"),
    ]


def test_find_roots_resolves_deep_chains_and_excludes_cycles(spark):
    chain = Random(1).sample(range(1000), 700)
    cyclic_edges = [(-1, -2), (-2, -3), (-3, -1), (-4, -1), (-5, -5)]
    edges_df = spark.createDataFrame(
        [*zip(chain[1:], chain), *cyclic_edges], "node long, parent long"
    )
    assert to_sorted_rows(find_roots(edges_df)) == sorted(
        (node, chain[0], depth) for depth, node in enumerate(chain) if depth
    )


def test_connected_components_match_set_union_reference(spark):
    rng = Random(2)
    path = rng.sample(range(1000, 2000), 40)
    edges = [
        *zip(path, path[1:]),
        *((rng.randrange(150), rng.randrange(150)) for _ in range(90)),
    ]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        to_sorted_rows(
            connected_components(spark.createDataFrame(edges, "a long, b long"))
        )
        == expected
    )
