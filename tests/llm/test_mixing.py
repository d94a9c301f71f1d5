from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_by_doc_id,
    create_df,
    random_text,
    stored,
    split_words,
)
from tests.support import get_physical_plan, to_sorted_rows
from trunkline.llm.jobs import source_mix_plan
from trunkline.llm.mixing import mix_sources, plan_mix


def reference_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((3, 1, 2))
        )
    )
    targets, remaining_budget = {}, Fraction(3, 2) * sizes.total()
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source], remaining_budget = (
                2 * sizes[source],
                remaining_budget - 2 * sizes[source],
            )
            del weights[source]


def assert_plan_matches_reference(plan: list[dict]) -> None:
    sizes = Counter()
    sampled_words = Counter()
    truncated_docs = Counter()
    for row in plan:
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
        truncated_docs[row["source"]] += row["taken"] % max(row["size"], 1) > 0
    targets = reference_targets(sizes)
    for row in plan:
        source = row["source"]
        assert (row["source_size"], row["target"]) == (
            sizes[source],
            pytest.approx(float(targets[source])),
        )
        assert (
            abs(sampled_words[source] - targets[source]) <= 0.5
            and truncated_docs[source] <= 1
        )
        assert (
            sampled_words[source] // max(sizes[source], 1) * row["size"]
            <= row["taken"]
            <= 2 * row["size"]
        )


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so that small inputs still span multiple range partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def skewed(spark):
    sources = ["hot"] * 200 + ["Zed", "", "é", "～", "🙂", None] * 12 + ["tiny"]
    rows = [
        (doc_id, random_text(doc_id, doc_id % 23), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    return create_df(spark, [*rows, (999, "", "en", "silent")], DOCUMENTS_SCHEMA)


def test_sample_meets_targets_without_python_udfs(spark, corpus):
    result_df = source_mix_plan(spark, corpus)
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("Python", "Arrow", "Pandas", "RDD")
    )
    plan = collect_by_doc_id(result_df)
    texts = stored(corpus, "documents", "text")
    assert [plan[doc_id]["size"] for doc_id in texts] == [
        len(split_words(text)) for text in texts.values()
    ]
    assert_plan_matches_reference(list(plan.values()))


def test_plan_depends_on_seed_but_not_on_partitioning(skewed, request):
    single_partition_rows = to_sorted_rows(plan_mix(skewed, (3, 1, 2), 1.5))
    request.getfixturevalue("many_ranges")
    plan = plan_mix(skewed.repartition(5), (3, 1, 2), 1.5).toArrow()
    assert_plan_matches_reference(plan.to_pylist())
    assert (
        to_sorted_rows(plan)
        == single_partition_rows
        != to_sorted_rows(plan_mix(skewed, (3, 1, 2), 1.5, seed=1))
    )


def test_mixed_word_counts_match_plan(skewed):
    texts = dict(to_sorted_rows(skewed, "doc_id", "text"))
    word_counts = Counter()
    for doc_id, text in to_sorted_rows(
        mix_sources(skewed, (3, 1, 2), 1.5), "doc_id", "text"
    ):
        assert texts[doc_id].startswith(text)
        word_counts[doc_id] += len(split_words(text))
    assert word_counts == Counter(
        dict(to_sorted_rows(plan_mix(skewed, (3, 1, 2), 1.5), "doc_id", "taken"))
    )


def test_supports_weights_by_source_and_custom_size_column(spark):
    rows = [
        (1, "", "en", "a", 100),
        (2, "", "en", None, 10),
        (3, "", "en", "unlisted", 90),
        (4, "", "en", "a", None),
    ]
    plan_df = plan_mix(
        create_df(spark, rows, DOCUMENTS_SCHEMA),
        {"a": 1, None: 1},
        total_share=0.5,
        size=F.col("n_chars"),
    )
    assert to_sorted_rows(plan_df, "doc_id", "target", "taken") == [
        (1, 80, 80),
        (2, 20, 20),
        (3, 0, 0),
        (4, 80, 0),
    ]


def test_handles_edge_case_rows(odd_docs, no_docs, keeps_other_columns):
    plan = (
        plan_mix(odd_docs.withColumn("size", odd_docs.lang), (3, 1, 2), 1.5)
        .toArrow()
        .to_pylist()
    )
    assert len(plan) == odd_docs.count()
    assert_plan_matches_reference(plan)
    upsampled_df = mix_sources(odd_docs, (1,), total_share=5)
    non_blank_rows = [
        row for row in to_sorted_rows(odd_docs, "doc_id", "text") if split_words(row[1])
    ]
    assert Counter(to_sorted_rows(upsampled_df, "doc_id", "text")) == Counter(
        non_blank_rows * 2
    )
    keeps_other_columns(upsampled_df)
    assert plan_mix(no_docs, (1,)).collect() == []
