from operator import mul

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_df
from tests.support import assert_matches_sql, get_physical_plan, to_sorted_rows
from trunkline.llm.jobs import nearest_embeddings
from trunkline.llm.jobs_sql import HIGHEST_INNER_PRODUCTS_SQL
from trunkline.llm.search import quantise_vector, top_inner_products

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in queries.items():
        scored = [
            (-sum(map(mul, query, candidates[vec_id])), vec_id)
            for vec_id in candidates.keys() - {query_id}
        ]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(rows)


def test_sample_matches_sql(spark, corpus):
    result = nearest_embeddings(spark, corpus)
    assert not any(
        node in get_physical_plan(result)
        for node in ("Cartesian", "NestedLoop", "Broadcast")
    )
    assert_matches_sql(result, corpus, HIGHEST_INNER_PRODUCTS_SQL)


@pytest.mark.parametrize(
    ("largest", "block_values"), [(2, 1 << 21), (200, 600), (300_000_000, 20_000)]
)
def test_pruning_and_tiling_match_brute_force(spark, largest, block_values):
    matrix = np.random.default_rng(largest).integers(-largest, largest, (3000, 13))
    matrix[::3] = matrix[0]
    candidates = dict(enumerate(matrix.tolist(), -50))
    queries = {
        vec_id: vector for vec_id, vector in candidates.items() if vec_id % 40 == 0
    }
    input_dfs = (
        create_df(spark, vectors.items(), VECTORS_SCHEMA)
        for vectors in (queries, candidates)
    )
    assert to_sorted_rows(
        top_inner_products(*input_dfs, 5, block_values)
    ) == brute_force_top_k(queries, candidates, 5)


def test_handles_edge_case_rows(spark):
    valid_vectors = {1: [3, -1], 2: [1], 3: [], 4: [-5, 2, 9]}
    edge_case_rows = [(1, [3, -1]), (2, [7]), (None, [9, 9]), (5, None), (6, [None, 9])]
    vectors_df = create_df(
        spark, [*valid_vectors.items(), *edge_case_rows], VECTORS_SCHEMA
    ).withColumns({"id": F.lit("x"), "score": F.lit(1)})
    assert to_sorted_rows(
        top_inner_products(vectors_df, vectors_df, 5)
    ) == brute_force_top_k(valid_vectors, valid_vectors, 5)
    assert top_inner_products(vectors_df.limit(0), vectors_df, 5).collect() == []
    assert top_inner_products(vectors_df, vectors_df.limit(0), 5).collect() == []


def test_quantisation_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    embeddings = [
        [0.5, -0.001, 0.999],
        [float("nan")],
        [float("-inf"), 1.0],
        [None, 1.0],
        None,
    ]
    df = create_df(
        spark, enumerate(embeddings), "vec_id long, embedding array<float>"
    ).orderBy("vec_id")
    vectors = [
        vector
        for (vector,) in df.select(quantise_vector(F.col("embedding"), 256)).collect()
    ]
    assert vectors == [[128, -1, 255], None, None, None, None]
