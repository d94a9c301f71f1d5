"""Exact top-k inner product search, with branch and bound over blocks of dimensions.

Queries and candidates are hash partitioned into blocks of bounded size, and each pair of blocks is
processed as one tile. A tile stores its vectors in dimension-major order and accumulates products one
block of dimensions at a time. By Cauchy-Schwarz, the remaining dimensions add at most the product of
the two remaining norms, so a pair that cannot beat its query's k-th best score is pruned early.
"""

from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trunkline.operators.frames import first_per_key
from trunkline.workspace import get_task_slots

DIMENSION_BLOCKS = 8
# Batch sizes chosen so that the score matrix fits in the CPU cache.
_QUERY_STEP, _CANDIDATE_STEP = 64, 2048
# Below this fraction of unpruned pairs, scoring them individually is cheaper than a matrix product.
_SPARSE_DENSITY_THRESHOLD = 0.04
_SCORE_LIMIT = 2**62


def quantise_vector(vector: Column, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down. Null if the vector or a component is null or not finite."""
    doubles = vector.cast("array<double>")
    is_finite = F.forall(doubles, lambda value: F.abs(value) < float("inf"))
    return F.when(is_finite, F.transform(doubles, lambda value: F.floor(value * scale)))


class _Vertical(NamedTuple):
    """Vectors stored with one row per dimension, plus their norms over the dimensions after each block."""

    ids: np.ndarray
    values: np.ndarray
    remaining: np.ndarray

    def take(self, columns: slice | np.ndarray) -> "_Vertical":
        return _Vertical(
            self.ids[columns], self.values[:, columns], self.remaining[:, columns]
        )


def _to_vertical_layout(table: pa.Table, blocks: list[slice]) -> _Vertical:
    table = table.sort_by("id")
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    padded = np.zeros((len(table), blocks[-1].stop), np.int64)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    values = np.ascontiguousarray(padded.T)
    # Inflate the norms slightly so that rounding error can never prune a valid pair.
    remaining_norms = np.stack(
        [np.linalg.norm(values[block.stop :], axis=0) for block in blocks]
    ) * (1 + 1e-9)
    return _Vertical(table["id"].to_numpy(), values, remaining_norms)


def _find_pairs_above_threshold(
    queries: _Vertical,
    candidates: _Vertical,
    thresholds: np.ndarray,
    blocks: list[slice],
) -> np.ndarray:
    """Return rows of query index, candidate id and score for the pairs that exceed their query's threshold."""
    scores = np.zeros((len(queries.ids), len(candidates.ids)), queries.values.dtype)
    active = queries.ids[:, None] != candidates.ids
    next_block = 0
    while (
        next_block < len(blocks)
        and np.count_nonzero(active) > _SPARSE_DENSITY_THRESHOLD * active.size
    ):
        scores += (
            queries.values[blocks[next_block]].T @ candidates.values[blocks[next_block]]
        )
        active &= (
            np.outer(queries.remaining[next_block], candidates.remaining[next_block])
            > thresholds[:, None] - scores
        )
        next_block += 1
    query_idx, candidate_idx = np.nonzero(active)
    scores = scores[query_idx, candidate_idx]
    for i in range(next_block, len(blocks)):
        scores += (
            queries.values[blocks[i], query_idx]
            * candidates.values[blocks[i], candidate_idx]
        ).sum(axis=0)
        active = (
            queries.remaining[i, query_idx] * candidates.remaining[i, candidate_idx]
            > thresholds[query_idx] - scores
        )
        query_idx = query_idx[active]
        candidate_idx = candidate_idx[active]
        scores = scores[active]
    return np.stack([query_idx, candidates.ids[candidate_idx], scores.astype(np.int64)])


def _find_top_k_pairs(
    queries: _Vertical, candidates: _Vertical, k: int, blocks: list[slice]
) -> np.ndarray:
    """Return rows of query id, candidate id and score. Candidates are sorted by id, so ties go to the smaller id."""
    top_k = np.empty((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), -_SCORE_LIMIT, queries.values.dtype)
    start = 0
    while start < len(candidates.ids):
        # Start with small batches, because nothing is pruned until a query has k scores.
        stop = start + min(start + k + 1, _CANDIDATE_STEP)
        pairs = np.hstack(
            [
                top_k,
                _find_pairs_above_threshold(
                    queries, candidates.take(slice(start, stop)), thresholds, blocks
                ),
            ]
        )
        pairs = pairs[:, np.lexsort((pairs[1], -pairs[2], pairs[0]))]
        rank = np.arange(pairs.shape[1]) - np.searchsorted(pairs[0], pairs[0])
        top_k = pairs[:, rank < k]
        kth_best = pairs[:, rank == k - 1]
        thresholds[kth_best[0]] = kth_best[2]
        start = stop
    top_k[0] = queries.ids[top_k[0]]
    return top_k


def _search_tile(
    query_rows: pa.Table, candidate_rows: pa.Table, k: int, dimensions: int
) -> pa.Table:
    block_width = ceil(dimensions / DIMENSION_BLOCKS)
    blocks = [
        slice(start, start + block_width) for start in range(0, dimensions, block_width)
    ]
    sides = [_to_vertical_layout(rows, blocks) for rows in (query_rows, candidate_rows)]
    score_bound = np.prod(
        [np.linalg.norm(side.values, axis=0).max(initial=0) for side in sides]
    )
    if score_bound >= _SCORE_LIMIT:
        raise OverflowError(
            "inner products of these vectors may not fit 64 bits; quantise them more coarsely"
        )
    # Doubles multiply far faster than integers, and are exact below 2**53.
    exact_dtype = np.float64 if score_bound < 2**52 else np.int64
    queries, candidates = (
        side._replace(values=side.values.astype(exact_dtype)) for side in sides
    )
    results = [np.empty((3, 0), np.int64)] + [
        _find_top_k_pairs(
            queries.take(slice(start, start + _QUERY_STEP)), candidates, k, blocks
        )
        for start in range(0, len(queries.ids), _QUERY_STEP)
    ]
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = 1 << 21
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer array ``vector``; other columns are ignored. Self-matches
    (same id) are excluded, and ties go to the smaller id. Rows with a null id, vector or component are
    dropped. Duplicate ids are deduplicated, keeping the smallest vector. Shorter vectors are zero-padded.
    If there are no queries or no candidates, the result is empty.

    A block holds about ``block_values`` components. Nothing is broadcast, so both sides may be large.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        vectors = df.select(
            F.col("vec_id").cast("long").alias("id"),
            F.col("vector").cast("array<long>"),
        )
        return vectors.filter(
            F.col("id").isNotNull()
            & F.forall("vector", lambda value: value.isNotNull())
        )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_block_col: str,
        n_other_blocks: int,
    ):
        bucketed = first_per_key(df, ["id"], ["vector"]).withColumn(
            block_col, F.pmod(F.xxhash64("id"), F.lit(n_blocks))
        )
        other_block_id = F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(n_other_blocks - 1))
        )
        return bucketed.withColumn(other_block_col, other_block_id).groupBy(
            "query_block", "candidate_block"
        )

    sides = select_valid_vectors(queries), select_valid_vectors(candidates)
    counts, lengths = zip(
        *(side.agg(F.count("*"), F.max(F.size("vector"))).first() for side in sides)
    )
    dimensions = max(length or 1 for length in lengths)
    n_query_blocks, n_candidate_blocks = (
        max(1, ceil(count * dimensions / block_values)) for count in counts
    )
    n_candidate_blocks = max(
        n_candidate_blocks,
        ceil(2 * get_task_slots(queries.sparkSession) / n_query_blocks),
    )
    tiles = group_by_tile(
        sides[0], "query_block", n_query_blocks, "candidate_block", n_candidate_blocks
    ).cogroup(
        group_by_tile(
            sides[1],
            "candidate_block",
            n_candidate_blocks,
            "query_block",
            n_query_blocks,
        )
    )
    tile_results = tiles.applyInArrow(
        lambda left, right: _search_tile(left, right, k, dimensions),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return tile_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)
