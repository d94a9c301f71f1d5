"""Train word vectors by random indexing and pool them into one vector per document.

Every word has a fixed, sparse, random index vector. Its learned vector is the sum of the index vectors of
its neighbours across the corpus, so words with similar contexts get similar vectors. Words are hashed
into a fixed number of buckets, which bounds the embedding table regardless of vocabulary size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trunkline.functions.batches import iter_slices
from trunkline.llm.corpus import text_or_empty

NEIGHBOUR_DISTANCES = (1, 2)
_INDEX_SIGNS = (1, -1, 1, -1)
_WORD_BATCH_SIZE = 4096
# Byte classes: whitespace (0), word character (1) or symbol (2). A run of symbols counts as a separate word.
_BYTE_CLASSES = bytes(
    0 if bytes([b]).isspace() else 1 if b > 127 or bytes([b]).isalnum() else 2
    for b in range(256)
)


def _hash_words(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each word's hash bucket, and the offsets that delimit each text's words."""
    encoded = texts.cast(pa.binary()).to_pylist()
    joined = b" ".join([b"", *encoded, b""])
    byte_classes = np.frombuffer(joined.translate(_BYTE_CLASSES), np.uint8)
    run_starts = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
    word_run_idx = np.flatnonzero(byte_classes[run_starts])
    starts = run_starts[word_run_idx]
    ends = run_starts[word_run_idx + 1]
    # Hash each word from its length and its first and last eight bytes, each read as a uint64.
    uint64_windows = np.ndarray(len(joined), "<u8", joined + bytes(7), strides=1)
    lengths = (ends - starts).astype(np.uint64)
    prefix = uint64_windows[starts] << 8 * (8 - np.minimum(lengths, 8))
    suffix = np.where(lengths > 8, uint64_windows[np.maximum(ends - 8, 0)], 0)
    hashes = lengths
    for part in (prefix, suffix):
        hashes = (hashes ^ part ^ (part >> 32)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 32
    offsets = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in encoded)])
    )
    return (hashes % num_buckets).astype(np.intp), offsets


def fit_word_vectors(
    docs: DataFrame, num_buckets: int = 1 << 15, dimensions: int = 32, seed: int = 0
) -> np.ndarray:
    """Fit a ``num_buckets`` by ``dimensions`` embedding table of unit vectors on all texts.

    A word with no observed neighbours falls back to its index vector, so unseen words still have an embedding.
    Each task emits one table of integer partial sums, so the result does not depend on the partitioning.
    """
    sum_cols = [f"sum_{dimension}" for dimension in range(dimensions)]
    index_dims = np.random.default_rng(seed).integers(
        dimensions, size=(len(_INDEX_SIGNS), num_buckets)
    )

    def sum_context_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(num_buckets * dimensions, np.int64)
        for batch in batches:
            for (texts,) in iter_slices(batch.to_struct_array()):
                word_ids, offsets = _hash_words(texts, num_buckets)
                text_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))
                for distance in NEIGHBOUR_DISTANCES:
                    is_same_text = text_idx[distance:] == text_idx[:-distance]
                    pair = (
                        word_ids[distance:][is_same_text],
                        word_ids[:-distance][is_same_text],
                    )
                    for target_ids, context_ids in (pair, pair[::-1]):
                        row_offsets = target_ids * dimensions
                        for dims, sign in zip(index_dims, _INDEX_SIGNS):
                            np.add.at(sums, row_offsets + dims[context_ids], sign)
        table = sums.reshape(num_buckets, dimensions)
        nonzero_buckets = np.flatnonzero(table.any(axis=1))
        yield pa.record_batch(
            [nonzero_buckets, *table[nonzero_buckets].T], names=["word", *sum_cols]
        )

    partial_sums = docs.select(text_or_empty()).mapInArrow(
        sum_context_vectors, ", ".join(f"{name} long" for name in ["word", *sum_cols])
    )
    totals = (
        partial_sums.groupBy("word")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .toArrow()
        .sort_by("word")
    )
    basis = np.eye(dimensions, dtype=np.float32)
    vectors = _l2_normalise(
        sum(sign * basis[dims] for dims, sign in zip(index_dims, _INDEX_SIGNS))
    )
    if len(totals):
        # Frequent words co-occur with every word, so mean-centre the vectors to remove that common component.
        context_vectors = _l2_normalise(
            np.column_stack([totals[name].to_numpy() for name in sum_cols])
        )
        vectors[totals["word"].to_numpy()] = _l2_normalise(
            context_vectors - context_vectors.mean(axis=0)
        )
    return vectors


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return one feature row per text: its log word count followed by its mean word vector.

    Mean pooling ignores word order, so the average word similarity at each neighbour distance is appended.
    A text with no words gets a row of zeros.
    """
    word_ids, offsets = _hash_words(texts, len(vectors))
    sums = np.zeros((len(texts), vectors.shape[1]))
    similarities = np.zeros((len(texts), len(NEIGHBOUR_DISTANCES)))
    for row, (text_start, text_end) in enumerate(
        zip(offsets.tolist(), offsets[1:].tolist())
    ):
        for batch_start in range(text_start, text_end, _WORD_BATCH_SIZE):
            batch = vectors.take(
                word_ids[
                    batch_start : min(
                        text_end,
                        batch_start + _WORD_BATCH_SIZE + NEIGHBOUR_DISTANCES[-1],
                    )
                ],
                axis=0,
            )
            sums[row] += batch[:_WORD_BATCH_SIZE].sum(axis=0)
            for column, distance in enumerate(NEIGHBOUR_DISTANCES):
                shifted = batch[distance : _WORD_BATCH_SIZE + distance]
                similarities[row, column] += np.vdot(batch[: len(shifted)], shifted)
    word_counts = np.diff(offsets)[:, None]
    return np.hstack(
        [
            np.log1p(word_counts),
            np.hstack([sums, similarities]) / np.maximum(word_counts, 1),
        ]
    )
