"""Near-duplicate detection with 64-bit SimHash fingerprints and a meet-in-the-middle search.

Two fingerprints within Hamming distance r share a variant that is at most r / 2 bits from each. Every
distinct fingerprint therefore emits its variants within half the radius, the variants are shuffled, and
colliding fingerprints are verified.

An odd radius leaves one bit that neither side flips. Both sides mask it instead, along with the adjacent
bits: at radius 3, masking single bits needs 2,080 variants, while masking 16 at a time needs 100. Neither
misses a match, and the remaining 48 bits keep random collisions rare among billions of documents.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from trunkline.functions.batches import map_slices
from trunkline.llm.corpus import (
    document_key,
    unique_column_name,
    text_or_empty,
    deduplicate_documents,
)
from trunkline.operators.frames import salted_join
from trunkline.operators.graphs import connected_components
from trunkline.workspace import checkpoint_to_parquet

FINGERPRINT_BITS = 64
SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_COLLISION_BATCH_SIZE = 1 << 19


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: the bits set in over half the XXH64 hashes of its word shingles.

    Only A-Z is lowercased. A text shorter than a shingle is one shingle, and a text with no words gives zero.
    """

    def fingerprint_batch(texts: pa.Array) -> np.ndarray:
        return np.frombuffer(
            b"".join(
                _compute_fingerprint(text or b"", shingle_words)
                for text in texts.to_pylist()
            ),
            np.int64,
        )

    return map_slices(fingerprint_batch, "long", text.cast("binary"))


def build_variant_masks(radius: int, blank_bits: int) -> list[tuple[int, int]]:
    """Return the ``(blank_mask, flip_mask)`` pairs that generate variants as ``(value | blank_mask) ^ flip_mask``.

    The masked block covers a pair's highest differing bit, so only the bits below it need flipping.
    """

    def iter_flip_masks(n_bits: int) -> Iterator[int]:
        for count in range(radius // 2 + 1):
            yield from (
                sum(1 << bit for bit in bits)
                for bits in combinations(range(n_bits), count)
            )

    if radius % 2 == 0:
        return [(0, flip_mask) for flip_mask in iter_flip_masks(FINGERPRINT_BITS)]
    block_mask = (1 << blank_bits) - 1
    return [
        ((block_mask << shift) % 2**FINGERPRINT_BITS, flip_mask)
        for shift in range(0, FINGERPRINT_BITS, blank_bits)
        for flip_mask in iter_flip_masks(shift)
    ]


def _iter_collisions(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield chunks of rows that share a variant, never splitting a variant. Input must be sorted by variant."""
    buffered = []
    n_buffered = 0
    carryover = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [carryover, [batch["variant"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        rows, carryover = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        collision_idx = np.flatnonzero(rows[0, 1:] == rows[0, :-1])
        buffered.append(rows[:, np.union1d(collision_idx, collision_idx + 1)])
        n_buffered += buffered[-1].shape[1]
        if n_buffered >= _COLLISION_BATCH_SIZE:
            yield np.hstack(buffered)
            buffered, n_buffered = [], 0
    yield np.hstack([*buffered, carryover])


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's components in place, so that ``roots`` maps every node to its component's smallest node."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _find_spanning_edges(
    variants: np.ndarray, fingerprints: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Verify the colliding pairs and return a spanning forest, with one edge per non-root fingerprint."""
    distinct, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    n_following = (
        np.searchsorted(variants, variants, "right") - np.arange(len(variants)) - 1
    )
    rows, offset = np.flatnonzero(n_following), 1
    while len(rows):
        matches = rows[
            np.bitwise_count(
                (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
            )
            <= radius
        ]
        _union_components(roots, node_ids[matches], node_ids[matches + offset])
        rows = rows[n_following[rows] > offset]
        offset = offset + 1
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        [distinct[non_roots], distinct[roots[non_roots]]], names=["a", "b"]
    )


def find_connected_components(
    fingerprints: DataFrame, radius: int = 3, blank_bits: int = 16
) -> DataFrame:
    """Add ``root``, the smallest fingerprint in each row's component. ``fingerprint`` values must be distinct."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_spanning_edges(*rows, radius) for rows in _iter_collisions(batches)
        )

    masks = np.array(build_variant_masks(radius, blank_bits), np.uint64).view(np.int64)
    blank_masks, flip_masks = (
        F.lit(np.ascontiguousarray(column)) for column in masks.T
    )
    variants = fingerprints.select("fingerprint", F.posexplode(flip_masks)).select(
        F.col("fingerprint")
        .bitwiseOR(blank_masks[F.col("pos")])
        .bitwiseXOR(F.col("col"))
        .alias("variant"),
        "fingerprint",
    )
    edges = (
        variants.repartition("variant")
        .sortWithinPartitions("variant")
        .mapInArrow(find_edges, "a long, b long")
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    return fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each document's fingerprint, each fingerprint's root, and each root's representative document."""
    doc_fingerprints = checkpoint_to_parquet(
        docs.select(
            document_key().alias("document"),
            fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), "document")
    fingerprints = doc_fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("senior")
    )
    components = checkpoint_to_parquet(find_connected_components(fingerprints, radius))
    representatives = components.groupBy("root").agg(
        F.min("senior")["document"].alias("leader")
    )
    return doc_fingerprints, components.drop("senior"), representatives


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row. Other columns are ignored.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the smallest id in
    the connected component. Texts that are null or have no words get fingerprint zero and match like any
    other. A row with a null id joins its component, but ``component_id`` is null only if all its ids are.
    Variants are generated once per distinct fingerprint, regardless of the number of duplicates.
    """
    doc_fingerprints, components, representatives = _cluster_documents(
        docs, shingle_words, radius
    )
    labelled_components = salted_join(
        components, representatives, "root", spread_by="fingerprint"
    )
    return salted_join(
        doc_fingerprints, labelled_components, "fingerprint", spread_by="document"
    ).select(
        "document.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicate_groups`` group, with all its columns.

    Duplicate rows share a group, as do all texts with no words. Texts are shuffled once.
    """
    key_col = unique_column_name(docs, "document")
    representatives = _cluster_documents(docs, shingle_words, radius)[2].select(
        F.col("leader").alias(key_col)
    )
    return (
        deduplicate_documents(docs.withColumn(key_col, document_key()), key_col)
        .join(representatives, key_col, "left_semi")
        .drop(key_col)
    )
