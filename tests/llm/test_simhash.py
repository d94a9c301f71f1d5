import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import documents, create_df, random_text, stored, split_words
from tests.support import to_sorted_rows
from trunkline.llm.jobs import document_near_duplicates
from trunkline.llm.simhash import (
    drop_near_duplicates,
    find_connected_components,
    build_variant_masks,
    find_near_duplicate_groups,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(
        "".join(char.lower() if char.isascii() else char for char in text or "")
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = "".join(
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    )
    return int(
        "".join(
            "01"[2 * hash_bits[bit::64].count("1") > len(shingles)] for bit in range(64)
        ),
        2,
    )


def reference_components(
    fingerprints: dict[int, int], radius: int = 3
) -> dict[int, int]:
    components = {node: {node} for node in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            (fingerprints[left] ^ fingerprints[right]) % 2**64
        ).bit_count() <= radius and components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_sample_matches_brute_force(spark, corpus):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in stored(corpus, "documents", "text").items()
    }
    components = reference_components(fingerprints)
    expected = sorted(
        (doc_id, f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    )
    assert to_sorted_rows(document_near_duplicates(spark, corpus)) == expected


@pytest.mark.parametrize(
    ("radius", "blank_bits", "variants"),
    [(1, 16, 4), (2, 16, 65), (3, 16, 100), (3, 11, 171)],
)
def test_fingerprints_within_hamming_radius_share_a_variant(
    radius, blank_bits, variants
):
    masks = build_variant_masks(radius, blank_bits)
    fingerprint = 0x9E3779B97F4A7C15
    variant_keys = {
        (fingerprint | blank_mask) ^ flip_mask for blank_mask, flip_mask in masks
    }
    assert len(masks) == variants
    for bits in (
        bits
        for distance in range(radius + 1)
        for bits in combinations(range(64), distance)
    ):
        neighbour = fingerprint ^ sum(1 << bit for bit in bits)
        assert any(
            (neighbour | blank_mask) ^ flip_mask in variant_keys
            for blank_mask, flip_mask in masks
        )


@pytest.mark.parametrize("blank_bits", [1, 16])
def test_long_chains_and_dense_clusters_are_not_split(spark, blank_bits):
    rng = random.Random(blank_bits)
    fingerprints = [rng.getrandbits(64)]
    for step in range(300):
        fingerprints.append(
            fingerprints[-1]
            ^ sum(
                1 << bit for bit in rng.sample(range(64), 4 if step % 100 == 99 else 3)
            )
        )
    fingerprints += [
        sum(1 << bit for bit in rng.sample(range(3, 64, 4), 5)) for _ in range(500)
    ]
    signed = {value - 2**63 for value in fingerprints}
    components_df = find_connected_components(
        create_df(spark, zip(signed), "fingerprint long"), 3, blank_bits
    )
    assert dict(
        to_sorted_rows(components_df, "fingerprint", "root")
    ) == reference_components({value: value for value in signed})


def test_keeps_smallest_doc_id_per_component(spark):
    original = random_text(1, 3000)
    texts = [
        random_text(2),
        original + " and",
        original.upper(),
        original,
        "École",
        "école",
    ]
    assert to_sorted_rows(drop_near_duplicates(documents(spark, texts)), "doc_id") == [
        (0,),
        (1,),
        (4,),
        (5,),
    ]


def test_handles_edge_case_rows(odd_docs, no_docs, keeps_other_columns):
    expected = [
        (doc_id, reference_fingerprint(text), doc_id if split_words(text) else 0)
        for doc_id, text in odd_docs.select("doc_id", "text").collect()
    ]
    actual = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in find_near_duplicate_groups(
            odd_docs
        ).collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert [doc_id for (doc_id,) in to_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        0,
        3,
        4,
        5,
        6,
        20,
        20,
    ]
    assert deduplicated_df.columns == odd_docs.columns
    keeps_other_columns(deduplicated_df)
    assert find_near_duplicate_groups(no_docs).collect() == []


def test_component_id_prefers_non_null_doc_id(spark):
    docs = create_df(
        spark,
        [(None, "the same text"), (7, "the same text")],
        "doc_id long, text string",
    )
    assert to_sorted_rows(
        find_near_duplicate_groups(docs), "doc_id", "component_id"
    ) == [(None, 7), (7, 7)]
