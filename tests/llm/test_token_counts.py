import os
import random
from pathlib import Path

import pytest
import tokenizers
from pyspark.sql import functions as F

from tests.llm.support import collect_by_doc_id, create_df, random_text, stored
from trunkline.llm.jobs import section_token_counts
from trunkline.llm.token_counts import count_field_tokens, count_tokens

DOCS_WITH_SPANS_SCHEMA = (
    "doc_id long, text string, spans array<struct<name string, start int, end int>>"
)


@pytest.fixture(scope="module")
def offsets():
    """Return a function that computes token character offsets using an independent tokenizer with the same vocabulary."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    reference_tokenizer.post_processor = tokenizers.processors.ByteLevel(
        trim_offsets=False
    )
    return lambda text: reference_tokenizer.encode(
        text, add_special_tokens=False
    ).offsets


def brute_force_token_counts(
    token_offsets: list[tuple], spans: list[tuple], rule: str
) -> tuple:
    counts = [0] * len(spans)
    n_crossing = 0
    n_outside = 0
    for token_start, token_end in token_offsets:
        overlaps = [
            min(token_end, end) - max(token_start, start) for _, start, end in spans
        ]
        span_indices = [index for index, overlap in enumerate(overlaps) if overlap > 0]
        n_crossing = n_crossing + (len(span_indices) > 1)
        n_outside = n_outside + (not span_indices)
        if span_indices:
            counts[
                {
                    "first": span_indices[0],
                    "last": span_indices[-1],
                    "largest": overlaps.index(max(overlaps)),
                }[rule]
            ] += 1
    return len(token_offsets), n_crossing, n_outside, counts


def extract_token_counts(row: dict) -> tuple:
    return (
        row["n_tokens"],
        row["n_crossing"],
        row["n_outside"],
        [section["n_tokens"] for section in row["sections"]],
    )


def test_sample_lines_match_brute_force(spark, sample_tables, offsets):
    actual = collect_by_doc_id(section_token_counts(spark, sample_tables))
    for doc_id, text in stored(sample_tables, "documents", "text").items():
        spans = [
            (None, section["start"], section["end"])
            for section in actual[doc_id]["sections"]
        ]
        assert "".join(text[start:end] for _, start, end in spans) == text
        assert extract_token_counts(actual[doc_id]) == brute_force_token_counts(
            offsets(text), spans, "largest"
        )


@pytest.mark.parametrize("rule", ["first", "last", "largest"])
def test_tokens_crossing_span_boundaries_are_assigned_by_rule(
    spark, tokenizer, offsets, rule
):
    rng, rows = random.Random(1), []
    for doc_id in range(40):
        text = f"international {random_text(doc_id, 6)} naïve 東京 🙂 responsibilities"
        boundaries = sorted(rng.choices(range(len(text) + 1), k=20))
        rows.append(
            (
                doc_id,
                text,
                [
                    ("part", *span)
                    for span in zip(boundaries, boundaries[1:])
                    if rng.random() < 0.8
                ],
            )
        )
    actual = collect_by_doc_id(
        count_tokens(
            create_df(spark, rows, DOCS_WITH_SPANS_SCHEMA),
            tokenizer,
            F.col("spans"),
            rule,
        )
    )
    assert [extract_token_counts(actual[doc_id]) for doc_id, _, _ in rows] == [
        brute_force_token_counts(offsets(t), s, rule) for _, t, s in rows
    ]
    assert sum(row["n_crossing"] for row in actual.values()) > 100


def test_fields_are_encoded_together(spark, tokenizer):
    docs = create_df(
        spark,
        [(0, "Hello", "world again"), (1, None, "world")],
        "doc_id long, title string, body string",
    )
    actual = collect_by_doc_id(count_field_tokens(docs, tokenizer, ["title", "body"]))
    assert [extract_token_counts(actual[0]), extract_token_counts(actual[1])] == [
        (4, 0, 1, [1, 2]),
        (2, 0, 1, [0, 1]),
    ]
    assert [section["name"] for section in actual[0]["sections"]] == ["title", "body"]


def test_malformed_spans_are_sorted_clamped_or_dropped(spark, tokenizer):
    spans = [
        ("late", 3, 99),
        ("early", -4, 7),
        ("open", None, 2),
        None,
        ("reversed", 50, 1),
    ]
    docs = create_df(
        spark,
        [(0, "one two three", spans), (1, "one", None), (2, None, [("a", 0, 3)])],
        DOCS_WITH_SPANS_SCHEMA,
    )
    actual = collect_by_doc_id(count_tokens(docs, tokenizer, F.col("spans")))
    sections = [tuple(section.values()) for section in actual[0]["sections"]]
    assert sections == [("early", 0, 7, 2), ("late", 7, 13, 1), ("reversed", 13, 13, 0)]
    assert [extract_token_counts(actual[1]), extract_token_counts(actual[2])] == [
        (1, 0, 1, []),
        (0, 0, 0, [0]),
    ]


def test_handles_edge_case_rows(
    odd_docs, no_docs, keeps_other_columns, tokenizer, tiktoken_encoding
):
    result = count_tokens(odd_docs.withColumn("sections", odd_docs.lang), tokenizer)
    rows = result.toArrow().to_pylist()
    assert len(rows) == odd_docs.count()
    for row in rows:
        assert (
            row["n_tokens"]
            == sum(extract_token_counts(row)[3])
            == len(tiktoken_encoding.encode_ordinary(row["text"] or ""))
        )
    keeps_other_columns(result)
    assert count_tokens(no_docs, tokenizer).collect() == []
