from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_df, random_text, stored
from tests.support import get_physical_plan, to_sorted_rows
from trunkline.llm import bpe
from trunkline.llm.bpe import (
    SPLIT_PATTERN,
    Tokenizer,
    decode_tokens,
    encode_texts,
    build_sentencepiece_model,
)
from trunkline.llm.jobs import document_tokens

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\x1c",
    "\x85",
    "\xa0",
    "▁",
    "'s",
    "'LL",
    "<unk>",
    "<|endoftext|>",
    "\0",
]


def test_sample_matches_tiktoken(spark, corpus, tiktoken_encoding):
    expected = []
    for doc_id, text in stored(corpus, "documents", "text").items():
        token_ids = tiktoken_encoding.encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, token_ids)), text)
        )
        expected.append((doc_id, len(token_ids), *digests))
    result_df = document_tokens(spark, corpus)
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    assert to_sorted_rows(result_df) == sorted(expected)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS)
        | st.text(st.characters(exclude_categories=["Cs", "Cn"]))
    ).map("".join)
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(
    tokenizer, tiktoken_encoding, text
):
    token_ids = tokenizer.encode(text).tolist()
    assert token_ids == tiktoken_encoding.encode_ordinary(text)
    assert tokenizer.decode(
        pa.array([token_ids], pa.list_(pa.int32()))
    ).to_pylist() == [text.encode()]


@pytest.mark.parametrize("unit", ["a", "ab", " ", "=", "9", "語"])
def test_long_runs_merge_left_to_right(tokenizer, tiktoken_encoding, unit):
    assert tokenizer.encode(
        unit * 20_001
    ).tolist() == tiktoken_encoding.encode_ordinary(unit * 20_001)


def test_token_ids_are_independent_of_cache_state(
    tokenizer, tiktoken_encoding, monkeypatch
):
    monkeypatch.setattr(bpe, "_CACHED_PRE_TOKENS", 100)
    monkeypatch.setattr(bpe, "_LEARNED_AT_ONCE", 7)
    for seed in (1, 1, 2, 3, 1):
        text = f"{random_text(seed)} {'xy' * 50} {'xy' * 50}"
        assert tokenizer.encode(text).tolist() == tiktoken_encoding.encode_ordinary(
            text
        )


def test_empty_matches_and_pipe_characters_do_not_shift_adjacent_pre_tokens(
    tokenizer, tiktoken_encoding
):
    pre_tokens = ["|", "unlikeliest", "||", "zebras", "|||", "quagga"]
    expected = [
        token
        for pre_token in pre_tokens
        for token in tiktoken_encoding.encode_ordinary(pre_token)
    ]
    assert (
        Tokenizer(tokenizer.model, r"\|+|[a-z]*").encode(" ".join(pre_tokens)).tolist()
        == expected
    )


def test_handles_rank_gaps_and_tokens_unreachable_by_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 300,
        b"ab": 301,
        b"xyz": 305,
    }
    reference_encoding = tiktoken.Encoding(
        "small", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    small_tokenizer = Tokenizer(build_sentencepiece_model(ranks))
    for text in ("abc", "xyz", "xyzab"):
        assert small_tokenizer.encode(
            text
        ).tolist() == reference_encoding.encode_ordinary(text)
    assert small_tokenizer.decode(pa.array([[302], [305]])).to_pylist() == [
        None,
        b"xyz",
    ]
    with pytest.raises(ValueError, match="256 bytes"):
        build_sentencepiece_model({b"a": 0})


def test_handles_edge_case_rows(odd_docs, no_docs, keeps_other_columns, tokenizer):
    result_df = decode_tokens(
        encode_texts(odd_docs.withColumn("token_ids", odd_docs.lang), tokenizer),
        tokenizer,
    )
    rows = to_sorted_rows(result_df, "text", "decoded")
    assert len(rows) == odd_docs.count() and all(
        decoded == (text or "").encode() for text, decoded in rows
    )
    keeps_other_columns(result_df)
    assert decode_tokens(encode_texts(no_docs, tokenizer), tokenizer).collect() == []


def test_invalid_token_ids_decode_to_null(spark, tokenizer):
    tokens_df = create_df(
        spark,
        enumerate([[64], [], None, [64, None], [-1], [50_256]]),
        "doc_id long, token_ids array<int>",
    )
    assert [row[2] for row in to_sorted_rows(decode_tokens(tokens_df, tokenizer))] == [
        b"a",
        b"",
        None,
        None,
        None,
        None,
    ]
