"""Count tokens per field or section from a single encoding of the whole document.

Encoding sections separately produces different tokens at the boundaries, so the counts would not sum to
what a model sees. Instead, tokens are mapped to character spans and joined with the sections by overlap.
A document's tokens and sections are in one row, so this interval join needs no shuffle.
"""

from collections.abc import Sequence
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trunkline.functions.batches import map_slices
from trunkline.llm.bpe import Tokenizer
from trunkline.llm.corpus import text_or_empty, expand_struct

AttributionRule = Literal["first", "last", "largest"]
Span = tuple[str | None, int, int]

LINE_PATTERN = r"(?P<line>[^\n]+\n*|\n+)"
_COUNTS_SCHEMA = """n_tokens long, n_crossing long, n_outside long,
    sections array<struct<name string, start int, end int, n_tokens long>>"""


def _get_character_spans(
    text: str, byte_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return token start and end offsets. A token with part of a multibyte character spans the whole character."""
    ends = np.cumsum(byte_lengths, dtype=np.int64)
    starts = ends - byte_lengths
    if text.isascii():
        return starts, ends
    cumulative_chars = np.cumsum(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80)
    return cumulative_chars[starts] - 1, cumulative_chars[ends - 1]


def _trim_overlapping_spans(spans: list[Span], text_length: int) -> list[Span]:
    trimmed, last_end = [], 0
    for name, start, end in sorted(spans, key=lambda span: span[1:]):
        start = min(max(start, last_end), text_length)
        last_end = min(max(end, start), text_length)
        trimmed.append((name, start, last_end))
    return trimmed


def _attribute_tokens(
    text: str, byte_lengths: np.ndarray, spans: list[Span], rule: AttributionRule
) -> tuple:
    token_starts, token_ends = _get_character_spans(text, byte_lengths)
    starts, ends = np.array([span[1:] for span in spans], np.int64).reshape(-1, 2).T
    # Tokens and sections are both sorted, so each section overlaps a contiguous range of tokens.
    first_token_idx = np.searchsorted(token_ends, starts, "right")
    token_counts = (np.searchsorted(token_starts, ends, "left") - first_token_idx) * (
        ends > starts
    )
    section_idx = np.repeat(np.arange(len(spans)), token_counts)
    token_idx = np.arange(len(section_idx)) + np.repeat(
        first_token_idx - (np.cumsum(token_counts) - token_counts), token_counts
    )

    duplicate_idx = np.flatnonzero(token_idx[1:] == token_idx[:-1])
    n_outside = len(byte_lengths) - len(token_idx) + len(duplicate_idx)
    n_crossing = 0
    if len(duplicate_idx):
        crossing_idx = np.union1d(duplicate_idx, duplicate_idx + 1)
        section_idx = section_idx[crossing_idx]
        token_idx = token_idx[crossing_idx]
        overlap = np.minimum(token_ends[token_idx], ends[section_idx]) - np.maximum(
            token_starts[token_idx], starts[section_idx]
        )
        priority_order = np.lexsort(
            (
                {"first": section_idx, "last": -section_idx, "largest": -overlap}[rule],
                token_idx,
            )
        )
        is_duplicate = np.diff(token_idx, prepend=-1) == 0
        token_counts -= np.bincount(
            section_idx[priority_order][is_duplicate], minlength=len(spans)
        )
        n_crossing = len(crossing_idx) - len(duplicate_idx)
    return (
        len(byte_lengths),
        n_crossing,
        n_outside,
        [(*span, count) for span, count in zip(spans, token_counts.tolist())],
    )


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    sections: str | Column = LINE_PATTERN,
    rule: AttributionRule = "largest",
    text: Column | None = None,
) -> DataFrame:
    """Add ``n_tokens``, ``n_crossing``, ``n_outside`` and ``sections``, with an ``n_tokens`` per section.

    ``sections`` is either a regex, whose matches are named after their last named group, or an array column
    of ``(name, start, end)`` spans with zero-based, end-exclusive character offsets. Explicit spans are
    sorted and clipped to the text. Overlaps are assigned to the earlier span, and spans with a null bound
    are dropped.

    A token that crosses a boundary is attributed to one section according to ``rule``: the ``first`` or
    ``last`` it overlaps, or the one with the ``largest`` overlap (the earlier on a tie). Tokens that overlap
    no section count towards ``n_outside``, so the section counts and ``n_outside`` sum to ``n_tokens``.
    Null or empty text has no tokens. Duplicate rows and other columns are preserved. ``text`` is the
    expression to encode and defaults to the ``text`` column.
    """
    if rule not in get_args(AttributionRule):
        raise ValueError(f"rule must be one of {get_args(AttributionRule)}")
    pattern = regex.compile(sections) if isinstance(sections, str) else None

    def resolve_spans(document: str, raw_spans: list[dict | None] | None) -> list[Span]:
        if pattern:
            return [
                (match.lastgroup, *match.span()) for match in pattern.finditer(document)
            ]
        spans = (tuple(span.values()) for span in raw_spans or () if span)
        return _trim_overlapping_spans(
            [span for span in spans if None not in span[1:]], len(document)
        )

    def count_batch(texts: pa.Array, spans: pa.Array) -> list[tuple]:
        byte_lengths = pc.binary_length(tokenizer.tokens()).fill_null(0).to_numpy()
        return [
            _attribute_tokens(
                document,
                byte_lengths[tokenizer.encode(document)],
                resolve_spans(document, raw_spans),
                rule,
            )
            for document, raw_spans in zip(
                texts.fill_null("").to_pylist(), spans.to_pylist()
            )
        ]

    spans_col = (F.lit(None) if pattern else sections).cast(
        "array<struct<name string, start int, end int>>"
    )
    return expand_struct(
        docs,
        map_slices(
            count_batch,
            _COUNTS_SCHEMA,
            text_or_empty() if text is None else text,
            spans_col,
        ),
    )


def count_field_tokens(
    df: DataFrame,
    tokenizer: Tokenizer,
    fields: Sequence[str],
    separator: str = "\n",
    rule: AttributionRule = "largest",
) -> DataFrame:
    """Run ``count_tokens`` on ``fields`` joined by ``separator``, one section per field. Nulls are treated as empty."""
    values = [F.coalesce(F.col(field).cast("string"), F.lit("")) for field in fields]
    spans, start = [], F.lit(0)
    for field, value in zip(fields, values):
        end = start + F.length(value)
        spans.append(
            F.struct(F.lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return count_tokens(
        df, tokenizer, F.array(*spans), rule, F.concat_ws(separator, *values)
    )
