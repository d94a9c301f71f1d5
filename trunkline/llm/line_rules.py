"""Quality rules in native Spark expressions: repetition within a text, and per-host boilerplate lines."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trunkline.llm.corpus import (
    WORD_PATTERN,
    document_key,
    unique_column_name,
    text_or_empty,
    expand_struct,
    word_count,
)
from trunkline.operators.frames import salted_join
from trunkline.workspace import MAX_BROADCAST_ROWS, checkpoint_to_parquet

WINDOW_WORDS = 3
SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for removing boilerplate lines and filtering low-quality documents.

    A line is removed if it appears in more than ``max_documents`` documents from its host. For small hosts,
    it is also removed if it appears in more than ``max_host_share`` of them and in at least ``min_documents``.
    """

    max_documents: int = 10
    max_host_share: float = 0.5
    min_documents: int = 3
    min_words: int = 50
    max_repeat_percent: int = 50
    max_removed_percent: int = 70


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of once per element inside array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _filter_repeated_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by their key first."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return _let(F.sort_array(items), filter_adjacent_duplicates)


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Each n-gram is first packed into a long (32-bit hash, 32-bit position) and sorted. Only n-grams that
    share a hash are built as strings and compared, so the count is exact.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(F.lit(WINDOW_WORDS), start - F.get(starts, i - 1)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, count: acc + count)

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0))
    )
    packed_ngrams = F.transform(
        start_words,
        lambda _, start: F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start,
    )
    candidates = F.transform(
        _filter_repeated_items(packed_ngrams, lambda packed: F.shiftright(packed, 32)),
        unpack_ngram,
    )
    return _let(
        F.sort_array(
            _filter_repeated_items(candidates, lambda ngram: ngram["words"])["start"]
        ),
        count_covered_words,
    )


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    A duplicate line contains at least one word and equals an earlier line. Repeated words are those inside
    a trigram that occurs more than once, including its first occurrence.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_statistics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": _let(
                lines,
                lambda nonblank: F.size(nonblank) - F.size(F.array_distinct(nonblank)),
            ),
            "n_repeat_words": _count_repeated_ngram_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return _let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), build_statistics)


def _find_boilerplate_lines(
    docs: DataFrame, host: Column, limits: RuleThresholds
) -> DataFrame:
    """Return the lines to remove as ``document``, ``place`` (line index) and ``words``. Only hashes are shuffled."""
    keyed_docs = docs.select(
        document_key(host).alias("document"), F.xxhash64(host).alias("host"), "text"
    )
    raw_lines = keyed_docs.select(
        "document",
        "host",
        F.posexplode(F.split(text_or_empty(), "\n")).alias("place", "text"),
    )
    # Punctuation-only lines, such as horizontal rules or braces, keep their punctuation so they stay distinct.
    alphanumeric = F.regexp_replace(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+", "")
    normalised = _let(
        alphanumeric,
        lambda stripped: F.when(stripped == "", F.trim("text")).otherwise(stripped),
    )
    line_columns = {
        "words": word_count(F.col("text")),
        "line": F.xxhash64("host", normalised),
    }
    lines = checkpoint_to_parquet(
        raw_lines.filter(F.col("text").rlike(WORD_PATTERN))
        .withColumns(line_columns)
        .drop("text")
    )

    line_doc_counts = lines.groupBy("host", "line").agg(
        F.count_distinct("document").alias("documents")
    )
    candidates = line_doc_counts.filter(
        F.col("documents") >= min(limits.min_documents, limits.max_documents + 1)
    )
    host_doc_counts = lines.groupBy("host").agg(
        F.count_distinct("document").alias("host_documents")
    )
    frequent_lines = salted_join(
        checkpoint_to_parquet(candidates), host_doc_counts, "host", spread_by="line"
    ).filter(
        F.col("documents")
        > F.least(
            F.lit(limits.max_documents), F.col("host_documents") * limits.max_host_share
        )
    )
    boilerplate = salted_join(
        lines, frequent_lines.select("line"), "line", spread_by="document"
    )
    return checkpoint_to_parquet(
        boilerplate.select("document", "place", "words").distinct()
    )


def apply_line_rules(
    docs: DataFrame,
    host: Column | str = "source",
    limits: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Remove each host's boilerplate lines and flag low-quality documents.

    Lines are compared ignoring case, whitespace and punctuation, and counted once per document. Adds the
    ``compute_text_statistics`` fields for the original text, plus:

    - ``base_failed``: the text has under ``min_words`` words, or over ``max_repeat_percent`` are repeated;
    - ``clean_text``, ``n_removed_lines`` and ``n_removed_words``;
    - ``depleted``: cleaning removed over ``max_removed_percent`` of the words, or left under ``min_words``;
    - ``kept``: neither failed nor depleted.

    A null text has no words, fails and stays null. Null hosts are grouped as one host. Duplicate rows count
    as one document and all get its result. Texts are shuffled at most once, and only if ``clean_text`` is used.
    """
    host = (F.col(host) if isinstance(host, str) else host).cast("string")
    key_col = unique_column_name(docs, "document")
    removals_col = unique_column_name(docs, "cuts")
    boilerplate = _find_boilerplate_lines(docs, host, limits)
    removals_by_doc = boilerplate.groupBy(F.col("document").alias(key_col)).agg(
        F.struct(
            F.collect_list("place").alias("places"), F.sum("words").alias("words")
        ).alias(removals_col)
    )
    if boilerplate.count() <= MAX_BROADCAST_ROWS:
        removals_by_doc = F.broadcast(removals_by_doc)

    def join_kept_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
        )
        return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")

    removed_indices = F.col(removals_col)["places"]
    n_removed = F.coalesce(F.col(removals_col)["words"], F.lit(0))
    n_words = F.col("n_words")
    failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    depleted = (n_removed > 0) & (
        (n_words - n_removed < limits.min_words)
        | (100 * n_removed > limits.max_removed_percent * n_words)
    )
    docs_with_stats = expand_struct(
        docs.withColumn(key_col, document_key(host)),
        compute_text_statistics(text_or_empty()),
    )
    output_columns = {
        "base_failed": failed,
        "clean_text": F.when(removed_indices.isNull(), F.col("text")).otherwise(
            _let(F.split(text_or_empty(), "\n"), join_kept_lines)
        ),
        "n_removed_lines": F.coalesce(F.array_size(removed_indices), F.lit(0)).cast(
            "long"
        ),
        "n_removed_words": n_removed,
        "depleted": depleted,
        "kept": ~failed & ~depleted,
    }
    return (
        docs_with_stats.join(removals_by_doc, key_col, "left")
        .withColumns(output_columns)
        .drop(key_col, removals_col)
    )
