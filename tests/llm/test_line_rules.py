import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_by_doc_id,
    documents,
    create_df,
    random_text,
    split_words,
)
from tests.support import assert_matches_sql, get_physical_plan, to_sorted_rows
from trunkline.llm import line_rules
from trunkline.llm.jobs import document_rule_verdicts
from trunkline.llm.jobs_sql import RULE_VERDICTS_SQL
from trunkline.llm.line_rules import (
    RuleThresholds,
    apply_line_rules,
    compute_text_statistics,
)

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_sample_matches_sql_without_python_udfs(spark, corpus):
    result_df = document_rule_verdicts(spark, corpus)
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("Python", "Arrow", "Pandas", "RDD")
    )
    assert_matches_sql(result_df, corpus, RULE_VERDICTS_SQL)


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "A", "🙂", "<#", "\n", "\n", "\r", "\x0b", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    stats_df = documents(spark, texts).select(
        "doc_id", compute_text_statistics(F.col("text")).alias("all")
    )
    assert to_sorted_rows(stats_df.select("doc_id", "all.*")) == [
        (doc_id, *reference_statistics(text)) for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 100_000])
def test_removes_boilerplate_lines_above_per_host_thresholds(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(line_rules, "MAX_BROADCAST_ROWS", broadcast_rows)
    boilerplate = random_text(900, 200)
    allowed_line = "seen in only three documents"
    large_host_texts = [
        f"{boilerplate}\n{random_text(0, 100)}\n\n{allowed_line}",
        f"{random_text(1, 86)}\n  {boilerplate.upper()}!\n{allowed_line}\n{allowed_line}",
        f"{random_text(2, 60)}\n{boilerplate}\n{allowed_line}",
        f"{boilerplate}\n{random_text(3, 49)}",
        *(random_text(seed) for seed in range(4, 10)),
    ]
    rows = [
        (doc_id, text, "en", "large") for doc_id, text in enumerate(large_host_texts)
    ]
    rows += [(10, f"{boilerplate}\n{random_text(10)}", "en", "other")] * 4
    rows += [
        (doc_id, f"{random_text(doc_id, 38 + doc_id)}\nHome | Contact", "en", None)
        for doc_id in (11, 12, 13)
    ]
    results = collect_by_doc_id(
        apply_line_rules(
            create_df(spark, rows, DOCUMENTS_SCHEMA),
            limits=RuleThresholds(max_documents=3),
        )
    )
    assert results[0][
        "clean_text"
    ] == f"{random_text(0, 100)}\n\n{allowed_line}" and results[12][
        "clean_text"
    ] == random_text(
        12, 50
    )
    assert [results[doc_id]["n_removed_words"] for doc_id in range(14)] == [200] * 4 + [
        0
    ] * 7 + [3] * 3
    assert [doc_id for doc_id in range(14) if not results[doc_id]["kept"]] == [2, 3, 11]
    assert all(
        row["depleted"] != row["kept"] and not row["base_failed"]
        for row in results.values()
    )


def test_base_thresholds_at_boundary_values(spark):
    def build_repetitive_text(num_repeats: int) -> str:
        return " ".join(
            ["again"] * num_repeats
            + random_text(num_repeats, 100 - num_repeats).split()
        )

    result_df = apply_line_rules(
        documents(
            spark,
            [
                random_text(1, 49),
                random_text(2, 50),
                build_repetitive_text(50),
                build_repetitive_text(51),
            ],
        )
    )
    assert to_sorted_rows(result_df, "doc_id", "base_failed") == [
        (0, True),
        (1, False),
        (2, False),
        (3, True),
    ]


def test_handles_edge_case_rows(odd_docs, no_docs, keeps_other_columns):
    result_df = apply_line_rules(
        odd_docs.withColumns({"kept": odd_docs.lang, "N_WORDS": odd_docs.lang})
    )
    input_rows = to_sorted_rows(odd_docs, "doc_id", "text")
    expected = [
        (doc_id, text, *reference_statistics(text), doc_id == 6)
        for doc_id, text in input_rows
    ]
    assert (
        to_sorted_rows(result_df, "doc_id", "clean_text", *STATISTIC_COLUMNS, "kept")
        == expected
    )
    keeps_other_columns(result_df)
    assert apply_line_rules(no_docs).collect() == []
