import re
from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from tests.llm.support import stored, split_words
from tests.support import to_sorted_rows
from trunkline.llm.corpus import read_corpus
from trunkline.workspace import checkpoint_to_parquet


def stage_outputs(spark, docs, data_dir) -> list[list[dict]]:
    """Run the pipeline and return the input rows followed by the output rows of each stage."""
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == docs.dtypes
        results.append(checkpoint_to_parquet(stage(spark, results[-1], data_dir)))
    return [result.toArrow().to_pylist() for result in results]


def texts_by_doc_id(rows: list[dict]) -> dict:
    return {row["doc_id"]: row["text"] for row in rows}


def test_every_stage_takes_effect(spark, corpus):
    raw, non_toxic, deduplicated, redacted, mixed, encoded = stage_outputs(
        spark, read_corpus(spark, corpus, "documents"), corpus
    )
    retained_texts = texts_by_doc_id(non_toxic)
    confusion_matrix = Counter(
        (toxic, doc_id in retained_texts)
        for doc_id, toxic in stored(corpus, "labels", "toxic").items()
    )
    assert (
        confusion_matrix[1, False] >= 9 * confusion_matrix[1, True]
        and confusion_matrix[0, True] >= 49 * confusion_matrix[0, False]
    )
    assert (
        texts_by_doc_id(deduplicated).items()
        < retained_texts.items()
        < texts_by_doc_id(raw).items()
    )
    assert (
        0.95 * len(set(retained_texts.values()))
        < len(deduplicated)
        == len(set(texts_by_doc_id(deduplicated).values()))
    )
    assert texts_by_doc_id(redacted).keys() == texts_by_doc_id(deduplicated).keys()
    assert [
        any(".example.com" in row["text"] for row in rows)
        for rows in (deduplicated, redacted)
    ] == [True, False]
    words_before, words_after = (
        sum(len(split_words(row["text"])) for row in rows) for rows in (redacted, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=10) and all(
        row["n_chars"] == len(row["text"]) for row in mixed
    )
    digests = sorted(
        (row["doc_id"], sha256(row["text"].encode()).hexdigest()) for row in mixed
    )
    assert sorted((row["doc_id"], row["decoded_sha256"]) for row in encoded) == digests
    assert (
        to_sorted_rows(corpus_pipeline.run(spark, corpus), "doc_id", "decoded_sha256")
        == digests
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.remove_near_duplicates, corpus_pipeline.mix]
)
def test_text_is_shuffled_once_when_broadcast_joins_are_disabled(
    spark, sample_tables, stage
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result = stage(
        session, read_corpus(session, sample_tables, "documents"), sample_tables
    )
    plan = session._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )
    assert (
        len(
            re.findall(r"Exchange\nInput.*\btext#.*\nArguments: hashpartitioning", plan)
        )
        == 1
    )


def test_handles_edge_case_rows(spark, odd_docs, corpus):
    _, non_toxic, deduplicated, redacted, mixed, encoded = stage_outputs(
        spark, odd_docs, corpus
    )
    assert [len(rows) for rows in (non_toxic, deduplicated, redacted)] == [11, 8, 8]
    assert len(mixed) == len(encoded) and all(
        row["n_tokens"] and row["a.b"] == "a.b" for row in encoded
    )


def test_handles_empty_tables(spark, no_docs, data):
    no_docs.write.parquet(f"{data}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
        f"{data}/labels.parquet"
    )
    assert (
        corpus_pipeline.run(spark, data).select("doc_id", "token_ids").collect() == []
    )
