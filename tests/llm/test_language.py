from zlib import crc32

import pytest

from tests.llm.support import collect_by_doc_id, documents, create_df, stored
from trunkline.llm.jobs import document_languages
from trunkline.llm.language import fit_dictionaries, identify_language

SENTENCES = {
    "en": "the weather yesterday evening brought everyone together around their kitchen table",
    "de": "gestern abend brachte das wetter alle zusammen rund um ihren großen küchentisch",
    "ru": "вчера вечером погода собрала всех вместе вокруг большого кухонного стола",
}


@pytest.fixture(scope="module")
def dictionaries(spark):
    examples = [
        *SENTENCES.items(),
        (None, "words without a language"),
        ("xx", None),
        ("yy", "1234"),
    ]
    return fit_dictionaries(create_df(spark, examples, "lang string, text string"))


def test_predicts_language_of_held_out_documents(spark, corpus):
    predictions = collect_by_doc_id(document_languages(spark, corpus))
    languages = stored(corpus, "documents", "lang")
    held_out_ids = [
        doc_id for doc_id in languages if crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert sorted(
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    ) == sorted(held_out_ids)
    assert sum(
        predictions[doc_id]["lang_pred"] == languages[doc_id] for doc_id in held_out_ids
    ) >= 0.98 * len(held_out_ids)
    assert predictions.keys() == languages.keys() and all(
        0 <= row["score"] <= 1 for row in predictions.values()
    )


def test_fits_only_languages_with_alphabetic_text(dictionaries):
    assert dictionaries.keys() == SENTENCES.keys()


def test_rejects_low_margin_predictions_and_scores_full_text(spark, dictionaries):
    mostly_german = f"{SENTENCES['en']} " * 50 + f"{SENTENCES['de']} " * 500
    texts = ["Yesterday EVENING, everyone!", "Погода вечером", "qqq", mostly_german]
    predictions = collect_by_doc_id(
        identify_language(documents(spark, texts), dictionaries)
    )
    assert [predictions[doc_id]["accepted_lang"] for doc_id in range(4)] == [
        "en",
        "ru",
        "und",
        "de",
    ]
    assert (predictions[2]["best_lang"], predictions[2]["score"]) == ("de", 0)


def test_handles_edge_case_rows(odd_docs, keeps_other_columns, dictionaries):
    result_df = identify_language(
        odd_docs.withColumn("Score", odd_docs.text), dictionaries
    )
    predictions = collect_by_doc_id(result_df)
    assert [
        (predictions[doc_id]["best_lang"], predictions[doc_id]["score"])
        for doc_id in range(4)
    ] == [("und", 0)] * 4
    assert {
        predictions[doc_id]["best_lang"] for doc_id in (4, 5, 6, 20, None)
    } <= SENTENCES.keys()
    assert result_df.count() == odd_docs.count()
    keeps_other_columns(result_df)


def test_handles_single_language_and_empty_inputs(spark, no_docs, dictionaries):
    docs = documents(spark, [SENTENCES["en"]])
    assert (
        identify_language(docs, {"en": dictionaries["en"]}).first().accepted_lang
        == "en"
    )
    assert identify_language(docs, fit_dictionaries(no_docs)).first().best_lang == "und"
    assert identify_language(no_docs, dictionaries).collect() == []
