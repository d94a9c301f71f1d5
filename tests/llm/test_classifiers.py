from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    collect_by_doc_id,
    documents,
    create_df,
    random_text,
    stored,
)
from tests.support import to_sorted_rows
from trunkline.llm.boosting import fit_trees
from trunkline.llm.calibration import fit_isotonic, fit_temperature, sigmoid
from trunkline.llm.jobs import document_quality, document_toxicity
from trunkline.llm.network import fit_network
from trunkline.llm.quality_model import fit_quality_model, score_quality
from trunkline.llm.toxicity import (
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
    extract_toxicity_features,
)
from trunkline.llm.training import sample_labelled_texts
from trunkline.llm.word_vectors import fit_word_vectors, pool_word_vectors

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
# Insults made up for the tests.
INSULTS = ("snarkle", "grobnit", "zwibbo")


@pytest.fixture(scope="module")
def training(spark):
    """Training documents and labels. Every fourth text is toxic, and every fifth is low quality (repeated words)."""
    texts = []
    for doc_id in range(300):
        words = random_text(doc_id, 20 + doc_id % 70).split() + list(
            INSULTS[doc_id % 3 :]
        ) * (doc_id % 4 == 0)
        texts.append(
            " ".join(word for word in words for _ in range(6 if doc_id % 5 == 0 else 1))
        )
    labels = [
        (doc_id, int(doc_id % 5 > 0), int(doc_id % 4 == 0)) for doc_id in range(300)
    ]
    return documents(spark, texts), create_df(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def toxicity_model(training):
    return fit_toxicity_model(*training, known_words=["Blarg"])


@pytest.mark.parametrize(
    ("job", "label", "folds", "fold", "threshold"),
    [(document_quality, "quality", 4, 2, 0.7), (document_toxicity, "toxic", 5, 0, 0.5)],
)
def test_predicts_held_out_labels(spark, samples, job, label, folds, fold, threshold):
    corpus = str(samples / "sf0.1")
    predictions = collect_by_doc_id(job(spark, corpus))
    assert predictions.keys() == stored(corpus, "documents", "lang").keys()
    for doc_id, row in predictions.items():
        assert row["held_out"] == (crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
    labels = stored(corpus, "labels", label)
    held_out = [
        (y_true, predictions[doc_id])
        for doc_id, y_true in labels.items()
        if predictions[doc_id]["held_out"]
    ]
    for target_class in (0, 1):
        assert (
            np.mean(
                [
                    row["predicted"] == target_class
                    for y_true, row in held_out
                    if y_true == target_class
                ]
            )
            >= 0.9
        )
    assert np.mean([(row["score"] - y_true) ** 2 for y_true, row in held_out]) <= 0.02


def test_detects_obfuscated_inflected_and_known_insults(spark, toxicity_model):
    suffixes = [
        "",
        "GROBNIT! Zwibbo!",
        "gr0bn1t z.w.i.b.b.o",
        "snarkles zwiiiibbo",
        "blarg blarg",
    ]
    docs = documents(
        spark,
        [
            f"{random_text(1000 + doc_id, 40)} {suffix}"
            for doc_id, suffix in enumerate(suffixes)
        ],
    )
    assert to_sorted_rows(drop_toxic(docs, toxicity_model), "doc_id") == [(0,)]


def test_extracts_toxicity_features(toxicity_model):
    texts = pa.array(["YOU are a zwibbo!! That is all, really, gr0bnit", "you", ""])
    features = extract_toxicity_features(texts, toxicity_model.lexicon)
    assert features["words"].tolist() == [9, 1, 0]
    assert features["density_0"].tolist() == [2 / 9, 0, 0] and features[
        "densest_passage_0"
    ].tolist() == [2, 0, 0]
    for name in (
        "addressed_rate_0",
        "capitals_rate",
        "exclamation_rate",
        "punctuation_run_rate",
        "obfuscation_rate",
    ):
        assert features[name].tolist() == [1 / 9, 0, 0], name


def test_quality_model_detects_repetition_after_clean_prefix(training):
    repetitive_text = " ".join(
        word for word in random_text(2000, 5000).split() for _ in range(6)
    )
    clean_score, repetitive_score = fit_quality_model(*training)(
        pa.array([random_text(2001, 60), f"{random_text(2001, 60)} {repetitive_text}"])
    )
    assert clean_score > 0.9 and repetitive_score < 0.1


@pytest.mark.parametrize(
    ("fit", "score"),
    [(fit_quality_model, score_quality), (fit_toxicity_model, score_toxicity)],
)
def test_handles_edge_case_rows(
    spark, odd_docs, no_docs, keeps_other_columns, fit, score
):
    label_rows = [
        (0, 1, 1),
        (4, 0, 0),
        (4, 1, 1),
        (5, None, 7),
        (6, 1, 0),
        (20, 0, 1),
        (None, 1, 1),
        (99, 0, 0),
    ]
    labels_df = create_df(spark, label_rows, LABELS_SCHEMA)
    model = fit(odd_docs.withColumn("label", odd_docs.lang), labels_df)
    result_df = score(odd_docs.withColumn("score", odd_docs.lang), model)
    scores = to_sorted_rows(result_df, "doc_id", "score")
    assert len(scores) == odd_docs.count() and all(
        0 <= value <= 1 for _, value in scores
    )
    assert scores[1:4] == [(0, 0), (1, 0), (2, 0)]
    keeps_other_columns(result_df)
    assert score(no_docs, model).collect() == []
    assert fit(no_docs, labels_df)(pa.array(["any text"])).tolist() == [0]


def test_training_sample_is_capped_and_weighted_per_class(training):
    sample_df = sample_labelled_texts(*training, "toxic", per_class=25)
    assert to_sorted_rows(sample_df.groupBy("label", "weight").count()) == [
        (0, 9, 25),
        (1, 3, 25),
    ]


def test_words_in_same_context_have_similar_vectors(spark):
    docs = documents(
        spark,
        [
            "my old cat sleeps well",
            "my old dog sleeps well",
            "share prices fell sharply today",
        ],
    )
    vectors = fit_word_vectors(docs)
    cat_vec, dog_vec, fell_vec = pool_word_vectors(
        pa.array(["cat", "dog", "fell"]), vectors
    )[:, 1 : 1 + vectors.shape[1]]
    assert cat_vec @ dog_vec > 0.99 > 0.6 > cat_vec @ fell_vec
    assert np.array_equal(vectors, fit_word_vectors(docs.coalesce(1)))


@pytest.mark.parametrize("fit", [fit_trees, fit_network])
def test_models_learn_circular_decision_boundary(fit):
    points = np.random.default_rng(0).normal(size=(3000, 3))
    labels = (np.hypot(points[:, 0], points[:, 1]) < 1.2).astype(int)
    assert (
        np.mean((fit(points[:2000], labels[:2000])(points[2000:]) > 0) == labels[2000:])
        > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels, np.ones(20_000)) == pytest.approx(
        3, rel=0.1
    )


def test_isotonic_regression_pools_adjacent_violators_by_weight():
    calibrator = fit_isotonic(
        np.array([1.0, 2, 3, 4, 4]),
        np.array([0, 1, 0, 1, 1]),
        np.array([1.0, 1, 3, 1, 1]),
    )
    assert calibrator(np.array([0, 1, 2, 3, 3.5, 9])).tolist() == [
        0,
        0,
        0.25,
        0.25,
        0.625,
        1,
    ]
