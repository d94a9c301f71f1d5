"""A quality classifier built from pooled word vectors, a two-layer network and temperature scaling."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trunkline.functions.batches import map_slices, matrix_to_list_array
from trunkline.llm.calibration import fit_temperature, sigmoid
from trunkline.llm.corpus import text_or_empty, expand_struct
from trunkline.llm.network import MultilayerPerceptron, fit_network
from trunkline.llm.training import (
    collect_examples,
    sample_labelled_texts,
    predict_out_of_fold,
)
from trunkline.llm.word_vectors import fit_word_vectors, pool_word_vectors
from trunkline.workspace import run_concurrently


class QualityModel(NamedTuple):
    """Predicts the probability that each text is high quality, or 0 if there is no network."""

    vectors: np.ndarray
    network: MultilayerPerceptron | None = None
    temperature: float = 1.0

    def __call__(self, texts: pa.Array) -> np.ndarray:
        if self.network is None:
            return np.zeros(len(texts))
        embeddings = pool_word_vectors(texts, self.vectors)
        return np.where(
            embeddings.any(axis=1),
            sigmoid(self.network(embeddings) / self.temperature),
            0.0,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    sample_per_class: int = 5000,
) -> QualityModel:
    """Fit word vectors on all documents, and the network on at most ``sample_per_class`` examples per class.

    ``labels`` has ``doc_id`` and a 0 or 1 ``label``; other values are ignored. The temperature is fitted to
    out-of-fold logits. If no documents are labelled, the model scores everything 0.
    """
    vectors, sample = run_concurrently(
        docs.sparkSession,
        lambda: fit_word_vectors(docs),
        lambda: sample_labelled_texts(docs, labels, label, sample_per_class),
    )
    embedding = map_slices(
        lambda texts: matrix_to_list_array(pool_word_vectors(texts, vectors)),
        "array<double>",
        F.col("text"),
    )
    examples = collect_examples(sample, embedding)
    if not len(examples.labels):
        return QualityModel(vectors)
    # The classes may have been sampled at different rates, which shifts every logit by the same amount.
    negative_weight, positive_weight = (
        examples.weights[examples.labels == value].max(initial=1) for value in (0, 1)
    )

    def fit_with_prior_correction(
        features: np.ndarray, targets: np.ndarray
    ) -> MultilayerPerceptron:
        network = fit_network(features, targets)
        return network._replace(
            output_bias=network.output_bias + np.log(positive_weight / negative_weight)
        )

    temperature = fit_temperature(
        predict_out_of_fold(fit_with_prior_correction, examples),
        examples.labels,
        examples.weights,
    )
    return QualityModel(
        vectors,
        fit_with_prior_correction(examples.features, examples.labels),
        temperature,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1, computed from each document's full text alone, without a shuffle.

    A text that is null or has no words scores 0. Duplicate rows and other columns are preserved.
    """
    return expand_struct(
        docs, F.struct(map_slices(model, "double", text_or_empty()).alias("score"))
    )
