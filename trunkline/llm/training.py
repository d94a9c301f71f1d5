"""Bounded samples of labelled documents, for classifiers that are fitted in memory."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trunkline.llm.corpus import text_or_empty
from trunkline.operators.frames import rebalance_scan
from trunkline.workspace import checkpoint_to_parquet

NUM_FOLDS = 5


class TrainingSet(NamedTuple):
    """A feature matrix with each row's binary label, fold and sample weight (the labelled rows it represents)."""

    features: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    weights: np.ndarray


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, per_class: int
) -> DataFrame:
    """Sample at most ``per_class`` full texts per class, returning ``text``, ``label``, ``fold`` and ``weight``.

    IDs are sampled by hash before any text is read. Null IDs and labels other than 0 and 1 are ignored.
    Duplicate IDs and texts are deduplicated, keeping the highest label.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").alias("label")
    )
    matched_labels = checkpoint_to_parquet(
        deduplicated_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    class_counts = dict(matched_labels.groupBy("label").count().collect())
    negatives, positives = (
        matched_labels.filter(F.col("label") == value)
        .orderBy(F.xxhash64("doc_id"))
        .limit(per_class)
        for value in (0, 1)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(negatives.union(positives)), "doc_id"
    )
    class_weights = F.lit(
        [max(1.0, class_counts.get(value, 0) / per_class) for value in (0, 1)]
    )
    sample = (
        texts.groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumns(
            {
                "fold": F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS)),
                "weight": class_weights[F.col("label")],
            }
        )
    )
    return rebalance_scan(checkpoint_to_parquet(sample))


def collect_examples(sample: DataFrame, features: Column) -> TrainingSet:
    """Compute features for ``sample_labelled_texts`` output on the executors and collect them in deterministic order."""
    features_df = sample.select(
        features.alias("features"),
        "label",
        "fold",
        "weight",
        F.xxhash64("text").alias("order"),
    )
    table = features_df.toArrow().sort_by("order")
    values = pc.list_flatten(table["features"]).to_numpy().astype(np.float64)
    matrix = values.reshape(len(table), len(values) // max(len(table), 1))
    return TrainingSet(
        matrix, *(table[name].to_numpy() for name in ("label", "fold", "weight"))
    )


def predict_out_of_fold(
    fit: Callable[[np.ndarray, np.ndarray], Callable], examples: TrainingSet
) -> np.ndarray:
    """Score each example with a model trained on the other folds, as required for fitting a calibrator."""
    scores = np.zeros(len(examples.labels))
    for fold in np.unique(examples.folds):
        holdout_mask = examples.folds == fold
        if not holdout_mask.all():
            scores[holdout_mask] = fit(
                examples.features[~holdout_mask], examples.labels[~holdout_mask]
            )(examples.features[holdout_mask])
    return scores
