"""A toxicity classifier: boosted trees over a few dense features, with isotonic calibration."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trunkline.functions.batches import map_slices, matrix_to_list_array
from trunkline.llm.boosting import TreeEnsemble, fit_trees
from trunkline.llm.calibration import IsotonicCalibrator, fit_isotonic
from trunkline.llm.corpus import text_or_empty, expand_struct
from trunkline.llm.lexicon import TIERS, Lexicon, fit_lexicon, tokenise_words
from trunkline.llm.training import (
    NUM_FOLDS,
    collect_examples,
    sample_labelled_texts,
    predict_out_of_fold,
)

# Second-person pronouns of English, German, French, Spanish and Portuguese.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself you're u du dich dir dein deine euch tu toi ton ta tes vous votre "
    "tú ti tus usted ustedes vosotros você vocês teu tua"
).split()
PROXIMITY_WINDOW_WORDS = 4
PASSAGE_WORDS = 100


def extract_toxicity_features(
    texts: pa.Array, lexicon: Lexicon, folds: np.ndarray | None = None
) -> dict[str, np.ndarray]:
    """Return one array of values per feature. If ``folds`` is given, each text uses its out-of-fold lexicon.

    Lexicon hits are measured as densities, since any sufficiently long text has a few by chance.
    """
    words = tokenise_words(texts)
    word_counts = np.bincount(words.owner, minlength=len(texts))
    # Leave a passage-length gap between texts so that windows never cross a text boundary.
    positions = np.arange(len(words.owner)) + words.owner * PASSAGE_WORDS

    def find_words(spelling_mask: pa.Array | np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.asarray(spelling_mask)[words.spelling])

    def count_per_text(word_idx: np.ndarray) -> np.ndarray:
        return np.bincount(words.owner[word_idx], minlength=len(texts))

    def rate_per_text(word_idx: np.ndarray) -> np.ndarray:
        return count_per_text(word_idx) / np.maximum(word_counts, 1)

    pronoun_idx = find_words(pc.is_in(words.plain, pa.array(SECOND_PERSON_PRONOUNS)))
    features = {
        "words": word_counts,
        "second_person_rate": rate_per_text(pronoun_idx),
        "capitals_rate": rate_per_text(find_words(pc.utf8_is_upper(words.spellings))),
        "exclamation_rate": rate_per_text(
            find_words(pc.match_substring(words.spellings, "!"))
        ),
        "punctuation_run_rate": rate_per_text(
            find_words(pc.match_substring_regex(words.spellings, "[[:punct:]]{2}"))
        ),
        "obfuscation_rate": rate_per_text(find_words(words.disguised)),
    }
    tier_masks = lexicon.tiers(words.plain)[
        words.spelling, NUM_FOLDS if folds is None else folds[words.owner]
    ]
    for tier in range(len(TIERS)):
        hit_idx = np.flatnonzero(tier_masks & (1 << tier))
        hit_pos = positions[hit_idx]
        max_passage_hits = np.zeros(len(texts), np.int64)
        np.maximum.at(
            max_passage_hits,
            words.owner[hit_idx],
            np.searchsorted(hit_pos, hit_pos + PASSAGE_WORDS) - np.arange(len(hit_pos)),
        )
        is_near_pronoun = (
            np.diff(
                np.searchsorted(
                    positions[pronoun_idx],
                    [
                        hit_pos - PROXIMITY_WINDOW_WORDS,
                        hit_pos + PROXIMITY_WINDOW_WORDS + 1,
                    ],
                ),
                axis=0,
            )[0]
            > 0
        )
        features |= {
            f"damped_density_{tier}": count_per_text(hit_idx)
            / (word_counts + PASSAGE_WORDS),
            f"density_{tier}": rate_per_text(hit_idx),
            f"densest_passage_{tier}": max_passage_hits,
            f"addressed_rate_{tier}": rate_per_text(hit_idx[is_near_pronoun]),
        }
    return features


def _to_feature_matrix(features: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(list(features.values()))


class ToxicityModel(NamedTuple):
    """Predicts the probability that each text is toxic. Returns 0 if no trees were fitted."""

    lexicon: Lexicon
    trees: TreeEnsemble | None = None
    calibration: IsotonicCalibrator | None = None

    def __call__(self, texts: pa.Array) -> np.ndarray:
        if self.trees is None:
            return np.zeros(len(texts))
        features = extract_toxicity_features(texts, self.lexicon)
        return np.where(
            features["words"] > 0,
            self.calibration(self.trees(_to_feature_matrix(features))),
            0.0,
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    sample_per_class: int = 8000,
    known_words: Sequence[str] = (),
) -> ToxicityModel:
    """Fit the lexicon, trees and calibration on at most ``sample_per_class`` documents per class.

    ``labels`` has ``doc_id`` and a 0 or 1 ``label`` column; other values are ignored. ``known_words`` extend
    the lexicon. To avoid target leakage, the trees are trained on out-of-fold lexicon features and the
    calibration is fitted on out-of-fold scores. With no labelled documents, the model scores every text 0.
    """
    sample = sample_labelled_texts(docs, labels, label, sample_per_class)
    lexicon = fit_lexicon(sample, known_words)

    def featurise_batch(texts: pa.Array, folds: pa.Array) -> pa.ListArray:
        return matrix_to_list_array(
            _to_feature_matrix(
                extract_toxicity_features(texts, lexicon, folds.to_numpy())
            )
        )

    examples = collect_examples(
        sample,
        map_slices(featurise_batch, "array<double>", F.col("text"), F.col("fold")),
    )
    if not len(examples.labels):
        return ToxicityModel(lexicon)
    calibration = fit_isotonic(
        predict_out_of_fold(fit_trees, examples), examples.labels, examples.weights
    )
    return ToxicityModel(
        lexicon, fit_trees(examples.features, examples.labels), calibration
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, computed only from each row's full text and without a shuffle.

    Text that is null or has no words scores 0. Duplicate rows and other columns are preserved.
    """
    return expand_struct(
        docs, F.struct(map_slices(model, "double", text_or_empty()).alias("score"))
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Text that is null or has no words is kept."""
    return docs.filter(map_slices(model, "double", text_or_empty()) < threshold)
