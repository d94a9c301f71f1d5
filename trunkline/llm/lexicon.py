"""Word tokenisation for the toxicity filter, and a lexicon of abusive words and stems learned from labels."""

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trunkline.functions.batches import map_slices
from trunkline.llm.training import NUM_FOLDS
from trunkline.workspace import checkpoint_to_parquet

STEM_LENGTHS = (4, 5, 6, 7)
# Nested lexicon tiers, from lowest to highest confidence. Each is a minimum log-likelihood ratio and a
# minimum ratio of a term's frequency in toxic texts to its frequency in clean ones.
TIERS = ((6, 8), (11, 8), (16, 16), (16, 64))

_SEPARATORS = r'[,;:/|()\[\]"“”«»—…]+'
# Map leetspeak digits and symbols back to letters, and remove characters inserted to break up a word.
_HOMOGLYPH_TABLE = str.maketrans(
    "013457@$!", "oieastasi", ".-_*+~\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}"
)
_TRIPLE_LETTER_PATTERN = "|".join(3 * letter for letter in string.ascii_lowercase)
_OBFUSCATION_PATTERN = (
    r"\pL[0-9@$!._*+~\x{ad}\x{200b}]+\pL|^[013457]\pL{3}|" + _TRIPLE_LETTER_PATTERN
)
_REPEATED_CHARS = re.compile(r"(.)\1{2,}")


class TokenisedTexts(NamedTuple):
    """The words of a batch of texts in order, dictionary-encoded so each distinct spelling is processed once."""

    owner: np.ndarray
    spelling: np.ndarray
    spellings: pa.Array
    plain: pa.Array
    disguised: np.ndarray


def tokenise_words(texts: pa.Array) -> TokenisedTexts:
    """Split texts into words and normalise each distinct spelling by lowercasing, trimming and deobfuscating it."""
    word_lists = pc.utf8_split_whitespace(
        pc.replace_substring_regex(texts, _SEPARATORS, " ")
    )
    is_non_empty = pc.not_equal(word_lists.flatten(), "")
    encoded = word_lists.flatten().filter(is_non_empty).dictionary_encode()
    trimmed = pc.utf8_trim(
        pc.utf8_lower(encoded.dictionary), string.punctuation + "¡¿‘’"
    )
    is_obfuscated = pc.match_substring_regex(trimmed, _OBFUSCATION_PATTERN)
    deobfuscated = [
        _REPEATED_CHARS.sub(r"\1", word.translate(_HOMOGLYPH_TABLE))
        for word in trimmed.filter(is_obfuscated).to_pylist()
    ]
    return TokenisedTexts(
        pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy(),
        encoded.indices.to_numpy().astype(np.intp),
        encoded.dictionary,
        pc.replace_with_mask(
            trimmed, is_obfuscated, pa.array(deobfuscated, trimmed.type)
        ),
        is_obfuscated.to_numpy(zero_copy_only=False),
    )


class TermTable(NamedTuple):
    """A lookup table from terms to bitmasks of the tiers they belong to.

    Column ``f`` of ``tiers`` is fitted with fold ``f`` held out, and column ``NUM_FOLDS`` on all folds.
    The final row is all zeros and is used for out-of-vocabulary terms.
    """

    terms: pa.Array
    tiers: np.ndarray

    def look_up(self, terms: pa.Array) -> np.ndarray:
        return self.tiers.take(
            pc.index_in(terms, self.terms).fill_null(len(self.terms)).to_numpy(), axis=0
        )


class Lexicon(NamedTuple):
    """Whole words, plus stems that match inflections and compounds missing from the training sample."""

    words: TermTable
    stems: TermTable

    def tiers(self, normalised_words: pa.Array) -> np.ndarray:
        tiers = self.words.look_up(normalised_words)
        for length in STEM_LENGTHS:
            tiers |= self.stems.look_up(
                pc.utf8_slice_codeunits(normalised_words, 0, length)
            )
        return tiers


def _to_word_lists(texts: pa.Array) -> pa.ListArray:
    words = tokenise_words(texts)
    offsets = np.searchsorted(words.owner, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, words.plain.take(words.spelling))


def _compute_tier_bitmasks(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Compute tier bitmasks from counts indexed by term, class and fold, and their totals over all words."""

    def out_of_fold_counts(by_fold: np.ndarray) -> np.ndarray:
        overall = by_fold.sum(axis=-1, keepdims=True)
        return np.concatenate([overall - by_fold, overall], axis=-1)

    observed = out_of_fold_counts(counts)
    class_totals = out_of_fold_counts(totals) + 1
    expected = (
        observed.sum(axis=1, keepdims=True) * class_totals / class_totals.sum(axis=0)
    )
    log_likelihood_ratio = (
        observed * np.log((observed + 1e-9) / (expected + 1e-9))
    ).sum(axis=1)
    frequency_ratio = (
        observed[:, 1] / class_totals[1] / ((observed[:, 0] + 0.5) / class_totals[0])
    )
    bits = [
        ((log_likelihood_ratio >= min_llr) & (frequency_ratio >= min_ratio)) << tier
        for tier, (min_llr, min_ratio) in enumerate(TIERS)
    ]
    return np.sum(bits, axis=0).astype(np.uint8)


def fit_lexicon(
    sample: DataFrame, known_words: Sequence[str] = (), max_terms: int = 100_000
) -> Lexicon:
    """Learn the words and stems that indicate toxicity from the output of ``sample_labelled_texts``.

    Each word is counted once per text. ``known_words`` are included in every tier. Only the ``max_terms``
    candidates most frequent in toxic texts are scored.
    """
    count_columns = {
        f"count_{label}_{fold}": (label, fold)
        for label in (0, 1)
        for fold in range(NUM_FOLDS)
    }
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns
    ]
    distinct_words = F.array_remove(
        F.array_distinct(map_slices(_to_word_lists, "array<string>", F.col("text"))), ""
    )
    count_exprs = [
        F.expr(f"count_if(label = {label} AND fold = {fold}) {name}")
        for name, (label, fold) in count_columns.items()
    ]
    word_counts = checkpoint_to_parquet(
        sample.select("label", "fold", F.explode(distinct_words).alias("term"))
        .groupBy("term")
        .agg(*count_exprs)
    )
    totals = np.reshape(word_counts.agg(*sum_exprs).first(), (2, NUM_FOLDS))
    with_stem_lengths = word_counts.withColumn(
        "length", F.explode(F.lit(list(STEM_LENGTHS)))
    ).filter("length(term) >= length")
    stem_counts = with_stem_lengths.groupBy(F.left("term", "length").alias("term")).agg(
        *sum_exprs
    )
    term_counts = word_counts.withColumn("stem", F.lit(False)).unionByName(
        stem_counts.withColumn("stem", F.lit(True))
    )

    clean_count, toxic_count = (
        sum(
            F.col(name)
            for name, label_fold in count_columns.items()
            if label_fold[0] == label
        )
        for label in (0, 1)
    )
    total_clean, total_toxic = totals.sum(axis=1).tolist()
    # Prefilter at half the lowest tier's frequency ratio, to keep terms that only qualify with one fold held out.
    candidates = term_counts.filter(
        (toxic_count >= 3)
        & (
            toxic_count * float(total_clean)
            >= clean_count * (total_toxic * TIERS[0][1] / 2)
        )
    )
    top_terms = (
        candidates.orderBy(toxic_count.desc(), "term", "stem")
        .limit(max_terms)
        .toArrow()
    )
    tiers = _compute_tier_bitmasks(
        np.column_stack([top_terms[name].to_numpy() for name in count_columns]).reshape(
            -1, 2, NUM_FOLDS
        ),
        totals,
    )

    def build_term_table(is_stem: bool, seed_terms: list[str]) -> TermTable:
        selected_indices = np.flatnonzero(
            (top_terms["stem"].to_numpy() == is_stem) & tiers.any(axis=1)
        )
        seed_tiers = np.full((len(seed_terms), NUM_FOLDS + 1), 2 ** len(TIERS) - 1)
        return TermTable(
            pa.array(
                seed_terms + top_terms["term"].take(selected_indices).to_pylist(),
                pa.string(),
            ),
            np.vstack(
                [seed_tiers, tiers[selected_indices], np.zeros(NUM_FOLDS + 1)]
            ).astype(np.uint8),
        )

    return Lexicon(
        build_term_table(False, [word.lower() for word in known_words]),
        build_term_table(True, []),
    )
