"""Compression-based language identification: a text compresses best with the dictionary of its own language."""

from collections import defaultdict
from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trunkline.functions.batches import map_slices
from trunkline.llm.corpus import text_or_empty, expand_struct

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Keep frames short: a long frame would match its own earlier text rather than the dictionary.
FRAME_BYTES = 2048
_VOCABULARY_SHARDS = 64


def fit_dictionaries(
    examples: DataFrame,
    sample_per_language: int = 2000,
    words_per_language: int = 16384,
) -> dict[str, bytes]:
    """Build a raw-content dictionary of common words for each non-null ``lang``, with the most frequent last.

    Words are counted over the full texts of a hash-based sample with an expected size of at most
    ``sample_per_language`` texts per language. Duplicate texts count once. A language whose texts contain
    no letters gets no dictionary.
    """
    labelled = examples.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna()
    language_counts = (
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so it cannot hold languages"
        )
    if not language_counts:
        return {}
    strides = F.create_map(
        *(
            F.lit(item)
            for lang, num_texts in language_counts
            for item in (lang, -(-num_texts // sample_per_language))
        )
    )
    sample = labelled.filter(
        F.xxhash64("text") % strides[F.col("lang")] == 0
    ).distinct()
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}]{1,24}"), 0)
    word_counts = (
        sample.select("lang", F.explode(F.array_distinct(words)).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    # Take the top words of each vocabulary shard, so that no single task has to rank an entire language.
    shard_window = Window.partitionBy(
        "lang", F.pmod(F.xxhash64("word"), F.lit(_VOCABULARY_SHARDS))
    )
    ranked = word_counts.withColumn(
        "place",
        F.row_number().over(
            shard_window.orderBy(F.desc("count"), F.length("word"), "word")
        ),
    )
    top_words = ranked.filter(
        F.col("place") <= -(-words_per_language // _VOCABULARY_SHARDS)
    ).toArrow()
    top_words = top_words.sort_by([("count", "ascending"), ("word", "ascending")])
    vocabularies = defaultdict(list)
    for lang, word in zip(top_words["lang"].to_pylist(), top_words["word"].to_pylist()):
        vocabularies[lang].append(word)
    return {
        lang: f" {' '.join(vocabulary)} ".encode().rjust(8)
        for lang, vocabulary in vocabularies.items()
    }


def _build_compressor(dictionary: bytes | None) -> zstandard.ZstdCompressor:
    # Words are short, so allow four-byte matches. The standard compression levels require five or more.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=20,
        hash_log=17,
        chain_log=17,
        search_log=3,
        min_match=4,
    )
    if dictionary is None:
        return zstandard.ZstdCompressor(compression_params=params)
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)


class _CompressionClassifier:
    """Predicts the language that compresses each text best, with its margin as a fraction of the second-best size."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        # With only one language, compare against a no-dictionary baseline.
        self._languages = sorted(dictionaries)
        self._entrants = [dictionaries[lang] for lang in self._languages] + [None] * (
            len(dictionaries) == 1
        )
        self._compressors = []

    def __call__(self, texts: pa.Array) -> list[tuple[str, float]]:
        self._compressors = self._compressors or [
            _build_compressor(dictionary) for dictionary in self._entrants
        ]
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(texts), r" ?[^\pL\pM ][^\pL\pM]*", " "
        )
        has_letter_mask = pc.match_substring_regex(normalised, r"\pL").to_pylist()
        return [
            (
                self._judge(b" " + text)
                if has_letter and self._languages
                else (UNDETERMINED, 0.0)
            )
            for text, has_letter in zip(
                normalised.cast(pa.binary()).to_pylist(), has_letter_mask
            )
        ]

    def _judge(self, text: bytes) -> tuple[str, float]:
        frames = [
            text[start : start + FRAME_BYTES]
            for start in range(0, len(text), FRAME_BYTES)
        ]
        compressed_sizes = [
            sum(map(len, map(compressor.compress, frames)))
            for compressor in self._compressors
        ]
        best_index = min(range(len(self._languages)), key=compressed_sizes.__getitem__)
        best_size = compressed_sizes.pop(best_index)
        return self._languages[best_index], max(
            0.0, 1 - best_size / min(compressed_sizes)
        )


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add ``best_lang``, ``margin``, ``score`` and ``accepted_lang`` columns, without a shuffle.

    The lowercased letters of the full text are compressed with every dictionary. ``margin`` is the fraction
    of bytes that the best dictionary saves over the second best; ties go to the language that sorts first.
    ``accepted_lang`` is ``und`` when the margin is below ``min_margin``. ``score`` increases with the margin
    from 0 towards 1 and equals 0.5 at ``min_margin``. Null text or text without letters is ``und`` with score 0,
    as is every text if there are no dictionaries. Duplicate rows and other columns are preserved.
    """
    if min_margin <= 0:
        raise ValueError("min_margin must be positive")
    prediction = map_slices(
        _CompressionClassifier(dictionaries),
        "best_lang string, margin double",
        text_or_empty(),
    )
    margin = F.col("margin")
    return expand_struct(docs, prediction).withColumns(
        {
            "score": margin / (margin + min_margin),
            "accepted_lang": F.when(margin >= min_margin, F.col("best_lang")).otherwise(
                UNDETERMINED
            ),
        }
    )
