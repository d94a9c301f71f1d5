"""Jobs that run the corpus operators on a data directory containing ``documents``, ``labels`` and ``embeddings``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trunkline.llm import recipe
from trunkline.llm.bpe import Tokenizer
from trunkline.llm.corpus import in_fold, read_corpus
from trunkline.llm.language import fit_dictionaries, identify_language
from trunkline.llm.line_rules import RuleThresholds, apply_line_rules
from trunkline.llm.mixing import plan_mix
from trunkline.llm.pii import replace_personal_data
from trunkline.llm.quality_model import fit_quality_model, score_quality
from trunkline.llm.search import quantise_vector, top_inner_products
from trunkline.llm.simhash import find_near_duplicate_groups
from trunkline.llm.token_counts import LINE_PATTERN, count_tokens
from trunkline.llm.toxicity import score_toxicity
from trunkline.operators.frames import rebalance_scan


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebalance_scan(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )


def _apply_threshold(
    scored: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )


def document_languages(
    spark: SparkSession, data_dir: str, *, min_margin: float = 0.02
) -> DataFrame:
    """Predict each document's language from the dictionary that compresses it best.

    A quarter of the documents are held out from training. ``lang_pred`` is always the top prediction, while
    ``accepted_lang`` is ``und`` when that prediction's margin is below ``min_margin``.
    """
    is_holdout = in_fold(2, 4)
    dictionaries = fit_dictionaries(
        read_corpus(spark, data_dir, "documents").filter(~is_holdout)
    )
    return identify_language(
        _read_texts(spark, data_dir), dictionaries, min_margin
    ).select(
        "doc_id",
        is_holdout.alias("held_out"),
        F.col("best_lang").alias("lang_pred"),
        "score",
        "margin",
        "accepted_lang",
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    query_every: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Return the top ``k`` embeddings by inner product for each id that is divisible by ``query_every``.

    Components are first quantised (multiplied by ``scale`` and floored), so scores are exact integers.
    """
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise_vector(F.col("embedding"), scale).alias("vector")
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def document_quality(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a quarter of the labels from training."""
    docs = _read_texts(spark, data_dir)
    is_holdout = in_fold(2, 4)
    model = fit_quality_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~is_holdout)
    )
    return _apply_threshold(score_quality(docs, model), is_holdout, threshold)


def document_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = recipe.SHINGLE_WORDS,
    radius: int = recipe.HAMMING_RADIUS,
) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words, radius
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def section_token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    sections: str = LINE_PATTERN,
    rule: str = "largest",
    ranks: str | None = None,
) -> DataFrame:
    """Count each document's tokens, in total and per section. Sections default to lines."""
    return count_tokens(
        _read_texts(spark, data_dir), Tokenizer.from_file(ranks), sections, rule
    ).drop("text")


def document_tokens(
    spark: SparkSession, data_dir: str, *, ranks: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded bytes."""
    return recipe.tokenise_documents(_read_texts(spark, data_dir), ranks).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def document_toxicity(
    spark: SparkSession, data_dir: str, *, threshold: float = recipe.TOXICITY_THRESHOLD
) -> DataFrame:
    """Predict the probability that each document is toxic, holding out a fifth of the labels from training."""
    scored = score_toxicity(
        _read_texts(spark, data_dir), recipe.train_toxicity_model(spark, data_dir)
    )
    return _apply_threshold(scored, recipe.is_toxicity_holdout(), threshold)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, along with their offsets in the new text.

    The secret key is read from the ``spark.trunkline.surrogate.secret`` session config.
    """
    pseudonymised = replace_personal_data(
        _read_texts(spark, data_dir), recipe.get_surrogate_key(spark)
    )
    return pseudonymised.select(
        "doc_id", "text", F.size("entities").alias("n_entities"), "entities"
    )


def document_rule_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    max_documents: int = RuleThresholds.max_documents,
) -> DataFrame:
    """Return each document's text statistics and whether it is kept after per-source boilerplate removal."""
    rule_results = apply_line_rules(
        read_corpus(spark, data_dir, "documents"),
        "source",
        RuleThresholds(max_documents=max_documents),
    )
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return rule_results.select(
        "doc_id",
        *stat_columns,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def source_mix_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    total_share: float = recipe.MIX_SHARE,
    max_epochs: float = recipe.MIX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Plan how many words the data mix samples from each document, with sources weighted 3, 1 and 2 in turn."""
    return plan_mix(
        read_corpus(spark, data_dir, "documents"),
        recipe.MIX_WEIGHTS,
        total_share,
        max_epochs,
        seed=seed,
    )
