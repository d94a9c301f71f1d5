"""Turn raw documents into training tokens: filter toxic text, deduplicate, pseudonymise PII, mix sources, tokenise.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except
the last preserve the input columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trunkline.llm import recipe
from trunkline.llm.corpus import read_corpus
from trunkline.llm.mixing import mix_sources
from trunkline.llm.pii import replace_personal_data
from trunkline.llm.simhash import drop_near_duplicates
from trunkline.llm.toxicity import drop_toxic
from trunkline.operators.frames import rebalance_scan
from trunkline.workspace import checkpoint_to_parquet


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``. Keep null and empty texts."""
    return drop_toxic(
        rebalance_scan(docs),
        recipe.train_toxicity_model(spark, sf_dir),
        recipe.TOXICITY_THRESHOLD,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by keeping the smallest id in each SimHash cluster.

    Exact duplicate rows share a cluster, and all texts with no words form a single cluster.
    """
    return drop_near_duplicates(
        rebalance_scan(docs), recipe.SHINGLE_WORDS, recipe.HAMMING_RADIUS
    )


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars``. No rows are dropped."""
    return _recompute_n_chars(
        replace_personal_data(
            rebalance_scan(docs), recipe.get_surrogate_key(spark), spans=None
        )
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, downsample or truncate documents so that each source reaches its target share of words.

    Texts with no words are dropped. A document keeps its id across epochs, and null counts as a separate source.
    """
    return _recompute_n_chars(
        mix_sources(docs, recipe.MIX_WEIGHTS, recipe.MIX_SHARE, recipe.MIX_EPOCHS)
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ids (empty for null text) and digests that verify the encode/decode round trip."""
    return recipe.tokenise_documents(rebalance_scan(docs)).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", pseudonymise),
    ("mixing", mix),
    ("byte_pair_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
