"""Production settings shared by the standalone jobs and the corpus pipeline."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trunkline.llm.bpe import Tokenizer, encode_texts
from trunkline.llm.corpus import in_fold, read_corpus
from trunkline.llm.toxicity import ToxicityModel, fit_toxicity_model

log = logging.getLogger(__name__)

TOXICITY_THRESHOLD = 0.5
SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_EPOCHS = 2.0
# Spark redacts any config value from its logs if the key contains "secret".
SURROGATE_SECRET_CONF = "spark.trunkline.surrogate.secret"
DEMO_SURROGATE_KEY = "public trial key"


def is_toxicity_holdout() -> Column:
    """Return whether a document's toxicity label is held out of training for evaluation."""
    return in_fold(0, 5)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents and non-holdout labels in ``data_dir``."""
    labels = read_corpus(spark, data_dir, "labels").filter(~is_toxicity_holdout())
    return fit_toxicity_model(read_corpus(spark, data_dir, "documents"), labels)


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate key. If it is unset, log a warning and fall back to the public demo key."""
    key = spark.conf.get(SURROGATE_SECRET_CONF, None)
    if not key:
        log.warning(
            "%s is not set: anyone can test guesses against the surrogates",
            SURROGATE_SECRET_CONF,
        )
    return key or DEMO_SURROGATE_KEY


def tokenise_documents(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, and SHA-256 digests of the ids and the decoded bytes."""
    output_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(
            F.array_join(F.col("token_ids").cast("array<string>"), " "), 256
        ),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return (
        encode_texts(docs, Tokenizer.from_file(ranks), round_trip=True)
        .withColumns(output_columns)
        .drop("decoded")
    )
