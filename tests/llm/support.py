"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def random_text(seed: int, num_words: int = 80) -> str:
    """Generate a reproducible string of random words. Different seeds produce different texts."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


LONG_TEXT = random_text(-1, 200_000)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "123 ... 456",
    "one",
    "naïve café 東京 🙂\xa0x\x00y",
    LONG_TEXT,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a single-source documents DataFrame with sequential ids starting at 0."""
    return create_df(
        spark,
        ((doc_id, text, "en", "web") for doc_id, text in enumerate(texts)),
        DOCUMENTS_SCHEMA,
    )


def collect_by_doc_id(df: DataFrame) -> dict[int | None, dict]:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def stored(data_dir: str, table: str, column: str) -> dict[int, object]:
    """Read one column of a Parquet table into a dict keyed by ``doc_id``."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table["doc_id"].to_pylist(), arrow_table[column].to_pylist()))
