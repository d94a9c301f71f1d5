"""Shared helpers for the corpus operators: word counts, folds, document keys and collision-free column names."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ASCII_WHITESPACE = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{ASCII_WHITESPACE}]+"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of ``<table_name>.parquet`` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` modulo ``num_folds`` equals ``fold``. A null id is in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def document_key(*extra_columns: Column) -> Column:
    """Build a compact key from a document's id and content hash, so that its text need not be shuffled.

    The key is never null, and it distinguishes documents even when ids are missing or duplicated.
    """
    # Match the nullable fields of keys read from Parquet. Any other type would add a cast and a shuffle to the join.
    return F.struct("doc_id", F.xxhash64(text_or_empty(), *extra_columns)).cast(
        "struct<doc_id long, digest long>"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns. Using a generator stops later filters from recomputing it."""
    temp_col = unique_column_name(df, "record")
    with_struct = df.select("*", F.explode(F.array(struct_col)).alias(temp_col))
    return with_struct.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def deduplicate_documents(docs: DataFrame, key_col: str) -> DataFrame:
    """Deterministically keep one row for each value of ``key_col``, a ``document_key`` column."""
    rank_col = unique_column_name(docs, "place")
    tiebreaker = F.to_json(F.struct("*").dropFields("text"))
    ranked = docs.withColumn(rank_col, tiebreaker).withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    )
    return ranked.filter(F.col(rank_col) == 1).drop(rank_col)
