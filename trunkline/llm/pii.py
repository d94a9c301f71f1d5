"""Replace personal data with keyed surrogates that are consistent across a whole corpus.

A surrogate is derived from the key and the entity alone, so any task can compute it. Only collision
resolution needs the whole corpus: the first pass finds the distinct entities and retries those whose
surrogate is already in use. The second pass rewrites the texts and needs only those few retry counts.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from trunkline.functions.batches import map_slices
from trunkline.llm.corpus import (
    document_key,
    unique_column_name,
    text_or_empty,
    expand_struct,
)
from trunkline.llm.entities import Mention, find_mentions
from trunkline.llm.surrogates import surrogate, match_mention_format
from trunkline.operators.frames import salted_join
from trunkline.workspace import MAX_BROADCAST_ROWS, checkpoint_to_parquet

_SPANS_TYPE = "array<struct<kind string, start int, end int>>"
# Matches the seed of Spark's built-in xxhash64.
_HASH_SEED = 42


def resolve_collisions(entities: DataFrame, key: bytes) -> DataFrame:
    """Return each distinct ``entity`` with the first ``attempt`` whose ``surrogate`` does not collide.

    A surrogate collides if it equals a real value anywhere in the corpus or is assigned to another entity.
    If several entities generate the same surrogate in one attempt, the first in sort order gets it.
    """

    def generate_candidates(pending: DataFrame, attempt: int) -> DataFrame:
        def generate_surrogates(entity_batch: pa.Array) -> list[str]:
            return [
                surrogate(key, entity, attempt) for entity in entity_batch.to_pylist()
            ]

        candidate = map_slices(generate_surrogates, "string", F.col("entity"))
        return pending.select(
            "entity", F.lit(attempt).alias("attempt"), candidate.alias("surrogate")
        )

    pending = checkpoint_to_parquet(entities.select("entity").distinct())
    reserved = pending.select(F.split("entity", " ", 3)[2].alias("surrogate"))
    is_first = (
        F.row_number().over(
            Window.partitionBy("surrogate").orderBy(F.asc_nulls_first("entity"))
        )
        == 1
    )
    resolved, attempt = None, 0
    while resolved is None or not pending.isEmpty():
        candidates = generate_candidates(pending, attempt).unionByName(
            reserved, allowMissingColumns=True
        )
        outcomes = checkpoint_to_parquet(
            candidates.withColumn("won", is_first).filter("entity IS NOT NULL")
        )
        assigned = outcomes.filter("won").drop("won")
        resolved = assigned if resolved is None else resolved.unionByName(assigned)
        reserved, pending, attempt = (
            reserved.union(assigned.select("surrogate")),
            outcomes.filter("NOT won"),
            attempt + 1,
        )
    return resolved


def _replace_mentions(
    text: str, mentions: list[Mention], retries: list[dict], key: bytes
) -> tuple[str, list[tuple]]:
    attempt_by_digest = {retry["digest"] % 2**64: retry["attempt"] for retry in retries}
    surrogates = {
        entity: surrogate(
            key,
            entity,
            attempt_by_digest.get(xxh64_intdigest(entity.encode(), _HASH_SEED), 0),
        )
        for entity in {mention.entity for mention in mentions}
    }
    parts = []
    spans = []
    input_offset = 0
    output_offset = 0
    for mention in mentions:
        replacement = match_mention_format(
            text[mention.start : mention.end], mention.kind, surrogates[mention.entity]
        )
        start = output_offset + mention.start - input_offset
        parts += [text[input_offset : mention.start], replacement]
        input_offset = mention.end
        output_offset = start + len(replacement)
        spans.append((mention.kind, start, output_offset))
    return "".join(parts) + text[input_offset:], spans


def replace_personal_data(
    docs: DataFrame, key: str, spans: str | None = "entities"
) -> DataFrame:
    """Pseudonymise ``text``, and add each surrogate's ``kind``, ``start`` and ``end`` as ``spans``, unless None.

    Entities map one-to-one to surrogates across all documents, regardless of formatting. No surrogate
    equals a real value in the corpus. The result is deterministic for a given corpus and key. A text that
    is null, empty or has no personal data is unchanged and has no spans. Duplicate rows and other columns
    are preserved.

    Texts are shuffled only if there are too many retries to broadcast. Until the job ends, the shared
    directory contains the real values, so it needs the same protection as the corpus.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    secret = key.encode()
    document_col, retries_col, new_text_col, new_spans_col = (
        unique_column_name(docs, name)
        for name in ("document", "redraws", "new_text", "new_spans")
    )

    def extract_entities(texts: pa.Array) -> list[list[str]]:
        return [
            sorted({mention.entity for mention in mentions})
            for mentions in find_mentions(texts)
        ]

    def rewrite_texts(texts: pa.Array, retries: pa.Array) -> list[tuple]:
        return [
            (
                _replace_mentions(
                    texts[row].as_py(), mentions, retries[row].as_py() or [], secret
                )
                if mentions
                else (None, [])
            )
            for row, mentions in enumerate(find_mentions(texts))
        ]

    entity = F.explode(map_slices(extract_entities, "array<string>", text_or_empty()))
    doc_entities = checkpoint_to_parquet(
        docs.select(document_key().alias("document"), "text").select(
            "document", entity.alias("entity")
        )
    )
    collisions = (
        resolve_collisions(doc_entities, secret)
        .filter("attempt > 0")
        .select("entity", "attempt")
    )
    retry = F.struct(F.xxhash64("entity").alias("digest"), "attempt").alias("redraw")
    retry_rows = checkpoint_to_parquet(
        salted_join(doc_entities, collisions, "entity", spread_by="document").select(
            "document", retry
        )
    )
    retries_by_doc = retry_rows.groupBy(F.col("document").alias(document_col)).agg(
        F.collect_set("redraw").alias(retries_col)
    )
    if retry_rows.count() <= MAX_BROADCAST_ROWS:
        retries_by_doc = F.broadcast(retries_by_doc)

    docs_with_retries = docs.withColumn(document_col, document_key()).join(
        retries_by_doc, document_col, "left"
    )
    rewritten = map_slices(
        rewrite_texts,
        f"{new_text_col} string, {new_spans_col} {_SPANS_TYPE}",
        text_or_empty(),
        F.col(retries_col),
    )
    output_columns = {"text": F.coalesce(new_text_col, "text")} | (
        {spans: F.col(new_spans_col)} if spans else {}
    )
    return (
        expand_struct(docs_with_retries, rewritten)
        .withColumns(output_columns)
        .drop(document_col, retries_col, new_text_col, new_spans_col)
    )
