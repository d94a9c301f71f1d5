"""Mix sources to target weights with exact token counts, using native Spark expressions.

Each source is sorted in a deterministic pseudo-random order by a hash, then range partitioned. Only
partition totals are exchanged, so every document gets its cumulative token offset without any task
processing a whole source. A source contributes as many full epochs as fit its budget, then a partial epoch.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trunkline.llm.corpus import (
    ASCII_WHITESPACE,
    document_key,
    unique_column_name,
    text_or_empty,
    deduplicate_documents,
    word_count,
)
from trunkline.workspace import checkpoint_to_parquet

Weights = Mapping[str | None, float] | Sequence[float]


def _source_sort_key() -> Column:
    """Return a non-null key for ``source`` that sorts by code point, with the null source last."""
    source = F.col("source").cast("string")
    return F.struct(source.isNull().alias("unnamed"), source.alias("source"))


def _range_partition(df: DataFrame, *order_by: str) -> DataFrame:
    """Range partition and add the partition id as ``range``. Checkpointed because sampled bounds vary between runs."""
    return checkpoint_to_parquet(
        df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    )


def _exclusive_running_sum(
    value: Column, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value).over(window) - value


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_map = F.create_map(
            *(
                F.lit(part)
                for item in weights.items()
                if item[0] is not None
                for part in item
            )
        )
        mapped_weight = weight_map[F.col("origin.source")].cast("double")
        weight = F.when(F.col("origin.unnamed"), weights.get(None)).otherwise(
            mapped_weight
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    partitioned = _range_partition(sources, "origin")
    offsets = (
        partitioned.groupBy("range")
        .count()
        .withColumn("offset", _exclusive_running_sum(F.col("count"), [], ["range"]))
    )
    source_index = F.col("offset") + _exclusive_running_sum(
        F.lit(1), ["range"], ["origin"]
    )
    weight = F.lit([float(weight) for weight in weights])[source_index % len(weights)]
    return partitioned.join(offsets, "range").select(
        "origin", "source_size", weight.alias("weight")
    )


def _with_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` by water-filling: raise the tokens per unit of weight until uncapped sources use up the budget."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    tokens_per_weight = 0.0
    while True:
        is_capped = cap <= weight * tokens_per_weight
        remaining_budget = F.sum("source_size") * float(total_share) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_tokens_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight
        ):
            return sources.withColumn(
                "target", F.least(cap, weight * tokens_per_weight)
            )
        tokens_per_weight = next_tokens_per_weight


def _allocate_budgets(
    docs: DataFrame,
    weights: Weights,
    total_share: float,
    max_epochs: float,
    size: Column,
    seed: int,
) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, total_share, max_epochs) < 0:
        raise ValueError(
            "a mix needs weights, and no weight, share or number of epochs may be negative"
        )
    size = F.greatest(size.cast("long"), F.lit(0)).alias("size")
    doc_sizes = checkpoint_to_parquet(
        docs.select(
            document_key(_source_sort_key()).alias("document"),
            _source_sort_key().alias("origin"),
            size,
        )
    )
    partitioned = _range_partition(
        doc_sizes.withColumn("draw", F.xxhash64(F.lit(seed), "document")),
        "origin",
        "draw",
    )
    range_sizes = partitioned.groupBy("origin", "range").agg(
        F.sum("size").alias("range_size")
    )
    sources = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    targets = _with_targets(
        checkpoint_to_parquet(_assign_weights(sources, weights)),
        total_share,
        max_epochs,
    )
    offsets = range_sizes.withColumn(
        "offset", _exclusive_running_sum(F.col("range_size"), ["origin"], ["range"])
    )

    token_offset = F.col("offset") + _exclusive_running_sum(
        F.col("size"), ["origin", "range"], ["draw", "document"]
    )
    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    partial_epoch_tokens = F.least(
        F.col("size"), F.greatest(budget % epoch_size - token_offset, F.lit(0))
    )
    allocated_tokens = (
        F.call_function("div", budget, epoch_size) * F.col("size")
        + partial_epoch_tokens
    )
    return partitioned.join(
        offsets.join(targets, "origin"), ["origin", "range"]
    ).withColumn("taken", allocated_tokens)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: float = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source`` for each input row.

    ``weights`` is either a mapping by source, where unlisted sources get zero, or a sequence assigned
    round-robin in code point order. Null is a separate source and sorts last. The budget, ``total_share``
    of all tokens, is split by weight. Each target is capped at ``max_epochs`` times the source size, and the
    excess is redistributed. A source's ``taken`` tokens sum to its target, rounded to an integer.

    ``size`` is a document's token count and defaults to its word count. Null or negative sizes count as zero,
    and such documents get no tokens. Duplicate rows count separately. The result depends on ``seed`` but not
    on row order or partitioning. Other columns are ignored, and no text is shuffled.
    """
    size = word_count(text_or_empty()) if size is None else size
    return _allocate_budgets(docs, weights, total_share, max_epochs, size, seed).select(
        "document.doc_id", "size", "source_size", "target", "taken", "origin.source"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the rows ``plan_mix`` selects by word count, with all columns, once per epoch they appear in.

    The document that exhausts a source's budget is truncated after the last word that fits. Documents with
    no words are never selected. Texts are shuffled once, before they are replicated.
    """
    key_col, allocation_col, offset_col = (
        unique_column_name(docs, name) for name in ("document", "share", "before")
    )
    plan = _allocate_budgets(
        docs, weights, total_share, max_epochs, word_count(text_or_empty()), seed
    ).filter("taken > 0")
    allocations = plan.groupBy(F.col("document").alias(key_col)).agg(
        F.struct(F.max("size").alias("size"), F.sum("taken").alias("taken")).alias(
            allocation_col
        )
    )
    size = F.col(allocation_col)["size"]
    allocated_words = F.col(allocation_col)["taken"]
    selected_docs = deduplicate_documents(
        docs.withColumn(key_col, document_key(_source_sort_key())), key_col
    ).join(allocations, key_col)
    epoch_rows = selected_docs.withColumn(
        offset_col, F.explode(F.sequence(F.lit(0), allocated_words - 1, size))
    )
    remaining = allocated_words - F.col(offset_col)
    words_with_whitespace = F.split(
        "text", f"(?<=[^{ASCII_WHITESPACE}])(?=[{ASCII_WHITESPACE}])"
    )
    text = F.when(
        remaining < size,
        F.array_join(F.slice(words_with_whitespace, 1, remaining.cast("int")), ""),
    ).otherwise(F.col("text"))
    return epoch_rows.withColumn("text", text).drop(key_col, allocation_col, offset_col)
