"""Process the pages of many paginated scans in parallel, regardless of the length of any one scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trunkline.operators.frames import deduplicate

MISSING_PAGE = "missing_page"
PAGES_PER_BLOCK = 128
_MAX_SALTS = 4096


def page_block() -> Column:
    """Return a page's block number, which splits a long scan into task-sized page ranges."""
    return F.expr(f"page_no div {PAGES_PER_BLOCK}")


def filter_to_last_page(
    df: DataFrame, scans: DataFrame, key: str, last_page: str
) -> DataFrame:
    """Join rows to their scan and keep those whose ``page_no`` is at most the scan's ``last_page``.

    The join is salted by ``page_block``. Each scan row is replicated once per block it spans, which
    adds no cost for typical scans and distributes a very large one across the cluster.
    """
    salted_df = df.withColumn("_salt", F.greatest(page_block(), F.lit(0)) % _MAX_SALTS)
    salts = F.expr(
        f"sequence(0, least(greatest({last_page} div {PAGES_PER_BLOCK}, 0), {_MAX_SALTS - 1}))"
    )
    replicated_scans = scans.withColumn("_salt", F.explode(salts))
    return (
        salted_df.join(replicated_scans, [key, "_salt"])
        .filter(f"page_no <= {last_page}")
        .drop("_salt")
    )


def join_unique_pages(
    pages: DataFrame, requested: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``requested`` to ``pages`` after deduplicating the pages by ``keys``.

    The join reuses the deduplication shuffle. The merge hint prevents a broadcast: pages compress so well
    that Spark underestimates their size, which would leave a few tasks to parse them all.
    """
    return requested.join(deduplicate(pages, *keys).hint("merge"), list(keys), how)


def find_stop_pages(pages: DataFrame, key: str) -> DataFrame:
    """Find the first page per ``key``, counting from 0, that has a ``stop_reason`` or is missing.

    Returns ``key``, ``stop_page`` and ``stop_reason``. The first missing page must be page 0 or the
    successor of an existing page, so each page emits those two as candidates, which are partially
    aggregated before the shuffle. Duplicate pages do not affect the result.
    """
    candidates = pages.selectExpr(
        key,
        "stack(3, bigint(page_no), true, stop_reason, page_no + 1L, false, NULL, 0L, false, NULL)"
        " AS (page_no, present, stop_reason)",
    )
    stop_reason = F.when(F.bool_or("present"), F.max("stop_reason")).otherwise(
        MISSING_PAGE
    )
    return (
        candidates.filter("page_no >= 0")
        .groupBy(key, "page_no")
        .agg(stop_reason.alias("stop_reason"))
        .filter("stop_reason IS NOT NULL")
        .groupBy(key)
        .agg(
            F.min("page_no").cast("int").alias("stop_page"),
            F.min_by("stop_reason", "page_no").alias("stop_reason"),
        )
    )
