"""Streaming jobs that incrementally update campaign history and client spend from scraped data.

Pages and rows may arrive out of order, and a scrape run may span any number of micro-batches.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trunkline.functions.measures import sum_money
from trunkline.operators.campaigns.pages import PAGE_KEY, page_tables
from trunkline.operators.campaigns.rows import (
    deduplicate_campaigns,
    parse_campaign_rows,
)
from trunkline.operators.campaigns.runs import BY_LOAD
from trunkline.operators.frames import (
    deduplicate,
    apply_by_key,
    look_up,
    rebalance_scan,
)
from trunkline.sinks.history import (
    HISTORY,
    import_history,
    load_pages,
    read_history,
    upsert_scraped,
)
from trunkline.sinks.store import Store, Table
from trunkline.sources.tables import read_table, stream_table
from trunkline.streaming.batches import merge_aggregates, run_stream
from trunkline.workspace import checkpoint, run_concurrently

PARSED_PAGES = Table(
    "parsed_pages",
    """run_id bigint, page_no int, first_day timestamp_ntz, last_day timestamp_ntz, page_size int,
    fetched_at timestamp_ntz, raw_row_count int, fetch_failed boolean, session_expired boolean,
    rows array<array<string>>""",
    day_of="last_day",
)
CAMPAIGN_REVISIONS = Table(
    "claims",
    """campaign_id bigint, run_id bigint, page_no int, row_no int, reject_reason string, client string,
    registered_at timestamp_ntz, sent int, amount decimal(12,5)""",
    day_of="registered_at",
)
DAILY_SPEND = Table(
    "daily_spend",
    "client string, registered_day date, campaigns bigint, sent bigint, amount decimal(22,5)",
    day_of="registered_day",
)


def campaign_incremental_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally upsert nightly and backfill pages into the campaign history.

    Each page is parsed once and stored, partitioned by the last day of its run's date range. Every run
    in the micro-batch is then loaded from the pages received so far. New pages can only extend a run,
    and an older run never overwrites a newer one, so the result is independent of arrival order.
    """

    def apply_batch(store: Store, batch: DataFrame) -> None:
        stored_pages = store.read(PARSED_PAGES, PARSED_PAGES.days_in(batch))
        # Deduplicate before parsing, because raw HTML shuffles fewer bytes than the parsed cells.
        parsed_pages = page_tables(
            apply_by_key(
                rebalance_scan(batch), PAGE_KEY, lambda df: deduplicate(df, *PAGE_KEY)
            )
        )
        new_pages = store.append(PARSED_PAGES, PARSED_PAGES.gathered(parsed_pages))
        existing_run_pages = look_up(
            stored_pages, new_pages.select("run_id").distinct(), ["run_id"], "left_semi"
        )
        load_pages(
            store,
            new_pages.unionByName(existing_run_pages),
            partial(upsert_scraped, store, data_dir),
        )

    pages = stream_table(spark, data_dir, "campaign_pages", files_per_batch)
    store = run_stream(pages.filter(BY_LOAD), apply_batch, HISTORY, output, every)
    import_history(store, read_table(spark, data_dir, "campaign_history"))
    return read_history(store)


def campaign_spend_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each client's daily spend as scrapes revise campaigns.

    For each campaign in a micro-batch, the previous values are retracted and the current values are
    added. Revisions from all runs are retained: a late malformed row may sort first within its run,
    which reverts the campaign to the version from an older run.
    """
    rows = stream_table(spark, data_dir, "campaign_rows", files_per_batch)
    return run_stream(rows, _apply_revisions, DAILY_SPEND, output, every).read(
        DAILY_SPEND
    )


def _apply_revisions(store: Store, batch: DataFrame) -> None:
    new_revisions = checkpoint(
        CAMPAIGN_REVISIONS.conform(
            parse_campaign_rows(deduplicate_campaigns(batch)).filter(
                "campaign_id IS NOT NULL"
            )
        )
    )
    existing_revisions = store.sharing_ids(
        CAMPAIGN_REVISIONS, new_revisions, "campaign_id"
    )
    current_values = _get_current_values(existing_revisions.union(new_revisions))
    previous_values = _get_current_values(existing_revisions)
    deltas = (
        current_values.withColumn("sign", F.lit(1))
        .union(previous_values.withColumn("sign", F.lit(-1)))
        .groupBy("client", F.to_date("registered_at").alias("registered_day"))
        .agg(
            F.sum("sign").alias("campaigns"),
            F.expr("sum(bigint(sent) * sign) AS sent"),
            sum_money(F.expr("amount * sign")).alias("amount"),
        )
        .filter("campaigns <> 0 OR sent <> 0 OR amount <> 0")
    )
    run_concurrently(
        store.spark,
        lambda: store.append(
            CAMPAIGN_REVISIONS, CAMPAIGN_REVISIONS.gathered(new_revisions)
        ),
        lambda: merge_aggregates(
            store, DAILY_SPEND, deltas, ["client", "registered_day"], count="campaigns"
        ),
    )


def _get_current_values(revisions: DataFrame) -> DataFrame:
    """Return each campaign's values from the highest ``run_id`` whose first row for that campaign is valid."""
    values_expr = "struct(reject_reason, client, registered_at, sent, amount)"
    return (
        revisions.groupBy("campaign_id", "run_id")
        .agg(F.expr(f"min_by({values_expr}, struct(page_no, row_no)) AS claim"))
        .filter("claim.reject_reason IS NULL")
        .groupBy("campaign_id")
        .agg(F.max_by("claim", "run_id").alias("claim"))
        .select("claim.*")
    )
