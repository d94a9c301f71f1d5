"""Jobs that parse portal pages into campaign rows, export them as CSV and validate the scrapes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trunkline.functions.clock import wall_clock
from trunkline.operators.campaigns import export, pages, rows, runs
from trunkline.operators.campaigns.pages import PAGE_KEY, page_tables
from trunkline.operators.campaigns.rows import CELL_NAMES, ROW_KEY
from trunkline.operators.frames import deduplicate, rebalance_scan
from trunkline.operators.ids import Ids
from trunkline.sinks.files import partition_by_segment, write_files
from trunkline.sinks.history import REJECTED_ROWS
from trunkline.sinks.store import Store, Table
from trunkline.sources.csv_files import read_numbered_csv
from trunkline.sources.remote import PageSource, ReplaySource
from trunkline.sources.scans import LandingZone, scan_campaign_pages
from trunkline.sources.tables import read_pages, read_table
from trunkline.workspace import checkpoint

INTERRUPTED_RUNS = Table(
    "runs_cut_short", "run_id bigint, stop_page int, stop_reason string"
)
FAILED_EXPORTS = Table(
    "failed_exports",
    "run_id bigint, account string, export_day date, failure string, fetch_error string",
)
DAILY_FILES = Table(
    "daily_files",
    "account string, export_day date, run_id bigint, file_name string, row_count bigint",
)


def _read_scraped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebalance_scan(read_table(spark, data_dir, "campaign_rows"))


def campaign_page_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    source: PageSource | None = None,
) -> DataFrame:
    """Paginate through the portal for each recorded load run and return its stop page and reason.

    Runs interrupted by a login redirect or a failed fetch are recorded. Without a ``source``,
    ``campaign_pages`` is replayed.
    """
    recorded_pages = read_table(spark, data_dir, "campaign_pages").filter(runs.BY_LOAD)
    load_runs = recorded_pages.select(
        "run_id", "account", "origin", "first_day", "last_day", "page_size"
    ).distinct()
    store = Store(spark, output)
    source = source or ReplaySource({"campaign_pages": recorded_pages})
    run_stops = scan_campaign_pages(LandingZone(spark, store.uri), load_runs, source)
    store.append_new(INTERRUPTED_RUNS, run_stops.filter(runs.CUT_SHORT), ["run_id"])
    store.commit()
    return run_stops


def campaign_row_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed portal pages into rows of cleaned text cells."""
    distinct_pages = deduplicate(
        read_pages(spark, data_dir, "campaign_pages"), *PAGE_KEY
    )
    return pages.campaign_rows(page_tables(distinct_pages)).select(*ROW_KEY, "cells")


def campaign_page_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts and the two footer totals of each portal page."""
    return pages.campaign_page_summary(
        page_tables(read_pages(spark, data_dir, "campaign_pages"))
    )


def campaign_footer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the amounts scraped from each page with the page's footer totals."""
    return pages.footer_check(
        page_tables(read_pages(spark, data_dir, "campaign_pages"))
    )


def campaign_load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date ranges each account must backfill because no complete scrape covers them."""
    return runs.load_gaps(read_pages(spark, data_dir, "campaign_pages", runs.BY_LOAD))


def campaign_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate campaigns across the pages of each scrape run, keeping the first occurrence."""
    scraped_rows = read_table(spark, data_dir, "campaign_rows").select(
        *ROW_KEY, "cells"
    )
    return rows.deduplicate_campaigns(scraped_rows).select(
        *ROW_KEY, "campaign_id", "cells"
    )


def campaign_typed_rows(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Cast cells to typed columns, quarantining rows with an invalid number, date or amount."""
    scraped_rows = _read_scraped_rows(spark, data_dir).filter(rows.is_campaign("cells"))
    store = Store(spark, output)
    rejected_rows = rows.parse_campaign_rows(scraped_rows).filter(
        "reject_reason IS NOT NULL"
    )
    store.append_new(REJECTED_ROWS, deduplicate(rejected_rows, *ROW_KEY), ROW_KEY)
    store.commit()
    value_exprs = (
        f"if(reject_reason IS NULL, {name}, NULL) AS {name}" for name in CELL_NAMES
    )
    return rows.parse_campaign_rows(deduplicate(scraped_rows, *ROW_KEY)).selectExpr(
        *ROW_KEY, *value_exprs, "reject_reason"
    )


def campaign_type_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each scraped campaign's type name to its id, keeping rows with unknown types."""
    type_name = F.get("cells", CELL_NAMES.index("type_name")).alias("type_name")
    scraped_rows = read_table(spark, data_dir, "campaign_rows").filter(
        rows.is_campaign("cells")
    )
    type_name_rows = deduplicate(scraped_rows.select(*ROW_KEY, type_name), *ROW_KEY)
    resolved_rows = rows.resolve_type_ids(
        type_name_rows, read_table(spark, data_dir, "campaign_types")
    )
    return resolved_rows.select(*ROW_KEY, "type_name", "type_id")


def campaign_unknown_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List type names missing from the dimension table. Loads store only a null id and drop these names."""
    accepted_rows = rows.get_accepted_rows(read_table(spark, data_dir, "campaign_rows"))
    return rows.find_unknown_types(
        accepted_rows, read_table(spark, data_dir, "campaign_types")
    )


def campaign_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count skipped, duplicate, rejected and accepted rows per page, per run and overall."""
    return rows.summarize_load(_read_scraped_rows(spark, data_dir))


def campaign_csv_export(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export each date-range scrape as ``csv/historico_RUN.csv``, and return the records read back.

    Runs with an expired session or a failed fetch are recorded as failed and produce no file.
    """
    scraped_pages = read_pages(
        spark, data_dir, "campaign_pages", "origin = 'range_csv'"
    )
    export_runs = checkpoint(export.summarize_export_runs(scraped_pages))
    files = export_runs.filter("failure IS NULL").withColumn(
        "file", F.format_string("historico_%d.csv", "run_id")
    )
    store = Store(spark, output)
    csv_dir = f"{store.uri}/csv"
    write_files(
        partition_by_segment(export.csv_blocks(scraped_pages, files), "page_no"),
        csv_dir,
        header=export.CSV_HEADER,
    )
    store.append_new(
        FAILED_EXPORTS, export_runs.filter("failure IS NOT NULL"), ["run_id"]
    )
    store.commit()
    records = read_numbered_csv(
        spark, csv_dir, ", ".join(f"{name} string" for name in export.CSV_COLUMNS)
    )
    return (
        files.selectExpr("run_id", "file AS file_name")
        .join(records, "file_name")
        .drop("file_name")
    )


def campaign_daily_csv_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Export the latest successful run per account and day as ``csv/account=NAME/historico_YYYYMMDD.csv``.

    The export is incremental: an index table tracks each file's source run, and a file is written only
    when a newer successful run exists, so pages for other days are neither shuffled nor parsed. With
    ``since``, pages for earlier days are not read at all.
    """
    page_filter = (F.col("origin") == "daily_csv") & (
        F.col("first_day") >= wall_clock(since or date.min)
    )
    scraped_pages = read_pages(spark, data_dir, "campaign_pages", page_filter)
    store = Store(spark, output)
    daily_runs = checkpoint(
        export.daily_files(export.summarize_export_runs(scraped_pages))
    )
    exported_runs = store.read(DAILY_FILES).selectExpr(
        *export.DAY_KEY, "run_id AS exported_run"
    )
    pending = daily_runs.join(exported_runs, export.DAY_KEY, "left").filter(
        "coalesce(run_id > exported_run, run_id IS NOT NULL)"
    )
    blocks = partition_by_segment(
        export.csv_blocks(Ids.of(pending, "run_id").narrow(scraped_pages), pending),
        "page_no",
    )
    written_files = write_files(blocks, f"{store.uri}/csv", header=export.CSV_HEADER)
    store.upsert(
        DAILY_FILES,
        pending.join(written_files.withColumnRenamed("records", "row_count"), "file"),
        export.DAY_KEY,
    )
    store.commit()
    files = daily_runs.select(*export.DAY_KEY, "failed_runs").join(
        store.read(DAILY_FILES), export.DAY_KEY, "left"
    )
    return files.select(
        *export.DAY_KEY, "run_id", "file_name", "row_count", "failed_runs"
    )
