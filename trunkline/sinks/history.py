"""Read and upsert the stored campaign history.

The history is partitioned by registration day. Each row records the scrape run that inserted it and the
run that last updated it. This makes loads idempotent and order-independent: a run never overwrites data
from a newer run. File loads are exempt from that ordering. A file record always replaces the stored row,
and remains until another file, or a run newer than the row's last run, updates the campaign.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trunkline.functions.clock import period_label
from trunkline.operators.campaigns.rows import (
    CELL_NAMES,
    ROW_KEY,
    resolve_type_ids,
    get_latest_rows,
)
from trunkline.operators.campaigns.runs import (
    SHORT_PAGE,
    claimed_rows,
    page_cutoff,
    run_ends,
)
from trunkline.sinks.store import UNDATED_PARTITION, Store, Table
from trunkline.sources.tables import SCHEMAS, read_table
from trunkline.workspace import checkpoint, run_concurrently

_VALUE_COLUMNS = ["type_id", *CELL_NAMES[2:]]
HISTORY_COLUMNS = ["campaign_id", *_VALUE_COLUMNS]
# Row-level provenance. All of these columns are null for imported rows.
_PROVENANCE_COLUMNS = {
    "inserted_by": "bigint",
    "loaded_by": "bigint",
    "inserted_from_file": "boolean",
    "source_file": "string",
    "line_no": "bigint",
}

HISTORY = Table(
    "campaign_history",
    ", ".join(
        [
            SCHEMAS["campaign_history"],
            *(f"{name} {dtype}" for name, dtype in _PROVENANCE_COLUMNS.items()),
        ]
    ),
    day_of="registered_at",
)
REJECTED_ROWS = Table(
    "rejected_rows",
    "run_id bigint, page_no int, row_no int, reject_reason string, cells array<string>, fetched_at timestamp_ntz",
    day_of="fetched_at",
)
REJECTED_RECORDS = Table(
    "rejected_records",
    "source_file string, line_no bigint, reject_reason string, cells array<string>",
)
LOAD_RUNS = Table(
    "load_runs",
    """run_id bigint, period_label string, stop_reason string, pages_loaded bigint, processed bigint,
    last_day timestamp_ntz""",
    day_of="last_day",
)


def _with_null_provenance(campaigns_df: DataFrame) -> DataFrame:
    return campaigns_df.selectExpr(
        "*",
        *(f"{dtype}(NULL) AS {name}" for name, dtype in _PROVENANCE_COLUMNS.items()),
    )


def import_history(store: Store, campaigns_df: DataFrame) -> None:
    """Seed the history table from existing campaigns, unless the store already has one."""
    if not store.has(HISTORY):
        store.replace(HISTORY, _with_null_provenance(campaigns_df))
        store.commit()


def read_history(store: Store, days: list[str] | None = None) -> DataFrame:
    """Read the stored campaigns without provenance columns, optionally limited to ``days``."""
    return store.read(HISTORY, days).drop(*_PROVENANCE_COLUMNS)


def read_current_history(
    spark: SparkSession, data_dir: str, days: tuple[date, date] | None = None
) -> DataFrame:
    """Read the history from the store in ``data_dir``, falling back to the plain ``campaign_history`` table.

    ``days`` is an inclusive range of registration days. Store partitions outside it are pruned.
    """
    store = Store(spark, data_dir)
    if not store.has(HISTORY):
        return read_table(spark, data_dir, "campaign_history")
    return read_history(
        store,
        days
        and [day for day in store.days(HISTORY) if str(days[0]) <= day <= str(days[1])],
    )


def read_recent_history(spark: SparkSession, data_dir: str, min_rows: int) -> DataFrame:
    """Read enough recent partitions of the current history to include its latest ``min_rows`` campaigns."""
    store = Store(spark, data_dir)
    days = sorted(store.days(HISTORY) - {UNDATED_PARTITION})
    num_days = 1
    while num_days < len(days):
        recent_df = read_history(store, days[-num_days:])
        if recent_df.limit(min_rows).count() == min_rows:
            return recent_df
        num_days *= 4
    return read_current_history(spark, data_dir)


def upsert_scraped(store: Store, data_dir: str, accepted: DataFrame) -> None:
    """Upsert each campaign from the latest run that accepted it. No campaigns are deleted.

    Reloading a run updates only the rows whose values changed, for example when a campaign type now resolves.
    """
    needs_reload = F.expr(
        "stored.loaded_by = run_id AND stored.source_file IS NULL"
    ) & _differs_from_stored(_VALUE_COLUMNS)
    provenance = {
        "inserted_by": "nvl2(stored, stored.inserted_by, first_run_id)",
        "loaded_by": "run_id",
    }
    _upsert(
        store,
        data_dir,
        get_latest_rows(accepted),
        F.expr("stored.loaded_by IS NULL OR stored.loaded_by < run_id") | needs_reload,
        provenance | {"source_file": "NULL", "line_no": "NULL"},
    )


def upsert_records(store: Store, data_dir: str, records_df: DataFrame) -> None:
    """Upsert typed file records, which must be unique per campaign and include ``source_file`` and ``line_no``."""
    source_columns = ["source_file", "line_no"]
    provenance = {
        "inserted_from_file": "stored IS NULL OR stored.inserted_from_file"
    } | {name: name for name in source_columns}
    _upsert(
        store,
        data_dir,
        records_df,
        _differs_from_stored([*_VALUE_COLUMNS, *source_columns]),
        provenance,
    )


def _differs_from_stored(columns: list[str]) -> Column:
    return F.expr(
        " OR ".join(f"{name} IS DISTINCT FROM stored.{name}" for name in columns)
    )


def _upsert(
    store: Store,
    data_dir: str,
    batch_df: DataFrame,
    condition: Column,
    provenance: dict[str, str],
) -> None:
    """Upsert the campaigns in ``batch_df`` that satisfy ``condition``, which sees the existing row as ``stored``.

    Only partitions that gain, lose or change a campaign are rewritten. If the store has no history yet,
    it is seeded from the table in ``data_dir`` in the same write.
    """

    def join_history(history_df: DataFrame, how: str) -> DataFrame:
        stored_df = history_df.select(
            "campaign_id",
            F.struct(*_VALUE_COLUMNS, *_PROVENANCE_COLUMNS).alias("stored"),
        )
        return batch_df.withColumn("offered", F.lit(True)).join(
            stored_df, "campaign_id", how
        )

    provenance_exprs = (
        F.expr(f"{dtype}({provenance.get(name, f'stored.{name}')}) {name}")
        for name, dtype in _PROVENANCE_COLUMNS.items()
    )
    new_row = F.struct(*_VALUE_COLUMNS, *provenance_exprs)
    batch_df = resolve_type_ids(
        batch_df, read_table(store.spark, data_dir, "campaign_types")
    )
    if not store.has(HISTORY):
        joined_df = join_history(
            _with_null_provenance(
                read_table(store.spark, data_dir, "campaign_history")
            ),
            "full",
        )
        merged_row = F.when(F.col("offered"), new_row).otherwise(F.col("stored"))
        store.replace(
            HISTORY,
            joined_df.withColumn("row", merged_row).select("campaign_id", "row.*"),
        )
        return
    batch_df = checkpoint(batch_df)
    upserts_df = join_history(
        store.sharing_ids(HISTORY, batch_df, "campaign_id"), "left"
    ).filter(condition)
    changes_df = checkpoint(
        upserts_df.select("campaign_id", new_row.alias("row"), "stored")
    )
    old_dates_df = changes_df.filter("stored IS NOT NULL").select(
        "stored.registered_at"
    )
    if affected_days := HISTORY.days_in(
        changes_df.select("row.registered_at").union(old_dates_df)
    ):
        store.upsert(
            HISTORY,
            changes_df.select("campaign_id", "row.*"),
            ["campaign_id"],
            affected_days,
        )


def load_pages(
    store: Store, tables_df: DataFrame, upsert: Callable[[DataFrame], None]
) -> DataFrame:
    """Pass valid rows to ``upsert`` and quarantine invalid ones, up to the page cutoff of each run in ``tables_df``.

    Stores and returns a load summary for each run.
    """
    claimed_df = checkpoint(claimed_rows(tables_df))
    label = period_label(F.col("first_day"), F.col("last_day")).alias("period_label")
    runs_df = checkpoint(
        run_ends(tables_df, claimed_df)
        .join(tables_df.select("run_id", "last_day", label).distinct(), "run_id")
        .withColumn(
            "pages_loaded", F.expr(f"stop_page + bigint(stop_reason = '{SHORT_PAGE}')")
        )
        .withColumnRenamed("new_rows", "processed")
    )
    valid_df = claimed_df.filter("reject_reason IS NULL")
    rejected_df = claimed_df.filter("reject_reason IS NOT NULL")
    # Every run reads its first page, so only rows from later pages are shuffled to join with their run's cutoff.
    first_page_df = valid_df.filter("page_no = 0 AND run_id IS NOT NULL")
    run_concurrently(
        store.spark,
        lambda: upsert(
            first_page_df.unionByName(
                page_cutoff(valid_df.filter("page_no > 0"), runs_df)
            )
        ),
        lambda: store.append_new(
            REJECTED_ROWS, page_cutoff(rejected_df, runs_df), ROW_KEY
        ),
        lambda: store.upsert(
            LOAD_RUNS, runs_df, ["run_id"], LOAD_RUNS.days_in(runs_df)
        ),
    )
    return LOAD_RUNS.conform(runs_df).drop("last_day")
