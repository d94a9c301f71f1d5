"""Fetches pages from the remote systems and lands each page once.

Spark may recompute a DataFrame, and a remote system may respond differently the second time. Responses
are therefore persisted before they are read, and a landed page is never requested again. The landing
folder holds ordinary input tables, so it can be the data folder of any batch or streaming job.
"""

from collections.abc import Callable
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trunkline.filesystem import HadoopDirectory
from trunkline.functions.clock import (
    EPOCH,
    PERIOD_MINUTES,
    format_iso_minute,
    get_lookback_bounds,
    wall_clock,
)
from trunkline.operators.calls.envelopes import page_facts, scanned_pages
from trunkline.operators.calls.requests import ALL_DEVICES
from trunkline.operators.campaigns.pages import page_tables
from trunkline.operators.campaigns.runs import claimed_rows, run_ends
from trunkline.operators.frames import rebalance_scan, union_all
from trunkline.operators.ids import Ids
from trunkline.operators.paging import (
    MISSING_PAGE,
    filter_to_last_page,
    join_unique_pages,
)
from trunkline.operators.routes.pages import get_route_outcomes
from trunkline.sinks.store import Store, Table
from trunkline.sources.remote import PageSource
from trunkline.sources.tables import PAGE_KEYS, SCHEMAS, has_table, read_table
from trunkline.workspace import checkpoint, resolve_output_dir, checkpoint_to_parquet

CALL_STORE_HOST = "call-store"
PAGE_SIZE = 1000
# Lookback window by poll origin: the monitor (scheduled or manual) and the hourly export.
LOOKBACK_MINUTES = {"cron": PERIOD_MINUTES, "manual": PERIOD_MINUTES, "browser": 60}
RUN_ORIGINS = ("daily", "backfill", "daily_csv", "range_csv")
_POLL_HASH_BITS = 37


class LandingZone:
    """Manages a folder's raw tables for one run. ``fetched`` lists the (table, pages) pairs that the run added."""

    def __init__(self, spark: SparkSession, output: str | None):
        self._spark = spark
        self._folder = HadoopDirectory(spark, resolve_output_dir(spark, output))
        self.uri = self._folder.uri
        self.fetched: list[tuple[str, DataFrame]] = []
        self._earlier: dict[str, DataFrame | None] = {}

    def land(
        self, table: str, source: PageSource, page_requests: DataFrame
    ) -> DataFrame:
        """Return the requested pages, fetching those that no earlier run landed. A run must request a page only once.

        Existing files are filtered by the requested scan ids to avoid reading the bodies of other scans.
        """
        keys = PAGE_KEYS[table]
        dir_name = f"{table}.parquet"
        if table not in self._earlier:
            exists = has_table(self._spark, self.uri, table)
            self._earlier[table] = (
                read_table(self._spark, self.uri, table) if exists else None
            )
        existing_pages = []
        if self._earlier[table] is not None:
            page_requests = checkpoint(page_requests)
            candidates = Ids.of(page_requests, keys[0]).narrow(self._earlier[table])
            existing_pages = [
                join_unique_pages(candidates, page_requests.select(keys), keys)
            ]
            page_requests = page_requests.join(candidates, keys, "left_anti")
        responses = source.answer(page_requests, table).to(
            StructType.fromDDL(SCHEMAS[table])
        )
        with self._folder.scratch() as staging_dir:
            responses.write.parquet(f"{self.uri}/{staging_dir}/{dir_name}")
            files = self._folder.publish_parts(f"{staging_dir}/{dir_name}", dir_name)
        new_pages = self._spark.read.schema(SCHEMAS[table]).parquet(*files)
        self.fetched.append((table, new_pages))
        return union_all([rebalance_scan(new_pages), *existing_pages])


class _PaginationSpec(NamedTuple):
    """Defines how the scans of a raw ``table`` are paginated.

    ``parse`` extracts a summary of each page. ``assess`` maps all summaries of a scan to rows of the ``outcome`` schema,
    with ``stop_reason`` set where the scan ends, plus ``last_announced``: the expected last page, or null.
    """

    table: str
    parse: Callable[[DataFrame], DataFrame]
    assess: Callable[[DataFrame], DataFrame]
    outcome: str


def _build_params(**values: Column | str) -> Column:
    """Build a string map of request parameters, omitting null values."""
    columns = (
        F.col(value) if isinstance(value, str) else value for value in values.values()
    )
    params = F.map_from_arrays(
        F.lit(list(values)), F.array(*(column.cast("string") for column in columns))
    )
    return F.map_filter(params, lambda _, value: value.isNotNull())


def _page_offset() -> Column:
    return F.expr("bigint(page_no) * page_size")


def _paginate_in_rounds(
    landing: LandingZone,
    source: PageSource,
    scans: DataFrame,
    params: Column,
    spec: _PaginationSpec,
) -> DataFrame:
    """Paginate all ``scans`` together, requesting more pages for the unfinished ones each round.

    The pages of a scan are independent requests, so even a very large scan takes few rounds. Each page is parsed
    once, in the round that requests it. Returns each scan's outcome as of the round in which it ended.
    """
    key = PAGE_KEYS[spec.table][0]
    pages_per_round = source.read_ahead
    page_ranges = scans.selectExpr(
        key, "0 AS first_asked", f"{pages_per_round - 1} AS last_asked"
    )
    finished, previous_summaries = [], []
    while True:
        page_requests = (
            scans.join(page_ranges, key)
            .withColumn("page_no", F.explode(F.sequence("first_asked", "last_asked")))
            .withColumns({"params": params, "turn": F.col("page_no")})
        )
        summaries = checkpoint(
            spec.parse(landing.land(spec.table, source, page_requests))
        )
        carried_over = (
            filter_to_last_page(previous, page_ranges, key, "last_asked").select(
                summaries.columns
            )
            for previous in previous_summaries
        )
        outcomes = checkpoint(spec.assess(union_all([summaries, *carried_over])))
        previous_summaries.append(summaries)
        last_pages = outcomes.groupBy(key).agg(
            F.max("page_no").alias("end"), F.max("last_announced").alias("announced")
        )
        progress = checkpoint_to_parquet(page_ranges.join(last_pages, key, "left"))
        empty_scans = progress.filter("end IS NULL").selectExpr(
            key, "0 AS page_no", f"'{MISSING_PAGE}' AS stop_reason"
        )
        # A scan continues if its missing page has not been requested yet.
        pages_per_round *= source.read_ahead + 1
        last_page_expr = f"int(greatest(end, least(last_asked + {pages_per_round}L, announced))) AS last_asked"
        page_ranges = progress.filter("end > last_asked").selectExpr(
            key, "end AS first_asked", last_page_expr
        )
        if page_ranges.isEmpty():
            return union_all([outcomes, empty_scans, *finished])
        ended_scans = progress.filter("end <= last_asked").select(key, "end")
        finished += [
            empty_scans,
            filter_to_last_page(outcomes, ended_scans, key, "end"),
        ]


def _run_pending_scans(
    landing: LandingZone,
    source: PageSource,
    scans: DataFrame,
    params: Column,
    spec: _PaginationSpec,
) -> DataFrame:
    """Run the scans that no earlier run completed, and return their outcomes with the stored outcomes of the rest.

    A scan that stopped at a missing page stays pending, since the page may appear later.
    """
    key = PAGE_KEYS[spec.table][0]
    completed_table = Table("ended", spec.outcome)
    store = Store(scans.sparkSession, f"{landing.uri}/_scans/{spec.table}")
    stored_outcomes = store.sharing_ids(completed_table, scans, key)
    pending_scans = scans.join(
        stored_outcomes.filter("stop_reason IS NOT NULL"), key, "left_anti"
    )
    outcomes = completed_table.conform(
        _paginate_in_rounds(landing, source, pending_scans, params, spec)
    )
    last_pages = outcomes.filter(F.col("stop_reason") != MISSING_PAGE).selectExpr(
        key, "page_no AS end"
    )
    store.append(completed_table, filter_to_last_page(outcomes, last_pages, key, "end"))
    store.commit()
    return outcomes.union(stored_outcomes)


def scan_call_pages(
    landing: LandingZone, requests: DataFrame, source: PageSource
) -> DataFrame:
    """Land the pages of every export request, and return each page up to where its scan stopped.

    The period is sent to the source verbatim, as is the device unless it is 0 or null. ``requests`` may
    include a ``page_size`` column.
    """
    page_size = (
        F.col("page_size") if "page_size" in requests.columns else F.lit(PAGE_SIZE)
    )
    scans = requests.withColumns(
        {"host": F.lit(CALL_STORE_HOST), "page_size": page_size}
    )
    # Parameter names are defined by the call store's API.
    params = _build_params(
        date_ini="date_ini",
        date_end="date_end",
        time_ini=F.coalesce("time_ini", F.lit("")),
        time_end=F.coalesce("time_end", F.lit("")),
        start=_page_offset(),
        limit="page_size",
        device_id=F.nullif("device_id", F.lit(ALL_DEVICES)),
    )
    outcome_schema = (
        "request_id bigint, page_no int, record_count int, stop_reason string"
    )
    return _run_pending_scans(
        landing,
        source,
        scans,
        params,
        _PaginationSpec("cdr_pages", page_facts, scanned_pages, outcome_schema),
    )


def build_campaign_runs(
    accounts: DataFrame, origin: str, first: datetime, last: datetime, as_of: datetime
) -> DataFrame:
    """Build one run per ``account``, covering the minutes from ``first`` to ``last``.

    Ids count up from the run's timestamp in microseconds, so later runs have higher ids.
    """
    first_id = (as_of.replace(microsecond=0) - EPOCH) // timedelta(
        microseconds=1
    ) + RUN_ORIGINS.index(origin)
    account_index = F.row_number().over(Window.orderBy("account")) - 1
    return (
        accounts.select("account")
        .distinct()
        .select(
            (account_index * len(RUN_ORIGINS) + F.lit(first_id)).alias("run_id"),
            "account",
            F.lit(origin).alias("origin"),
            wall_clock(first).alias("first_day"),
            wall_clock(last).alias("last_day"),
            F.lit(PAGE_SIZE).alias("page_size"),
        )
    )


def scan_campaign_pages(
    landing: LandingZone, runs: DataFrame, source: PageSource
) -> DataFrame:
    """Land the pages of every run, and return each run's stop page, stop reason and new row count.

    ``runs`` has ``run_id``, ``account``, ``origin``, ``first_day``, ``last_day`` and ``page_size``.
    The portal reports no total and may ignore the offset, so the end must be detected from the rows.
    """

    def get_run_outcomes(tables: DataFrame) -> DataFrame:
        outcomes = run_ends(tables, claimed_rows(tables)).withColumnRenamed(
            "stop_page", "page_no"
        )
        return outcomes.withColumn("last_announced", F.lit(None).cast("int"))

    # Parameter names match the fields in the portal's search form.
    params = _build_params(
        first_day=format_iso_minute(F.col("first_day")),
        last_day=format_iso_minute(F.col("last_day")),
        start=_page_offset(),
        length="page_size",
    )
    scans = runs.withColumn("host", F.col("account"))
    outcome_schema = "run_id bigint, page_no int, stop_reason string, new_rows bigint"
    outcomes = _run_pending_scans(
        landing,
        source,
        scans,
        params,
        _PaginationSpec(
            "campaign_pages", page_tables, get_run_outcomes, outcome_schema
        ),
    )
    return outcomes.withColumnRenamed("page_no", "stop_page").fillna({"new_rows": 0})


def poll_id(as_of: datetime, origin: str) -> Column:
    """Build a ``server``'s poll id from the minute (so ids increase with time) and a hash that is stable across restarts."""
    minute, remainder = divmod(as_of - EPOCH, timedelta(minutes=1))
    digest = F.xxhash64("server", F.lit(origin), F.lit(remainder.total_seconds()))
    return F.pmod(digest, F.lit(1 << _POLL_HASH_BITS)) + (minute << _POLL_HASH_BITS)


def poll_servers(
    landing: LandingZone,
    servers: DataFrame,
    source: PageSource,
    as_of: datetime,
    origin: str,
) -> DataFrame:
    """Land and return each server's route list, as a poll of the lookback window before ``as_of``."""
    start, end = get_lookback_bounds(as_of, LOOKBACK_MINUTES[origin])
    page_requests = servers.select(
        poll_id(as_of, origin).alias("poll_id"),
        "server",
        F.lit(origin).alias("origin"),
        wall_clock(as_of).alias("started_at"),
        wall_clock(start).alias("period_start"),
        wall_clock(end).alias("period_end"),
        F.col("base_url").alias("host"),
        F.expr("CAST(map() AS map<string, string>) AS params"),
        F.lit(0).alias("turn"),
    )
    return landing.land("sip_polls", source, page_requests)


def scan_route_pages(
    landing: LandingZone, routes: DataFrame, source: PageSource
) -> DataFrame:
    """Land the chart page of each route, and return the routes with their outcomes.

    ``routes`` holds polled routes, with each poll's period and its server's ``base_url``.
    """

    def format_date(column: str) -> Column:
        return F.date_format(F.to_date(column), "dd/MM/yyyy")

    def format_time(column: str) -> Column:
        return F.right(format_iso_minute(F.col(column)), F.lit(len("HH:MM")))

    # Parameter names match the fields in the switches' report form.
    params = _build_params(
        txtDataI=format_date("period_start"),
        txtDataF=format_date("period_end"),
        txtHoraInicial=format_time("period_start"),
        txtHoraFinal=format_time("period_end"),
        txtRota="route_id",
    )
    page_requests = (
        routes.groupBy(
            "poll_id",
            "route_id",
            "period_start",
            "period_end",
            F.col("base_url").alias("host"),
        )
        .agg(F.min("pos").alias("turn"))
        .withColumn("params", params)
    )
    return get_route_outcomes(routes, landing.land("sip_pages", source, page_requests))
