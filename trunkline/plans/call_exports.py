"""Jobs that fetch, validate and export call detail records (CDRs)."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trunkline.operators.calls import archive, audit, envelopes, export
from trunkline.operators.calls.requests import (
    ExportRequest,
    filter_calls_by_request,
    parse_request_ranges,
    compute_request_sizes,
)
from trunkline.operators.ids import Ids
from trunkline.sinks.archives import cdr_zip_export
from trunkline.sinks.files import partition_by_segment, write_files
from trunkline.sinks.store import Store, Table
from trunkline.sources.archives import read_zipped_csv
from trunkline.sources.remote import PageSource, ReplaySource
from trunkline.sources.scans import LandingZone, scan_call_pages
from trunkline.sources.tables import SCHEMAS, read_pages, read_table
from trunkline.workspace import checkpoint, run_concurrently, resolve_output_dir

REJECTED_REQUESTS = Table(
    "refused_requests", f"{SCHEMAS['cdr_requests']}, problem string"
)
INVALID_PAGES = Table(
    "unsound_pages",
    "request_id bigint, page_no int, http_status int, failure string, reason string",
)
EXTRA_KEYS = Table("extra_keys", "request_id bigint, extra_key string")
EXPORT_OUTCOMES = Table(
    "export_outcomes",
    """request_id bigint, status string, failure string, record_count bigint, header array<string>,
    archive_name string, last_page int, reason string""",
)
MERGED_PAGES = Table("merged_pages", "request_id bigint, page_no int")
INVALID_RECORDS = Table(
    "unusable_records",
    "request_id bigint, page_no int, row_no int, problem string, record map<string, string>",
)
CALL_ARCHIVE = Table(
    "call_archive",
    """call_id bigint, started_at timestamp_ntz, device_id bigint, caller string, callee string,
    sip_code int, duration_s int, charge decimal(12,5), times_seen bigint,
    fetched_at timestamp_ntz, request_id bigint, page_no int, row_no int""",
    day_of="started_at",
)


def cdr_request_validation(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse user-entered export requests into time ranges and device filters; quarantine invalid requests."""
    ranges = parse_request_ranges(read_table(spark, data_dir, "cdr_requests"))
    store = Store(spark, output)
    store.append_new(
        REJECTED_REQUESTS, ranges.filter("problem IS NOT NULL"), ["request_id"]
    )
    store.commit()
    return ranges.select(
        "request_id", "range_start", "range_end", "device_filter", "problem"
    )


def cdr_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size of each export request from the call records that match it."""
    return compute_request_sizes(
        read_table(spark, data_dir, "cdr_requests"),
        read_table(spark, data_dir, "call_records"),
    )


def cdr_page_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    source: PageSource | None = None,
) -> DataFrame:
    """Paginate through the CDR source for all requests at once and write the pages to the landing zone.

    Without a ``source``, the recorded ``cdr_pages`` are replayed for the requests that have any.
    """
    requests = read_table(spark, data_dir, "cdr_requests")
    if source is None:
        recorded_pages = read_table(spark, data_dir, "cdr_pages")
        source = ReplaySource({"cdr_pages": recorded_pages})
        requests = requests.join(
            recorded_pages.select("request_id").distinct(), "request_id"
        )
    scanned_pages = scan_call_pages(LandingZone(spark, output), requests, source)
    return scanned_pages.select("request_id", "page_no", "record_count", "stop_reason")


def cdr_page_records(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Explode landed pages into one row per record, without assuming a record schema.

    Invalid pages are quarantined, or raise ``ValueError`` if ``strict`` is set.
    """
    pages = read_pages(spark, data_dir, "cdr_pages")
    invalid_pages = envelopes.unsound_pages(pages)
    if strict and (page := invalid_pages.first()):
        raise ValueError(
            f"page {page.page_no} of request {page.request_id} failed ({page.failure}): {page.reason}"
        )
    store = Store(spark, output)
    store.append_new(INVALID_PAGES, invalid_pages, envelopes.PAGE_KEY)
    store.commit()
    return envelopes.explode_cdr_records(pages).selectExpr(
        *envelopes.PAGE_KEY,
        "row_no",
        "map_keys(record) AS field_names",
        "map_values(record) AS field_values",
    )


def cdr_csv_projection(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Format each request's records as CSV lines; report requests rejected for a key not in the header."""
    pages = read_pages(spark, data_dir, "cdr_pages")
    page_summaries = checkpoint(export.page_shapes(pages))
    store = Store(spark, output)
    store.replace(EXTRA_KEYS, export.extra_keys(page_summaries))
    store.commit()
    return export.project_cdr_lines(
        pages, page_summaries, refused=store.read(EXTRA_KEYS)
    )


def cdr_export_job(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export each request's pages as one zipped CSV and return the outcome of every request.

    Archives are written to ``archives/request_id=ID/``. A failed request produces no archive and does not
    block the others; the stored outcomes include the source's failure reason. A restart keeps completed
    archives, and later runs skip the pages of requests that have already succeeded.
    """
    requests = read_table(spark, data_dir, "cdr_requests")
    pages = read_pages(spark, data_dir, "cdr_pages")
    store = Store(spark, output)
    prior_successes = (
        store.read(EXPORT_OUTCOMES)
        .filter("status = 'SUCCESS'")
        .join(requests, "request_id", "left_semi")
    )
    if store.has(EXPORT_OUTCOMES):
        requests = checkpoint(requests.join(prior_successes, "request_id", "left_anti"))
        pages = Ids.of(requests, "request_id").narrow(pages)
    page_summaries = checkpoint(export.page_shapes(pages))
    outcomes = checkpoint(export.export_outcomes(requests, page_summaries))
    blocks = partition_by_segment(
        export.build_export_blocks(pages, page_summaries, outcomes), "page_no"
    )
    run_concurrently(
        spark,
        lambda: write_files(
            blocks, f"{store.uri}/archives", zipped=True, keep_existing=True
        ),
        lambda: store.upsert(EXPORT_OUTCOMES, outcomes, ["request_id"]),
    )
    store.commit()
    return outcomes.unionByName(prior_successes).drop("last_page", "reason")


def cdr_period_export(
    spark: SparkSession,
    data_dir: str,
    *,
    request: ExportRequest = ExportRequest(
        "2026-02-27", "2026-03-01", "08:30", "18:00", device_id=0
    ),
    exported_at: datetime = datetime(2026, 3, 3),
    output: str | None = None,
    single_archive: bool = False,
) -> DataFrame:
    """Export all calls in the requested period as zipped CSV and return the archives' contents.

    The directory name combines the export timestamp and the request fingerprint, so retries are
    idempotent and different requests in the same second do not collide.
    """
    calls = filter_calls_by_request(
        read_table(spark, data_dir, "call_records"), request
    ).drop("prior_call_id", "stored_at")
    export_name = f"cdr_{exported_at:%Y%m%d_%H%M%S}_{request.fingerprint()}"
    export_dir = cdr_zip_export(
        calls,
        resolve_output_dir(spark, output),
        export_name,
        single_archive=single_archive,
    )
    return read_zipped_csv(spark, export_dir, calls.schema)


def cdr_export_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check exports for silently dropped or duplicated calls."""
    return audit.check_export_completeness(read_pages(spark, data_dir, "cdr_pages"))


def cdr_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile record fields per day to detect schema drift: added fields, removed fields and type changes."""
    return audit.detect_schema_drift(read_pages(spark, data_dir, "cdr_pages"))


def cdr_archive_merge(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge overlapping exports into one typed table partitioned by day, keeping each call's latest version.

    The merge is incremental: later runs process only new pages and the day partitions that they affect.
    """
    store = Store(spark, output)
    new_pages = read_pages(spark, data_dir, "cdr_pages").join(
        store.read(MERGED_PAGES), envelopes.PAGE_KEY, "left_anti"
    )
    records = checkpoint(archive.parse_typed_records(new_pages))
    store.append(MERGED_PAGES, new_pages.select(envelopes.PAGE_KEY).distinct())
    store.append(INVALID_RECORDS, records.filter("problem IS NOT NULL"))

    incoming_calls = CALL_ARCHIVE.conform(
        records.filter("problem IS NULL").withColumn("times_seen", F.lit(1))
    )
    if store.has(CALL_ARCHIVE):
        versions = checkpoint(
            incoming_calls.union(
                store.sharing_ids(CALL_ARCHIVE, incoming_calls, "call_id")
            )
        )
        store.upsert(
            CALL_ARCHIVE,
            archive.get_latest_versions(versions),
            ["call_id"],
            CALL_ARCHIVE.days_in(versions),
        )
    else:
        store.replace(CALL_ARCHIVE, archive.get_latest_versions(incoming_calls))
    store.commit()
    return store.read(CALL_ARCHIVE).drop(*archive.VERSION_COLUMNS)
