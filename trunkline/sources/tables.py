"""Input table schemas, with batch and streaming readers.

A table called NAME is the Parquet file or folder ``NAME.parquet`` in the data folder.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from trunkline.filesystem import HadoopDirectory, escape_glob
from trunkline.operators.frames import rebalance_scan

SCHEMAS = {
    "call_records": """call_id bigint, started_at timestamp_ntz, device_id bigint, server string,
        route string, caller string, callee string, sip_code int, duration_s int,
        charge decimal(12,5), prior_call_id bigint, extra string, stored_at timestamp_ntz""",
    "cdr_requests": """request_id bigint, requested_at timestamp_ntz, date_ini string,
        date_end string, time_ini string, time_end string, device_id bigint, start_offset int,
        row_limit int""",
    "cdr_pages": """request_id bigint, page_no int, page_size int, fetched_at timestamp_ntz,
        http_status int, body string, fetch_error string""",
    "sip_servers": "server string, base_url string",
    "sip_polls": """poll_id bigint, server string, origin string, started_at timestamp_ntz,
        period_start timestamp_ntz, period_end timestamp_ntz, http_status int, body string,
        fetch_error string""",
    "sip_pages": """poll_id bigint, route_id string, fetched_at timestamp_ntz, http_status int,
        body string, fetch_error string""",
    "sip_counts": """count_id bigint, server string, route_id string, route string,
        sip_label string, calls bigint, ts timestamp_ntz, collected_at timestamp_ntz""",
    "campaign_pages": """run_id bigint, page_no int, account string, origin string,
        first_day timestamp_ntz, last_day timestamp_ntz, page_size int, fetched_at timestamp_ntz,
        http_status int, final_url string, body string, fetch_error string""",
    "campaign_rows": """run_id bigint, page_no int, row_no int, fetched_at timestamp_ntz,
        cells array<string>""",
    "campaign_history": """campaign_id bigint, type_id bigint, name string, cost_center string,
        client string, registered_at timestamp_ntz, file_count int, sent int, blacklisted int,
        errors int, amount decimal(12,5), status string""",
    "campaign_types": "type_id bigint, type_name string",
}

# Key columns of each raw page table. Rows with the same key are duplicates.
PAGE_KEYS = {
    "cdr_pages": ["request_id", "page_no"],
    "sip_polls": ["poll_id"],
    "sip_pages": ["poll_id", "route_id"],
    "campaign_pages": ["run_id", "page_no"],
}


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in the data folder."""
    return HadoopDirectory(spark, data_dir).exists(f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_pages(
    spark: SparkSession, data_dir: str, name: str, condition: Column | str = "true"
) -> DataFrame:
    """Read the raw pages that match ``condition``, rebalanced to spread parsing across the cluster."""
    return rebalance_scan(read_table(spark, data_dir, name).filter(condition))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, oldest files first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a plain path to a single file, but accepts a glob that matches one.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")
