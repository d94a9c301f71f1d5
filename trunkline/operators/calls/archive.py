"""Parse and deduplicate records from overlapping exports into one typed row per call."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trunkline.functions.parsing import (
    parse_integer,
    parse_iso_timestamp,
    parse_decimal_amount,
)
from trunkline.operators.calls.envelopes import explode_cdr_records

# Sort key for the versions of a call; the highest is the latest version.
VERSION_COLUMNS = ["fetched_at", "request_id", "page_no", "row_no"]
FIELDS = [
    "started_at",
    "device_id",
    "caller",
    "callee",
    "sip_code",
    "duration_s",
    "charge",
]


def parse_typed_records(pages: DataFrame) -> DataFrame:
    """Parse the records of valid pages into the declared schema. Malformed values become null.

    A record without a parseable ``call_id`` or ``started_at`` is invalid: ``problem`` names the field
    and ``record`` retains the raw record. Both columns are null for valid records.
    """
    record = F.col("record")
    typed_records = explode_cdr_records(pages).select(
        *VERSION_COLUMNS,
        "record",
        parse_integer(record["call_id"], "bigint", signs="-").alias("call_id"),
        parse_iso_timestamp(record["started_at"]).alias("started_at"),
        parse_integer(record["device_id"], "bigint", signs="-").alias("device_id"),
        record["caller"].alias("caller"),
        record["callee"].alias("callee"),
        parse_integer(record["sip_code"], "int", signs="-").alias("sip_code"),
        parse_integer(record["duration_s"], "int", signs="-").alias("duration_s"),
        parse_decimal_amount(record["charge"]).alias("charge"),
    )
    invalid_field = F.when(F.isnull("call_id"), "call_id").when(
        F.isnull("started_at"), "started_at"
    )
    return typed_records.withColumns(
        {"problem": invalid_field, "record": F.when(invalid_field.isNotNull(), record)}
    )


def get_latest_versions(calls: DataFrame) -> DataFrame:
    """Deduplicate calls, taking all fields from the most recently fetched version and summing ``times_seen``.

    The output is also valid input, so a stored archive can be merged incrementally with new records.
    """
    latest = F.max_by(F.struct(*FIELDS, *VERSION_COLUMNS), F.struct(*VERSION_COLUMNS))
    merged = calls.groupBy("call_id").agg(
        latest.alias("latest"), F.sum("times_seen").alias("times_seen")
    )
    return merged.select("call_id", "latest.*", "times_seen")
