"""Tests for the store and file sinks under failures, task retries and concurrent writers."""

import zipfile
import zlib
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import snapshot_files, to_sorted_rows
from trunkline.sinks.files import _combine_crcs, partition_by_segment, write_files
from trunkline.sinks.store import Store, Table
from trunkline.sources.csv_files import read_numbered_csv

NOTES = Table("notes", "id int, noted date", day_of="noted")
MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(list(rows), NOTES.schema)


@pytest.fixture
def store(spark, output, notes):
    store = Store(spark, output)
    store.append(NOTES, notes((1, MONDAY), (2, TUESDAY), (3, None)))
    store.commit()
    return store


def test_uncommitted_changes_are_invisible_to_other_readers(spark, store, notes):
    store.upsert(NOTES, notes((1, TUESDAY)), ["id"], days={"2026-03-02", "2026-03-03"})
    assert to_sorted_rows(Store(spark, store.uri).read(NOTES)) == [
        (1, MONDAY),
        (2, TUESDAY),
        (3, None),
    ]
    store.commit()
    assert to_sorted_rows(Store(spark, store.uri).read(NOTES)) == [
        (1, TUESDAY),
        (2, TUESDAY),
        (3, None),
    ]
    assert store.days(NOTES) == {"2026-03-03", "undated"}
    assert [path.rpartition("/")[2] for path in store.superseded()] == [
        "day=2026-03-02",
        "day=2026-03-03",
    ]


def test_append_new_is_idempotent(store, notes):
    for expected in ([(4, MONDAY)], []):
        assert (
            to_sorted_rows(
                store.append_new(NOTES, notes((3, None), (4, MONDAY)), ["id"])
            )
            == expected
        )


def test_compaction_merges_partition_into_one_file(store, notes):
    store.append(NOTES, notes((4, MONDAY)))
    store.compact(NOTES, ["2026-03-02"])
    assert len(store.read(NOTES, ["2026-03-02"]).inputFiles()) == 1
    assert to_sorted_rows(store.read(NOTES), "id") == [(1,), (2,), (3,), (4,)]


def test_conflicting_commit_is_rejected(spark, store):
    concurrent_store = Store(spark, store.uri)
    store.commit()
    with pytest.raises(FileExistsError):
        concurrent_store.commit()


@pytest.fixture
def blocks(spark):
    """Return a factory for 30,000 numbered lines in many segments, split evenly across three files."""
    lines_df = spark.range(30_000).selectExpr(
        "id", "id div 1000 AS segment", "id || ',é\\n' AS text", "1 AS records"
    )
    return lambda suffix: partition_by_segment(
        lines_df.withColumn("file", F.expr(f"'sub/' || id % 3 || '{suffix}'")), "id"
    )


EXPECTED_TEXT = "id,mark\n" + "".join(f"{number},é\n" for number in range(1, 30_000, 3))


def test_independently_compressed_segments_form_valid_zip(blocks, output):
    written_df = write_files(blocks(".zip"), output, header="id,mark\n", zipped=True)
    assert to_sorted_rows(written_df) == [
        (f"sub/{number}.zip", 10_000) for number in range(3)
    ]
    assert sorted(snapshot_files(output)) == ["sub/0.zip", "sub/1.zip", "sub/2.zip"]
    with zipfile.ZipFile(Path(output, "sub/1.zip")) as archive:
        assert archive.getinfo("1.csv").compress_type == zipfile.ZIP_DEFLATED
        assert archive.read("1.csv").decode() == EXPECTED_TEXT


def test_combines_crcs_without_scanning_data():
    chunks = [b"head", b"", bytes(range(256)) * 999, b"x"]
    assert _combine_crcs(
        [{"crc": zlib.crc32(chunk), "size": len(chunk)} for chunk in chunks]
    ) == zlib.crc32(b"".join(chunks))
    # The CRC-32 shift has a period of 2**32 - 1 bytes, so this 4 PB segment leaves the checksum unchanged.
    assert (
        _combine_crcs([{"crc": 77, "size": 1}, {"crc": 0, "size": (2**32 - 1) * 10**6}])
        == 77
    )


def test_line_numbers_are_continuous_across_file_splits(spark, blocks, output):
    write_files(blocks(".csv"), output, header="id,mark\n")
    assert Path(output, "sub/1.csv").read_text("utf-8") == EXPECTED_TEXT
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    records_df = read_numbered_csv(
        small_split_session, f"{output}/sub", "id long, mark string"
    )
    assert to_sorted_rows(records_df, "id", "line_no") == [
        (number, number // 3 + 1) for number in range(30_000)
    ]


def test_task_retries_do_not_duplicate_output(blocks, output):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("executor lost")

    lines_df = blocks(".csv")
    write_files(
        lines_df.mapInArrow(fail_first_attempt, lines_df.schema),
        output,
        header="id,mark\n",
    )
    assert (
        len(snapshot_files(output)) == 3
        and Path(output, "sub/1.csv").read_text("utf-8") == EXPECTED_TEXT
    )


def test_failed_write_leaves_no_output_files(blocks, output):
    failing_df = blocks(".csv").withColumn(
        "text", F.expr("if(id = 29999, raise_error('disk gone'), text)")
    )
    with pytest.raises(PySparkException, match="disk gone"):
        write_files(failing_df, output)
    assert not snapshot_files(output, "*.csv")
