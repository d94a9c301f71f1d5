"""Read zipped CSV, for which Spark has no built-in codec."""

import zipfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trunkline.filesystem import resolve_arrow_filesystem

_BLOCK_BYTES = 1 << 23


def read_zipped_csv(
    spark: SparkSession, input_dir: str, schema: StructType
) -> DataFrame:
    """Read all zip archives under ``input_dir`` using ``schema``. Archives are streamed; empty fields become null."""
    arrow_schema = to_arrow_schema(schema)

    def read_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = (
            csv.ReadOptions(use_threads=False, block_size=_BLOCK_BYTES),
            csv.ParseOptions(newlines_in_values=True),
            csv.ConvertOptions(
                column_types=arrow_schema,
                include_columns=arrow_schema.names,
                null_values=[""],
                strings_can_be_null=True,
            ),
        )
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            fs, path = resolve_arrow_filesystem(uri)
            with fs.open_input_file(path) as source, zipfile.ZipFile(source) as archive:
                for member in archive.infolist():
                    if member.file_size:
                        with archive.open(member) as csv_file:
                            yield from csv.open_csv(csv_file, *options)

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.zip", recursiveFileLookup=True
    )
    return (
        reader.load(input_dir)
        .select("path")
        .mapInArrow(read_archives, schema.toNullable())
    )
