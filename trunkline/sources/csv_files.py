"""CSV readers that preserve record order, field count and empty fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trunkline.functions.csv_text import parse_csv_line
from trunkline.operators.campaigns.export import CSV_COLUMNS
from trunkline.operators.campaigns.rows import CELL_NAMES, ROW_KEY
from trunkline.operators.frames import union_all
from trunkline.operators.ordered import in_order
from trunkline.workspace import checkpoint

# Quotes are escaped by doubling, and a backslash is an ordinary character.
_CSV_OPTIONS = {"escape": '"', "encoding": "UTF-8"}


def _with_line_numbers(records: DataFrame, in_splits: bool) -> DataFrame:
    """Add ``source_file`` and a 1-based ``line_no`` to a file scan. Set ``in_splits`` if files may span splits."""
    indexed = records.selectExpr(
        "*",
        "_metadata.file_path AS source_file",
        "_metadata.file_block_start",
        "monotonically_increasing_id() place",
    )
    if in_splits:
        indexed = in_order(
            indexed,
            ["source_file"],
            ["place"],
            F.col("file_block_start"),
            totals={"before": "1"},
        )
        line_no = F.col("before") + 1
    else:
        line_no = F.row_number().over(
            Window.partitionBy("source_file").orderBy("place")
        )
    return indexed.select(
        "source_file", line_no.cast("bigint").alias("line_no"), *records.columns
    )


def file_number_expr(path: str) -> str:
    """Return SQL that extracts the last number in a file name (e.g. its run, poll or date), or null if there is none."""
    return (
        f"try_cast(regexp_extract({path}, '((?:(?<=_)-)?[0-9]+)[^/0-9]*$') AS bigint)"
    )


def read_numbered_csv(
    spark: SparkSession,
    folder: str,
    schema: str,
    file_filter: Column | str = "true",
    **options: str | bool,
) -> DataFrame:
    """Read CSV files with headers, adding ``file_name`` and a 1-based ``line_no``.

    Empty text fields become empty strings. ``file_filter`` selects files by their ``_metadata``. Large files
    are read in multiple splits, unless the ``multiLine`` option is set to allow line breaks in fields.
    """
    records = (
        spark.read.schema(schema)
        .options(header=True, **_CSV_OPTIONS, **options)
        .csv(folder)
        .filter(file_filter)
    )
    numbered = _with_line_numbers(
        records, in_splits=not options.get("multiLine")
    ).fillna("")
    return numbered.select(
        F.substring_index("source_file", "/", -1).alias("file_name"),
        "line_no",
        *records.columns,
    )


def read_campaign_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read and number headerless records of ``run_id``, ``page_no``, ``row_no`` and any number of ``cells``.

    Spark does not distinguish empty fields from missing ones, but a missing status means a finished
    campaign. Records with an unexpected field count are therefore re-parsed from the corrupt record column.
    Raises ``ValueError`` if a file has a different layout.
    """
    cell_columns = [f"cell_{index}" for index in range(len(CELL_NAMES))]
    schema = ", ".join(
        [
            "run_id bigint, page_no int, row_no int",
            *(f"{name} string" for name in [*cell_columns, "raw"]),
        ]
    )
    reader = spark.read.schema(schema).options(
        multiLine=True, columnNameOfCorruptRecord="raw", **_CSV_OPTIONS
    )
    reparsed_cells = F.slice(
        parse_csv_line(F.col("raw")), len(ROW_KEY) + 1, F.length("raw") + 1
    )
    cells = F.coalesce(
        reparsed_cells,
        F.array(*(F.expr(f"coalesce({name}, '')") for name in cell_columns)),
    )
    records = checkpoint(
        _with_line_numbers(reader.csv(folder), in_splits=False)
        .withColumn("cells", cells)
        .drop(*cell_columns, "raw")
    )
    if invalid_row := records.filter(
        " OR ".join(f"{name} IS NULL" for name in ROW_KEY)
    ).first():
        raise ValueError(
            f"record {invalid_row.line_no} of {invalid_row.source_file} does not start with {', '.join(ROW_KEY)}"
        )
    return records


def read_campaign_exports(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read exported files or folders as rows of ``cells``, with ``source_file`` and ``line_no``.

    ``path_no`` is the index in ``paths`` that a file came from. Exported cells contain no line breaks, so
    large files are read in multiple splits. Raises ``ValueError`` if a file has an unexpected header.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    lines = union_all(
        _with_line_numbers(reader.text(path), in_splits=True).withColumn(
            "path_no", F.lit(path_no)
        )
        for path_no, path in enumerate(paths)
    )
    text = F.ltrim(F.col("value"), F.lit("\N{BYTE ORDER MARK}"))
    records = checkpoint(
        lines.withColumns(
            {"cells": parse_csv_line(text), "line_no": F.col("line_no") - 1}
        ).drop("value")
    )
    if invalid_header := records.filter(
        (F.col("line_no") == 0) & (F.col("cells") != F.lit(CSV_COLUMNS))
    ).first():
        raise ValueError(
            f"{invalid_header.source_file} does not have the header {','.join(CSV_COLUMNS)}"
        )
    return records.filter("line_no > 0 AND cells <> array('')")
