"""Writes small input tables, and compares results with DuckDB's."""

from collections.abc import Iterable, Iterator
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trunkline.sources.tables import SCHEMAS


def build_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Rows under a table's schema; columns that a row leaves out are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def append_rows(data_dir: str, **tables: Iterable[dict]) -> str:
    """Add one file to each named table, as when new data arrives."""
    for name, rows in tables.items():
        folder = Path(data_dir, f"{name}.parquet")
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            build_arrow_table(name, rows),
            folder / f"part-{len(list(folder.iterdir()))}.parquet",
        )
    return data_dir


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """The result of DuckDB SQL over the tables in a folder."""
    with duckdb.connect() as database:
        for table in Path(data_dir).glob("*.parquet"):
            database.read_parquet(
                str(table / "*.parquet" if table.is_dir() else table)
            ).create_view(table.stem)
        return database.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """The rows as sorted tuples, nulls first, with doubles cut to twelve digits."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = [
        tuple(
            float(f"{value:.12g}") + 0 if isinstance(value, float) else value
            for value in row.values()
        )
        for row in (table.select(columns) if columns else table).to_pylist()
    ]
    return sorted(
        rows,
        key=lambda row: [
            (v is not None, repr(v) if isinstance(v, list) else v) for v in row
        ],
    )


def assert_matches_sql(result: DataFrame, data_dir: str | Path, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert result.columns == expected.column_names
    assert to_sorted_rows(result) == to_sorted_rows(
        expected
    ), f"on the tables in {data_dir}"


def snapshot_files(
    folder: str | Path, pattern: str = "*"
) -> dict[str, tuple[int, int]]:
    """Each file's relative path with its inode and time of change, which tell whether it was rewritten."""
    paths = (path for path in Path(folder).rglob(pattern) if path.is_file())
    return {
        str(path.relative_to(folder)): (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in paths
    }


def get_physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def get_shuffle_row_counts(result: DataFrame, column: str) -> list[int]:
    """Runs ``result`` and tells how many rows each shuffle that carries ``column`` moved, the earliest first."""

    def below(node) -> Iterator[int]:
        if node.nodeName().endswith("QueryStage"):
            node = node.plan()
        for place in range(node.children().size()):
            yield from below(node.children().apply(place))
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            yield node.metrics().apply("shuffleRecordsWritten").value()

    result.collect()
    plan = result._jdf.queryExecution().executedPlan()
    return list(
        below(plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan)
    )
