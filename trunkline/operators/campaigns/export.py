"""Select the runs to export and format their pages as CSV: cleaned, but not typed or deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trunkline.functions.csv_text import CRLF, csv_line, join_lines
from trunkline.operators.campaigns.pages import PAGE_KEY, page_tables, session_expired
from trunkline.operators.campaigns.rows import is_campaign
from trunkline.operators.paging import (
    page_block,
    filter_to_last_page,
    join_unique_pages,
)

# The header that downstream consumers of the exported files expect.
CSV_COLUMNS = [
    "id_campanha",
    "tipo",
    "nome",
    "centro_custo",
    "cliente",
    "registro",
    "arquivo",
    "envios",
    "blacklist",
    "erros",
    "valor",
    "status",
]
CSV_HEADER = ",".join(CSV_COLUMNS) + CRLF
DAY_KEY = ["account", "export_day"]


def summarize_export_runs(pages: DataFrame) -> DataFrame:
    """Return one row per run, with ``failure`` set if any of its pages had a failed fetch or expired session."""
    failure = F.when(F.isnull("body"), "fetch_failed").when(
        session_expired(), "session_expired"
    )
    return pages.groupBy(
        "run_id", "account", F.to_date("first_day").alias("export_day")
    ).agg(
        F.max(failure).alias("failure"),
        F.max("fetch_error").alias("fetch_error"),
        F.max("page_no").alias("final_page"),
    )


def daily_files(runs: DataFrame) -> DataFrame:
    """Return the latest successful run per account and day, with its output file name and path."""
    daily_runs = runs.groupBy(*DAY_KEY).agg(
        F.expr("max(run_id) FILTER (WHERE failure IS NULL) AS run_id"),
        F.max("final_page").alias("final_page"),
        F.count("failure").alias("failed_runs"),
    )
    file_name = F.format_string(
        "historico_%s.csv", F.date_format("export_day", "yyyyMMdd")
    )
    path = F.format_string("account=%s/%s", F.url_encode("account"), file_name)
    return daily_runs.withColumns({"file_name": file_name, "file": path})


def csv_blocks(pages: DataFrame, files: DataFrame) -> DataFrame:
    """Build one CSV block per page of the runs in ``files``, with its target ``file``, for ``write_files``.

    Rows are padded or truncated to the header's twelve fields.
    """

    def format_row(cells: Column) -> Column:
        return csv_line(F.slice(F.array_append(cells, ""), 1, len(CSV_COLUMNS)))

    selected_runs = files.select("run_id", "file", "final_page")
    export_pages = filter_to_last_page(
        pages.select(PAGE_KEY).distinct(), selected_runs, "run_id", "final_page"
    )
    return (
        page_tables(join_unique_pages(pages, export_pages, PAGE_KEY))
        .withColumn("rows", F.filter("rows", is_campaign))
        .select(
            "file",
            page_block().alias("segment"),
            "page_no",
            join_lines(F.transform("rows", format_row)).alias("text"),
            F.size("rows").alias("records"),
        )
    )
