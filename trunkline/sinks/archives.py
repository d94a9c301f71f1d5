"""Export call records as zipped CSV."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trunkline.filesystem import HadoopDirectory
from trunkline.functions.csv_text import CRLF, format_table_row
from trunkline.sinks.files import write_files


def cdr_zip_export(
    calls_df: DataFrame, output: str, name: str, *, single_archive: bool = False
) -> str:
    """Write ``name*.zip`` archives to the new directory ``output/name`` and return its URI.

    Each partition is written as a separate archive, without shuffling the rows. With ``single_archive``,
    partitions are still compressed in parallel, then concatenated in partition order. The directory
    is published atomically, and an existing export is left unchanged. Empty input produces one
    archive containing an empty file.
    """
    spark = calls_df.sparkSession
    output_dir = HadoopDirectory(spark, output)
    if not output_dir.exists(name):
        partition_id = F.spark_partition_id()
        suffix = (
            F.lit("")
            if single_archive
            else F.concat(F.lit("_"), F.lpad(partition_id.cast("string"), 7, "0"))
        )
        blocks_df = calls_df.select(
            F.concat(F.lit(name), suffix, F.lit(".zip")).alias("file"),
            partition_id.alias("segment"),
            format_table_row(calls_df).alias("text"),
            F.lit(1).alias("records"),
        )
        with output_dir.scratch() as temp_dir:
            temp_uri = f"{output_dir.uri}/{temp_dir}/{name}"
            if write_files(
                blocks_df,
                temp_uri,
                header=",".join(calls_df.columns) + CRLF,
                zipped=True,
            ).isEmpty():
                write_files(
                    spark.createDataFrame(
                        [(f"{name}.zip", 0, "", 0)], blocks_df.schema
                    ),
                    temp_uri,
                    zipped=True,
                )
            output_dir.publish(f"{temp_dir}/{name}", name)
    return f"{output_dir.uri}/{name}"
