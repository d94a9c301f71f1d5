from trunkline import cli
from trunkline.llm import jobs


def test_cli_exposes_all_corpus_jobs(spark, sample_tables, output):
    assert (
        len(cli.discover_jobs([jobs])) == 10
        and not cli.discover_jobs([jobs]).keys() & cli.discover_jobs().keys()
    )
    cli.main(
        [
            "nearest_embeddings",
            sample_tables,
            "--k",
            "2",
            "--query-every",
            "100",
            "--save",
            output,
        ],
        [jobs],
    )
    assert spark.read.parquet(output).count() == 10
