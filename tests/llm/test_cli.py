"""Test the command-line interface for the training-data jobs."""

from orderloom.llm.__main__ import main
from tests.helpers import read_parquet_rows


def test_job_writes_one_row_per_input_row(spark, corpus_dir, tmp_path):
    output_path = str(tmp_path / "articles")
    main(["html_extraction", corpus_dir, output_path])
    assert spark.read.parquet(output_path).count() == len(
        read_parquet_rows(corpus_dir, "pages")
    )
