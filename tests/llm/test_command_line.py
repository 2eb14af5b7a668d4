"""Tests for running a corpus job by name from the CLI. The input page is synthetic."""

from shelfwise.llm.__main__ import main
from tests.llm.corpus import table


def test_cli_passes_job_parameters_and_writes_result(spark, tmp_path, output):
    pages = table(
        spark, [(1, "http://a.test/", "<p>")], "page_id bigint, url string, html string"
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    main(["archived_pages", str(tmp_path), output, f"output={tmp_path}/archives"])
    assert [row.payload_bytes for row in spark.read.parquet(output).collect()] == [3]
    assert len(list(tmp_path.glob("archives/*.warc.gz"))) == 1
