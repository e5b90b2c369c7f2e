import pyarrow.parquet as pq
import pytest

from tillwire import cli
from tillwire.llm import jobs

JOBS = cli.discover_jobs(jobs)


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_rows_for_empty_tables(spark, small_sample, tmp_path, name):
    for table in jobs.TABLES:
        schema = pq.read_schema(f"{small_sample}/{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    assert JOBS[name](spark, tmp_path).collect() == []


def test_cli_runs_job_and_writes_result(spark, small_sample, tmp_path):
    argv = [
        "remove_repeated_passages",
        f"--data={small_sample}",
        f"--output={tmp_path}",
        "--window=8",
    ]
    cli.main(argv, JOBS, jobs.TABLES)
    expected_df = jobs.remove_repeated_passages(spark, small_sample, window=8)
    assert sorted(spark.read.parquet(str(tmp_path / "result")).collect()) == sorted(
        expected_df.collect()
    )
