"""Check that each job with a SQL equivalent returns the same result as that query in DuckDB."""

import pytest

from tests.support import assert_same_rows, run_sql
from tillwire.cli import JOBS
from tillwire.operators import frames
from tillwire.plans import (
    deliveries_sql,
    examples_sql,
    labelling_sql,
    model_selection_sql,
    model_store_sql,
    runs_sql,
    series_sql,
    weekly_sql,
)
from tillwire.streaming import results_sql

SQL_MODULES = (
    deliveries_sql,
    examples_sql,
    labelling_sql,
    model_selection_sql,
    model_store_sql,
    results_sql,
    runs_sql,
    series_sql,
    weekly_sql,
)
SQL_BY_JOB = {
    name: getattr(module, name.upper())
    for module in SQL_MODULES
    for name in JOBS
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, tables, name):
    columns, expected = run_sql(tables, SQL_BY_JOB[name])
    result_df = JOBS[name](spark, tables)
    assert result_df.columns == columns
    assert expected
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize(
    "name", ["weekly_model_forecast", "label_codes_and_weights", "stream_stale_models"]
)
def test_lookups_too_large_to_broadcast_give_the_same_result(
    spark, awkward, monkeypatch, conf, name
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    conf("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_same_rows(
        JOBS[name](spark, awkward).collect(), run_sql(awkward, SQL_BY_JOB[name])[1]
    )
