"""Tests for query plan properties that matter at scale, and for each job's handling of empty input."""

import re
from types import SimpleNamespace

import pytest

from tests.support import day, add_row_ids, write_tables
from tillwire.cli import JOBS
from tillwire.plans import forecasting
from tillwire.session import task_count
from tillwire.sources.schemas import TABLE_SCHEMAS
from tillwire.sources.tables import read_table

# Maximum number of shuffles allowed per job.
EXPECTED_SHUFFLES = {
    "predicted_classes": 0,
    "combine_article_text": 0,
    "builtin_rule_labels": 0,
    "article_polarity": 0,
    "training_texts": 0,
    "swap_words": 0,
    "insert_finance_term": 0,
    "shuffle_examples": 1,
    "period_totals": 1,
    "approx_sales_profile": 1,
    "run_scores": 1,
    "confusion_matrices": 1,
    "cross_entropy_by_run": 1,
    "early_stopping_epochs": 2,
    "fill_calendar": 2,
    "holdout_split": 2,
    "weekly_model_summary": 2,
    "rolling_backtest": 2,
    "residual_diagnostics": 2,
    "dickey_fuller_by_store": 2,
    "choose_differencing": 2,
}

JOBS_REQUIRING_ROWS = ("forecast_one_family", "one_family_report", "balance_news")


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_job_scans_once_and_stays_distributed_in_the_jvm(
    spark, sample, capsys, conf, name
):
    conf("spark.sql.files.maxPartitionBytes", 10_000)
    plan = get_query_plan(JOBS[name](spark, sample), capsys)
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") <= EXPECTED_SHUFFLES[name]
    assert not re.search(
        "Python|InArrow|InPandas|SinglePartition|Cartesian|NestedLoop", plan
    )


def test_each_series_is_fitted_once_without_extra_shuffle(spark, sample, capsys):
    plan = get_query_plan(
        JOBS["search_model_orders"](spark, sample).where("aic < 0"), capsys
    )
    assert (plan.count("series_kernel("), plan.count("Exchange")) == (1, 2)
    assert "partial_sum" in plan and "IsNotNull(family)" in plan


def test_store_and_family_models_share_one_scan_of_each_table(spark, sample, capsys):
    assert (
        get_query_plan(
            JOBS["compare_store_and_family_models"](spark, sample), capsys
        ).count("FileScan")
        == 2
    )


@pytest.mark.parametrize(
    "name",
    [
        "forecast_all_families",
        "forecast_all_families_unscaled",
        "forecast_all_families_refit",
        "forecast_store_families",
        "forecast_by_period",
        "backtest_all_families",
        "cached_model_leaderboard",
    ],
)
def test_forecasting_job_reads_history_once(spark, tmp_path, monkeypatch, name):
    sales = add_row_ids((day(t), 1, "TEA", 5.0, 0) for t in range(40))
    data_dir = write_tables(tmp_path, sales_history=sales, sales_horizon=[])
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_and_count(*args):
        df = read_table(*args)
        return df.mapInArrow(count_rows, df.schema)

    monkeypatch.setattr(forecasting, "read_table", read_and_count)
    JOBS[name](spark, data_dir).collect()
    assert rows_read.value == len(sales)


def test_label_filter_does_not_duplicate_text_processing(spark, sample, capsys):
    high_confidence_df = JOBS["builtin_rule_labels"](spark, sample).where(
        "confidence_score > 0.5"
    )
    plan = get_query_plan(high_confidence_df, capsys)
    assert (plan.count("lower("), plan.count("split(")) == (1, 1)


@pytest.mark.parametrize(
    ("master", "configured", "expected"),
    [
        ("local[8]", None, 8),
        ("local[8]", "2", 8),
        ("local[8]", "32", 32),
        ("yarn", None, 200),
    ],
)
def test_task_count_is_at_least_core_count(master, configured, expected):
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, defaultParallelism=8),
        conf=SimpleNamespace(get=lambda key, default="200": configured or default),
    )
    assert task_count(session) == expected


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_is_handled(spark, tmp_path, name):
    data_dir = write_tables(tmp_path, **{table: [] for table in TABLE_SCHEMAS})
    if name in JOBS_REQUIRING_ROWS:
        with pytest.raises(ValueError):
            JOBS[name](spark, data_dir)
    else:
        assert len(JOBS[name](spark, data_dir).collect()) <= 10
