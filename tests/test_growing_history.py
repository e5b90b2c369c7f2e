"""Task count scales with the store-level history so that task size stays bounded."""

import math
import re
from pathlib import Path

import pytest

from tests.support import assert_same_rows, day, add_row_ids, write_tables
from tillwire import session
from tillwire.cli import JOBS
from tillwire.operators import arima, series, weekly_model
from tillwire.sources.storage import estimate_input_bytes
from tillwire.sources.tables import read_table

NUM_TASKS = 7
NUM_INPUT_SPLITS = 19


@pytest.fixture
def stores(tmp_path) -> str:
    history = [
        (day(t), store, "TEA", float(t * store % 11), t % 3)
        for store in range(1, 41)
        for t in range(24)
    ]
    horizon = [(day(24), store, "TEA", 1) for store in range(1, 41)]
    tables = dict(
        sales_history=add_row_ids(history),
        sales_horizon=add_row_ids(horizon),
        saved_models=[],
    )
    return write_tables(tmp_path / "in 100%", **tables)


@pytest.fixture
def default_splits(spark, conf) -> None:
    """Unset the session's split size and restore the original setting after the test."""
    conf(session.SPLIT_SETTING, session.SPLIT_BYTES)
    spark.conf.unset(session.SPLIT_SETTING)


def force_task_count(monkeypatch, data_dir: str) -> None:
    """Patch the bytes per task so the history needs ``NUM_TASKS`` tasks."""
    size_bytes = Path(data_dir, "sales_history.parquet").stat().st_size
    monkeypatch.setattr(
        series, "STORED_BYTES_PER_TASK", math.ceil(size_bytes / NUM_TASKS)
    )


def patch_fit_to_explain_input(monkeypatch, operator) -> None:
    original_fit = operator.fit

    def explain_and_fit(split_df, *args):
        split_df.explain()
        return original_fit(split_df, *args)

    monkeypatch.setattr(operator, "fit", explain_and_fit)


def assert_bounded_tasks(plan: str) -> None:
    """Assert that the history scan has no map-side aggregation and the next two shuffles scale with input size."""
    downstream = plan[
        : re.search(r"FileScan parquet \[[^\]]*\bsales#", plan).start()
    ].splitlines()[::-1]
    shuffles = [line for line in downstream if "Exchange hashpartitioning" in line][:2]
    assert not any(
        "Aggregate" in line for line in downstream[: downstream.index(shuffles[0])]
    )
    assert ["date#" in line for line in shuffles] == [True, False]
    for line in shuffles:
        assert (
            "REPARTITION_BY_NUM" in line
            and int(re.search(r", (\d+)\), REPARTITION", line)[1]) >= NUM_TASKS
        )


def collect_rows_and_task_counts(
    spark, job_name: str, data_dir: str
) -> tuple[list, set[int]]:
    """Run a job and return its rows and the distinct task counts of its stages."""
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    rows = JOBS[job_name](spark, data_dir).collect()
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return rows, {stage.numTasks for stage in stages if stage}


def test_estimated_input_bytes_match_source_file_size(spark, stores):
    path = Path(stores, "sales_history.parquet")
    assert (
        estimate_input_bytes(spark.read.parquet(str(path)).filter("id > 3"))
        == path.stat().st_size
    )
    assert estimate_input_bytes(spark.range(3)) == 0


def test_larger_history_uses_more_tasks_with_same_forecasts(
    spark, stores, tmp_path, monkeypatch
):
    def run_forecast(output_name: str) -> list:
        return JOBS["forecast_store_families"](
            spark, stores, tmp_path / output_name
        ).collect()

    expected = run_forecast("few")
    force_task_count(monkeypatch, stores)
    assert_same_rows(run_forecast("many"), expected)
    assert len(list((tmp_path / "many" / "models").glob("*.parquet"))) == NUM_TASKS


@pytest.mark.parametrize(
    "name",
    [
        "choose_differencing",
        "fill_calendar",
        "forecast_coverage",
        "holdout_split",
        "compare_store_and_family_models",
        "weekly_model_summary",
        "standardize_series",
        "track_saved_model_errors",
        "compare_zero_day_handling",
        "dickey_fuller_by_store",
    ],
)
def test_store_rows_are_aggregated_and_sorted_in_bounded_tasks(
    spark, stores, monkeypatch, capsys, name
):
    force_task_count(monkeypatch, stores)
    JOBS[name](spark, stores).explain()
    assert_bounded_tasks(capsys.readouterr().out)


def test_fixed_order_models_are_fitted_in_bounded_tasks(
    spark, stores, monkeypatch, capsys
):
    force_task_count(monkeypatch, stores)
    patch_fit_to_explain_input(monkeypatch, arima)
    JOBS["fit_fixed_order_models"](spark, stores)
    assert_bounded_tasks(capsys.readouterr().out)


def test_model_store_is_refreshed_in_bounded_tasks(spark, stores, monkeypatch, capsys):
    force_task_count(monkeypatch, stores)
    patch_fit_to_explain_input(monkeypatch, weekly_model)
    JOBS["refresh_model_store"](spark, stores)
    assert_bounded_tasks(capsys.readouterr().out)


@pytest.mark.parametrize(
    ("keys", "partitions", "own_limit", "expected"),
    [
        (series.STORE_FAMILY, 201, None, str(16 << 20)),
        (series.STORE_FAMILY, 201, "64m", "64m"),
        (series.STORE_FAMILY, 200, None, None),
        (series.FAMILY, 201, None, None),
    ],
)
def test_split_size_shrinks_only_for_large_store_shuffles_unless_configured(
    spark, stores, default_splits, conf, keys, partitions, own_limit, expected
):
    conf(session.SHUFFLE_PARTITIONS, partitions)
    if own_limit:
        conf(session.SPLIT_SETTING, own_limit)
    series.daily_totals(read_table(spark, stores, "sales_history"), keys)
    assert spark.conf.get(session.SPLIT_SETTING, None) == expected


@pytest.mark.parametrize(
    "name",
    [
        "fit_fixed_order_models",
        "weekly_model_summary",
        "track_saved_model_errors",
        "dickey_fuller_by_store",
        "refresh_model_store",
    ],
)
def test_large_shuffle_uses_small_input_splits_with_same_result(
    spark, tmp_path, default_splits, monkeypatch, name
):
    history = [
        (day(t), store, "TEA", 1.0 + t * t * store % 11, t % 3)
        for store in range(1, 9)
        for t in range(80)
    ]
    models = [
        (store, store, "TEA", day(20 * store), 0, 1, 0.1, [0.5], [], [], [])
        for store in range(1, 5)
    ]
    data_dir = write_tables(
        tmp_path, sales_history=add_row_ids(history), saved_models=models
    )
    size_bytes = Path(data_dir, "sales_history.parquet").stat().st_size
    force_task_count(monkeypatch, data_dir)
    monkeypatch.setattr(
        session, "SPLIT_BYTES", math.ceil(size_bytes / NUM_INPUT_SPLITS)
    )
    expected, baseline_task_counts = collect_rows_and_task_counts(spark, name, data_dir)
    monkeypatch.setattr(session, "UNBUFFERED_PARTITIONS", NUM_TASKS - 1)
    rows, task_counts = collect_rows_and_task_counts(spark, name, data_dir)
    assert NUM_INPUT_SPLITS in task_counts - baseline_task_counts
    assert expected
    assert_same_rows(rows, expected)
