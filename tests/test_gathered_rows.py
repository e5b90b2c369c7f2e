"""Store rows are shuffled once, unless they would crowd a task, and sum to the same days either way."""

import math
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, day, add_row_ids, run_sql, write_tables
from tillwire import session
from tillwire.cli import JOBS
from tillwire.operators import series
from tillwire.operators.series import STORE_FAMILY
from tillwire.plans import weekly_sql
from tillwire.sources.tables import read_table

NUM_TASKS = 6
NUM_STORES = 900

# Shuffle count per job, including shuffles of its other input tables.
EXPECTED_SHUFFLES = {
    "forecast_from_saved_models": 4,
    "compare_zero_day_handling": 1,
    "rolling_backtest": 1,
}


def make_history_rows(copies: int = 1) -> list[tuple]:
    return [
        (day(t), store, "TEA", float(t * store % 11), t % 3)
        for store in range(NUM_STORES)
        for t in range(16)
    ] * copies


def write_history(directory: Path, monkeypatch, rows: list[tuple]) -> str:
    """Write the input tables and patch the bytes per task so the history needs ``NUM_TASKS`` tasks."""
    data_dir = write_tables(
        directory, sales_history=add_row_ids(rows), sales_horizon=[], saved_models=[]
    )
    size_bytes = Path(data_dir, "sales_history.parquet").stat().st_size
    monkeypatch.setattr(
        series, "STORED_BYTES_PER_TASK", math.ceil(size_bytes / NUM_TASKS)
    )
    return data_dir


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_unskewed_history_is_repartitioned_once_by_input_size(
    spark, tmp_path, monkeypatch, capsys, name
):
    plan = get_query_plan(
        JOBS[name](spark, write_history(tmp_path, monkeypatch, make_history_rows())),
        capsys,
    )
    repartitions = re.findall(
        r"hashpartitioning\((.*)\), REPARTITION_BY_NUM", re.sub(r"#\d+L?", "", plan)
    )
    assert repartitions == [f"store_nbr, family, {NUM_TASKS}"]
    assert plan.count("Exchange hashpartitioning") == EXPECTED_SHUFFLES[name]


def test_colocated_rows_are_buffered_only_by_one_sort(
    spark, tmp_path, monkeypatch, capsys
):
    history_df = read_table(
        spark,
        write_history(tmp_path, monkeypatch, make_history_rows()),
        "sales_history",
    )
    plan = get_query_plan(
        series.split_history(history_df, STORE_FAMILY, gather=True), capsys
    )
    assert re.findall(r"Aggregate|Sort|Exchange|FileScan", plan) == [
        "Sort",
        "Exchange",
        "FileScan",
    ]
    assert re.search(r"Sort .*\n.*Exchange", plan)


@pytest.mark.parametrize(
    ("copies", "bookings"),
    [(1, 0), (1, 4000), (3, 0)],
    ids=["even", "one large series", "every row thrice"],
)
def test_partition_row_count_is_bounded_by_day_count(
    spark, tmp_path, monkeypatch, copies, bookings
):
    rows = make_history_rows(copies) + [
        (day(n % 16), 1, "TEA", 0.1, 1) for n in range(bookings)
    ]
    history_df = read_table(
        spark, write_history(tmp_path, monkeypatch, rows), "sales_history"
    )
    colocated_df = series.colocate_series_rows(history_df, STORE_FAMILY)
    partition_sizes = dict(
        colocated_df.groupBy(F.spark_partition_id()).count().collect()
    )
    assert len(partition_sizes) == NUM_TASKS
    assert max(partition_sizes.values()) <= 1.2 * len(make_history_rows()) / NUM_TASKS
    totals_df = series.gathered_totals(colocated_df, STORE_FAMILY)
    assert sorted(totals_df.collect()) == sorted(
        series.daily_totals(history_df, STORE_FAMILY).collect()
    )


def test_colocating_into_many_partitions_uses_small_input_splits(
    spark, tmp_path, monkeypatch, conf
):
    conf(session.SPLIT_SETTING, session.SPLIT_BYTES)
    spark.conf.unset(session.SPLIT_SETTING)
    monkeypatch.setattr(session, "UNBUFFERED_PARTITIONS", NUM_TASKS - 1)
    history_df = read_table(
        spark,
        write_history(tmp_path, monkeypatch, make_history_rows()),
        "sales_history",
    )
    series.colocate_series_rows(history_df, STORE_FAMILY)
    assert spark.conf.get(session.SPLIT_SETTING, None) == str(session.SPLIT_BYTES)


@pytest.mark.parametrize("limit", [0, math.inf], ids=["summed first", "shuffled once"])
def test_edge_case_rows_match_daily_totals_exactly(spark, tmp_path, monkeypatch, limit):
    amounts = [
        [0.1, 0.2, -0.3],
        [1e-12],
        [6e-7, 1e-7],
        [1e300, 1e300],
        [1 / 3, None, math.nan],
        [math.nan],
        [None],
        [math.inf, -math.inf],
    ]
    rows = [
        (day(t), 1, "", amount, 2**62 if amount else None)
        for t, daily in enumerate(amounts)
        for amount in daily
    ]
    rows += [
        (None, 1, "", 1.0, 1),
        (day(0), None, "", 1.0, 1),
        (day(0), 1, None, 1.0, 1),
        (day(0), 1, " ", 0.0, 3),
    ]
    data_dir = write_tables(
        tmp_path, sales_history=add_row_ids(rows) + add_row_ids(rows)[-1:]
    )
    history_df = read_table(spark, data_dir, "sales_history")
    monkeypatch.setattr(series, "MAX_ROWS_PER_DAY", limit)
    totals_df = series.gathered_totals(
        series.colocate_series_rows(history_df, STORE_FAMILY), STORE_FAMILY
    )
    expected_df = series.daily_totals(history_df, STORE_FAMILY)
    assert totals_df.dtypes == expected_df.dtypes
    assert sorted(map(repr, totals_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_pre_aggregation_does_not_change_results(spark, awkward, monkeypatch, name):
    def run_job(max_rows_per_day: float) -> list:
        monkeypatch.setattr(series, "MAX_ROWS_PER_DAY", max_rows_per_day)
        return JOBS[name](spark, awkward).collect()

    expected = run_job(0)
    assert expected
    assert_same_rows(run_job(math.inf), expected)


def test_both_zero_day_variants_are_aggregated_and_modelled_in_one_sort(
    spark, tmp_path, monkeypatch, capsys
):
    data_dir = write_history(tmp_path, monkeypatch, make_history_rows())
    assert (
        get_query_plan(
            JOBS["compare_zero_day_handling"](spark, data_dir), capsys
        ).count("Sort [")
        == 1
    )


def test_zero_days_are_detected_from_daily_totals_not_raw_rows(
    spark, tmp_path, monkeypatch
):
    rows = [(day(t), 1, "TEA", 1.0 + t * t % 11, t % 3) for t in range(40)]
    promoted_without_sales = [
        (day(t), 1, "TEA", amount, 5)
        for t, amount in ((9, 0.0), (17, None), (30, math.nan))
    ]
    returns = [(day(33), 1, "TEA", -1.0, 0)]
    zero_days = [
        (day(40), 1, "TEA", 0.0, 0),
        (day(41), 1, "TEA", None, None),
        (day(0), 2, "TEA", 0.0, 0),
    ]
    data_dir = write_tables(
        tmp_path,
        sales_history=add_row_ids(rows + promoted_without_sales + returns + zero_days),
    )
    monkeypatch.setattr(series, "MAX_ROWS_PER_DAY", math.inf)
    _, expected = run_sql(data_dir, weekly_sql.COMPARE_ZERO_DAY_HANDLING)
    assert_same_rows(
        JOBS["compare_zero_day_handling"](spark, data_dir).collect(), expected
    )
