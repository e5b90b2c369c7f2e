import math
from collections import defaultdict

import pytest

from tests.support import (
    assert_near_quantile,
    day,
    add_row_ids,
    read_table_rows,
    write_tables,
)
from tillwire.operators import ranking
from tillwire.operators import series as operators
from tillwire.operators.accuracy import compute_forecast_metrics
from tillwire.plans import series


def test_returns_net_to_zero_and_totals_preserve_precision(spark, tmp_path):
    amounts_by_day = {
        0: [0.1, 0.2, -0.3],
        1: [1e-12],
        2: [1e300, 1e300],
        3: [1 / 3, None, math.nan],
    }
    rows = add_row_ids(
        (day(t), 1, "A", amount, 2**62)
        for t, amounts in amounts_by_day.items()
        for amount in amounts
    )
    data_dir = write_tables(tmp_path, sales_history=rows)
    assert series.zero_day_report(spark, data_dir).collect() == [
        (1, "A", 4, 1, 3, False)
    ]
    totals = sorted(series.family_daily_totals(spark, data_dir).collect())
    assert [row.sales for row in totals] == [0.0, 0.0, 2e300, 1 / 3]
    assert totals[0].onpromo == 3 * 2.0**62


def test_fill_calendar_inserts_missing_periods(spark):
    monthly_df = spark.sql(
        "SELECT 'A' AS family, *, 1D AS sales, 0D AS onpromo"
        " FROM VALUES (DATE '2016-12-01'), (DATE '2017-03-01') AS months (date)"
    )
    filled_rows = sorted(operators.fill_calendar(monthly_df, ["family"], "M").collect())
    assert [(row.date.month, row.sales, row.filled) for row in filled_rows] == [
        (12, 1.0, False),
        (1, 0.0, True),
        (2, 0.0, True),
        (3, 1.0, False),
    ]


def test_forecast_metrics_match_hand_computed_values(spark):
    cases = {
        "plain": [(10, 12), (20, 18), (30, 33)],
        "zero day": [(0, 1), (2, 1)],
        "constant hit": [(5, 5), (5, 5)],
        "constant miss": [(5, 4), (5, 6)],
    }
    rows = [
        (name, step, float(actual), float(predicted))
        for name, pairs in cases.items()
        for step, (actual, predicted) in enumerate(pairs, 1)
    ]
    predictions_df = spark.createDataFrame(
        rows[::-1], ["family", "step", "sales", "predicted_sales"]
    )
    metrics = {
        row.family: row
        for row in compute_forecast_metrics(predictions_df, ["family"]).collect()
    }
    assert metrics["plain"].predicted == [12, 18, 33]
    assert metrics["plain"][2:] == pytest.approx(
        (2.3805, 2.3333, 0.915, 13.3333), abs=1e-4
    )
    assert metrics["zero day"][2:] == (1, 1, 0, None)
    assert (metrics["constant hit"].r2, metrics["constant miss"].r2) == (1, 0)


def test_approx_sales_profile_is_within_tolerance(spark, tables):
    rows_by_family = defaultdict(list)
    for row in read_table_rows(tables, "sales_history"):
        rows_by_family[row["family"]].append(row)
    profiles = series.approx_sales_profile(spark, tables).collect()
    assert {profile.family for profile in profiles} == set(rows_by_family) - {None}
    for profile in profiles:
        rows = rows_by_family[profile.family]
        sales = [
            r["sales"]
            for r in rows
            if r["sales"] is not None and not math.isnan(r["sales"])
        ]
        assert (profile.n_rows, profile.n_missing) == (
            len(rows),
            len(rows) - len(sales),
        )
        for estimate, column in (
            (profile.n_stores, "store_nbr"),
            (profile.n_days, "date"),
        ):
            assert estimate == pytest.approx(
                len({row[column] for row in rows} - {None}), rel=0.05
            )
        for estimate, q in zip(profile[-3:], (0.5, 0.9, 0.99)):
            assert_near_quantile(estimate, sales, q)


def test_row_numbers_are_contiguous_across_partitions_and_blocks(spark, conf):
    conf("spark.sql.adaptive.enabled", False)
    conf("spark.sql.shuffle.partitions", 9)
    df = spark.range(5000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 7) AS score", "id % 4 > 0 AS hot"
    )
    ranked_df = ranking.with_global_row_number(df, ["score", "id"])
    result = ranking.with_group_row_number(
        ranked_df, "hot", "place", block_size=64
    ).collect()
    result.sort(key=lambda row: (row.score, row.id))
    assert [row.position for row in result] == list(range(1, 5001))
    assert [row.place for row in result if row.hot] == list(range(1, 3751))
