"""Check job output against hand-calculated results on small, simple inputs."""

import math

import pytest

from tests.support import assert_same_rows, day, add_row_ids, write_tables
from tillwire.plans import model_selection, runs, series, weekly

LN2, LN3 = math.log(2), math.log(3)
HOLDOUT_ROWS = [(3.0, 0)] * 14


def write_single_series(
    data_dir, daily_rows: list[tuple], planned: tuple[int, ...] = ()
) -> str:
    """Write one series' daily (sales, promotions) history and its planned promotions for the horizon."""
    history = add_row_ids(
        (day(t), 1, "TEA", *values) for t, values in enumerate(daily_rows)
    )
    horizon = add_row_ids(
        (day(len(daily_rows) + k), 1, "TEA", promotions)
        for k, promotions in enumerate(planned)
    )
    return write_tables(data_dir, sales_history=history, sales_horizon=horizon)


def test_rolling_backtest(spark, tmp_path):
    # Sales are 10 for eight weeks, 13 for two weeks, then 16 and 9 for one week each.
    daily_rows = [(10.0, 0)] * 56 + [(13.0, 0)] * 14 + [(16.0, 0)] * 7 + [(9.0, 0)] * 7
    expected = [
        (1, "TEA", 1, day(69), 0.0, math.sqrt((9 + 16) / 2), 3.5),
        (1, "TEA", 2, day(55), 0.0, 3.0, 3.0),
    ]
    assert_same_rows(
        weekly.rolling_backtest(
            spark, write_single_series(tmp_path, daily_rows)
        ).collect(),
        expected,
    )


def test_promotion_uplift(spark, tmp_path):
    # Each promoted item doubles 1 + sales (4 to 8 in the history), so 0, 1 and 2 items give sales of 3, 7 and 15.
    data = write_single_series(tmp_path, [(3.0, 0)] * 7 + [(7.0, 1)], planned=(0, 1, 2))
    assert_same_rows(
        weekly.promotion_uplift(spark, data).collect(),
        [(1, "TEA", 3, LN2, 25.0, 9.0, 16.0)],
    )


def test_residual_diagnostics(spark, tmp_path):
    # The log level rises by 1, 1 and 4 week over week. The centred residuals are -1 (14 times) and 2 (7 times),
    # with central moments 2, 2 and 6. Their lag-1 products sum to 13 - 2 + 24 and their squares to 42.
    daily_rows = [(math.expm1(level), 0) for level in (1, 2, 3, 7) for _ in range(7)]
    jarque_bera = 21 / 6 * (0.5 + 1.5**2 / 4)
    ljung_box = 21 * 23 * (35 / 42) ** 2 / 20
    actual = weekly.residual_diagnostics(
        spark, write_single_series(tmp_path, daily_rows + HOLDOUT_ROWS)
    ).collect()
    assert_same_rows(
        actual, [(1, "TEA", 21, 0.5**0.5, 1.5, jarque_bera, ljung_box, 16.0)]
    )


def test_dickey_fuller(spark, tmp_path):
    # 1, 1, 3, 3, ... has no lag-1 correlation, so the slope is -1 and all 20 residuals are 1 or -1.
    daily_rows = [(sales, 0) for sales in [1.0, 1.0, 3.0, 3.0] * 5 + [1.0]]
    (row,) = model_selection.dickey_fuller_by_store(
        spark, write_single_series(tmp_path, daily_rows + HOLDOUT_ROWS)
    ).collect()
    assert row[2:-1] == pytest.approx(
        (20, -math.sqrt(18), -3.809209125, -3.021645, -2.6507125)
    )
    assert row.stationary


def test_standardize_series(spark, tmp_path):
    # The training split has log sales ln 2 and 3 ln 2, and promotions 2 and 6.
    daily_rows = [
        (1.0, 2),
        (0.0, 9),
        (7.0, 6),
        (15.0, 4),
        (-1.0, 10),
        *HOLDOUT_ROWS[2:],
    ]
    rows = sorted(
        series.standardize_series(
            spark, write_single_series(tmp_path, daily_rows, (5,))
        ).collect(),
        key=lambda r: r.date,
    )
    expected = [
        ("train", -1, -1),
        ("train", 1, 1),
        ("holdout", 2, 0),
        ("holdout", None, 3),
    ]
    expected += [("holdout", 0, -2)] * 12 + [("horizon", None, 0.5)]
    assert [(row.split, row.y_scaled, row.x_scaled) for row in rows] == list(
        map(pytest.approx, expected)
    )


@pytest.fixture
def scores(tmp_path) -> str:
    """Scored examples where run 1 has true-class probabilities 1/2, 1/3, 1/4 and 1/2; row 3 is misclassified."""
    valid_rows = [
        (0, [LN2, 0, 0]),
        (0, [5, 5, 5]),
        (0, [1000, 1000, 1000 + LN2]),
        (1, [0, LN2, 0]),
    ]
    invalid_rows = [(1, 3, [0, 0, 0]), (1, 0, [0, 0]), (2, 1, [0, math.inf, 0])]
    return write_tables(
        tmp_path,
        scored_examples=add_row_ids([(1, *row) for row in valid_rows] + invalid_rows),
    )


def test_run_scores(spark, scores):
    # The per-class F1 scores are 4/5, 1 and 0, with support 3, 1 and 0.
    expected = [(1, 4, 2, 0.75, 0.6, 0.85), (2, 0, 1, None, None, None)]
    assert_same_rows(runs.run_scores(spark, scores).collect(), expected)


def test_cross_entropy(spark, scores):
    # The class weights are 4 / (2 * 3) for class 0 and 4 / (2 * 1) for class 1.
    expected = (1, 4, (4 * LN2 + LN3) / 4, (2 / 3 * (3 * LN2 + LN3) + 2 * LN2) / 4)
    assert_same_rows(runs.cross_entropy_by_run(spark, scores).collect(), [expected])


def test_focal_loss(spark, scores):
    loss = (LN2 / 4 + 4 / 9 * LN3 + 9 / 16 * 2 * LN2 + LN2 / 4) / 4
    assert_same_rows(
        runs.focal_loss_by_run(spark, scores).collect(), [(1, 4, loss, loss)]
    )


def test_focal_loss_is_finite_when_probability_underflows(spark, tmp_path):
    data = write_tables(tmp_path, scored_examples=[(1, 1, 0, [0, 3000, 0])])
    assert_same_rows(
        runs.focal_loss_by_run(spark, data).collect(),
        [(1, 1, 3000.0, 9 * math.log(10))],
    )


def test_early_stopping(spark, tmp_path):
    # Rows are (epoch, validation loss, accuracy, F1). Epoch 2 is logged twice; the latest record is used.
    epoch_metrics = [
        (1, 0.9, 0.5, None),
        (2, 0.1, 0.99, None),
        (2, 0.7, 0.6, 0.4),
        (3, 0.7, math.nan, 0.3),
    ]
    epoch_metrics += [(5, 0.8, 0.6, 0.2), (6, 0.2, 0.55, 0.1), (7, 0.1, 0.7, 0.1)]
    logs = add_row_ids(
        (1, epoch, None, None, *metrics) for epoch, *metrics in epoch_metrics
    )
    expected = [
        (1, "val_loss", True, 5, 2, 0.7),
        (1, "val_accuracy", False, 7, 7, 0.7),
        (1, "val_f1", False, 7, 2, 0.4),
    ]
    assert_same_rows(
        runs.early_stopping_epochs(
            spark, write_tables(tmp_path, epoch_logs=logs)
        ).collect(),
        expected,
    )
