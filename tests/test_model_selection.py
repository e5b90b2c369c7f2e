import math
from statistics import NormalDist

import numpy as np
import pytest

from tests import textbook
from tests.support import (
    assert_same_rows,
    read_daily_series,
    day,
    split_eligible_series,
    add_row_ids,
    get_sales_values,
    read_table_rows,
    write_tables,
)
from tillwire.operators.series import FAMILY, STORE_FAMILY
from tillwire.plans import model_selection, model_store


def log_sales_and_promotions(days):
    return np.log1p(get_sales_values(days)), np.array(
        [promotions for *_, promotions in days], float
    )


def test_stationarity_matches_per_lag_regression_reference(spark, tables):
    results = {
        row.family: row
        for row in model_selection.stationarity_by_family(spark, tables).collect()
    }
    for (family,), days in read_daily_series(tables, "sales_history", FAMILY).items():
        sales = [amount for amount in get_sales_values(days) if amount][:-14]
        if len(sales) < 20:
            continue
        row, expected = results.pop(family), textbook.augmented_dickey_fuller(sales)
        assert row.n_train == len(sales)
        if expected is None:
            assert row[2:] == (None,) * 4
            continue
        assert (row.lags, row.statistic) == pytest.approx(expected)
        assert row.stationary == (row.p_value < 0.05)
        if -5 < (s := row.statistic) <= -1.61:
            assert row.p_value == pytest.approx(
                NormalDist().cdf(2.1659 + 1.4412 * s + 0.038269 * s * s)
            )
    assert not results


def test_differencing_orders_match_trend_and_seasonality(spark, tmp_path):
    noise = np.random.default_rng(5).normal(0, 0.05, 300)
    cases = {
        "level": (noise, 0, 0),
        "walk": (noise.cumsum() + np.arange(300) / 100, 0, 1),
        "curve": ((np.arange(300) / 100) ** 2 + noise / 100, 0, 2),
        "season": (noise + np.arange(300) % 7, 1, 0),
    }
    rows = [
        (day(t), 1, name, math.expm1(5 + value), 0)
        for name, (values, *_) in cases.items()
        for t, value in enumerate(values)
    ]
    orders_df = model_selection.choose_differencing(
        spark, write_tables(tmp_path, sales_history=add_row_ids(rows))
    )
    assert {row.family: (row.sd, row.d) for row in orders_df.collect()} == {
        name: (sd, d) for name, (_, sd, d) in cases.items()
    }


def test_order_search_ends_at_a_local_minimum(spark, tables):
    rows = model_selection.search_model_orders(spark, tables).collect()
    expected = split_eligible_series(tables, FAMILY, min_days=56)
    assert {(row.family,): row.n_train for row in rows} == {
        k: len(v[0]) for k, v in expected.items()
    }
    for row in rows:
        aic_by_order = {
            tuple(candidate[:4]): candidate.aic for candidate in row.candidates
        }
        best_order = (row.p, row.q, row.sp, row.sq)
        assert len(aic_by_order) == len(row.candidates) and (0, 0, 0, 0) in aic_by_order
        assert (
            row.aic
            == aic_by_order[best_order]
            == min(aic for aic in aic_by_order.values() if aic is not None)
        )
        for offset in [*np.eye(4, dtype=int), *-np.eye(4, dtype=int)]:
            in_range = (
                (0 <= best_order + offset) & (best_order + offset <= (5, 5, 2, 2))
            ).all()
            assert (tuple(best_order + offset) in aic_by_order) == in_range


def grid_search_min_variance(dy, dx):
    """Return the minimum mean squared innovation over an (ar, sma) grid, using the optimal beta at each point."""
    ar, sma = (
        axis.ravel() for axis in np.meshgrid(*[np.linspace(-0.99, 0.99, 41)] * 2)
    )
    columns = np.stack([dy, dx], axis=1)[:, :, None]
    e = np.zeros((len(dy), 2, len(ar)))
    for t in range(len(dy)):
        e[t] = columns[t] - (t >= 1) * ar * columns[t - 1] - (t >= 7) * sma * e[t - 7]
    syy, sxy, sxx = (
        (e[:, i] * e[:, j]).mean(axis=0) for i, j in ((0, 0), (0, 1), (1, 1))
    )
    return np.min(syy - sxy**2 / np.maximum(sxx, 1e-300))


def test_fixed_order_fits_are_at_least_as_good_as_grid_search(spark, tables, tmp_path):
    rows = model_selection.fit_fixed_order_models(spark, tables, tmp_path).collect()
    expected = split_eligible_series(tables, STORE_FAMILY, min_days=56)
    assert {row[:2] for row in rows} == set(expected)
    assert spark.read.parquet(str(tmp_path / "models")).count() == len(rows)
    for row in rows:
        train, _ = expected[row[:2]]
        dy, dx = (
            values[7:] - values[:-7] for values in log_sales_and_promotions(train)
        )
        innovations = textbook.compute_innovations(
            dy - row.beta * dx, ar=[row.ar], sma=[row.sma]
        )
        assert (row.n_obs, row.fit_end) == (len(dy), train[-1][0])
        assert row.sigma2 == pytest.approx(np.mean(innovations**2), rel=1e-8)
        assert row.sigma2 <= grid_search_min_variance(dy, dx) * 1.00001 + 1e-12
        assert max(abs(row.ar), abs(row.sma)) <= 0.99
        assert dx.any() or row.beta == 0


def test_higher_order_coefficients_are_returned_as_arrays(spark, awkward):
    models_df = model_selection.fit_fixed_order_models(
        spark, awkward, order=(2, 1, 1), seasonal_order=(0, 0, 0)
    )
    assert models_df.dtypes[5:7] == [("ar", "array<double>"), ("ma", "double")]


def test_full_summary_lists_every_coefficient_of_selected_model(spark, tables):
    summary = model_selection.full_model_summary(spark, tables).collect()
    assert {(row.family,) for row in summary} == set(
        split_eligible_series(tables, FAMILY)
    )
    for model in model_selection.search_model_orders(
        spark, tables, min_days=1
    ).collect():
        rows = [row for row in summary if row.family == model.family]
        terms = [row.term for row in rows]
        term_counts = [
            terms.count(term) for term in ("ar", "ma", "sar", "sma", "sigma2")
        ]
        assert term_counts == [model.p, model.q, model.sp, model.sq, 1]
        for row in rows:
            assert row.orders == "({p},{d},{q})({sp},{sd},{sq},7)".format(
                **model.asDict()
            )
            assert row.aic == pytest.approx(2 * len(rows) - 2 * row.loglik)
            assert row.ci_low <= row.coefficient <= row.ci_high
            assert row.z is None or (row.p_value < 0.05) == (
                row.ci_low * row.ci_high > 0
            )


def test_saved_model_forecasts_match_reference_recursion(spark, tables):
    saved_models = sorted(
        read_table_rows(tables, "saved_models"), key=lambda model: model["model_id"]
    )
    latest_models = {
        (model["store_nbr"], model["family"]): model for model in saved_models
    }
    horizon = read_daily_series(tables, "sales_horizon", STORE_FAMILY)
    expected = []
    for key, (days, _) in split_eligible_series(
        tables, STORE_FAMILY, min_days=15, holdout=0
    ).items():
        if (model := latest_models.get(key)) and key in horizon:
            y, x = log_sales_and_promotions(days)
            sarima_params = [
                model[name] for name in ("d", "sd", "ar", "ma", "sar", "sma")
            ]
            forecast = textbook.forecast_sarima(
                y - model["beta"] * x, *sarima_params, steps=len(horizon[key])
            )
            for step, (u, (date, _, promotions)) in enumerate(
                zip(forecast, horizon[key]), 1
            ):
                log_sales = u + model["beta"] * promotions
                sales = math.expm1(log_sales) if log_sales < 709.78 else None
                expected.append((*key, date, model["model_id"], step, sales))
    assert expected
    assert_same_rows(
        model_store.forecast_from_saved_models(spark, tables).collect(), expected
    )


def test_repeated_refresh_refits_only_stale_models(spark, awkward, tmp_path):
    output_dir = tmp_path / "out"
    initial_rows = model_store.refresh_model_store(spark, awkward, output_dir).collect()
    files = sorted((output_dir / "models").rglob("*.parquet"))
    assert_same_rows(
        model_store.refresh_model_store(spark, awkward, output_dir).collect(),
        initial_rows,
    )
    assert sorted((output_dir / "models").rglob("*.parquet")) == files

    history = [tuple(row.values()) for row in read_table_rows(awkward, "sales_history")]
    updated_dir = write_tables(
        tmp_path / "later",
        sales_history=[*history, (10**6, day(99), 1, "WEEKLY", 2.0, 0)],
    )
    table_paths = {
        "sales_history": f"{updated_dir}/sales_history.parquet",
        "saved_models": f"{awkward}/saved_models.parquet",
    }
    changed_rows = set(
        model_store.refresh_model_store(spark, table_paths, output_dir).collect()
    ) - set(initial_rows)
    assert [(row.family, row.action, row.fit_end) for row in changed_rows] == [
        ("WEEKLY", "refitted", day(76))
    ]
    reused_model = (
        spark.read.parquet(str(output_dir / "models"))
        .filter("family = 'PANTRY/STAPLES'")
        .first()
    )
    assert (reused_model.action, reused_model.ar, reused_model.ma) == (
        "reused",
        [3.0],
        [1.5],
    )
