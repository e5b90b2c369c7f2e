"""Tests for models persisted by one job and loaded by another."""

import math
from statistics import mean

import numpy as np
import pytest

from tests import textbook
from tests.support import (
    assert_same_rows,
    read_csv_records,
    read_daily_series,
    day,
    split_eligible_series,
    add_row_ids,
    get_sales_values,
    read_table_rows,
    write_tables,
)
from tests.test_model_selection import log_sales_and_promotions
from tillwire.operators.series import STORE_FAMILY
from tillwire.plans import forecasting, model_selection, model_store, weekly
from tillwire.sources.tables import table_path


def table_paths_with_models(data_dir: str, path) -> dict:
    return {
        "saved_models": path,
        **{
            name: table_path(data_dir, name)
            for name in ("sales_history", "sales_horizon")
        },
    }


def collect_distinct_forecasts(forecasts_df) -> list:
    return (
        forecasts_df.select(*STORE_FAMILY, "date", "predicted_sales")
        .dropna()
        .distinct()
        .collect()
    )


def make_saved_model_row(
    model_id: int, store: int, fit_end: int = 99, d: int = 0, beta: float = 0.1
) -> tuple:
    return model_id, store, "TEA", day(fit_end), d, 1, beta, [], [], [], []


def make_steady_sales_tables(*stores: int) -> dict:
    history = add_row_ids(
        (day(t), store, "TEA", 5.0 + t % 7, 0) for store in stores for t in range(40)
    )
    return {
        "sales_history": history,
        "sales_horizon": add_row_ids((day(40), store, "TEA", 0) for store in stores),
    }


def test_reloaded_scaled_models_reproduce_original_forecasts(spark, awkward, tmp_path):
    expected_df = forecasting.forecast_store_families(
        spark, awkward, tmp_path, holdout=0
    )
    actual_df = model_store.forecast_from_saved_models(
        spark, table_paths_with_models(awkward, tmp_path / "models"), min_days=1
    )
    assert_same_rows(
        collect_distinct_forecasts(actual_df), collect_distinct_forecasts(expected_df)
    )


def test_fixed_order_and_refreshed_models_match_weekly_model_forecasts(
    spark, small_sample, tmp_path
):
    expected = collect_distinct_forecasts(
        weekly.weekly_model_forecast(spark, small_sample)
    )
    empty_models = table_path(
        write_tables(tmp_path / "none", saved_models=[]), "saved_models"
    )
    model_store.refresh_model_store(
        spark,
        table_paths_with_models(small_sample, empty_models),
        tmp_path / "store",
        holdout=0,
    )
    model_selection.fit_fixed_order_models(
        spark,
        small_sample,
        tmp_path / "fixed",
        order=(0, 0, 0),
        seasonal_order=(0, 1, 0),
        holdout=0,
    )
    for name, min_days in (("store", 8), ("fixed", 56)):
        table_paths = table_paths_with_models(small_sample, tmp_path / name / "models")
        eligible_series = split_eligible_series(
            small_sample, STORE_FAMILY, min_days, holdout=0
        )
        actual = collect_distinct_forecasts(
            model_store.forecast_from_saved_models(spark, table_paths, min_days=1)
        )
        assert actual
        assert_same_rows(
            actual, [row for row in expected if row[:2] in eligible_series]
        )


def test_malformed_models_are_skipped_and_reported(spark, tmp_path):
    valid_row = list(make_saved_model_row(0, 0))
    invalid_fields = {
        1: {7: None},
        2: {4: None},
        3: {4: 10**9},
        4: {8: [0.5, None]},
        5: {6: math.nan},
    }
    models = [
        [n, n, *(invalid_fields.get(n, {}).get(i, valid_row[i]) for i in range(2, 11))]
        for n in range(8)
    ]
    models[6] += [0.0, 0.0, 0.0]
    models[7] += [None] * 5 + ["W"]
    data_dir = write_tables(
        tmp_path / "in", saved_models=models, **make_steady_sales_tables(*range(9))
    )
    for job in (
        model_store.forecast_from_saved_models,
        model_store.export_model_forecasts,
    ):
        assert_same_rows(
            job(spark, data_dir).collect(), [(0, "TEA", day(40), 0, 1, 10.0)]
        )
    model_store.export_model_forecasts(spark, data_dir, tmp_path / "out")
    reasons = {
        int(row["store_nbr"]): row["reason"]
        for row in read_csv_records(tmp_path / "out" / "skipped")
    }
    assert reasons == {**dict.fromkeys(range(1, 8), "model_failed"), 8: "no_model"}


def test_later_run_applies_saved_parameters_to_full_history(spark, tables, tmp_path):
    rows = model_store.fit_once_forecast_later(spark, tables, tmp_path).collect()
    eligible_series = split_eligible_series(
        tables, STORE_FAMILY, min_days=15, holdout=0
    )
    horizon = read_daily_series(tables, "sales_horizon", STORE_FAMILY)
    assert sorted(row[:2] for row in rows) == sorted(
        eligible_series.keys() & horizon.keys()
    )
    within_bounds = []
    for row in rows:
        (days, _), x_future = eligible_series[row[:2]], np.array(
            [x for *_, x in horizon[row[:2]]]
        )
        y, x = log_sales_and_promotions(days)
        assert row.fit_end == days[-15][0] and (row.mu == 0 or row.d == row.sd == 0)
        sarima_params = (row.d, row.sd, row.ar, row.ma, row.sar, row.sma)
        forecast = textbook.forecast_sarima(
            y - row.beta * x - row.mu, *sarima_params, steps=len(x_future)
        )
        assert row.predicted == pytest.approx(
            np.expm1(forecast + row.beta * x_future + row.mu), rel=1e-7, abs=1e-9
        )
        if len(days) >= 70:
            within_bounds.append(
                0.5 < mean(row.predicted) / mean(get_sales_values(days[-28:])) < 2
            )
    assert mean(within_bounds) >= 0.9
    assert len(read_csv_records(tmp_path / "forecast" / "forecasts")) == sum(
        len(row.predicted) for row in rows
    )


def test_tracked_errors_match_reference_recursion(spark, tables):
    eligible_series = split_eligible_series(tables, STORE_FAMILY, holdout=0)
    expected = []
    for model in read_table_rows(tables, "saved_models"):
        days, _ = eligible_series.get((model["store_nbr"], model["family"]), ([], []))
        eval_idx = np.array(
            [t for t in range(14, len(days)) if days[t][0] > model["fit_end"]]
        )
        metrics = [math.nan] * 4
        if len(eval_idx):
            (y, x), sales = log_sales_and_promotions(days), np.array(
                get_sales_values(days)
            )
            w = np.diff(y - model["beta"] * x, model["d"])
            w = w[7:] - w[:-7] if model["sd"] else w
            terms = (model[name] for name in ("ar", "ma", "sar", "sma"))
            with np.errstate(all="ignore"):
                innovations = textbook.compute_innovations(
                    np.pad(w, (len(y) - len(w), 0)), *terms
                )
                errors, naive = ((1 + sales) * np.expm1(-innovations))[eval_idx], sales[
                    eval_idx - 7
                ] - sales[eval_idx]
                metrics = [
                    np.mean(errors**2) ** 0.5,
                    np.abs(errors).mean(),
                    errors.mean(),
                    np.mean(naive**2) ** 0.5,
                ]
        finite_metrics = (
            metric if math.isfinite(metric) else None for metric in metrics
        )
        expected.append(
            (
                model["model_id"],
                model["store_nbr"],
                model["family"],
                len(eval_idx),
                *finite_metrics,
            )
        )
    assert_same_rows(
        model_store.track_saved_model_errors(spark, tables).collect(), expected
    )


def test_refresh_upserts_newer_models_and_rewrites_only_their_partition(
    spark, tmp_path
):
    output_dir = tmp_path / "out"
    sales_tables = make_steady_sales_tables(1, 2, 3, 40)
    models = [
        make_saved_model_row(1, 1),
        make_saved_model_row(2, 2, fit_end=0),
        make_saved_model_row(3, 40),
    ]
    model_store.refresh_model_store(
        spark,
        write_tables(tmp_path / "a", saved_models=models, **sales_tables),
        output_dir,
    )
    unaffected_files = sorted((output_dir / "models" / "part=5").iterdir())

    models += [
        make_saved_model_row(10 + store, store, d=1, beta=0.9) for store in (1, 2, 3)
    ]
    data_dir = write_tables(tmp_path / "b", saved_models=models, **sales_tables)
    rows = sorted(
        model_store.refresh_model_store(spark, data_dir, output_dir).collect()
    )
    assert [(row.action, row.d, row.beta) for row in rows] == [
        ("reused", 1, 0.9)
    ] * 3 + [("reused", 0, 0.1)]
    assert sorted((output_dir / "models" / "part=5").iterdir()) == unaffected_files
