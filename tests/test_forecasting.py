import json
import math
from calendar import monthrange
from collections import defaultdict
from datetime import timedelta
from statistics import mean, median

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
from tillwire.kernels.arma import Orders
from tillwire.operators import arima, model_cache, series, weekly_model
from tillwire.operators.series import FAMILY, STORE_FAMILY
from tillwire.plans import forecasting
from tillwire.sources.tables import read_table


def assert_metrics_match_forecast(row, holdout, metrics=("rmse", "mae", "r2", "mape")):
    expected = textbook.compute_error_metrics(get_sales_values(holdout), row.predicted)
    assert len(row.predicted) == 14 and np.isfinite(row.predicted).all()
    assert [row[name] for name in metrics] == pytest.approx(
        [expected[name] for name in metrics], abs=1e-9
    )


def make_weekly_seasonal_sales(
    n_days: int = 140, noise: float = 0.01
) -> tuple[dict, list[float]]:
    """Return tables for one family with weekday and promotion effects, plus 10 days of true future sales."""
    rng = np.random.default_rng(0)
    promotions = rng.integers(0, 6, n_days + 10).tolist()
    true_sales = [
        math.expm1(4 + 0.2 * (t % 7) + 0.1 * x) for t, x in enumerate(promotions)
    ]
    history = [
        (
            day(t),
            1,
            "TEA",
            true_sales[t] * math.exp(rng.normal(0, noise)),
            promotions[t],
        )
        for t in range(n_days)
    ]
    horizon = [(day(t), 1, "TEA", promotions[t]) for t in range(n_days, n_days + 10)]
    return {
        "sales_history": add_row_ids(history),
        "sales_horizon": add_row_ids(horizon),
    }, true_sales[n_days:]


@pytest.mark.parametrize(
    ("job", "keys", "keep_zero_days", "share"),
    [
        (forecasting.forecast_all_families, FAMILY, False, 0.9),
        (forecasting.forecast_all_families_unscaled, FAMILY, True, 0.85),
        (forecasting.forecast_store_families, STORE_FAMILY, False, 0.9),
    ],
)
def test_forecasts_cover_all_horizon_rows_of_eligible_series(
    spark, tables, tmp_path, job, keys, keep_zero_days, share
):
    rows = job(spark, tables, tmp_path).collect()
    splits = split_eligible_series(tables, keys, keep_zero_days=keep_zero_days)
    horizon = read_table_rows(tables, "sales_horizon")
    expected = [row for row in horizon if tuple(row[key] for key in keys) in splits]
    assert_same_rows(
        [row[:4] for row in rows], [list(row.values())[:4] for row in expected]
    )

    forecasts = defaultdict(dict)
    for row in rows:
        assert (
            row.predicted_sales is None
            if row.date is None
            else math.isfinite(row.predicted_sales)
        )
        if row.date:
            by_date = forecasts[tuple(row[key] for key in keys)]
            assert (
                by_date.setdefault(row.date, row.predicted_sales) == row.predicted_sales
            )
    within_bounds = [
        0.5 < mean(by_date.values()) / mean(get_sales_values(splits[key][0][-28:])) < 2
        for key, by_date in forecasts.items()
        if len(splits[key][0]) >= 56
    ]
    assert mean(within_bounds) >= share
    assert len(read_csv_records(tmp_path / "forecasts")) == len(rows)
    assert len(read_csv_records(tmp_path / "metrics")) == len(splits)
    assert spark.read.parquet(str(tmp_path / "models")).filter(
        "y_scale > 0"
    ).count() == len(splits)


def test_forecast_outputs_are_sorted_and_report_skipped_families(
    spark, awkward, tmp_path
):
    forecasting.forecast_all_families(spark, awkward, tmp_path)
    sort_keys = [
        (row["family"], row["date"]) for row in read_csv_records(tmp_path / "forecasts")
    ]
    assert sort_keys == sorted(sort_keys)
    assert {
        row["family"]: row["reason"] for row in read_csv_records(tmp_path / "skipped")
    } == {
        "ALL ZERO": "no_sales",
        "UNDATED": "no_sales",
        "UNKNOWN": "no_sales",
        "NO TRAINING DAY": "too_short",
        "BAD TRAINING": "bad_values",
        "WEEKLY": "no_horizon",
    }
    assert list(read_csv_records(tmp_path / "metrics")[0]) == [
        "family",
        "RMSE",
        "MAE",
        "R2",
        "MAPE",
    ]
    stationarity = {
        row["family"]: row for row in read_csv_records(tmp_path / "stationarity")
    }
    assert {(family,) for family in stationarity} == {
        *split_eligible_series(awkward, FAMILY),
        ("BAD TRAINING",),
    }
    assert all(
        bool(row["statistic"]) != bool(row["message"]) for row in stationarity.values()
    )
    notes = [
        row["note"]
        for row in read_csv_records(tmp_path / "fallbacks")
        if row["family"] == "ONE TRAINING DAY"
    ]
    assert len(notes) == 3


def test_forecast_is_independent_of_holdout_values_other_series_and_row_order(
    spark, tmp_path, conf
):
    tables, _ = make_weekly_seasonal_sales(noise=0.2)
    expected = forecasting.forecast_all_families(
        spark, write_tables(tmp_path / "a", **tables)
    ).collect()
    history = tables["sales_history"]
    modified_history = history[:-14] + [
        (*row[:4], row[4] * 9, 50) for row in history[-14:]
    ]
    modified_history += [(1000 + row[0], row[1], 1, "OTHER", 5.0, 1) for row in history]
    conf("spark.sql.shuffle.partitions", 7)
    modified_data = write_tables(
        tmp_path / "b", **{**tables, "sales_history": modified_history[::-1]}
    )
    assert sorted(
        forecasting.forecast_all_families(spark, modified_data).collect()
    ) == sorted(expected)


@pytest.mark.parametrize("settings", [{"holdout": 0}, {"holdout": 10, "refit": True}])
def test_full_history_forecast_matches_ground_truth(spark, tmp_path, settings):
    tables, true_sales = make_weekly_seasonal_sales()
    forecast_df = forecasting.forecast_all_families(
        spark, write_tables(tmp_path, **tables), **settings
    )
    assert [
        row.predicted_sales for row in sorted(forecast_df.collect())
    ] == pytest.approx(true_sales, rel=0.03)


def test_weekly_frequency_forecasts_weekly_totals(spark, tmp_path):
    history = add_row_ids((day(t), 1, "TEA", 10.0, 0) for t in range(140))
    horizon = add_row_ids((day(t), 1, "TEA", 0) for t in range(140, 154))
    data = write_tables(tmp_path, sales_history=history, sales_horizon=horizon)
    forecast_df = forecasting.forecast_all_families(
        spark, data, holdout=2, freq="W", period=4, fill_gaps=True
    )
    assert [row.predicted_sales for row in forecast_df.collect()] == pytest.approx(
        [70.0] * 14
    )


def test_arima_with_only_seasonal_differencing_matches_weekly_model(spark, sample):
    split_df = series.split_history(
        read_table(spark, sample, "sales_history"), FAMILY
    ).filter("n_train > 20")
    spec = arima.ModelSpec(
        Orders(0, 0, 0, 0), search=False, differences=(0, 1), scale_sales=True
    )
    arima_df = arima.predict(
        arima.fit(split_df, FAMILY, spec), series.holdout_days(split_df), FAMILY
    )
    closed_form_df = weekly_model.predict_holdout(split_df, FAMILY)
    columns = ("family", "date", "predicted_sales")
    assert_same_rows(
        arima_df.select(*columns).collect(), closed_form_df.select(*columns).collect()
    )


def test_fit_failures_are_isolated_per_series(spark, awkward):
    split_df = series.split_history(read_table(spark, awkward, "sales_history"), FAMILY)
    spec = arima.ModelSpec(Orders(1, 0, 0, 1), search=False, differences=(0, 1))
    messages = dict(
        arima.fit(split_df, FAMILY, spec).select("family", "message").collect()
    )
    assert messages["PANTRY STAPLES"] is None
    assert "too few days" in messages["ONE TRAINING DAY"]


def test_backtest_reports_every_family(spark, tables, tmp_path):
    rows = forecasting.backtest_all_families(spark, tables, tmp_path).collect()
    splits = split_eligible_series(tables, FAMILY)
    history = read_daily_series(tables, "sales_history", FAMILY)
    assert sorted((row.family,) for row in rows) == sorted(history)
    for row in rows:
        assert row.n_train == max(
            0, np.count_nonzero(get_sales_values(history[row.family,])) - 14
        )
        if (row.family,) in splits:
            assert row.status == "ok"
            assert_metrics_match_forecast(row, splits[row.family,][1])
        else:
            assert row[2:] == ("failed" if row.n_train else "too_short", *[None] * 5)
    assert len(read_csv_records(tmp_path / "metrics")) == len(splits)


def test_leaderboard_ranks_families_and_reuses_cached_models(spark, tables, tmp_path):
    rows = forecasting.cached_model_leaderboard(spark, tables, tmp_path).collect()
    rows.sort(key=lambda row: (row.rmse, row.family))
    splits = split_eligible_series(tables, FAMILY, keep_zero_days=True)
    assert [row.position for row in rows] == list(range(1, len(splits) + 1))
    assert [row["family"] for row in read_csv_records(tmp_path / "leaderboard")] == [
        r.family for r in rows
    ]
    for row in rows:
        assert_metrics_match_forecast(row, splits[row.family,][1], ["rmse"])

    model_files = sorted((tmp_path / "models").glob("*.parquet"))
    rerun_rows = forecasting.cached_model_leaderboard(spark, tables, tmp_path).collect()
    assert sorted(rerun_rows) == sorted(rows)
    assert sorted((tmp_path / "models").glob("*.parquet")) == model_files


@pytest.mark.parametrize(
    ("job", "keep_zero_days"),
    [
        (forecasting.backtest_all_families, False),
        (forecasting.cached_model_leaderboard, True),
    ],
)
def test_models_outperform_seasonal_naive_baseline(spark, sample, job, keep_zero_days):
    rmse = dict(job(spark, sample).select("family", "rmse").collect())
    splits = split_eligible_series(
        sample, FAMILY, min_days=56, keep_zero_days=keep_zero_days
    )
    ratios = [
        rmse[family]
        / textbook.compute_error_metrics(
            get_sales_values(holdout), get_sales_values(train[-7:]) * 2
        )["rmse"]
        for (family,), (train, holdout) in splits.items()
    ]
    assert len(ratios) >= 20 and median(ratios) < 0.7


def test_interrupted_fit_resumes_from_completed_batches(
    spark, awkward, tmp_path, monkeypatch
):
    history_df = read_table(spark, awkward, "sales_history")
    path = str(tmp_path / "models")
    split_df = series.split_history(history_df, FAMILY)
    spec = forecasting.NARROW_SEARCH
    n_families = len(split_eligible_series(awkward, FAMILY))
    original_fit = arima.fit
    fit_calls = []

    def interrupt_third_batch(*args):
        fit_calls.append(args)
        if len(fit_calls) == 3:
            raise KeyboardInterrupt
        return original_fit(*args)

    monkeypatch.setattr(arima, "fit", interrupt_third_batch)
    with pytest.raises(KeyboardInterrupt):
        model_cache.fit_or_load_models(split_df, FAMILY, spec, path, wave_size=3)
    assert 0 < spark.read.parquet(path).count() < n_families
    assert (
        model_cache.fit_or_load_models(split_df, FAMILY, spec, path).count()
        == n_families
    )
    assert spark.read.parquet(path).count() == n_families

    corrected_df = series.split_history(history_df.filter("id != 1"), FAMILY)
    assert (
        model_cache.fit_or_load_models(corrected_df, FAMILY, spec, path).count()
        == n_families
    )
    assert spark.read.parquet(path).count() == n_families + 1


def test_single_family_forecast_writes_family_specific_outputs(spark, sample, tmp_path):
    rows = forecasting.forecast_one_family(spark, sample, tmp_path).collect()
    horizon = read_table_rows(sample, "sales_horizon")
    train, _ = split_eligible_series(sample, FAMILY)["PANTRY STAPLES",]
    assert {row.id for row in rows} == {
        r["id"] for r in horizon if r["family"] == "PANTRY STAPLES"
    }
    forecast_ratio = mean(row.predicted_sales for row in rows if row.date) / mean(
        get_sales_values(train[-28:])
    )
    assert 0.5 < forecast_ratio < 2
    assert len(read_csv_records(tmp_path / "forecast_PANTRY_STAPLES")) == len(rows)
    assert (
        float(read_csv_records(tmp_path / "performance_PANTRY_STAPLES")[0]["RMSE"]) > 0
    )
    assert "p_value" in json.loads(
        (tmp_path / "stationarity_PANTRY_STAPLES.json").read_text()
    )
    assert "sq" in json.loads((tmp_path / "orders_PANTRY_STAPLES.json").read_text())
    (beta_row,) = (
        row
        for row in read_csv_records(tmp_path / "coefficients_PANTRY_STAPLES")
        if row["term"] == "beta"
    )
    assert (
        float(beta_row["coefficient"])
        == spark.read.parquet(str(tmp_path / "model_PANTRY_STAPLES")).first().beta
    )
    assert float(beta_row["std_error"]) > 0


@pytest.mark.parametrize(
    ("family", "message"),
    [
        ("UNKNOWN", "no sales"),
        ("NO TRAINING DAY", "too short"),
        ("BAD TRAINING", "-1 or less"),
    ],
)
@pytest.mark.parametrize(
    "job", [forecasting.forecast_one_family, forecasting.one_family_report]
)
def test_ineligible_family_raises_descriptive_error(
    spark, awkward, job, family, message
):
    with pytest.raises(ValueError, match=message):
        job(spark, awkward, family=family)


def test_family_without_horizon_is_evaluated_but_not_forecast(
    spark, awkward, tmp_path, caplog
):
    assert forecasting.forecast_one_family(
        spark, awkward, tmp_path, family="WEEKLY"
    ).isEmpty()
    assert "no future rows" in caplog.text
    assert (tmp_path / "performance_WEEKLY").exists() and not (
        tmp_path / "forecast_WEEKLY"
    ).exists()


def test_family_report_computes_rmse_relative_to_mean_sales(spark, sample, tmp_path):
    (row,) = forecasting.one_family_report(spark, sample, tmp_path).collect()
    train, holdout = split_eligible_series(sample, FAMILY, keep_zero_days=True)[
        row.family,
    ]
    assert_metrics_match_forecast(row, holdout)
    assert row.mean_sales == pytest.approx(mean(get_sales_values(train + holdout)))
    assert row.relative_rmse == pytest.approx(100 * row.rmse / row.mean_sales)
    assert row.relative_rmse < 60
    chart_df = spark.read.parquet(str(tmp_path / "chart_PANTRY_STAPLES"))
    n_recent_days = sum(date.year >= 2017 for date, *_ in train + holdout)
    assert dict(chart_df.groupBy("kind").count().collect()) == {
        "history": n_recent_days,
        "forecast": 14,
    }


@pytest.mark.parametrize(("promotions", "falls_back"), [(3000, False), (10**9, True)])
def test_extreme_forecast_falls_back_only_on_overflow(
    spark, tmp_path, promotions, falls_back
):
    history = make_weekly_seasonal_sales()[0]["sales_history"]
    history[-1] = (*history[-1][:5], promotions)
    data = write_tables(tmp_path / "in", sales_history=history)
    (row,) = forecasting.backtest_all_families(spark, data, tmp_path / "out").collect()
    assert np.isfinite([*row.predicted, *row[4:]]).all()
    assert (
        row.predicted == [history[-15][4]] * 14
        if falls_back
        else row.predicted[-1] > 1e120
    )
    assert len(read_csv_records(tmp_path / "out" / "fallbacks")) == falls_back


def test_order_search_respects_max_orders_and_seasonal_period(
    spark, small_sample, tmp_path
):
    forecasting.forecast_store_families(
        spark, small_sample, tmp_path, max_orders=(1, 0, 0, 1), period=5
    )
    models_df = spark.read.parquet(str(tmp_path / "models"))
    assert models_df.groupBy().max("p", "q", "sp", "sq", "period").first() == (
        1,
        0,
        0,
        1,
        5,
    )


def test_refit_evaluates_initial_model_and_forecasts_with_full_history_model(
    spark, tables, tmp_path
):
    rows = forecasting.forecast_all_families_refit(
        spark, tables, tmp_path, preview=3
    ).collect()
    eligible = split_eligible_series(tables, FAMILY, min_days=15, holdout=0)
    full_fit_rows = forecasting.forecast_all_families(
        spark, tables, holdout=0
    ).collect()
    assert_same_rows(
        [(*r[:4], r.predicted_sales) for r in rows],
        [r for r in full_fit_rows if (r.family,) in eligible],
    )
    backtest_predictions = dict(
        forecasting.backtest_all_families(spark, tables)[
            "family", "predicted"
        ].collect()
    )
    for row in rows:
        assert (row.fit_end, row.holdout_predicted) == (
            eligible[row.family,][0][-1][0],
            backtest_predictions[row.family],
        )

    betas = dict(
        spark.read.parquet(str(tmp_path / "refitted_models"))
        .filter("beta != 0")["family", "beta"]
        .collect()
    )
    beta_rows = (
        row
        for row in read_csv_records(tmp_path / "coefficients")
        if row["term"] == "beta"
    )
    assert (
        betas.items()
        <= {row["family"]: float(row["coefficient"]) for row in beta_rows}.items()
    )
    preview_ids = [
        row["id"] for row in json.loads((tmp_path / "preview.json").read_text())
    ]
    assert preview_ids == [
        int(row["id"]) for row in read_csv_records(tmp_path / "forecasts")[:3]
    ]


def group_by_period(days: list[tuple], freq: str) -> dict:
    periods = defaultdict(list)
    for date, *values in days:
        periods[
            date - timedelta(date.weekday()) if freq == "W" else date.replace(day=1)
        ].append(values)
    return periods


def test_period_forecasts_cover_full_weeks_and_months(spark, tables, tmp_path):
    rows = forecasting.forecast_by_period(spark, tables, tmp_path).collect()
    history = read_daily_series(tables, "sales_history", FAMILY)
    expected = []
    within_bounds = defaultdict(list)
    for (family,), horizon in read_daily_series(
        tables, "sales_horizon", FAMILY
    ).items():
        for freq in "WM":
            future, past = group_by_period(horizon, freq), group_by_period(
                history.get((family,), []), freq
            )
            totals = [
                round(sum(sales for sales, _ in days), 9)
                for start, days in past.items()
                if start < min(future)
            ]
            if not (train := [total for total in totals if total]) or min(train) <= -1:
                continue
            for step, (start, days) in enumerate(future.items(), 1):
                n_days = 7 if freq == "W" else monthrange(start.year, start.month)[1]
                expected.append(
                    (
                        freq,
                        family,
                        start,
                        step,
                        len(train),
                        float(n_days * mean(x for _, x in days)),
                    )
                )
            if len(train) >= 8:
                mean_forecast = mean(
                    row.predicted_sales for row in rows if row[:2] == (freq, family)
                )
                within_bounds[freq].append(0.5 < mean_forecast / mean(train[-4:]) < 2)
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(math.isfinite(row.predicted_sales) for row in rows)
    assert all(
        mean(checks) >= 0.85 for checks in within_bounds.values() if len(checks) >= 20
    )
    sort_keys = [
        (row["freq"], row["family"], row["period_start"])
        for row in read_csv_records(tmp_path / "forecasts")
    ]
    assert sort_keys == sorted(sort_keys)


def test_new_sales_files_refit_only_families_with_changed_history(spark, tmp_path):
    history = add_row_ids(
        (day(t), 1, family, 5.0, 0) for family in ("TEA", "JAM") for t in range(30)
    )
    horizon = add_row_ids((day(30), 1, family, 0) for family in ("TEA", "JAM"))
    data = write_tables(tmp_path / "in", sales_history=history, sales_horizon=horizon)
    out = tmp_path / "out"

    def run_pipeline(*files: tuple) -> tuple[dict, dict]:
        write_tables(
            tmp_path / "in",
            sales_files=add_row_ids(("late.csv", *file) for file in files),
        )
        forecast_df = forecasting.sales_files_to_forecasts(spark, data, out)
        fit_counts_df = (
            spark.read.parquet(str(out / "model_cache")).groupBy("family").count()
        )
        return dict(forecast_df["id", "predicted_sales"].collect()), dict(
            fit_counts_df.collect()
        )

    assert run_pipeline() == ({1: 5.0, 2: 5.0}, {"TEA": 2, "JAM": 2})
    corrected = "".join(f"{t + 1},{day(t)},1,TEA,8,0\n" for t in range(30))
    assert run_pipeline(
        ("history", f"id,date,store_nbr,family,sales,onpromotion\n{corrected}"),
        ("horizon", f"id,date,store_nbr,family,onpromotion\n3,{day(31)},1,JAM,0"),
    ) == ({1: 8.0, 2: 5.0, 3: 5.0}, {"TEA": 4, "JAM": 2})
    assert len(read_csv_records(out / "metrics")) == 2
