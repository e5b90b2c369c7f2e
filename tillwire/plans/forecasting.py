"""End-to-end forecasting jobs: select and fit a model per series, evaluate it, and forecast.

Unless ``refit`` is set, forecasts come from the evaluated model, which was trained without the
holdout days. Its first forecast step is assigned to the first horizon date.

Every job takes ``max_orders`` (upper bounds on p, q, P, Q for the order search), ``freq`` (the
series frequency: D, W or M) and ``period`` (the seasonal period in steps). Every job writes
``fallbacks`` (CSV), which lists the series that fell back from the requested model, and why.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwire.functions.dates import period_start
from tillwire.functions.names import cache_name
from tillwire.kernels.arma import Orders
from tillwire.operators import arima, ranking, series, stationarity
from tillwire.operators.accuracy import METRICS, compute_forecast_metrics, relative_rmse
from tillwire.operators.arima import MAX_ORDERS, OrderLimits, ModelSpec
from tillwire.operators.frames import with_join_hint, cached, run_concurrently
from tillwire.operators.model_cache import fit_or_load_models
from tillwire.operators.series import FAMILY, HOLDOUT, STORE_FAMILY, WEEK, Keys
from tillwire.plans.deliveries import apply_deliveries
from tillwire.sources.storage import materialize
from tillwire.sources.tables import Inputs, read_table
from tillwire.sources.workspace import Workspace

log = logging.getLogger(__name__)

DEFAULT_FAMILY = "PANTRY STAPLES"
SEASONS = {"D": WEEK, "W": 52, "M": 12}

SCALED = ModelSpec(scale_sales=True, scale_promotions=True)
SCALED_PROMOTIONS = ModelSpec(scale_promotions=True, with_estimates=True)
UNSCALED = ModelSpec()
NARROW_SEARCH = ModelSpec(Orders(p=3, q=3, sp=1, sq=1))

_BY_FAMILY = ("family", "date", "store_nbr", "id")


class ForecastResult(NamedTuple):
    """The saved ``forecasts``, the ``models`` that produced them, and the ``held_out`` predictions."""

    forecasts: DataFrame
    models: DataFrame
    held_out: DataFrame


def _prepare_split(
    totals: DataFrame,
    keys: Keys,
    holdout: int,
    *,
    keep_zero_days: bool = False,
    fill_gaps: bool = False,
    freq: str = "D",
) -> DataFrame:
    observations = series.filter_not_null(totals, *keys, "date")
    if fill_gaps:
        observations = series.fill_calendar(observations, keys, freq)
    elif not keep_zero_days:
        observations = series.drop_zero_days(observations)
    return series.split_holdout(observations, keys, holdout)


def _fit_and_save(
    out: Workspace, table_name: str, split: DataFrame, keys: Keys, spec: ModelSpec
) -> DataFrame:
    return out.write_table(table_name, arima.fit(split, keys, spec).drop("candidates"))


def _predict_holdout(models: DataFrame, split: DataFrame, keys: Keys) -> DataFrame:
    return materialize(arima.predict(models, series.holdout_days(split), keys))


def _format_metrics_report(
    errors: DataFrame, keys: Keys, metrics: Sequence[str] = METRICS
) -> DataFrame:
    return errors.selectExpr(*keys, *(f"{name} AS {name.upper()}" for name in metrics))


def _write_reports(
    out: Workspace, reports: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    write_tasks = (partial(out.write_csv, name, df) for name, df in reports.items())
    return dict(zip(reports, run_concurrently(out.spark, *write_tasks)))


def forecast_sales(
    history: DataFrame,
    horizon: DataFrame,
    out: Workspace,
    *,
    keys: Keys = FAMILY,
    spec: ModelSpec = SCALED,
    holdout: int = HOLDOUT,
    keep_zero_days: bool = False,
    fill_gaps: bool = False,
    refit: bool = False,
    reuse_models: bool = False,
    test_stationarity: bool = False,
    report_inputs: bool = False,
    metrics: Sequence[str] = METRICS,
    order_by: Sequence[str] = (),
) -> ForecastResult:
    """Fit a model per series and join its forecasts to the horizon rows, scanning the history once.

    Writes ``models`` (Parquet, including scalers) and, as CSV, ``metrics`` (empty without a
    holdout), ``forecasts``, ``skipped``, ``fallbacks`` and optionally ``stationarity``. ``refit``
    refits the evaluated series on their full history and writes ``refitted_models``.
    ``reuse_models`` loads cached models for series whose training data is unchanged. ``fill_gaps``
    keeps zero-sales days and fills missing dates, so the seasonal period matches a calendar week.
    """

    def build_models(split_df: DataFrame, table_name: str) -> DataFrame:
        if reuse_models:
            return out.write_table(
                table_name,
                fit_or_load_models(split_df, keys, spec, out.path("model_cache")),
            )
        return _fit_and_save(out, table_name, split_df, keys, spec)

    horizon_steps = series.horizon_steps(
        horizon.withColumn("date", period_start("date", spec.freq)), keys
    )
    with cached(series.all_totals(history, keys, spec.freq)) as totals, cached(
        horizon_steps
    ) as steps:
        split = final_split = _prepare_split(
            totals,
            keys,
            holdout,
            keep_zero_days=keep_zero_days,
            fill_gaps=fill_gaps,
            freq=spec.freq,
        )
        eval_models = final_models = build_models(split, "models")
        if refit and holdout:
            final_split = split.withColumn(
                "n_train", F.expr(f"IF(n_train > 0, n_train + {holdout}, 0)")
            )
            final_models = build_models(final_split, "refitted_models")
        holdout_preds, future_preds = run_concurrently(
            out.spark,
            partial(_predict_holdout, eval_models, split, keys),
            lambda: materialize(
                arima.predict(
                    final_models, steps.select(*keys, "date", "step", "onpromo"), keys
                )
            ),
        )
        forecasts = series.join_forecast(horizon, future_preds, keys, spec.freq)
        reports = {
            "forecasts": forecasts.orderBy(*order_by) if order_by else forecasts,
            "metrics": _format_metrics_report(
                compute_forecast_metrics(holdout_preds, keys), keys, metrics
            ),
            "skipped": arima.find_skipped_series(
                totals, final_split, final_models, keys, steps
            ),
            "fallbacks": arima.fallbacks(
                final_models, keys, held_out=holdout_preds, future=future_preds
            ),
        }
        if test_stationarity:
            reports["stationarity"] = stationarity.augmented_dickey_fuller(split, keys)
        if report_inputs:
            n_rows, n_families = totals.agg(
                F.sum("n_rows"), F.count_distinct("family")
            ).first()
            input_counts = {
                "history_rows": n_rows or 0,
                "families": n_families,
                "horizon_rows": horizon.count(),
            }
            out.report("inputs", input_counts)
        return ForecastResult(
            _write_reports(out, reports)["forecasts"].fillna({"family": ""}),
            final_models,
            holdout_preds,
        )


def _read_sales_tables(
    spark: SparkSession, data: Inputs
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data, "sales_history"), read_table(
        spark, data, "sales_horizon"
    )


def forecast_all_families(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    holdout: int = HOLDOUT,
    refit: bool = False,
    fill_gaps: bool = False,
    max_orders: OrderLimits = MAX_ORDERS,
    freq: str = "D",
    period: int = WEEK,
) -> DataFrame:
    """Forecast every family from standardised sales, excluding zero-sales days by default.

    Each store's row holds the total across all stores, so do not sum the rows for a date; see
    ``forecast_store_families`` for per-store forecasts. See ``forecast_sales`` for the output files.
    """
    return forecast_sales(
        *_read_sales_tables(spark, data),
        Workspace(spark, output_dir, "forecast_all_families"),
        spec=SCALED.searching(max_orders, freq, period),
        holdout=holdout,
        fill_gaps=fill_gaps,
        refit=refit,
        test_stationarity=True,
        order_by=_BY_FAMILY,
    ).forecasts


def forecast_all_families_refit(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    holdout: int = HOLDOUT,
    max_orders: OrderLimits = MAX_ORDERS,
    freq: str = "D",
    period: int = WEEK,
    preview: int = 20,
) -> DataFrame:
    """Evaluate each family's model on the holdout, refit it on the full history, and forecast.

    Refitting aligns step 1 with the day after the history ends. Each row includes its model's
    ``fit_end`` and the initial fit's holdout predictions. In addition to the ``forecast_sales``
    outputs, writes the refitted models' ``coefficients`` with standard errors (CSV) and the first
    ``preview`` forecasts as ``preview.json``.
    """
    out = Workspace(spark, output_dir, "forecast_all_families_refit")
    spec = replace(SCALED, with_estimates=True).searching(max_orders, freq, period)
    result = forecast_sales(
        *_read_sales_tables(spark, data),
        out,
        spec=spec,
        holdout=holdout,
        refit=True,
        order_by=_BY_FAMILY,
    )
    out.write_csv("coefficients", arima.estimate_rows(result.models, FAMILY))
    out.report(
        "preview",
        [row.asDict() for row in result.forecasts.orderBy(*_BY_FAMILY).take(preview)],
    )
    holdout_preds = compute_forecast_metrics(result.held_out, FAMILY).selectExpr(
        "family", "predicted AS holdout_predicted"
    )
    model_details = materialize(
        result.models.select("family", "fit_end").join(holdout_preds, "family", "left")
    )
    return result.forecasts.join(with_join_hint(model_details), "family").select(
        "id",
        "date",
        "store_nbr",
        "family",
        "fit_end",
        "holdout_predicted",
        "predicted_sales",
    )


def forecast_all_families_unscaled(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    holdout: int = HOLDOUT,
    refit: bool = False,
    max_orders: OrderLimits = MAX_ORDERS,
    freq: str = "D",
    period: int = WEEK,
) -> DataFrame:
    """Forecast every family without scaling, keeping zero-sales days and sorting the output by id.

    Writes input counts to ``inputs.json``. See ``forecast_sales`` for the other output files.
    """
    return forecast_sales(
        *_read_sales_tables(spark, data),
        Workspace(spark, output_dir, "forecast_all_families_unscaled"),
        spec=UNSCALED.searching(max_orders, freq, period),
        holdout=holdout,
        keep_zero_days=True,
        refit=refit,
        report_inputs=True,
        metrics=("rmse", "mae", "r2"),
        order_by=("id",),
    ).forecasts


def forecast_store_families(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    holdout: int = HOLDOUT,
    refit: bool = False,
    max_orders: OrderLimits = MAX_ORDERS,
    freq: str = "D",
    period: int = WEEK,
) -> DataFrame:
    """Produce store-level forecasts with one model per store and family.

    See ``forecast_sales`` for the output files. The ``models`` output can be used as ``saved_models``.
    """
    return forecast_sales(
        *_read_sales_tables(spark, data),
        Workspace(spark, output_dir, "forecast_store_families"),
        keys=STORE_FAMILY,
        spec=SCALED.searching(max_orders, freq, period),
        holdout=holdout,
        refit=refit,
    ).forecasts


def _forecast_periods(
    history: DataFrame,
    horizon: DataFrame,
    out: Workspace,
    spec: ModelSpec,
    holdout: int,
) -> DataFrame:
    freq = spec.freq
    steps = materialize(series.period_steps(horizon, FAMILY, freq))
    horizon_starts = steps.filter("step = 1").selectExpr(
        "family", "date AS first_planned"
    )
    with cached(series.all_totals(history, FAMILY, freq)) as totals:
        # Exclude the period in which the horizon starts: it is incomplete, so its total would bias the fit.
        complete_periods = totals.join(horizon_starts, "family", "left").filter(
            "coalesce(date < first_planned, true)"
        )
        split = _prepare_split(complete_periods, FAMILY, holdout)
        models = _fit_and_save(out, f"models_{freq}", split, FAMILY, spec)
        holdout_preds = arima.predict(models, series.holdout_days(split), FAMILY)
        future_preds = arima.predict(models, steps, FAMILY, keep=["freq", "n_train"])
        reports = {
            f"skipped_{freq}": arima.find_skipped_series(
                totals, split, models, FAMILY, steps
            ),
            f"fallbacks_{freq}": arima.fallbacks(
                models, FAMILY, held_out=holdout_preds, future=future_preds
            ),
        }
        if holdout:
            reports[f"metrics_{freq}"] = _format_metrics_report(
                compute_forecast_metrics(holdout_preds, FAMILY), FAMILY
            )
        _write_reports(out, reports)
    return future_preds.selectExpr(
        "freq",
        "family",
        "date AS period_start",
        "step",
        "n_train",
        "onpromo",
        "predicted_sales",
    )


def forecast_by_period(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    holdout: int = 0,
    max_orders: OrderLimits = MAX_ORDERS,
    freq: str = "WM",
    period: int = 0,
) -> DataFrame:
    """Forecast weekly and monthly sales totals, with one row per family and future period.

    ``freq`` may contain several frequencies. If ``period`` is unset, weekly and monthly series use
    yearly seasonality. Promotions covering part of a period are scaled up to the full period.
    Writes ``forecasts`` (CSV) and, for each frequency, ``models_<freq>``, ``skipped_<freq>``,
    ``fallbacks_<freq>`` and, if there is a holdout, ``metrics_<freq>``.
    """
    if not freq or set(freq) - set(SEASONS):
        raise ValueError(f"freq must consist of {', '.join(SEASONS)}, but is {freq!r}")
    out = Workspace(spark, output_dir, "forecast_by_period")
    history, horizon = _read_sales_tables(spark, data)
    daily_totals = materialize(
        series.all_totals(history, FAMILY).withColumnRenamed("onpromo", "onpromotion")
    )
    specs = (
        SCALED.searching(max_orders, freq_code, period or SEASONS[freq_code])
        for freq_code in sorted(set(freq))
    )
    results = run_concurrently(
        spark,
        *(
            partial(_forecast_periods, daily_totals, horizon, out, spec, holdout)
            for spec in specs
        ),
    )
    forecasts = reduce(DataFrame.union, results).orderBy(
        "freq", "family", "period_start"
    )
    return out.write_csv("forecasts", forecasts).fillna({"family": ""})


def sales_files_to_forecasts(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    holdout: int = HOLDOUT,
    max_orders: OrderLimits = MAX_ORDERS,
    freq: str = "D",
    period: int = WEEK,
) -> DataFrame:
    """Merge CSV deliveries into the history and horizon, then publish updated metrics and forecasts.

    Persists the merged tables in the ``history`` and ``horizon`` directories and all models in
    ``model_cache``. A rerun in the same directory, even after an interruption, fits only the
    families whose data has changed. Forecasts come from models fitted on the full history. See
    ``forecast_sales`` for the other output files.
    """
    out = Workspace(spark, output_dir, "sales_files_to_forecasts")
    merge_tasks = (
        partial(
            apply_deliveries,
            Workspace(spark, out.path(kind), "apply_deliveries"),
            data,
            kind,
        )
        for kind in ("history", "horizon")
    )
    return forecast_sales(
        *run_concurrently(spark, *merge_tasks),
        out,
        spec=SCALED.searching(max_orders, freq, period),
        holdout=holdout,
        refit=True,
        reuse_models=True,
        order_by=_BY_FAMILY,
    ).forecasts


def backtest_all_families(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    holdout: int = HOLDOUT,
    max_orders: OrderLimits = MAX_ORDERS,
    freq: str = "D",
    period: int = WEEK,
) -> DataFrame:
    """Backtest each family's selected model on its most recent days with nonzero sales.

    ``status`` is ``too_short`` if there are no training days, ``failed`` if the sales cannot be
    modelled, and ``ok`` otherwise. Writes ``models`` and ``backtest`` (Parquet), and ``metrics``
    (CSV) for the families with status ``ok``.
    """
    if holdout < 1:
        raise ValueError("A backtest needs at least one held-out day")
    out = Workspace(spark, output_dir, "backtest_all_families")
    status_expr = """CASE WHEN coalesce(n_train, 0) = 0 THEN 'too_short'
                     WHEN predicted IS NULL THEN 'failed' ELSE 'ok' END AS status"""
    history = series.filter_not_null(
        read_table(spark, data, "sales_history"), "family", "date"
    )
    with cached(series.all_totals(history, FAMILY, freq)) as totals:
        split = _prepare_split(totals, FAMILY, holdout)
        models = _fit_and_save(
            out, "models", split, FAMILY, SCALED.searching(max_orders, freq, period)
        )
        holdout_preds = arima.predict(models, series.holdout_days(split), FAMILY)
        family_metrics = (
            totals.groupBy("family")
            .agg(F.expr(f"greatest(count_if(sales != 0) - {holdout}, 0) AS n_train"))
            .join(compute_forecast_metrics(holdout_preds, FAMILY), "family", "left")
            .selectExpr("family", "n_train", status_expr, "predicted", *METRICS)
        )
        backtest, _ = run_concurrently(
            spark,
            partial(out.write_table, "backtest", family_metrics),
            partial(
                out.write_csv,
                "fallbacks",
                arima.fallbacks(models, FAMILY, held_out=holdout_preds),
            ),
        )
    out.write_csv(
        "metrics", _format_metrics_report(backtest.filter("status = 'ok'"), FAMILY)
    )
    return backtest


def cached_model_leaderboard(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    holdout: int = HOLDOUT,
    max_orders: OrderLimits = NARROW_SEARCH.orders,
    freq: str = "D",
    period: int = WEEK,
) -> DataFrame:
    """Rank families by holdout RMSE, fitting only those whose cached model is missing or stale.

    Caches ``models`` (Parquet) across runs in the same directory. Writes ``leaderboard`` (CSV).
    """
    out = Workspace(spark, output_dir, "cached_model_leaderboard")
    totals = series.all_totals(read_table(spark, data, "sales_history"), FAMILY, freq)
    model_name = F.concat(F.lit("sarimax_"), cache_name("family")).alias("model_name")
    with cached(_prepare_split(totals, FAMILY, holdout, keep_zero_days=True)) as split:
        models = fit_or_load_models(
            split,
            FAMILY,
            UNSCALED.searching(max_orders, freq, period),
            out.path("models"),
        )
        holdout_preds = _predict_holdout(models, split, FAMILY)
        out.write_csv(
            "fallbacks", arima.fallbacks(models, FAMILY, held_out=holdout_preds)
        )
    family_metrics = compute_forecast_metrics(holdout_preds, FAMILY).select(
        "family", model_name, "predicted", "rmse"
    )
    leaderboard = ranking.with_global_row_number(family_metrics, ["rmse", "family"])
    out.write_csv(
        "leaderboard",
        leaderboard.orderBy("position").select("family", "rmse", "model_name"),
    )
    return leaderboard


def _read_family_rows(
    spark: SparkSession, data: Inputs, table: str, family: str
) -> DataFrame:
    return read_table(spark, data, table).filter(F.col("family") == family)


def _validate_series(split: DataFrame, family: str, holdout: int) -> None:
    status_rows = series.training_status(split, FAMILY).collect()
    if not status_rows:
        raise ValueError(f"The history has no sales of the family {family!r}")
    if status_rows[0].status == "too_short":
        raise ValueError(
            f"{family!r} has too short a history for a hold-out of {holdout} days"
        )
    if status_rows[0].status == "bad_values":
        raise ValueError(
            f"{family!r} has a day with sales of -1 or less, which cannot be modelled"
        )


def forecast_one_family(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    family: str = DEFAULT_FAMILY,
    holdout: int = HOLDOUT,
    max_orders: OrderLimits = MAX_ORDERS,
    freq: str = "D",
    period: int = WEEK,
) -> DataFrame:
    """Fit and forecast one family, raising ``ValueError`` if it is unknown or cannot be modelled.

    Writes ``stationarity_<family>.json``, ``orders_<family>.json`` and ``model_<family>``
    (Parquet). The CSV outputs are ``coefficients_<family>`` (with standard errors),
    ``performance_<family>`` and, if the family has horizon rows, ``forecast_<family>``.
    """
    out = Workspace(spark, output_dir, "forecast_one_family")
    totals = series.all_totals(
        _read_family_rows(spark, data, "sales_history", family), FAMILY, freq
    )
    with cached(_prepare_split(totals, FAMILY, holdout)) as split:
        _validate_series(split, family, holdout)
        (adf_result,) = stationarity.augmented_dickey_fuller(split, FAMILY).collect()
        out.report(f"stationarity_{family}", adf_result.asDict())
        spec = SCALED_PROMOTIONS.searching(max_orders, freq, period)
        model = _fit_and_save(out, f"model_{family}", split, FAMILY, spec)
        (best_fit,) = model.select(
            "p", "d", "q", "sp", "sd", "sq", "aic", "notes", "message"
        ).collect()
        if best_fit.message:
            raise ValueError(f"No model fits {family!r}: {best_fit.message}")
        out.report(f"orders_{family}", best_fit.asDict())
        holdout_preds = _predict_holdout(model, split, FAMILY)
    horizon = _read_family_rows(spark, data, "sales_horizon", family)
    steps = series.horizon_steps(
        horizon.withColumn("date", period_start("date", freq)), FAMILY
    )
    future_preds = materialize(
        arima.predict(model, steps.drop("n_rows", "n_steps"), FAMILY)
    )
    reports = {
        f"coefficients_{family}": arima.estimate_rows(model, FAMILY),
        f"performance_{family}": _format_metrics_report(
            compute_forecast_metrics(holdout_preds, FAMILY), FAMILY
        ),
        f"fallbacks_{family}": arima.fallbacks(
            model, FAMILY, held_out=holdout_preds, future=future_preds
        ),
    }
    _write_reports(out, reports)
    forecasts = series.join_forecast(horizon, future_preds, FAMILY, freq)
    if future_preds.isEmpty():
        log.warning("%r has no future rows, so no forecast is written", family)
        return forecasts
    return out.write_csv(f"forecast_{family}", forecasts).fillna({"family": ""})


def one_family_report(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    family: str = DEFAULT_FAMILY,
    holdout: int = HOLDOUT,
    since: str = "2017-01-01",
    max_orders: OrderLimits = MAX_ORDERS,
    freq: str = "D",
    period: int = WEEK,
) -> DataFrame:
    """Report holdout metrics for one family's cached model, including RMSE relative to mean sales.

    Caches ``models`` (Parquet) across runs in the same directory. Writes ``chart_<family>``
    (Parquet), which contains the history from ``since`` onwards and the holdout predictions.
    """
    out = Workspace(spark, output_dir, "one_family_report")
    totals = series.all_totals(
        _read_family_rows(spark, data, "sales_history", family), FAMILY, freq
    )
    with cached(_prepare_split(totals, FAMILY, holdout, keep_zero_days=True)) as split:
        _validate_series(split, family, holdout)
        model = fit_or_load_models(
            split,
            FAMILY,
            UNSCALED.searching(max_orders, freq, period),
            out.path("models"),
        )
        split_with_mean = split.withColumn(
            "mean_sales", F.avg("sales").over(series.full_series_window(FAMILY))
        )
        holdout_preds = _predict_holdout(model, split_with_mean, FAMILY)
        out.write_csv(
            f"fallbacks_{family}",
            arima.fallbacks(model, FAMILY, held_out=holdout_preds),
        )
        out.write_table(
            f"chart_{family}",
            series.build_chart_rows(split, holdout_preds, FAMILY, since),
        )
    report = compute_forecast_metrics(holdout_preds, ["family", "mean_sales"]).select(
        "family",
        "predicted",
        *METRICS,
        "mean_sales",
        relative_rmse().alias("relative_rmse"),
    )
    return out.write_table(f"report_{family}", report)
