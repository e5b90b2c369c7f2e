"""Jobs that fit, list, forecast from and refresh saved store-and-family models.

``saved_models`` can be the ``models`` table of any job that fits a model per store and family.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwire.functions.numeric import denoised, finite_or_null
from tillwire.kernels.series_model import TERM_SIGNS
from tillwire.operators import arima, series, weekly_model
from tillwire.operators.arima import MAX_ORDERS, OrderLimits, ModelSpec
from tillwire.operators.frames import cached
from tillwire.operators.series import HOLDOUT, STORE_FAMILY, WEEK
from tillwire.sources.keyed_table import KeyedTable
from tillwire.sources.storage import materialize
from tillwire.sources.tables import Inputs, read_table, table_path
from tillwire.sources.workspace import Workspace

STORES_PER_PARTITION = 8
WARM_UP_DAYS = 14

_PARAMETERS = (
    *STORE_FAMILY,
    "fit_end",
    "d",
    "sd",
    "intercept AS mu",
    "beta",
    *TERM_SIGNS,
)


def _load_latest_models(spark: SparkSession, data: Inputs) -> DataFrame:
    return arima.get_latest_models(
        arima.with_defaults(read_table(spark, data, "saved_models")), STORE_FAMILY
    )


def saved_model_coefficients(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the latest saved model of each series, one row per coefficient.

    ``term`` is beta, ar, ma, sar or sma, and ``lag`` is measured in selling days.
    """
    return arima.coefficient_rows(
        _load_latest_models(spark, data), ["model_id", *STORE_FAMILY]
    )


def forecast_from_saved_models(
    spark: SparkSession, data: Inputs, *, min_days: int = WARM_UP_DAYS + 1
) -> DataFrame:
    """Forecast future days from each series' latest saved model and current history.

    Models are not refitted. The forecast is null where an unstable model overflows. Series with
    a malformed model row are excluded; ``export_model_forecasts`` reports them.
    """
    split = series.split_history(
        read_table(spark, data, "sales_history"), STORE_FAMILY, holdout=0, gather=True
    )
    models = arima.resume_from_history(
        _load_latest_models(spark, data), split, STORE_FAMILY, min_days
    )
    steps = series.dated_steps(read_table(spark, data, "sales_horizon"), STORE_FAMILY)
    return (
        arima.predict(
            models, steps.drop("n_rows", "n_steps"), STORE_FAMILY, keep=["model_id"]
        )
        .withColumn("predicted_sales", finite_or_null(F.expm1("log_forecast")))
        .select(*STORE_FAMILY, "date", "model_id", "step", denoised("predicted_sales"))
    )


def _split_nonzero_days(totals: DataFrame, holdout: int) -> DataFrame:
    nonzero_days = series.drop_zero_days(
        series.filter_not_null(totals, *STORE_FAMILY, "date")
    )
    return series.split_holdout(nonzero_days, STORE_FAMILY, holdout)


def fit_store_models(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    holdout: int = HOLDOUT,
    max_orders: OrderLimits = MAX_ORDERS,
    period: int = WEEK,
) -> DataFrame:
    """Select, fit and save a daily model per store and family for later forecast runs.

    Writes ``models`` (Parquet) and ``skipped`` (CSV). Returns the saved parameters;
    ``mu`` is the level of an undifferenced series.
    """
    workspace = Workspace(spark, output_dir, "fit_store_models")
    spec = ModelSpec().searching(max_orders, "D", period)
    with cached(
        series.all_totals(read_table(spark, data, "sales_history"), STORE_FAMILY)
    ) as totals:
        split = _split_nonzero_days(totals, holdout)
        models = workspace.write_table(
            "models", arima.fit(split, STORE_FAMILY, spec).drop("candidates")
        )
        workspace.write_csv(
            "skipped", arima.find_skipped_series(totals, split, models, STORE_FAMILY)
        )
    return models.selectExpr("model_id", *_PARAMETERS)


def export_model_forecasts(
    spark: SparkSession, data: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Update each saved model's state with all sales since its fit, and write its forecasts.

    Models are not refitted. Writes three CSV outputs: ``forecasts`` (one row per series and future
    date), ``fallbacks``, and ``skipped``, which also lists the malformed model rows.
    """
    workspace = Workspace(spark, output_dir, "export_model_forecasts")
    steps = materialize(
        series.dated_steps(read_table(spark, data, "sales_horizon"), STORE_FAMILY)
    )
    with cached(
        series.all_totals(read_table(spark, data, "sales_history"), STORE_FAMILY)
    ) as totals:
        split = _split_nonzero_days(totals, holdout=0)
        models = materialize(
            arima.resume_from_history(
                _load_latest_models(spark, data), split, STORE_FAMILY
            )
        )
        workspace.write_csv(
            "skipped",
            arima.find_skipped_series(totals, split, models, STORE_FAMILY, steps),
        )
    predictions = arima.predict(
        models, steps.drop("n_rows", "n_steps"), STORE_FAMILY, keep=["model_id"]
    )
    workspace.write_csv(
        "fallbacks", arima.overflows(predictions, STORE_FAMILY, "future")
    )
    forecasts = predictions.select(
        *STORE_FAMILY, "date", "model_id", "step", "predicted_sales"
    )
    return workspace.write_csv("forecasts", forecasts).fillna({"family": ""})


def fit_once_forecast_later(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    holdout: int = HOLDOUT,
    max_orders: OrderLimits = MAX_ORDERS,
    period: int = WEEK,
) -> DataFrame:
    """Run ``fit_store_models``, then ``export_model_forecasts`` using only the models just saved.

    The jobs write to the ``fit`` and ``forecast`` folders. Returns each forecast series' saved
    parameters, with its forecasts in date order as ``predicted``.
    """
    workspace = Workspace(spark, output_dir, "fit_once_forecast_later")
    models = fit_store_models(
        spark,
        data,
        workspace.path("fit"),
        holdout=holdout,
        max_orders=max_orders,
        period=period,
    )
    forecast_inputs = {
        name: table_path(data, name) for name in ("sales_history", "sales_horizon")
    }
    forecast_inputs["saved_models"] = workspace.path("fit") + "/models"
    ordered_predictions = F.sort_array(
        F.collect_list(F.struct("step", "predicted_sales"))
    )["predicted_sales"]
    forecasts = export_model_forecasts(
        spark, forecast_inputs, workspace.path("forecast")
    ).groupBy(*STORE_FAMILY)
    return models.drop("model_id").join(
        forecasts.agg(ordered_predictions.alias("predicted")), list(STORE_FAMILY)
    )


def track_saved_model_errors(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute day-ahead error metrics for every saved model version on the sales since its fit.

    ``bias`` is the mean of forecast minus actual sales. ``naive_rmse`` is the RMSE of a seasonal naive
    baseline with a lag of seven selling days; a model whose ``rmse`` exceeds it is no longer useful.
    A series' first 14 days are used only for warm-up. Metrics are null if there are no days to
    evaluate or the model overflows.
    """
    saved_models = arima.with_defaults(read_table(spark, data, "saved_models"))
    split = series.split_history(
        read_table(spark, data, "sales_history"), STORE_FAMILY, holdout=0
    )
    metric_exprs = {
        "rmse": "sqrt(avg(pow(predicted_sales - sales, 2)))",
        "mae": "avg(abs(predicted_sales - sales))",
        "bias": "avg(predicted_sales - sales)",
        "naive_rmse": "sqrt(avg(pow(week_before - sales, 2)))",
    }
    aggregates = (
        finite_or_null(F.expr(expr)).alias(name) for name, expr in metric_exprs.items()
    )
    forecasts = arima.day_ahead_forecasts(
        saved_models, split, STORE_FAMILY, WARM_UP_DAYS
    )
    errors = forecasts.groupBy("model_id").agg(
        F.count("*").alias("n_days"), *aggregates
    )
    return (
        saved_models.join(errors, "model_id", "left")
        .fillna({"n_days": 0})
        .select("model_id", *STORE_FAMILY, "n_days", *map(denoised, metric_exprs))
    )


def _fit_missing_and_stale(split: DataFrame, current_models: DataFrame) -> DataFrame:
    """Fit weekly models for series that have no model or have training days after its ``fit_end``."""
    last_day = F.max("date").over(series.full_series_window(STORE_FAMILY))
    fit_end_dates = current_models.selectExpr(
        *STORE_FAMILY, "source_id", "fit_end AS known_until"
    )
    training_days = (
        split.filter("t <= n_train")
        .withColumn("last_day", last_day)
        .join(fit_end_dates, list(STORE_FAMILY), "left")
        .filter("known_until IS NULL OR known_until < last_day")
        .selectExpr("*", "IF(known_until IS NULL, 'fitted', 'refitted') AS action")
    )
    empty_term_exprs = (
        f"CAST(array() AS ARRAY<DOUBLE>) AS {term}" for term in TERM_SIGNS
    )
    fitted_models = weekly_model.fit(
        training_days, [*STORE_FAMILY, "source_id", "action"]
    ).selectExpr(
        *STORE_FAMILY,
        "source_id",
        "action",
        "fit_end",
        "0 AS d",
        "1 AS sd",
        "beta",
        *empty_term_exprs,
    )
    return arima.with_defaults(
        fitted_models.withColumn("model_id", arima.model_id(STORE_FAMILY))
    )


def refresh_model_store(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    holdout: int = HOLDOUT,
) -> DataFrame:
    """Reuse up-to-date models, refit stale ones as weekly models, and fit series that have none.

    Upserts into ``models`` (Parquet, one row per series), which persists across runs in the same
    folder; only partitions with changes are rewritten. ``source_id`` identifies the saved model a row
    originated from, and any newer saved model replaces the row. ``action`` is reused, refitted or fitted.
    """
    workspace = Workspace(spark, output_dir, "refresh_model_store")
    keys = list(STORE_FAMILY)
    source_models = _load_latest_models(spark, data).selectExpr(
        "*", "model_id AS source_id", "'reused' AS action"
    )
    partition_expr = F.expr(f"store_nbr div {STORES_PER_PARTITION}")
    model_table = KeyedTable(
        spark, workspace.path("models"), source_models.schema, keys, partition_expr
    )
    existing_models = model_table.read()
    seen_ids = existing_models.selectExpr(*keys, "source_id AS seen")
    new_models = (
        source_models.join(seen_ids, keys, "left")
        .filter("seen IS NULL OR seen < source_id")
        .drop("seen")
    )
    current_models = existing_models.join(new_models, keys, "left_anti").unionByName(
        new_models
    )
    split = series.split_history(
        read_table(spark, data, "sales_history"), keys, holdout
    )
    with cached(_fit_missing_and_stale(split, current_models)) as fitted_models:
        model_table.upsert(
            new_models.join(fitted_models, keys, "left_anti").unionByName(fitted_models)
        )
    return model_table.read().select(
        *keys, "action", "d", "sd", denoised("beta"), "fit_end"
    )
