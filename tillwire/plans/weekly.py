"""Backtests, forecasts and comparisons with the fixed weekly model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwire.functions.names import to_folder_parts, from_folder_parts, model_name
from tillwire.functions.numeric import denoised
from tillwire.operators import ranking, series, weekly_model
from tillwire.operators.accuracy import METRICS, compute_forecast_metrics, relative_rmse
from tillwire.operators.series import FAMILY, HOLDOUT, STORE_FAMILY, Keys
from tillwire.sources.storage import materialize
from tillwire.sources.tables import Inputs, read_table
from tillwire.sources.workspace import Workspace


def _read_and_split_history(
    spark: SparkSession,
    data: Inputs,
    keys: Keys,
    holdout: int,
    keep_zero_days: bool = False,
    gather: bool = False,
) -> DataFrame:
    history = read_table(spark, data, "sales_history")
    return series.split_history(history, keys, holdout, keep_zero_days, gather)


def _read_sales_tables(
    spark: SparkSession, data: Inputs
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data, "sales_history"), read_table(
        spark, data, "sales_horizon"
    )


def _forecast_dates(history: DataFrame, horizon: DataFrame, keys: Keys) -> DataFrame:
    """Fit on the full history and return one forecast per series and future date."""
    models = weekly_model.fit(series.split_history(history, keys, holdout=0), keys)
    return weekly_model.predict(models, series.dated_steps(horizon, keys), keys)


def _forecast_rows(
    spark: SparkSession, data: Inputs, keys: Keys, holdout: int
) -> tuple[DataFrame, DataFrame]:
    """Return one forecast per horizon row, and the underlying materialized per-series forecasts."""
    horizon = read_table(spark, data, "sales_horizon")
    models = weekly_model.fit(_read_and_split_history(spark, data, keys, holdout), keys)
    predictions = weekly_model.predict(
        models, series.horizon_steps(horizon, keys), keys
    )
    series_forecasts = materialize(
        predictions.select(*keys, "date", denoised("predicted_sales"))
    )
    return series.join_forecast(horizon, series_forecasts, keys), series_forecasts


def weekly_model_backtest(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    holdout: int = HOLDOUT,
) -> DataFrame:
    """Evaluate the weekly model on a holdout of each family's last selling days.

    Writes ``metrics`` (CSV).
    """
    workspace = Workspace(spark, output_dir, "weekly_model_backtest")
    predictions = weekly_model.predict_holdout(
        _read_and_split_history(spark, data, FAMILY, holdout), FAMILY
    )
    metrics = (
        compute_forecast_metrics(
            predictions, ["family", "n_train", "beta", "mean_sales"]
        )
        .withColumn("relative_rmse", relative_rmse())
        .select(
            "family", "n_train", *map(denoised, ("beta", *METRICS, "relative_rmse"))
        )
    )
    return workspace.write_csv("metrics", metrics).fillna({"family": ""})


def weekly_model_forecast(
    spark: SparkSession, data: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Forecast each store and family's horizon rows with a weekly model fitted on its full history.

    Writes ``forecasts`` (CSV, sorted by id).
    """
    workspace = Workspace(spark, output_dir, "weekly_model_forecast")
    forecasts, _ = _forecast_rows(spark, data, STORE_FAMILY, holdout=0)
    return workspace.write_csv("forecasts", forecasts.orderBy("id")).fillna(
        {"family": ""}
    )


def export_family_forecasts(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    holdout: int = HOLDOUT,
) -> DataFrame:
    """Write weekly-model forecasts partitioned by family and return the written rows.

    Writes ``forecasts/folder=forecast_<family>`` (CSV). Families whose sanitized names collide
    share a folder and are distinguished by the family column. A name that is too long for one folder
    is split across nested folders.
    """
    workspace = Workspace(spark, output_dir, "export_family_forecasts")
    forecasts, series_forecasts = _forecast_rows(spark, data, FAMILY, holdout)
    folder_parts = to_folder_parts(F.concat(F.lit("forecast_"), model_name("family")))
    max_depth = series_forecasts.agg(F.max(F.size(folder_parts))).first()[0] or 1
    partition_cols = {
        f"folder{level or ''}": F.get(folder_parts, level) for level in range(max_depth)
    }
    written = workspace.write_csv(
        "forecasts",
        forecasts.withColumns(partition_cols).hint("rebalance", *partition_cols),
        list(partition_cols),
    )
    return written.fillna({"family": ""}).select(
        *forecasts.columns, from_folder_parts(*partition_cols).alias("folder")
    )


def history_with_forecast(
    spark: SparkSession,
    data: Inputs,
    *,
    holdout: int = HOLDOUT,
    since: str = "2017-01-01",
) -> DataFrame:
    """Build each family's chart data: recent history and the holdout forecast.

    Zero-sales days are kept. The forecast is aligned with the holdout dates for comparison with
    actual sales.
    """
    split = materialize(
        _read_and_split_history(spark, data, FAMILY, holdout, keep_zero_days=True)
    )
    chart_rows = series.build_chart_rows(
        split, weekly_model.predict_holdout(split, FAMILY), FAMILY, since
    )
    return chart_rows.withColumn("sales", denoised("sales"))


def store_leaderboard(
    spark: SparkSession, data: Inputs, *, holdout: int = HOLDOUT
) -> DataFrame:
    """Rank all store and family series by holdout RMSE, overall and within their family.

    Zero-sales days are kept. RMSE is compared to six decimals, with ties broken by family, then store.
    """
    split = _read_and_split_history(
        spark, data, STORE_FAMILY, holdout, keep_zero_days=True
    )
    errors = compute_forecast_metrics(
        weekly_model.predict_holdout(split, STORE_FAMILY), STORE_FAMILY
    )
    sort_keys = [F.round("rmse", 6), "family", "store_nbr"]
    ranked = ranking.with_global_row_number(
        errors.select(*STORE_FAMILY, "rmse"), sort_keys
    )
    return ranking.with_group_row_number(ranked, "family", "family_position")


def rolling_backtest(
    spark: SparkSession, data: Inputs, *, fold_days: int = HOLDOUT, min_days: int = 56
) -> DataFrame:
    """Run an expanding-window backtest for each store and family to assess model stability.

    Fold f holds out the f-th last block of ``fold_days`` selling days and trains on all earlier days.
    Each fold requires at least ``min_days`` training days.
    """
    split = _read_and_split_history(spark, data, STORE_FAMILY, holdout=0, gather=True)
    errors = weekly_model.rolling_backtest_errors(
        split, STORE_FAMILY, fold_days, min_days
    )
    return errors.select(
        *STORE_FAMILY, "fold", "fit_end", denoised("beta"), "rmse", "mae"
    )


def compare_zero_day_handling(
    spark: SparkSession, data: Inputs, *, holdout: int = HOLDOUT
) -> DataFrame:
    """Compare each store and family's holdout RMSE with zero-sales days dropped and kept.

    Each variant holds out its own last days. ``better`` is dropped, kept or tie, and null where
    either variant cannot be modelled.
    """
    keys = [*STORE_FAMILY, "variant"]
    # Explode the variants before the daily aggregation so that it shares one sort with model fitting.
    variants = (
        series.colocate_series_rows(
            read_table(spark, data, "sales_history"), STORE_FAMILY
        )
        .selectExpr("*", "explode(array('dropped', 'kept')) AS variant")
        .filter("variant = 'kept' OR sales != 0 OR onpromotion != 0")
        .transform(series.gathered_totals, keys)
        .filter("variant = 'kept' OR sales != 0")
    )
    split = series.split_holdout(variants, keys, holdout)
    predictions = weekly_model.predict_holdout(split, keys, keep_unusable=True)
    return (
        compute_forecast_metrics(predictions, keys)
        .groupBy(*STORE_FAMILY)
        .agg(
            F.expr("max(IF(variant = 'dropped', rmse, NULL)) AS rmse_dropped"),
            F.expr("max(IF(variant = 'kept', rmse, NULL)) AS rmse_kept"),
        )
        .selectExpr(
            "*",
            """CASE WHEN rmse_dropped = rmse_kept OR abs(rmse_dropped - rmse_kept) < 1e-6 THEN 'tie'
                    WHEN rmse_dropped < rmse_kept THEN 'dropped'
                    WHEN rmse_dropped > rmse_kept THEN 'kept' END AS better""",
        )
    )


def compare_store_and_family_models(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compare each family-level forecast with the sum of its store-level forecasts, by date.

    A large difference indicates that the aggregation level matters, or that many stores have no model.
    """
    # Explode each row into its store's scope and the "all" scope, so one pass fits both levels.
    scope = F.explode(F.array(F.col("store_nbr").cast("string"), F.lit("all")))
    history, horizon = (
        df.withColumn("scope", scope) for df in _read_sales_tables(spark, data)
    )
    return (
        _forecast_dates(history, horizon, ["scope", "family"])
        .groupBy("family", "date")
        .agg(
            F.expr(
                "max(predicted_sales) FILTER (WHERE scope = 'all') AS family_forecast"
            ),
            F.expr(
                "coalesce(sum(predicted_sales) FILTER (WHERE scope != 'all'), 0D) AS store_forecast_sum"
            ),
            F.expr("count_if(scope != 'all') AS n_stores"),
        )
        .filter("family_forecast IS NOT NULL")
        .withColumns(
            {name: denoised(name) for name in ("family_forecast", "store_forecast_sum")}
        )
    )


def promotion_uplift(spark: SparkSession, data: Inputs) -> DataFrame:
    """Estimate the sales uplift from planned promotions for each store and family.

    Uplift is the forecast with promotions minus the forecast without them, summed over the horizon.
    """
    metric_cols = ("beta", "with_promotions", "without_promotions", "uplift")
    return (
        _forecast_dates(*_read_sales_tables(spark, data), STORE_FAMILY)
        .groupBy(*STORE_FAMILY, "beta")
        .agg(
            F.expr("count(*) AS n_steps"),
            F.expr("sum(predicted_sales) AS with_promotions"),
            F.expr(
                f"sum({weekly_model.prediction(promotions='0')}) AS without_promotions"
            ),
        )
        .selectExpr("*", "with_promotions - without_promotions AS uplift")
        .select(*STORE_FAMILY, "n_steps", *map(denoised, metric_cols))
    )


def weekly_model_summary(
    spark: SparkSession, data: Inputs, *, holdout: int = HOLDOUT
) -> DataFrame:
    """Summarise each store and family's weekly model by coefficient, variance, AIC and BIC.

    ``beta`` is the effect of one promoted item on ln(1 + sales).
    """
    models = weekly_model.fit(
        _read_and_split_history(spark, data, STORE_FAMILY, holdout), STORE_FAMILY
    )
    summary_cols = map(denoised, ("beta", "sigma2", "loglik", "aic", "bic"))
    return weekly_model.with_likelihood(models).select(
        *STORE_FAMILY, "n_obs", "fit_end", *summary_cols
    )


def residual_diagnostics(
    spark: SparkSession, data: Inputs, *, holdout: int = HOLDOUT
) -> DataFrame:
    """Check each store and family's weekly-model residuals for signs of model misspecification.

    A large ``jarque_bera`` indicates non-normal residuals, a large ``ljung_box`` indicates
    autocorrelation, and a ``variance_ratio`` far from 1 indicates heteroskedasticity.
    """
    split = _read_and_split_history(spark, data, STORE_FAMILY, holdout)
    statistic_cols = (
        "skewness",
        "kurtosis",
        "jarque_bera",
        "ljung_box",
        "variance_ratio",
    )
    diagnostics = weekly_model.residual_diagnostics(split, STORE_FAMILY)
    return diagnostics.select(*STORE_FAMILY, "n", *map(denoised, statistic_cols))
