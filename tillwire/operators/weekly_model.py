"""Weekly seasonal naive model: forecast the sales of seven days earlier, adjusted for promotions.

This is a seasonal ARIMA (0,0,0)(0,1,0,7) of ``y = ln(1 + sales)`` on promotions ``x``. Its single
coefficient has a closed-form solution, so fitting and forecasting need only windows and sums.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwire.functions.numeric import denoised
from tillwire.operators.accuracy import compute_forecast_metrics
from tillwire.operators.series import (
    HOLDOUT,
    WEEK,
    Keys,
    date_ordered_window,
    summarise_training,
    training_days,
    full_series_window,
)

MIN_DAYS = WEEK + 1

_SAME_WEEKDAY = f"last_week[int((step - 1) % {WEEK})]"


def prediction(promotions: str = "onpromo") -> str:
    """Return SQL for the predicted sales at ``step``. The row must include its series' model columns."""
    return f"expm1(log1p({_SAME_WEEKDAY}.sales) + beta * ({promotions} - {_SAME_WEEKDAY}.onpromo))"


def _with_weekly_differences(split_df: DataFrame, keys: Keys) -> DataFrame:
    """Add the lag-7 differences ``dy`` and ``dx``, which are null in the first week and on holdout days."""
    date_window = date_ordered_window(keys)
    lagged_columns = {
        f"old_{name}": F.lag(name, WEEK).over(date_window)
        for name in ("sales", "onpromo")
    }
    return split_df.withColumns(lagged_columns).selectExpr(
        "*",
        "IF(t <= n_train, log1p(sales) - log1p(old_sales), NULL) AS dy",
        "IF(t <= n_train, onpromo - old_onpromo, NULL) AS dx",
    )


def _fit_all(split_df: DataFrame, keys: Keys) -> DataFrame:
    """Return a model row for every series. Only ``usable`` series have a ``last_week`` to forecast from."""
    beta = "coalesce(try_divide(sum(dx * dy), sum(dx * dx)), 0D)"
    day_struct = "struct(t - n_train AS step, date, sales, onpromo)"
    aggregates = (
        "max(n_train) AS n_train",
        "avg(sales) AS mean_sales",
        f"bool_and(n_train >= {MIN_DAYS} AND (t > n_train OR sales > -1)) AS usable",
        f"{beta} AS beta",
        f"try_divide(greatest(sum(dy * dy) - {beta} * sum(dx * dy), 0D), count(dy)) AS sigma2",
        f"sort_array(collect_list(IF(t > n_train - {WEEK}, {day_struct}, NULL))) AS tail",
    )
    return (
        _with_weekly_differences(split_df, keys)
        .groupBy(*keys)
        .agg(*map(F.expr, aggregates))
        .selectExpr(
            "* EXCEPT (tail)",
            f"IF(usable, slice(tail, 1, {WEEK}), NULL) AS last_week",
            f"get(tail, {WEEK - 1}).date AS fit_end",
            "filter(tail, day -> day.step > 0) AS held_out",
        )
    )


def fit(split_df: DataFrame, keys: Keys) -> DataFrame:
    """Fit a model for each series with more than a week of training days, all with sales above -1.

    ``beta`` is the no-intercept least-squares slope of the weekly differences of ``y`` on those of
    ``x``, or 0 if promotions never change; ``sigma2`` is the mean squared residual. Forecasts start
    from the ``last_week`` of training.
    """
    return _fit_all(split_df, keys).filter("usable").drop("usable", "held_out")


def predict(models: DataFrame, steps: DataFrame, keys: Keys) -> DataFrame:
    """Join rows of ``step`` and ``onpromo`` to their model and add ``predicted_sales``."""
    return steps.join(models, list(keys)).withColumn(
        "predicted_sales", F.expr(prediction())
    )


def predict_holdout(
    split_df: DataFrame, keys: Keys, keep_unusable: bool = False
) -> DataFrame:
    """Fit on the training days and forecast the holdout days in a single pass.

    Series without a model are dropped, or get null forecasts if ``keep_unusable`` is set.
    """
    return (
        _fit_all(split_df, keys)
        .filter(F.col("usable") | F.lit(keep_unusable))
        .selectExpr("* EXCEPT (usable, held_out)", "inline(held_out)")
        .withColumn("predicted_sales", F.expr(prediction()))
    )


def with_likelihood(models: DataFrame) -> DataFrame:
    """Add ``n_obs``, the Gaussian ``loglik``, ``aic`` and ``bic``. The last three are null for an exact fit."""
    return models.withColumn("sigma2", denoised("sigma2")).selectExpr(
        "*",
        f"n_train - {WEEK} AS n_obs",
        "-n_obs / 2 * (ln(2 * pi() * sigma2) + 1) AS loglik",
        "4 - 2 * loglik AS aic",
        "2 * ln(n_obs) - 2 * loglik AS bic",
    )


def rolling_backtest_errors(
    split_df: DataFrame, keys: Keys, fold_days: int = HOLDOUT, min_days: int = 8 * WEEK
) -> DataFrame:
    """Run an expanding-window backtest on the training days in folds of ``fold_days``; fold 1 is the latest.

    Each day belongs to one fold, and each fold's model is computed from running sums over earlier
    folds. This evaluates all folds in a single pass, whereas refitting would take one pass per fold.
    """
    if fold_days < WEEK or min_days < MIN_DAYS:
        raise ValueError(f"Folds need at least {WEEK} days, and {MIN_DAYS} to train on")
    folds = (
        training_days(_with_weekly_differences(split_df, keys), min_days + fold_days)
        .groupBy(*keys, F.expr(f"int((n_train - t) div {fold_days}) + 1").alias("fold"))
        .agg(
            F.expr("sort_array(collect_list(struct(t, sales, onpromo))) AS days"),
            F.expr("sum(dx * dy) AS sxy"),
            F.expr("sum(dx * dx) AS sxx"),
            F.expr("min(t) - 1 AS n_train"),
            F.expr("max(date) AS last_date"),
            F.expr("min(sales) AS lowest"),
        )
    )
    fold_window = Window.partitionBy(*keys).orderBy(F.desc("fold"))
    prior_folds_window = fold_window.rowsBetween(Window.unboundedPreceding, -1)
    all_folds_window = fold_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slope = F.try_divide(
        F.sum("sxy").over(prior_folds_window), F.sum("sxx").over(prior_folds_window)
    )
    models = folds.withColumns(
        {
            "beta": F.coalesce(slope, F.lit(0.0)),
            "fit_end": F.lag("last_date").over(fold_window),
            "last_week": F.slice(F.lag("days").over(fold_window), -WEEK, WEEK),
            "usable": F.min("lowest").over(all_folds_window) > -1,
        }
    ).filter(f"usable AND n_train >= {min_days}")
    fold_keys = [*keys, "fold", "fit_end", "beta"]
    predictions = (
        models.selectExpr(*fold_keys, "n_train", "last_week", "inline(days)")
        .selectExpr("*", "t - n_train AS step")
        .withColumn("predicted_sales", F.expr(prediction()))
    )
    return compute_forecast_metrics(predictions, fold_keys)


def residual_diagnostics(
    split_df: DataFrame, keys: Keys, min_days: int = 4 * WEEK
) -> DataFrame:
    """Test each series' ``n`` residuals for normality, lag-1 autocorrelation and heteroskedasticity.

    ``variance_ratio`` divides the sum of squared residuals in the last third by that in the first
    third. All statistics are null if the residuals are constant.
    """
    series_window = full_series_window(keys)
    date_window = date_ordered_window(keys)
    differenced = training_days(
        _with_weekly_differences(split_df, keys), min_days
    ).withColumns(
        {
            "sxy": F.sum(F.expr("dx * dy")).over(series_window),
            "sxx": F.sum(F.expr("dx * dx")).over(series_window),
            **{
                f"mean_{name}": F.avg(name).over(series_window) for name in ("dy", "dx")
            },
            **{
                f"previous_{name}": F.lag(name).over(date_window)
                for name in ("dy", "dx")
            },
        }
    )
    residuals = differenced.selectExpr(
        "*",
        "coalesce(try_divide(sxy, sxx), 0D) AS beta",
        "dy - beta * dx AS e",
        "mean_dy - beta * mean_dx AS mean_e",
        "(e - mean_e) * (previous_dy - beta * previous_dx - mean_e) AS neighbours",
        f"rint((n_train - {WEEK}) / 3) AS third",
    )
    moments = summarise_training(
        residuals,
        keys,
        "count(e) AS n",
        "var_pop(e) >= 1e-12 AS varies",
        "skewness(e) AS skew",
        "kurtosis(e) AS excess",
        "try_divide(sum(neighbours), count(e) * var_pop(e)) AS r",
        f"sum(IF(t <= {WEEK} + third, e * e, NULL)) AS early",
        "sum(IF(t > n_train - third, e * e, NULL)) AS late",
    )
    return moments.selectExpr(
        *keys,
        "n",
        "IF(varies, skew, NULL) AS skewness",
        "IF(varies, excess + 3, NULL) AS kurtosis",
        "IF(varies, n / 6 * (skew * skew + excess * excess / 4), NULL) AS jarque_bera",
        "IF(varies, n * (n + 2) * r * r / (n - 1), NULL) AS ljung_box",
        "IF(varies AND early >= 1e-12, late / early, NULL) AS variance_ratio",
    )
