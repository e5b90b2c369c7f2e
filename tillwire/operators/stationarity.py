"""Unit-root tests on training sales, and selection of the differencing orders needed for stationarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwire.functions.dates import days_in_period
from tillwire.functions.numeric import denoised
from tillwire.functions.statistics import (
    dickey_fuller_critical_values,
    differences,
    is_level_stationary,
    seasonal_strength,
)
from tillwire.kernels import unit_root
from tillwire.operators.per_series import apply_kernel, pack_days_sql
from tillwire.operators.series import (
    WEEK,
    Keys,
    date_ordered_window,
    summarise_training,
    training_days,
)

MIN_TEST_DAYS = 20
MIN_SEASONS = 4
SEASONAL_STRENGTH_THRESHOLD = 0.64


def dickey_fuller(split_df: DataFrame, keys: Keys) -> DataFrame:
    """Run the Dickey-Fuller test, regressing differenced sales on lagged sales with Spark aggregates.

    The statistic is null if the lagged sales are constant or the fit is exact.
    """
    differenced = (
        training_days(split_df, MIN_TEST_DAYS)
        .withColumn("previous", F.lag("sales").over(date_ordered_window(keys)))
        .selectExpr("*", "sales - previous AS change")
    )
    moments = differenced.groupBy(*keys).agg(
        F.expr("count(change) AS n_obs"),
        F.expr("sum(change * change) AS size"),
        *(
            F.expr(f"regr_{name}(change, previous) AS {name}")
            for name in ("sxx", "sxy", "syy")
        ),
    )
    results = moments.selectExpr(
        "*",
        "syy - try_divide(sxy * sxy, sxx) AS sse",
        "IF(sse > 1e-13 * size, try_divide(sxy, sqrt(sxx * sse / (n_obs - 2))), NULL) AS statistic",
    )
    return results.select(
        *keys, "n_obs", denoised("statistic"), *dickey_fuller_critical_values("n_obs")
    ).selectExpr("*", "statistic < critical_5 AS stationary")


def augmented_dickey_fuller(
    split_df: DataFrame, keys: Keys, min_days: int = 1
) -> DataFrame:
    """Run the ADF test with the lag order that minimises AIC. ``message`` explains any null result."""
    series = (
        training_days(split_df, min_days)
        .groupBy(*keys)
        .agg(F.expr(pack_days_sql("sales")))
    )
    results = apply_kernel(
        series.selectExpr("*", "bigint(size(days)) AS n_train"),
        unit_root.augmented_dickey_fuller,
        ["days.sales"],
        "lags int, statistic double, p_value double",
    )
    return results.select(
        *keys,
        "n_train",
        "lags",
        denoised("statistic"),
        denoised("p_value"),
        F.expr("p_value < 0.05 AS stationary"),
        *dickey_fuller_critical_values("n_train - 1 - lags"),
        "message",
    )


def pack_training_series(
    split_df: DataFrame,
    keys: Keys,
    min_days: int,
    period: int,
    freq: str,
    *aggregates: str,
) -> DataFrame:
    """Return one row per usable series, with a ``days`` array of ``y``, ``x`` and the calendar ``phase``."""
    phase = F.pmod(days_in_period("date", freq), F.lit(period))
    train_df = training_days(split_df, min_days).withColumn("phase", phase)
    return summarise_training(
        train_df, keys, pack_days_sql("y", "x", "phase"), *aggregates
    )


def with_differencing(series: DataFrame, period: int) -> DataFrame:
    """Add the seasonal ``strength`` and the differencing orders ``sd`` and ``d`` to packed series.

    Seasonal differencing is applied first if seasonality is strong. ``d`` is then the lowest
    non-seasonal order that makes the series stationary, or 2 if neither 0 nor 1 does. Seasonal
    differencing is skipped if the strength cannot be computed.
    """
    strength = seasonal_strength("days.y", "days.phase", period)
    deseasonalised = f"IF(sd = 1, {differences('days.y', period)}, days.y)"
    d = f"""CASE WHEN {is_level_stationary(deseasonalised)} THEN 0
                 WHEN {is_level_stationary(differences(deseasonalised, 1))} THEN 1 ELSE 2 END AS d"""
    strength_df = series.selectExpr("*", f"{strength} AS strength")
    return strength_df.selectExpr(
        "*", f"IF(strength > {SEASONAL_STRENGTH_THRESHOLD}, 1, 0) AS sd"
    ).selectExpr("*", d)


def choose_differencing(
    split_df: DataFrame, keys: Keys, period: int = WEEK, freq: str = "D"
) -> DataFrame:
    """Return ``strength``, ``sd`` and ``d`` for each usable series with at least four seasonal cycles."""
    series = pack_training_series(split_df, keys, MIN_SEASONS * period, period, freq)
    return with_differencing(series, period).select(
        *keys, denoised("strength"), "sd", "d"
    )
