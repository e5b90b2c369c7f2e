"""Forecast accuracy metrics that compare predicted and actual sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwire.functions.numeric import EPSILON, denoised
from tillwire.operators.series import Keys

METRICS = ("rmse", "mae", "r2", "mape")

_AGGREGATES = (
    "sort_array(collect_list(struct(step, predicted_sales))).predicted_sales AS predicted",
    "sqrt(avg(error * error)) AS rmse",
    "avg(abs(error)) AS mae",
    f"""IF(min(sales) = max(sales), double(sqrt(avg(error * error)) < {EPSILON}),
           1 - try_divide(avg(error * error), var_pop(sales))) AS r2""",
    "IF(bool_or(sales = 0), NULL, 100 * avg(abs(try_divide(error, sales)))) AS mape",
)


def compute_forecast_metrics(predictions: DataFrame, keys: Keys) -> DataFrame:
    """Compute accuracy metrics per series from rows of ``step``, ``sales`` and ``predicted_sales``.

    Returns the forecasts in step order as ``predicted``, plus RMSE, MAE, R2 and MAPE (a percentage).
    For constant sales, R2 is 1 if the forecast is exact, else 0. MAPE is null if any day has zero sales.
    """
    return (
        predictions.selectExpr("*", "sales - predicted_sales AS error")
        .groupBy(*keys)
        .agg(*map(F.expr, _AGGREGATES))
        .select(*keys, "predicted", *map(denoised, METRICS))
    )


def relative_rmse() -> Column:
    """Return RMSE as a percentage of ``mean_sales``, so series of different scales are comparable."""
    return F.expr(f"IF(abs(mean_sales) < {EPSILON}, NULL, 100 * rmse / mean_sales)")
