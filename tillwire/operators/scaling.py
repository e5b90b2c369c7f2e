"""Standardize each series using the mean and standard deviation of its own training days."""

from pyspark.sql import DataFrame

from tillwire.functions.numeric import EPSILON
from tillwire.operators.series import Keys, summarise_training, training_days

SCALER_COLUMNS = ("y_mean", "y_scale", "x_mean", "x_scale")


def scaler_aggregates(column: str, enabled: bool = True, over: str = "") -> list[str]:
    """Build the SQL for a column's mean and scale. A constant column or disabled scaler has scale 1."""
    if not enabled:
        return [f"0D AS {column}_mean", f"1D AS {column}_scale"]
    stddev = f"stddev_pop({column}){over}"
    return [
        f"avg({column}){over} AS {column}_mean",
        f"IF({stddev} < {EPSILON}, 1D, {stddev}) AS {column}_scale",
    ]


def fit_scalers(split_df: DataFrame, keys: Keys) -> DataFrame:
    """Fit per-series scalers for log sales (``y``) and promotions (``x``)."""
    return summarise_training(
        training_days(split_df), keys, *scaler_aggregates("y"), *scaler_aggregates("x")
    )


def standardize(split_df: DataFrame, keys: Keys) -> DataFrame:
    """Add ``y_scaled`` and ``x_scaled``, using scalers fitted on the train split.

    The scalers are computed as window aggregates, which takes a single pass and avoids a join.
    Series that ``fit_scalers`` excludes are also excluded here.
    """
    over = f" OVER (PARTITION BY {', '.join(keys)})"
    masked_df = split_df.selectExpr(
        "*",
        "IF(split = 'train', log1p(sales), NULL) AS y",
        "IF(split = 'train', onpromo, NULL) AS x",
    )
    usable_expr = f"min(IF(split = 'train', sales, NULL)){over} > -1 AS usable"
    scaler_exprs = scaler_aggregates("y", over=over) + scaler_aggregates("x", over=over)
    return (
        masked_df.selectExpr("*", usable_expr, *scaler_exprs)
        .filter("usable")
        .selectExpr(
            *split_df.columns,
            "(log1p(sales) - y_mean) / y_scale AS y_scaled",
            "(onpromo - x_mean) / x_scale AS x_scaled",
        )
    )
