"""Jobs for stationarity testing, ARIMA order selection and fitted model summaries."""

from pyspark.sql import DataFrame, SparkSession

from tillwire.kernels.arma import Orders
from tillwire.kernels.series_model import TERM_SIGNS
from tillwire.operators import arima, series, stationarity
from tillwire.operators.arima import MAX_ORDERS, OrderLimits, ModelSpec
from tillwire.operators.series import FAMILY, HOLDOUT, STORE_FAMILY, WEEK, Keys
from tillwire.sources.tables import Inputs, read_table
from tillwire.sources.workspace import Workspace

EIGHT_WEEKS = 56


def _split_nonzero_days(
    spark: SparkSession, data: Inputs, keys: Keys, holdout: int, freq: str = "D"
) -> DataFrame:
    history = series.filter_not_null(
        read_table(spark, data, "sales_history"), *keys, "date"
    )
    return series.split_holdout(
        series.drop_zero_days(series.all_totals(history, keys, freq)), keys, holdout
    )


def stationarity_by_family(
    spark: SparkSession, data: Inputs, *, holdout: int = HOLDOUT
) -> DataFrame:
    """Run the augmented Dickey-Fuller test, with lags chosen by AIC, on each family's sales.

    A p-value below 0.05 indicates that the training series is stationary. Families with fewer than
    20 training days are excluded.
    """
    split = _split_nonzero_days(spark, data, FAMILY, holdout)
    adf_results = stationarity.augmented_dickey_fuller(
        split, FAMILY, stationarity.MIN_TEST_DAYS
    )
    return adf_results.select(
        "family", "n_train", "lags", "statistic", "p_value", "stationary"
    )


def dickey_fuller_by_store(
    spark: SparkSession, data: Inputs, *, holdout: int = HOLDOUT
) -> DataFrame:
    """Test each store-family series for a unit root with the non-augmented Dickey-Fuller test.

    Without lagged differences the test is a single aggregation, so it scales to many series.
    ``stationary`` is true if the statistic is below its 5% critical value.
    """
    split = _split_nonzero_days(spark, data, STORE_FAMILY, holdout)
    return stationarity.dickey_fuller(split, STORE_FAMILY)


def choose_differencing(
    spark: SparkSession, data: Inputs, *, holdout: int = HOLDOUT
) -> DataFrame:
    """Select the seasonal and non-seasonal differencing orders for each store and family.

    ``sd`` is 1 if weekly seasonality is strong; ``d`` is determined by the KPSS test.
    The order search selects the same differencing orders.
    """
    split = _split_nonzero_days(spark, data, STORE_FAMILY, holdout)
    return stationarity.choose_differencing(split, STORE_FAMILY)


def search_model_orders(
    spark: SparkSession,
    data: Inputs,
    *,
    holdout: int = HOLDOUT,
    min_days: int = EIGHT_WEEKS,
    max_orders: OrderLimits = MAX_ORDERS,
    freq: str = "D",
    period: int = WEEK,
) -> DataFrame:
    """Select each family's ARIMA orders by stepwise AIC search and list every candidate evaluated.

    The search trace shows how close the other candidates were. Failed fits have a null AIC.
    Families with fewer than ``min_days`` training observations are excluded.
    """
    split = _split_nonzero_days(spark, data, FAMILY, holdout, freq)
    models = arima.fit(
        split, FAMILY, ModelSpec(min_days=min_days).searching(max_orders, freq, period)
    )
    return models.select(
        "family", "n_train", "p", "d", "q", "sp", "sd", "sq", "aic", "candidates"
    )


def fit_fixed_order_models(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    order: tuple[int, int, int] = (1, 0, 0),
    seasonal_order: tuple[int, int, int] = (0, 1, 1),
    holdout: int = HOLDOUT,
) -> DataFrame:
    """Fit a fixed-order seasonal ARIMA per store and family, with promotions as an exogenous regressor.

    Coefficients are returned as a scalar for order-1 polynomials and as an array for higher orders.
    Writes ``models`` (Parquet), which can be used as ``saved_models`` and includes the error
    ``message`` for failed fits.
    """
    out = Workspace(spark, output_dir, "fit_fixed_order_models")
    (p, d, q), (sp, sd, sq) = order, seasonal_order
    spec = ModelSpec(
        Orders(p, q, sp, sq), search=False, differences=(d, sd), min_days=EIGHT_WEEKS
    )
    split = _split_nonzero_days(spark, data, STORE_FAMILY, holdout)
    models = out.write_table(
        "models", arima.fit(split, STORE_FAMILY, spec).drop("candidates")
    )
    coefficient_exprs = [
        f"{term}[0] AS {term}" if term_order == 1 else term
        for term, term_order in zip(TERM_SIGNS, spec.orders)
        if term_order
    ]
    return models.selectExpr(
        *STORE_FAMILY, "n_obs", "fit_end", "beta", *coefficient_exprs, "sigma2"
    )


def full_model_summary(
    spark: SparkSession,
    data: Inputs,
    *,
    holdout: int = HOLDOUT,
    max_orders: OrderLimits = MAX_ORDERS,
    freq: str = "D",
    period: int = WEEK,
) -> DataFrame:
    """Return exact maximum likelihood coefficient estimates for each family's selected model.

    Each row has the model's orders, log-likelihood, AIC and BIC, and one coefficient with its
    standard error, z-score, p-value and 95% confidence interval. The variance is reported as a
    coefficient. Covers every family modelled by the forecasting jobs; a failed fit produces a row
    with its error ``message``.
    """
    split = _split_nonzero_days(spark, data, FAMILY, holdout, freq)
    return arima.exact_likelihood_summary(
        split, FAMILY, ModelSpec().searching(max_orders, freq, period)
    )
