"""Distributed per-series seasonal ARIMA models of log sales, with promotions as a regressor.

Each model is one DataFrame row. Scaling, differencing order selection and forecasting run in
Spark; only coefficient estimation runs in Python, on batches of series.
"""

from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwire.functions.statistics import Z_CRITICAL_95
from tillwire.kernels import likelihood, series_model
from tillwire.kernels.arma import Orders, fit_together
from tillwire.operators.frames import with_computed_once
from tillwire.operators.per_series import apply_kernel, pack_days_sql
from tillwire.operators.scaling import scaler_aggregates
from tillwire.operators.series import (
    WEEK,
    Keys,
    summarise_training,
    training_days,
    training_status,
    filter_not_null,
)
from tillwire.operators.stationarity import pack_training_series, with_differencing

OrderLimits = tuple[int, int, int, int]
MAX_ORDERS = Orders(p=5, q=5, sp=2, sq=2)

# Defaults for settings missing from a stored model: no scaling or intercept, daily data, weekly seasonality.
_DEFAULTS = {
    "intercept": 0.0,
    "y_mean": 0.0,
    "y_scale": 1.0,
    "x_mean": 0.0,
    "x_scale": 1.0,
    "freq": "D",
    "period": WEEK,
}

_ORDERS = "p int, q int, sp int, sq int"
_STATE = "feedback array<double>, carry array<double>"
_ESTIMATES = """estimates array<struct<term: string, lag: int, coefficient: double, std_error: double,
                                       z: double, p_value: double, at_bound: boolean>>"""
_MODEL = f"""{_ORDERS}, intercept double, beta double,
    ar array<double>, ma array<double>, sar array<double>, sma array<double>,
    n_obs bigint, sigma2 double, loglik double, aic double, {_STATE}, notes array<string>, {_ESTIMATES},
    candidates array<struct<p: int, q: int, sp: int, sq: int, aic: double>>"""
_SUMMARY = f"{_ORDERS}, n_obs bigint, loglik double, {_ESTIMATES}"

_LAST_SALES = "max_by(sales, t) AS last_sales"
_STORED_MODEL = (
    "freq",
    "period",
    """transform(days, day -> try_divide(day.y - y_mean, y_scale) - intercept
                              - beta * try_divide(day.x - x_mean, x_scale))""",
    "d",
    "sd",
    *series_model.TERM_SIGNS,
)
_SCALED_SERIES = (
    "transform(days, day -> (day.y - y_mean) / y_scale)",
    "transform(days, day -> (day.x - x_mean) / x_scale)",
    "d",
    "sd",
)

# Forecast of the regression error, in reverse order from step n_steps to step 1.
_ERROR_PATH = """
aggregate(sequence(1, n_steps), CAST(array() AS ARRAY<DOUBLE>), (path, k) -> array_prepend(path,
  aggregate(zip_with(feedback, slice(path, 1, size(feedback)), (f, u) -> coalesce(f * u, 0D)),
            coalesce(try_element_at(carry, k), 0D), (total, term) -> total + term)))
"""

# Squared errors overflow for log forecasts above this threshold.
_OVERFLOW = 340

# Snap to last_sales so rounding error from log1p/expm1 does not alter the forecast of a constant series.
_SALES_SCALE = """CASE WHEN step IS NULL THEN NULL
                       WHEN overflows OR abs(log_forecast - log1p(last_sales)) < 1e-13 THEN last_sales
                       ELSE expm1(log_forecast) END"""


@dataclass(frozen=True)
class ModelSpec:
    """Configuration for fitting a seasonal ARIMA model.

    If ``search`` is set, ``orders`` are the upper bounds of a stepwise AIC search. ``differences``
    is ``(d, sd)``, or None to select them by statistical test. An ``intercept`` is fitted only to
    undifferenced series. ``period`` is the number of rows per season, and ``freq`` is the row frequency.
    ``with_estimates`` adds each coefficient's standard error.
    """

    orders: Orders = MAX_ORDERS
    search: bool = True
    differences: tuple[int, int] | None = None
    scale_sales: bool = False
    scale_promotions: bool = False
    intercept: bool = True
    period: int = WEEK
    freq: str = "D"
    min_days: int = 1
    with_estimates: bool = False

    def searching(self, max_orders: OrderLimits, freq: str, period: int) -> Self:
        if min(max_orders) < 0 or period < 1:
            raise ValueError(
                "Order limits must not be negative, and a season needs at least one step"
            )
        return replace(self, orders=Orders(*max_orders), freq=freq, period=period)


def model_id(keys: Keys) -> Column:
    """Return a deterministic id that increases with ``fit_end``, so new fits can be appended to a model table."""
    series_hash = F.shiftrightunsigned(F.xxhash64(*keys), 20)
    return F.shiftleft(F.unix_date("fit_end").cast("long"), 44) + series_hash


def with_defaults(models: DataFrame) -> DataFrame:
    """Fill missing or null model settings with their defaults."""
    missing_columns = {
        name: F.lit(value)
        for name, value in _DEFAULTS.items()
        if name not in models.columns
    }
    filled_columns = {
        name: F.coalesce(name, F.lit(value)) for name, value in _DEFAULTS.items()
    }
    return models.withColumns({**filled_columns, **missing_columns})


def _prepare_series_for_fit(split: DataFrame, keys: Keys, spec: ModelSpec) -> DataFrame:
    """Return one row per usable series, with its observations, scaling parameters and differencing orders."""
    scalers = scaler_aggregates("y", spec.scale_sales) + scaler_aggregates(
        "x", spec.scale_promotions
    )
    series = pack_training_series(
        split, keys, spec.min_days, spec.period, spec.freq, _LAST_SALES, *scalers
    )
    if spec.differences:
        return series.withColumns(dict(zip(("d", "sd"), map(F.lit, spec.differences))))
    return with_differencing(series, spec.period)


def fit(split: DataFrame, keys: Keys, spec: ModelSpec) -> DataFrame:
    """Fit a model to each usable series. ``message`` is null unless the fit failed.

    All series use the same specification regardless of length. A term is dropped only if it is not
    identifiable from the data, which is recorded in ``notes``. Fitting reuses the existing partitioning; see
    ``series.all_totals``.
    """
    kernel = partial(
        series_model.model_fitting,
        orders=spec.orders,
        search=spec.search,
        period=spec.period,
        intercept=spec.intercept,
        with_estimates=spec.with_estimates,
    )
    models = apply_kernel(
        _prepare_series_for_fit(split, keys, spec),
        kernel,
        _SCALED_SERIES,
        _MODEL,
        fit_together,
    )
    if not spec.differences:
        append_note_sql = "array_append(notes, 'season not tested: the days cannot identify its strength')"
        models = models.withColumn(
            "notes", F.expr(f"IF(strength IS NULL, {append_note_sql}, notes)")
        )
    return models.withColumns(
        {
            "model_id": model_id(keys),
            "freq": F.lit(spec.freq),
            "period": F.lit(spec.period),
        }
    )


def resume_from_history(
    stored_models: DataFrame, split: DataFrame, keys: Keys, min_days: int = 1
) -> DataFrame:
    """Rebuild the forecast state of stored daily models by running them over the training data.

    Apply ``with_defaults`` to ``stored_models`` first. Malformed rows get an error ``message``.
    """
    series = summarise_training(
        training_days(split, min_days), keys, pack_days_sql("y", "x"), _LAST_SALES
    )
    kernel = partial(series_model.with_stored_model, series_model.forecast_state)
    return apply_kernel(
        series.drop("fit_end").join(stored_models, list(keys)),
        kernel,
        _STORED_MODEL,
        _STATE,
    )


def day_ahead_forecasts(
    stored_models: DataFrame, split: DataFrame, keys: Keys, warm_up_days: int
) -> DataFrame:
    """Compute each stored model's one-step-ahead forecasts for the days after its ``fit_end``.

    Returns ``model_id``, ``sales``, ``predicted_sales`` and ``week_before`` (sales lagged by one week).
    """
    series = summarise_training(
        training_days(split, warm_up_days + 1),
        keys,
        pack_days_sql("date", "sales", "y", "x"),
    )
    out_of_sample_sql = f"""filter(
        transform(days, (day, i) -> struct(day.t, day.date, day.sales, get(days, i - {WEEK}).sales AS week_before)),
        day -> day.t > {warm_up_days} AND day.date > fit_end) AS unseen"""
    series_with_models = (
        series.drop("fit_end")
        .join(stored_models, list(keys))
        .selectExpr("*", out_of_sample_sql)
    )
    kernel = partial(series_model.with_stored_model, series_model.one_step_errors)
    return (
        apply_kernel(series_with_models, kernel, _STORED_MODEL, "shocks array<double>")
        .selectExpr(
            "model_id",
            "inline(transform(unseen, day -> struct(day, shocks[day.t - 1] AS shock)))",
        )
        .selectExpr(
            "model_id", "day.*", "(1 + day.sales) * exp(-shock) - 1 AS predicted_sales"
        )
    )


def _log_forecast_sql(step: str, promotions: str) -> str:
    error_sql = f"path[size(path) - int({step})]"
    return f"y_mean + y_scale * (intercept + beta * ({promotions} - x_mean) / x_scale + {error_sql})"


def predict(
    models: DataFrame, steps: DataFrame, keys: Keys, keep: Keys = ()
) -> DataFrame:
    """Forecast sales for rows of ``step`` and ``onpromo``, dropping series that have no model.

    Adds the model's ``keep`` columns, ``log_forecast`` and the back-transformed ``predicted_sales``,
    which is never capped. If any step of a series ``overflows``, the whole series falls back to a
    naive forecast that repeats the last observed sales. The recursion is evaluated once per series,
    as a SQL expression over the model row.
    """
    step_columns = [name for name in steps.columns if name not in keys]
    horizons = steps.groupBy(*keys).agg(
        F.expr("int(coalesce(max(step), 1)) AS n_steps"),
        F.collect_list(F.struct(*step_columns)).alias("steps"),
    )
    any_overflow_sql = f"exists(steps, each -> {_log_forecast_sql('each.step', 'each.onpromo')} > {_OVERFLOW})"
    return (
        horizons.join(models.filter("message IS NULL"), list(keys))
        .transform(with_computed_once, "path", F.expr(_ERROR_PATH))
        .selectExpr("*", f"coalesce({any_overflow_sql}, false) AS overflows")
        .selectExpr("* EXCEPT (n_steps, steps)", "inline(steps)")
        .selectExpr(
            *keys,
            *step_columns,
            *keep,
            "overflows",
            f"{_log_forecast_sql('step', 'onpromo')} AS log_forecast",
            f"{_SALES_SCALE} AS predicted_sales",
        )
    )


def overflows(forecast: DataFrame, keys: Keys, forecast_name: str) -> DataFrame:
    """Return a ``note`` for each series that overflowed and fell back to the naive forecast."""
    note = F.lit(
        f"{forecast_name} forecast repeats the last sales: the model overflows"
    )
    return forecast.filter("overflows AND step = 1").select(*keys, note.alias("note"))


def fallbacks(models: DataFrame, keys: Keys, **forecasts: DataFrame) -> DataFrame:
    """Return one ``note`` row for each fallback applied to a series during fitting or forecasting."""
    fit_notes = models.select(*keys, F.explode("notes").alias("note"))
    return reduce(
        DataFrame.union,
        (overflows(forecast, keys, name) for name, forecast in forecasts.items()),
        fit_notes,
    )


def find_skipped_series(
    totals: DataFrame,
    split: DataFrame,
    models: DataFrame,
    keys: Keys,
    steps: DataFrame | None = None,
) -> DataFrame:
    """Return the series in ``totals`` or ``steps`` that get no forecast, each with a ``reason``."""
    series_keys = totals.select(*keys, F.lit(steps is None).alias("planned"))
    if steps is not None:
        series_keys = series_keys.union(steps.select(*keys, F.lit(True)))
    reason_sql = """CASE WHEN status IS NULL THEN 'no_sales'
                     WHEN status != 'ok' THEN status
                     WHEN has_model IS NULL THEN 'no_model'
                     WHEN message IS NOT NULL THEN 'model_failed'
                     WHEN NOT planned THEN 'no_horizon' END AS reason"""
    return (
        filter_not_null(series_keys, *keys)
        .groupBy(*keys)
        .agg(F.bool_or("planned").alias("planned"))
        .join(training_status(split, keys), list(keys), "left")
        .join(
            models.selectExpr(*keys, "message", "true AS has_model"), list(keys), "left"
        )
        .selectExpr(*keys, reason_sql, "message")
        .filter("reason IS NOT NULL")
    )


def get_latest_models(stored_models: DataFrame, keys: Keys) -> DataFrame:
    """Return the row with the highest ``model_id`` for each series."""
    model_columns = [name for name in stored_models.columns if name not in keys]
    latest_model = F.max_by(F.struct(*model_columns), "model_id").alias("newest")
    return stored_models.groupBy(*keys).agg(latest_model).select(*keys, "newest.*")


def _format_orders(p: str, q: str, sp: str, sq: str) -> Column:
    format_sql = (
        f"format_string('(%d,%d,%d)(%d,%d,%d,%d)', {p}, d, {q}, {sp}, sd, {sq}, period)"
    )
    return F.expr(f"IF({p} IS NULL, NULL, {format_sql}) AS orders")


def coefficient_rows(models: DataFrame, keep: Keys) -> DataFrame:
    """Return one row per coefficient with the ``keep`` columns, ``orders``, ``term``, ``lag`` and ``coefficient``."""
    arma_terms = [
        f"transform({term}, (value, i) -> ('{term}' AS term, {stride} * (i + 1) AS lag,"
        " value AS coefficient))"
        for term, stride in zip(series_model.TERM_SIGNS, (1, 1, "period", "period"))
    ]
    promotion_term = "array(('beta' AS term, 0 AS lag, beta AS coefficient))"
    orders = _format_orders(*(f"size({term})" for term in series_model.TERM_SIGNS))
    return models.select(
        *keep,
        orders,
        F.expr(f"inline(concat({promotion_term}, {', '.join(arma_terms)}))"),
    )


def estimate_rows(models: DataFrame, keys: Keys) -> DataFrame:
    """Return one row per estimate with its 95% confidence interval, or one ``message`` row per failed model."""
    return models.select(
        *keys,
        _format_orders(*Orders._fields),
        "n_obs",
        "loglik",
        F.expr("2 * size(estimates) - 2 * loglik AS aic"),
        F.expr("ln(n_obs) * size(estimates) - 2 * loglik AS bic"),
        F.inline_outer("estimates"),
        "message",
    ).selectExpr(
        "* EXCEPT (message)",
        f"coefficient - {Z_CRITICAL_95}D * std_error AS ci_low",
        f"coefficient + {Z_CRITICAL_95}D * std_error AS ci_high",
        "message",
    )


def exact_likelihood_summary(
    split: DataFrame, keys: Keys, spec: ModelSpec
) -> DataFrame:
    """Search for each series' orders, fit by exact likelihood and return the ``estimate_rows``."""
    kernel = partial(likelihood.summarise_model, limits=spec.orders, period=spec.period)
    models = apply_kernel(
        _prepare_series_for_fit(split, keys, spec), kernel, _SCALED_SERIES, _SUMMARY
    )
    return estimate_rows(models.withColumn("period", F.lit(spec.period)), keys)
