"""Fit a model to one series' training data and build its row in the model table."""

import math
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np

from tillwire.kernels.arma import (
    BOUND,
    Fit,
    FitCoroutine,
    Orders,
    Regression,
    durbin_levinson,
    run_single_fit,
    fit_orders,
    search_orders,
    unpack_params,
)

_FINITE_DIFF_STEP = 1e-6

# The four lag polynomials in the order of ``Orders``, with the sign of their stored coefficients.
TERM_SIGNS = {"ar": 1, "ma": -1, "sar": 1, "sma": -1}


def _backshift_polynomial(coefficients: Sequence[float], stride: int) -> np.ndarray:
    """Return the coefficients of ``1 + sum(c[i] B^(stride * i))`` in ascending powers of the backshift B."""
    polynomial = np.zeros(len(coefficients) * stride + 1)
    polynomial[0], polynomial[stride::stride] = 1.0, coefficients
    return polynomial


def _differencing_polynomial(d: int, sd: int, period: int) -> np.ndarray:
    factors = [_backshift_polynomial([-1], 1)] * d + [
        _backshift_polynomial([-1], period)
    ] * sd
    return reduce(np.convolve, factors, np.ones(1))


def lag_polynomials(
    ar: np.ndarray, ma: np.ndarray, sar: np.ndarray, sma: np.ndarray, period: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the full AR and MA polynomials, including their seasonal factors."""
    return (
        np.convolve(_backshift_polynomial(-ar, 1), _backshift_polynomial(-sar, period)),
        np.convolve(_backshift_polynomial(ma, 1), _backshift_polynomial(sma, period)),
    )


def apply_inverse_filter(series: np.ndarray, polynomial: np.ndarray) -> np.ndarray:
    """Solve ``polynomial(B) result = series`` by forward recursion, which works for any coefficients."""
    terms = [
        (lag, weight)
        for lag, weight in enumerate(polynomial.tolist())
        if lag and weight
    ]
    result = [0.0] * len(polynomial)
    for value in series.tolist():
        for lag, weight in terms:
            value -= weight * result[-lag]
        result.append(value)
    return np.array(result[len(polynomial) :])


def params_to_coefficients(orders: Orders, params: np.ndarray) -> dict[str, np.ndarray]:
    _, partials = unpack_params(orders, params)
    return {
        term: sign * durbin_levinson(block)[0]
        for (term, sign), block in zip(TERM_SIGNS.items(), partials)
    }


def _filter_history(
    u: np.ndarray, diff_poly: np.ndarray, ar_poly: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Difference and AR-filter ``u``. Return the result and the AR and differencing convolution tails."""
    w, diff_tail = np.split(np.convolve(u, diff_poly), [len(u)])
    w[: len(diff_poly) - 1] = 0.0
    return *np.split(np.convolve(w, ar_poly), [len(u)]), diff_tail


def one_step_errors(
    u: np.ndarray, d: int, sd: int, *terms: np.ndarray, period: int
) -> dict:
    """Return the one-step-ahead forecast error for each observation in ``u``."""
    ar_poly, ma_poly = lag_polynomials(*terms, period)
    return {
        "shocks": apply_inverse_filter(
            _filter_history(u, _differencing_polynomial(d, sd, period), ar_poly)[0],
            ma_poly,
        )
    }


def with_stored_model(
    step: Callable[..., dict], freq: str, period: int, *model: np.ndarray | int
) -> dict:
    """Validate an untrusted model row (``u``, ``d``, ``sd`` and terms), then call ``step`` on it."""
    u, d, sd, *terms = model
    if any(field is None for field in model) or not all(
        np.isfinite(field).all() for field in (u, *terms)
    ):
        raise ValueError("the model has a missing or non-finite value")
    if d not in range(3) or sd not in range(3) or period not in range(1, 367):
        raise ValueError("the model's differences or season are out of range")
    if freq != "D":
        raise ValueError("the model's steps are not days")
    return step(u, d, sd, *terms, period=period)


def forecast_state(
    u: np.ndarray, d: int, sd: int, *terms: np.ndarray, period: int
) -> dict:
    """Compute the forecast state from the history ``u`` and the ar, ma, sar and sma ``terms``.

    With future shocks set to 0, step k is ``carry[k] + sum(feedback[i] * step[k - i])`` over the
    earlier steps. ``carry`` holds the entire contribution of the history.
    """
    diff_poly = _differencing_polynomial(d, sd, period)
    ar_poly, ma_poly = lag_polynomials(*terms, period)
    filtered, ar_tail, diff_tail = _filter_history(u, diff_poly, ar_poly)
    ma_tail = np.convolve(apply_inverse_filter(filtered, ma_poly), ma_poly)[len(u) :]
    contributions = (
        ma_tail,
        -ar_tail,
        -np.convolve(np.append(diff_tail, 0.0), ar_poly),
    )
    carry = np.zeros(max(map(len, contributions)))
    for contribution in contributions:
        carry[: len(contribution)] += contribution
    return {"feedback": -np.convolve(ar_poly, diff_poly)[1:], "carry": carry}


def differenced_regression(
    y: np.ndarray, x: np.ndarray, d: int, sd: int, period: int, intercept: bool = True
) -> tuple[Regression, list[str]]:
    """Return the differenced regression and the names of its identifiable effects.

    Differencing removes the intercept. The promotion regressor is dropped if it has no variation
    or if including it would leave no residual degrees of freedom.
    """
    diff_poly = _differencing_polynomial(d, sd, period)
    if len(y) < len(diff_poly):
        raise ValueError("too few days for the differencing")
    target, promotions = (np.convolve(values, diff_poly, "valid") for values in (y, x))
    regressors = {}
    if intercept and d + sd == 0:
        regressors["intercept"] = np.ones(len(target))
    variation = np.ptp(promotions) if regressors else np.abs(promotions).max()
    if variation > 1e-9 and len(target) > len(regressors) + 1:
        regressors["beta"] = promotions
    return Regression(target, list(regressors.values()), period), list(regressors)


def value_and_jacobian(func: Callable, params: np.ndarray) -> np.ndarray:
    """Return the function's value in row 0, followed by one row of finite-difference derivatives per parameter."""
    value = func(params)
    perturbed_values = (
        func(params + _FINITE_DIFF_STEP * unit_vector)
        for unit_vector in np.eye(len(params))
    )
    return np.vstack(
        [
            value,
            *(
                (perturbed - value) / _FINITE_DIFF_STEP
                for perturbed in perturbed_values
            ),
        ]
    )


def _make_estimate_row(
    term: str, lag: int, at_bound: bool, value: float, std_error: float
) -> dict:
    z = value / std_error if std_error > 1e-12 else None
    p_value = None if z is None else math.erfc(abs(z) / math.sqrt(2))
    return dict(
        term=term,
        lag=lag,
        coefficient=value,
        std_error=std_error,
        z=z,
        p_value=p_value,
        at_bound=at_bound,
    )


def compute_estimates(
    regression: Regression,
    fit: Fit,
    gram: np.ndarray,
    effect_names: list[str],
    sigma2: float,
) -> list[dict]:
    """Return the coefficient and variance estimates with their standard errors.

    Standard errors come from the Gauss-Newton information matrix. They are underestimated for a
    polynomial flagged ``at_bound``, which lies on the stationarity or invertibility boundary.
    """
    period = regression.period

    def to_coefficient_vector(params: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                params[: regression.n_effects],
                *params_to_coefficients(fit.orders, params).values(),
            ]
        )

    (values,), jacobian = np.split(
        value_and_jacobian(to_coefficient_vector, fit.params), [1]
    )
    covariance = (
        fit.sigma2
        * jacobian.T
        @ np.linalg.pinv(gram[1:, 1:], hermitian=True)
        @ jacobian
    )
    labels = [(name, 0, False) for name in effect_names]
    for term, stride, block in zip(
        TERM_SIGNS, (1, 1, period, period), unpack_params(fit.orders, fit.params)[1]
    ):
        at_bound = bool((np.abs(block) >= BOUND).any())
        labels += [
            (term, stride * (index + 1), at_bound) for index in range(len(block))
        ]
    std_errors = np.sqrt(np.maximum(covariance.diagonal(), 0.0))
    estimates = [
        _make_estimate_row(*label, *stats)
        for label, *stats in zip(labels, values, std_errors)
    ]
    return [
        *estimates,
        _make_estimate_row(
            "sigma2", 0, False, sigma2, sigma2 * math.sqrt(2 / regression.n)
        ),
    ]


def model_fitting(
    y: np.ndarray,
    x: np.ndarray,
    d: int,
    sd: int,
    *,
    orders: Orders,
    search: bool,
    period: int,
    intercept: bool,
    with_estimates: bool = False,
) -> FitCoroutine:
    """Fit the given ``orders`` or, if ``search`` is set, use them as upper bounds for the order search.

    Return the model's row, whose ``notes`` list anything that could not be identified from the series.
    """
    regression, effect_names = differenced_regression(y, x, d, sd, period, intercept)
    if search:
        fit, tried = yield from search_orders(regression, orders)
    elif fit := (yield from fit_orders(regression, orders)):
        tried = {orders: fit}
    else:
        raise ValueError(f"{len(y)} days do not support {orders}")
    effects = {"beta": 0.0, "intercept": 0.0, **dict(zip(effect_names, fit.params))}
    terms = params_to_coefficients(fit.orders, fit.params)
    u = y - effects["intercept"] - effects["beta"] * x
    notes = (
        []
        if "beta" in effect_names
        else ["no promotion effect: the days cannot identify one"]
    )
    if not all(map(regression.supports, tried)):
        notes.append("some orders not fitted: the days cannot identify them")
    estimates = None
    if with_estimates:
        estimates = compute_estimates(
            regression,
            fit,
            regression.gram(fit.orders, fit.params),
            effect_names,
            fit.sigma2,
        )
    return {
        **fit.orders._asdict(),
        **effects,
        **terms,
        **forecast_state(u, d, sd, *terms.values(), period=period),
        "n_obs": regression.n,
        "sigma2": fit.sigma2,
        "loglik": fit.loglik,
        "aic": fit.aic,
        "notes": notes,
        "estimates": estimates,
        "candidates": [
            {**key._asdict(), "aic": candidate and candidate.aic}
            for key, candidate in tried.items()
        ],
    }


def fit_model(*args: np.ndarray | int, **kwargs: object) -> dict:
    """Run ``model_fitting`` for a single series and return its model row."""
    return run_single_fit(model_fitting(*args, **kwargs))
