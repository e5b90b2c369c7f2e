"""Naive reference implementations of the time series formulas, used to verify the optimised ones."""

import math

import numpy as np


def _lag_weights(nonseasonal, seasonal, sign: int) -> list[tuple[int, float]]:
    """Multiply the two lag polynomials ``1 + sign * sum(...)`` into (lag, weight) pairs, excluding lag 0."""
    nonseasonal_terms = [
        (0, 1.0),
        *((i, sign * float(c)) for i, c in enumerate(nonseasonal, 1)),
    ]
    seasonal_terms = [
        (0, 1.0),
        *((7 * i, sign * float(c)) for i, c in enumerate(seasonal, 1)),
    ]
    return [
        (i + j, a * b) for i, a in nonseasonal_terms for j, b in seasonal_terms if i + j
    ]


def _weighted_lag_sum(values, t: int, weights) -> float:
    return sum(weight * values[t - lag] for lag, weight in weights if t >= lag)


def compute_innovations(w, ar=(), ma=(), sar=(), sma=()) -> np.ndarray:
    ar_weights = _lag_weights(ar, sar, -1)
    ma_weights = _lag_weights(ma, sma, 1)
    e = []
    for t, value in enumerate(w):
        e.append(
            value
            + _weighted_lag_sum(w, t, ar_weights)
            - _weighted_lag_sum(e, t, ma_weights)
        )
    return np.array(e)


def forecast_sarima(u, d, sd, ar, ma, sar, sma, steps: int) -> list[float]:
    ar_weights = _lag_weights(ar, sar, -1)
    ma_weights = _lag_weights(ma, sma, 1)
    diff_weights = _lag_weights([[], [1], [2, -1]][d], [1] * sd, -1)
    u, n = list(map(float, u)), len(u)
    w = [
        u[t] + _weighted_lag_sum(u, t, diff_weights) if t >= d + 7 * sd else 0.0
        for t in range(n)
    ]
    e = compute_innovations(w, ar, ma, sar, sma).tolist() + [0.0] * steps
    for t in range(n, n + steps):
        w.append(
            _weighted_lag_sum(e, t, ma_weights) - _weighted_lag_sum(w, t, ar_weights)
        )
        u.append(w[t] - _weighted_lag_sum(u, t, diff_weights))
    return u[n:]


def simulate(n: int, beta=0.0, ar=(), ma=(), sar=(), sma=(), sd=0, seed=0):
    """Simulate log sales and promotions from a SARIMAX model with innovation standard deviation 0.1."""
    rng = np.random.default_rng(seed)
    ar_weights = _lag_weights(ar, sar, -1)
    ma_weights = _lag_weights(ma, sma, 1)
    e, w, u = rng.normal(0, 0.1, n + 100), [], []
    for t in range(len(e)):
        w.append(
            e[t]
            + _weighted_lag_sum(e, t, ma_weights)
            - _weighted_lag_sum(w, t, ar_weights)
        )
        u.append(w[t] + (u[t - 7] if sd and t >= 7 else 0.0))
    x = rng.integers(0, 5, n).astype(float)
    return 5 + np.array(u[100:]) + beta * x, x


def augmented_dickey_fuller(sales) -> tuple[int, float] | None:
    """Return the AIC-selected lag order and ADF statistic, or None if any candidate regression is degenerate."""
    n, diffs = len(sales), np.diff(sales)

    def fit_ols(lags: int, start: int):
        times = range(start, n - 1)
        design = np.array(
            [[1, sales[t], *(diffs[t - i - 1] for i in range(lags))] for t in times]
        )
        coefficients, _, rank, _ = np.linalg.lstsq(design, diffs[start:], rcond=1e-11)
        sse = np.sum((diffs[start:] - design @ coefficients) ** 2)
        if rank < lags + 2 or sse < 1e-12:
            return None
        variance = (
            sse / (len(times) - lags - 2) * np.linalg.inv(design.T @ design)[1, 1]
        )
        return (
            len(times) * math.log(sse / len(times)) + 2 * (lags + 2),
            coefficients[1] / variance**0.5,
        )

    max_lags = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    candidates = [fit_ols(lags, max_lags) for lags in range(max_lags + 1)]
    if None in candidates:
        return None
    lags = candidates.index(min(candidates))
    return lags, fit_ols(lags, lags)[1]


def compute_error_metrics(actual, predicted) -> dict[str, float | None]:
    actual, errors = np.array(actual), np.subtract(actual, predicted)
    rmse = math.sqrt(np.mean(errors**2))
    return {
        "rmse": rmse,
        "mae": np.mean(np.abs(errors)),
        "r2": 1 - rmse**2 / actual.var() if np.ptp(actual) else float(rmse < 1e-9),
        "mape": 100 * np.mean(np.abs(errors / actual)) if actual.all() else None,
    }
