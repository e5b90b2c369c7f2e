"""Augmented Dickey-Fuller unit root test for a single series."""

import math

import numpy as np

_RANK_TOLERANCE = 1e-9

# Polynomials that map the test statistic to a normal quantile, below and above -1.61, and the
# range in which they are valid (MacKinnon 1994).
_LOW_SURFACE = (2.1659, 1.4412, 0.038269)
_HIGH_SURFACE = (1.7339, 0.93202, -0.12745, -0.010368)
_LOWEST, _SWITCH, _HIGHEST = -18.83, -1.61, 2.74


def _p_value(statistic: float) -> float:
    if not _LOWEST <= statistic <= _HIGHEST:
        return float(statistic > _HIGHEST)
    coefficients = _LOW_SURFACE if statistic <= _SWITCH else _HIGH_SURFACE
    return math.erfc(-np.polyval(coefficients[::-1], statistic) / math.sqrt(2)) / 2


def _qr_r_factor(sales: np.ndarray, lags: int) -> np.ndarray:
    """Return R from the QR decomposition of [constant, lagged sales, lagged differences, current difference].

    A near-zero diagonal entry means that its column is a linear combination of the earlier ones.
    """
    diffs = np.lib.stride_tricks.sliding_window_view(np.diff(sales), lags + 1)[:, ::-1]
    columns = np.column_stack(
        [np.ones(len(diffs)), sales[lags:-1], diffs[:, 1:], diffs[:, 0]]
    )
    r_factor = np.linalg.qr(columns, mode="r")
    if (
        np.abs(r_factor.diagonal()) <= _RANK_TOLERANCE * np.linalg.norm(columns, axis=0)
    ).any():
        raise ValueError("the regression is singular or fits exactly")
    return r_factor


def augmented_dickey_fuller(sales: np.ndarray) -> dict:
    """Select the number of ``lags`` by AIC and return it with the t-statistic and p-value of lagged sales.

    The candidate models are nested and use the same rows, so one factorisation scores them all.
    """
    n = len(sales)
    max_lags = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    if max_lags < 0:
        raise ValueError("the regression has no degrees of freedom")
    rss = np.cumsum(_qr_r_factor(sales, max_lags)[::-1, -1] ** 2)[::-1][2:]
    lags = int(
        np.argmin((n - 1 - max_lags) * np.log(rss) + 2 * np.arange(max_lags + 1))
    )

    r_factor = _qr_r_factor(sales, lags)
    weights = np.linalg.inv(r_factor[:-1, :-1])[1]
    residual_std = abs(r_factor[-1, -1]) / math.sqrt(n - 2 * lags - 3)
    statistic = weights @ r_factor[:-1, -1] / (residual_std * np.linalg.norm(weights))
    return {"lags": lags, "statistic": statistic, "p_value": _p_value(statistic)}
