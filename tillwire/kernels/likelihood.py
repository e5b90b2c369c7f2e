"""Exact Gaussian likelihood for a single-series model."""

import numpy as np

from tillwire.kernels.arma import (
    Orders,
    Regression,
    minimize_least_squares,
    run_single_fit,
    make_fit,
    search_orders,
)
from tillwire.kernels.series_model import (
    params_to_coefficients,
    differenced_regression,
    apply_inverse_filter,
    compute_estimates,
    lag_polynomials,
    value_and_jacobian,
)


def _presample_covariance(ar_poly: np.ndarray, ma_poly: np.ndarray) -> np.ndarray:
    """Return the covariance of the presample contribution to the first observations, per unit of shock variance."""
    size = max(len(ar_poly), len(ma_poly), 2) - 1
    ar, ma = (
        np.pad(poly[1:], (0, size + 1 - len(poly))) for poly in (-ar_poly, ma_poly)
    )
    transition = np.eye(size, k=1)
    transition[:, 0] = ar
    covariance = np.outer(ar + ma, ar + ma)
    for _ in range(40):
        if np.abs(transition).max() < 1e-10:
            break
        covariance = covariance + transition @ covariance @ transition.T
        transition = transition @ transition
    return covariance


def whiten(
    regression: Regression, orders: Orders, params: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the whitened residuals and the log-determinant of their covariance before whitening.

    Conditional residuals omit the contribution of the presample values, whose rank is at most the
    maximum lag. Integrating it out is therefore a small eigenproblem.
    """
    n = regression.n
    ar, ma = lag_polynomials(
        **params_to_coefficients(orders, params), period=regression.period
    )
    w = regression.columns[0] - params[: regression.n_effects] @ regression.columns[1:]
    residuals = apply_inverse_filter(np.convolve(w, ar)[:n], ma)
    covariance = _presample_covariance(ar, ma)
    impulse_response = np.append(
        apply_inverse_filter(np.eye(1, n)[0], ma), np.zeros(len(covariance))
    )
    q_factor, r_factor = np.linalg.qr(
        impulse_response[np.arange(n)[:, None] - np.arange(len(covariance))]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(r_factor @ covariance @ r_factor.T)
    variances = 1 + np.maximum(eigenvalues, 0.0)
    axes = q_factor @ eigenvectors
    return (
        residuals - axes @ ((1 - variances**-0.5) * (residuals @ axes)),
        np.log(variances).sum(),
    )


def summarise_model(
    y: np.ndarray, x: np.ndarray, d: int, sd: int, *, limits: Orders, period: int
) -> dict:
    """Select orders by stepwise search, then maximise the exact likelihood starting from the selected fit."""
    regression, effect_names = differenced_regression(y, x, d, sd, period)
    initial_fit, _ = run_single_fit(search_orders(regression, limits))
    orders = initial_fit.orders
    n = regression.n
    n_effects = regression.n_effects

    def compute_penalised_residuals(params: np.ndarray) -> np.ndarray:
        residuals, log_determinant = whiten(regression, orders, params)
        return residuals * np.exp(log_determinant / (2 * n))

    def compute_gram(params: np.ndarray) -> np.ndarray:
        rows = value_and_jacobian(compute_penalised_residuals, params)
        return rows @ rows.T

    params, gram = minimize_least_squares(
        compute_gram, initial_fit.params, n_effects, tolerance=1e-7
    )
    fit = make_fit(orders, params, gram[0, 0], n)
    sigma2 = np.mean(whiten(regression, orders, params)[0] ** 2)
    estimates = compute_estimates(regression, fit, gram, effect_names, sigma2)
    return {
        **orders._asdict(),
        "n_obs": n,
        "loglik": fit.loglik,
        "estimates": estimates,
    }
