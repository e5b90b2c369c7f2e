"""Test the numerical kernels against reference recursions and simulated series with known parameters."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.textbook import forecast_sarima, compute_innovations, simulate
from tillwire.kernels import arma, likelihood, series_model, unit_root
from tillwire.kernels.arma import Orders, Regression

ORDERS = st.builds(Orders, *(st.integers(0, max_order) for max_order in (5, 5, 2, 2)))
SEEDS = st.integers(0, 10**6)
MAX_SEARCH_ORDERS = Orders(5, 5, 2, 2)

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=40
)


def fit(y, x, d, sd, orders, search=False):
    return series_model.fit_model(
        y, x, d, sd, orders=orders, search=search, period=7, intercept=True
    )


@deterministic_settings
@given(ORDERS, st.integers(1, 600), SEEDS)
def test_fft_residuals_and_gradient_match_reference_recursion(orders, n, seed):
    rng = np.random.default_rng(seed)
    y, x = rng.normal(size=(2, n))
    params = rng.uniform(-0.7, 0.7, 1 + sum(orders))

    def compute_sse(theta):
        return np.sum(
            compute_innovations(
                y - theta[0] * x, **series_model.params_to_coefficients(orders, theta)
            )
            ** 2
        )

    gram = Regression(y, [x], 7).gram(orders, params)
    gradient = [
        (compute_sse(params + h) - compute_sse(params - h)) / 2e-6
        for h in 1e-6 * np.eye(len(params))
    ]
    assert gram[0, 0] == pytest.approx(compute_sse(params), rel=1e-7)
    assert 2 * gram[0, 1:] == pytest.approx(gradient, rel=1e-4, abs=1e-6 * gram[0, 0])


@deterministic_settings
@given(ORDERS, st.integers(0, 2), st.integers(0, 1), st.integers(10, 60), SEEDS)
def test_forecast_state_reproduces_reference_forecast(orders, d, sd, n, seed):
    rng = np.random.default_rng(seed)
    u = rng.normal(size=n)
    terms = [rng.uniform(-0.6, 0.6, order) for order in orders]
    state = series_model.forecast_state(u, d, sd, *terms, period=7)
    carry = np.append(state["carry"], np.zeros(40))[:40]
    forecast = series_model.apply_inverse_filter(
        carry, np.append(1.0, -state["feedback"])
    )
    assert forecast == pytest.approx(
        forecast_sarima(u, d, sd, *terms, steps=40), rel=1e-7, abs=1e-7
    )


def test_fit_recovers_known_coefficients():
    y, x = simulate(4000, beta=0.3, ar=[0.5, -0.2], ma=[0.4], sma=[-0.6], sd=1)
    model = fit(y, x, 0, 1, Orders(2, 1, 0, 1))
    estimates = [
        model["beta"],
        *model["ar"],
        *model["ma"],
        *model["sma"],
        model["sigma2"] * 100,
    ]
    assert estimates == pytest.approx([0.3, 0.5, -0.2, 0.4, -0.6, 1.0], abs=0.06)


def test_fit_escapes_saddle_point_on_sparse_series():
    # At beta = 0, no single coefficient links the only promotion to the only sale, eight days later.
    x, y = np.eye(60)[[51, 59]]
    assert fit(y, x, 0, 1, Orders(1, 0, 0, 1))["sigma2"] < 0.9 / 53


def test_search_finds_aic_as_low_as_true_orders():
    y, x = simulate(1000, beta=0.1, ar=[0.6], sma=[-0.5], sd=1)
    best_model = fit(y, x, 0, 1, MAX_SEARCH_ORDERS, search=True)
    assert best_model["aic"] <= fit(y, x, 0, 1, Orders(1, 0, 0, 1))["aic"] + 0.05
    assert best_model["p"] >= 1 and best_model["sp"] + best_model["sq"] >= 1


@pytest.mark.parametrize("n", [1, 2, 7, 8, 30])
@pytest.mark.parametrize("noise", [0.0, 1.0])
def test_short_and_constant_series_produce_finite_estimates(n, noise):
    y, x = 3 + noise * np.random.default_rng(n).normal(size=(2, n))
    model = fit(y, x, 0, 0, MAX_SEARCH_ORDERS, search=True)
    assert np.isfinite([model["aic"], model["beta"], *model["carry"]]).all()
    if not noise:
        assert (model["intercept"], model["beta"]) == pytest.approx((3.0, 0.0))


@pytest.mark.parametrize(
    ("orders", "fewest_days"), [(Orders(2, 2, 1, 1), 15), (Orders(0, 0, 2, 0), 22)]
)
def test_orders_are_rejected_only_below_minimum_sample_size(orders, fewest_days):
    assert fit(*simulate(fewest_days), 0, 1, orders)["notes"] == []
    with pytest.raises(ValueError, match="do not support"):
        fit(*simulate(fewest_days - 1), 0, 1, orders)


def fit_series_batch(batch):
    fit_options = dict(orders=MAX_SEARCH_ORDERS, search=True, period=7, intercept=True)
    return arma.fit_together(
        series_model.model_fitting(*series, **fit_options) for series in batch
    )


@pytest.mark.parametrize("at_once", [3, 100])
def test_batched_fits_match_individual_fits(monkeypatch, at_once):
    monkeypatch.setattr(arma, "_SERIES_AT_ONCE", at_once)
    lengths = [9, 30, 90, 91, 92, 93, 94, 95, 200, 201]
    batch = [
        (*simulate(n, beta=0.1, ar=[0.6], sma=[-0.5], seed=n), 0, n % 2)
        for n in lengths
    ]
    batch.append((np.ones(90), np.zeros(90), 1, 0))
    for series, model in zip(batch, fit_series_batch(batch), strict=True):
        expected = fit(*series, MAX_SEARCH_ORDERS, search=True)
        assert model["candidates"] == [
            pytest.approx(candidate) for candidate in expected["candidates"]
        ]
        assert model["carry"] == pytest.approx(expected["carry"])


def test_linear_solves_are_batched_across_series(monkeypatch):
    original_solve, calls = np.linalg.solve, []
    monkeypatch.setattr(
        np.linalg, "solve", lambda *args: calls.append(1) or original_solve(*args)
    )
    models = fit_series_batch(
        [(*simulate(100, ar=[0.6], seed=seed), 0, 0) for seed in range(200)]
    )
    assert len(calls) < sum(len(model["candidates"]) for model in models) / 2


def test_singular_system_does_not_affect_rest_of_batch():
    steps, singular = arma._solve_batch(
        np.array([np.eye(2), np.ones((2, 2)), 2 * np.eye(2)]), np.ones((3, 2))
    )
    assert (steps.tolist(), singular.tolist()) == (
        [[1, 1], [0, 0], [0.5, 0.5]],
        [False, True, False],
    )


def test_fits_high_order_model_on_eight_weeks_of_data():
    model = fit(*simulate(56, beta=0.2), 1, 1, Orders(2, 2, 2, 1))
    assert (len(model["sar"]), model["beta"]) == (2, pytest.approx(0.2, abs=0.05))


def test_promotion_effect_requires_one_residual_degree_of_freedom():
    x = np.array([0.0, 2.0, 1.0])
    assert fit(3 + x / 4, x, 0, 0, MAX_SEARCH_ORDERS, search=True)[
        "beta"
    ] == pytest.approx(0.25)
    short_series_model = fit(3 + x[:2] / 4, x[:2], 0, 0, MAX_SEARCH_ORDERS, search=True)
    assert (
        short_series_model["beta"] == 0
        and "no promotion effect" in short_series_model["notes"][0]
    )


@deterministic_settings
@given(ORDERS, SEEDS)
def test_exact_likelihood_matches_dense_gaussian_likelihood(orders, seed):
    rng = np.random.default_rng(seed)
    w = rng.normal(size=40)
    params = rng.uniform(-0.5, 0.5, sum(orders))
    ar, ma = series_model.lag_polynomials(
        **series_model.params_to_coefficients(orders, params), period=7
    )
    response = series_model.apply_inverse_filter(np.append(ma, np.zeros(3000)), ar)
    autocovariance = np.array(
        [response[lag:] @ response[: len(response) - lag] for lag in range(40)]
    )
    covariance = autocovariance[np.abs(np.subtract.outer(range(40), range(40)))]

    residuals, log_determinant = likelihood.whiten(Regression(w, [], 7), orders, params)
    assert residuals @ residuals == pytest.approx(
        w @ np.linalg.solve(covariance, w), rel=1e-6
    )
    assert log_determinant == pytest.approx(np.linalg.slogdet(covariance)[1], abs=1e-6)


def test_confidence_intervals_cover_true_parameters():
    z_scores = []
    for seed in range(60):
        y, x = simulate(300, beta=0.2, ar=[0.7], sma=[-0.6], sd=1, seed=seed)
        summary = likelihood.summarise_model(
            y, x, 0, 1, limits=Orders(1, 0, 0, 1), period=7
        )
        true_params = {"beta": 0.2, "ar": 0.7, "sma": -0.6, "sigma2": 0.01}
        z_scores += [
            (estimate["coefficient"] - true_params[estimate["term"]])
            / estimate["std_error"]
            for estimate in summary["estimates"]
        ]
    assert len(z_scores) == 240
    assert np.std(z_scores) == pytest.approx(1.0, abs=0.15)
    assert np.mean(np.abs(z_scores) < 1.96) > 0.9


def test_bounded_partial_autocorrelations_give_stable_polynomials():
    pacf_samples = np.random.default_rng(0).uniform(-arma.BOUND, arma.BOUND, (50, 5))
    for pacf in pacf_samples:
        assert (
            np.abs(np.roots(np.append(1.0, -arma.durbin_levinson(pacf)[0]))).max() < 1
        )


def test_adf_distinguishes_white_noise_from_random_walk():
    noise = np.random.default_rng(3).normal(size=400)
    assert unit_root.augmented_dickey_fuller(noise)["p_value"] < 0.01
    assert unit_root.augmented_dickey_fuller(noise.cumsum())["p_value"] > 0.05
    with pytest.raises(ValueError, match="singular"):
        unit_root.augmented_dickey_fuller(np.full(50, 4.2))
