"""Least-squares fitting of regressions with seasonal ARMA errors on differenced series.

The loss is the conditional sum of squares (Box and Jenkins), with presample values set to 0 so
that all orders are scored on the same observations. Each lag polynomial is parametrised by its
partial autocorrelations, which are bounded to keep the model stationary and invertible.

The arrays for a single series are so small that numpy call overhead dominates. Optimiser steps
are therefore batched across many series, without changing the arithmetic of any individual fit.
"""

import itertools
import math
from collections.abc import Callable, Generator, Iterable, Sequence
from typing import Any, NamedTuple

import numpy as np

BOUND = 0.99
VARIANCE_FLOOR = 1e-20

# Total damping over one FFT length. Stronger damping adds more rounding error than it removes in wrap-around.
_WRAP_AROUND = 1e-9

_MAX_STEPS = 100
_SERIES_AT_ONCE = 2048

# Small enough for a batch's spectra to fit in the CPU cache.
_FITS_PER_TRANSFORM = 8


class Orders(NamedTuple):
    """The numbers of AR, MA, seasonal AR and seasonal MA coefficients."""

    p: int
    q: int
    sp: int
    sq: int


class Fit(NamedTuple):
    """A fitted model. ``params`` holds the regression effects, then each polynomial's partial autocorrelations."""

    orders: Orders
    params: np.ndarray
    sigma2: float
    loglik: float

    @property
    def aic(self) -> float:
        return 2 * (len(self.params) + 1) - 2 * self.loglik


class FitRequest(NamedTuple):
    """A request to fit a model from the initial parameters ``start``."""

    regression: "Regression"
    orders: Orders
    start: np.ndarray
    tolerance: float = 1e-4

    @property
    def shape(self) -> tuple[int, ...]:
        """The batching key: dimensions that requests must share for their arrays to be stacked."""
        return (
            len(self.start),
            self.regression.n_effects,
            self.regression.size,
            self.regression.period,
        )


# A coroutine that fits one series. It yields fit requests and receives their results, with None
# where the series is too short or the fit fails numerically.
FitCoroutine = Generator[list[FitRequest], list[Fit | None], Any]


def _memoize(function: Callable) -> Callable:
    """Cache results. ``functools.cache`` is pickled by name, so it would need this package on every worker."""
    cache = {}

    def wrapper(*args: Any) -> Any:
        if args not in cache:
            cache[args] = function(*args)
        return cache[args]

    return wrapper


def make_fit(orders: Orders, params: np.ndarray, sum_of_squares: float, n: int) -> Fit:
    sigma2 = sum_of_squares / n
    loglik = -n / 2 * (math.log(2 * math.pi * max(sigma2, VARIANCE_FLOOR)) + 1)
    return Fit(orders, params, sigma2, loglik)


def unpack_params(
    orders: Orders, params: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Split ``params`` into the regression effects and the four polynomials' partial autocorrelations."""
    start = len(params) - sum(orders)
    effects, partials = params[:start], []
    for order in orders:
        partials.append(params[start : start + order])
        start += order
    return effects, partials


def durbin_levinson(partials: np.ndarray) -> np.ndarray:
    """Convert partial autocorrelations to polynomial coefficients and their derivatives.

    Row 0 holds the ``c`` of ``1 - sum(c[i] B^i)``, and row j its derivative with respect to the
    j-th partial autocorrelation. Leading dimensions are treated as batch dimensions.
    """
    *batch_shape, order = partials.shape
    table = np.zeros((*batch_shape, order + 1, order))
    for j in range(order):
        if j:
            reversed_table = table[..., j - 1 :: -1].copy()
            table[..., :j] -= partials[..., j, None, None] * reversed_table
            table[..., j + 1, :j] = -reversed_table[..., 0, :]
        table[..., 0, j], table[..., j + 1, j] = partials[..., j], 1.0
    return table


def _solve_batch(
    matrices: np.ndarray, sides: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve a batch of linear systems. Return the solutions (zeros if singular) and a mask of singular systems."""
    try:
        return np.linalg.solve(matrices, sides[..., None])[..., 0], np.zeros(
            len(sides), bool
        )
    except np.linalg.LinAlgError:
        if len(sides) == 1:
            return np.zeros_like(sides), np.ones(1, bool)
        return tuple(
            map(
                np.concatenate,
                zip(*map(_solve_batch, matrices[:, None], sides[:, None])),
            )
        )


class _BatchedLevenbergMarquardt:
    """Bound-constrained Levenberg-Marquardt solver for a batch of problems with the same shape.

    ``gram_fn`` returns each problem's Gram matrix at the given parameters: the inner products of the
    residuals (index 0) and their derivatives. Problems can be added between any two steps.
    """

    def __init__(
        self,
        gram_fn: Callable[[list, np.ndarray], np.ndarray],
        n_params: int,
        n_effects: int,
    ):
        self._grams_at = gram_fn
        self._limits = np.where(np.arange(n_params) < n_effects, np.inf, BOUND)
        self.problems = []
        self._joining = []
        self._state = []

    def add(self, problem: Any, start: np.ndarray, tolerance: float) -> None:
        self.problems.append(problem)
        self._joining.append((start, tolerance))

    def _admit(self) -> None:
        starts, tolerance = map(np.array, zip(*self._joining))
        n_problems, n_params = starts.shape
        grams = np.zeros((n_problems, n_params + 1, n_params + 1))
        ones = np.ones(n_problems)
        initial_state = [
            starts,
            grams,
            starts,
            ones,
            1e-3 * ones,
            np.zeros(n_problems),
            tolerance,
        ]
        self._state = (
            list(map(np.concatenate, zip(self._state, initial_state))) or initial_state
        )
        self._joining = []

    def advance(self) -> list[tuple[Any, np.ndarray, np.ndarray | None]]:
        """Run one step. Return each finished problem with its parameters and Gram matrix (None if singular)."""
        if self._joining:
            self._admit()
        params, gram, trial, predicted_reduction, damping, n_steps, tolerance = (
            self._state
        )
        trial_gram = self._grams_at(self.problems, trial)
        limits = self._limits
        is_new = n_steps == 0
        gain_ratio = (gram[:, 0, 0] - trial_gram[:, 0, 0]) / predicted_reduction
        accepted = is_new | (gain_ratio > 0)
        params, gram = np.where(accepted[:, None], trial, params), np.where(
            accepted[:, None, None], trial_gram, gram
        )
        damping = np.where(
            is_new,
            damping,
            np.where(gain_ratio > 0.25, damping / 5, np.maximum(damping * 5, 0.02)),
        )

        active_bounds = (np.abs(params) >= limits) & (params * gram[:, 0, 1:] < 0)
        neg_gradient = np.where(active_bounds, 0.0, -gram[:, 0, 1:])
        hessian = gram[:, 1:, 1:].copy()
        diagonal = np.einsum("kii->ki", hessian)
        diagonal += diagonal * np.where(active_bounds, 1e30, damping[:, None]) + 1e-30
        step, singular = _solve_batch(hessian, neg_gradient)
        predicted_reduction = np.vecdot(step, neg_gradient)
        at_max_steps = n_steps == _MAX_STEPS
        trial = np.minimum(np.maximum(params + step, -limits), limits)
        self._state = [
            params,
            gram,
            trial,
            predicted_reduction,
            damping,
            n_steps + 1,
            tolerance,
        ]

        done = (
            singular
            | at_max_steps
            | (predicted_reduction <= tolerance * gram[:, 0, 0] + VARIANCE_FLOOR)
        )
        finished = [
            (
                self.problems[i],
                params[i].copy(),
                None if singular[i] and not at_max_steps[i] else gram[i],
            )
            for i in done.nonzero()[0].tolist()
        ]
        if finished:
            running = ~done
            self.problems = list(itertools.compress(self.problems, running.tolist()))
            self._state = (
                [array[running] for array in self._state] if self.problems else []
            )
        return finished


def minimize_least_squares(
    gram_fn: Callable[[np.ndarray], np.ndarray],
    params: np.ndarray,
    n_effects: int,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve a single least-squares problem. Return the final parameters and their Gram matrix."""
    solver = _BatchedLevenbergMarquardt(
        lambda _, trials: gram_fn(trials[0])[None], len(params), n_effects
    )
    solver.add(None, params, tolerance)
    while solver.problems:
        finished = solver.advance()
    ((_, params, gram),) = finished
    if gram is None:
        raise np.linalg.LinAlgError("Singular matrix")
    return params, gram


@_memoize
def _lag_spectra(size: int, order: int, seasonal_order: int, period: int) -> np.ndarray:
    """Return the damped spectra of the non-seasonal, then seasonal, lags with real and imaginary parts interleaved."""
    backshift = _WRAP_AROUND ** (1 / size) * np.exp(-2j * np.pi * np.fft.rfftfreq(size))
    lags = np.append(np.arange(1, order + 1), period * np.arange(1, seasonal_order + 1))
    return (backshift ** lags[:, None]).view(float)


class Regression:
    """A differenced series and its regressors, prepared for fitting at any orders.

    The residual recursion is a rational filter, applied by FFT to avoid a Python loop over the
    observations. Damping the series first makes the wrap-around error of the transform negligible.
    """

    def __init__(self, target: np.ndarray, regressors: list[np.ndarray], period: int):
        self.columns = np.vstack([target, *regressors])
        self.n = len(target)
        self.n_effects = len(regressors)
        self.period = period
        self.size = min(
            base << int(1.15 * self.n / base).bit_length() for base in (128, 160, 192)
        )
        decay = _WRAP_AROUND ** (1 / self.size)
        self.undamp = decay ** -np.arange(self.n)
        self.spectra = np.fft.rfft(self.columns / self.undamp, self.size)

    def gram(self, orders: Orders, params: np.ndarray) -> np.ndarray:
        return _compute_gram_matrices([self], [orders], params[None])[0]

    def supports(self, orders: Orders) -> bool:
        """Return whether the series is longer than every lag and leaves a residual degree of freedom."""
        max_lag = max(
            orders.p, orders.q, self.period * orders.sp, self.period * orders.sq
        )
        return not max_lag or self.n > max(max_lag, self.n_effects + sum(orders))

    def least_squares(self) -> Fit:
        """Fit by ordinary least squares, without AR or MA terms."""
        target = self.columns[0]
        regressors = self.columns[1:]
        effects = np.linalg.lstsq(regressors.T, target)[0]
        residuals = target - effects @ regressors
        return make_fit(Orders(0, 0, 0, 0), effects, residuals @ residuals, self.n)


def _lag_weights(
    orders: np.ndarray, partials: np.ndarray, plain: int, seasonal: int
) -> tuple[np.ndarray, ...]:
    """Return the weights on ``_lag_spectra`` for each model's four polynomials and their derivatives.

    Derivatives are with respect to the partial autocorrelations. Shorter polynomials are zero-padded.
    The AR derivatives are negated to match their effect on the residuals.
    """
    mask = np.arange(max(plain, seasonal)) < orders[..., None]
    padded = np.zeros(mask.shape)
    padded[mask] = partials.ravel()
    tables = durbin_levinson(padded)
    tables[:, ::2, 1:] *= -1
    weights = np.zeros((*tables.shape[:3], plain + seasonal))
    weights[:, :2, :, :plain] = tables[:, :2, :, :plain]
    weights[:, 2:, :, plain:] = tables[:, 2:, :, :seasonal]
    return weights[:, :, 0], weights[:, :, 1:][mask].reshape(
        *partials.shape, plain + seasonal
    )


def _residual_spectra(
    columns: np.ndarray,
    effects: np.ndarray,
    orders: np.ndarray,
    terms: np.ndarray,
    derivatives: np.ndarray,
) -> np.ndarray:
    """Return the spectra of each model's residuals and their derivatives. Overwrites the input spectra."""
    polynomials = np.subtract(1, terms, out=terms)
    inverses = np.reciprocal(polynomials)
    for index in range(4):
        columns *= (inverses if index % 2 else polynomials)[:, index, None]
    regressors = columns[:, 1:]
    columns[:, :1] -= (
        effects * regressors if effects.shape[-1] == 1 else effects @ regressors
    )
    np.negative(regressors.view(float), out=regressors.view(float))
    derivatives *= (
        inverses.reshape(orders.size, -1)
        .repeat(orders.ravel(), axis=0)
        .reshape(derivatives.shape)
    )
    return np.concatenate(
        [columns, np.multiply(columns[:, :1], derivatives, out=derivatives)], axis=1
    )


def _compute_gram_matrices(
    regressions: Sequence[Regression], orders: Sequence[Orders], params: np.ndarray
) -> np.ndarray:
    """Compute the Gram matrices for a batch of models with the same ``FitRequest.shape``."""
    (n_models, n_params), reference, orders = (
        params.shape,
        regressions[0],
        np.array(orders),
    )
    effects = params[:, None, : reference.n_effects]
    partials = params[:, reference.n_effects :]
    p, q, sp, sq = orders.max(axis=0).tolist()
    lag_spectra = _lag_spectra(reference.size, max(p, q), max(sp, sq), reference.period)
    lag_weights = _lag_weights(orders, partials, max(p, q), max(sp, sq))
    grams = np.empty((n_models, n_params + 1, n_params + 1))
    for start in range(0, n_models, _FITS_PER_TRANSFORM):
        batch = slice(start, start + _FITS_PER_TRANSFORM)
        columns = np.array([regression.spectra for regression in regressions[batch]])
        terms, derivatives = [
            (weights[batch] @ lag_spectra).view(complex) for weights in lag_weights
        ]
        spectra = _residual_spectra(
            columns, effects[batch], orders[batch], terms, derivatives
        )
        for regression, damped, gram in zip(
            regressions[batch], np.fft.irfft(spectra), grams[batch]
        ):
            undamped = damped[:, : regression.n] * regression.undamp
            np.dot(undamped, undamped.T, out=gram)
    return grams


def _gram_matrices_for_requests(
    problems: list[tuple[FitRequest, int, int]], params: np.ndarray
) -> np.ndarray:
    requests = [problem[0] for problem in problems]
    return _compute_gram_matrices(
        [req.regression for req in requests], [req.orders for req in requests], params
    )


def fit_together(fittings: Iterable[FitCoroutine]) -> list:
    """Run the fit coroutines with bounded concurrency and return their results in input order.

    Requests are batched by shape. The largest batches step first, so that rare shapes and slowly
    converging fits can be batched with later requests.
    """
    queued, results = enumerate(fittings), {}
    running: dict[int, tuple[FitCoroutine, list, set]] = {}
    solvers: dict[tuple, _BatchedLevenbergMarquardt] = {}

    def resume(series_index: int, coroutine: FitCoroutine, fits: list | None) -> None:
        pending = set()
        while not pending:
            try:
                requests = coroutine.send(fits)
            except StopIteration as stop:
                results[series_index] = stop.value
                return
            fits = [None] * len(requests)
            for request_index, request in enumerate(requests):
                if request.regression.supports(request.orders):
                    if (shape := request.shape) not in solvers:
                        solvers[shape] = _BatchedLevenbergMarquardt(
                            _gram_matrices_for_requests, *shape[:2]
                        )
                    solvers[shape].add(
                        (request, series_index, request_index),
                        request.start,
                        request.tolerance,
                    )
                    pending.add(request_index)
        running[series_index] = coroutine, fits, pending

    def record_result(
        problem: tuple[FitRequest, int, int],
        params: np.ndarray,
        gram: np.ndarray | None,
    ) -> None:
        request, series_index, request_index = problem
        coroutine, fits, pending = running[series_index]
        if gram is not None and math.isfinite(gram[0, 0]):
            fits[request_index] = make_fit(
                request.orders, params, gram[0, 0], request.regression.n
            )
        pending.remove(request_index)
        if not pending:
            del running[series_index]
            resume(series_index, coroutine, fits)

    while True:
        while len(running) < _SERIES_AT_ONCE and (next_series := next(queued, None)):
            resume(*next_series, None)
        if not running:
            return [results[series_index] for series_index in range(len(results))]
        max_batch_size = max(len(solver.problems) for solver in solvers.values())
        for shape, solver in list(solvers.items()):
            while 2 * len(solver.problems) >= max_batch_size:
                for finished in solver.advance():
                    record_result(*finished)
            if not solver.problems:
                del solvers[shape]


def run_single_fit(coroutine: FitCoroutine) -> Any:
    return fit_together([coroutine])[0]


def fit_orders(regression: Regression, orders: Orders) -> FitCoroutine:
    """Fit the given orders from several starting points and return the best fit.

    The loss can have multiple local minima. Sparse series have the most, as well as plateaus, so
    they use a full grid of starting points.
    """
    initial_partials = [(0.0, 0.0), (0.2, 0.95), (-0.2, -0.95)]
    if np.count_nonzero(regression.columns[0]) < regression.n / 2:
        initial_partials += itertools.product((-0.9, 0.0, 0.9), repeat=2)
    effects = regression.least_squares().params
    starts = [
        np.r_[effects, np.repeat([ar, ma, ar, ma], orders)]
        for ar, ma in initial_partials
    ]
    fits = yield [
        FitRequest(regression, orders, start, tolerance=1e-8) for start in starts
    ]
    return min(filter(None, fits), key=lambda fit: fit.sigma2, default=None)


@_memoize
def _neighbours(orders: Orders, limits: Orders) -> list[Orders]:
    moves = (
        (1, 0, 0, 0),
        (0, 1, 0, 0),
        (0, 0, 1, 0),
        (0, 0, 0, 1),
        (1, 1, 0, 0),
        (0, 0, 1, 1),
    )
    candidates = (
        Orders(*(order + sign * delta for order, delta in zip(orders, move)))
        for move in moves
        for sign in (1, -1)
    )
    return [
        cand
        for cand in candidates
        if all(0 <= order <= limit for order, limit in zip(cand, limits))
    ]


def _warm_start(fit: Fit, orders: Orders) -> np.ndarray:
    """Build initial parameters from a neighbouring fit.

    A new partial autocorrelation starts at 0, which leaves the model unchanged.
    """
    start, partials = unpack_params(fit.orders, fit.params.tolist())
    for block, order in zip(partials, orders):
        start += [*block, 0.0][:order]
    return np.array(start)


def search_orders(regression: Regression, limits: Orders) -> FitCoroutine:
    """Select orders by stepwise search (Hyndman and Khandakar 2008).

    Move to the neighbour with the lowest AIC until none improves it. Return the best fit and
    every candidate tried.
    """
    best = regression.least_squares()
    tried: dict[Orders, Fit | None] = {best.orders: best}
    while untried := [
        candidate
        for candidate in _neighbours(best.orders, limits)
        if candidate not in tried
    ]:
        fits = yield [
            FitRequest(regression, candidate, _warm_start(best, candidate))
            for candidate in untried
        ]
        tried.update(zip(untried, fits))
        best = min(filter(None, (best, *fits)), key=lambda fit: fit.aic)
    return best, tried
