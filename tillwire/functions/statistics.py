"""SQL expressions and critical values for statistical tests on time series stored in array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

VARIANCE_EPSILON = 1e-12

# The standard normal quantile that leaves 2.5% in each tail.
Z_CRITICAL_95 = 1.959963984540054

# The 5% critical value of the KPSS level test (Kwiatkowski, Phillips, Schmidt and Shin 1992).
KPSS_CRITICAL_5 = 0.463

# Dickey-Fuller critical values with a constant term, as polynomials in 1/N, keyed by significance
# level in percent (MacKinnon 2010).
DICKEY_FULLER_SURFACES = {
    1: (-3.43035, -6.5393, -16.786, -79.433),
    5: (-2.86154, -2.8903, -4.234, -40.04),
    10: (-2.56677, -1.5384, -2.809),
}


def dickey_fuller_critical_values(n_obs: str) -> list[Column]:
    """Return ``critical_1``, ``critical_5`` and ``critical_10``, given a SQL expression for the sample size."""
    return [
        F.expr(
            " + ".join(
                f"{coef}D / pow({n_obs}, {power})"
                for power, coef in enumerate(coefficients)
            )
        ).alias(f"critical_{level}")
        for level, coefficients in DICKEY_FULLER_SURFACES.items()
    ]


def _with_bindings(result_expr: str, **bindings: str) -> str:
    """Wrap ``result_expr`` in SQL variable bindings, each evaluated once and in scope for later ones."""
    for name, value in reversed(bindings.items()):
        result_expr = f"transform(array({value}), {name} -> {result_expr})[0]"
    return result_expr


def _array_sum_expr(values: str, term: str = "v") -> str:
    return f"aggregate({values}, 0D, (so_far, v) -> so_far + {term})"


def differences(values: str, lag: int) -> str:
    """Build SQL that differences the series at the given ``lag``."""
    return _with_bindings(
        f"transform(slice(a, {lag + 1}, size(a)), (v, i) -> v - a[i])", a=values
    )


def seasonal_strength(values: str, phases: str, period: int) -> str:
    """Build SQL for the fraction of detrended variance explained by seasonal phase.

    The trend is a centred moving average over one period, using full windows only. The result is null
    if the per-phase means leave no degrees of freedom, since they would then fit any series perfectly.
    """
    half_period = period // 2
    trend_expr = _array_sum_expr(f"slice(a, i + 1, {period})") + f" / {period}"
    strength_expr = _with_bindings(
        f"IF(total >= size(z) * {VARIANCE_EPSILON}, seasonal / total, 0D)",
        a=values,
        phase=phases,
        z=f"transform(sequence(0, size(a) - {period}), i -> a[i + {half_period}] - {trend_expr})",
        by_phase=f"transform(array_distinct(phase), p -> filter(z, (v, i) -> phase[i + {half_period}] = p))",
        level=f"pow({_array_sum_expr('z')}, 2) / size(z)",
        total=_array_sum_expr("z", "v * v") + " - level",
        seasonal=_array_sum_expr(
            "by_phase", f"pow({_array_sum_expr('v')}, 2) / greatest(size(v), 1)"
        )
        + " - level",
    )
    return f"IF(size({values}) - {period - 1} > {period}, {strength_expr}, NULL)"


def is_level_stationary(values: str) -> str:
    """Build a SQL predicate for whether the series is constant or passes the KPSS level test at 5%.

    With partial sums S of the centred values, the Bartlett-weighted variance over ``span - 1``
    lags equals ``2 * sum(S[i] * (S[i] - S[i - span])) / (n * span)``, so one pass covers all lags.
    If the lags span the whole series, the statistic is independent of the data and cannot reject stationarity.
    """
    return _with_bindings(
        f"""{_array_sum_expr("e", "v * v")} / size(e) < {VARIANCE_EPSILON} OR size(e) <= span
            OR span * sums.squares <= {KPSS_CRITICAL_5} * 2 * size(e) * sums.products""",
        a=values,
        mean=_array_sum_expr("a") + " / size(a)",
        e="transform(a, v -> v - mean)",
        span="int(4 * pow(size(e) / 100, 0.25)) + 1",
        sums="""aggregate(
            sequence(0, size(e) - 1), (0D AS s, 0D AS earlier, 0D AS squares, 0D AS products),
            (last, i) -> (last.s + e[i] AS s,
                          last.earlier + coalesce(get(e, i - span), 0D) AS earlier,
                          last.squares + last.s * last.s AS squares,
                          last.products + last.s * (last.s - last.earlier) AS products))""",
    )
