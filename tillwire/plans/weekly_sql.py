"""DuckDB SQL equivalents of the ``weekly`` results."""

from tillwire.plans.series_sql import (
    FAMILY,
    STORE_FAMILY,
    days,
    snap_to_zero_sql,
    split,
    steps,
    training_days_sql,
)

_SLOPE = "coalesce(sum(dx * dy) OVER series / nullif(sum(dx * dx) OVER series, 0), 0)"
_RMSE = "sqrt(avg((sales - predicted_sales) ** 2))"


def fitted_days_sql(keys: str, source: str, min_days: int = 8) -> str:
    """Build a subquery returning each training day with its series' ``beta`` and its residual ``e``."""
    return f"""(
    SELECT *, {_SLOPE} AS beta, dy - beta * dx AS e
    FROM (SELECT *, y - lag(y, 7) OVER ordered AS dy, x - lag(x, 7) OVER ordered AS dx
          FROM {training_days_sql(keys, source, min_days)}
          WINDOW ordered AS (PARTITION BY {keys} ORDER BY t))
    WINDOW series AS (PARTITION BY {keys}))"""


def _predictions_sql(keys: str, source: str, targets: str) -> str:
    return f"""(
    SELECT target.*, base.beta, exp(base.y - base.beta * base.x) - 1 AS unpromoted,
           exp(base.y + base.beta * (target.onpromo - base.x)) - 1 AS predicted_sales
    FROM {targets} target JOIN {fitted_days_sql(keys, source)} base USING ({keys})
    WHERE base.t = base.n_train - 6 + (target.step - 1) % 7)"""


def _holdout_predictions_sql(keys: str, source: str) -> str:
    holdout_sql = f"(SELECT *, t - n_train AS step FROM {source} WHERE t > n_train)"
    return _predictions_sql(keys, source, holdout_sql)


def _holdout_rmse_sql(keep_zero_days: bool) -> str:
    predictions_sql = _holdout_predictions_sql(
        STORE_FAMILY, split(STORE_FAMILY, 14, keep_zero_days)
    )
    return f"""(SELECT store_nbr, family, {snap_to_zero_sql("rmse")}
    FROM (SELECT store_nbr, family, {_RMSE} AS rmse FROM {predictions_sql} GROUP BY ALL))"""


def _future_predictions_sql(keys: str, holdout: int) -> str:
    return _predictions_sql(keys, split(keys, holdout), steps(keys))


def _forecast_rows_sql(keys: str, holdout: int) -> str:
    return f"""
    WITH forecast AS {_future_predictions_sql(keys, holdout)}
    SELECT id, date, store_nbr, family, {snap_to_zero_sql("predicted_sales")}
    FROM sales_horizon SEMI JOIN {training_days_sql(keys, split(keys, holdout), 8)} USING ({keys})
    LEFT JOIN forecast USING ({keys}, date)"""


WEEKLY_MODEL_BACKTEST = f"""
WITH split AS {split(FAMILY)},
errors AS (
    SELECT family, n_train, any_value(beta) AS beta, {_RMSE} AS rmse,
           avg(abs(sales - predicted_sales)) AS mae,
           CASE WHEN min(sales) = max(sales) THEN (rmse < 1e-9)::DOUBLE
                ELSE 1 - rmse ** 2 / var_pop(sales) END AS r2,
           100 * avg(abs((sales - predicted_sales) / sales)) AS mape
    FROM {_holdout_predictions_sql(FAMILY, "split")} GROUP BY family, n_train),
compared AS (
    SELECT *, 100 * rmse / nullif(mean_sales, 0) AS relative_rmse
    FROM errors JOIN (SELECT family, avg(sales) AS mean_sales FROM split GROUP BY ALL) USING (family))
SELECT family, n_train, {snap_to_zero_sql("beta", "rmse", "mae", "r2", "mape", "relative_rmse")}
FROM compared
"""

WEEKLY_MODEL_FORECAST = _forecast_rows_sql(STORE_FAMILY, holdout=0)

EXPORT_FAMILY_FORECASTS = rf"""
SELECT *, 'forecast_' || regexp_replace(family, '[ /\\]', '_', 'g') AS folder
FROM ({_forecast_rows_sql(FAMILY, holdout=14)})
"""

HISTORY_WITH_FORECAST = f"""
WITH split AS {split(FAMILY, keep_zero_days=True)},
forecast AS {_holdout_predictions_sql(FAMILY, "split")}
SELECT family, kind, date, {snap_to_zero_sql("sales")}
FROM (SELECT family, 'history' AS kind, date, sales FROM split
      WHERE date >= DATE '2017-01-01' AND family IN (SELECT family FROM forecast)
      UNION ALL SELECT family, 'forecast', date, predicted_sales FROM forecast)
"""

STORE_LEADERBOARD = f"""
SELECT *, row_number() OVER (ORDER BY round(rmse, 6), family, store_nbr) AS position,
       row_number() OVER (PARTITION BY family ORDER BY round(rmse, 6), store_nbr) AS family_position
FROM {_holdout_rmse_sql(keep_zero_days=True)}
"""

ROLLING_BACKTEST = f"""
WITH folds AS (
    SELECT store_nbr, family, fold::INT AS fold, date, sales, onpromo, t, n - 14 * fold AS n_train,
           max(CASE WHEN t = n - 14 * fold THEN date END)
               OVER (PARTITION BY store_nbr, family, fold) AS fit_end
    FROM (SELECT * EXCLUDE (n_train), n_train AS n,
                 unnest(generate_series(1, (n_train - 56) // 14)) AS fold
          FROM {training_days_sql(STORE_FAMILY, split(STORE_FAMILY, 0), 70)})
    WHERE t <= n - 14 * fold + 14),
errors AS (
    SELECT store_nbr, family, fold, fit_end, any_value(beta) AS beta, {_RMSE} AS rmse,
           avg(abs(sales - predicted_sales)) AS mae
    FROM {_holdout_predictions_sql("store_nbr, family, fold", "folds")} GROUP BY ALL)
SELECT store_nbr, family, fold, fit_end, {snap_to_zero_sql("beta", "rmse", "mae")} FROM errors
"""

COMPARE_ZERO_DAY_HANDLING = f"""
SELECT store_nbr, family, dropped.rmse AS rmse_dropped, kept.rmse AS rmse_kept,
       CASE WHEN abs(dropped.rmse - kept.rmse) < 1e-6 THEN 'tie'
            WHEN dropped.rmse < kept.rmse THEN 'dropped'
            WHEN dropped.rmse > kept.rmse THEN 'kept' END AS better
FROM (SELECT DISTINCT store_nbr, family FROM {days(STORE_FAMILY)})
LEFT JOIN {_holdout_rmse_sql(keep_zero_days=False)} dropped USING (store_nbr, family)
LEFT JOIN {_holdout_rmse_sql(keep_zero_days=True)} kept USING (store_nbr, family)
"""

COMPARE_STORE_AND_FAMILY_MODELS = f"""
WITH compared AS (
    SELECT family, date, any_value(whole.predicted_sales) AS family_forecast,
           coalesce(sum(store.predicted_sales), 0) AS store_forecast_sum, count(store_nbr) AS n_stores
    FROM {_future_predictions_sql(FAMILY, 0)} whole LEFT JOIN {_future_predictions_sql(STORE_FAMILY, 0)} store USING (family, date)
    GROUP BY ALL)
SELECT family, date, {snap_to_zero_sql("family_forecast", "store_forecast_sum")}, n_stores FROM compared
"""

PROMOTION_UPLIFT = f"""
WITH totals AS (
    SELECT store_nbr, family, count(*) AS n_steps, any_value(beta) AS beta,
           sum(predicted_sales) AS with_promotions, sum(unpromoted) AS without_promotions,
           with_promotions - without_promotions AS uplift
    FROM {_future_predictions_sql(STORE_FAMILY, 0)} GROUP BY store_nbr, family)
SELECT store_nbr, family, n_steps,
       {snap_to_zero_sql("beta", "with_promotions", "without_promotions", "uplift")}
FROM totals
"""

WEEKLY_MODEL_SUMMARY = f"""
WITH fits AS (
    SELECT store_nbr, family, count(e) AS n_obs, max(date) AS fit_end, any_value(beta) AS beta,
           avg(e * e) AS sigma2
    FROM {fitted_days_sql(STORE_FAMILY, split(STORE_FAMILY))} GROUP BY ALL)
SELECT store_nbr, family, n_obs, fit_end, {snap_to_zero_sql("beta", "sigma2")},
       CASE WHEN sigma2 >= 1e-9 THEN -n_obs / 2 * (ln(2 * pi() * sigma2) + 1) END AS loglik,
       4 - 2 * loglik AS aic, 2 * ln(n_obs) - 2 * loglik AS bic
FROM fits
"""

RESIDUAL_DIAGNOSTICS = f"""
WITH centred AS (
    SELECT store_nbr, family, t - 7 AS i, n_train - 7 AS n, e,
           e - avg(e) OVER (PARTITION BY store_nbr, family) AS c
    FROM {fitted_days_sql(STORE_FAMILY, split(STORE_FAMILY), 28)} WHERE t > 7),
moments AS (
    SELECT store_nbr, family, n, CASE WHEN avg(c ** 2) >= 1e-12 THEN avg(c ** 2) END AS m2,
           avg(c ** 3) AS m3, avg(c ** 4) AS m4, sum(c * previous) AS products,
           sum(e * e) FILTER (i <= round(n / 3)) AS early,
           sum(e * e) FILTER (i > n - round(n / 3)) AS late
    FROM (SELECT *, lag(c) OVER (PARTITION BY store_nbr, family ORDER BY i) AS previous FROM centred)
    GROUP BY store_nbr, family, n),
tests AS (
    SELECT store_nbr, family, n, m3 / m2 ** 1.5 AS skewness, m4 / m2 ** 2 AS kurtosis,
           n / 6 * (skewness ** 2 + (kurtosis - 3) ** 2 / 4) AS jarque_bera,
           n * (n + 2) * (products / (n * m2)) ** 2 / (n - 1) AS ljung_box,
           CASE WHEN m2 IS NOT NULL AND early >= 1e-12 THEN late / early END AS variance_ratio
    FROM moments)
SELECT store_nbr, family, n,
       {snap_to_zero_sql("skewness", "kurtosis", "jarque_bera", "ljung_box", "variance_ratio")}
FROM tests
"""
