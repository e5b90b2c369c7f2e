"""DuckDB SQL equivalents of the ``model_selection`` jobs that have closed-form results."""

from tillwire.plans.series_sql import (
    STORE_FAMILY,
    snap_to_zero_sql,
    split,
    training_days_sql,
)

DICKEY_FULLER_BY_STORE = f"""
WITH pairs AS (
    SELECT store_nbr, family, lag(sales) OVER (PARTITION BY store_nbr, family ORDER BY t) AS previous,
           sales - previous AS change
    FROM {split(STORE_FAMILY)} WHERE t <= n_train AND n_train >= 20),
centred AS (
    SELECT store_nbr, family, previous - avg(previous) OVER series AS u,
           change - avg(change) OVER series AS v
    FROM pairs WHERE previous IS NOT NULL WINDOW series AS (PARTITION BY store_nbr, family)),
fits AS (
    SELECT store_nbr, family, count(*) AS n, sum(u * u) AS sxx, sum(u * v) / sxx AS slope,
           sum(v * v) - slope * sum(u * v) AS sse
    FROM centred GROUP BY store_nbr, family)
SELECT store_nbr, family, n AS n_obs,
       CASE WHEN sxx > 1e-12 AND sse > 1e-9 THEN slope / sqrt(sse / (n - 2) / sxx) END AS statistic,
       -3.43035 - 6.5393 / n - 16.786 / n ** 2 - 79.433 / n ** 3 AS critical_1,
       -2.86154 - 2.8903 / n - 4.234 / n ** 2 - 40.04 / n ** 3 AS critical_5,
       -2.56677 - 1.5384 / n - 2.809 / n ** 2 AS critical_10,
       statistic < critical_5 AS stationary
FROM fits
"""

CHOOSE_DIFFERENCING = f"""
WITH detrended AS (
    SELECT store_nbr, family, date, t, y, y - lag(y, 7) OVER ordered AS weekly,
           CASE WHEN t BETWEEN 4 AND n_train - 3
                THEN y - avg(y) OVER (ordered ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) END AS z
    FROM {training_days_sql(STORE_FAMILY, split(STORE_FAMILY), 28)}
    WINDOW ordered AS (PARTITION BY store_nbr, family ORDER BY t)),
seasons AS (
    SELECT store_nbr, family,
           CASE WHEN var_pop(z) < 1e-12 THEN 0 ELSE 1 - var_pop(r) / var_pop(z) END AS strength,
           (strength > 0.64)::INT AS sd
    FROM (SELECT *, z - avg(z) OVER (PARTITION BY store_nbr, family, isodow(date)) AS r
          FROM detrended)
    GROUP BY store_nbr, family),
levels AS (
    SELECT store_nbr, family, t, CASE sd WHEN 1 THEN weekly ELSE y END AS v
    FROM detrended JOIN seasons USING (store_nbr, family)),
centred AS (
    SELECT *, v - avg(v) OVER tried AS e, count(*) OVER tried AS n,
           floor(4 * (n / 100) ** 0.25)::INT AS lags
    FROM (SELECT *, 0 AS d FROM levels
          UNION ALL SELECT store_nbr, family, t,
                           v - lag(v) OVER (PARTITION BY store_nbr, family ORDER BY t), 1 FROM levels)
    WHERE v IS NOT NULL WINDOW tried AS (PARTITION BY store_nbr, family, d)),
long_run AS (
    SELECT store_nbr, family, d, sum((1 - abs(k) / (a.lags + 1)) * a.e * b.e / a.n) AS variance
    FROM (SELECT * REPLACE (t - k AS t)
          FROM (SELECT *, unnest(generate_series(-lags, lags)) AS k FROM centred)) a
    JOIN centred b USING (store_nbr, family, d, t) GROUP BY ALL),
sums AS (
    SELECT store_nbr, family, d, sum(s * s / (n * n)) AS eta, avg(e * e) AS spread
    FROM (SELECT *, sum(e) OVER (PARTITION BY store_nbr, family, d ORDER BY t) AS s FROM centred)
    GROUP BY ALL),
chosen AS (
    SELECT store_nbr, family,
           coalesce(min(d) FILTER (spread < 1e-12 OR eta / variance <= 0.463), 2) AS d
    FROM sums JOIN long_run USING (store_nbr, family, d) GROUP BY store_nbr, family)
SELECT store_nbr, family, {snap_to_zero_sql("strength")}, sd, d
FROM seasons JOIN chosen USING (store_nbr, family)
"""
