"""DuckDB SQL equivalents of the ``series`` jobs, and subqueries shared with the other sales SQL."""

FAMILY = "family"
STORE_FAMILY = "store_nbr, family"

SALES_SUM = "sum(CASE WHEN sales IS NULL OR isnan(sales) THEN 0 ELSE sales END)"
PROMOTION_SUM = "coalesce(sum(onpromotion), 0)::DOUBLE"


def snap_to_zero_sql(*names: str) -> str:
    return ", ".join(
        f"CASE WHEN abs({name}) < 1e-9 THEN 0 ELSE {name} END AS {name}"
        for name in names
    )


def not_null_sql(columns: str) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in columns.split(", "))


def days(keys: str) -> str:
    return f"""(
    SELECT {keys}, date, {SALES_SUM} AS sales, {PROMOTION_SUM} AS onpromo, count(*) AS n_rows
    FROM sales_history WHERE {not_null_sql(keys)} AND date IS NOT NULL GROUP BY ALL)"""


def split(keys: str, holdout: int = 14, keep_zero_days: bool = False) -> str:
    return f"""(
    SELECT {keys}, date, sales, onpromo,
           row_number() OVER (PARTITION BY {keys} ORDER BY date) AS t,
           count(*) OVER (PARTITION BY {keys}) - {holdout} AS n_train
    FROM {days(keys)} WHERE {keep_zero_days} OR sales <> 0)"""


def training_days_sql(keys: str, split_sql: str, min_days: int) -> str:
    """Build a subquery of training days, with y and x, for the series that can be modelled."""
    return f"""(
    SELECT *, CASE WHEN sales > -1 THEN ln(1 + sales) END AS y, onpromo AS x
    FROM {split_sql} WHERE t <= n_train AND n_train >= {min_days}
    QUALIFY min(sales) OVER (PARTITION BY {keys}) > -1)"""


def steps(keys: str) -> str:
    return f"""(
    SELECT {keys}, date, {PROMOTION_SUM} AS onpromo, count(*) AS n_rows,
           row_number() OVER (PARTITION BY {keys} ORDER BY date) AS step,
           count(*) OVER (PARTITION BY {keys}) AS n_steps
    FROM sales_horizon WHERE {not_null_sql(keys)} AND date IS NOT NULL GROUP BY {keys}, date)"""


FAMILY_DAILY_TOTALS = f"""
SELECT family, date, {snap_to_zero_sql("sales")}, onpromo, n_rows,
       row_number() OVER (PARTITION BY family ORDER BY date) AS position
FROM {days(FAMILY)}
"""

PERIOD_TOTALS = f"""
SELECT store_nbr, family, freq,
       date_trunc(CASE freq WHEN 'W' THEN 'week' ELSE 'month' END, date)::DATE AS period_start,
       {SALES_SUM} AS sales, {PROMOTION_SUM} AS onpromo, count(DISTINCT date) AS n_days
FROM (SELECT *, unnest(['W', 'M']) AS freq FROM sales_history)
WHERE {not_null_sql(STORE_FAMILY)} AND date IS NOT NULL GROUP BY ALL
"""

FILL_CALENDAR = f"""
WITH days AS {days(STORE_FAMILY)},
calendar AS (
    SELECT store_nbr, family,
           unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM days GROUP BY store_nbr, family)
SELECT store_nbr, family, date, coalesce(sales, 0) AS sales, coalesce(onpromo, 0) AS onpromo,
       n_rows IS NULL AS filled
FROM calendar LEFT JOIN days USING (store_nbr, family, date)
"""

ZERO_DAY_REPORT = f"""
SELECT store_nbr, family, count(*) AS n_days, count(*) FILTER (sales = 0) AS zero_days,
       n_days - zero_days AS remaining_days, remaining_days >= 15 AS enough_history
FROM {days(STORE_FAMILY)} GROUP BY store_nbr, family
"""

HOLDOUT_SPLIT = f"""
SELECT store_nbr, family, date, sales, onpromo,
       CASE WHEN t > n_train THEN 'holdout' ELSE 'train' END AS split,
       row_number() OVER (PARTITION BY store_nbr, family, t > n_train ORDER BY date) AS position
FROM {split(STORE_FAMILY)} WHERE n_train >= 1
"""

FIT_SERIES_SCALERS = f"""
SELECT store_nbr, family, count(*) AS n_train,
       avg(y) AS y_mean, CASE WHEN stddev_pop(y) < 1e-9 THEN 1 ELSE stddev_pop(y) END AS y_scale,
       avg(x) AS x_mean, CASE WHEN stddev_pop(x) < 1e-9 THEN 1 ELSE stddev_pop(x) END AS x_scale
FROM {training_days_sql(STORE_FAMILY, split(STORE_FAMILY), 1)} GROUP BY store_nbr, family
"""

STANDARDIZE_SERIES = f"""
WITH every_day AS (
    SELECT store_nbr, family, split, date, sales, onpromo FROM ({HOLDOUT_SPLIT})
    UNION ALL SELECT store_nbr, family, 'horizon', date, NULL, onpromo FROM {steps(STORE_FAMILY)}),
scaled AS (
    SELECT *, (CASE WHEN sales > -1 THEN ln(1 + sales) END - y_mean) / y_scale AS y_scaled,
           (onpromo - x_mean) / x_scale AS x_scaled
    FROM every_day JOIN ({FIT_SERIES_SCALERS}) USING (store_nbr, family))
SELECT store_nbr, family, split, date, {snap_to_zero_sql("y_scaled", "x_scaled")} FROM scaled
"""

HORIZON_STEPS = f"SELECT * FROM {steps(FAMILY)}"

FORECAST_COVERAGE = f"""
WITH pairs AS (
    SELECT store_nbr, family, bool_or(past) AS has_history, count(*) FILTER (NOT past) AS horizon_rows
    FROM (SELECT store_nbr, family, true AS past FROM sales_history
          UNION ALL SELECT store_nbr, family, false FROM sales_horizon)
    WHERE {not_null_sql(STORE_FAMILY)} GROUP BY ALL),
selling AS (
    SELECT store_nbr, family, count(*) AS n, bool_or(t <= n_train AND sales <= -1) AS bad
    FROM {split(STORE_FAMILY)} GROUP BY ALL)
SELECT store_nbr, family, coalesce(n, 0) AS selling_days, horizon_rows,
       CASE WHEN NOT has_history THEN 'no_history' WHEN selling_days < 15 THEN 'too_short'
            WHEN bad THEN 'bad_values' WHEN horizon_rows = 0 THEN 'no_horizon'
            ELSE 'ok' END AS status
FROM pairs LEFT JOIN selling USING (store_nbr, family)
"""

FAMILY_FILE_NAMES = r"""
WITH named AS (
    SELECT family, count(*) AS n_rows, count(DISTINCT store_nbr) AS n_stores,
           replace(family, ' ', '_') AS report_name,
           regexp_replace(family, '[ /\\]', '_', 'g') AS model_name,
           upper(replace(regexp_replace(family, '[ /]', '_', 'g'), ',', '')) AS cache_name
    FROM sales_history WHERE family IS NOT NULL GROUP BY family)
SELECT *, EXISTS (
    SELECT 1 FROM named other WHERE other.family <> named.family
    AND (other.model_name = named.model_name OR other.cache_name = named.cache_name)) AS clashes
FROM named
"""
