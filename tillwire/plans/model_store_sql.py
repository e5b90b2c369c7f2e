"""DuckDB SQL equivalents of the ``model_store`` jobs that need no recursion."""

from tillwire.plans.series_sql import snap_to_zero_sql
from tillwire.plans.weekly_sql import WEEKLY_MODEL_SUMMARY

NEWEST_MODELS = """
SELECT * FROM saved_models QUALIFY model_id = max(model_id) OVER (PARTITION BY store_nbr, family)
"""

SAVED_MODEL_COEFFICIENTS = f"""
WITH newest AS ({NEWEST_MODELS}),
terms AS (
    SELECT model_id, 'beta' AS term, 0 AS stride, [beta] AS coefficients FROM newest
    UNION ALL SELECT model_id, 'ar', 1, ar FROM newest
    UNION ALL SELECT model_id, 'ma', 1, ma FROM newest
    UNION ALL SELECT model_id, 'sar', 7, sar FROM newest
    UNION ALL SELECT model_id, 'sma', 7, sma FROM newest)
SELECT model_id, store_nbr, family,
       printf('(%d,%d,%d)(%d,%d,%d,7)', len(ar), d, len(ma), len(sar), sd, len(sma)) AS orders, term,
       (stride * generate_subscripts(coefficients, 1))::INT AS lag, unnest(coefficients) AS coefficient
FROM newest JOIN terms USING (model_id)
"""

REFRESH_MODEL_STORE = f"""
WITH decided AS (
    SELECT store_nbr, family,
           CASE WHEN saved.model_id IS NULL THEN 'fitted'
                WHEN saved.fit_end < fit.fit_end THEN 'refitted' ELSE 'reused' END AS action,
           CASE WHEN action = 'reused' THEN saved.d ELSE 0 END AS d,
           CASE WHEN action = 'reused' THEN saved.sd ELSE 1 END AS sd,
           CASE WHEN action = 'reused' THEN saved.beta ELSE fit.beta END AS beta,
           CASE WHEN action = 'reused' THEN saved.fit_end ELSE fit.fit_end END AS fit_end
    FROM ({NEWEST_MODELS}) saved FULL JOIN ({WEEKLY_MODEL_SUMMARY}) fit USING (store_nbr, family))
SELECT store_nbr, family, action, d, sd, {snap_to_zero_sql("beta")}, fit_end FROM decided
"""
