"""DuckDB SQL equivalents of the incremental jobs' results once all input has been processed."""

from tillwire.plans.labelling_sql import rule_labels_sql
from tillwire.plans.model_store_sql import NEWEST_MODELS
from tillwire.plans.runs_sql import COUNTED, EARLY_STOPPING_EPOCHS
from tillwire.plans.series_sql import FAMILY_DAILY_TOTALS, SALES_SUM

STREAM_DAILY_TOTALS = f"SELECT * EXCLUDE (position) FROM ({FAMILY_DAILY_TOTALS})"

STREAM_STALE_MODELS = f"""
SELECT model_id, store_nbr, family, count(*) AS new_rows, {SALES_SUM} AS new_sales,
       max(date) AS last_date, max(date - fit_end)::INT AS days_behind
FROM sales_history JOIN ({NEWEST_MODELS}) USING (store_nbr, family)
WHERE date > fit_end GROUP BY ALL
"""

STREAM_LABEL_NEWS = f"SELECT * FROM {rule_labels_sql('news_articles')}"

STREAM_DAILY_SENTIMENT = r"""
SELECT day, count(*) FILTER (stock_sentiment = 'Negative') AS negative,
       count(*) FILTER (stock_sentiment = 'Neutral') AS neutral,
       count(*) FILTER (stock_sentiment = 'Positive') AS positive,
       count(*) - negative - neutral - positive AS other
FROM (SELECT *, try_cast(regexp_extract(published_at, '^\d{4}-\d\d-\d\d') AS DATE) AS day
      FROM labelled_news)
WHERE year(day) > 0 GROUP BY day
"""

STREAM_CONFUSION_COUNTS = f"""
SELECT run_id, label, prediction, count(*) AS n FROM {COUNTED} GROUP BY ALL
"""

STREAM_BEST_EPOCHS = f"""
SELECT run_id, stopped, stop_epoch, best_epoch, best_value AS best_accuracy
FROM ({EARLY_STOPPING_EPOCHS}) WHERE metric = 'val_accuracy'
"""
