"""DuckDB SQL equivalents of the jobs in ``examples`` that involve no random sampling."""

from tillwire.plans.labelling_sql import strip_sql

TRAINING_TEXTS = rf"""
SELECT article_id,
       concat_ws(' ', nullif({strip_sql("title")}, ''), nullif({strip_sql("description")}, ''),
           nullif(array_to_string(regexp_extract_all(content, '[^\t-\r\x{{85}}\pZ]+')[1:150], ' '), ''))
           AS training_text,
       CASE stock_sentiment WHEN 'Negative' THEN 0 WHEN 'Neutral' THEN 1 WHEN 'Positive' THEN 2 END
           AS label,
       CASE WHEN length(training_text) <= 10 THEN 'too_short'
            WHEN label IS NULL THEN 'bad_label' ELSE 'kept' END AS status
FROM labelled_news
"""

CLASS_BALANCE_REPORT = """
WITH counts AS (
    SELECT stock_sentiment, count(*) AS n FROM labelled_news
    WHERE stock_sentiment IS NOT NULL GROUP BY ALL),
balance AS (
    SELECT max(n) / min(n) AS ratio FROM counts
    WHERE stock_sentiment IN ('Negative', 'Neutral', 'Positive'))
SELECT *, 100 * n / (SELECT count(*) FROM labelled_news) AS percent,
       row_number() OVER (ORDER BY n DESC, stock_sentiment) AS position,
       (SELECT ratio FROM balance) AS imbalance_ratio,
       coalesce((SELECT ratio > 5 FROM balance), false) AS imbalanced
FROM counts
"""

LABEL_CODES_AND_WEIGHTS = """
SELECT article_id, sentiment, (dense_rank() OVER (ORDER BY sentiment) - 1)::INT AS label,
       count(*) OVER () / (count(DISTINCT sentiment) OVER () * count(*) OVER (PARTITION BY sentiment))
           AS class_weight
FROM cleaned_news WHERE sentiment IS NOT NULL
"""

AUGMENTATION_PLAN = f"""
WITH counts AS (
    SELECT label, stock_sentiment, count(article_id) AS n
    FROM (VALUES (0, 'Negative'), (1, 'Neutral'), (2, 'Positive')) names (label, stock_sentiment)
    LEFT JOIN (SELECT * FROM ({TRAINING_TEXTS}) WHERE status = 'kept') USING (label) GROUP BY ALL)
SELECT *, CASE WHEN label = 1 THEN n ELSE least(max(n) OVER () // 2, 3 * n) END AS target,
       greatest(0, target - n) AS needed
FROM counts
"""
