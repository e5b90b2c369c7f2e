"""DuckDB SQL equivalents of the ``runs`` jobs."""

from tillwire.plans.series_sql import snap_to_zero_sql

_NAMES = "['Negative', 'Neutral', 'Positive']"

_PREDICTED = """(
    SELECT *, CASE WHEN len(logits) = 3 AND len(list_filter(logits, lambda z: isfinite(z))) = 3
                   THEN list_position(logits, list_max(logits)) - 1 END::INT AS prediction
    FROM scored_examples)"""

COUNTED = (
    f"(SELECT * FROM {_PREDICTED} WHERE label IN (0, 1, 2) AND prediction IS NOT NULL)"
)

_CLASS_SCORES = f"""(
    SELECT run_id, class, count(*) FILTER (label = class AND prediction = class) AS hits,
           count(*) FILTER (label = class) AS support, count(*) FILTER (prediction = class) AS guesses,
           coalesce(hits / nullif(guesses, 0), 0) AS "precision",
           coalesce(hits / nullif(support, 0), 0) AS recall, 2 * hits / (support + guesses) AS f1
    FROM (SELECT *, unnest(list_distinct([label, prediction])) AS class FROM {COUNTED})
    GROUP BY run_id, class)"""

_LOSSES = f"""(
    SELECT run_id, label, list_max(logits) - logits[label + 1]
           + ln(list_sum(list_transform(logits, lambda z: exp(z - list_max(logits))))) AS loss
    FROM {COUNTED})"""

_READINGS = """(
    SELECT run_id, epoch, unnest(['loss', 'accuracy', 'val_loss', 'val_accuracy', 'val_f1']) AS metric,
           unnest([loss, accuracy, val_loss, val_accuracy, val_f1]) AS value
    FROM (SELECT * FROM epoch_logs QUALIFY log_id = max(log_id) OVER (PARTITION BY run_id, epoch)))"""

PREDICTED_CLASSES = f"""
SELECT score_id, run_id, prediction, {_NAMES}[prediction + 1] AS predicted_sentiment,
       CASE WHEN label IN (0, 1, 2) THEN prediction = label END AS correct
FROM {_PREDICTED}
"""

CONFUSION_MATRICES = f"""
WITH cells AS (
    SELECT *, unnest([0, 1, 2]) AS prediction
    FROM (SELECT run_id, unnest([0, 1, 2]) AS label FROM (SELECT DISTINCT run_id FROM {COUNTED})))
SELECT run_id, label, prediction, count(score_id) AS n
FROM cells LEFT JOIN {COUNTED} USING (run_id, label, prediction) GROUP BY ALL
"""

RUN_SCORES = f"""
WITH scores AS (
    SELECT run_id, sum(support)::BIGINT AS counted, sum(hits) / counted AS accuracy,
           avg(f1) AS f1_macro, sum(f1 * support) / counted AS f1_weighted
    FROM {_CLASS_SCORES} GROUP BY run_id)
SELECT run_id, coalesce(counted, 0) AS n, n_rows - n AS n_invalid, accuracy, f1_macro, f1_weighted
FROM (SELECT run_id, count(*) AS n_rows FROM scored_examples GROUP BY ALL)
LEFT JOIN scores USING (run_id)
"""

CLASSIFICATION_REPORTS = f"""
WITH classes AS {_CLASS_SCORES}
SELECT run_id, {_NAMES}[class + 1] AS entry, "precision", recall, f1, support FROM classes
UNION ALL
SELECT run_id, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'accuracy', sum(hits) / sum(support) AS share, share, share, sum(support)::BIGINT
FROM classes GROUP BY run_id
"""

CROSS_ENTROPY_BY_RUN = f"""
WITH weighted AS (
    SELECT *, count(*) OVER run
              / (count(DISTINCT label) OVER run * count(*) OVER (PARTITION BY run_id, label)) AS weight
    FROM {_LOSSES} WINDOW run AS (PARTITION BY run_id))
SELECT run_id, n, {snap_to_zero_sql("cross_entropy", "weighted_cross_entropy")}
FROM (SELECT run_id, count(*) AS n, avg(loss) AS cross_entropy,
             avg(weight * loss) AS weighted_cross_entropy FROM weighted GROUP BY ALL)
"""

FOCAL_LOSS_BY_RUN = f"""
SELECT run_id, n, {snap_to_zero_sql("focal_loss", "focal_loss_from_probabilities")}
FROM (SELECT run_id, count(*) AS n, avg((1 - p) ** 2 * loss) AS focal_loss,
             -avg((1 - p) ** 2 * ln(p + 1e-9)) AS focal_loss_from_probabilities
      FROM (SELECT *, exp(-loss) AS p FROM {_LOSSES}) GROUP BY ALL)
"""

EARLY_STOPPING_EPOCHS = f"""
WITH walked AS (
    SELECT *, coalesce(sign * value > max(sign * value) OVER (
        PARTITION BY run_id, metric ORDER BY epoch
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS improved
    FROM {_READINGS}
    JOIN (VALUES ('val_loss', -1, 2), ('val_accuracy', 1, 3), ('val_f1', 1, 5))
         rules (metric, sign, patience) USING (metric)
    WHERE NOT isnan(value)),
streaks AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, metric, spell ORDER BY epoch) - 1 AS misses
    FROM (SELECT *, sum(improved::INT) OVER (PARTITION BY run_id, metric ORDER BY epoch) AS spell
          FROM walked)),
stops AS (
    SELECT *, min(CASE WHEN misses = patience THEN epoch END) OVER (PARTITION BY run_id, metric)
              AS fired
    FROM streaks)
SELECT run_id, metric, fired IS NOT NULL AS stopped, max(epoch) AS stop_epoch,
       max(epoch) FILTER (improved) AS best_epoch, arg_max(value, epoch) FILTER (improved) AS best_value
FROM stops WHERE fired IS NULL OR epoch <= fired GROUP BY ALL
"""

EXPORT_TRAINING_HISTORIES = f"""
SELECT run_id, metric, list(epoch ORDER BY epoch) AS epochs,
       list(CASE WHEN isfinite(value) THEN value END ORDER BY epoch) AS history
FROM {_READINGS} GROUP BY ALL
"""
