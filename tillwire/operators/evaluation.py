"""Classification metrics per group of scored rows, such as a training run or a split.

Each group is partially aggregated to its nine confusion matrix counts before the shuffle, so
group size does not matter. Every metric is then an expression over one aggregated row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwire.functions import labels
from tillwire.functions.labels import LABELS, SENTIMENTS
from tillwire.functions.numeric import denoised

IS_VALID_PREDICTION = f"label IN {LABELS} AND prediction IS NOT NULL"

_REPORT_METRICS = ("precision", "recall", "`f1-score`")
_AVERAGES = ("macro avg", "weighted avg")


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add ``prediction``, derived from ``logits``; null if the logits are malformed."""
    return scored.withColumn("prediction", labels.predicted_label())


def build_confusion_matrices(
    predictions: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate each group into the confusion matrix ``cells[label][prediction]``.

    ``n`` counts the valid rows and ``n_invalid`` counts the excluded rows.
    """
    matrix_rows = (
        ", ".join(
            f"count_if(label = {actual} AND prediction = {predicted})"
            for predicted in LABELS
        )
        for actual in LABELS
    )
    return predictions.groupBy(*keys).agg(
        F.expr(f"array({', '.join(f'array({row})' for row in matrix_rows)}) AS cells"),
        F.expr(f"count_if({IS_VALID_PREDICTION}) AS n"),
        F.expr(f"count(*) - count_if({IS_VALID_PREDICTION}) AS n_invalid"),
        *extra_aggs,
    )


def confusion_cells(matrices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each matrix into nine rows of ``label``, ``prediction``, ``n`` and label ``support``."""
    return matrices.selectExpr(*keys, "posexplode(cells) AS (label, row)").selectExpr(
        *keys,
        "label",
        "posexplode(row) AS (prediction, n)",
        "aggregate(row, 0L, (total, cell) -> total + cell) AS support",
    )


def _class_metrics_sql(label: int) -> str:
    """Build the SQL for one class's metrics.

    The result is null if the class occurs as neither label nor prediction. 0/0 evaluates to 0.
    """
    tp = f"cells[{label}][{label}]"
    support = " + ".join(f"cells[{label}][{other}]" for other in LABELS)
    n_predicted = " + ".join(f"cells[{other}][{label}]" for other in LABELS)
    return f"""IF({support} + {n_predicted} = 0, NULL, struct(
        {tp} / greatest({n_predicted}, 1) AS precision, {tp} / greatest({support}, 1) AS recall,
        2 * {tp} / ({support} + {n_predicted}) AS `f1-score`, {support} AS support))"""


def _average_metrics_sql(weight: str, total_weight: str) -> str:
    metric_exprs = (
        f"try_divide(aggregate(seen, 0D, (sum, c) -> sum + {weight} * c.{name}), {total_weight}) AS {name}"
        for name in _REPORT_METRICS
    )
    return f"struct({', '.join(metric_exprs)}, n AS support)"


def with_classification_metrics(matrices: DataFrame) -> DataFrame:
    """Add ``accuracy``, ``f1_macro``, ``f1_weighted`` and the nested ``classification_report``.

    Macro averages include only the classes that occur as a label or a prediction.
    """
    n_correct = " + ".join(f"cells[{label}][{label}]" for label in LABELS)
    class_fields = ", ".join(
        f"classes[{label}] AS {name}" for label, name in enumerate(SENTIMENTS)
    )
    return matrices.selectExpr(
        "*",
        f"array({', '.join(map(_class_metrics_sql, LABELS))}) AS classes",
        "array_compact(classes) AS seen",
        f"try_divide({n_correct}, n) AS accuracy",
    ).selectExpr(
        "* EXCEPT (classes, seen)",
        f"""struct({class_fields}, accuracy, {_average_metrics_sql("1", "size(seen)")} AS `macro avg`,
                   {_average_metrics_sql("c.support", "n")} AS `weighted avg`) AS classification_report""",
        "classification_report.`macro avg`.`f1-score` AS f1_macro",
        "classification_report.`weighted avg`.`f1-score` AS f1_weighted",
    )


def build_classification_reports(matrices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a nested, JSON-ready report for each group with at least one valid row."""
    return with_classification_metrics(matrices.filter("n > 0")).selectExpr(
        *keys,
        "accuracy AS test_accuracy",
        "f1_macro AS test_f1_macro",
        "classification_report",
    )


def flatten_reports(reports: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flatten nested reports to one row per ``entry``: a class, an average or the accuracy."""
    entries = [
        f"struct('{name}' AS entry, `{name}` AS s)"
        for name in (*SENTIMENTS, *_AVERAGES)
    ]
    accuracy = ", ".join(f"accuracy AS {name}" for name in _REPORT_METRICS)
    entries.append(
        f"struct('accuracy' AS entry, ({accuracy}, `macro avg`.support AS support) AS s)"
    )
    return (
        reports.select(*keys, "classification_report.*")
        .selectExpr(*keys, f"inline(array({', '.join(entries)}))")
        .filter("s IS NOT NULL")
        .selectExpr(
            *keys, "entry", "s.precision", "s.recall", "s.`f1-score` AS f1", "s.support"
        )
    )


def _with_cross_entropy(predictions: DataFrame) -> DataFrame:
    return predictions.filter(IS_VALID_PREDICTION).withColumn(
        "entropy", labels.cross_entropy()
    )


def mean_cross_entropy(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean cross-entropy per group, unweighted and with balanced class weights.

    Weighting each class inversely to its size is equivalent to averaging the per-class means.
    """
    class_means = [f"avg(IF(label = {label}, entropy, NULL))" for label in LABELS]
    total = " + ".join(f"coalesce({mean}, 0D)" for mean in class_means)
    n_classes = " + ".join(f"int({mean} IS NOT NULL)" for mean in class_means)
    losses = (
        _with_cross_entropy(predictions)
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(entropy) AS cross_entropy"),
            F.expr(f"try_divide({total}, {n_classes}) AS weighted_cross_entropy"),
        )
    )
    return losses.select(
        *keys, "n", denoised("cross_entropy"), denoised("weighted_cross_entropy")
    )


def mean_focal_loss(
    predictions: DataFrame, keys: Sequence[str], alpha: float = 1.0, gamma: float = 2.0
) -> DataFrame:
    """Compute the mean focal loss per group, both from the logits and from the probabilities."""
    entropy = F.col("entropy")
    loss_exprs = {
        "focal_loss": labels.focal_loss(entropy, alpha, gamma),
        "focal_loss_from_probabilities": labels.focal_loss_of_probability(
            F.exp(-entropy), alpha, gamma
        ),
    }
    means = [F.avg(loss).alias(name) for name, loss in loss_exprs.items()]
    losses = (
        _with_cross_entropy(predictions)
        .groupBy(*keys)
        .agg(F.count("*").alias("n"), *means)
    )
    return losses.select(*keys, "n", *map(denoised, loss_exprs))
