"""Jobs that evaluate and compare training runs from their class scores and logs.

A scored example is valid if its label is 0, 1 or 2 and it has exactly three finite logits.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwire.functions.labels import LABELS, label_to_sentiment
from tillwire.operators import epochs, evaluation
from tillwire.sources.tables import Inputs, read_table
from tillwire.sources.workspace import Workspace

RUN = ("run_id",)


def _load_predictions(spark: SparkSession, data: Inputs) -> DataFrame:
    return evaluation.with_prediction(read_table(spark, data, "scored_examples"))


def predicted_classes(spark: SparkSession, data: Inputs) -> DataFrame:
    """Convert each example's logits to a predicted label and sentiment, and flag correct predictions.

    The prediction is the argmax, taking the first index on ties. It is null for malformed logits.
    """
    return _load_predictions(spark, data).select(
        "score_id",
        "run_id",
        "prediction",
        label_to_sentiment("prediction").alias("predicted_sentiment"),
        F.expr(f"IF(label IN {LABELS}, prediction = label, NULL) AS correct"),
    )


def confusion_matrices(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return each run's confusion matrix, one row per cell, including zero counts."""
    matrices = evaluation.build_confusion_matrices(
        _load_predictions(spark, data), RUN
    ).filter("n > 0")
    return evaluation.confusion_cells(matrices, RUN).drop("support")


def run_scores(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute each run's accuracy, macro F1 and support-weighted F1.

    ``n_invalid`` counts the invalid examples. A run with no valid examples has null scores.
    """
    scores = evaluation.with_classification_metrics(
        evaluation.build_confusion_matrices(_load_predictions(spark, data), RUN)
    )
    return scores.select(
        "run_id", "n", "n_invalid", "accuracy", "f1_macro", "f1_weighted"
    )


def classification_reports(
    spark: SparkSession, data: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Compute each run's precision, recall, F1 and support per class, with their averages.

    Writes ``reports`` (JSON, one object per run).
    """
    workspace = Workspace(spark, output_dir, "classification_reports")
    reports = evaluation.build_classification_reports(
        evaluation.build_confusion_matrices(_load_predictions(spark, data), RUN), RUN
    )
    return evaluation.flatten_reports(workspace.write_json("reports", reports), RUN)


def cross_entropy_by_run(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute each run's unweighted and class-weighted cross-entropy.

    Each class contributes equally to the weighted loss, so the majority class cannot dominate it.
    """
    return evaluation.mean_cross_entropy(_load_predictions(spark, data), RUN)


def focal_loss_by_run(
    spark: SparkSession, data: Inputs, *, alpha: float = 1.0, gamma: float = 2.0
) -> DataFrame:
    """Compute each run's focal loss, from the logits and from the probabilities.

    The probability form caps a row's loss near 21, so the two differ on high-confidence
    misclassifications.
    """
    return evaluation.mean_focal_loss(_load_predictions(spark, data), RUN, alpha, gamma)


def early_stopping_epochs(spark: SparkSession, data: Inputs) -> DataFrame:
    """Find each run's stop and best epochs under early stopping on validation loss, accuracy or F1.

    Patience is 2, 3 and 5 epochs respectively. Logs are deduplicated to the latest entry per run
    and epoch.
    """
    logs = epochs.get_latest_logs(read_table(spark, data, "epoch_logs"))
    rules = (
        epochs.STOP_ON_VAL_LOSS,
        epochs.STOP_ON_VAL_ACCURACY,
        epochs.STOP_ON_VAL_F1,
    )
    return epochs.apply_early_stopping(logs, rules)


def export_training_histories(
    spark: SparkSession, data: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Write each run's per-epoch metrics and return them as read back, one row per run and metric.

    Writes ``histories`` (JSON, one object per run).
    """
    workspace = Workspace(spark, output_dir, "export_training_histories")
    logs = epochs.get_latest_logs(read_table(spark, data, "epoch_logs"))
    histories = workspace.write_json("histories", epochs.build_run_histories(logs))
    unpivoted = histories.unpivot(
        ["run_id", "epochs"], epochs.LOGGED_METRICS, "metric", "history"
    )
    return unpivoted.select("run_id", "metric", "epochs", "history")
