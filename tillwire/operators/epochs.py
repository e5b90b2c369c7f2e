"""Per-epoch training logs and early-stopping rules.

Logs are first deduplicated to one row per run and epoch, with partial aggregation before the shuffle.
This bounds each window partition by the run's epoch count, regardless of log volume.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOGGED_METRICS = ("loss", "accuracy", "val_loss", "val_accuracy", "val_f1")


class StoppingRule(NamedTuple):
    """Stop once ``metric`` has not strictly improved for ``patience`` consecutive epochs."""

    metric: str
    higher_is_better: bool
    patience: int

    @property
    def sign(self) -> int:
        return 1 if self.higher_is_better else -1


STOP_ON_VAL_LOSS = StoppingRule("val_loss", higher_is_better=False, patience=2)
STOP_ON_VAL_ACCURACY = StoppingRule("val_accuracy", higher_is_better=True, patience=3)
STOP_ON_VAL_F1 = StoppingRule("val_f1", higher_is_better=True, patience=5)


def get_latest_logs(
    logs: DataFrame, metrics: Sequence[str] = LOGGED_METRICS
) -> DataFrame:
    """Return the latest log record for each run and epoch. Supports streaming DataFrames."""
    latest_metrics = [F.max_by(metric, "log_id").alias(metric) for metric in metrics]
    return logs.groupBy("run_id", "epoch").agg(*latest_metrics)


def apply_early_stopping(
    epoch_logs: DataFrame, rules: Sequence[StoppingRule]
) -> DataFrame:
    """Return the stop epoch and best epoch for each run and rule, skipping null and NaN values.

    A rule triggers ``patience`` valid epochs after the best epoch so far. If it never triggers,
    the stop epoch is the last valid epoch.
    """
    metric_structs_sql = ", ".join(
        f"('{rule.metric}' AS metric, {rule.metric} AS value, {rule.sign} AS sign,"
        f" {rule.patience} AS patience)"
        for rule in rules
    )
    epoch_window = Window.partitionBy("run_id", "metric").orderBy("epoch")
    ranking_key = F.expr(
        "struct(sign * value AS score, -place AS earliness, epoch, value)"
    )
    stopping_state = (
        epoch_logs.selectExpr("run_id", "epoch", f"inline(array({metric_structs_sql}))")
        .filter("value IS NOT NULL AND NOT isnan(value)")
        .withColumn("place", F.row_number().over(epoch_window))
        .withColumns(
            {
                "best": F.max(ranking_key).over(epoch_window),
                "next": F.lead("epoch").over(epoch_window),
            }
        )
        .selectExpr("*", "place + best.earliness >= patience AS stopped")
    )
    return (
        stopping_state.filter("stopped OR next IS NULL")
        .groupBy("run_id", "metric")
        .agg(
            F.expr("min_by(stopped, epoch) AS stopped"),
            F.expr("min(epoch) AS stop_epoch"),
            F.expr("min_by(best.epoch, epoch) AS best_epoch"),
            F.expr("min_by(best.value, epoch) AS best_value"),
        )
    )


def build_run_histories(
    epoch_logs: DataFrame, metrics: Sequence[str] = LOGGED_METRICS
) -> DataFrame:
    """Collect each run's ``epochs`` and metrics into arrays. NaN and infinity become null for JSON compatibility."""
    history_sql = (
        f"sort_array(collect_list(struct(epoch, {', '.join(metrics)}))) AS logged"
    )
    finite_metric_exprs = (
        f"transform(logged.{metric}, v -> IF(abs(v) < double('inf'), v, NULL)) AS {metric}"
        for metric in metrics
    )
    runs = epoch_logs.groupBy("run_id").agg(F.expr(history_sql))
    return runs.selectExpr("run_id", "logged.epoch AS epochs", *finite_metric_exprs)
