"""Incremental jobs for the scores and logs of in-progress training runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwire.operators import epochs, evaluation
from tillwire.operators.frames import cached
from tillwire.sources.keyed_table import KeyedTable
from tillwire.sources.tables import Inputs, read_stream
from tillwire.sources.workspace import Workspace
from tillwire.streaming.sinks import process_available, upsert_stream

RUNS_PER_PARTITION = 64


def _run_partition_key() -> Column:
    return F.expr(f"run_id div {RUNS_PER_PARTITION}")


def stream_confusion_counts(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    files_per_batch: int = 0,
) -> DataFrame:
    """Upsert each run's non-zero confusion matrix cells into ``counts`` as its scores arrive."""
    workspace = Workspace(spark, output_dir, "stream_confusion_counts")
    key_columns = ["run_id", "label", "prediction"]
    counts_df = (
        evaluation.with_prediction(
            read_stream(spark, data, "scored_examples", files_per_batch)
        )
        .filter(evaluation.IS_VALID_PREDICTION)
        .groupBy(*key_columns)
        .agg(F.count("*").alias("n"))
    )
    return upsert_stream(
        counts_df, workspace, "counts", key_columns, _run_partition_key()
    )


def _compute_stopping_decisions(logs_df: DataFrame) -> DataFrame:
    decisions_df = epochs.apply_early_stopping(logs_df, [epochs.STOP_ON_VAL_ACCURACY])
    return decisions_df.drop("metric").withColumnRenamed("best_value", "best_accuracy")


def stream_best_epochs(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    files_per_batch: int = 0,
) -> DataFrame:
    """Upsert each run's most accurate epoch and early stopping decision into ``decisions``.

    The latest log for each epoch is stored only in ``epochs``. Decisions are recomputed for every
    run in a micro-batch, so a late log can revise a decision. A run without a valid epoch is stored
    with nulls as a tombstone for any earlier decision, and is excluded from the result.
    """
    workspace = Workspace(spark, output_dir, "stream_best_epochs")
    value_columns = ("log_id", epochs.STOP_ON_VAL_ACCURACY.metric)
    logs_df = read_stream(spark, data, "epoch_logs", files_per_batch).select(
        "run_id", "epoch", *value_columns
    )
    epochs_table = KeyedTable(
        spark,
        workspace.path("epochs"),
        logs_df.schema,
        ["run_id", "epoch"],
        _run_partition_key(),
    )
    decisions_table = KeyedTable(
        spark,
        workspace.path("decisions"),
        _compute_stopping_decisions(logs_df).schema,
        ["run_id"],
        _run_partition_key(),
    )

    def update_decisions(batch_df: DataFrame, _: int) -> None:
        with cached(epochs.get_latest_logs(batch_df, value_columns)) as latest_df:
            epochs_table.merge(latest_df, F.max_by(F.struct(*value_columns), "log_id"))
            runs_df = latest_df.select("run_id").distinct()
            decisions_df = _compute_stopping_decisions(
                epochs_table.read(near=runs_df).join(runs_df, "run_id", "left_semi")
            )
            decisions_table.upsert(decisions_df.join(runs_df, "run_id", "right"))

    process_available(logs_df.writeStream.foreachBatch(update_decisions), workspace)
    return decisions_table.read().filter("stop_epoch IS NOT NULL")
