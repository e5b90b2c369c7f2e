"""Incremental streaming jobs over store sales records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwire.functions.dates import quarter_number
from tillwire.functions.numeric import denoised, exact_sum
from tillwire.operators import arima, series
from tillwire.operators.frames import cached, can_broadcast
from tillwire.operators.series import FAMILY, STORE_FAMILY
from tillwire.sources.keyed_table import KeyedTable
from tillwire.sources.tables import Inputs, read_stream, read_table, table_fingerprint
from tillwire.sources.workspace import Workspace
from tillwire.streaming.sinks import process_available, upsert_stream

MODELS_PER_PARTITION = 500

_MODEL = ("model_id", *STORE_FAMILY, "fit_end")


def stream_daily_totals(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    files_per_batch: int = 0,
) -> DataFrame:
    """Upsert daily sales and promotion totals per family into ``totals``, including late data."""
    workspace = Workspace(spark, output_dir, "stream_daily_totals")
    daily_sales = series.daily_totals(
        read_stream(spark, data, "sales_history", files_per_batch), FAMILY
    )
    totals = daily_sales.withColumn("sales", denoised("sales"))
    return upsert_stream(
        totals, workspace, "totals", ["family", "date"], quarter_number("date")
    )


def _aggregate_by_model(sales: DataFrame) -> DataFrame:
    return sales.groupBy(*_MODEL).agg(
        F.expr("sum(new_rows) AS new_rows"),
        exact_sum("new_sales").alias("new_sales"),
        F.expr("max(last_date) AS last_date"),
        F.expr("max(last_batch) AS last_batch"),
    )


def _sales_since_fit(
    sales: DataFrame, models: DataFrame, use_broadcast: bool, batch_id: int
) -> DataFrame:
    """Aggregate the sales dated after each model's ``fit_end``.

    If the models table is too large to broadcast, sales are pre-aggregated by day before the
    join so that a large series cannot cause data skew.
    """
    if use_broadcast:
        sales_with_counts = sales.selectExpr("*", "1L AS n_rows")
        models = F.broadcast(models)
    else:
        sales_with_counts = series.daily_totals(sales, STORE_FAMILY)
    post_fit_sales = sales_with_counts.join(models, list(STORE_FAMILY)).filter(
        "date > fit_end"
    )
    metric_exprs = ("n_rows AS new_rows", "sales AS new_sales", "date AS last_date")
    return _aggregate_by_model(
        post_fit_sales.selectExpr(*_MODEL, *metric_exprs, f"{batch_id}L AS last_batch")
    )


def stream_stale_models(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    files_per_batch: int = 0,
) -> DataFrame:
    """Track each saved model's sales since ``fit_end`` and its lag in days in ``staleness``.

    The metrics are only valid for one set of models, so each version of ``saved_models`` has its
    own ``models_<version>`` directory, and a new version reprocesses the full sales history.
    """
    version = table_fingerprint(spark, data, "saved_models")
    version_dir = Workspace(spark, output_dir, "stream_stale_models").path(
        f"models_{version}"
    )
    workspace = Workspace(spark, version_dir, "stream_stale_models")

    def load_latest_models() -> DataFrame:
        return arima.get_latest_models(
            read_table(spark, data, "saved_models").select(*_MODEL), STORE_FAMILY
        )

    models = workspace.table_once("watched_models", [version], load_latest_models)
    use_broadcast = can_broadcast(models)
    sales = read_stream(spark, data, "sales_history", files_per_batch)
    schema = _sales_since_fit(sales, models, use_broadcast, 0).schema
    partition_expr = F.expr(f"model_id div {MODELS_PER_PARTITION}")
    table = KeyedTable(
        spark, workspace.path("staleness"), schema, ["model_id"], partition_expr
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        """Add a batch to the stored totals, using ``last_batch`` to avoid double-counting on replay."""
        with cached(
            _sales_since_fit(batch_df, models, use_broadcast, batch_id)
        ) as updates:
            existing = table.read(near=updates).join(updates, "model_id", "left_semi")
            unapplied = updates.join(
                existing.filter(f"last_batch = {batch_id}"), "model_id", "left_anti"
            )
            table.upsert(_aggregate_by_model(existing.unionByName(unapplied)))

    process_available(sales.writeStream.foreachBatch(merge_batch), workspace)
    days_behind = F.datediff("last_date", "fit_end").alias("days_behind")
    return table.read().select(
        "model_id",
        *STORE_FAMILY,
        "new_rows",
        denoised("new_sales"),
        "last_date",
        days_behind,
    )
