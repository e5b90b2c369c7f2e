"""Streaming sinks that write all available data to a table with exactly-once semantics.

Spark replays an interrupted micro-batch on restart. Every sink here is idempotent, so no rows
are lost or duplicated.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwire.session import SHUFFLE_PARTITIONS, task_count
from tillwire.sources import storage
from tillwire.sources.keyed_table import KeyedTable
from tillwire.sources.tables import repartition_for_compute
from tillwire.sources.workspace import Workspace

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _start_query(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start the query with RocksDB state and ``task_count`` partitions, unless the session overrides them.

    There is no watermark, so state is never evicted and would outgrow the heap. Adaptive query
    execution cannot coalesce state partitions, and each one writes files in every micro-batch.
    """
    defaults = {**_ROCKSDB_STATE_CONF, SHUFFLE_PARTITIONS: task_count(spark)}
    unset_keys = [key for key in defaults if not spark.conf.get(key, None)]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        return writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def process_available(writer: DataStreamWriter, workspace: Workspace) -> None:
    """Process all available data, recording progress in the ``checkpoint`` directory."""
    checkpointed_writer = writer.option(
        "checkpointLocation", workspace.path("checkpoint")
    )
    query = _start_query(
        checkpointed_writer.trigger(availableNow=True), workspace.spark
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    aggregated_df: DataFrame,
    workspace: Workspace,
    table_name: str,
    keys: Sequence[str],
    partition_expr: Column,
) -> DataFrame:
    """Upsert a streaming aggregate into a keyed table and return the table's contents."""
    table = KeyedTable(
        workspace.spark,
        workspace.path(table_name),
        aggregated_df.schema,
        keys,
        partition_expr,
    )
    writer = aggregated_df.writeStream.outputMode("update")
    process_available(
        writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df)), workspace
    )
    return table.read()


def append_stream(
    stream_df: DataFrame,
    workspace: Workspace,
    table_name: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Append the transformed rows to a table partitioned by batch ID and return its contents."""
    path = workspace.path(table_name)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        transform(repartition_for_compute(batch_df)).write.parquet(
            f"{path}/batch={batch_id}", mode="overwrite"
        )

    process_available(stream_df.writeStream.foreachBatch(write_batch), workspace)
    if not storage.exists(workspace.spark, path):
        return transform(workspace.spark.createDataFrame([], stream_df.schema))
    return workspace.spark.read.parquet(path).drop("batch")
