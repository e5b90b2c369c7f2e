"""Spark session setup and parallelism tuning. The jobs also run on sessions created elsewhere."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
SPLIT_BYTES = 16 << 20
UNBUFFERED_SETTING = "spark.shuffle.sort.bypassMergeThreshold"
UNBUFFERED_PARTITIONS = 200

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value set by ``spark-submit``."""
    builder = SparkSession.builder.appName("tillwire").config(
        map={**DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM. This is false for ``local-cluster``."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for CPU-bound work on small data.

    Adaptive query execution coalesces partitions by size and would leave very few tasks. Use one
    task per core, or the shuffle partition count if that is larger. Spark's default count is ignored
    in local mode, where it is too high, but is a useful floor while a cluster's executors start up.
    """
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark) and not spark.conf.get(SHUFFLE_PARTITIONS, None):
        return cores
    return max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))


def tune_input_split_size(spark: SparkSession, partitions: int) -> None:
    """Reduce the input split size for scans that feed a shuffle with many ``partitions``.

    Up to the bypass merge threshold, a shuffle writes rows directly. Above it, each task buffers its
    whole split, which can take gigabytes for Spark's default 128 MB of Parquet. In that case, later
    scans use ``SPLIT_BYTES`` unless the session already sets a limit. Results are unaffected.
    """
    is_buffered = partitions > int(
        spark.conf.get(UNBUFFERED_SETTING, str(UNBUFFERED_PARTITIONS))
    )
    if is_buffered and not spark.conf.get(SPLIT_SETTING, None):
        spark.conf.set(SPLIT_SETTING, SPLIT_BYTES)
