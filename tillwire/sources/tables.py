"""Read input tables with explicit schemas.

``data`` is either a directory containing ``<table>.parquet`` (a file or a directory of files) or a
mapping from table names to paths. A path ending in ``.csv`` or ``.csv.gz`` is read as CSV.
"""

import hashlib
import logging
import os
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwire.sources.schemas import (
    FEED_COLUMN_NAMES,
    NULL_TOKENS,
    TABLE_SCHEMAS,
    to_ddl,
)
from tillwire.sources.storage import is_file, materialize
from tillwire.sources.workspace import read_csv_options

Inputs = str | os.PathLike | Mapping[str, str]

log = logging.getLogger(__name__)


def table_path(data: Inputs, name: str) -> str:
    if not isinstance(data, Mapping):
        return f"{os.fspath(data).rstrip('/')}/{name}.parquet"
    if name not in data:
        raise ValueError(f"This job needs a path for the table {name}")
    return os.fspath(data[name])


def read_table(
    spark: SparkSession,
    data: Inputs,
    name: str,
    warn: bool = False,
    files: Sequence[str] = (),
) -> DataFrame:
    """Read a table, or a subset of its ``files``. Missing columns are read as null.

    Missing columns are always logged for CSV. For Parquet they are logged only with ``warn``,
    which costs an extra footer read.
    """
    path = table_path(data, name)
    # Escape glob characters, since Spark treats every path as a glob pattern.
    paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file) for file in files] or [path]
    if path.endswith((".csv", ".csv.gz")):
        return _read_csv(spark, paths, name, read_csv_options(spark, path))
    if warn:
        _warn_missing_columns(name, spark.read.parquet(*paths).columns)
    return (
        spark.read.schema(to_ddl(TABLE_SCHEMAS[name]))
        .parquet(*paths)
        .select(*TABLE_SCHEMAS[name])
    )


def file_versions(spark: SparkSession, data: Inputs, name: str) -> dict[str, str]:
    """Return the size and modification time of each file in a table, without reading its contents."""
    files_df = spark.read.format("binaryFile").load(table_path(data, name))
    return dict(
        files_df.selectExpr(
            "path", "concat(length, '@', unix_millis(modificationTime))"
        ).collect()
    )


def table_fingerprint(spark: SparkSession, data: Inputs, name: str) -> str:
    """Return a short hash that changes whenever a file in the table is added, rewritten or removed."""
    return hashlib.sha256(
        repr(sorted(file_versions(spark, data, name).items())).encode()
    ).hexdigest()[:16]


def repartition_for_compute(df: DataFrame) -> DataFrame:
    """Repartition a small input so that CPU-bound processing uses all cores.

    An input that fits in one wave of tasks is often a single row group, so it is hash-partitioned
    by its first column, the id. Larger inputs keep their scan partitioning.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > cores:
        return df
    return df.repartition(cores, df.columns[0])


def read_text_table(
    spark: SparkSession, data: Inputs, name: str, warn: bool = False
) -> DataFrame:
    """Read a table and repartition it as needed for text processing."""
    return repartition_for_compute(read_table(spark, data, name, warn))


def read_stream(
    spark: SparkSession, data: Inputs, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table as a streaming file source."""
    path = table_path(data, name)
    if is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _warn_missing_columns(name: str, actual_columns: list[str]) -> None:
    if missing := [
        column for column in TABLE_SCHEMAS[name] if column not in actual_columns
    ]:
        log.warning(
            "%s lacks the columns %s; they are read as null", name, ", ".join(missing)
        )


def _read_csv(
    spark: SparkSession, paths: list[str], name: str, write_options: dict
) -> DataFrame:
    """Read CSV files that share one header, matching columns by name.

    A value that cannot be cast raises an error; ``deliveries`` quarantines such records instead.
    Multiline records are only allowed for articles, so other files remain splittable.
    Articles without ids get generated ids, which are materialized to stay stable within the job.
    Jobs write nulls as empty fields, so tokens such as NA in their output are read as literal text.
    """
    column_types = TABLE_SCHEMAS[name]
    is_article_table = "article_id" in column_types
    reader = spark.read.options(**write_options)
    null_tokens = ("",) if write_options else NULL_TOKENS
    raw_df = reader.csv(
        paths, header=True, escape='"', multiLine=is_article_table, enforceSchema=False
    )
    raw_df = raw_df.withColumnsRenamed(
        {feed_name: column for column, feed_name in FEED_COLUMN_NAMES.items()}
    )
    if is_article_table and "article_id" not in raw_df.columns:
        raw_df = materialize(
            raw_df.withColumn("article_id", F.monotonically_increasing_id())
        )
    _warn_missing_columns(name, raw_df.columns)

    def cast_column(column: str) -> Column:
        text = (F.col(column) if column in raw_df.columns else F.lit(None)).cast(
            "string"
        )
        if column_types[column] in ("int", "bigint"):
            # Tools without a nullable integer type write integers as floats, such as 3.0.
            text = F.regexp_replace(text, r"\.0*$", "")
        return (
            F.when(~text.isin(*null_tokens), text)
            .cast(column_types[column])
            .alias(column)
        )

    return raw_df.select(*map(cast_column, column_types))
