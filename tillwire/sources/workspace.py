"""Manage a job's output directory and its named outputs."""

import logging
import os
import re
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillwire.sources import storage

log = logging.getLogger(__name__)

_OWNER_MARKER = "_TILLWIRE"
_CSV_OPTIONS_FILE = "_CSV_OPTIONS"
_BYTE_ORDER_MARK = "\ufeff"

# RFC 4180 quoting. An explicit line separator stops the reader from normalizing line breaks in fields.
_CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Workspace:
    """A job's output folder: ``output_dir``, or else a new folder under ``spark.checkpoint.dir``.

    Running a job again on the same folder replaces its outputs, or resumes it where the job
    says so. A folder that holds anything and was not started by a job is refused, so that no
    one else's files are ever replaced.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str | os.PathLike | None, job: str
    ):
        self.spark = spark
        self.root = os.fspath(
            output_dir or storage.new_scratch_path(spark, job)
        ).rstrip("/")
        marker_path = f"{self.root}/{_OWNER_MARKER}"
        if not storage.exists(spark, marker_path):
            if storage.has_entries(spark, self.root):
                raise FileExistsError(
                    f"{self.root} holds other files; choose a new folder"
                )
            storage.write_document(spark, marker_path, {"job": job})
        log.info("%s writes to %s", job, self.root)

    def path(self, name: str) -> str:
        """Return an output's path, sanitizing ``name`` to prevent path traversal and glob expansion."""
        return self.root + "/" + re.sub(r"^\.|[ /\\:*?\[\]{}]", "_", name)

    def report(self, name: str, summary: Any) -> None:
        """Log a small summary and save it as ``<name>.json``."""
        log.info("%s: %s", name, summary)
        self.remember(name, summary)

    def remember(self, name: str, document: Any) -> None:
        storage.write_document(self.spark, self.path(f"{name}.json"), document)

    def recall(self, name: str) -> Any:
        """Load the JSON document saved by ``report`` or ``remember``, or return None if there is none."""
        return storage.read_json(self.spark, self.path(f"{name}.json"))

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write Parquet and return the stored rows."""
        _overwrite_writer(df, partition_by).parquet(self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def table_once(
        self, name: str, lineage: list, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Build a table for a resumable job, or reuse one already completed from the same inputs.

        ``lineage`` lists everything the table depends on, such as ``table_fingerprint`` and settings.
        """
        if storage.is_complete(self.spark, self.path(name), lineage):
            return self.spark.read.parquet(self.path(name))
        table_df = self.write_table(name, build())
        storage.mark_complete(self.spark, self.path(name), lineage)
        return table_df

    def write_csv(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write UTF-8 CSV with a header and return the stored rows; empty strings become null.

        If ``df`` is sorted, reading the part files in file name order preserves the row order.
        """
        _overwrite_writer(df, partition_by).options(**_CSV_WRITE_OPTIONS).csv(
            self.path(name)
        )
        storage.write_document(
            self.spark, f"{self.path(name)}/{_CSV_OPTIONS_FILE}", _CSV_WRITE_OPTIONS
        )
        reader = self.spark.read.schema(df.schema).options(
            **_CSV_WRITE_OPTIONS, multiLine=True, mode="FAILFAST"
        )
        return reader.csv(self.path(name)).select(*df.columns)

    def write_spreadsheet_csv(self, name: str, df: DataFrame) -> None:
        """Write CSV files with a byte order mark (BOM) so that spreadsheets detect the encoding."""
        first_column = df.columns[0]
        bom_df = df.withColumnRenamed(first_column, _BYTE_ORDER_MARK + first_column)
        _overwrite_writer(bom_df).options(**_CSV_WRITE_OPTIONS).csv(self.path(name))

    def write_json(self, name: str, df: DataFrame) -> DataFrame:
        """Write JSON Lines and return the stored rows."""
        _overwrite_writer(df).json(self.path(name))
        return self.spark.read.schema(df.schema).json(self.path(name), mode="FAILFAST")


def read_csv_options(spark: SparkSession, path: str) -> dict:
    """Return the options a job used to write this CSV directory, or an empty dict for external data."""
    return (
        dict(_CSV_WRITE_OPTIONS)
        if storage.exists(spark, f"{path}/{_CSV_OPTIONS_FILE}")
        else {}
    )


def _overwrite_writer(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_by) if partition_by else writer
