"""Jobs that profile, ingest, merge and export CSV files."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwire.operators.frames import cached, run_concurrently
from tillwire.sources import deliveries
from tillwire.sources.keyed_table import KeyedTable
from tillwire.sources.tables import Inputs, file_versions, read_table, read_text_table
from tillwire.sources.workspace import Workspace

log = logging.getLogger(__name__)

FILES_PER_PARTITION = 10_000
IDS_PER_PARTITION = 1_000_000

_RECORD_KEY = ("file_id", "record_no")


def _read_news_files(spark: SparkSession, data: Inputs) -> DataFrame:
    return read_text_table(spark, data, "news_files").withColumn("kind", F.lit("news"))


def _upsert_by_file(
    out: Workspace, name: str, rows: DataFrame, keys: Sequence[str] = _RECORD_KEY
) -> DataFrame:
    """Upsert rows into a table that persists across runs, so reloading a file adds no duplicates."""
    partition_expr = F.expr(f"file_id div {FILES_PER_PARTITION}")
    table = KeyedTable(out.spark, out.path(name), rows.schema, keys, partition_expr)
    table.upsert(rows)
    return table.read()


@contextmanager
def _materialize_records(out: Workspace, records: DataFrame) -> Iterator[DataFrame]:
    """Cache records so they are parsed only once, and write counts by status to ``records.json``."""
    with cached(records):
        out.report("records", dict(sorted(records.groupBy("status").count().collect())))
        yield records


def _load_into_tables(out: Workspace, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Upsert records into the named tables and return the union of their full contents."""
    upsert_tasks = (
        partial(_upsert_by_file, out, name, df) for name, df in tables.items()
    )
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union_by_name, run_concurrently(out.spark, *upsert_tasks)).drop(
        "fields"
    )


def profile_input_files(spark: SparkSession, data: Inputs) -> DataFrame:
    """Profile each input file before ingestion: record count, column count and missing columns.

    Values are not parsed and malformed files cannot fail the job, so it detects upstream schema
    drift early.
    """
    files_df = read_text_table(spark, data, "sales_files").unionByName(
        _read_news_files(spark, data)
    )
    return deliveries.profile_files(files_df)


def ingest_sales_files(
    spark: SparkSession, data: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Load history and horizon files into typed tables and quarantine invalid records.

    ``history``, ``horizon`` and ``quarantine`` (Parquet) persist across runs in the output directory.
    Returns all of their records, with null values for the quarantined ones.
    """
    out = Workspace(spark, output_dir, "ingest_sales_files")
    metadata_cols = (*_RECORD_KEY, "kind", "status")
    with _materialize_records(
        out, deliveries.parse_sales_records(read_text_table(spark, data, "sales_files"))
    ) as records_df:
        tables = {
            kind: records_df.filter(f"status = 'ok' AND kind = '{kind}'").select(
                *metadata_cols, *columns
            )
            for kind, columns in deliveries.SALES_HEADERS.items()
        }
        tables["quarantine"] = records_df.filter("status != 'ok'").select(
            *metadata_cols, "fields"
        )
        return _load_into_tables(out, tables)


def ingest_news_files(
    spark: SparkSession, data: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Load multiline news CSV files and quarantine malformed records.

    Missing columns are logged and read as null. ``articles`` and ``quarantine`` (Parquet) persist across
    runs in the output directory. Returns all records, with null values for the quarantined ones.
    """
    out = Workspace(spark, output_dir, "ingest_news_files")
    files_df = _read_news_files(spark, data)
    missing_columns_df = deliveries.with_header(files_df).select(
        F.explode("missing_columns").alias("column")
    )
    for column, n_files in sorted(
        missing_columns_df.groupBy("column").count().collect()
    ):
        log.warning(
            "%d news files lack the column %s; it is read as null", n_files, column
        )
    with _materialize_records(
        out, deliveries.parse_news_records(files_df)
    ) as records_df:
        articles_df = records_df.filter("status = 'ok'").drop("fields")
        rejected_df = records_df.filter("status != 'ok'").select(
            *_RECORD_KEY, "status", "fields"
        )
        return _load_into_tables(
            out, {"articles": articles_df, "quarantine": rejected_df}
        )


def _latest_version(value_cols: Sequence[str]) -> Column:
    """Aggregate an id to its latest update, or else its original values, and flag whether an original exists."""
    latest = F.max_by(F.struct(*value_cols, *_RECORD_KEY), F.struct(*_RECORD_KEY))
    return latest.withField("has_original", F.bool_or("has_original"))


def apply_deliveries(out: Workspace, data: Inputs, kind: str) -> DataFrame:
    """Keep ``kind``, a copy of the sales history or horizon with its deliveries applied, current.

    Only the table's new files are read, and only the id ranges with new or delivered rows are
    rewritten. If a file that was copied has since changed or gone, the copy is made anew and the
    deliveries stored so far are applied to it again.
    """
    spark, source_table = out.spark, f"sales_{kind}"
    files_df = deliveries.with_header(
        read_text_table(spark, data, "sales_files").filter(F.col("kind") == kind)
    )
    rejected_files_df = files_df.filter("size(missing_columns) > 0").drop(
        "kind", "header"
    )
    current_versions = file_versions(spark, data, source_table)
    copied_versions = out.recall("copied_files")
    with _materialize_records(
        out,
        deliveries.parse_sales_records(files_df.filter("size(missing_columns) = 0")),
    ) as records_df:
        rejected_df = records_df.filter("status != 'ok'").select(
            *_RECORD_KEY, "status", "fields"
        )
        _, *value_cols = deliveries.SALES_HEADERS[kind]
        updates_df = records_df.filter("status = 'ok'").selectExpr(
            "id", *value_cols, *_RECORD_KEY, "false AS has_original"
        )
        partition_expr = F.expr(f"id div {IDS_PER_PARTITION}")
        target_table = KeyedTable(
            spark, out.path(kind), updates_df.schema, ["id"], partition_expr, writers=8
        )

        def union_with_source(*paths: str) -> DataFrame:
            source_df = read_table(spark, data, source_table, files=paths).withColumn(
                "has_original", F.lit(True)
            )
            return updates_df.unionByName(source_df, allowMissingColumns=True)

        if (
            target_table.exists()
            and copied_versions is not None
            and copied_versions.items() <= current_versions.items()
        ):
            new_files = sorted(current_versions.keys() - copied_versions.keys())
            update_table = partial(
                target_table.merge,
                union_with_source(*new_files) if new_files else updates_df,
            )
        else:
            previous_updates_df = (
                target_table.read()
                .filter("file_id IS NOT NULL")
                .withColumn("has_original", F.lit(False))
            )
            update_table = partial(
                target_table.rebuild,
                union_with_source().unionByName(previous_updates_df),
            )
        if copied_versions != current_versions:
            # Invalidate the saved versions: until the update completes, it is unknown which files the copy reflects.
            out.remember("copied_files", None)
        run_concurrently(
            spark,
            partial(update_table, _latest_version(value_cols)),
            partial(_upsert_by_file, out, "quarantine", rejected_df),
            partial(
                _upsert_by_file,
                out,
                "rejected_files",
                rejected_files_df,
                keys=["file_id"],
            ),
        )
    out.remember("copied_files", current_versions)
    action_sql = "CASE WHEN file_id IS NULL THEN 'kept' WHEN has_original THEN 'updated' ELSE 'inserted' END"
    return target_table.read().selectExpr("id", *value_cols, f"{action_sql} AS action")


def merge_sales_files(
    spark: SparkSession, data: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving and corrected records from history files into a copy of the history.

    ``history`` (Parquet, one row per id) persists across runs in the output directory; see
    ``apply_deliveries``. Rows track their source file and record number, so merges are idempotent
    and order-independent. ``action`` is kept, updated or inserted. Files with missing columns go to
    ``rejected_files`` and invalid records to ``quarantine``.
    """
    return apply_deliveries(
        Workspace(spark, output_dir, "merge_sales_files"), data, "history"
    )


def export_news_csv(
    spark: SparkSession, data: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Hand the labelled articles over as ``labelled_news.csv`` and return what a reader gets.

    The folder can be given to any job as its ``labelled_news``. Every value survives unchanged,
    except that CSV cannot tell an empty string from null.
    """
    out = Workspace(spark, output_dir, "export_news_csv")
    return out.write_csv(
        "labelled_news.csv", read_text_table(spark, data, "labelled_news")
    )
