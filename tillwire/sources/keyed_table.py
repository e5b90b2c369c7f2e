"""Upserts into a plain, partitioned Parquet table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tillwire.operators.frames import cached
from tillwire.sources import storage

MAX_PARTITIONS = 4096


@dataclass(frozen=True)
class KeyedTable:
    """A table that is unique on ``keys`` and rewrites only the affected partitions on update.

    ``cluster`` is an integer expression over the keys that groups rows which tend to change
    together, such as a month or an id range. New partitions are first written in full to a fixed
    staging directory next to the table, so the next run can finish an interrupted commit and only
    the latest update's staging data is retained. Concurrent updates are not supported. A large
    partition can be split across at least ``writers`` tasks.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    cluster: Column
    writers: int = 1

    def exists(self) -> bool:
        self._publish_pending()
        return storage.is_complete(self.spark, self.path)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruned to the partitions that the rows of ``near`` map to."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema).limit(0)
        rows = self._scan(self.path)
        if near is not None:
            partition_ids = [
                part for (part,) in near.select(self._part).distinct().collect()
            ]
            rows = rows.filter(F.col("part").isin(partition_ids))
        return rows.drop("part")

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert or replace rows idempotently. ``updates_df`` must have at most one row per key."""
        updates_df = updates_df.select(*self.schema.names)
        if not self.exists():
            self._store(self._dealt(updates_df), "static")
            return
        with cached(updates_df):
            unchanged_df = self.read(near=updates_df).join(
                updates_df, list(self.keys), "left_anti"
            )
            self._store(self._dealt(updates_df.unionByName(unchanged_df)), "dynamic")

    def merge(self, versions: DataFrame, agg_expr: Column) -> None:
        """Merge any number of rows per key with the existing row, aggregating with ``agg_expr``.

        ``agg_expr`` must return a struct of all non-key columns.
        """
        if not self.exists():
            self.rebuild(versions, agg_expr)
            return
        with cached(versions):
            self._store(
                self._combined(
                    versions.unionByName(self.read(near=versions)), agg_expr
                ),
                "dynamic",
            )

    def rebuild(self, versions: DataFrame, agg_expr: Column) -> None:
        """Overwrite the table with ``versions`` aggregated by key. The input may read from this table."""
        self._store(self._combined(versions, agg_expr), "static")

    @property
    def _part(self) -> Column:
        return F.pmod(self.cluster, F.lit(MAX_PARTITIONS)).cast("int")

    @property
    def _place(self) -> dict[str, Column]:
        return {
            "part": self._part,
            "_writer": F.pmod(F.hash(*self.keys), F.lit(self.writers)),
        }

    @property
    def _pending(self) -> str:
        return f"{self.path}.pending"

    def _dealt(self, rows: DataFrame) -> DataFrame:
        """Repartition by table partition and writer to avoid every task writing to every directory.

        The rebalance hint replaces the plain shuffle and also splits large partitions, but requires
        adaptive query execution, which is disabled in the micro-batches of a stateful stream.
        """
        repartitioned_df = rows.withColumns(self._place).repartition(*self._place)
        return repartitioned_df.hint("rebalance", *self._place).drop("_writer")

    def _combined(self, versions: DataFrame, agg_expr: Column) -> DataFrame:
        """Aggregate rows by key, reusing the shuffle that distributes them to the write tasks."""
        by_key = (
            versions.withColumns(self._place)
            .repartition(*self._place)
            .groupBy(*self._place, *self.keys)
        )
        return by_key.agg(agg_expr.alias("_row")).select(*self.keys, "_row.*", "part")

    def _scan(self, path: str) -> DataFrame:
        schema = StructType([*self.schema, StructField("part", IntegerType())])
        return self.spark.read.schema(schema).parquet(path)

    def _store(self, rows: DataFrame, scope: str) -> None:
        if self.exists():
            _overwrite(rows, self._pending, "static")
            storage.write_document(self.spark, f"{self._pending}.json", scope)
            self._publish_pending()
        else:
            _overwrite(rows, self.path, "static")
            storage.mark_complete(self.spark, self.path)

    def _publish_pending(self) -> None:
        if scope := storage.read_json(self.spark, f"{self._pending}.json"):
            _overwrite(self._scan(self._pending), self.path, scope)
            storage.mark_complete(self.spark, self.path)
            storage.write_document(self.spark, f"{self._pending}.json", None)


def _overwrite(rows: DataFrame, path: str, scope: str) -> None:
    """Overwrite all partitions if ``scope`` is static, or only those in ``rows`` if it is dynamic."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", scope)
    writer.partitionBy("part").parquet(path)
