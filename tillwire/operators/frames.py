"""Helpers that control when and how often Spark evaluates DataFrames and expressions."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 500_000


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for reuse across actions. Lineage is preserved, so lost blocks are recomputed."""
    if df.is_cached:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def with_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    Spark inlines a regular column's expression into each filter and lambda that references it,
    re-evaluating it per reference or per array element. Generator output is never inlined.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows, or return None if there are more than ``max_rows``."""
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def can_broadcast(materialized_df: DataFrame) -> bool:
    """Check by row count whether a materialized table of narrow rows is small enough to broadcast."""
    return materialized_df.count() <= MAX_BROADCAST_ROWS


def with_join_hint(materialized_df: DataFrame) -> DataFrame:
    """Add a hint for joining a materialized table to a much larger one with skewed keys.

    A small table is broadcast, which avoids shuffling the other side. A large one uses a
    sort-merge join, which lets adaptive query execution split the skewed partitions.
    """
    return materialized_df.hint(
        "broadcast" if can_broadcast(materialized_df) else "merge"
    )
