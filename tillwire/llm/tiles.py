"""Pairwise comparison of the rows within each bucket, split into tasks of bounded size.

A bucket with more than ``tile_size`` rows is split into slices, and each pair of slices forms a
*tile* that can run in any task. Each row pair belongs to exactly one tile, so buckets are never
truncated. Pairs are generated inside a task and are never materialized as rows.

Rows may belong to a *clique*, whose members need not be compared with each other. The largest
clique in an oversized bucket gets dedicated slices that are compared only with the remaining rows,
so its cost is linear in its size.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwire.llm.arrays import reduce_rows, find_run_offsets
from tillwire.operators.frames import with_join_hint
from tillwire.session import task_count
from tillwire.sources.storage import materialize


class Tiles(NamedTuple):
    """A batch of complete tiles.

    Each row in ``start:left_end`` is compared with the rows after it in ``right_start:end``.
    """

    rows: pa.RecordBatch
    start: np.ndarray
    left_end: np.ndarray
    right_start: np.ndarray
    end: np.ndarray


def map_tiles(
    entries: DataFrame,
    compare: Callable[[Iterator[Tiles]], Iterator[pa.RecordBatch]],
    schema: str,
    tile_size: int,
) -> DataFrame:
    """Run ``compare`` over the tiles of ``entries``, which has one row per ``bucket`` and ``node``.

    The ``clique`` column is optional. ``entries`` is scanned more than once, so it should come from
    a materialized table.
    """
    clique = F.col("clique") if "clique" in entries.columns else F.lit(None).cast("int")
    oversized_buckets = materialize(
        _find_oversized_buckets(
            entries.select("bucket", clique.alias("clique")), tile_size
        )
    )
    n_regular_slices = F.coalesce("loose_slices", F.lit(1))
    n_clique_slices = F.coalesce("clique_slices", F.lit(0))
    in_clique = clique == F.col("largest")
    salt = F.xxhash64("node")
    other_slice = F.col("other")
    own_slice = F.when(
        in_clique, n_regular_slices + F.pmod(salt, n_clique_slices)
    ).otherwise(F.pmod(salt, n_regular_slices))
    n_replicas = F.when(in_clique, n_regular_slices).otherwise(
        n_regular_slices + n_clique_slices
    )
    tiled = (
        entries.join(with_join_hint(oversized_buckets), "bucket", "left")
        .filter(n_replicas > 0)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_replicas - 1)))
        .select(
            *entries.columns,
            (
                F.greatest(own_slice, other_slice) * n_regular_slices
                + F.least(own_slice, other_slice)
            ).alias("tile"),
            F.signum(own_slice - other_slice).cast("tinyint").alias("side"),
        )
        .repartition(task_count(entries.sparkSession), "bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "side", "node")
    )
    return tiled.mapInArrow(
        lambda batches: compare(_iter_complete_tiles(batches)), schema
    )


def _find_oversized_buckets(entries: DataFrame, tile_size: int) -> DataFrame:
    """Return each oversized bucket's ``largest`` clique, with slice counts for it and the other rows."""
    clique_sizes = (
        entries.filter(F.col("clique").isNotNull()).groupBy("bucket", "clique").count()
    )
    largest_cliques = clique_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "clique")).alias("top")
    )
    largest_clique_size = F.coalesce("top.count", F.lit(0))
    return (
        entries.groupBy("bucket")
        .count()
        .filter(F.col("count") > tile_size)
        .join(largest_cliques, "bucket", "left")
        .select(
            "bucket",
            F.col("top.clique").alias("largest"),
            F.ceil(largest_clique_size / tile_size).alias("clique_slices"),
            F.ceil((F.col("count") - largest_clique_size) / tile_size).alias(
                "loose_slices"
            ),
        )
    )


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Tiles]:
    """Yield complete tiles, buffering each batch's last tile since it may continue in the next batch."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = _tile_bounds(rows)[-2]
        pending = [rows[last_tile_start:]]
        if last_tile_start:
            yield _build_tiles(rows[:last_tile_start])
    yield from map(_build_tiles, pending)


def _build_tiles(rows: pa.RecordBatch) -> Tiles:
    bounds = _tile_bounds(rows)
    side = rows["side"].to_numpy()
    start, end = bounds[:-1], bounds[1:]
    n_left = reduce_rows(np.add, side <= 0, bounds)
    n_right = reduce_rows(np.add, side >= 0, bounds)
    return Tiles(rows, start, start + n_left, end - n_right, end)


def _tile_bounds(rows: pa.RecordBatch) -> np.ndarray:
    return find_run_offsets(rows["bucket"].to_numpy(), rows["tile"].to_numpy())
