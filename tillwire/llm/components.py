"""Distributed connected components of an edge list, without collecting any component on one machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwire.sources.storage import materialize

Edges = tuple[np.ndarray, np.ndarray]

_MAX_BUFFERED_EDGES = 500_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its component, as ``component_id``.

    ``input_edges`` holds undirected edges in the columns ``node`` and ``parent``. The smallest node
    of each component has no output row. Each iteration attaches both endpoints of an edge to their
    minimum parent, merging adjacent trees and halving their depth until only star graphs remain.
    Minimum parents are pre-aggregated and materialized, so adaptive query execution can split the
    skewed join key of a large star, and losing an executor recomputes at most one iteration.
    """
    edges = (
        input_edges.select(_canonical_edge("node", "parent").alias("link"))
        .select("link.*")
        .distinct()
    )
    edges = materialize(edges.mapInArrow(_contract_partition, edges.schema))
    while True:
        min_parents = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("own"))
        )
        joined_edges = materialize(
            edges.join(min_parents, "node")
            .join(min_parents.toDF("parent", "parents"), "parent", "left")
            .withColumn("parents", F.coalesce("parents", "parent"))
        )
        if joined_edges.filter(
            (F.col("own") != F.col("parent")) | (F.col("parents") != F.col("parent"))
        ).isEmpty():
            return min_parents.toDF("node", "component_id")
        new_edges = F.array(
            _canonical_edge("node", F.least("own", "parents")),
            _canonical_edge("own", "parents"),
        )
        edges = (
            joined_edges.select(F.inline(new_edges))
            .filter(F.col("node") != F.col("parent"))
            .distinct()
        )


def contract_to_stars(edge_batches: Iterable[Edges]) -> Iterator[Edges]:
    """Contract each bounded chunk of an edge stream to at most one edge per node, preserving connectivity."""
    buffer, num_buffered = [], 0
    for edges in edge_batches:
        buffer.append(edges)
        num_buffered += len(edges[0])
        if num_buffered >= _MAX_BUFFERED_EDGES:
            yield _build_star_edges(np.hstack(buffer))
            buffer, num_buffered = [], 0
    if num_buffered:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> Edges:
    nodes, edges = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_leaf = nodes != nodes[roots]
    return nodes[is_leaf], nodes[roots[is_leaf]]


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_batches = (
        (batch["node"].to_numpy(), batch["parent"].to_numpy()) for batch in batches
    )
    for nodes, parents in contract_to_stars(edge_batches):
        yield pa.record_batch({"node": nodes, "parent": parents})


def _canonical_edge(src: Column | str, dst: Column | str) -> Column:
    return F.struct(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
