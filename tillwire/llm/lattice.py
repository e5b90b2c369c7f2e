"""Near-duplicate vector detection using locality-sensitive hashing (LSH) on the E8 lattice.

Each hash table projects a unit vector onto random 8-dimensional blocks and quantizes each block to
the nearest point of E8, the densest packing in that dimension. A vector is assigned to that cell
and also probes the closest neighbouring cells. Collisions are verified by cosine similarity.

Each vector is replicated to dozens of cells, so only a 32-byte signature (the signs of its random
projections) is shuffled, regardless of dimension. Vectors in a cell with similar signatures are
assigned a common *hub*, a bucket to which their full vectors are shuffled for verification. Most
vectors have no hub, and near-duplicates have one or a few.

A very large group of near-duplicates would still take quadratic time. However, all vectors within
half the threshold angle of a common centre form a clique. These cliques are centred on the dense
regions of a sample, and their edges are counted without enumerating the pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from math import acos, ceil, comb, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwire.llm.arrays import to_list_array, texts_to_buffers
from tillwire.llm.components import Edges, connected_components, contract_to_stars
from tillwire.llm.tiles import Tiles, map_tiles
from tillwire.sources.storage import materialize

# The 240 shortest vectors of E8: the offsets from a lattice point to its adjacent Voronoi cells.
E8_ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if root.count(0) == 6]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

CENTRE_SAMPLE_SIZE = 2048
SIGN_BITS = 256

# Fraction of the false negative budget (1 - recall) given to the signature filter; LSH gets the rest.
_SIGN_MISS_RATE = 0.01
_MIN_SAMPLED_CLIQUE = 4
_NUM_TRIALS = 8000
_BLOCKS_PER_STEP = 4096


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Quantize the last axis to E8: the integer points with an even sum, and those points shifted by 0.5."""
    integer = _nearest_even_sum_point(points)
    half_integer = _nearest_even_sum_point(points - 0.5) + 0.5
    use_integer = ((points - integer) ** 2).sum(axis=-1) <= (
        (points - half_integer) ** 2
    ).sum(axis=-1)
    return np.where(use_integer[..., None], integer, half_integer)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe E8 LSH. ``width`` is the lattice scale; each table probes ``probes`` neighbouring cells."""

    tables: int
    blocks: int
    width: float
    probes: int = 3
    seed: int = 0

    @classmethod
    def sized_for(
        cls, n_vectors: int, threshold: float, recall: float, cell_size: int
    ) -> "LatticeHash":
        """Choose enough blocks to limit cells to ``cell_size`` and enough tables to reach ``recall``.

        Random projections of unit vectors are Gaussian, with correlation equal to their cosine
        similarity, regardless of the data. Collision rates for unrelated pairs and for pairs at
        the threshold can therefore be estimated by simulation.
        """
        rng = np.random.default_rng(0)
        lsh = cls(1, 1, float(np.clip(4.5 * sqrt(2 - 2 * threshold), 0.1, 2)))
        _, counts = np.unique(
            lsh.cells_at(rng.normal(size=(_NUM_TRIALS, 8)))[:, 0], return_counts=True
        )
        target_cells = (n_vectors + 1) * (lsh.probes + 1) / cell_size
        lsh = replace(
            lsh,
            blocks=max(
                2, ceil(-log(target_cells) / log(((counts / _NUM_TRIALS) ** 2).sum()))
            ),
        )
        left, noise = rng.normal(size=(2, _NUM_TRIALS, 8 * lsh.blocks))
        right = threshold * left + sqrt(1 - threshold**2) * noise
        collided = (lsh.cells_at(left)[:, None] == lsh.cells_at(right)[..., None]).any(
            axis=(1, 2)
        )
        return replace(
            lsh,
            tables=ceil(
                log(1 - recall) / log(1 - (collided.sum() + 1) / (_NUM_TRIALS + 2))
            ),
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's cell ids across all tables. Zero padding does not affect the result."""
        shape = unit_vectors.shape[1], 8 * self.blocks * self.tables
        projection = np.random.default_rng(self.seed).normal(size=shape)
        chunks = np.array_split(
            unit_vectors,
            ceil(len(unit_vectors) * self.blocks * self.tables / _BLOCKS_PER_STEP),
        )
        return np.vstack([self.cells_at(chunk @ projection) for chunk in chunks])

    def cells_at(self, projected: np.ndarray) -> np.ndarray:
        """Return each table's home and probed cell ids, as 32-bit linear hashes of the lattice points."""
        points = projected.reshape(-1, self.tables, self.blocks, 8) / self.width
        centres = nearest_e8(points)
        coefficients = np.random.default_rng(self.seed + 1).integers(
            1 << 62, size=points.shape[1:]
        )
        home_hash = ((2 * centres + 1).astype(np.int64) * coefficients).sum(
            axis=(2, 3)
        )[..., None]
        hash_deltas = (coefficients @ (2 * E8_ROOTS.T).astype(np.int64)).reshape(
            1, self.tables, -1
        )
        probe_scores = ((points - centres).reshape(-1, 8) @ E8_ROOTS.T).reshape(
            -1, *hash_deltas.shape[1:]
        )
        probe_indices = np.argpartition(-probe_scores, self.probes)[..., : self.probes]
        cells = np.concatenate(
            [
                home_hash,
                home_hash + np.take_along_axis(hash_deltas, probe_indices, axis=2),
            ],
            axis=2,
        )
        return (cells >> 32).astype(np.int32).reshape(len(points), -1)


def max_hamming_distance(threshold: float, miss_rate: float) -> int:
    """Return the Hamming distance that a pair at the threshold exceeds with probability at most ``miss_rate``.

    Each sign bit differs with probability equal to the pair's angle divided by pi (Charikar, 2002).
    """
    p_flip = acos(threshold) / pi
    pmf = [
        comb(SIGN_BITS, n) * p_flip**n * (1 - p_flip) ** (SIGN_BITS - n)
        for n in range(SIGN_BITS + 1)
    ]
    return int(np.searchsorted(np.cumsum(pmf), 1 - miss_rate))


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.98,
    tile_size: int = 512,
) -> DataFrame:
    """Find connected components of ``embedding`` vectors with cosine similarity of at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (the number of direct neighbours) and ``component_id`` (the
    smallest id in the component). Similarities are verified in double precision, so there are no
    false positives. A pair exactly at the threshold is found with probability ``recall``, and more
    similar pairs with near certainty. Vectors are deduplicated by a 128-bit digest before the
    search, and ``CENTRE_SAMPLE_SIZE`` vectors are collected to the driver to choose clique centres.

    Null, zero and non-finite vectors never match, nor do vectors of different dimensions. Rows with
    a null id are dropped, and rows with the same id are deduplicated, keeping the minimum vector.
    Other columns are ignored. Empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold and the recall must lie between 0 and 1")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_embedding = F.when(
        is_finite & F.exists("embedding", lambda value: value != 0), F.col("embedding")
    )
    vectors = embeddings.select(
        F.col("vec_id").cast("bigint").alias("node"), valid_embedding.alias("embedding")
    )
    sign_miss_rate = _SIGN_MISS_RATE * (1 - recall)
    indexed = materialize(
        _index_embeddings(
            vectors.dropna(subset="node"), threshold, recall + sign_miss_rate, tile_size
        )
    )
    by_digest = indexed.dropna(subset="digest").groupBy("digest")
    distinct_nodes = materialize(
        by_digest.agg(F.min("node").alias("node"), F.count("*").alias("copies"))
    )
    deduped = indexed.drop("digest").join(distinct_nodes, "node")
    hubs = materialize(
        _assign_hubs(
            deduped, max_hamming_distance(threshold, sign_miss_rate), tile_size
        )
    )
    edges = materialize(
        _find_hub_edges(deduped, hubs, threshold, tile_size).union(
            _find_clique_edges(deduped)
        )
    )
    components = materialize(
        distinct_nodes.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(edges), "node", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(links, 0) AS n",
            "coalesce(component_id, node) AS root",
        )
        .filter("n > 0")
    )
    return indexed.join(components, "digest", "left").selectExpr(
        "node AS vec_id",
        "coalesce(n, 0) AS n_links",
        "coalesce(root, node) AS component_id",
    )


def _index_embeddings(
    vectors: DataFrame, threshold: float, recall: float, cell_size: int
) -> DataFrame:
    """Return one row per ``node`` with its vector, ``digest`` (null for null vectors) and index entry ``at``."""
    non_null = vectors.dropna()
    n_vectors = non_null.agg(F.approx_count_distinct(F.xxhash64("embedding"))).first()[
        0
    ]
    lsh = LatticeHash.sized_for(n_vectors, threshold, recall, cell_size)
    sample = (
        non_null.orderBy(F.xxhash64("node"))
        .limit(CENTRE_SAMPLE_SIZE)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    cliques = _Cliques(sample, threshold)
    index_udf = F.arrow_udf(
        lambda column: _index_vectors(lsh, cliques, column),
        "cells array<int>, signs binary, clique int",
    )
    digest = F.struct(
        F.xxhash64("embedding").alias("high"),
        F.xxhash64(F.lit(1), "embedding").alias("low"),
    )
    return (
        vectors.groupBy("node")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("digest", F.when(F.col("embedding").isNotNull(), digest))
        .withColumn("at", index_udf.asNondeterministic()("embedding"))
    )


def _assign_hubs(vectors: DataFrame, max_differing: int, tile_size: int) -> DataFrame:
    """Return the sorted ``hubs`` of each vector with a candidate match, at most two per cell."""
    entries = vectors.select(
        F.explode(F.array_distinct("at.cells")).alias("bucket"),
        "node",
        "at.signs",
        "at.clique",
    )
    assignments = map_tiles(
        entries,
        partial(_screen_tiles, max_differing),
        "node bigint, hub bigint",
        tile_size,
    )
    return assignments.groupBy("node").agg(
        F.sort_array(F.collect_set("hub")).alias("hubs")
    )


def _find_hub_edges(
    vectors: DataFrame, hubs: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    candidates = materialize(
        vectors.join(hubs, "node").select(
            "node", "copies", "embedding", "at.clique", "hubs"
        )
    )
    entries = candidates.select(
        "*", F.posexplode("hubs").alias("place", "bucket")
    ).selectExpr(
        "bucket",
        "node",
        "copies",
        "embedding",
        "clique",
        "slice(hubs, 1, place) AS earlier",
    )
    return map_tiles(
        entries,
        partial(_aggregate_tile_edges, threshold),
        "node bigint, parent bigint, links bigint",
        tile_size,
    )


def _find_clique_edges(vectors: DataFrame) -> DataFrame:
    members = vectors.select("node", "copies", "at.clique").dropna()
    # Safe to broadcast: there are fewer cliques than sampled vectors.
    sizes = F.broadcast(
        members.groupBy("clique").agg(
            F.min("node").alias("parent"), F.sum("copies").alias("size")
        )
    )
    return members.join(sizes, "clique").selectExpr(
        "node", "parent", "size - copies AS links"
    )


class _Cliques:
    """Clusters around a sample's dense regions, tight enough that every pair in one meets the threshold."""

    def __init__(self, sample: pa.ListArray, threshold: float):
        self._min_cosine = sqrt((1 + threshold) / 2) + 1e-9
        unit_vectors, dims = _normalize_vectors(sample)
        adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
            dims[:, None] == dims
        )
        unassigned = np.ones(len(unit_vectors), bool)
        self._centres = []
        for row in np.argsort(-adjacency.sum(axis=1), kind="stable"):
            if (
                unassigned[row]
                and np.count_nonzero(members := adjacency[row] & unassigned)
                >= _MIN_SAMPLED_CLIQUE
            ):
                centre = unit_vectors[members, : dims[row]].sum(axis=0)
                self._centres.append(centre / np.linalg.norm(centre))
                unassigned &= ~members

    def numbers(self, unit_vectors: np.ndarray, dims: np.ndarray) -> pa.Array:
        """Return the id of the first clique containing each vector, or null if there is none."""
        clique_ids = np.full(len(unit_vectors), -1, np.int32)
        for clique_id, centre in enumerate(self._centres):
            if len(centre) <= unit_vectors.shape[1]:
                is_member = (
                    unit_vectors[:, : len(centre)] @ centre >= self._min_cosine
                ) & (dims == len(centre))
                clique_ids[is_member & (clique_ids < 0)] = clique_id
        return pa.array(clique_ids, mask=clique_ids < 0)


def _nearest_even_sum_point(points: np.ndarray) -> np.ndarray:
    """Round to integers; if the sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.abs(errors).argmax(axis=-1, keepdims=True) == np.arange(8)
    return rounded + np.copysign(
        is_max_error * (rounded.sum(axis=-1, keepdims=True) % 2), errors
    )


def _normalize_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return L2-normalized float64 vectors, zero-padded to the longest, and their original dimensions."""
    dims = vectors.value_lengths().to_numpy()
    padded = np.zeros((len(dims), dims.max(initial=1)))
    padded[np.arange(padded.shape[1]) < dims[:, None]] = vectors.flatten().to_numpy()
    padded /= np.abs(padded).max(axis=1, keepdims=True)
    return padded / np.linalg.norm(padded, axis=1, keepdims=True), dims


def _index_vectors(
    lsh: LatticeHash, cliques: _Cliques, vectors: pa.ListArray
) -> pa.StructArray:
    """Compute each vector's cells, signature and clique. Nulls get placeholders that are never searched."""
    unit_vectors, dims = _normalize_vectors(
        vectors.fill_null(pa.scalar([1], vectors.type))
    )
    cells = lsh.cells(unit_vectors)
    projection = np.random.default_rng(lsh.seed + 2).normal(
        size=(unit_vectors.shape[1], SIGN_BITS)
    )
    columns = [
        to_list_array(cells.ravel(), np.arange(len(cells) + 1) * cells.shape[1]),
        pa.array(
            map(bytes, np.packbits(unit_vectors @ projection > 0, axis=1)), pa.binary()
        ),
        cliques.numbers(unit_vectors, dims),
    ]
    return pa.StructArray.from_arrays(columns, ["cells", "signs", "clique"])


def _screen_tiles(
    max_differing: int, batches: Iterator[Tiles]
) -> Iterator[pa.RecordBatch]:
    """Assign both vectors of each candidate pair to the same hub, without emitting the pairs.

    Each connected component of candidates in a tile uses its minimum node id as the hub, so a group
    that collides in many cells reuses the same few hubs. An oversized cell would produce a hub per
    tile, so all tiles after the first use the cell id instead.
    """
    for tiles in batches:
        nodes, cells, tile_ids = (
            tiles.rows[name].to_numpy() for name in ("node", "bucket", "tile")
        )
        for leaves, roots in contract_to_stars(
            _iter_candidate_pairs(tiles, max_differing)
        ):
            unique_roots = np.unique(roots)
            rows = np.append(leaves, unique_roots)
            root_rows = np.append(roots, unique_roots)
            yield pa.record_batch(
                {
                    "node": nodes[rows],
                    "hub": np.where(tile_ids[rows], cells[rows], nodes[root_rows]),
                }
            )


def _iter_candidate_pairs(tiles: Tiles, max_differing: int) -> Iterator[Edges]:
    """Yield each tile's row pairs within Hamming distance ``max_differing``, excluding same-clique pairs."""
    bits = np.unpackbits(texts_to_buffers(tiles.rows["signs"])[0]).reshape(
        -1, SIGN_BITS
    )
    signs = 2 * bits.astype(np.float32) - 1
    clique_ids = tiles.rows["clique"].fill_null(-1).to_numpy()
    for start, left_end, right_start, end in _multi_row_tile_bounds(tiles):
        is_similar = (
            signs[start:left_end] @ signs[right_start:end].T
            >= SIGN_BITS - 2 * max_differing
        )
        if np.count_nonzero(is_similar) > left_end - right_start:
            yield _unique_non_clique_pairs(is_similar, start, right_start, clique_ids)


def _aggregate_tile_edges(
    threshold: float, batches: Iterator[Tiles]
) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch's edges into a parent and a count of new edges per matched vector.

    A pair may share several hubs. To avoid double counting, it is counted only at the lowest one.
    """
    for tiles in batches:
        nodes = tiles.rows["node"].to_numpy()
        copies = tiles.rows["copies"].to_numpy()
        unit_vectors, dims = _normalize_vectors(tiles.rows["embedding"])
        clique_ids = tiles.rows["clique"].fill_null(-1).to_numpy()
        edge_counts = np.zeros(len(nodes), np.int64)
        edges = []
        for start, left_end, right_start, end in _multi_row_tile_bounds(tiles):
            is_similar = (
                unit_vectors[start:left_end] @ unit_vectors[right_start:end].T
                >= threshold
            )
            if np.count_nonzero(is_similar) <= left_end - right_start:
                continue
            is_similar &= dims[start:left_end, None] == dims[right_start:end]
            is_similar &= ~_shares_earlier_hub(
                tiles.rows["earlier"][start:end], left_end - start, right_start - start
            )
            left, right = _unique_non_clique_pairs(
                is_similar, start, right_start, clique_ids
            )
            np.add.at(
                edge_counts, np.append(left, right), copies[np.append(right, left)]
            )
            edges += contract_to_stars([(nodes[left], nodes[right])])
        for leaves, parents in contract_to_stars(edges):
            yield pa.record_batch(
                {"node": leaves, "parent": parents, "links": np.zeros_like(leaves)}
            )
        yield pa.record_batch(
            {"node": nodes, "parent": nodes, "links": edge_counts}
        ).filter(edge_counts > 0)


def _multi_row_tile_bounds(tiles: Tiles) -> list[list[int]]:
    """Return the bounds of tiles with more than one row."""
    return np.column_stack(tiles[1:])[tiles.end - tiles.start > 1].tolist()


def _unique_non_clique_pairs(
    is_similar: np.ndarray, start: int, right_start: int, clique_ids: np.ndarray
) -> Edges:
    """Return the row indices of a tile's distinct similar pairs, excluding same-clique pairs."""
    left, right = np.nonzero(is_similar) + np.array([[start], [right_start]])
    mask = (left < right) & (
        (clique_ids[left] < 0) | (clique_ids[left] != clique_ids[right])
    )
    return left[mask], right[mask]


def _shares_earlier_hub(
    earlier_hubs: pa.ListArray, left_end: int, right_start: int
) -> np.ndarray:
    """Return a boolean matrix marking the (left, right) row pairs that share an earlier hub."""
    _, hub_indices, counts = np.unique(
        earlier_hubs.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    rows = np.repeat(
        np.arange(len(earlier_hubs)), earlier_hubs.value_lengths().to_numpy()
    )
    is_shared = counts > 1
    membership = np.zeros((len(earlier_hubs), is_shared.sum()), np.float32)
    membership[
        rows[is_shared[hub_indices]],
        (np.cumsum(is_shared) - 1)[hub_indices[is_shared[hub_indices]]],
    ] = 1
    return membership[:left_end] @ membership[right_start:].T > 0
