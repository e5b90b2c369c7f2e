"""Near-duplicate document detection using SimHash and the pigeonring principle.

Each 64-bit fingerprint is split into a ring of segments. If two fingerprints differ in at most
``d`` bits, there is a starting segment from which every chain of consecutive segments differs by
at most its proportional share of ``d`` (Qin and Xiao, 2018). Bucket keys are built from the first
segments of each chain. Candidate pairs in a bucket are pruned one segment at a time, and only the
remaining pairs get the full Hamming distance check. There are no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwire.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    reduce_rows,
    normalize_whitespace,
)
from tillwire.llm.components import Edges, connected_components, contract_to_stars
from tillwire.llm.corpus import apply_text_udf
from tillwire.llm.tiles import Tiles, map_tiles
from tillwire.sources.storage import materialize

HASH_SEED = 42
MAX_DISTANCE = 15

_KEYED_LINKS = 3
# Count four bit positions per sum, one in each 16-bit lane. The chunk size below prevents overflow.
_LANES = np.uint64(0x0001_0001_0001_0001)
_SHINGLES_PER_PART = 1 << 15


class Pigeonring:
    """A ring of ``max_distance + 1`` segments, so the first segment of a chain must match exactly."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance <= MAX_DISTANCE:
            raise ValueError(f"The distance must lie between 0 and {MAX_DISTANCE} bits")
        self.max_distance = max_distance
        self.size = max_distance + 1
        bit_offsets = [
            64 * half // (2 * self.size) for half in range(2 * self.size + 1)
        ]
        self._halves = [
            (1 << end) - (1 << start) for start, end in pairwise(bit_offsets)
        ]

    def budget(self, links: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``links`` segments."""
        return links * self.max_distance // self.size

    def chain(self, start: int, links: int) -> list[int]:
        """Return a chain's bitmasks, one per half segment."""
        return (self._halves * 2)[2 * start : 2 * (start + links)]

    def key_masks(self, start: int) -> list[int]:
        """Return the bucket key masks for the chain beginning at ``start``.

        Any pair whose chain is within budget matches under at least one mask. Each mask excludes
        one combination of half segments that the budgets allow to differ. A distance of 3 gives
        five 32-bit masks, which keeps buckets small even with billions of fingerprints.
        """
        links = min(_KEYED_LINKS, self.size)
        half_masks = self.chain(start, links)
        return [
            sum(half_masks) - sum(half_masks[half] for half in differing)
            for differing in combinations(range(2 * links), self.budget(links))
            if all(
                n_differing <= self.budget(half // 2 + 1)
                for n_differing, half in enumerate(differing, 1)
            )
        ]

    def within_budget(self, differences: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of XORed pairs whose chains from ``starts`` never exceed the budget."""
        candidates = np.arange(len(differences))
        for links in range(1, self.size):
            masks = np.array(
                [sum(self.chain(start, links)) for start in range(self.size)], np.uint64
            )
            candidates = candidates[
                np.bitwise_count(differences[candidates] & masks[starts[candidates]])
                <= self.budget(links)
            ]
        return candidates


def simhash(shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash fingerprint of the full ``text`` as a bigint.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the
    XXH64 hash of more than half the shingles, counting duplicates. Text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint zero.
    """
    return apply_text_udf(lambda: partial(_fingerprints, shingle_words), "bigint")


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_size: int = 2048,
) -> DataFrame:
    """Find connected components of documents, linking fingerprints at most ``max_distance`` bits apart.

    Returns ``doc_id``, ``fingerprint`` (bigint) and ``component_id``, the component's smallest id.
    Fingerprints are deduplicated first, so exact copies add no search cost. All null and blank
    texts form one component. Rows with a null id are dropped, and rows with the same id are treated
    as one document with their minimum fingerprint. Other columns are ignored.
    """
    ring = Pigeonring(max_distance)
    fingerprints = materialize(
        docs.filter(F.col("doc_id").isNotNull())
        .select(
            F.col("doc_id").cast("bigint"), simhash(shingle_words).alias("fingerprint")
        )
        .groupBy("doc_id")
        .agg(F.min("fingerprint").alias("fingerprint"))
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    keys = [
        _bucket_key(start, mask)
        for start in range(ring.size)
        for mask in ring.key_masks(start)
    ]
    entries = distinct_fingerprints.select(
        "node", "fingerprint", F.inline(F.array(*keys))
    )
    edges = map_tiles(
        entries,
        partial(_build_tile_edges, ring),
        "node bigint, parent bigint",
        tile_size,
    )
    components = distinct_fingerprints.join(
        connected_components(edges), "node", "left"
    ).select("fingerprint", F.coalesce("component_id", "node").alias("component_id"))
    return fingerprints.join(components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def _bucket_key(start: int, mask: int) -> Column:
    mask_col = F.lit(int(np.uint64(mask).view(np.int64))).cast("bigint")
    key = F.xxhash64(F.lit(start), mask_col, F.col("fingerprint").bitwiseAND(mask_col))
    return F.struct(
        key.alias("bucket"), F.lit(start).cast("tinyint").alias("chain_start")
    )


def _fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    text, words = normalize_whitespace(pc.ascii_lower(texts))
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    bounds = lengths_to_offsets(n_shingles)
    bit_counts = np.zeros((len(texts), 64), np.int32)
    for start in range(0, bounds[-1], _SHINGLES_PER_PART):
        chunk_bounds = np.clip(bounds, start, start + _SHINGLES_PER_PART)
        first_word = concat_ranges(
            words.bounds[:-1] + chunk_bounds[:-1] - bounds[:-1], np.diff(chunk_bounds)
        )
        last_word = (
            np.minimum(
                first_word + shingle_words,
                np.repeat(words.bounds[1:], np.diff(chunk_bounds)),
            )
            - 1
        )
        shingles = [
            text[a:b]
            for a, b in zip(
                words.starts[first_word].tolist(), words.ends[last_word].tolist()
            )
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            np.uint64,
            len(first_word),
        )
        bit_counts += _count_set_bits(hashes, chunk_bounds - start)
    majority_bits = bit_counts > n_shingles[:, None] // 2
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def _count_set_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count, for each row and each of the 64 bit positions, the hashes with that bit set."""
    sums = np.column_stack(
        [reduce_rows(np.add, hashes >> shift & _LANES, bounds) for shift in range(16)]
    )
    return np.hstack([(sums >> lane).astype(np.uint16) for lane in range(0, 64, 16)])


def _build_tile_edges(
    ring: Pigeonring, batches: Iterator[Tiles]
) -> Iterator[pa.RecordBatch]:
    for nodes, parents in contract_to_stars(
        edges for tiles in batches for edges in _find_near_duplicate_pairs(ring, tiles)
    ):
        yield pa.record_batch({"node": nodes, "parent": parents})


def _find_near_duplicate_pairs(ring: Pigeonring, tiles: Tiles) -> Iterator[Edges]:
    """Yield near-duplicate pairs. Each vectorized step compares every left row with its next right row."""
    nodes = tiles.rows["node"].to_numpy()
    starts = tiles.rows["chain_start"].to_numpy()
    fingerprints = tiles.rows["fingerprint"].to_numpy().view(np.uint64)
    sizes = tiles.left_end - tiles.start
    left = concat_ranges(tiles.start, sizes)
    right = np.maximum(left + 1, np.repeat(tiles.right_start, sizes))
    end = np.repeat(tiles.end, sizes)
    while (active := right < end).any():
        left = left[active]
        right = right[active]
        end = end[active]
        differences = fingerprints[left] ^ fingerprints[right]
        candidates = ring.within_budget(differences, starts[left])
        matches = candidates[
            np.bitwise_count(differences[candidates]) <= ring.max_distance
        ]
        yield nodes[left[matches]], nodes[right[matches]]
        right += 1
