"""Passage-level corpus deduplication with a count-min sketch prefilter.

Most word windows are unique, and grouping all of them by a full digest would shuffle several times
the corpus size. Instead, documents are hash-partitioned into blocks of bounded size and processed
in three passes:

1. Each block sketches its windows. The sketches are merged, which can only overestimate a count.
   The merged sketch grows with the corpus, so it is sharded and never collected in one place.
2. Candidate duplicate windows are grouped exactly, by a 128-bit digest of their words, to find
   the first occurrence of each.
3. Each block drops the words covered by later occurrences.

A block touches few of a shard's counters, so its sketch is shuffled in sparse form, as the 32-bit
keys that address them. Counts are capped at two per block, so common passages do not become hot
keys. Blocks and shards exchange arrays rather than one row per window, and the text is shuffled once.
"""

from collections.abc import Iterable
from itertools import pairwise
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwire.llm import arrays
from tillwire.llm.corpus import sanitized_text
from tillwire.session import task_count

_MIN_PART_BYTES = 4 << 20
# Minimum bytes of text per (block, shard) array needed to amortize the per-row overhead.
_MIN_ARRAY_BYTES = 100
# One odd multiplier per row of the sketch.
_ROW_HASHES = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_NUMBER = np.dtype("<u4")
_OCCURRENCE = np.dtype([("digest", "<u8", 2), ("doc_id", "<i8"), ("start", _NUMBER)])


def remove_repeats(
    docs: DataFrame,
    window: int = 20,
    block_bytes: int | None = None,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Remove from ``text`` every word covered by a ``window``-word sequence that occurred earlier.

    Words are split on ASCII whitespace. Earlier means a smaller ``doc_id`` or an earlier start
    position in the same document. Duplicates are detected on the original input. Each word is
    removed with its trailing whitespace; the remaining text is unchanged. ``n_words`` and
    ``n_removed`` are added or overwritten, and other columns are preserved. Null text stays null
    and has zero words. Rows with the same id are ordered by text, so an exact duplicate row is
    emptied like any other copy. Rows with a null id cannot be ordered and are dropped.

    ``block_bytes`` and ``shard_bytes`` set the amount of text per block and per shard, and default
    to ``choose_partition_bytes``. They do not affect the result. A task needs roughly 30 times
    that much memory.
    """
    docs = docs.drop("n_words", "n_removed").filter(F.col("doc_id").isNotNull())
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_tasks = task_count(docs.sparkSession)
    sizes = (
        size or choose_partition_bytes(n_bytes) for size in (block_bytes, shard_bytes)
    )
    n_blocks, n_shards = (max(ceil(n_bytes / size), n_tasks) for size in sizes)
    counter_bits = min((n_bytes // n_shards // 2 + 1).bit_length(), 32)
    docs_with_block = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).alias("block"),
        F.col("doc_id").cast("bigint"),
        F.when(F.col("text").isNotNull(), sanitized_text()).alias("text"),
        F.struct("*").withField("text", F.lit("")).alias("given"),
    )
    blocks = docs_with_block.groupBy("block")
    sketches = blocks.applyInArrow(
        lambda rows: _Block(rows, window).sketch(n_shards),
        "shard bigint, block bigint, keys binary",
    )
    estimates = sketches.groupBy("shard").applyInArrow(
        lambda shard: _merge_count_sketches(shard, counter_bits),
        "shard bigint, block bigint, repeated binary",
    )
    candidates = blocks.cogroup(estimates.groupBy("block")).applyInArrow(
        lambda rows, shard_results: _Block(rows, window).candidates(
            shard_results, n_shards
        ),
        "shard bigint, block bigint, firsts binary, later binary",
    )
    duplicates = candidates.groupBy("shard").applyInArrow(
        _find_duplicate_windows, "block bigint, later binary"
    )
    deduplicated = blocks.cogroup(duplicates.groupBy("block")).applyInArrow(
        lambda rows, shard_results: _Block(rows, window).without(shard_results),
        docs_with_block.select("given", "text")
        .schema.add("n_words", "long")
        .add("n_removed", "long"),
    )
    restored = deduplicated.withColumn(
        "given", F.col("given").withField("text", F.col("text"))
    )
    return restored.select("given.*", "n_words", "n_removed")


def choose_partition_bytes(corpus_bytes: int) -> int:
    """Return the block and shard size for a corpus: 4 MB up to 175 GB, growing to 100 MB at 100 TB.

    Every block sends a row to every shard. With a fixed partition size, the row count would grow
    quadratically with the corpus size, until each row held a single window.
    """
    return max(_MIN_PART_BYTES, isqrt(_MIN_ARRAY_BYTES * corpus_bytes))


def estimate_counts(keys: np.ndarray, counter_bits: int) -> np.ndarray:
    """Estimate each key's frequency with a count-min sketch, building one sketch row at a time."""
    estimates = np.full(len(keys), len(keys))
    for multiplier in _ROW_HASHES:
        buckets = (keys * multiplier >> np.uint32(32 - counter_bits)).astype(np.intp)
        np.minimum(estimates, np.bincount(buckets)[buckets], out=estimates)
    return estimates


class _Block:
    """A block of documents, sorted deterministically so word indices match across passes."""

    def __init__(self, rows: pa.Table, window: int):
        self._rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self._texts = self._rows["text"].combine_chunks().fill_null("")
        self._data, self._bounds = arrays.texts_to_buffers(self._texts)
        self._words = arrays.split_on_whitespace(self._data, self._bounds)
        self._number = rows["block"][0].as_py()
        self._window = window

    def sketch(self, n_shards: int) -> pa.Table:
        hashes = np.sort(self._window_hashes()[1])
        hashes = hashes[_mask_first_two_occurrences(hashes)]
        keys = (hashes * np.uint64(n_shards) >> np.uint64(32)).astype(_NUMBER)
        return self._to_shards(keys=(_assign_shards(hashes, n_shards), keys))

    def candidates(self, shard_results: pa.Table, n_shards: int) -> pa.Table:
        """Compute digests for candidate duplicate windows and deduplicate them within the block.

        Only the first local occurrence can be the first globally. The rest are known duplicates,
        which are spread evenly across the shards and passed through unchanged.
        """
        starts = self._estimated_repeats(shard_results, n_shards)
        occurrences = np.zeros(len(starts), _OCCURRENCE)
        for chunk in arrays.chunk_positions(starts):
            occurrences["digest"][chunk] = self._digests(starts[chunk])
        occurrences["start"] = starts
        occurrences["doc_id"] = self._rows["doc_id"].to_numpy()[
            np.searchsorted(self._words.bounds, starts, "right") - 1
        ]
        order, is_first = _sort_by_digest(occurrences, starts)
        firsts = occurrences[order[is_first]]
        duplicates = np.sort(occurrences["start"][order[~is_first]])
        return self._to_shards(
            firsts=(_assign_shards(firsts["digest"][:, 0], n_shards), firsts),
            later=(
                np.sort(
                    np.random.default_rng(self._number).integers(
                        n_shards, size=len(duplicates)
                    )
                ),
                duplicates,
            ),
        )

    def without(self, shard_results: pa.Table) -> pa.Table:
        """Return the documents with all words covered by duplicate windows removed."""
        words = self._words
        starts = _unpack_byte_shuffled(shard_results["later"], _NUMBER)[0]
        coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + self._window] -= 1
        covered = np.cumsum(coverage_deltas[:-1]) > 0
        doc_ends = np.repeat(self._bounds[1:], np.diff(words.bounds))
        sizes = covered * (
            np.minimum(np.append(words.starts, len(self._data))[1:], doc_ends)
            - words.starts
        )
        keep_mask = np.ones(len(self._data), bool)
        for chunk in arrays.chunk_positions(words.starts):
            keep_mask[arrays.concat_ranges(words.starts[chunk], sizes[chunk])] = False
        texts = arrays.buffers_to_texts(
            self._data[keep_mask],
            self._bounds - arrays.lengths_to_offsets(sizes)[words.bounds],
        )
        original_texts = self._rows["text"]
        return pa.table(
            {
                "given": self._rows["given"],
                "text": pc.if_else(
                    original_texts.is_valid(),
                    texts.cast(original_texts.type),
                    original_texts,
                ),
                "n_words": np.diff(words.bounds),
                "n_removed": arrays.reduce_rows(np.add, covered, words.bounds),
            }
        )

    def _digests(self, starts: np.ndarray) -> np.ndarray:
        """Return the 128-bit digest of each whitespace-normalized window as two 64-bit halves."""
        word_range = slice(starts[0], starts[-1] + self._window)
        joined, offsets = arrays.join_words(
            self._data, self._words.starts[word_range], self._words.ends[word_range]
        )
        text = joined.tobytes()
        relative_starts = starts - starts[0]
        spans = map(
            slice,
            offsets[relative_starts].tolist(),
            offsets[relative_starts + self._window].tolist(),
        )
        digests = np.fromiter(
            (xxhash.xxh3_128_digest(text[span]) for span in spans), "V16", len(starts)
        )
        return digests.view("<u8").reshape(-1, 2)

    def _window_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's first word index and a cheap hash. Collisions only add candidates."""
        word_hashes = arrays.hash_spans(
            self._data, self._words.starts, self._words.ends
        )
        starts = arrays.window_starts(self._words.bounds, self._window)
        return starts, arrays.hash_spans(word_hashes, starts, starts + self._window)

    def _estimated_repeats(self, shard_results: pa.Table, n_shards: int) -> np.ndarray:
        """Return the sorted start indices of candidate duplicate windows.

        Each shard returns a bitmap with one bit per key, in the order the keys were sent.
        """
        starts, hashes = self._window_hashes()
        order = np.argsort(hashes)
        was_sent = _mask_first_two_occurrences(hashes[order])
        sizes = np.diff(
            arrays.find_run_offsets(_assign_shards(hashes[order[was_sent]], n_shards))
        )
        packed, bounds = _unpack_byte_shuffled(
            shard_results.sort_by("shard")["repeated"], np.dtype(np.uint8)
        )
        repeated = ~was_sent
        repeated[was_sent] = np.unpackbits(packed)[
            arrays.concat_ranges(8 * bounds[:-1], sizes)
        ]
        return np.sort(starts[order[repeated]])

    def _to_shards(self, **columns: tuple[np.ndarray, np.ndarray]) -> pa.Table:
        """Pack values into one row per shard. Each column is a (shard ids, values) pair sorted by shard."""
        shards = np.unique(
            np.concatenate([shard_ids for shard_ids, _ in columns.values()])
        )
        table = {"shard": shards, "block": np.full(len(shards), self._number)}
        for name, (shard_ids, values) in columns.items():
            bounds = np.append(np.searchsorted(shard_ids, shards), len(values))
            table[name] = _pack_byte_shuffled(values[a:b] for a, b in pairwise(bounds))
        return pa.table(table)


def _merge_count_sketches(sketches: pa.Table, counter_bits: int) -> pa.Table:
    keys, bounds = _unpack_byte_shuffled(sketches["keys"], _NUMBER)
    repeated = estimate_counts(keys, counter_bits) > 1
    bitmaps = _pack_byte_shuffled(
        np.packbits(repeated[a:b]) for a, b in pairwise(bounds)
    )
    return pa.table(
        {"shard": sketches["shard"], "block": sketches["block"], "repeated": bitmaps}
    )


def _find_duplicate_windows(candidates: pa.Table) -> pa.Table:
    """Return, for each block, the start indices of windows that duplicate an earlier window."""
    occurrences, bounds = _unpack_byte_shuffled(candidates["firsts"], _OCCURRENCE)
    order, is_first = _sort_by_digest(occurrences, occurrences["doc_id"])
    is_duplicate = np.ones(len(occurrences), bool)
    is_duplicate[order[is_first]] = False
    known_duplicates, known_bounds = _unpack_byte_shuffled(candidates["later"], _NUMBER)
    duplicates = (
        np.append(passthrough, occurrences["start"][a:b][is_duplicate[a:b]])
        for passthrough, (a, b) in zip(
            np.split(known_duplicates, known_bounds[1:-1]), pairwise(bounds)
        )
    )
    return pa.table(
        {"block": candidates["block"], "later": _pack_byte_shuffled(duplicates)}
    )


def _sort_by_digest(
    occurrences: np.ndarray, rank: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort by (digest, rank) and a mask of each digest's first sorted entry."""
    high, low = occurrences["digest"].T
    order = np.lexsort((rank, low, high))
    is_first = np.zeros(len(occurrences), bool)
    is_first[arrays.find_run_offsets(high[order], low[order])[:-1]] = True
    return order, is_first


def _mask_first_two_occurrences(sorted_values: np.ndarray) -> np.ndarray:
    keep_mask = np.ones(len(sorted_values), bool)
    keep_mask[2:] = sorted_values[2:] != sorted_values[:-2]
    return keep_mask


def _assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.int64) * n_shards >> 32


def _pack_byte_shuffled(parts: Iterable[np.ndarray]) -> pa.Array:
    """Byte-shuffle each array (all first bytes, then all second bytes, etc.) for better compression."""
    return pa.array(
        (part.view(np.uint8).reshape(-1, part.itemsize).T.tobytes() for part in parts),
        pa.binary(),
    )


def _unpack_byte_shuffled(
    column: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode byte-shuffled arrays and return their concatenated values and bounds."""
    data, bounds = arrays.texts_to_buffers(column.combine_chunks())
    values = np.empty_like(data)
    for start, end in pairwise(bounds):
        values[start:end] = data[start:end].reshape(dtype.itemsize, -1).T.ravel()
    return values.view(dtype), bounds // dtype.itemsize
