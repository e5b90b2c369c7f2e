"""Hierarchical best-fit packing of tokenized documents into training sequences.

Documents are split only if they exceed the sequence length (Ding et al., 2024). The pieces are
hash-partitioned into groups of bounded size, and each group is packed with best-fit decreasing.
Nearly full bins are finalized. Underfilled bins are repacked as single items at the next level of
a merge tree, with fewer groups at each level.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwire.llm import arrays, segments
from tillwire.llm.corpus import TextFunction, apply_text_udf, resolve_tokenizer_path
from tillwire.llm.tokenizer import SegmentTokenizer
from tillwire.sources.storage import materialize

_ID_BYTES = 4
_MAX_LEVELS = 64


def tokenize_and_split_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian 32-bit integers). Only a document's first piece can be shorter than
    ``capacity``. The tokenizer must be a plain byte-level BPE; special token strings are encoded as
    ordinary text. Null or empty text produces only ``end_id``. Rows with null or duplicate ids are
    processed like any other, and other columns are ignored.
    """
    tokenizer_json = Path(resolve_tokenizer_path(tokenizer_file)).read_text(
        encoding="utf-8"
    )
    # Reject an unsupported tokenizer on the driver instead of failing in every task.
    SegmentTokenizer(tokenizer_json)

    def init_task() -> TextFunction:
        encode = segments.SegmentEncoder(SegmentTokenizer(tokenizer_json))
        return lambda texts: _split_into_pieces(encode(texts), capacity, end_id)

    schema = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
    tokenized = docs.select(
        "doc_id",
        apply_text_udf(init_task, schema, segments.SLICE_BYTES).alias("pieces"),
    )
    return tokenized.select("doc_id", F.inline("pieces"))


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    min_fill: float = 0.995,
    group_size: int = 100_000,
    fan_in: int = 2,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, replacing those columns if present.

    Sequences have no gaps and hold at most ``capacity`` tokens. A bin is finalized once its fill
    ratio reaches ``min_fill``. Pieces are partitioned into at least ``fan_in`` groups, or more if
    needed to limit each to about ``group_size`` items. Packing uses only ``length``; all other
    columns are materialized once and joined back, so drop unneeded ones first. Partitioning and
    tie-breaking use a hash of ``doc_id`` and ``piece``. Duplicate rows are packed individually. A
    length that is null or not between 1 and ``capacity`` raises an error.
    """
    if fan_in < 2:
        raise ValueError("A merge needs a fan-in of 2 or more")
    payloads = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("given"))
    indexed = materialize(payloads.withColumn("item", F.monotonically_increasing_id()))
    is_valid_length = F.col("given.length").between(1, capacity)
    length = F.when(is_valid_length, F.col("given.length")).otherwise(
        F.raise_error("A piece must fit a sequence")
    )
    items = indexed.select(
        "item",
        length.alias("length"),
        F.xxhash64("given.doc_id", "given.piece").alias("draw"),
    )

    def pack_level(items: DataFrame, n_groups: int, level: int) -> DataFrame:
        packed = materialize(
            items.groupBy(F.pmod("draw", F.lit(n_groups))).applyInArrow(
                lambda group: _pack_group(group, capacity, n_groups, level),
                "item bigint, sequence_id bigint, offset bigint, fill bigint",
            )
        )
        # A bin's number modulo n_groups is its group, so all bins of a group go to the same parent.
        underfilled = packed.filter(
            (F.col("offset") == 0) & (F.col("fill") < min_fill * capacity)
        ).selectExpr(
            "sequence_id AS item",
            "fill AS length",
            f"sequence_id div {_MAX_LEVELS} AS draw",
        )
        # Stop at the root, or earlier if too many underfilled bins remain to fit in fewer groups.
        if (
            n_groups == 1
            or (
                n_parents := _compute_num_groups(
                    underfilled.count(), group_size, fan_in
                )
            )
            >= n_groups
        ):
            return packed.drop("fill")
        repacked = pack_level(underfilled, n_parents, level + 1).toDF(
            "sequence_id", "merged_id", "shift"
        )
        return packed.join(repacked, "sequence_id", "left").selectExpr(
            "item",
            "coalesce(merged_id, sequence_id) AS sequence_id",
            "offset + coalesce(shift, 0) AS offset",
        )

    n_leaves = max(fan_in, _compute_num_groups(indexed.count(), group_size, fan_in))
    return indexed.join(pack_level(items, n_leaves, 0), "item").select(
        "given.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per training sequence with its concatenated ``ids``, plus ``doc_ids`` and ``lengths``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id", concatenated_ids, "parts.doc_id", "parts.length"
    ).toDF("sequence_id", "ids", "doc_ids", "lengths")


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits in. Returns bin ids and offsets."""
    free_sizes = []
    bins_by_free_size = defaultdict(list)
    bin_ids, offsets, n_bins = [], [], 0
    for length in lengths:
        index = bisect_left(free_sizes, length)
        if index == len(free_sizes):
            free_size = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        else:
            free_size = free_sizes[index]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[index]
        bin_ids.append(bin_id)
        offsets.append(capacity - free_size)
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
    return bin_ids, offsets


def _compute_num_groups(n_items: int, group_size: int, fan_in: int) -> int:
    """Return the number of groups needed for ``n_items``, rounded up to a power of ``fan_in``."""
    n_groups = 1
    while n_groups < ceil(n_items / group_size):
        n_groups *= fan_in
    return n_groups


def _pack_group(items: pa.Table, capacity: int, n_groups: int, level: int) -> pa.Table:
    items = items.sort_by(
        [("length", "descending"), ("draw", "ascending"), ("item", "ascending")]
    )
    lengths = items["length"].to_numpy()
    bin_ids, offsets = map(np.array, pack_best_fit(lengths.tolist(), capacity))
    sequence_ids = (
        bin_ids * n_groups + items["draw"][0].as_py() % n_groups
    ) * _MAX_LEVELS + level
    fill = np.bincount(bin_ids, lengths).astype(np.int64)[bin_ids]
    return pa.table(
        {
            "item": items["item"],
            "sequence_id": sequence_ids,
            "offset": offsets,
            "fill": fill,
        }
    )


def _split_into_pieces(ids: pa.ListArray, capacity: int, end_id: int) -> pa.ListArray:
    offsets = ids.offsets.to_numpy().astype(np.int64)
    flat_ids = np.insert(ids.values.to_numpy(), offsets[1:], end_id).astype(
        "<i4", copy=False
    )
    doc_lengths = np.diff(offsets) + 1
    piece_counts = (doc_lengths + capacity - 1) // capacity
    piece_indices = arrays.concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        np.repeat(doc_lengths - (piece_counts - 1) * capacity, piece_counts)
        + piece_indices * capacity
    )
    lengths = np.minimum(ends, capacity)
    buffers = [
        None,
        pa.py_buffer(arrays.lengths_to_offsets(_ID_BYTES * lengths)),
        pa.py_buffer(flat_ids),
    ]
    serialized_ids = pa.Array.from_buffers(
        pa.large_binary(), len(piece_indices), buffers
    ).cast(pa.binary())
    columns = [piece_indices.astype(np.int32), ends - lengths, lengths, serialized_ids]
    pieces = pa.StructArray.from_arrays(columns, ["piece", "start", "length", "ids"])
    return arrays.to_list_array(pieces, arrays.lengths_to_offsets(piece_counts))
