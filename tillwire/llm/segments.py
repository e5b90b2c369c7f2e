"""Cached tokenization that encodes each distinct word once per task instead of once per occurrence.

Byte-level tokenizers split text on ``SPLIT_PATTERN`` and encode each match independently. A
*segment* is the text between two guaranteed match boundaries, so its token ids do not depend on
context. Most segments are a single word with its leading space, and most are cache hits.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tillwire.llm.arrays import (
    build_byte_class_table,
    classify,
    to_list_array,
    texts_to_buffers,
    buffers_to_texts,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SLICE_BYTES = 6 << 20

_MAX_CACHE_BYTES = 24 << 20
# A match ends wherever an ASCII character is followed by one from a class listed later.
_ASCII_CLASSES = build_byte_class_table(rb"[0-9A-Za-z]", rb"[!-~]", rb"[\x20\x09-\x0D]")
# A match starts at any space followed by a byte that cannot begin a whitespace character.
_SURELY_VISIBLE = build_byte_class_table(rb"[^\x00-\x20\xC2\xE1-\xE3]")


class SegmentEncoder:
    """Encodes a text column, calling ``encode`` only for segments that are not cached."""

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]):
        self._encode = encode
        self._segments = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, text_bounds = texts_to_buffers(texts)
        segment_bounds = _find_segment_bounds(data, text_bounds)
        n_cached = len(self._segments)
        # Dictionary encoding preserves first-seen order, so cached segments keep their indices.
        encoded = (
            pa.chunked_array([self._segments, buffers_to_texts(data, segment_bounds)])
            .combine_chunks()
            .dictionary_encode()
        )
        self._segments = encoded.dictionary
        if len(self._segments) > n_cached:
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(self._segments[n_cached:])]
            )
        ids = self._ids.take(encoded.indices[n_cached:])
        while self._segments.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            # Evict the newest entries first, since frequent words tend to be cached early.
            n_retained = 3 * len(self._segments) // 4
            self._segments, self._ids = (
                self._segments[:n_retained],
                self._ids[:n_retained],
            )
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(segment_bounds, text_bounds)],
        )


def is_word(segment: str) -> bool:
    """Return whether a segment is only letters after an optional space, which guarantees a single match."""
    return segment.removeprefix(" ").isalpha()


def _find_segment_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    byte_class = classify(data, _ASCII_CLASSES)
    is_visible = classify(data, _SURELY_VISIBLE).view(bool)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (byte_class[:-1] > 0) & (byte_class[:-1] < byte_class[1:])
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & is_visible[1:]
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)
