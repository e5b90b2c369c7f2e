"""Numpy helpers for batches of text, shared by the operators' tasks.

A batch of variable-length rows is stored as one flat array and its *offsets*: row ``i`` is
``flat[offsets[i]:offsets[i + 1]]``.
"""

import re
from collections.abc import Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_ROW_OVERHEAD_BYTES = 64
_STRETCH = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_SCRAMBLER = np.uint64(0xBF58476D1CE4E5B9)


class WordSpans(NamedTuple):
    """The byte range of every word in a batch. ``bounds`` holds each text's offsets into the word arrays."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split a column at row boundaries into slices of about ``size`` bytes, to limit memory usage."""
    _, offsets = texts_to_buffers(texts)
    cumulative_bytes = offsets[:-1] + _ROW_OVERHEAD_BYTES * np.arange(len(texts))
    for start, end in pairwise(find_run_offsets(cumulative_bytes // size)):
        yield texts[start:end]


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a non-null string or binary column, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string column from bytes and offsets. The inverse of ``texts_to_buffers``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``keys``."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def chunk_positions(sorted_positions: np.ndarray) -> Iterator[slice]:
    """Group nearby positions into chunks, to limit the memory used by per-byte operations on very large texts."""
    return starmap(slice, pairwise(find_run_offsets(sorted_positions // _STRETCH)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Reduce the elements of each row, returning zero for empty rows."""
    non_empty = np.diff(offsets) > 0
    reduced = ufunc.reduceat(values, offsets[:-1][non_empty])
    result = np.zeros((len(non_empty), *values.shape[1:]), reduced.dtype)
    result[non_empty] = reduced
    return result


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Build a lookup table mapping each byte to the 1-based index of its first matching pattern, or 0 if none."""
    regex = re.compile(b"|".join(b"(%s)" % pattern for pattern in patterns))
    matches = (regex.match(bytes([byte])) for byte in range(256))
    return bytes(match.lastindex if match else 0 for match in matches)


def classify(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


_NOT_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
_ALPHANUMERIC = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")
# Lead byte and length of the UTF-8 blocks that hold punctuation, special spaces and emoji.
_SYMBOL_BLOCKS = {0xC2: 2, 0xE2: 3, 0xF0: 4}


def split_on_whitespace(data: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Return the spans of words delimited by ASCII whitespace."""
    return _mask_to_word_spans(classify(data, _NOT_SPACE).view(bool), offsets)


def normalize_whitespace(texts: pa.Array) -> tuple[bytes, WordSpans]:
    """Join the words from ``split_on_whitespace``, each followed by one space. Return the bytes and new spans."""
    data, offsets = texts_to_buffers(texts)
    words = split_on_whitespace(data, offsets)
    joined, word_offsets = join_words(data, words.starts, words.ends)
    return joined.tobytes(), WordSpans(
        word_offsets[:-1], word_offsets[1:] - 1, words.bounds
    )


def join_words(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the given words, each followed by one space. Return the bytes and word offsets."""
    offsets = lengths_to_offsets(ends - starts + 1)
    joined = np.empty(offsets[-1], np.uint8)
    for chunk in chunk_positions(starts):
        indices = concat_ranges(starts[chunk], ends[chunk] - starts[chunk] + 1)
        data.take(
            indices, mode="clip", out=joined[offsets[chunk.start] : offsets[chunk.stop]]
        )
    joined[offsets[1:] - 1] = ord(" ")
    return joined, offsets


def find_alphanumeric_words(data: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Return the spans of runs of letters and digits, excluding punctuation."""
    word_mask = classify(data, _ALPHANUMERIC).view(bool)
    for lead_byte, length in _SYMBOL_BLOCKS.items():
        word_mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            False
        )
    return _mask_to_word_spans(word_mask, offsets)


def _mask_to_word_spans(word_mask: np.ndarray, offsets: np.ndarray) -> WordSpans:
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return WordSpans(starts, ends, np.searchsorted(starts, offsets))


class SpanHasher:
    """Compute a 64-bit hash of any ``values[start:end]`` in constant time.

    This polynomial hash is suitable for features and filters, but equal hashes do not guarantee equal spans.
    """

    def __init__(self, values: np.ndarray):
        size = len(values) + 1
        self._sums = np.cumprod(np.broadcast_to(np.uint64(_BASE), size))
        self._sums[1:] *= values
        np.cumsum(self._sums, out=self._sums)
        self._inverse_powers = np.cumprod(
            np.broadcast_to(np.uint64(pow(_BASE, -1, 1 << 64)), size)
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        hashes += (ends - starts).astype(np.uint64)
        hashes ^= hashes >> np.uint64(31)
        hashes *= _SCRAMBLER
        return hashes ^ (hashes >> np.uint64(29))


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash spans with ascending starts and ends, building a ``SpanHasher`` for one chunk at a time."""
    hashes = np.empty(len(starts), np.uint64)
    for chunk in chunk_positions(starts):
        start = starts[chunk.start]
        end = ends[chunk.stop - 1]
        hashes[chunk] = SpanHasher(values[start:end])(
            starts[chunk] - start, ends[chunk] - start
        )
    return hashes


def window_starts(offsets: np.ndarray, size: int) -> np.ndarray:
    """Return the start index of every sliding window of ``size`` elements that fits within a single row."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - size + 1, 0))
