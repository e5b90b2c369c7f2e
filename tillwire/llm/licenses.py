"""Detection of license texts and notices in documents.

Templates are fingerprinted by winnowing (Schleimer et al., 2003): the minimum hash in each window
of word shingles is added to an inverted index. Every document shingle is looked up in that index,
which guarantees a hit for any shared run of ``SHINGLE_WORDS + WINNOW_WINDOW - 1`` words, or for a
full match of a shorter template. Each hit gives a candidate template and its start offset in the
document. A banded local alignment around that diagonal then finds the coverage and matching spans.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwire.llm import arrays
from tillwire.llm.corpus import apply_text_udf
from tillwire.llm.license_templates import TEMPLATES, Template

SHINGLE_WORDS = 3
WINNOW_WINDOW = 4
MAX_TEMPLATE_CHARS = 8_000_000

_MATCH, _MISMATCH, _GAP = 2, -1, -1
_FINDINGS_SCHEMA = "array<struct<license: string, coverage: double, spans: array<struct<start: bigint, end: bigint>>>>"


class _Alignment(NamedTuple):
    score: int
    coverage: float
    template: int
    places: np.ndarray


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, band: int = 32
) -> DataFrame:
    """Add or replace the ``licenses`` column with all findings in ``text``, ordered by position.

    Each finding has the ``license``, the ``coverage`` of its template's words, and the ``spans`` of
    matching words as zero-based, end-exclusive character offsets. Case, punctuation and line breaks
    are ignored. Insertions and deletions may shift the text by up to ``band`` words, capped at half
    the template length. Overlapping findings are resolved by alignment score, then coverage, then
    template order. Null or empty text has no findings. Rows are scanned independently, so duplicate
    rows and null ids are preserved.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"Every task holds the templates, so scan for {MAX_TEMPLATE_CHARS} characters at most"
        )
    index = _TemplateIndex(templates, band)
    return docs.withColumn(
        "licenses", apply_text_udf(lambda: index.scan, _FINDINGS_SCHEMA)
    )


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Return the positions of each window's minimum hash. Input shorter than a window counts as one window."""
    windows = np.lib.stride_tricks.sliding_window_view(
        hashes, min(WINNOW_WINDOW, len(hashes))
    )
    return np.unique(np.arange(len(windows)) + windows.argmin(axis=1))


def align(
    template: np.ndarray, words: np.ndarray, diagonal: int, band: int
) -> tuple[int, np.ndarray]:
    """Run banded Smith-Waterman, comparing template word ``i`` to words within ``band`` of ``diagonal + i``.

    Returns the best alignment's score and its matched positions in ``words``.
    """
    band_cols = np.arange(2 * band + 1)
    positions = diagonal - band + np.arange(len(template))[:, None] + band_cols
    is_match = (
        (words.take(positions, mode="clip") == template[:, None])
        & (positions >= 0)
        & (positions < len(words))
    )
    match_scores = np.where(is_match, _MATCH, _MISMATCH)
    scores = np.zeros((len(template) + 1, len(band_cols) + 1), np.int64)
    for prev_row, row, row_match_scores in zip(scores, scores[1:], match_scores):
        best_from_prev = np.maximum(
            np.maximum(prev_row[:-1] + row_match_scores, prev_row[1:] + _GAP), 0
        )
        row[:-1] = (
            np.maximum.accumulate(best_from_prev - _GAP * band_cols) + _GAP * band_cols
        )

    row, col = np.unravel_index(scores.argmax(), scores.shape)
    matched_positions = []
    while scores[row, col] > 0:
        if scores[row, col] == scores[row - 1, col] + match_scores[row - 1, col]:
            row -= 1
            if is_match[row, col]:
                matched_positions.append(positions[row, col])
        elif scores[row, col] == scores[row - 1, col + 1] + _GAP:
            row, col = row - 1, col + 1
        else:
            col -= 1
    return int(scores.max()), np.array(matched_positions[::-1], np.int64)


class _ShingledBatch:
    """Word and shingle hashes for a batch of texts. ``starts`` holds each shingle's first word index."""

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = arrays.texts_to_buffers(pc.ascii_lower(texts))
        self.words = arrays.find_alphanumeric_words(self.data, self.bounds)
        self._hashes = arrays.hash_spans(self.data, self.words.starts, self.words.ends)
        self.starts = arrays.window_starts(self.words.bounds, SHINGLE_WORDS)
        self.shingles = arrays.hash_spans(
            self._hashes, self.starts, self.starts + SHINGLE_WORDS
        )

    def words_of(self, row: int) -> np.ndarray:
        return self._hashes[self.words.bounds[row] : self.words.bounds[row + 1]]

    def characters_of(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end character offsets of each word in a row."""
        text_start = self.bounds[row]
        word_slice = slice(*self.words.bounds[row : row + 2])
        continuation_bytes = np.flatnonzero(
            self.data[text_start : self.bounds[row + 1]] & 0xC0 == 0x80
        )
        starts = self.words.starts[word_slice] - text_start
        ends = self.words.ends[word_slice] - text_start
        return starts - np.searchsorted(
            continuation_bytes, starts
        ), ends - np.searchsorted(continuation_bytes, ends)


class _TemplateIndex:
    def __init__(self, templates: Sequence[Template], band: int):
        self._templates = list(templates)
        self._band = band
        self._words = []
        self._postings = defaultdict(list)
        for template_id, template in enumerate(templates):
            batch = _ShingledBatch(pa.array([template.text]))
            if not len(batch.shingles):
                raise ValueError(
                    f"A template needs {SHINGLE_WORDS} words or more: {template.text!r}"
                )
            self._words.append(batch.words_of(0))
            for position in winnow(batch.shingles).tolist():
                self._postings[int(batch.shingles[position])].append(
                    (template_id, position)
                )
        self._fingerprints = pd.Index(list(self._postings), np.uint64)

    def scan(self, texts: pa.Array) -> pa.Array:
        batch = _ShingledBatch(texts)
        hits = np.flatnonzero(self._fingerprints.get_indexer(batch.shingles) >= 0)
        rows = np.searchsorted(batch.words.bounds, batch.starts[hits], "right") - 1
        positions = batch.starts[hits] - batch.words.bounds[rows]
        candidates = defaultdict(set)
        for row, position, shingle in zip(
            rows.tolist(), positions.tolist(), batch.shingles[hits].tolist()
        ):
            candidates[row].update(
                (template_id, position - offset)
                for template_id, offset in self._postings[shingle]
            )

        findings = [[] for _ in range(len(texts))]
        for row, diagonals in candidates.items():
            words, (starts, ends) = batch.words_of(row), batch.characters_of(row)
            for alignment in _drop_overlaps(
                self._alignments(words, diagonals), len(words)
            ):
                runs = pairwise(
                    arrays.find_run_offsets(
                        alignment.places - np.arange(len(alignment.places))
                    )
                )
                spans = [
                    {
                        "start": starts[alignment.places[a]],
                        "end": ends[alignment.places[b - 1]],
                    }
                    for a, b in runs
                ]
                spdx_id = self._templates[alignment.template].license
                findings[row].append(
                    {"license": spdx_id, "coverage": alignment.coverage, "spans": spans}
                )
        return pa.array(findings)

    def _alignments(
        self, words: np.ndarray, candidates: set[tuple[int, int]]
    ) -> Iterator[_Alignment]:
        for template_id, diagonal in sorted(candidates):
            template = self._words[template_id]
            band = min(self._band, len(template) // 2)
            min_matches = max(
                self._templates[template_id].min_coverage * len(template), 1
            )
            # Prefilter: the number of template words present in the band is an upper bound on matches.
            band_words = set(
                words[
                    max(diagonal - band, 0) : diagonal + len(template) + band
                ].tolist()
            )
            if sum(map(band_words.__contains__, template.tolist())) >= min_matches:
                score, positions = align(template, words, diagonal, band)
                if len(positions) >= min_matches:
                    yield _Alignment(
                        score, len(positions) / len(template), template_id, positions
                    )


def _drop_overlaps(alignments: Iterator[_Alignment], n_words: int) -> list[_Alignment]:
    is_covered, selected = np.zeros(n_words, bool), []
    for alignment in sorted(
        alignments, key=lambda alignment: (-alignment.score, -alignment.coverage)
    ):
        span_covered = is_covered[alignment.places[0] : alignment.places[-1] + 1]
        if not span_covered.any():
            span_covered[:] = True
            selected.append(alignment)
    return sorted(selected, key=lambda alignment: alignment.places[0])
