"""Tests that chunked processing of very large texts preserves results and limits task memory."""

import random
import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose, split_words
from tests.llm.test_simhash import plain_simhash
from tillwire.llm import arrays, licenses, quality, repeats, simhash, toxicity
from tillwire.llm.license_templates import TEMPLATES

TEXTS = [
    text or ""
    for text in (*EDGE_CASE_TEXTS, generate_prose(random.Random(0), 200, "south"), None)
]
STEPS = {
    "simhash": partial(simhash._fingerprints, 3),
    "toxicity": toxicity._tokenize,
    "quality": lambda texts: quality._line_features(*quality._split_lines(texts)),
    "licenses": lambda texts: licenses._TemplateIndex(TEMPLATES, 32).scan(texts),
    "repeats": lambda texts: repeats._Block(
        pa.table({"block": [0], "doc_id": [0], "text": texts}), 20
    ).sketch(4),
}


@pytest.fixture(scope="module")
def huge() -> pa.Array:
    return pa.array(
        [
            generate_prose(random.Random(1), 50_000, "east") * 24
            + " All rights reserved."
        ]
    )


@pytest.mark.parametrize("step", STEPS)
def test_peak_memory_is_bounded_relative_to_text_size(huge, step):
    tracemalloc.start()
    try:
        STEPS[step](huge)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 14 * huge.nbytes


@pytest.mark.parametrize("stretch", [1, 7, 1000])
def test_chunk_size_does_not_affect_joined_words_or_hashes(monkeypatch, stretch):
    monkeypatch.setattr(arrays, "_STRETCH", stretch)
    data, offsets = arrays.texts_to_buffers(pa.array(TEXTS))
    starts, ends, _ = arrays.split_on_whitespace(data, offsets)
    joined, _ = arrays.join_words(data, starts, ends)
    assert joined.tobytes().decode() == "".join(
        f"{word} " for text in TEXTS for word in split_words(text)
    )
    assert np.array_equal(
        arrays.hash_spans(data, starts, ends), arrays.SpanHasher(data)(starts, ends)
    )


@pytest.mark.parametrize("shingles", [1, 5, 64])
def test_chunked_simhash_matches_reference_implementation(monkeypatch, shingles):
    monkeypatch.setattr(simhash, "_SHINGLES_PER_PART", shingles)
    fingerprints = simhash._fingerprints(3, pa.array(TEXTS)).to_pylist()
    assert [fingerprint % 2**64 for fingerprint in fingerprints] == list(
        map(plain_simhash, TEXTS)
    )


def test_simhash_bit_counts_do_not_overflow_on_repeated_shingles():
    long_text_hash, short_text_hash = simhash._fingerprints(
        3, pa.array(["echo " * 200_000, "echo echo echo"])
    ).to_pylist()
    assert long_text_hash == short_text_hash
