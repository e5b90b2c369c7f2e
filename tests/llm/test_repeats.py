import hashlib
import random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    collect_ordered_by_id,
    create_docs_df_from_texts,
    split_words,
    words,
)
from tests.support import read_table_rows
from tillwire.llm import jobs, repeats
from tillwire.llm.corpus import ARROW_BATCH_BYTES_KEY
from tillwire.llm.repeats import estimate_counts, remove_repeats


def reference_remove_repeats(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return each document's ID, word count, removed word count and remaining words."""
    seen, result = set(), []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        tokens, removed = split_words(text), set()
        for start in range(len(tokens) - window_size + 1):
            passage = tuple(tokens[start : start + window_size])
            if passage in seen:
                removed.update(range(start, start + window_size))
            seen.add(passage)
        result.append(
            (
                doc_id,
                len(tokens),
                len(removed),
                [token for i, token in enumerate(tokens) if i not in removed],
            )
        )
    return result


def collect_removal_results(cleaned_df) -> list[tuple]:
    return sorted(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in cleaned_df.collect()
    )


@pytest.fixture(scope="module")
def planted() -> list[tuple]:
    rng = random.Random(1)
    passages = [words(rng, length) for length in (19, 20, 21, 60)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "echo " * 500,
        " ".join(words(rng, 25) * 3),
        " ".join(words(rng, 200_000)),
    ]
    for _ in range(150):
        tokens = (
            words(rng, rng.randrange(30))
            + rng.choice(passages)
            + words(rng, rng.randrange(30))
        )
        texts += [rng.choice([" ", "\n", " \t"]).join(tokens)] * rng.randint(1, 2)
    return list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))


@pytest.mark.parametrize(
    "settings", [(20,), (20, 40_000, 90_000), (3, 200_000, 50_000), (1,)]
)
def test_remove_repeats_matches_reference(spark, planted, settings):
    assert collect_removal_results(
        remove_repeats(create_docs_df(spark, planted), *settings)
    ) == reference_remove_repeats(planted, settings[0])


def test_blocks_and_shards_can_span_arrow_batches(spark, planted, conf):
    conf(ARROW_BATCH_BYTES_KEY, 2000)
    assert collect_removal_results(
        remove_repeats(create_docs_df(spark, planted))
    ) == reference_remove_repeats(planted, 20)


def test_saturated_sketch_does_not_affect_results(spark, planted, monkeypatch):
    monkeypatch.setattr(repeats, "_ROW_HASHES", np.zeros(1, np.uint32))
    assert collect_removal_results(
        remove_repeats(create_docs_df(spark, planted))
    ) == reference_remove_repeats(planted, 20)


def test_sketch_never_underestimates_and_has_low_false_positive_rate():
    keys = np.random.default_rng(0).integers(1 << 32, size=30_000, dtype=np.uint32)
    keys = np.concatenate([keys, keys[:500], keys[:50]])
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    assert all(
        (estimate_counts(keys, bits) >= counts[inverse]).all() for bits in (1, 10, 17)
    )
    assert (estimate_counts(keys, 17)[counts[inverse] == 1] > 1).mean() < 0.03


@pytest.mark.parametrize("corpus_bytes", [0, 10**9, 10**12, 10**14])
def test_shuffle_row_count_is_at_most_linear_in_corpus_size(corpus_bytes):
    partition_bytes = repeats.choose_partition_bytes(corpus_bytes)
    assert (
        corpus_bytes // partition_bytes
    ) ** 2 <= corpus_bytes / 100 and partition_bytes <= 10**8


def test_preserves_whitespace_in_remaining_text(spark):
    texts = [
        " one two\tthree ",
        "Start:\n\none  two three\nend.\n",
        "and one two three",
        None,
    ]
    cleaned_texts = collect_ordered_by_id(
        remove_repeats(create_docs_df_from_texts(spark, texts), 3), "text"
    )
    assert cleaned_texts == [texts[0], "Start:\n\nend.\n", "and ", None]


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, "a b", 1, 2, 3),
        (4, "a b", 1, 2, 3),
        (4, "a b", 1, 2, 3),
        (5, None, None, None, None),
    ]
    docs = create_docs_df(spark, rows, ", block int, n_words int, given int")
    cleaned_df = remove_repeats(docs, 2)
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        "block",
        "given",
        "n_words",
        "n_removed",
    ]
    assert sorted(cleaned_df.collect()) == [
        (4, "", 1, 3, 2, 2),
        (4, "a b", 1, 3, 2, 0),
        (5, None, None, None, 0, 0),
    ]
    assert remove_repeats(docs.limit(0)).collect() == []


def test_job_matches_reference_and_scans_input_once(spark, sample, capsys):
    expected = reference_remove_repeats(
        [(row["doc_id"], row["text"]) for row in read_table_rows(sample, "documents")],
        20,
    )
    result_df = jobs.remove_repeated_passages(spark, sample)
    expected_hashed = [
        (*fields, hashlib.sha256(" ".join(tokens).encode()).hexdigest())
        for *fields, tokens in expected
    ]
    assert sorted(result_df.collect()) == expected_hashed
    result_df.explain()
    assert capsys.readouterr().out.partition("Initial Plan")[0].count("FileScan") == 1
