import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    create_docs_df_from_texts,
    generate_prose,
)
from tests.support import read_table_rows
from tillwire.llm import jobs, packing
from tillwire.llm.corpus import resolve_tokenizer_path
from tillwire.llm.jobs import PACKING_TOKENIZER

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def reference_pieces(texts: dict[int, str | None], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    tokenizer.encode_special_tokens = True
    pieces = []
    for doc_id, text in sorted(texts.items()):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            pieces.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    return pieces


def count_sequences(rows: list, capacity: int) -> int:
    """Count the packed sequences, asserting that each is contiguous and within ``capacity``."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


@given(st.lists(st.integers(1, 20), max_size=60))
def test_best_fit_selects_fullest_bin_with_enough_capacity(lengths):
    bin_loads = defaultdict(int)
    for length, bin_id, offset in zip(lengths, *packing.pack_best_fit(lengths, 20)):
        assert offset == max(
            (load for load in bin_loads.values() if load + length <= 20), default=0
        )
        assert offset == bin_loads[bin_id]
        bin_loads[bin_id] += length


def test_piece_token_ids_match_reference_tokenizer(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "é",
        "7",
        "'s",
        "'",
        ".",
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\N{EM SPACE}",
        "漢",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * n for n in (14, 15, 16, 31, 32)),
        generate_prose(rng, 20_000, "east"),
    ]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    actual = packing.tokenize_and_split_documents(
        create_docs_df_from_texts(spark, texts), PACKING_TOKENIZER, capacity=16
    ).collect()
    assert sorted(actual) == reference_pieces(dict(enumerate(texts)), 16)


def test_assembled_sequences_contain_every_piece(spark):
    rng = random.Random(2)
    rows = [(n, generate_prose(rng, rng.randint(1, 60)), 0, 0) for n in range(40)] + [
        (None, "no id", 0, 0)
    ]
    docs = create_docs_df(spark, rows + rows[:3], ", length int, pieces int")
    packed_df = packing.pack_pieces(
        packing.tokenize_and_split_documents(docs, PACKING_TOKENIZER, 64), 64
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    assert (
        count_sequences(pieces, 64) == len(sequences)
        and sum(row.piece == 0 for row in pieces) == 44
    )
    for row in pieces:
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)


def test_merging_residual_bins_reduces_sequence_count(spark):
    rng = random.Random(3)
    rows = [(n, 0, rng.randint(1, 30), -1, -1) for n in range(2000)]
    pieces_df = spark.createDataFrame(rows, f"{PIECES_SCHEMA}, offset int, item int")
    merged, unmerged = (
        packing.pack_pieces(pieces_df, 1000, min_fill, 100, 3).collect()
        for min_fill in (0.99, 0)
    )
    lower_bound = math.ceil(sum(row[2] for row in rows) / 1000)
    assert sorted((row.doc_id, row.item) for row in merged) == [
        (n, -1) for n in range(2000)
    ]
    assert (
        count_sequences(merged, 1000)
        <= lower_bound + 1
        < 0.8 * count_sequences(unmerged, 1000)
    )
    assert sorted(
        packing.pack_pieces(pieces_df.repartition(9), 1000, 0.99, 100, 3).collect()
    ) == sorted(merged)


def test_unmergeable_bins_are_not_shuffled_into_one_group(spark, monkeypatch):
    checkpoints = []
    monkeypatch.setattr(
        packing,
        "materialize",
        lambda df: checkpoints.append(df.checkpoint()) or checkpoints[-1],
    )
    packed_df = packing.pack_pieces(
        spark.createDataFrame([(n, 0, 6) for n in range(400)], PIECES_SCHEMA),
        10,
        group_size=20,
    )
    assert count_sequences(packed_df.collect(), 10) == 400 and len(checkpoints) == 2


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(Exception, match="must fit a sequence"):
        packing.pack_pieces(spark.createDataFrame([(1, 0, length)], PIECES_SCHEMA), 10)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        packing.tokenize_and_split_documents(
            create_docs_df_from_texts(spark, []), "word_bpe_49k.json"
        )


def test_empty_input_produces_no_sequences(spark):
    assert (
        jobs.build_packing_layout(create_docs_df_from_texts(spark, [])).collect() == []
    )


def test_packs_sample_documents_with_high_utilization(spark, sample):
    expected = reference_pieces(
        {row["doc_id"]: row["text"] for row in read_table_rows(sample, "documents")},
        2048,
    )
    rows = jobs.pack_documents(spark, sample).collect()
    assert sorted(row[:5] for row in rows) == [
        (*piece, zlib.crc32(ids)) for *piece, ids in expected
    ]
    assert count_sequences(rows, 2048) <= 1.015 * sum(row.length for row in rows) / 2048
