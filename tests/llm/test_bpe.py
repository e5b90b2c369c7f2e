import hashlib
import random
from collections.abc import Iterable

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df_from_texts, generate_prose
from tests.support import read_table_rows
from tillwire.llm import bpe, jobs, segments
from tillwire.llm.automata import REPLACEMENT_CHAR, Merges, StreamDecoder, Transducer

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


def build_tiktoken_encoding(
    merges: Merges, pattern: str = segments.SPLIT_PATTERN
) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(merges.tokens)}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def compute_tiktoken_digests(
    merges: Merges, docs: Iterable[tuple[int, str]]
) -> list[tuple]:
    encoding = build_tiktoken_encoding(merges)
    expected = []
    for doc_id, text in docs:
        ids = encoding.encode_ordinary(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    return sorted(expected)


def encode_with_transducer(transducer: Transducer, text: str) -> list[int]:
    ids = []
    transducer.encode(text.encode(), ids)
    return ids


@pytest.fixture(scope="module")
def merges() -> Merges:
    return bpe.read_merges("byte_bpe_multi_50k.tiktoken")


@pytest.mark.parametrize("seed", range(25))
def test_transducer_with_low_transition_limit_matches_tiktoken_on_random_merges(seed):
    rng, tokens = random.Random(seed), list(BYTE_TOKENS)
    for _ in range(30):
        encoding = build_tiktoken_encoding(Merges(tokens, {}))
        left_id, right_id, *_ = encoding.encode_ordinary(
            "".join(rng.choices("aab", k=200))
        )
        tokens += {tokens[left_id] + tokens[right_id]} - set(tokens)
    merges = Merges.from_ranks({token: rank for rank, token in enumerate(tokens)})
    transducer = Transducer(merges, max_transitions=50)
    encoding = build_tiktoken_encoding(merges)
    for text in ("".join(rng.choices("aab", k=length)) for length in range(120)):
        assert encode_with_transducer(transducer, text) == encoding.encode_ordinary(
            text
        )


def test_transducer_matches_tiktoken_on_concatenated_vocab_tokens(merges):
    rng = random.Random(1)
    transducer = Transducer(merges)
    encoding = build_tiktoken_encoding(merges, r"(?s).+")
    for text in (
        b"".join(rng.choices(merges.tokens, k=4)).decode(errors="ignore")
        for _ in range(4000)
    ):
        concatenated = text.replace(" ", "")
        assert encode_with_transducer(
            transducer, concatenated
        ) == encoding.encode_ordinary(concatenated)


@pytest.mark.parametrize("unit", ["a", "ab", ".", "0", "internationalisation", "漢字"])
def test_transducer_emits_tokens_with_bounded_lookahead(merges, unit):
    transducer = Transducer(merges)
    state = 0
    pending_bytes = 0
    for byte in unit.encode() * 1000:
        state, emitted = transducer.step(state, byte)
        pending_bytes += 1 - sum(len(merges.tokens[token]) for token in emitted)
        assert pending_bytes <= 64


def test_from_ranks_rejects_invalid_merge_tables():
    with pytest.raises(ValueError, match="not a merge"):
        Merges.from_ranks(
            {token: rank for rank, token in enumerate([*BYTE_TOKENS, b"abc"])}
        )
    with pytest.raises(ValueError, match="every single byte"):
        Merges.from_ranks({b"a": 0})


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [*b"a\x80\x8f\x90\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf4\xff", 256, 257]
            )
        )
    )
)
def test_stream_decoder_matches_batch_decoding(chunks):
    tokens = [*BYTE_TOKENS, "é!".encode(), b"\xa9x\xe2\x82"]
    decoder = StreamDecoder(tokens)
    all_bytes = b"".join(tokens[token] for chunk in chunks for token in chunk)
    assert "".join(map(decoder.feed, chunks)) + decoder.finish() == all_bytes.decode(
        errors="replace"
    )


def test_stream_decoder_buffers_incomplete_utf8_characters():
    decoder = StreamDecoder(BYTE_TOKENS)
    assert [decoder.feed([byte]) for byte in "a🙂".encode()] == ["a", "", "", "", "🙂"]


def test_segment_cache_overflow_does_not_change_output(monkeypatch):
    monkeypatch.setattr(segments, "_MAX_CACHE_BYTES", 2000)
    rng = random.Random(2)
    encode = segments.SegmentEncoder(
        lambda batch: pa.array(
            [list(segment.encode()) for segment in batch.to_pylist()],
            pa.list_(pa.int32()),
        )
    )
    for texts in (
        [generate_prose(rng, 300), ""],
        ["x" * 5000],
        [""],
        [generate_prose(rng, 20), generate_prose(rng, 200)],
    ):
        assert encode(pa.array(texts)).to_pylist() == [
            list(text.encode()) for text in texts
        ]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, merges):
    rng = random.Random(3)
    fragments = [
        "a",
        "É",
        "7",
        "½",
        "'ll",
        "'",
        ".",
        " ",
        " ",
        "\n",
        "\x1c",
        "\x85",
        "\N{OGHAM SPACE MARK}",
        "🙂",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 100_000, "east"),
        " " * 3000 + "x",
        "9" * 3000,
    ]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += [
        " a".join(
            chr(codepoint)
            for codepoint in range(0x32400)
            if not 0xD800 <= codepoint < 0xE000
        )
    ]
    rows = sorted(
        bpe.decode_ids(
            bpe.encode_texts(create_docs_df_from_texts(spark, texts), merges), merges
        ).collect()
    )
    encoding = build_tiktoken_encoding(merges)
    for text, row in zip(texts, rows, strict=True):
        assert (row.ids, row.decoded) == (
            encoding.encode_ordinary(text or ""),
            text or "",
        )
    round_trip_df = bpe.round_trip(
        create_docs_df_from_texts(spark, texts), merges
    ).select("doc_id", "text", "round_trip.*")
    assert sorted(round_trip_df.collect()) == rows


def test_round_trip_job_hashes_edge_case_texts_in_one_udf_pass(
    spark, merges, tmp_path, capsys
):
    create_docs_df_from_texts(spark, EDGE_CASE_TEXTS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = jobs.bpe_round_trip(spark, str(tmp_path))
    result_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sorted(result_df.collect()) == compute_tiktoken_digests(
        merges, enumerate(text or "" for text in EDGE_CASE_TEXTS)
    )


def test_invalid_token_ids_decode_to_replacement_char(spark):
    rows = [
        (None, 0),
        ([], 0),
        ([104, None, -5, 999, 105], 0),
        ([0xC3], 0),
        ([0xA9], 0),
    ]
    ids_df = spark.createDataFrame(rows, "ids array<int>, decoded int").coalesce(1)
    decoded = [
        row.decoded for row in bpe.decode_ids(ids_df, Merges(BYTE_TOKENS, {})).collect()
    ]
    assert decoded == [
        "",
        "",
        f"h{REPLACEMENT_CHAR * 3}i",
        REPLACEMENT_CHAR,
        REPLACEMENT_CHAR,
    ]


def test_round_trip_job_matches_tiktoken_on_sample_documents(spark, sample, merges):
    docs = (
        (row["doc_id"], row["text"]) for row in read_table_rows(sample, "documents")
    )
    assert sorted(
        jobs.bpe_round_trip(spark, sample).collect()
    ) == compute_tiktoken_digests(merges, docs)
