"""Byte-level BPE encoding and decoding of a corpus using a finite-state transducer."""

import base64
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from tillwire.llm import segments
from tillwire.llm.arrays import to_list_array
from tillwire.llm.automata import Merges, StreamDecoder, Transducer
from tillwire.llm.corpus import TextFunction, apply_text_udf, resolve_tokenizer_path


def read_merges(rank_file: str) -> Merges:
    """Load BPE merges from a file with one base64-encoded token and its rank per line."""
    lines = Path(resolve_tokenizer_path(rank_file)).read_bytes().splitlines()
    entries = (line.split() for line in lines if line.strip())
    return Merges.from_ranks(
        {base64.b64decode(token): int(rank) for token, rank in entries}
    )


def encode_texts(docs: DataFrame, merges: Merges) -> DataFrame:
    """Add or replace the ``ids`` column with the token ids of the full ``text``.

    Each match of ``segments.SPLIT_PATTERN`` is encoded independently in linear time, with no
    special tokens. Null or empty text yields an empty array. Encoding is row-wise, so duplicate
    rows and rows with null ids are preserved.
    """
    return docs.withColumn(
        "ids",
        apply_text_udf(
            partial(_make_encoder, merges), "array<int>", segments.SLICE_BYTES
        ),
    )


def decode_ids(df: DataFrame, merges: Merges) -> DataFrame:
    """Add or replace the ``decoded`` column with the text decoded from ``ids``.

    A null or empty array yields an empty string. Invalid UTF-8 sequences and null or unknown
    token ids become U+FFFD.
    """
    tokens = merges.tokens

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(partial(_decode, StreamDecoder(tokens)), batches)

    return df.withColumn(
        "decoded", F.arrow_udf(decode, "string")(F.coalesce("ids", F.array()))
    )


def round_trip(docs: DataFrame, merges: Merges) -> DataFrame:
    """Add or replace the ``round_trip`` struct column, with fields ``ids`` and ``decoded``.

    The values match ``encode_texts`` followed by ``decode_ids``, including for null, empty and
    duplicate rows. Chaining those functions needs two Python workers per task; this needs one.
    """

    def make_round_trip_fn() -> TextFunction:
        encode = _make_encoder(merges)
        decoder = StreamDecoder(merges.tokens)

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = encode(texts)
            return pa.StructArray.from_arrays(
                [ids, _decode(decoder, ids)], ["ids", "decoded"]
            )

        return encode_and_decode

    schema = "struct<ids: array<int>, decoded: string>"
    return docs.withColumn(
        "round_trip", apply_text_udf(make_round_trip_fn, schema, segments.SLICE_BYTES)
    )


def _make_encoder(merges: Merges) -> segments.SegmentEncoder:
    return segments.SegmentEncoder(partial(_encode_segments, Transducer(merges)))


def _decode(decoder: StreamDecoder, lists: pa.ListArray) -> pa.Array:
    ids = lists.values.fill_null(-1).to_numpy()
    offsets = lists.offsets.to_numpy()
    return pa.array(
        (
            decoder.feed(ids[start:end]) + decoder.finish()
            for start, end in pairwise(offsets)
        ),
        pa.string(),
    )


def _encode_segments(transducer: Transducer, texts: pa.Array) -> pa.ListArray:
    pre_tokenize = pre_tokenizers.Split(
        Regex(segments.SPLIT_PATTERN), "isolated"
    ).pre_tokenize_str
    ids, offsets = [], [0]
    for text in texts.to_numpy(zero_copy_only=False):
        if segments.is_word(text):
            transducer.encode(text.encode(), ids)
        else:
            for piece, _ in pre_tokenize(text):
                transducer.encode(piece.encode(), ids)
        offsets.append(len(ids))
    return to_list_array(np.array(ids, np.int32), np.array(offsets))
