"""Subword token IDs, padding and attention masks for trainers that run outside Spark."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from tillwire.operators.classes import map_values
from tillwire.operators.frames import collect_if_small

MAX_PIECES = 1_000_000
MAX_SPLITS = 100

# Special token IDs of uncased BERT vocabularies. A vocabulary's own entries take precedence.
SPECIAL_TOKEN_IDS = {"[UNK]": 100, "[CLS]": 101, "[SEP]": 102}
PAD_TOKEN_ID = 0


def _build_tokenizer(token_to_id: dict[str, int]) -> Tokenizer:
    """Build an uncased WordPiece tokenizer. Special tokens are not registered, so text cannot inject them."""
    tokenizer = Tokenizer(
        models.WordPiece(token_to_id, unk_token="[UNK]", max_input_chars_per_word=100)
    )
    tokenizer.normalizer = normalizers.Sequence(
        [
            normalizers.Replace(Regex(r"[^\P{Cc}\t\n\r]|\p{Cf}"), ""),
            normalizers.Lowercase(),
            normalizers.BertNormalizer(
                clean_text=False, strip_accents=True, lowercase=False
            ),
        ]
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tokenizer


def _encode_batch(texts: pa.Array, tokenizer: Tokenizer) -> pa.Array:
    """Return each text's token IDs. Words repeat heavily, so only a batch's distinct words are tokenized."""
    words = pc.split_pattern(texts.fill_null(""), " ")
    distinct_words = words.flatten().dictionary_encode()
    encoding = tokenizer.encode(
        distinct_words.dictionary.to_pylist(), is_pretokenized=True
    )
    offsets = np.searchsorted(
        encoding.word_ids, np.arange(len(distinct_words.dictionary) + 1)
    )
    ids_by_distinct_word = pa.ListArray.from_arrays(
        offsets, pa.array(encoding.ids, pa.int32())
    )
    ids_by_word = ids_by_distinct_word.take(distinct_words.indices)
    return pa.ListArray.from_arrays(
        ids_by_word.offsets.take(words.offsets), ids_by_word.values
    )


def encode(df: DataFrame, text: Column, vocab: DataFrame, max_length: int) -> DataFrame:
    """Add the full token count ``n_pieces``, and ``input_ids`` truncated to fit between [CLS] and [SEP]."""
    if max_length < 2:
        raise ValueError("max_length must leave room for the two markers")
    vocab_rows = collect_if_small(vocab.select("piece", "code"), MAX_PIECES)
    if vocab_rows is None:
        raise ValueError(f"A sub-word vocabulary may have at most {MAX_PIECES} pieces")
    token_to_id = {**SPECIAL_TOKEN_IDS, **dict(vocab_rows)}
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(token_to_id)

    @F.arrow_udf("array<int>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _build_tokenizer(broadcast_vocab.value)
        for texts in batches:
            yield _encode_batch(texts, tokenizer)

    cls_id = token_to_id["[CLS]"]
    sep_id = token_to_id["[SEP]"]
    return df.withColumn("_codes", tokenize(text)).selectExpr(
        "* EXCEPT (_codes)",
        "size(_codes) AS n_pieces",
        f"concat(array({cls_id}), slice(_codes, 1, {max_length - 2}), array({sep_id})) AS input_ids",
    )


def pad_and_mask(encoded: DataFrame) -> DataFrame:
    """Pad ``input_ids`` to the longest sequence in each ``split`` and add the ``attention_mask``.

    ``encoded`` is read twice, so it should be a materialised table.
    """
    max_lengths = collect_if_small(
        encoded.groupBy("split").agg(F.max(F.size("input_ids"))), MAX_SPLITS
    )
    if max_lengths is None:
        raise ValueError(f"There may be at most {MAX_SPLITS} splits")
    pad_length = map_values("split", dict(max_lengths), "int") - F.size("input_ids")
    return encoded.withColumn("_gap", pad_length).selectExpr(
        "* EXCEPT (input_ids, _gap)",
        f"concat(input_ids, array_repeat({PAD_TOKEN_ID}, _gap)) AS input_ids",
        "concat(array_repeat(1, size(input_ids)), array_repeat(0, _gap)) AS attention_mask",
    )
