"""Segment encoding with a byte-level BPE tokenizer from the ``tokenizers`` package."""

import os
from collections.abc import Iterable
from itertools import batched, chain, compress

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from tillwire.llm.arrays import lengths_to_offsets, to_list_array, texts_to_buffers
from tillwire.llm.segments import is_word

_SEGMENTS_PER_CALL = 128
# The NUL separator byte and the character that represents it in a byte-level vocabulary.
_GAP, _GAP_TOKEN = "\0", "Ā"


class SegmentTokenizer:
    """Encodes each segment as token ids. Special token strings are treated as ordinary text.

    Pre-tokenization and per-word overhead cost as much as the BPE merges. Plain words need no
    splitting, so they are batched into one string, separated by a byte that never merges with them.
    """

    def __init__(self, tokenizer_json: str):
        # Spark gives each task one core, so the library's own threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        splitter = tokenizer.pre_tokenizer
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        is_supported_splitter = (
            isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
        )
        covers_all_bytes = vocabulary.keys() >= set(pre_tokenizers.ByteLevel.alphabet())
        if not (
            is_supported_splitter
            and covers_all_bytes
            and isinstance(tokenizer.model, models.BPE)
            and tokenizer.normalizer is None
        ):
            raise ValueError(
                "The tokenizer must be a byte-level BPE that does not alter the text"
            )
        self._splitting = Tokenizer(tokenizer.model)
        self._merging = Tokenizer(tokenizer.model)
        self._splitting.pre_tokenizer = splitter
        self._merging.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int32)
        self._gap = vocabulary[_GAP_TOKEN]
        self._gap_holds = not any(
            _GAP_TOKEN in token and token.strip(_GAP_TOKEN) for token in vocabulary
        )

    def __call__(self, segments: pa.Array) -> pa.ListArray:
        texts = segments.to_numpy(zero_copy_only=False)
        word_mask = np.fromiter(map(is_word, texts), bool, len(texts)) & self._gap_holds
        word_batches = (
            [_GAP.join(words)]
            for words in batched(compress(texts, word_mask), _SEGMENTS_PER_CALL)
        )
        word_ids = _encode(self._merging, word_batches)
        other_ids = _encode(
            self._splitting, batched(compress(texts, ~word_mask), _SEGMENTS_PER_CALL)
        )

        ids = np.append(word_ids[word_ids != self._gap], other_ids)
        order = np.argsort(~word_mask, kind="stable")
        bounds = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            texts_to_buffers(segments.take(order))[1],
        )
        return to_list_array(ids, bounds).take(np.argsort(order))


def _encode(tokenizer: Tokenizer, batches: Iterable[Iterable[str]]) -> np.ndarray:
    results = (
        tokenizer.encode_batch_fast(
            [batch], is_pretokenized=True, add_special_tokens=False
        )
        for batch in batches
    )
    return np.fromiter(
        chain.from_iterable(encoding.ids for (encoding,) in results), np.int32
    )
