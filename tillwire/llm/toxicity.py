"""Toxicity scoring with a bidirectional GRU over sliding windows of words.

Each word is represented by its word embedding concatenated with the max-pooled embeddings of its
character n-grams, so the model generalises to unseen forms of a known stem. Attention pooling
gives one logit per window, and a document's score is the maximum over its windows. Labels are
document-level, so training likewise uses only each document's highest-scoring window.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwire.llm import arrays, corpus, recurrent
from tillwire.llm.descent import Adam, Weights, sigmoid

CHAR_NGRAM_SIZES = range(3, 9)

_VOCABULARY_PASSES = 3
_NGRAM_PARTITIONS = 5
_NGRAM_VOTES_PER_WORD = 2
_EMBEDDING_SIZE = 4
_HIDDEN_UNITS = 12
_UNEXPLAINED_TOXICITY_PROB = 0.1
_NETWORK_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.2
_CLASS_BATCH_SIZES = (16, 8)
_LONG_DOCUMENT_WORDS = 5000
_WINDOWS_PER_PASS = 384
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters. Hash ``i`` of ``vocabulary`` maps to ``embeddings`` row ``i + 1``; row 0 is out-of-vocabulary."""

    vocabulary: pd.Index
    embeddings: np.ndarray
    weights: Weights
    window: int
    stride: int


class _TokenizedDocs(NamedTuple):
    """Dictionary-encoded documents: token ids, document offsets and distinct words with boundary markers."""

    tokens: np.ndarray
    bounds: np.ndarray
    spellings: pa.Array


class _WordFeatures(NamedTuple):
    """Embedding row indices for each distinct word and its in-vocabulary n-grams, sorted by word id."""

    words: np.ndarray
    grams: np.ndarray
    gram_words: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    window: int = 64,
    stride: int = 48,
    steps: int = 200,
    vocabulary_size: int = 8192,
    max_docs_per_class: int = corpus.MAX_EXAMPLES_PER_CLASS,
    max_bytes_per_class: int = corpus.MAX_EXAMPLE_BYTES_PER_CLASS,
    seed: int = 0,
) -> ToxicityModel:
    """Train the model on a bounded sample of full texts, using ``labels`` (``doc_id``, ``toxic``).

    See ``corpus.collect_labelled_sample`` for the sampling method and its handling of irregular rows.
    If either class has no words, training is skipped and the model scores every text as 0.
    """
    if not 0 < stride <= window:
        raise ValueError(
            "The stride must lie between 1 and the window, or words would go unscored"
        )
    rng = np.random.default_rng(seed)
    texts, is_toxic = corpus.collect_labelled_sample(
        docs, labels, "toxic", max_docs_per_class, max_bytes_per_class
    )
    tokenized = _tokenize(texts)
    class_indices = [
        np.flatnonzero((is_toxic == label) & (np.diff(tokenized.bounds) > 0))
        for label in (0, 1)
    ]
    vocabulary, feature_scores = _select_vocabulary(
        tokenized, is_toxic, vocabulary_size
    )
    embeddings = np.abs(
        rng.normal(0, 0.01, (len(vocabulary) + 1, _EMBEDDING_SIZE))
    ).astype(np.float32)
    embeddings[1:, 0] = feature_scores
    weights = recurrent.init_weights(2 * _EMBEDDING_SIZE, _HIDDEN_UNITS, rng)
    model = ToxicityModel(vocabulary, embeddings, weights, window, stride)
    if not all(map(len, class_indices)):
        weights["offset"][:] = -np.inf
        return model

    features = _lookup_features(vocabulary, tokenized.spellings)
    optimizer = Adam(weights)
    # Downsample very long documents, because each step scores every window in the batch.
    sampling_weights = 1 / np.maximum(np.diff(tokenized.bounds), _LONG_DOCUMENT_WORDS)
    for step in range(steps):
        strata = zip(class_indices, _CLASS_BATCH_SIZES)
        batch = np.concatenate(
            [
                rng.choice(
                    rows, n, p=sampling_weights[rows] / sampling_weights[rows].sum()
                )
                for rows, n in strata
            ]
        )
        d_weights, d_embeddings = _compute_gradients(
            model, *_build_minibatch(tokenized, features, batch), is_toxic[batch]
        )
        decay = 1 - step / steps
        optimizer.step(d_weights, _NETWORK_LEARNING_RATE * decay)
        # Plain SGD updates scale with feature frequency, which avoids overfitting to rare words.
        embeddings -= (
            _EMBEDDING_LEARNING_RATE
            * decay
            * d_embeddings
            / max(np.linalg.norm(d_embeddings), 1)
        )
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every window of ``text`` and add or replace the ``toxicity`` struct column.

    ``score`` is the highest window probability, and ``word`` is the word with the highest attention
    weight in that window. Null texts and texts without words get score 0 and a null word. Rows are
    scored independently, so duplicate rows and null ids are preserved.
    """
    return_type = "struct<score: double, word: string>"
    return docs.withColumn(
        "toxicity",
        corpus.apply_text_udf(
            lambda: partial(_score_texts, model), return_type, _SLICE_BYTES
        ),
    )


def _score_texts(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    tokenized = _tokenize(texts)
    inputs = _embed(
        model.embeddings, _lookup_features(model.vocabulary, tokenized.spellings)
    )
    is_empty = np.diff(tokenized.bounds) == 0
    _, logits, top_positions = _find_most_toxic_windows(
        model, tokenized, inputs, np.flatnonzero(~is_empty)
    )
    scores = np.zeros(len(texts))
    word_ids = np.zeros(len(texts), np.int64)
    scores[~is_empty], word_ids[~is_empty] = (
        sigmoid(logits),
        tokenized.tokens[top_positions],
    )
    top_words = pc.ascii_trim(
        tokenized.spellings.take(pa.array(word_ids, mask=is_empty)), " "
    )
    return pa.StructArray.from_arrays(
        [scores, top_words.cast(pa.string())], ["score", "word"]
    )


def _tokenize(texts: pa.Array) -> _TokenizedDocs:
    chunks, lengths = [], [np.zeros(0, np.int64)]
    for batch in arrays.iter_slices(texts):
        data, offsets = arrays.texts_to_buffers(pc.utf8_lower(batch))
        words = arrays.find_alphanumeric_words(data, offsets)
        chunks.append(
            arrays.buffers_to_texts(*arrays.join_words(data, words.starts, words.ends))
        )
        lengths.append(np.diff(words.bounds))
    encoded = (
        pa.chunked_array(chunks, pa.large_string()).combine_chunks().dictionary_encode()
    )
    distinct_words = pc.binary_replace_slice(encoded.dictionary, 0, 0, " ")
    return _TokenizedDocs(
        encoded.indices.to_numpy(),
        arrays.lengths_to_offsets(np.concatenate(lengths)),
        distinct_words,
    )


def _feature_hashes(
    distinct_words: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``(word_ids, hashes)``: whole words first, then their n-grams by length."""
    data, offsets = arrays.texts_to_buffers(distinct_words)
    hasher = arrays.SpanHasher(data)
    byte_to_word = arrays.offsets_to_row_indices(offsets).astype(np.int32)
    # Invert word hashes so a short word does not collide with the n-gram that spans all of it.
    yield np.arange(len(distinct_words)), ~hasher(offsets[:-1], offsets[1:])
    for length in CHAR_NGRAM_SIZES:
        starts = arrays.window_starts(offsets, length)
        # Partition by first byte to save memory while keeping identical n-grams in the same batch.
        partition_ids = data[starts] % _NGRAM_PARTITIONS
        for batch_starts in (
            starts[partition_ids == partition_id]
            for partition_id in range(_NGRAM_PARTITIONS)
        ):
            yield byte_to_word[batch_starts], hasher(
                batch_starts, batch_starts + length
            )


def _select_vocabulary(
    tokenized: _TokenizedDocs, is_toxic: np.ndarray, max_features: int
) -> tuple[pd.Index, np.ndarray]:
    """Return the word and n-gram hashes most strongly associated with toxicity, and their scores.

    Initialising the embeddings with these scores helps the network find the few words that explain
    a long document's label. Harmless words also score highly when a toxic document has near-duplicates,
    so later passes recount with each word downweighted relative to its document's top-scoring word.
    """
    n_words = max(len(tokenized.spellings), 1)
    doc_indices, word_ids = np.divmod(
        pd.unique(
            arrays.offsets_to_row_indices(tokenized.bounds) * n_words + tokenized.tokens
        ),
        n_words,
    )
    in_toxic_doc = is_toxic[doc_indices] == 1
    clean_counts = np.bincount(word_ids[~in_toxic_doc], minlength=n_words)
    doc_indices = doc_indices[in_toxic_doc]
    word_ids = word_ids[in_toxic_doc]
    count_weights = None
    for _ in range(_VOCABULARY_PASSES):
        vocabulary, feature_scores = _select_features_by_log_odds(
            tokenized.spellings,
            np.bincount(word_ids, count_weights, n_words),
            clean_counts,
            max_features,
        )
        score_table = np.append(0, feature_scores)[:, None]
        word_scores = _embed(
            score_table, _lookup_features(vocabulary, tokenized.spellings)
        ).max(axis=1, keepdims=True)[word_ids]
        count_weights = np.exp(
            word_scores
            - _scatter_reduce(np.maximum, len(is_toxic), doc_indices, word_scores)[
                doc_indices
            ]
        ).ravel()
    return vocabulary, feature_scores


def _select_features_by_log_odds(
    distinct_words: pa.Array,
    toxic_counts: np.ndarray,
    clean_counts: np.ndarray,
    max_features: int,
) -> tuple[pd.Index, np.ndarray]:
    """Select the top features by the lower confidence bound of their log odds ratio.

    The toxic count gets a wider margin because, among millions of features, some score highly by chance.
    Each word's contribution to an n-gram's toxic count is capped, so an n-gram must occur in several
    words. Otherwise every substring of one common insult would qualify.
    """
    prior_log_odds = np.log((toxic_counts.sum() + 1) / (clean_counts.sum() + 1))
    candidates = []
    for word_ids, hashes in _feature_hashes(distinct_words):
        codes, distinct_hashes = pd.factorize(hashes)
        n_toxic, n_clean = (
            np.bincount(codes, counts[word_ids]) + 0.5
            for counts in (toxic_counts, clean_counts)
        )
        lower_bound = (
            np.log(n_toxic / n_clean)
            - prior_log_odds
            - 2 * np.sqrt(4 / n_toxic + 1 / (n_clean + 1))
        )
        candidates.append(
            pd.Series(lower_bound, distinct_hashes).nlargest(max_features)
        )
        toxic_counts = np.minimum(toxic_counts, _NGRAM_VOTES_PER_WORD)
    selected = pd.concat(candidates).groupby(level=0).max().nlargest(max_features)
    return selected.index, selected.clip(lower=0).to_numpy()


def _lookup_features(vocabulary: pd.Index, distinct_words: pa.Array) -> _WordFeatures:
    lookups = (
        (word_ids, vocabulary.get_indexer(hashes) + 1)
        for word_ids, hashes in _feature_hashes(distinct_words)
    )
    _, word_rows = next(lookups)
    known_ngrams = np.hstack(
        [(rows[rows > 0], word_ids[rows > 0]) for word_ids, rows in lookups]
    )
    return _WordFeatures(
        word_rows,
        *known_ngrams.take(np.argsort(known_ngrams[1], kind="stable"), axis=1),
    )


def _embed(embeddings: np.ndarray, features: _WordFeatures) -> np.ndarray:
    """Concatenate each distinct word's embedding with the ReLU of its max-pooled n-gram embeddings."""
    ngram_embeddings = embeddings.take(features.grams, axis=0)
    pooled = _scatter_reduce(
        np.maximum, len(features.words), features.gram_words, ngram_embeddings
    )
    return np.hstack([embeddings.take(features.words, axis=0), pooled])


def _scatter_reduce(
    operation: np.ufunc, n_rows: int, row_indices: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Reduce ``values`` into the given rows of a zero-initialised array, column by column for speed."""
    columns = np.zeros((values.shape[-1], n_rows), values.dtype)
    for i, column in enumerate(columns):
        operation.at(column, row_indices.ravel(), values[..., i].ravel())
    return columns.T


def _forward_pass(
    model: ToxicityModel,
    tokenized: _TokenizedDocs,
    inputs: np.ndarray,
    starts: np.ndarray,
    docs: np.ndarray,
) -> tuple[recurrent.BiGRUPass, np.ndarray]:
    positions = starts + np.arange(model.window)[:, None]
    tokens = tokenized.tokens.take(positions, mode="clip")
    return (
        recurrent.BiGRUPass(
            model.weights,
            inputs.take(tokens, axis=0),
            positions < tokenized.bounds[docs + 1],
        ),
        tokens,
    )


def _find_most_toxic_windows(
    model: ToxicityModel,
    tokenized: _TokenizedDocs,
    inputs: np.ndarray,
    docs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, logit and peak attention position of each document's top window. Documents must have words."""
    excess_words = np.maximum(
        tokenized.bounds[docs + 1] - tokenized.bounds[docs] - model.window, 0
    )
    window_offsets = arrays.lengths_to_offsets(
        1 + (excess_words + model.stride - 1) // model.stride
    )
    window_to_doc = arrays.offsets_to_row_indices(window_offsets)
    starts = (
        tokenized.bounds[docs[window_to_doc]]
        + (np.arange(len(window_to_doc)) - window_offsets[window_to_doc]) * model.stride
    )
    logits = np.zeros(len(window_to_doc))
    top_positions = starts.copy()
    for batch_start in range(0, len(window_to_doc), _WINDOWS_PER_PASS):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_PASS)
        gru_pass, _ = _forward_pass(
            model, tokenized, inputs, starts[batch], docs[window_to_doc[batch]]
        )
        logits[batch] = gru_pass.logits
        top_positions[batch] += gru_pass.attention.argmax(axis=0)
    top_windows = np.lexsort((-logits, window_to_doc))[window_offsets[:-1]]
    return starts[top_windows], logits[top_windows], top_positions[top_windows]


def _compute_gradients(
    model: ToxicityModel,
    tokenized: _TokenizedDocs,
    features: _WordFeatures,
    is_toxic: np.ndarray,
) -> tuple[Weights, np.ndarray]:
    """Compute gradients of the mean cross-entropy loss with respect to the weights and embeddings.

    The likelihood allows for toxicity that the vocabulary cannot explain. Otherwise the network
    would attribute such a document's label to its harmless words.
    """
    doc_indices = np.arange(len(is_toxic))
    inputs = _embed(model.embeddings, features)
    gru_pass, tokens = _forward_pass(
        model,
        tokenized,
        inputs,
        _find_most_toxic_windows(model, tokenized, inputs, doc_indices)[0],
        doc_indices,
    )
    scores = sigmoid(gru_pass.logits)
    soft_targets = np.where(
        is_toxic, scores / (scores + _UNEXPLAINED_TOXICITY_PROB * (1 - scores)), 0
    )
    d_weights, d_tokens = gru_pass.gradients((scores - soft_targets) / len(doc_indices))
    d_words, d_pooled = np.hsplit(
        _scatter_reduce(np.add, len(inputs), tokens, d_tokens), 2
    )
    is_maximum = (
        model.embeddings[features.grams]
        == inputs[features.gram_words, _EMBEDDING_SIZE:]
    )
    d_rows = np.vstack([d_words, is_maximum * d_pooled[features.gram_words]])
    return d_weights, _scatter_reduce(
        np.add, len(model.embeddings), np.append(features.words, features.grams), d_rows
    )


def _build_minibatch(
    tokenized: _TokenizedDocs, features: _WordFeatures, docs: np.ndarray
) -> tuple[_TokenizedDocs, _WordFeatures]:
    """Select the given documents and reindex their words, so a training step need not embed the whole sample."""
    lengths = tokenized.bounds[docs + 1] - tokenized.bounds[docs]
    tokens, word_ids = pd.factorize(
        tokenized.tokens[arrays.concat_ranges(tokenized.bounds[docs], lengths)]
    )
    starts, ends = np.searchsorted(features.gram_words, [word_ids, word_ids + 1])
    ngram_rows = features.grams[arrays.concat_ranges(starts, ends - starts)]
    return (
        _TokenizedDocs(
            tokens,
            arrays.lengths_to_offsets(lengths),
            tokenized.spellings.take(word_ids),
        ),
        _WordFeatures(
            features.words[word_ids],
            ngram_rows,
            arrays.offsets_to_row_indices(arrays.lengths_to_offsets(ends - starts)),
        ),
    )
