"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad. Its emission score is a weighted sum of its own features and
those of the previous and next lines, and adjacent labels are coupled by a transition matrix. The
forward-backward algorithm computes each line's marginal probability of being good. The document
score is the mean of these marginals, weighted by line length.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwire.llm import arrays, corpus
from tillwire.llm.descent import Adam, Weights, sigmoid

_BYTE_CLASS_PATTERNS = (
    rb"[a-z\x80-\xFF]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"\s",
    rb"[.,;:'\"()-]",
    rb"[!?]",
    rb"[|/<>\[\]{}=_]",
)
_BYTE_CLASS_TABLE = arrays.build_byte_class_table(*_BYTE_CLASS_PATTERNS)
_N_FEATURES = len(_BYTE_CLASS_PATTERNS) + 9
_SENTENCE_ENDS = list(b'.!?"')

_LINES_PER_CHAIN = 32
_WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """CRF weights, with the ``mean`` and ``scale`` used to standardise features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: Weights


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    steps: int = 100,
    max_docs_per_class: int = corpus.MAX_EXAMPLES_PER_CLASS,
    max_bytes_per_class: int = corpus.MAX_EXAMPLE_BYTES_PER_CLASS,
) -> QualityModel:
    """Fit the CRF to ``labels`` (``doc_id``, ``quality``) on a bounded sample of full documents.

    Lines inherit their document's label, so labels never change within a document. To provide
    transitions between good and bad text, the shuffled documents are concatenated and split into
    chains, whose conditional likelihood is maximised. See ``corpus.collect_labelled_sample`` for
    sampling and edge case handling. With no training examples, every line scores 0.5.
    """
    texts, is_good = corpus.collect_labelled_sample(
        docs, labels, "quality", max_docs_per_class, max_bytes_per_class
    )
    weights = {
        "features": np.zeros((3, _N_FEATURES)),
        "bias": np.zeros(1),
        "transitions": np.zeros((2, 2)),
    }
    if not len(texts):
        return QualityModel(np.zeros(_N_FEATURES), np.ones(_N_FEATURES), weights)
    features = np.vstack(
        [_line_features(*_split_lines(chunk)) for chunk in arrays.iter_slices(texts)]
    )
    model = QualityModel(features.mean(axis=0), features.std(axis=0) + 0.01, weights)
    features = (features - model.mean) / model.scale
    is_good = is_good[arrays.offsets_to_row_indices(_split_lines(texts)[1])]
    offsets = np.append(np.arange(0, len(is_good), _LINES_PER_CHAIN), len(is_good))
    optimizer = Adam(weights)
    for step in range(steps):
        optimizer.step(
            _gradients(weights, features, is_good, offsets), 0.2 * (1 - step / steps)
        )
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the ``quality`` struct column by scoring every line of ``text``.

    ``lines`` holds the probability that each newline-delimited line is good, and ``score`` is their
    mean weighted by character count. Null, empty or newline-only text scores 0. Rows are scored
    independently, so duplicate rows and null ids are preserved.
    """
    schema = "struct<score: double, lines: array<double>>"
    return docs.withColumn(
        "quality", corpus.apply_text_udf(lambda: partial(_score_texts, model), schema)
    )


def forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's forward and backward messages, as log odds of the line being good.

    A line's marginal log odds are the sum of both messages and its emission score. The computation
    is vectorized across chains.
    """

    def pass_messages(
        lines: np.ndarray, direction: int, transition_scores: np.ndarray
    ) -> np.ndarray:
        messages = np.zeros(len(emissions))
        remaining = np.diff(offsets)
        while (is_active := remaining > 1).any():
            lines = lines[is_active]
            remaining = remaining[is_active] - 1
            belief = emissions[lines] + messages[lines]
            log_bad, log_good = np.logaddexp(
                transition_scores[0, :, None], transition_scores[1, :, None] + belief
            )
            lines = lines + direction
            messages[lines] = log_good - log_bad
        return messages

    return pass_messages(offsets[:-1], 1, transitions), pass_messages(
        offsets[1:] - 1, -1, transitions.T
    )


def _score_texts(model: QualityModel, texts: pa.Array) -> pa.Array:
    lines, offsets = _split_lines(texts)
    features = (_line_features(lines, offsets) - model.mean) / model.scale
    emissions = _emission_scores(model.weights, features, offsets)
    marginals = sigmoid(
        emissions
        + sum(forward_backward(emissions, offsets, model.weights["transitions"]))
    )
    lengths = pc.utf8_length(lines).to_numpy()
    weighted_sum, n_chars = (
        arrays.reduce_rows(np.add, values, offsets)
        for values in (marginals * lengths, lengths)
    )
    columns = [
        weighted_sum / np.maximum(n_chars, 1),
        arrays.to_list_array(marginals, offsets),
    ]
    return pa.StructArray.from_arrays(columns, ["score", "lines"])


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), lines.offsets.to_numpy()


def _line_features(lines: pa.Array, doc_offsets: np.ndarray) -> np.ndarray:
    """Compute language-independent features per line: byte class distribution, shape and repetition."""
    features, hashes = map(
        np.concatenate, zip(*map(_single_line_features, arrays.iter_slices(lines)))
    )
    is_duplicate = pd.Index(
        hashes + arrays.offsets_to_row_indices(doc_offsets).astype(np.uint64)
    ).duplicated()
    return np.column_stack([features, is_duplicate])


def _single_line_features(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that do not depend on other lines, and each line's hash."""
    data, offsets = arrays.texts_to_buffers(lines)
    words = arrays.split_on_whitespace(data, offsets)
    hasher = arrays.SpanHasher(data)
    n_bytes = np.maximum(np.diff(offsets), 1)
    n_words = np.maximum(np.diff(words.bounds), 1)
    n_classes = len(_BYTE_CLASS_PATTERNS) + 1
    class_keys = arrays.offsets_to_row_indices(offsets) * n_classes + arrays.classify(
        data, _BYTE_CLASS_TABLE
    )
    class_freqs = (
        np.bincount(class_keys, minlength=len(lines) * n_classes).reshape(-1, n_classes)
        / n_bytes[:, None]
    )

    word_keys = hasher(words.starts, words.ends) + arrays.offsets_to_row_indices(
        words.bounds
    ).astype(np.uint64)
    is_last = np.isin(np.arange(len(word_keys)), words.bounds - 1)
    ends_sentence = np.isin(data[words.ends - 1], _SENTENCE_ENDS)

    def count_per_line(word_mask: np.ndarray) -> np.ndarray:
        return arrays.reduce_rows(np.add, word_mask, words.bounds)

    features = [
        np.sqrt(class_freqs),
        np.log(n_words),
        np.log(n_bytes / n_words),
        count_per_line(words.ends - words.starts <= 3) / n_words,
        count_per_line(ends_sentence) / n_words,
        count_per_line(ends_sentence & is_last),
        count_per_line(np.diff(word_keys, prepend=np.uint64(0)) == 0) / n_words,
        count_per_line(pd.Index(word_keys).duplicated()) / n_words,
    ]
    return np.column_stack(features), hasher(offsets[:-1], offsets[1:])


def _neighbour_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the previous, current and next index for each line, clamped to its chain's boundaries."""
    indices = np.arange(offsets[-1]) + np.array([[-1], [0], [1]])
    indices[0, offsets[:-1]] += 1
    indices[2, offsets[1:] - 1] -= 1
    return indices


def _emission_scores(
    weights: Weights, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    window_scores = np.take_along_axis(
        weights["features"] @ features.T, _neighbour_indices(offsets), axis=1
    )
    return window_scores.sum(axis=0) + weights["bias"]


def _gradients(
    weights: Weights, features: np.ndarray, is_good: np.ndarray, offsets: np.ndarray
) -> Weights:
    """Compute the negative log-likelihood gradient: expected minus observed feature counts, averaged over lines."""
    emissions = _emission_scores(weights, features, offsets)
    neighbours = _neighbour_indices(offsets)
    forward, backward = forward_backward(emissions, offsets, weights["transitions"])
    errors = (sigmoid(forward + emissions + backward) - is_good) / len(is_good)
    window_errors = np.array(
        [np.bincount(indices, errors, len(is_good)) for indices in neighbours]
    )

    pair_starts = np.flatnonzero(neighbours[2] != neighbours[1])
    beliefs = np.multiply.outer(
        [0, 1],
        [(forward + emissions)[pair_starts], (emissions + backward)[pair_starts + 1]],
    )
    log_joint = (
        beliefs[:, None, 0] + weights["transitions"][..., None] + beliefs[None, :, 1]
    ).reshape(4, -1)
    expected = np.exp(log_joint - np.logaddexp.reduce(log_joint)).sum(axis=1)
    observed = np.bincount(
        2 * is_good[pair_starts] + is_good[pair_starts + 1], minlength=4
    )
    return {
        "features": window_errors @ features + _WEIGHT_DECAY * weights["features"],
        "bias": errors.sum(keepdims=True),
        "transitions": (expected - observed).reshape(2, 2) / len(is_good),
    }
