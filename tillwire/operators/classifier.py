"""A three-class linear text classifier over hashed bag-of-words features.

Feature hashing needs no vocabulary and bounds the model size regardless of corpus size, which
makes the weights safe to broadcast.
"""

import io
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwire.functions.labels import (
    LABELS,
    SENTIMENTS,
    predicted_label,
    label_to_sentiment,
    softmax,
)
from tillwire.kernels import softmax as kernel
from tillwire.sources import storage

MAX_FEATURES = 1 << 22
STATE_COLUMNS = (*(f"weight_{label}" for label in LABELS), "curvature")
STATE_SCHEMA = ", ".join(["feature int", *(f"{name} double" for name in STATE_COLUMNS)])

_METADATA_KEY = b"tillwire.classifier"


@dataclass(frozen=True)
class TextEncoding:
    """Tokenization and feature hashing settings. Uses the first ``max_tokens`` words, or all if unset."""

    max_tokens: int | None = None
    n_features: int = 1 << 18
    separator: str = r"[^\p{L}\p{M}\p{N}]+"

    def __post_init__(self) -> None:
        if not 1 < self.n_features <= MAX_FEATURES:
            raise ValueError(f"n_features must lie between 2 and {MAX_FEATURES}")

    def bag(self, text: Column) -> Column:
        """Return the text's distinct feature indices. Feature 0 is always included as the intercept."""
        tokens = F.array_remove(
            F.split(F.lower(F.coalesce(text, F.lit(""))), self.separator), ""
        )
        if self.max_tokens:
            tokens = F.slice(tokens, 1, self.max_tokens)
        feature_indices = F.transform(
            tokens, lambda word: F.pmod(F.hash(word), self.n_features - 1) + 1
        )
        return F.array_distinct(F.array_prepend(feature_indices, 0))


@dataclass(frozen=True)
class TextClassifier:
    """A classifier holding the ``state`` of the ``features`` seen in training and its per-epoch metrics.

    ``fingerprint`` identifies the examples and settings a checkpoint was trained with.
    ``origin`` holds provenance metadata from the training job, such as how to reproduce the data split.
    """

    encoding: TextEncoding
    features: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int32))
    state: np.ndarray = field(default_factory=lambda: np.zeros((0, len(STATE_COLUMNS))))
    history: tuple[dict, ...] = ()
    fingerprint: str = ""
    origin: dict = field(default_factory=dict)

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the sparse state to the executors, where ``to_dense_state`` expands it."""
        return spark.sparkContext.broadcast(
            (self.encoding.n_features, self.features, self.state)
        )

    def predict(self, df: DataFrame, text: Column) -> DataFrame:
        """Add ``logits`` and ``prediction``. Requires no shuffle and supports streaming DataFrames."""
        broadcast_model = self.broadcast(df.sparkSession)
        scored = df.withColumn(
            "logits", logits(broadcast_model, self.encoding.bag(text))
        )
        return scored.withColumn("prediction", predicted_label())

    def classify(self, df: DataFrame, text: Column) -> DataFrame:
        """Add the class ``probabilities`` and the most probable class as ``predicted_sentiment``."""
        return (
            self.predict(df, text)
            .withColumn("probabilities", softmax())
            .withColumn("prediction", predicted_label("probabilities"))
            .withColumn("predicted_sentiment", label_to_sentiment("prediction"))
            .drop("logits", "prediction")
        )

    def save(self, spark: SparkSession, path: str, overwrite: bool = False) -> None:
        """Write the weights to a single Parquet file, storing the remaining fields in its metadata."""
        metadata = {
            "encoding": asdict(self.encoding),
            "num_labels": len(LABELS),
            "labels": dict(zip(SENTIMENTS, LABELS)),
            "history": self.history,
            "fingerprint": self.fingerprint,
            "origin": self.origin,
        }
        columns = {"feature": self.features, **dict(zip(STATE_COLUMNS, self.state.T))}
        buffer = io.BytesIO()
        pq.write_table(
            pa.table(columns, metadata={_METADATA_KEY: json.dumps(metadata)}), buffer
        )
        storage.write_bytes(spark, path, buffer.getvalue(), overwrite)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self | None:
        """Load a saved model, or return None if there is no completely written model file."""
        try:
            table = pq.ParquetFile(io.BytesIO(storage.read_bytes(spark, path))).read()
        except pa.ArrowInvalid:
            return None
        metadata = json.loads(table.schema.metadata[_METADATA_KEY])
        encoding = TextEncoding(**metadata["encoding"])
        history = tuple(metadata["history"])
        provenance = metadata["fingerprint"], metadata.get("origin", {})
        return cls(encoding, *extract_features_and_state(table), history, *provenance)


def extract_features_and_state(state_table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    sorted_table = state_table.sort_by("feature")
    state = np.column_stack([sorted_table[name].to_numpy() for name in STATE_COLUMNS])
    return sorted_table["feature"].to_numpy(), state


def to_dense_state(model: Broadcast) -> np.ndarray:
    n_features, features, state = model.value
    dense = np.zeros((n_features, len(STATE_COLUMNS)))
    dense[features] = state
    return dense


def logits(model: Broadcast, feature_indices: Column) -> Column:
    """Compute class logits from a column of feature indices using a broadcast classifier."""

    @F.arrow_udf("array<double>")
    def compute_logits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = to_dense_state(model)[:, :-1]
        for batch in batches:
            scores = kernel.logits(weights, batch)
            yield pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * len(LABELS), scores.ravel()
            )

    return compute_logits(feature_indices)
