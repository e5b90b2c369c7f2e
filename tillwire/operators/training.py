"""Distributed training of the text classifier.

Examples are hash-partitioned into a fixed number of shards, regardless of dataset size. In each epoch
every shard trains from the current model, and Spark averages each feature's state over the shards
that saw it (iterative parameter mixing; McDonald, Hall and Mann 2010). Shard assignment and ordering
are deterministic given the examples, so the model is reproducible across clusters and restarts.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwire.functions import labels
from tillwire.functions.draws import SEED, random_int64
from tillwire.functions.labels import LABELS
from tillwire.kernels import softmax
from tillwire.kernels.softmax import Optimiser
from tillwire.operators import classifier, epochs
from tillwire.operators.classes import balanced_weights
from tillwire.operators.classifier import STATE_COLUMNS, TextClassifier, TextEncoding
from tillwire.operators.epochs import StoppingRule
from tillwire.operators.frames import cached
from tillwire.sources.workspace import Workspace

log = logging.getLogger(__name__)

CHECKPOINT_SLOTS = ("checkpoint_even.parquet", "checkpoint_odd.parquet")


_STEPS_PER_PORTION = 128


@dataclass(frozen=True)
class TrainingSettings:
    """Training configuration. ``keep_best`` returns the best epoch by the ``stopping`` rule, not the last.

    ``shards`` is the number of parallel training tasks. A task can handle a shard of any size, so
    raise it only for speed, to about the core count: averaging more shards dilutes each one's updates.
    """

    encoding: TextEncoding = TextEncoding()
    optimiser: Optimiser = Optimiser()
    weight_classes: bool = True
    shards: int = 4
    max_epochs: int = 10
    stopping: StoppingRule = epochs.STOP_ON_VAL_LOSS
    keep_best: bool = True
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.shards < 2:
            raise ValueError(
                "With fewer than 2 shards, all examples would pass through one task"
            )


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``size`` so that training steps do not depend on Spark's batching."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        pending = [rows[start : start + size] for start in range(0, len(rows), size)]
        yield from pending[:-1]
        del pending[:-1]
    yield from pending


def _learn_epoch(
    shards: DataFrame,
    model: Broadcast,
    class_weights: np.ndarray,
    settings: TrainingSettings,
    epoch: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Train one epoch and return the features seen, their new state, and running confusion and loss stats."""
    optimiser = settings.optimiser

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = classifier.to_dense_state(model)
        seen = np.zeros(len(state), bool)
        stats = np.zeros((len(LABELS), len(STATE_COLUMNS)))
        for batch in _rebatch(batches, _STEPS_PER_PORTION * optimiser.batch_size):
            y_true = batch["label"].to_numpy()
            scores = softmax.train_epoch(
                state, batch["bag"], y_true, class_weights, optimiser
            )
            stats += softmax.compute_confusion_and_loss(scores, y_true, optimiser)
            seen[batch["bag"].flatten().to_numpy()] = True
        # The stats have as many columns as the state, so emit them as rows with negative feature IDs.
        features = np.append(np.arange(-len(stats), 0), np.flatnonzero(seen)).astype(
            np.int32
        )
        # Round to multiples of 2^-20 so that sums are exact and the average is independent of shard order.
        values = np.ldexp(np.rint(np.ldexp(np.vstack([stats, state[seen]]), 20)), -20)
        yield pa.record_batch(
            {"feature": features, **dict(zip(STATE_COLUMNS, values.T))}
        )

    shuffled = shards.sortWithinPartitions(
        F.xxhash64("lot", F.lit(epoch)), "lot"
    ).select("label", "bag")
    shard_states = shuffled.mapInArrow(train_shard, classifier.STATE_SCHEMA)
    means = [F.expr(f"avg({name}) AS {name}") for name in STATE_COLUMNS]
    # The driver collects one row per hashed feature, regardless of the number of examples.
    features, values = classifier.extract_features_and_state(
        shard_states.groupBy("feature").agg(*means).toArrow()
    )
    return features[features >= 0], values[features >= 0], values[features < 0]


def _compute_validation_stats(
    examples: DataFrame, model: Broadcast, optimiser: Optimiser
) -> np.ndarray:
    scored = examples.withColumn("logits", classifier.logits(model, F.col("bag")))
    loss = F.sum(
        labels.focal_loss(
            labels.cross_entropy(), optimiser.focal_alpha, optimiser.focal_gamma
        )
    )
    confusion_df = scored.groupBy("label", labels.predicted_label()).agg(
        F.count("*"), loss
    )
    stats = np.zeros((len(LABELS), len(LABELS) + 1))
    for label, prediction, count, total_loss in confusion_df.collect():
        stats[label, [prediction, -1]] += count, total_loss
    return stats


def _compute_metrics(stats: np.ndarray, prefix: str = "") -> dict[str, float]:
    """Return mean loss, accuracy, and macro and weighted F1, or an empty dict if there are no examples."""
    confusion, losses = stats[:, :-1], stats[:, -1]
    if not confusion.any():
        return {}
    support = confusion.sum(axis=1)
    f1_denominator = confusion.sum(axis=0) + confusion.sum(axis=1)
    f1 = (
        2
        * confusion.diagonal()[f1_denominator > 0]
        / f1_denominator[f1_denominator > 0]
    )
    metrics = {
        "loss": round(losses.sum() / confusion.sum(), 10),
        "accuracy": confusion.trace() / confusion.sum(),
        "f1": f1.mean(),
        "f1_weighted": np.average(f1, weights=support[f1_denominator > 0]),
    }
    return {prefix + name: float(value) for name, value in metrics.items()}


def epochs_since_best(history: Sequence[dict], rule: StoppingRule) -> int:
    """Return the number of epochs since the metric last improved, or 0 if it was never recorded."""
    scores = [
        rule.sign * metrics[rule.metric]
        for metrics in history
        if rule.metric in metrics
    ]
    return len(scores) - 1 - scores.index(max(scores)) if scores else 0


def _fingerprint(shards: DataFrame, settings: TrainingSettings) -> str:
    """Fingerprint the data and settings that determine an epoch's result, excluding stopping criteria."""
    (checksum,) = shards.selectExpr("bit_xor(xxhash64(*))").collect()[0]
    hyperparameters = (
        settings.encoding,
        settings.optimiser,
        settings.weight_classes,
        settings.seed,
    )
    return f"{checksum} {hyperparameters}"


def _load_latest_checkpoint(
    checkpoints: Workspace, initial_model: TextClassifier
) -> TextClassifier:
    saved_models = (
        TextClassifier.load(checkpoints.spark, checkpoints.path(slot))
        for slot in CHECKPOINT_SLOTS
    )
    compatible = [
        model
        for model in saved_models
        if model and model.fingerprint == initial_model.fingerprint
    ]
    return max(compatible, key=lambda model: len(model.history), default=initial_model)


def _run_epochs(
    shards: DataFrame,
    model: TextClassifier,
    class_weights: np.ndarray,
    settings: TrainingSettings,
    checkpoints: Workspace | None,
) -> TextClassifier:
    spark = shards.sparkSession
    rule = settings.stopping
    optimiser = settings.optimiser
    train_df = shards.filter("split = 'train'")
    val_df = shards.filter("split = 'validation'")
    best_model = model
    broadcast_model = model.broadcast(spark)
    for epoch in range(len(model.history) + 1, settings.max_epochs + 1):
        if epochs_since_best(model.history, rule) >= rule.patience:
            break
        features, state, train_stats = _learn_epoch(
            train_df, broadcast_model, class_weights, settings, epoch
        )
        model = replace(model, features=features, state=state)
        broadcast_model.destroy()
        broadcast_model = model.broadcast(spark)
        val_stats = _compute_validation_stats(val_df, broadcast_model, optimiser)
        metrics = {
            "epoch": epoch,
            **_compute_metrics(train_stats),
            **_compute_metrics(val_stats, "val_"),
        }
        model = replace(model, history=(*model.history, metrics))
        log.info("Trained %s", metrics)
        if checkpoints:
            model.save(
                spark, checkpoints.path(CHECKPOINT_SLOTS[epoch % 2]), overwrite=True
            )
        if not settings.keep_best or epochs_since_best(model.history, rule) == 0:
            best_model = model
    broadcast_model.destroy()
    return replace(best_model, history=model.history)


def train(
    examples: DataFrame,
    text: Column,
    ids: Sequence[str],
    counts: Mapping[int, int],
    settings: TrainingSettings,
    checkpoints: Workspace | None = None,
) -> TextClassifier:
    """Train a classifier for ``label`` on the train ``split``, with early stopping on validation.

    ``counts`` holds the train split's row count per label. With ``checkpoints``, epochs are saved to
    two alternating slots, and a run with the same examples and settings resumes from the latest one.
    """
    if checkpoints and settings.keep_best:
        raise ValueError("Two checkpoints cannot be relied on to hold the best epoch")
    weights = (
        balanced_weights({label: n for label, n in counts.items() if n})
        if settings.weight_classes
        else {}
    )
    class_weights = np.array([weights.get(label, 1.0) for label in LABELS])

    shard_key = random_int64(settings.seed, "shard", *ids)
    encoded = examples.filter("split IN ('train', 'validation')").select(
        F.pmod(shard_key, F.lit(settings.shards)).cast("int").alias("shard"),
        shard_key.alias("lot"),
        "label",
        "split",
        settings.encoding.bag(text).alias("bag"),
    )
    with cached(encoded.repartitionById(settings.shards, "shard")) as shards:
        model = TextClassifier(settings.encoding)
        if checkpoints:
            initial_model = replace(model, fingerprint=_fingerprint(shards, settings))
            model = _load_latest_checkpoint(checkpoints, initial_model)
        return _run_epochs(shards, model, class_weights, settings, checkpoints)
