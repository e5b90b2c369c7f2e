"""Convert labelled articles into training examples with a ``label`` and a ``split``."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillwire.functions.draws import SEED
from tillwire.functions.labels import CLEANED_SENTIMENTS, LABELS, sentiment_to_label
from tillwire.functions.text import CLEANED_FIELDS, concat_raw_text, training_text
from tillwire.operators import augmentation, sampling
from tillwire.operators.augmentation import EXAMPLE_ID, MINORITY_LABELS
from tillwire.operators.classes import MAX_IMBALANCE_RATIO
from tillwire.operators.frames import with_computed_once
from tillwire.operators.sampling import ClassCounts, DatasetSplits
from tillwire.sources.storage import materialize

log = logging.getLogger(__name__)

SHORT_TEXT_THRESHOLD = 10
VALIDATION_FRACTION = 0.2


@dataclass(frozen=True)
class AugmentationConfig:
    """Settings for minority class oversampling and the train/validation/test split.

    ``held_out`` is the fraction excluded from training, of which ``test_share`` goes to the test
    set. With ``train_only``, the data is split before augmentation. Otherwise near-duplicates of
    training rows leak into the held-out sets and inflate their scores.
    """

    factor: int = augmentation.GROWTH_FACTOR
    method: str = "swap"
    held_out: float = 0.25
    test_share: float = 0.3
    train_only: bool = False
    seed: int = SEED


def training_texts(labelled: DataFrame) -> DataFrame:
    """Return each article's ``training_text``, ``label`` and ``status`` (too_short, bad_label or kept)."""
    status = f"""CASE WHEN length(training_text) <= {SHORT_TEXT_THRESHOLD} THEN 'too_short'
                      WHEN label IS NULL THEN 'bad_label' ELSE 'kept' END AS status"""
    return (
        with_computed_once(labelled, "training_text", training_text())
        .withColumn("label", sentiment_to_label("stock_sentiment"))
        .selectExpr("article_id", "training_text", "label", status)
    )


def get_valid_examples(labelled: DataFrame) -> DataFrame:
    return training_texts(labelled).filter("status = 'kept'").drop("status")


def _oversample(
    examples: DataFrame, config: AugmentationConfig
) -> tuple[DataFrame, ClassCounts, ClassCounts]:
    """Return the augmented copies to add, and the label counts before and after oversampling."""
    plan = augmentation.plan_oversampling(examples, config.factor).collect()
    counts_before = {row.label: row.n for row in plan}
    sizes = [n for n in counts_before.values() if n]
    if sizes and max(sizes) > MAX_IMBALANCE_RATIO * min(sizes):
        log.warning("The classes are badly imbalanced: %s rows by label", counts_before)
    copies_needed = {
        row.label: row.needed for row in plan if row.label in MINORITY_LABELS
    }
    copies = augmentation.generate_augmented_copies(
        examples, copies_needed, config.method, config.seed
    )
    return copies, counts_before, {row.label: row.n + row.needed for row in plan}


def _split_examples(examples: DataFrame, config: AugmentationConfig) -> DatasetSplits:
    return sampling.stratified_split(
        examples,
        "label",
        LABELS,
        EXAMPLE_ID,
        config.held_out,
        config.test_share,
        config.seed,
    )


def build_augmented_splits(
    labelled: DataFrame, config: AugmentationConfig
) -> tuple[DatasetSplits, ClassCounts]:
    """Return the augmented splits and the label counts of the oversampling input.

    Original examples have ``copy`` set to 0.
    """
    originals = materialize(get_valid_examples(labelled)).selectExpr("*", "0L AS copy")
    if config.train_only:
        examples, sizes = _split_examples(originals, config)
        copies, counts_before, counts_after = _oversample(
            examples.filter("split = 'train'"), config
        )
        return (
            DatasetSplits(
                examples.unionByName(copies), {**sizes, "train": counts_after}
            ),
            counts_before,
        )
    copies, counts_before, _ = _oversample(originals, config)
    return (
        _split_examples(originals.unionByName(materialize(copies)), config),
        counts_before,
    )


def build_cleaned_splits(
    cleaned: DataFrame,
    validation_fraction: float = VALIDATION_FRACTION,
    seed: int = SEED,
) -> DatasetSplits:
    """Build ``text`` for cleaned articles with a known sentiment and split into train and validation."""
    texts = cleaned.select(
        "article_id", concat_raw_text(CLEANED_FIELDS).alias("text"), "sentiment"
    )
    return sampling.stratified_split(
        texts,
        "sentiment",
        CLEANED_SENTIMENTS,
        ["article_id"],
        validation_fraction,
        seed=seed,
    )
