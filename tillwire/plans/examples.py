"""Jobs that inspect, balance, augment, split and encode training examples.

All random choices are determined by ``seed`` and the article ids, regardless of row order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwire.functions.draws import SEED
from tillwire.functions.labels import CLEANED_SENTIMENTS, SENTIMENTS
from tillwire.functions.text import CLEANED_FIELDS, concat_raw_text, training_text
from tillwire.operators import augmentation, classes, examples, sampling, subwords
from tillwire.operators.examples import VALIDATION_FRACTION, AugmentationConfig
from tillwire.operators.frames import with_join_hint
from tillwire.sources.storage import materialize
from tillwire.sources.tables import Inputs, read_table, read_text_table
from tillwire.sources.workspace import Workspace

ARTICLE = ("article_id",)

_EXAMPLE_COLUMNS = (
    "article_id",
    "copy > 0 AS augmented",
    "label",
    "training_text",
    "split",
)


def _texts(spark: SparkSession, data: Inputs) -> DataFrame:
    articles_df = read_text_table(spark, data, "labelled_news")
    return articles_df.select("article_id", training_text().alias("training_text"))


def training_texts(spark: SparkSession, data: Inputs) -> DataFrame:
    """Build each labelled article's training text and label, with a status giving any exclusion reason.

    The text is the title, the description and the first 150 words of content. Texts of ten characters
    or fewer and unknown labels are excluded from training.
    """
    return examples.training_texts(read_text_table(spark, data, "labelled_news"))


def class_balance_report(spark: SparkSession, data: Inputs) -> DataFrame:
    """Report the label distribution, including unrecognised spellings, and flag class imbalance.

    The classes are ``imbalanced`` if the largest of the three has over five times the rows of the
    smallest.
    """
    labelled_df = read_table(spark, data, "labelled_news")
    return classes.class_balance(labelled_df, "stock_sentiment", SENTIMENTS)


def label_codes_and_weights(
    spark: SparkSession, data: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Encode the observed sentiments as integer labels and add each article's class weight.

    Writes ``label_mapping`` (JSON).
    """
    out = Workspace(spark, output_dir, "label_codes_and_weights")
    cleaned_df = read_table(spark, data, "cleaned_news").select(
        "article_id", "sentiment"
    )
    mapping_df = out.write_json(
        "label_mapping", classes.label_table(cleaned_df, "sentiment")
    )
    encoded_df = cleaned_df.join(with_join_hint(mapping_df), "sentiment")
    return encoded_df.select("article_id", "sentiment", "label", "class_weight")


def augmentation_plan(
    spark: SparkSession, data: Inputs, *, factor: int = augmentation.GROWTH_FACTOR
) -> DataFrame:
    """Compute how many augmented examples each minority class needs.

    The target for Negative and Positive is ``factor`` times their size, capped at half the size of the
    largest class.
    """
    valid_df = examples.get_valid_examples(
        read_text_table(spark, data, "labelled_news")
    )
    return augmentation.plan_oversampling(valid_df, factor)


def shuffle_examples(
    spark: SparkSession, data: Inputs, *, seed: int = SEED
) -> DataFrame:
    """Shuffle all cleaned articles deterministically and assign consecutive positions.

    Reading by ``position`` makes the training order independent of the ingestion order.
    """
    cleaned_df = read_table(spark, data, "cleaned_news").select(
        "article_id", "sentiment"
    )
    return sampling.shuffle(cleaned_df, ARTICLE, seed)


def balance_news(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    n_neutral: int = 80,
    seed: int = SEED,
) -> DataFrame:
    """Downsample neutral articles to ``n_neutral``, keep all negative and positive ones, and shuffle.

    Fails if there are too few neutral articles. Unsampled articles are returned with a null position.
    Writes ``balanced.csv`` and reports counts, labels and weights in ``classes.json``.
    """
    out = Workspace(spark, output_dir, "balance_news")
    cleaned_df = read_table(spark, data, "cleaned_news")
    split_df, split_sizes = sampling.downsample(
        cleaned_df,
        "sentiment",
        CLEANED_SENTIMENTS,
        ARTICLE,
        {"neutral": n_neutral},
        seed,
    )
    class_counts = split_sizes["kept"]
    label_codes = classes.label_codes(class_counts)
    class_weights = classes.balanced_weights(class_counts)
    out.report(
        "classes",
        {"counts": class_counts, "labels": label_codes, "class_weights": class_weights},
    )

    split_df = split_df.withColumn(
        "label", classes.map_values("sentiment", label_codes, "int")
    )
    balanced_df = split_df.filter("split = 'kept'").drop("split")
    out.write_spreadsheet_csv(
        "balanced.csv", balanced_df.orderBy(sampling.ticket(ARTICLE, seed))
    )
    weight_col = classes.map_values("sentiment", class_weights, "double").alias(
        "class_weight"
    )
    return (
        sampling.shuffle(balanced_df, ARTICLE, seed)
        .unionByName(split_df.filter("split = 'dropped'"), allowMissingColumns=True)
        .select("article_id", "sentiment", "label", weight_col, "position")
    )


def prepare_weighted_examples(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    validation_share: float = VALIDATION_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Build stratified splits of cleaned articles, with class weights computed from the training split.

    Writes ``examples`` (Parquet, partitioned by split) and reports labels and sizes in ``summary.json``.
    """
    out = Workspace(spark, output_dir, "prepare_weighted_examples")
    splits = examples.build_cleaned_splits(
        read_table(spark, data, "cleaned_news"), validation_share, seed
    )
    label_codes = classes.label_codes(splits.totals)
    class_weights = classes.balanced_weights(splits.sizes["train"])
    out.report(
        "summary",
        {"labels": label_codes, "class_weights": class_weights, "splits": splits.sizes},
    )
    examples_df = splits.rows.select(
        "article_id",
        "text",
        classes.map_values("sentiment", label_codes, "int").alias("label"),
        "split",
        classes.map_values("sentiment", class_weights, "double").alias("class_weight"),
    )
    return out.write_table("examples", examples_df, partition_by=["split"])


def prepare_augmented_examples(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    factor: int = augmentation.GROWTH_FACTOR,
    method: str = "swap",
    seed: int = SEED,
) -> DataFrame:
    """Oversample the minority classes with augmented examples, then split all rows 75 / 17.5 / 7.5.

    ``method`` is swap, insert or none. Augmented examples can leak into validation and test;
    ``split_then_augment`` avoids that. Writes ``examples`` (Parquet, partitioned by split) and reports
    the sizes in ``summary.json``.
    """
    out = Workspace(spark, output_dir, "prepare_augmented_examples")
    augmentation_config = AugmentationConfig(factor, method, seed=seed)
    splits, original_counts = examples.build_augmented_splits(
        read_text_table(spark, data, "labelled_news"), augmentation_config
    )
    out.report(
        "summary",
        {"before": original_counts, "after": splits.totals, "splits": splits.sizes},
    )
    examples_df = splits.rows.selectExpr(*_EXAMPLE_COLUMNS)
    return out.write_table("examples", examples_df, partition_by=["split"])


def split_then_augment(
    spark: SparkSession,
    data: Inputs,
    *,
    factor: int = augmentation.GROWTH_FACTOR,
    method: str = "swap",
    seed: int = SEED,
) -> DataFrame:
    """Split into train, validation and test, then augment only the training split to avoid leakage."""
    augmentation_config = AugmentationConfig(factor, method, train_only=True, seed=seed)
    splits, _ = examples.build_augmented_splits(
        read_text_table(spark, data, "labelled_news"), augmentation_config
    )
    return splits.rows.selectExpr(*_EXAMPLE_COLUMNS)


def swap_words(spark: SparkSession, data: Inputs, *, seed: int = SEED) -> DataFrame:
    """Augment each training text by swapping up to two random words with their right neighbours.

    Also returns the sampled ``positions``, so that every change can be traced.
    """
    return augmentation.swap_words(_texts(spark, data), ARTICLE, seed)


def insert_finance_term(
    spark: SparkSession, data: Inputs, *, seed: int = SEED
) -> DataFrame:
    """Augment each training text by inserting one random finance term at a random position.

    Also returns the sampled ``term`` and ``gap``. Texts of three words or fewer are skipped.
    """
    return augmentation.insert_term(_texts(spark, data), ARTICLE, seed=seed)


def encode_subwords(
    spark: SparkSession, data: Inputs, *, max_length: int = 128
) -> DataFrame:
    """Encode each training text as a sequence of subword token ids for an external trainer.

    ``input_ids`` holds at most ``max_length`` ids, including special tokens. ``n_pieces`` is the token
    count of the full text, which shows how much is lost to truncation.
    """
    vocab_df = read_table(spark, data, "subword_vocab")
    encoded_df = subwords.encode(
        _texts(spark, data), F.col("training_text"), vocab_df, max_length
    )
    return encoded_df.drop("training_text")


def pad_and_mask(
    spark: SparkSession, data: Inputs, *, max_length: int = 64
) -> DataFrame:
    """Encode the cleaned articles, as a single split, into padded token id arrays with attention masks.

    Arrays are padded to the longest sequence, capped at ``max_length``. The mask is 0 on padding.
    """
    cleaned_df = read_text_table(spark, data, "cleaned_news")
    vocab_df = read_table(spark, data, "subword_vocab")
    encoded_df = subwords.encode(
        cleaned_df, concat_raw_text(CLEANED_FIELDS), vocab_df, max_length
    )
    materialized_df = materialize(encoded_df.select("article_id", "input_ids"))
    return subwords.pad_and_mask(
        materialized_df.withColumn("split", F.lit("all"))
    ).drop("split")


def export_encoded_splits(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    max_length: int = 128,
    seed: int = SEED,
) -> DataFrame:
    """Export the augmented examples for transformer training: tokenized, padded per split and masked.

    Writes ``encoded`` (Parquet, partitioned by split).
    """
    out = Workspace(spark, output_dir, "export_encoded_splits")
    labelled_df = read_text_table(spark, data, "labelled_news")
    vocab_df = read_table(spark, data, "subword_vocab")
    splits, _ = examples.build_augmented_splits(
        labelled_df, AugmentationConfig(seed=seed)
    )
    examples_df = splits.rows.selectExpr(*_EXAMPLE_COLUMNS)
    encoded_df = subwords.encode(
        examples_df, F.col("training_text"), vocab_df, max_length
    )
    padded_df = subwords.pad_and_mask(
        materialize(encoded_df.drop("training_text", "n_pieces"))
    )
    return out.write_table("encoded", padded_df, partition_by=["split"])
