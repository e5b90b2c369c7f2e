"""End-to-end jobs that train, save, evaluate and apply sentiment classifiers."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwire.functions.draws import SEED
from tillwire.functions.labels import (
    CLEANED_SENTIMENTS,
    LABELS,
    SENTIMENTS,
    sentiment_to_label,
    label_to_sentiment,
)
from tillwire.functions.text import ARTICLE_FIELDS, concat_raw_text
from tillwire.kernels.softmax import Optimiser
from tillwire.operators import (
    epochs,
    evaluation,
    examples,
    ranking,
    sampling,
    sentiment,
    training,
)
from tillwire.operators.augmentation import EXAMPLE_ID, GROWTH_FACTOR
from tillwire.operators.classifier import TextClassifier, TextEncoding
from tillwire.operators.examples import VALIDATION_FRACTION, AugmentationConfig
from tillwire.operators.sampling import DatasetSplits
from tillwire.operators.training import TrainingSettings
from tillwire.plans.deliveries import ingest_news_files
from tillwire.sources.storage import is_file
from tillwire.sources.tables import (
    Inputs,
    read_table,
    read_text_table,
    repartition_for_compute,
    table_fingerprint,
)
from tillwire.sources.workspace import Workspace

MODEL = "model.parquet"

WHOLE_TEXT = TrainingSettings()
SHARDS = WHOLE_TEXT.shards
WEIGHTED = TrainingSettings(TextEncoding(max_tokens=64))
FOCAL = TrainingSettings(
    TextEncoding(max_tokens=128),
    Optimiser(focal_gamma=2.0),
    weight_classes=False,
    max_epochs=8,
    stopping=epochs.STOP_ON_VAL_ACCURACY,
)


def _load_saved_model(out: Workspace) -> TextClassifier | None:
    return TextClassifier.load(out.spark, out.path(MODEL))


def load_classifier(spark: SparkSession, model_path: str) -> TextClassifier:
    """Load a classifier from a model file or a training job's output directory."""
    path = (
        str(model_path) if is_file(spark, str(model_path)) else f"{model_path}/{MODEL}"
    )
    if model := TextClassifier.load(spark, path):
        return model
    raise FileNotFoundError(f"{model_path} holds no completely saved classifier")


def _save_and_reload(model: TextClassifier, out: Workspace) -> TextClassifier:
    """Save the model and its history, then reload it so predictions match those of later jobs."""
    model.save(out.spark, out.path(MODEL), overwrite=True)
    metrics = model.history[0] if model.history else ()
    out.report(
        "history",
        {
            name: [epoch_metrics[name] for epoch_metrics in model.history]
            for name in metrics
        },
    )
    return _load_saved_model(out)


def _write_classification_report(
    predictions_df: DataFrame, out: Workspace, name: str
) -> DataFrame:
    """Write the accuracy, macro F1 and classification report for the predictions as JSON."""
    return out.write_json(
        name,
        evaluation.build_classification_reports(
            evaluation.build_confusion_matrices(predictions_df, []), []
        ),
    )


def _load_cleaned_splits(
    spark: SparkSession, data: Inputs, origin: dict
) -> DatasetSplits:
    cleaned_df = read_text_table(spark, data, "cleaned_news")
    examples_df, split_sizes = examples.build_cleaned_splits(
        cleaned_df, origin["validation_share"], origin["seed"]
    )
    sizes_by_label = {
        split: dict(enumerate(map(counts.get, CLEANED_SENTIMENTS)))
        for split, counts in split_sizes.items()
    }
    return DatasetSplits(
        examples_df.withColumn(
            "label", sentiment_to_label("sentiment", CLEANED_SENTIMENTS)
        ),
        sizes_by_label,
    )


def _build_provenance(
    table: str, seed: int, validation_share: float = VALIDATION_FRACTION
) -> dict:
    return {"table": table, "seed": seed, "validation_share": validation_share}


def _train_text_classifier(
    splits: DatasetSplits, settings: TrainingSettings, out: Workspace, origin: dict
) -> TextClassifier:
    seeded_settings = replace(settings, seed=origin["seed"])
    model = training.train(
        splits.rows,
        F.col("text"),
        ["article_id"],
        splits.sizes["train"],
        seeded_settings,
    )
    return _save_and_reload(replace(model, origin=origin), out)


def train_weighted_classifier(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    max_epochs: int = WEIGHTED.max_epochs,
    validation_share: float = VALIDATION_FRACTION,
    shards: int = SHARDS,
    seed: int = SEED,
) -> DataFrame:
    """Train a class-weighted classifier on cleaned articles, stopping early on validation loss.

    Training runs in ``shards`` parallel tasks. Saves the best epoch's model and its split parameters as
    ``model.parquet`` and writes ``history.json``. Returns each article's split, with logits and a
    prediction from the reloaded model.
    """
    out = Workspace(spark, output_dir, "train_weighted_classifier")
    origin = _build_provenance("cleaned_news", seed, validation_share)
    splits = _load_cleaned_splits(spark, data, origin)
    model = _train_text_classifier(
        splits, replace(WEIGHTED, max_epochs=max_epochs, shards=shards), out, origin
    )
    predictions_df = model.predict(splits.rows, F.col("text"))
    return predictions_df.select("article_id", "label", "split", "logits", "prediction")


def evaluate_saved_classifier(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    model_path: str = "",
    shards: int = SHARDS,
    seed: int = SEED,
) -> DataFrame:
    """Return the confusion matrix of the class-weighted classifier on its validation split.

    Loads the model saved by ``train_weighted_classifier`` from ``model_path`` or the output directory,
    and rebuilds the split from its saved seed. If there is no ``model_path`` and no saved model, trains
    one with ``seed``. Writes ``confusion`` and ``validation_report`` (JSON).
    """
    out = Workspace(spark, output_dir, "evaluate_saved_classifier")
    model = load_classifier(spark, model_path) if model_path else _load_saved_model(out)
    origin = model.origin if model else _build_provenance("cleaned_news", seed)
    if origin.get("table") != "cleaned_news":
        raise ValueError(
            "The model was not trained on cleaned_news, so it has no validation rows there"
        )
    splits = _load_cleaned_splits(spark, data, origin)
    model = model or _train_text_classifier(
        splits, replace(WEIGHTED, shards=shards), out, origin
    )
    predictions_df = model.predict(
        splits.rows.filter("split = 'validation'"), F.col("text")
    )
    confusion_df = out.write_json(
        "confusion", evaluation.build_confusion_matrices(predictions_df, [])
    )
    out.write_json(
        "validation_report", evaluation.build_classification_reports(confusion_df, [])
    )
    return evaluation.confusion_cells(confusion_df, []).select(
        label_to_sentiment("label", CLEANED_SENTIMENTS).alias("actual"),
        label_to_sentiment("prediction", CLEANED_SENTIMENTS).alias("predicted"),
        "n",
        "support",
    )


def _prepare_augmented_splits(
    spark: SparkSession, data: Inputs, plan: AugmentationConfig, out: Workspace
) -> DatasetSplits:
    splits, original_counts = examples.build_augmented_splits(
        read_text_table(spark, data, "labelled_news"), plan
    )
    out.report("examples", {"before": original_counts, "splits": splits.sizes})
    return splits


def train_augmented_classifier(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    max_epochs: int = FOCAL.max_epochs,
    patience: int = FOCAL.stopping.patience,
    max_tokens: int = FOCAL.encoding.max_tokens,
    batch_size: int = FOCAL.optimiser.batch_size,
    learning_rate: float = FOCAL.optimiser.learning_rate,
    factor: int = GROWTH_FACTOR,
    train_only: bool = False,
    shards: int = SHARDS,
    seed: int = SEED,
) -> DataFrame:
    """Train on augmented examples with focal loss, keeping the epoch with the best validation accuracy.

    ``train_only`` augments only the training split, which avoids leakage into validation and test. Saves
    ``model.parquet`` and writes ``history.json`` and ``test_report`` (JSON). Returns a prediction for
    every example.
    """
    out = Workspace(spark, output_dir, "train_augmented_classifier")
    augmentation_config = AugmentationConfig(factor, train_only=train_only, seed=seed)
    examples_df, split_sizes = _prepare_augmented_splits(
        spark, data, augmentation_config, out
    )
    settings = replace(
        FOCAL,
        encoding=TextEncoding(max_tokens),
        optimiser=replace(
            FOCAL.optimiser, batch_size=batch_size, learning_rate=learning_rate
        ),
        shards=shards,
        max_epochs=max_epochs,
        stopping=FOCAL.stopping._replace(patience=patience),
        seed=seed,
    )
    text_col = F.col("training_text")
    model = _save_and_reload(
        training.train(
            examples_df, text_col, EXAMPLE_ID, split_sizes["train"], settings
        ),
        out,
    )
    _write_classification_report(
        model.predict(examples_df.filter("split = 'test'"), text_col),
        out,
        "test_report",
    )
    predictions_df = model.predict(examples_df, text_col)
    return predictions_df.selectExpr(
        "article_id", "copy > 0 AS augmented", "label", "split", "prediction"
    )


def _history_rows(
    spark: SparkSession, history: Sequence[dict], metrics: Sequence[str], n_epochs: int
) -> DataFrame:
    """Return one row per epoch up to ``n_epochs``, with null metrics for epochs that did not run."""
    metrics_by_epoch = {
        epoch_metrics["epoch"]: epoch_metrics for epoch_metrics in history
    }
    rows = [
        (epoch, *(metrics_by_epoch.get(epoch, {}).get(metric) for metric in metrics))
        for epoch in range(1, n_epochs + 1)
    ]
    return spark.createDataFrame(
        rows, ", ".join(["epoch int", *(f"{m} double" for m in metrics)])
    )


def train_with_checkpoints(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    max_epochs: int = FOCAL.max_epochs,
    shards: int = SHARDS,
    seed: int = SEED,
) -> DataFrame:
    """Train on augmented examples with a checkpoint per epoch, stopping early on macro F1.

    A rerun with the same output directory resumes from the newer of its two checkpoints. Saves the last
    epoch's model as ``model.parquet`` and writes ``test_report`` (JSON). Returns per-epoch validation metrics.
    """
    out = Workspace(spark, output_dir, "train_with_checkpoints")
    examples_df, split_sizes = _prepare_augmented_splits(
        spark, data, AugmentationConfig(seed=seed), out
    )
    settings = replace(
        FOCAL,
        shards=shards,
        max_epochs=max_epochs,
        stopping=epochs.STOP_ON_VAL_F1,
        keep_best=False,
        seed=seed,
    )
    text_col = F.col("training_text")
    model = _save_and_reload(
        training.train(
            examples_df, text_col, EXAMPLE_ID, split_sizes["train"], settings, out
        ),
        out,
    )
    _write_classification_report(
        model.predict(examples_df.filter("split = 'test'"), text_col),
        out,
        "test_report",
    )
    metrics = ("val_loss", "val_accuracy", "val_f1", "val_f1_weighted")
    return _history_rows(spark, model.history, metrics, max_epochs)


def _build_article_splits(labelled_df: DataFrame, seed: int) -> DatasetSplits:
    """Build stratified train and validation splits of full-text articles with a known sentiment."""
    texts_df = labelled_df.select(
        "article_id",
        concat_raw_text(ARTICLE_FIELDS).alias("text"),
        sentiment_to_label("stock_sentiment").alias("label"),
    )
    return sampling.stratified_split(
        texts_df, "label", LABELS, ["article_id"], VALIDATION_FRACTION, seed=seed
    )


def load_or_train_article_classifier(
    out: Workspace, data: Inputs, model_path: str, reuse: bool, shards: int, seed: int
) -> TextClassifier:
    """Load the classifier from ``model_path``, or from the workspace if ``reuse`` is set; otherwise train one."""
    if model_path:
        return load_classifier(out.spark, model_path)
    if reuse and (saved_model := _load_saved_model(out)):
        return saved_model
    splits = _build_article_splits(
        read_text_table(out.spark, data, "labelled_news"), seed
    )
    return _train_text_classifier(
        splits,
        replace(WHOLE_TEXT, shards=shards),
        out,
        _build_provenance("labelled_news", seed),
    )


def classify_articles(model: TextClassifier, articles: DataFrame) -> DataFrame:
    classified_df = model.classify(articles, concat_raw_text(ARTICLE_FIELDS))
    return classified_df.select("article_id", "probabilities", "predicted_sentiment")


def classify_new_articles(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    model_path: str = "",
    reuse_model: bool = False,
    shards: int = SHARDS,
    seed: int = SEED,
) -> DataFrame:
    """Train a classifier on the labelled articles and score all unlabelled news with it.

    Saves ``model.parquet`` and writes ``scored`` (Parquet). Training is skipped if ``model_path`` is set.
    """
    out = Workspace(spark, output_dir, "classify_new_articles")
    model = load_or_train_article_classifier(
        out, data, model_path, reuse_model, shards, seed
    )
    return out.write_table(
        "scored",
        classify_articles(model, read_text_table(spark, data, "news_articles")),
    )


def score_articles(
    out: Workspace, data: Inputs, table: str, model_path: str
) -> DataFrame:
    """Score one table of articles with the classifier at ``model_path``, leaving the model unchanged.

    Writes ``scored`` (Parquet). If the table has ground-truth labels, returns them as ``reviewed``
    and evaluates the predictions against them in ``confusion`` and ``report`` (JSON).
    """
    model = load_classifier(out.spark, model_path)
    articles_df = read_text_table(out.spark, data, table)
    has_labels = "stock_sentiment" in articles_df.columns
    reviewed_col = (
        label_to_sentiment(sentiment_to_label("stock_sentiment"))
        if has_labels
        else F.lit(None).cast("string")
    )
    classified_df = model.classify(
        articles_df, concat_raw_text(ARTICLE_FIELDS)
    ).withColumn("reviewed", reviewed_col)
    scored_df = out.write_table(
        "scored",
        classified_df["article_id", "reviewed", "probabilities", "predicted_sentiment"],
    )
    if has_labels:
        predictions_df = scored_df.select(
            sentiment_to_label("reviewed"), sentiment_to_label("predicted_sentiment")
        ).toDF("label", "prediction")
        confusion_df = out.write_json(
            "confusion",
            evaluation.build_confusion_matrices(predictions_df.dropna(), []),
        )
        out.write_json(
            "report", evaluation.build_classification_reports(confusion_df, [])
        )
    return scored_df.select(F.lit(table).alias("source"), "*")


def serve_classifier_from_path(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    model_path: str = "",
    table: str = "",
    shards: int = SHARDS,
    seed: int = SEED,
) -> DataFrame:
    """Evaluate a saved classifier on the labelled news, and score the unlabelled news with it.

    Without ``model_path``, the first run trains a model on full-text cleaned articles and saves it as
    ``model.parquet``. Each table (or only ``table``, if set) is scored separately and written to a
    subdirectory named after it; see ``score_articles``.
    """
    out = Workspace(spark, output_dir, "serve_classifier_from_path")
    if not model_path and not _load_saved_model(out):
        origin = _build_provenance("cleaned_news", seed)
        _train_text_classifier(
            _load_cleaned_splits(spark, data, origin),
            replace(WHOLE_TEXT, shards=shards),
            out,
            origin,
        )
    scored_dfs = (
        score_articles(
            Workspace(spark, out.path(name), "score_articles"),
            data,
            name,
            model_path or out.root,
        )
        for name in ([table] if table else ["labelled_news", "news_articles"])
    )
    return reduce(DataFrame.union, scored_dfs)


def _downsample_neutral(labelled_df: DataFrame, seed: int) -> DataFrame:
    """Downsample Neutral to at most the size of the largest other class."""
    class_counts = dict(labelled_df.groupBy("stock_sentiment").count().collect())
    n_neutral = class_counts.pop("Neutral", 0)
    target_counts = {
        "Neutral": min(n_neutral, max(class_counts.values(), default=n_neutral))
    }
    split_df, _ = sampling.downsample(
        labelled_df, "stock_sentiment", SENTIMENTS, ["article_id"], target_counts, seed
    )
    return split_df.filter("split = 'kept'").drop("split")


def raw_news_to_classifier(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    shards: int = SHARDS,
    seed: int = SEED,
) -> DataFrame:
    """Ingest raw news files, apply rule-based labels, balance classes, then train and evaluate a classifier.

    Each step persists its result in the output directory (``numbered``, ``labelled``, ``balanced``,
    ``model.parquet``). A rerun recomputes only the steps whose input files or settings have changed. Writes
    ``validation_report`` (JSON) and returns its rows, which measure agreement with the rule-based labels.
    """
    out = Workspace(spark, output_dir, "raw_news_to_classifier")
    files_fingerprint, terms_fingerprint = (
        table_fingerprint(spark, data, name)
        for name in ("news_files", "sentiment_terms")
    )

    def load_articles() -> DataFrame:
        valid_df = (
            ingest_news_files(spark, data, out.root)
            .filter("status = 'ok'")
            .drop("status")
        )
        numbered_df = ranking.with_global_row_number(valid_df, ["file_id", "record_no"])
        return numbered_df.withColumnRenamed("position", "article_id")

    def label_articles() -> DataFrame:
        lexicon = sentiment.Lexicon.from_table(
            read_table(spark, data, "sentiment_terms")
        )
        return sentiment.with_labels(
            repartition_for_compute(
                out.table_once("numbered", [files_fingerprint], load_articles)
            ),
            lexicon,
        )

    def balance_classes() -> DataFrame:
        return _downsample_neutral(
            out.table_once(
                "labelled", [files_fingerprint, terms_fingerprint], label_articles
            ),
            seed,
        )

    splits = _build_article_splits(
        out.table_once(
            "balanced", [files_fingerprint, terms_fingerprint, seed], balance_classes
        ),
        seed,
    )
    origin = {
        **_build_provenance("news_files", seed),
        "versions": [files_fingerprint, terms_fingerprint],
        "shards": shards,
    }
    model = _load_saved_model(out)
    if not model or model.origin != origin:
        model = _train_text_classifier(
            splits, replace(WHOLE_TEXT, shards=shards), out, origin
        )
    predictions_df = model.predict(
        splits.rows.filter("split = 'validation'"), F.col("text")
    )
    return evaluation.flatten_reports(
        _write_classification_report(predictions_df, out, "validation_report"), []
    )
