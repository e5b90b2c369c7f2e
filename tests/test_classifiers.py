import json
from collections import Counter, defaultdict
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import (
    read_json_records,
    macro_f1,
    add_row_ids,
    read_table_rows,
    write_tables,
)
from tillwire.functions.labels import CLEANED_SENTIMENTS, SENTIMENTS
from tillwire.kernels import softmax
from tillwire.operators import epochs, training
from tillwire.operators.classifier import TextClassifier, TextEncoding
from tillwire.plans import classifiers, examples

SENTIMENT_KEYWORDS = {
    "Negative": ("slump", "shortfall", "underweight"),
    "Neutral": ("hover", "drift", "plateau"),
    "Positive": ("rebound", "recovery", "overweight"),
}
UNIFORM_CLASS_WEIGHTS = {0: 1, 1: 1, 2: 1}


def forbid_training(monkeypatch):
    monkeypatch.setattr(
        training, "train", lambda *_: pytest.fail("the saved model was not used")
    )


@pytest.mark.parametrize("gamma", [0.0, 2.0])
def test_loss_gradient_matches_finite_differences(gamma):
    logits = np.random.default_rng(0).normal(0, 2, (30, 3))
    labels = np.arange(30) % 3

    def compute_loss(z):
        p = np.exp(z[range(30), labels]) / np.exp(z).sum(axis=1)
        return -0.5 * (1 - p) ** gamma * np.log(p)

    numerical_gradient = [
        (compute_loss(logits + h) - compute_loss(logits - h)) / 2e-6
        for h in 1e-6 * np.eye(3)
    ]
    gradient = softmax.focal_loss_gradient(logits, labels, 0.5, gamma)
    assert gradient == pytest.approx(np.transpose(numerical_gradient), abs=1e-7)


def test_tied_metric_does_not_count_as_improvement():
    history = [{"val_accuracy": value} for value in (0.5, 0.7, 0.7, 0.6, 0.65)]
    assert training.epochs_since_best(history, epochs.STOP_ON_VAL_ACCURACY) == 3
    assert training.epochs_since_best(history, epochs.STOP_ON_VAL_LOSS) == 0


def test_sharded_training_is_independent_of_partitioning(spark, conf):
    df = spark.range(30_000).selectExpr(
        "id",
        "int(id % 3) AS label",
        "IF(id % 7 = 0, 'validation', 'train') AS split",
        "concat('clue', id % 300, ' noise', pmod(hash(id), 1000)) AS text",
    )
    settings = replace(classifiers.WHOLE_TEXT, max_epochs=2)
    first_model = training.train(
        df, F.col("text"), ["id"], UNIFORM_CLASS_WEIGHTS, settings
    )
    conf("spark.sql.shuffle.partitions", 3)
    conf("spark.sql.execution.arrow.maxRecordsPerBatch", 777)
    second_model = training.train(
        df.repartition(7), F.col("text"), ["id"], UNIFORM_CLASS_WEIGHTS, settings
    )
    assert (
        np.array_equal(first_model.state, second_model.state)
        and first_model.history == second_model.history
    )
    assert first_model.history[-1]["val_accuracy"] > 0.99


@pytest.mark.parametrize("n_rows", [200, 20_000])
def test_training_uses_configured_shard_count_for_any_input_size(
    spark, monkeypatch, n_rows
):
    df = spark.range(n_rows).selectExpr(
        "id", "int(id % 3) AS label", "'train' AS split", "'word' AS text"
    )
    original_learn_epoch = training._learn_epoch
    shard_sizes = []

    def record_shard_sizes(shards, *args):
        shard_sizes.extend(
            size for _, size in shards.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_learn_epoch(shards, *args)

    monkeypatch.setattr(training, "_learn_epoch", record_shard_sizes)
    training.train(
        df,
        F.col("text"),
        ["id"],
        UNIFORM_CLASS_WEIGHTS,
        replace(classifiers.WHOLE_TEXT, shards=5, max_epochs=1),
    )
    assert len(shard_sizes) == 5 and max(shard_sizes) < n_rows / 3
    with pytest.raises(ValueError, match="one task"):
        replace(classifiers.WHOLE_TEXT, shards=1)


def test_only_training_rows_affect_weights(spark):
    rows = [
        (0, "train", "down"),
        (2, "train", "up"),
        (1, "validation", "flat"),
        (1, "test", "even"),
    ]
    df = spark.createDataFrame(
        add_row_ids(rows), "id long, label int, split string, text string"
    )
    settings = replace(classifiers.WHOLE_TEXT, max_epochs=1)
    all_splits_model = training.train(
        df, F.col("text"), ["id"], UNIFORM_CLASS_WEIGHTS, settings
    )
    train_only_model = training.train(
        df.filter("split = 'train'"),
        F.col("text"),
        ["id"],
        UNIFORM_CLASS_WEIGHTS,
        settings,
    )
    assert len(all_splits_model.features) == 3 and np.array_equal(
        all_splits_model.state, train_only_model.state
    )


def test_weighted_classifier_saves_best_epoch_for_evaluation(
    spark, sample, tmp_path, monkeypatch
):
    rows = classifiers.train_weighted_classifier(spark, sample, tmp_path).collect()
    prepared_df = examples.prepare_weighted_examples(spark, sample).select(
        "article_id", "label", "split"
    )
    assert sorted(row[:3] for row in rows) == sorted(prepared_df.collect())
    assert all(row.prediction == np.argmax(row.logits) for row in rows)
    validation = [row for row in rows if row.split == "validation"]
    pairs = [(row.label, row.prediction) for row in validation]
    assert macro_f1(pairs) > 0.65

    losses = json.loads((tmp_path / "history.json").read_text())["val_loss"]
    loss = np.mean(
        [np.logaddexp.reduce(row.logits) - row.logits[row.label] for row in validation]
    )
    assert loss == pytest.approx(min(losses))
    assert len(losses) == min(10, np.argmin(losses) + 3)

    forbid_training(monkeypatch)
    confusion_cells = classifiers.evaluate_saved_classifier(
        spark, sample, tmp_path
    ).collect()
    support = Counter(row.label for row in validation)
    assert sorted(confusion_cells) == [
        (actual, predicted, pairs.count((i, j)), support[i])
        for i, actual in enumerate(CLEANED_SENTIMENTS)
        for j, predicted in enumerate(CLEANED_SENTIMENTS)
    ]
    (report,) = read_json_records(tmp_path / "validation_report")
    assert report["test_f1_macro"] == pytest.approx(macro_f1(pairs))


def test_evaluation_reproduces_split_used_in_training(
    spark, small_sample, tmp_path, monkeypatch
):
    predictions_df = classifiers.train_weighted_classifier(
        spark, small_sample, tmp_path, seed=7, validation_share=0.4, max_epochs=2
    )
    pair_counts = Counter(
        predictions_df.filter("split = 'validation'")["label", "prediction"].collect()
    )
    forbid_training(monkeypatch)
    confusion_df = classifiers.evaluate_saved_classifier(
        spark, small_sample, model_path=tmp_path / "model.parquet"
    )
    assert {
        tuple(map(CLEANED_SENTIMENTS.index, cell[:2])): cell.n
        for cell in confusion_df.collect()
        if cell.n
    } == pair_counts


def test_saved_classifier_is_reused_across_runs(spark, sample, tmp_path, monkeypatch):
    first_run_dir = tmp_path / "first"
    rows = classifiers.serve_classifier_from_path(
        spark, sample, first_run_dir
    ).collect()
    expected = [
        ("news_articles", row["article_id"], None)
        for row in read_table_rows(sample, "news_articles")
    ]
    for row in read_table_rows(sample, "labelled_news"):
        reviewed = (
            row["stock_sentiment"] if row["stock_sentiment"] in SENTIMENTS else None
        )
        expected.append(("labelled_news", row["article_id"], reviewed))
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert all(
        row.predicted_sentiment == SENTIMENTS[np.argmax(row.probabilities)]
        for row in rows
    )
    (report,) = read_json_records(first_run_dir / "labelled_news" / "report")
    f1 = macro_f1(
        [(row.reviewed, row.predicted_sentiment) for row in rows if row.reviewed]
    )
    assert report["test_f1_macro"] == pytest.approx(f1) and f1 > 0.65

    forbid_training(monkeypatch)
    input_paths = {"news_articles": f"{sample}/news_articles.parquet"}
    unlabelled = [row for row in rows if row.source == "news_articles"]
    rerun_df = classifiers.serve_classifier_from_path(
        spark, input_paths, model_path=first_run_dir, table="news_articles"
    )
    assert sorted(rerun_df.collect()) == sorted(unlabelled)
    predictions = classifiers.classify_new_articles(
        spark, input_paths, model_path=first_run_dir
    ).collect()
    assert sorted(predictions) == sorted(
        (row.article_id, *row[3:]) for row in unlabelled
    )
    with pytest.raises(FileNotFoundError, match="no completely saved classifier"):
        classifiers.serve_classifier_from_path(
            spark, sample, model_path=tmp_path / "nowhere"
        )


def test_augmented_classifier_reports_test_split_metrics(spark, sample, tmp_path):
    rows = classifiers.train_augmented_classifier(spark, sample, tmp_path).collect()
    prepared_df = examples.prepare_augmented_examples(spark, sample).drop(
        "training_text"
    )
    assert sorted(row[:4] for row in rows) == sorted(prepared_df.collect())
    pairs = defaultdict(list)
    for row in rows:
        pairs[row.split].append((row.label, row.prediction))
    assert macro_f1(pairs["validation"] + pairs["test"]) > 0.7

    history = json.loads((tmp_path / "history.json").read_text())
    assert max(history["val_accuracy"]) == pytest.approx(
        np.mean([a == b for a, b in pairs["validation"]])
    )
    assert len(history["loss"]) == min(8, np.argmax(history["val_accuracy"]) + 4)
    (report,) = read_json_records(tmp_path / "test_report")
    assert report["test_f1_macro"] == pytest.approx(macro_f1(pairs["test"]))
    assert (
        TextClassifier.load(spark, str(tmp_path / "model.parquet")).encoding.max_tokens
        == 128
    )


def test_balanced_csv_is_valid_training_input(spark, awkward, tmp_path):
    sampled_df = examples.balance_news(spark, awkward, tmp_path).filter(
        "position IS NOT NULL"
    )
    input_paths = {"cleaned_news": tmp_path / "balanced.csv"}
    predictions_df = classifiers.train_weighted_classifier(
        spark, input_paths, max_epochs=1
    )
    assert sorted(row[:2] for row in predictions_df.collect()) == sorted(
        sampled_df["article_id", "label"].collect()
    )


@pytest.mark.parametrize("kept_bytes", [0, 100, 512, -1])
def test_loading_truncated_model_file_returns_none(spark, tmp_path, kept_bytes):
    path = tmp_path / "model.parquet"
    TextClassifier(
        TextEncoding(), np.arange(50, dtype=np.int32), np.ones((50, 4))
    ).save(spark, str(path))
    assert TextClassifier.load(spark, str(path)).state.sum() == 200
    path.write_bytes(path.read_bytes()[:kept_bytes])
    assert TextClassifier.load(spark, str(path)) is None


def test_missing_input_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        classifiers.train_augmented_classifier(spark, tmp_path)


def test_training_resumes_from_latest_valid_checkpoint(
    spark, sample, tmp_path, monkeypatch
):
    uninterrupted = classifiers.train_with_checkpoints(spark, sample).collect()
    assert [row.epoch for row in uninterrupted] == list(range(1, 9))
    assert max(row.val_f1 or 0 for row in uninterrupted) > 0.7

    original_learn_epoch = training._learn_epoch
    started_epochs = []

    def interrupt_fifth_epoch_once(*args):
        started_epochs.append(args[-1])
        if started_epochs == [1, 2, 3, 4, 5]:
            raise KeyboardInterrupt
        return original_learn_epoch(*args)

    monkeypatch.setattr(training, "_learn_epoch", interrupt_fifth_epoch_once)
    with pytest.raises(KeyboardInterrupt):
        classifiers.train_with_checkpoints(spark, sample, tmp_path)
    # Deliberately truncate the fourth epoch's checkpoint.
    checkpoint_path = tmp_path / "checkpoint_even.parquet"
    checkpoint_path.write_bytes(checkpoint_path.read_bytes()[:20])
    assert (
        classifiers.train_with_checkpoints(spark, sample, tmp_path).collect()
        == uninterrupted
    )
    assert started_epochs[5] == 4
    assert len(list(tmp_path.glob("checkpoint*"))) == 2


def test_new_article_predictions_match_sentiment_keywords(spark, sample):
    rows_by_id = {
        row.article_id: row
        for row in classifiers.classify_new_articles(spark, sample).collect()
    }
    articles = read_table_rows(sample, "news_articles")
    probabilities_by_text = {}
    hits = defaultdict(list)
    assert len(rows_by_id) == len(articles)
    for article in articles:
        row = rows_by_id[article["article_id"]]
        text = " ".join(
            article[field] or "" for field in ("title", "description", "content")
        )
        assert min(row.probabilities) >= 0 and sum(row.probabilities) == pytest.approx(
            1
        )
        assert row.predicted_sentiment == SENTIMENTS[np.argmax(row.probabilities)]
        assert (
            probabilities_by_text.setdefault(text, row.probabilities)
            == row.probabilities
        )
        matched_labels = [
            label
            for label, keywords in SENTIMENT_KEYWORDS.items()
            if any(w in text.lower() for w in keywords)
        ]
        if len(matched_labels) == 1:
            hits[matched_labels[0]].append(row.predicted_sentiment == matched_labels[0])
    assert all(np.mean(hits[label]) > 0.6 for label in SENTIMENTS)


def test_news_workflow_skips_completed_steps(spark, sample, tmp_path, monkeypatch):
    report = classifiers.raw_news_to_classifier(spark, sample, tmp_path).collect()
    assert {row.entry: row.f1 for row in report}["macro avg"] > 0.5
    class_counts = dict(
        spark.read.parquet(str(tmp_path / "balanced"))
        .groupBy("stock_sentiment")
        .count()
        .collect()
    )
    assert class_counts["Neutral"] == max(
        class_counts["Negative"], class_counts["Positive"]
    )

    forbid_training(monkeypatch)
    files = sorted(tmp_path.rglob("*.parquet"))
    assert (
        classifiers.raw_news_to_classifier(spark, sample, tmp_path).collect() == report
    )
    assert sorted(tmp_path.rglob("*.parquet")) == files


def test_news_workflow_reruns_steps_with_changed_inputs(spark, tmp_path):
    def make_file_row(file_id: int) -> tuple:
        return file_id, "news.csv", "title\n" + "up\ndown\n" * 20

    def run_workflow(**tables: list[tuple]) -> dict:
        report_df = classifiers.raw_news_to_classifier(
            spark, write_tables(tmp_path / "in", **tables), tmp_path / "out"
        )
        return {
            row.entry: (row.support, row.f1)
            for row in report_df.collect()
            if row.entry in SENTIMENTS
        }

    terms = [("up", "positive", False, 0.9, None)]
    assert run_workflow(news_files=[make_file_row(1)], sentiment_terms=terms) == {
        "Neutral": (4, 1),
        "Positive": (4, 1),
    }
    assert run_workflow(news_files=[make_file_row(1), make_file_row(2)]) == {
        "Neutral": (8, 1),
        "Positive": (8, 1),
    }
    ingested_files = sorted((tmp_path / "out" / "numbered").iterdir())
    terms.append(("down", "negative", False, -0.9, None))
    assert run_workflow(sentiment_terms=terms) == {
        "Negative": (8, 1),
        "Positive": (8, 1),
    }
    assert sorted((tmp_path / "out" / "numbered").iterdir()) == ingested_files


@pytest.mark.parametrize(
    "job",
    [
        classifiers.train_weighted_classifier,
        partial(classifiers.train_with_checkpoints, max_epochs=2),
        classifiers.evaluate_saved_classifier,
        classifiers.train_augmented_classifier,
        classifiers.classify_new_articles,
        classifiers.raw_news_to_classifier,
    ],
)
def test_blank_and_edge_case_texts_produce_no_nulls(spark, awkward, job):
    rows = job(spark, awkward).collect()
    assert rows and not any(None in tuple(row) for row in rows)
