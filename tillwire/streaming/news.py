"""Incremental jobs for incoming news articles."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwire.functions.dates import parse_date, quarter_number
from tillwire.functions.draws import SEED
from tillwire.functions.labels import CLEANED_SENTIMENTS, sentiment_to_label
from tillwire.operators import sentiment
from tillwire.plans.classifiers import (
    SHARDS,
    load_or_train_article_classifier,
    classify_articles,
)
from tillwire.sources.tables import Inputs, read_stream, read_table
from tillwire.sources.workspace import Workspace
from tillwire.streaming.sinks import append_stream, upsert_stream


def stream_label_news(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    files_per_batch: int = 0,
) -> DataFrame:
    """Apply rule-based labels to articles as they arrive, and append them to ``labelled``."""
    workspace = Workspace(spark, output_dir, "stream_label_news")
    lexicon = sentiment.Lexicon.from_table(read_table(spark, data, "sentiment_terms"))

    def label_articles(df: DataFrame) -> DataFrame:
        return sentiment.with_labels(df, lexicon).select(
            "article_id", *sentiment.LABEL_COLUMNS
        )

    articles_df = read_stream(spark, data, "news_articles", files_per_batch)
    return append_stream(articles_df, workspace, "labelled", label_articles)


def stream_daily_sentiment(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    files_per_batch: int = 0,
) -> DataFrame:
    """Count labelled articles by publication date and sentiment, and upsert the counts into ``days``.

    The date is parsed from the start of ``published_at``. Articles without a valid date are dropped.
    """
    workspace = Workspace(spark, output_dir, "stream_daily_sentiment")
    count_exprs = [
        f"count_if(label = {label}) AS {name}"
        for label, name in enumerate(CLEANED_SENTIMENTS)
    ]
    daily_counts_df = (
        read_stream(spark, data, "labelled_news", files_per_batch)
        .select(
            parse_date(F.substring("published_at", 1, 10)).alias("day"),
            sentiment_to_label("stock_sentiment").alias("label"),
        )
        .filter("day IS NOT NULL")
        .groupBy("day")
        .agg(*map(F.expr, count_exprs), F.expr("count_if(label IS NULL) AS other"))
    )
    return upsert_stream(
        daily_counts_df, workspace, "days", ["day"], quarter_number("day")
    )


def stream_classify_articles(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    files_per_batch: int = 0,
    model_path: str = "",
    shards: int = SHARDS,
    seed: int = SEED,
) -> DataFrame:
    """Score articles as they arrive, and append them to ``scored``.

    Without ``model_path``, the first run trains and saves ``model.parquet``; later runs load it.
    """
    workspace = Workspace(spark, output_dir, "stream_classify_articles")
    model = load_or_train_article_classifier(
        workspace, data, model_path, reuse=True, shards=shards, seed=seed
    )
    articles_df = read_stream(spark, data, "news_articles", files_per_batch)
    return append_stream(
        articles_df, workspace, "scored", partial(classify_articles, model)
    )
