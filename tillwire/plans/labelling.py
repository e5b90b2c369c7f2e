"""Jobs that assign rule-based sentiment labels to market news and analyse the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwire.functions.labels import sentiment_to_label, label_to_sentiment
from tillwire.functions.numeric import denoised
from tillwire.functions.text import concat_trimmed_text, preview, strip
from tillwire.operators import evaluation, ranking, sentiment
from tillwire.operators.sentiment import HIGH_CONFIDENCE_THRESHOLD, VOTES, Lexicon
from tillwire.sources.tables import Inputs, read_table, read_text_table
from tillwire.sources.workspace import Workspace


def _load_lexicon(spark: SparkSession, data: Inputs) -> Lexicon:
    return Lexicon.from_table(read_table(spark, data, "sentiment_terms"))


def _label_articles(spark: SparkSession, data: Inputs) -> DataFrame:
    return sentiment.with_labels(
        read_text_table(spark, data, "news_articles"), _load_lexicon(spark, data)
    )


def _summarise_labels(labelled: DataFrame) -> DataFrame:
    """Return summary statistics for each label, plus an overall ``All`` row.

    The rollup rows (at most four) are collected into an array to attach the total count to each.
    """
    label_stats = labelled.rollup("stock_sentiment").agg(
        F.expr("count(*) AS n"),
        F.expr("avg(confidence_score) AS mean_confidence"),
        F.expr("avg(polarity_score) AS mean_polarity"),
        F.expr(
            f"count_if(confidence_score >= {HIGH_CONFIDENCE_THRESHOLD}) AS n_confident"
        ),
    )
    return (
        label_stats.selectExpr("collect_list(struct(*)) AS groups", "max(n) AS total")
        .selectExpr("inline(groups)", "total")
        .select(
            F.expr("coalesce(stock_sentiment, 'All') AS stock_sentiment"),
            "n",
            F.expr("100 * n / total AS percent"),
            denoised("mean_confidence"),
            denoised("mean_polarity"),
            "n_confident",
        )
    )


def label_news(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    *,
    builtin_terms: bool = False,
) -> DataFrame:
    """Label every article Positive, Negative or Neutral, with confidence and polarity scores.

    Uses the ``sentiment_terms`` table, or the built-in lexicon if ``builtin_terms`` is set. Writes
    ``labelled`` (Parquet), ``labelled.csv`` and ``summary.json`` (label counts and mean scores).
    """
    out = Workspace(spark, output_dir, "label_news")
    lexicon = Lexicon.builtin() if builtin_terms else _load_lexicon(spark, data)
    articles = read_text_table(spark, data, "news_articles", warn=True)
    labelled = out.write_table("labelled", sentiment.with_labels(articles, lexicon))
    out.write_csv("labelled.csv", labelled)
    out.report(
        "summary",
        [row.asDict() for row in sorted(_summarise_labels(labelled).collect())],
    )
    return labelled


def builtin_rule_labels(spark: SparkSession, data: Inputs) -> DataFrame:
    """Label every article using the built-in lexicon; no ``sentiment_terms`` table is required."""
    labelled = sentiment.with_labels(
        read_text_table(spark, data, "news_articles"), Lexicon.builtin()
    )
    return labelled.select("article_id", *sentiment.LABEL_COLUMNS)


def combine_article_text(spark: SparkSession, data: Inputs) -> DataFrame:
    """Concatenate each article's text fields and add title and description previews.

    Only leading and trailing whitespace is stripped. Title and description previews are truncated
    to 50 and 100 code points respectively.
    """
    description_preview = F.when(
        strip("description") != "", preview("description", 100)
    )
    return read_table(spark, data, "news_articles").select(
        "article_id",
        concat_trimmed_text().alias("combined_text"),
        F.length(concat_trimmed_text()).alias("n_chars"),
        preview("title", 50).alias("title_preview"),
        description_preview.alias("description_preview"),
    )


def builtin_keyword_scores(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count the built-in positive, negative, neutral and strong keywords in every article.

    Each keyword counts once and matches as a substring, even inside a longer word or keyword.
    """
    articles = sentiment.with_text(read_text_table(spark, data, "news_articles"))
    counts = sentiment.with_keyword_counts(articles, Lexicon.builtin())
    return counts.select("article_id", *VOTES, "strong")


def article_polarity(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute each article's polarity from the lexicon, accounting for intensifiers and negation.

    Polarity ranges from -1 to 1. It is the mean over the ``n_scored`` words that have a polarity
    score, or 0 if there are none.
    """
    articles = sentiment.with_text(read_text_table(spark, data, "news_articles"))
    scored = sentiment.with_polarity(articles, _load_lexicon(spark, data))
    return scored.select("article_id", "n_words", "n_scored", "polarity")


def label_distribution(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return the count, percentage and mean scores for each rule-based label and overall (``All``).

    ``n_confident`` counts articles with a confidence score of at least 0.7.
    """
    return _summarise_labels(_label_articles(spark, data))


def confidence_histogram(
    spark: SparkSession, data: Inputs, *, bins: int = 10
) -> DataFrame:
    """Compute a histogram of label confidence scores with equal-width bins."""
    return sentiment.confidence_histogram(_label_articles(spark, data), bins)


def high_confidence_articles(
    spark: SparkSession, data: Inputs, *, threshold: float = HIGH_CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Return articles with label confidence of at least ``threshold``, numbered by ``article_id``.

    These labels can be reviewed quickly or accepted without manual review.
    """
    output_cols = ("stock_sentiment", "confidence_score", "title_preview")
    high_confidence = (
        _label_articles(spark, data)
        .filter(F.col("confidence_score") >= threshold)
        .withColumn("title_preview", preview("title", 50))
        .select("article_id", *output_cols)
    )
    ranked = ranking.with_global_row_number(high_confidence, ["article_id"])
    return ranked.select("article_id", "position", *output_cols)


def label_scatter_points(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return scatter plot data for confidence versus arrival order and confidence versus polarity."""
    points = _label_articles(spark, data).select("article_id", *sentiment.LABEL_COLUMNS)
    return ranking.with_global_row_number(points, ["article_id"])


def keyword_coverage(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count the articles each keyword matches, and those where it only matches inside a longer word.

    A high ``n_inside_only`` indicates mostly false positives, such as "gain" matching "again".
    """
    articles = read_text_table(spark, data, "news_articles")
    return sentiment.keyword_coverage(articles, _load_lexicon(spark, data))


def rule_label_agreement(spark: SparkSession, data: Inputs) -> DataFrame:
    """Build a confusion matrix of rule-based labels against manually reviewed labels.

    ``share`` is the cell count divided by its reviewed label's total, so the diagonal is per-class recall.
    """
    articles = read_text_table(spark, data, "labelled_news")
    ground_truth = articles.withColumn(
        "label", sentiment_to_label("stock_sentiment")
    ).drop("stock_sentiment")
    predictions = sentiment.with_labels(
        ground_truth.filter("label IS NOT NULL"), _load_lexicon(spark, data)
    )
    matrix = evaluation.build_confusion_matrices(
        predictions.withColumn("prediction", sentiment_to_label("stock_sentiment")), []
    )
    return evaluation.confusion_cells(matrix, []).select(
        label_to_sentiment("label").alias("reviewed"),
        label_to_sentiment("prediction").alias("rule_label"),
        "n",
        F.expr("n / greatest(support, 1) AS share"),
    )


def approx_polarity_quantiles(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute approximate polarity quartiles per label, as an alternative to plotting every article."""
    quartiles = F.expr(
        "approx_percentile(polarity_score, array(0.25, 0.5, 0.75), 2000) AS q"
    )
    label_stats = (
        _label_articles(spark, data)
        .groupBy("stock_sentiment")
        .agg(F.expr("count(*) AS n"), quartiles)
    )
    return label_stats.selectExpr(
        "stock_sentiment", "n", "q[0] AS p25", "q[1] AS p50", "q[2] AS p75"
    )
