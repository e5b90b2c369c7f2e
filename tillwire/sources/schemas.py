"""Input table schemas, as ordered mappings of column names to types."""

from collections.abc import Mapping

ColumnTypes = Mapping[str, str]

_STORE_DAY_COLUMNS = {
    "id": "bigint",
    "date": "date",
    "store_nbr": "bigint",
    "family": "string",
}
_ARTICLE_COLUMNS = {
    "article_id": "bigint",
    "title": "string",
    "description": "string",
    "content": "string",
    "published_at": "string",
    "url": "string",
}

TABLE_SCHEMAS: dict[str, ColumnTypes] = {
    "sales_history": {**_STORE_DAY_COLUMNS, "sales": "double", "onpromotion": "bigint"},
    "sales_horizon": {**_STORE_DAY_COLUMNS, "onpromotion": "bigint"},
    "sales_files": {
        "file_id": "bigint",
        "file_name": "string",
        "kind": "string",
        "body": "string",
    },
    "saved_models": {
        "model_id": "bigint",
        "store_nbr": "bigint",
        "family": "string",
        "fit_end": "date",
        "d": "int",
        "sd": "int",
        "beta": "double",
        "ar": "array<double>",
        "ma": "array<double>",
        "sar": "array<double>",
        "sma": "array<double>",
        "intercept": "double",
        "y_mean": "double",
        "y_scale": "double",
        "x_mean": "double",
        "x_scale": "double",
        "freq": "string",
        "period": "int",
    },
    "news_articles": _ARTICLE_COLUMNS,
    "news_files": {"file_id": "bigint", "file_name": "string", "body": "string"},
    "labelled_news": {**_ARTICLE_COLUMNS, "stock_sentiment": "string"},
    "cleaned_news": {
        "article_id": "bigint",
        "title_clean": "string",
        "description_clean": "string",
        "content_clean": "string",
        "sentiment": "string",
    },
    "sentiment_terms": {
        "term": "string",
        "vote": "string",
        "strong": "boolean",
        "polarity": "double",
        "factor": "double",
    },
    "subword_vocab": {"piece": "string", "code": "int"},
    "scored_examples": {
        "score_id": "bigint",
        "run_id": "bigint",
        "label": "int",
        "logits": "array<double>",
    },
    "epoch_logs": {
        "log_id": "bigint",
        "run_id": "bigint",
        "epoch": "int",
        "loss": "double",
        "accuracy": "double",
        "val_loss": "double",
        "val_accuracy": "double",
        "val_f1": "double",
    },
}

# Schema column names mapped to their CSV header names, where the two differ.
FEED_COLUMN_NAMES = {"published_at": "publishedAt"}

# Strings that represent null in CSV feeds.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null")


def to_ddl(columns: ColumnTypes) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
