"""Parse CSV deliveries from rows that each hold a whole file in ``body``.

Spark's CSV reader expects one header for all files and provides no record numbers. This parser
supports per-file headers and tracks each record's file and position. It uses possessive regular
expressions, which run in linear time and constant stack space regardless of field length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwire.functions.dates import parse_date
from tillwire.functions.numeric import collection_literal, finite_or_null
from tillwire.session import task_count
from tillwire.sources.schemas import FEED_COLUMN_NAMES, NULL_TOKENS, TABLE_SCHEMAS

SALES_COLUMNS = TABLE_SCHEMAS["sales_history"]
NEWS_COLUMNS = [name for name in TABLE_SCHEMAS["news_articles"] if name != "article_id"]
SALES_HEADERS = {
    "history": list(SALES_COLUMNS),
    "horizon": list(TABLE_SCHEMAS["sales_horizon"]),
}
EXPECTED_HEADERS = {
    **SALES_HEADERS,
    "news": [FEED_COLUMN_NAMES.get(name, name) for name in NEWS_COLUMNS],
}

RECORDS_PER_CHUNK = 1_000

_RECORD_PATTERN = r'(?:\A\x{FEFF})?+((?:[^"\r\n]++|"[^"]*+"?|\r(?!\n))++)'
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_QUOTED_FIELD_PATTERN = r'(?s)\A"(.*)"\z'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def _fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        return F.replace(
            F.regexp_replace(field, _QUOTED_FIELD_PATTERN, "$1"),
            F.lit('""'),
            F.lit('"'),
        )

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN)
    )
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def _strict_cast(text: Column, data_type: str) -> Column:
    """Cast ``text``, returning null if invalid. Spark's casts accept padding and other loose formats."""
    if data_type == "bigint":
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
    if data_type == "double":
        return F.when(
            text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double"))
        )
    return parse_date(text) if data_type == "date" else text


def with_header(files_df: DataFrame) -> DataFrame:
    """Add each file's ``header`` and the ``missing_columns`` for its ``kind``."""
    expected_headers = collection_literal(
        EXPECTED_HEADERS, "map<string, array<string>>"
    )
    first_record = F.col("_first")
    return (
        files_df.withColumn("_first", F.regexp_extract("body", _RECORD_PATTERN, 1))
        .withColumn(
            "header",
            F.when(first_record == "", F.array()).otherwise(_fields(first_record)),
        )
        .withColumn(
            "missing_columns", F.array_except(expected_headers[F.col("kind")], "header")
        )
        .drop("_first")
    )


def profile_files(files_df: DataFrame) -> DataFrame:
    """Return each file's record count, column count and missing columns."""
    n_records = F.greatest(F.regexp_count("body", F.lit(_RECORD_PATTERN)) - 1, F.lit(0))
    return with_header(files_df).select(
        "kind",
        "file_id",
        "file_name",
        n_records.cast("long").alias("n_records"),
        F.size("header").alias("n_columns"),
        "missing_columns",
    )


def _parse_records(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per record with its ``fields``, a ``well_shaped`` flag and ``columns`` as strings.

    The task that reads a file only splits it into records. These are repartitioned in chunks so
    that the remaining parsing of a very large file runs in parallel.
    """
    field_indices = [
        F.array_position("header", FEED_COLUMN_NAMES.get(name, name)) - 1
        for name in columns
    ]
    lines = F.regexp_extract_all("body", F.lit(_RECORD_PATTERN))
    records_df = (
        with_header(files_df)
        .withColumns(
            {
                "_places": F.array(*field_indices).cast("array<int>"),
                "_width": F.size("header"),
            }
        )
        .select(
            "file_id",
            "kind",
            "_places",
            "_width",
            F.posexplode(lines).alias("_no", "_line"),
        )
        .filter("_no > 0")
        .repartition(
            task_count(files_df.sparkSession),
            "file_id",
            F.expr(f"_no div {RECORDS_PER_CHUNK}"),
        )
        .withColumn("fields", _fields(F.col("_line")))
    )

    def extract_field(index: int) -> Column:
        field = F.expr(f"get(fields, _places[{index}])")
        return F.when(~field.isin(*NULL_TOKENS), field).alias(columns[index])

    return records_df.select(
        "file_id",
        F.expr("bigint(_no) AS record_no"),
        "kind",
        "fields",
        F.expr("size(fields) = _width AS well_shaped"),
        *map(extract_field, range(len(columns))),
    )


def parse_sales_records(files_df: DataFrame) -> DataFrame:
    """Return typed sales records with their ``fields`` and a ``status``: ok, bad_shape or bad_value.

    Values are only meaningful when the status is ok. ``sales`` is always null for horizon files,
    even if the header includes it.
    """
    records_df = _parse_records(files_df, list(SALES_COLUMNS)).withColumn(
        "sales", F.expr("IF(kind = 'horizon', NULL, sales)")
    )
    typed_columns = {
        f"_{name}": _strict_cast(F.col(name), dtype)
        for name, dtype in SALES_COLUMNS.items()
    }
    cast_failed = " OR ".join(
        f"{name} IS NOT NULL AND _{name} IS NULL" for name in SALES_COLUMNS
    )
    return records_df.withColumns(typed_columns).selectExpr(
        "file_id",
        "record_no",
        "kind",
        f"""CASE WHEN NOT well_shaped THEN 'bad_shape'
                 WHEN id IS NULL OR {cast_failed} THEN 'bad_value' ELSE 'ok' END AS status""",
        "fields",
        *(f"_{name} AS {name}" for name in SALES_COLUMNS),
    )


def parse_news_records(files_df: DataFrame) -> DataFrame:
    """Return article records with their ``fields`` and a ``status``: ok or bad_shape."""
    return _parse_records(files_df, NEWS_COLUMNS).selectExpr(
        "file_id",
        "record_no",
        "IF(well_shaped, 'ok', 'bad_shape') AS status",
        "fields",
        *NEWS_COLUMNS,
    )
