"""DuckDB SQL equivalents of the jobs in ``deliveries``."""

_SALES = "['id', 'date', 'store_nbr', 'family', 'sales', 'onpromotion']"


def _raw_records_sql(table: str) -> str:
    """Build a subquery that splits each file into records and fields; the header is record 0."""
    return rf"""(
    SELECT * EXCLUDE (body, lines, line),
           list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM (SELECT *, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line
          FROM (SELECT *, regexp_extract_all(regexp_replace(body, '^\x{{FEFF}}', ''),
                                             '(?:[^"\r\n]|"[^"]*")+') AS lines FROM {table})))"""


def _data_records_sql(table: str) -> str:
    return f"""(
    SELECT *, first(fields) OVER (PARTITION BY file_id ORDER BY record_no) AS header
    FROM {_raw_records_sql(table)} QUALIFY record_no > 0)"""


def _field_text_sql(column: str) -> str:
    field = f"fields[list_position(header, '{column}')]"
    return f"CASE WHEN {field} NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN {field} END"


def _whole(column: str) -> str:
    return f"""({column} IS NULL
        OR regexp_full_match({column}, '[+-]?[0-9]+') AND try_cast({column} AS BIGINT) IS NOT NULL)"""


def _value_if_ok_sql(expr: str, alias: str) -> str:
    return f"CASE WHEN status = 'ok' THEN {expr} END AS {alias}"


INGEST_SALES_FILES = rf"""
WITH texts AS (
    SELECT file_id, record_no, kind, len(fields) = len(header) AS well_shaped,
           {_field_text_sql("id")} AS id, {_field_text_sql("date")} AS date, {_field_text_sql("store_nbr")} AS store_nbr,
           {_field_text_sql("family")} AS family, {_field_text_sql("onpromotion")} AS onpromotion,
           CASE WHEN kind = 'history' THEN {_field_text_sql("sales")} END AS sales
    FROM {_data_records_sql("sales_files")}),
checked AS (
    SELECT *, CASE
        WHEN NOT well_shaped THEN 'bad_shape'
        WHEN id IS NOT NULL AND {_whole("id")} AND {_whole("store_nbr")} AND {_whole("onpromotion")}
         AND (date IS NULL OR regexp_full_match(date, '\d{{4}}-\d\d-\d\d')
                              AND year(try_cast(date AS DATE)) > 0)
         AND (sales IS NULL OR regexp_full_match(sales, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                               AND isfinite(try_cast(sales AS DOUBLE)))
        THEN 'ok' ELSE 'bad_value' END AS status
    FROM texts)
SELECT file_id, record_no, kind, status,
       {_value_if_ok_sql("try_cast(id AS BIGINT)", "id")},
       {_value_if_ok_sql("try_cast(date AS DATE)", "date")},
       {_value_if_ok_sql("try_cast(store_nbr AS BIGINT)", "store_nbr")},
       {_value_if_ok_sql("family", "family")},
       {_value_if_ok_sql("try_cast(sales AS DOUBLE)", "sales")},
       {_value_if_ok_sql("try_cast(onpromotion AS BIGINT)", "onpromotion")}
FROM checked
"""

INGEST_NEWS_FILES = f"""
SELECT file_id, record_no,
       CASE WHEN len(fields) = len(header) THEN 'ok' ELSE 'bad_shape' END AS status,
       {_value_if_ok_sql(_field_text_sql("title"), "title")},
       {_value_if_ok_sql(_field_text_sql("description"), "description")},
       {_value_if_ok_sql(_field_text_sql("content"), "content")},
       {_value_if_ok_sql(_field_text_sql("publishedAt"), "published_at")},
       {_value_if_ok_sql(_field_text_sql("url"), "url")}
FROM {_data_records_sql("news_files")}
"""

PROFILE_INPUT_FILES = f"""
WITH files AS (
    SELECT kind, file_id, file_name, body FROM sales_files
    UNION ALL SELECT 'news', file_id, file_name, body FROM news_files),
shapes AS (
    SELECT kind, file_id, max(record_no) AS n, arg_min(fields, record_no) AS header
    FROM {_raw_records_sql("files")} GROUP BY ALL)
SELECT kind, file_id, file_name, coalesce(n, 0) AS n_records,
       coalesce(len(header), 0)::INT AS n_columns,
       list_filter(CASE kind WHEN 'history' THEN {_SALES}
                             WHEN 'horizon' THEN ['id', 'date', 'store_nbr', 'family', 'onpromotion']
                             ELSE ['title', 'description', 'content', 'publishedAt', 'url'] END,
                   lambda name: NOT coalesce(list_contains(header, name), false)) AS missing_columns
FROM files LEFT JOIN shapes USING (kind, file_id)
"""

MERGE_SALES_FILES = f"""
WITH winners AS (
    SELECT id, date, store_nbr, family, sales, onpromotion FROM ({INGEST_SALES_FILES})
    WHERE kind = 'history' AND status = 'ok' AND file_id IN (
        SELECT file_id FROM {_raw_records_sql("sales_files")}
        WHERE record_no = 0 AND list_has_all(fields, {_SALES}))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, record_no DESC) = 1)
SELECT *, CASE WHEN id IN (SELECT id FROM sales_history) THEN 'updated' ELSE 'inserted' END AS action
FROM winners
UNION ALL SELECT DISTINCT *, 'kept' FROM sales_history WHERE id NOT IN (SELECT id FROM winners)
"""

EXPORT_NEWS_CSV = """
SELECT article_id, nullif(title, '') AS title, nullif(description, '') AS description,
       nullif(content, '') AS content, nullif(published_at, '') AS published_at,
       nullif(url, '') AS url, nullif(stock_sentiment, '') AS stock_sentiment
FROM labelled_news
"""
