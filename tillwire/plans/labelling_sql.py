"""DuckDB SQL equivalents of the ``labelling`` jobs."""

from collections.abc import Sequence

from tillwire.functions import stock_terms

SPACE = r"[\t-\r\x{85}\pZ]"

_TEXT = "lower(concat_ws(' ', title, description, content))"


def strip_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def _preview_sql(column: str, max_length: int) -> str:
    return f"CASE WHEN length({column}) > {max_length} THEN {column}[1:{max_length}] || '...' ELSE {column} END"


def _polarity_sql(table: str) -> str:
    return rf"""(
    WITH worded AS (SELECT article_id, regexp_extract_all({_TEXT}, '\pL+') AS words FROM {table}),
    occurrences AS (
        SELECT article_id, word, lag(word) OVER (PARTITION BY article_id ORDER BY i) AS previous
        FROM (SELECT article_id, generate_subscripts(words, 1) AS i, unnest(words) AS word
              FROM worded)),
    scores AS (
        SELECT article_id, count(*) AS n,
               sum(greatest(-1, least(1, own.polarity * coalesce(before.factor, 1)))) AS total
        FROM occurrences JOIN sentiment_terms own ON own.term = word AND own.polarity IS NOT NULL
        LEFT JOIN sentiment_terms before ON before.term = previous GROUP BY ALL)
    SELECT article_id, len(words)::INT AS n_words, coalesce(n, 0)::INT AS n_scored,
           coalesce(total / n, 0) AS polarity,
           coalesce(round_even(abs(total) * 1000 / n, 0) / 1000, 0) AS strength
    FROM worded LEFT JOIN scores USING (article_id))"""


def rule_labels_sql(table: str) -> str:
    return f"""(
    WITH votes AS (
        SELECT article_id, count(*) FILTER (vote = 'positive') AS positive,
               count(*) FILTER (vote = 'negative') AS negative,
               count(*) FILTER (vote = 'neutral') AS neutral, count(*) FILTER (strong) AS n_strong
        FROM (SELECT article_id, {_TEXT} AS text FROM {table})
        LEFT JOIN sentiment_terms ON contains(text, term) GROUP BY ALL),
    totals AS (
        SELECT *, positive + (polarity > 0.2)::INT AS ups, negative + (polarity < -0.2)::INT AS downs,
               neutral + (abs(polarity) <= 0.2)::INT AS levels
        FROM votes JOIN {_polarity_sql(table)} USING (article_id))
    SELECT article_id,
           CASE WHEN ups > downs AND ups > levels THEN 'Positive'
                WHEN downs > ups AND downs > levels THEN 'Negative'
                ELSE 'Neutral' END AS stock_sentiment,
           least(1, strength + n_strong) AS confidence_score, polarity AS polarity_score
    FROM totals)"""


def _count_matching_terms_sql(terms: Sequence[str]) -> str:
    return f"len(list_filter({list(terms)}, lambda term: contains(text, term)))::INT"


_LABELS = rule_labels_sql("news_articles")

LABEL_NEWS = f"SELECT * FROM news_articles JOIN {_LABELS} USING (article_id)"

COMBINE_ARTICLE_TEXT = f"""
SELECT article_id, {strip_sql("concat_ws(' ', title, description, content)")} AS combined_text,
       length(combined_text)::INT AS n_chars, {_preview_sql("title", 50)} AS title_preview,
       CASE WHEN {strip_sql("description")} <> '' THEN {_preview_sql("description", 100)} END
           AS description_preview
FROM news_articles
"""

BUILTIN_KEYWORD_SCORES = f"""
SELECT article_id, {_count_matching_terms_sql(stock_terms.POSITIVE_TERMS)} AS positive,
       {_count_matching_terms_sql(stock_terms.NEGATIVE_TERMS)} AS negative,
       {_count_matching_terms_sql(stock_terms.NEUTRAL_TERMS)} AS neutral,
       {_count_matching_terms_sql(stock_terms.STRONG_TERMS)} AS strong
FROM (SELECT article_id, {_TEXT} AS text FROM news_articles)
"""

ARTICLE_POLARITY = f"SELECT * EXCLUDE (strength) FROM {_polarity_sql('news_articles')}"

LABEL_DISTRIBUTION = f"""
SELECT name AS stock_sentiment, count(*) AS n,
       100 * count(*) / (SELECT count(*) FROM news_articles) AS percent,
       avg(confidence_score) AS mean_confidence, avg(polarity_score) AS mean_polarity,
       count(*) FILTER (confidence_score >= 0.7) AS n_confident
FROM (SELECT *, unnest([stock_sentiment, 'All']) AS name FROM {_LABELS}) GROUP BY name
"""

CONFIDENCE_HISTOGRAM = f"""
WITH scores AS (SELECT confidence_score::DECIMAL(4, 3) AS c FROM {_LABELS}),
extent AS (
    SELECT min(c) - 0.5 * (min(c) = max(c))::INT AS lo, max(c) + 0.5 * (min(c) = max(c))::INT AS hi
    FROM scores),
bins AS (
    SELECT bin, lo + (hi - lo) * 0.1 * (bin - 1) AS low, lo + (hi - lo) * 0.1 * bin AS high
    FROM (SELECT *, unnest(generate_series(1, 10))::INT AS bin FROM extent))
SELECT bin, low::DOUBLE AS low, high::DOUBLE AS high, count(c) AS n
FROM bins LEFT JOIN scores ON c >= low AND (c < high OR bin = 10) GROUP BY ALL
"""

HIGH_CONFIDENCE_ARTICLES = f"""
SELECT article_id, row_number() OVER (ORDER BY article_id) AS position, stock_sentiment,
       confidence_score, {_preview_sql("title", 50)} AS title_preview
FROM ({LABEL_NEWS}) WHERE confidence_score >= 0.7
"""

LABEL_SCATTER_POINTS = (
    f"SELECT *, row_number() OVER (ORDER BY article_id) AS position FROM {_LABELS}"
)

KEYWORD_COVERAGE = rf"""
SELECT term, vote, count(text) AS n_articles,
       count(*) FILTER (NOT regexp_matches(text, '(^|\PL)' || regexp_escape(term) || '(\PL|$)'))
           AS n_inside_only
FROM sentiment_terms LEFT JOIN (SELECT {_TEXT} AS text FROM news_articles) ON contains(text, term)
WHERE vote IS NOT NULL OR strong GROUP BY ALL
"""

RULE_LABEL_AGREEMENT = f"""
WITH cells AS (
    SELECT reviewed, unnest(['Negative', 'Neutral', 'Positive']) AS rule_label
    FROM (SELECT unnest(['Negative', 'Neutral', 'Positive']) AS reviewed)),
pairs AS (
    SELECT article_id, given.stock_sentiment AS reviewed, ruled.stock_sentiment AS rule_label
    FROM labelled_news given JOIN {rule_labels_sql("labelled_news")} ruled USING (article_id))
SELECT reviewed, rule_label, count(article_id) AS n,
       coalesce(n / nullif(sum(n) OVER (PARTITION BY reviewed), 0), 0) AS share
FROM cells LEFT JOIN pairs USING (reviewed, rule_label) GROUP BY reviewed, rule_label
"""
