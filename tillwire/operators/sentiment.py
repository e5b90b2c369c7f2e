"""Rule-based sentiment labelling from keyword votes plus one vote for the text's polarity.

The lexicon is embedded in the expressions as a trie and hash maps. Labelling is therefore a single
pass in the JVM with no shuffle, and its cost is nearly independent of the number of terms.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwire.functions import stock_terms
from tillwire.functions.numeric import lookup_literal
from tillwire.functions.text import (
    extract_letter_tokens,
    build_trie_regex,
    concat_lowercase_text,
)
from tillwire.operators.frames import collect_if_small, with_computed_once

MAX_TERMS = 500_000
VOTES = ("positive", "negative", "neutral")
LABEL_COLUMNS = ("stock_sentiment", "confidence_score", "polarity_score")
HIGH_CONFIDENCE_THRESHOLD = 0.7

# Polarity is summed in fixed point (billionths), so threshold checks and rounding ties are exact.
_FIXED_POINT_SCALE = 10**9
_POLARITY_VOTE_THRESHOLD = _FIXED_POINT_SCALE // 5

_IS_KEYWORD = "vote IS NOT NULL OR strong"
_KEYWORD_SCHEMA = "struct<term: string, vote: string, strong: boolean>"


@dataclass(frozen=True)
class Lexicon:
    """Terms with their ``vote``, ``strong`` flag, ``polarity`` and ``factor``, and any source ``table``."""

    entries: list[dict]
    table: DataFrame | None = None

    @classmethod
    def from_table(cls, terms: DataFrame) -> "Lexicon":
        rows = collect_if_small(terms, MAX_TERMS)
        if rows is None:
            raise ValueError(
                f"Every task holds the term list, so it may have {MAX_TERMS} terms at most"
            )
        return cls([row.asDict() for row in rows], terms)

    @classmethod
    def builtin(cls) -> "Lexicon":
        term_lists = (
            stock_terms.POSITIVE_TERMS,
            stock_terms.NEGATIVE_TERMS,
            stock_terms.NEUTRAL_TERMS,
        )
        votes = {term: vote for vote, terms in zip(VOTES, term_lists) for term in terms}
        polarities, factors = (
            {word: value for value, words in groups.items() for word in words.split()}
            for groups in (
                stock_terms.WORDS_BY_POLARITY,
                stock_terms.MODIFIERS_BY_FACTOR,
            )
        )
        return cls(
            [
                {
                    "term": term,
                    "vote": votes.get(term),
                    "strong": term in stock_terms.STRONG_TERMS,
                    "polarity": polarities.get(term),
                    "factor": factors.get(term),
                }
                for term in sorted(
                    {*votes, *stock_terms.STRONG_TERMS, *polarities, *factors}
                )
            ]
        )

    def values(self, field: str) -> dict[str, float]:
        return {
            entry["term"]: entry[field]
            for entry in self.entries
            if entry[field] is not None
        }


def with_text(articles: DataFrame) -> DataFrame:
    """Add the lowercase ``text`` column used by the operators below."""
    return with_computed_once(articles, "text", concat_lowercase_text())


def with_keywords(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``keywords``, the distinct voting or strong terms that occur in the text.

    A single regex scan finds the longest keyword at each position. Each match is then expanded
    to all keywords that are prefixes of it.
    """
    keywords = {
        entry["term"]: {name: entry[name] for name in ("term", "vote", "strong")}
        for entry in lexicon.entries
        if entry["vote"] is not None or entry["strong"]
    }
    prefixes = {
        term: [prefix for prefix in accumulate(term) if prefix in keywords]
        for term in keywords
    }
    longest_matches = F.array_distinct(
        F.regexp_extract_all(
            "text", F.lit(f"(?=({build_trie_regex(sorted(keywords))}))")
        )
    )
    terms = F.flatten(
        F.transform(
            longest_matches,
            lambda term: lookup_literal(prefixes, "array<string>", term),
        )
    )
    matches = F.transform(
        F.array_distinct(terms),
        lambda term: lookup_literal(keywords, _KEYWORD_SCHEMA, term),
    )
    return with_computed_once(texts, "keywords", matches)


def with_keyword_counts(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add counts of the distinct ``positive``, ``negative``, ``neutral`` and ``strong`` terms matched."""
    return with_keywords(texts, lexicon).selectExpr(
        "* EXCEPT (keywords)",
        *(
            f"size(filter(keywords, k -> k.vote = '{vote}')) AS {vote}"
            for vote in VOTES
        ),
        "size(filter(keywords, k -> k.strong)) AS strong",
    )


def with_polarity(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``n_words``, ``n_scored`` (words with a polarity) and the scored words' mean ``polarity``.

    A word's score is its polarity times the previous word's modifier factor, clipped to [-1, 1].
    """

    def score_word(word: Column, index: Column) -> Column:
        factor = lookup_literal(
            lexicon.values("factor"), "double", F.get("words", index - 1)
        )
        return lookup_literal(lexicon.values("polarity"), "double", word) * F.coalesce(
            factor, F.lit(1.0)
        )

    tokenized = with_computed_once(texts, "words", extract_letter_tokens("text"))
    scored = with_computed_once(
        tokenized, "scores", F.array_compact(F.transform("words", score_word))
    )
    fixed_point_score = (
        f"bigint(rint(greatest(-1D, least(1D, score)) * {_FIXED_POINT_SCALE}))"
    )
    return scored.selectExpr(
        "* EXCEPT (words, scores)",
        "size(words) AS n_words",
        "size(scores) AS n_scored",
        f"aggregate(scores, 0L, (total, score) -> total + {fixed_point_score}) AS tone",
        f"tone / (greatest(n_scored, 1) * {_FIXED_POINT_SCALE}L) AS polarity",
    )


def with_labels(articles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``stock_sentiment``, ``confidence_score`` and ``polarity_score`` to articles.

    Polarity adds one vote: Positive above 0.2, Negative below -0.2 and Neutral otherwise. Positive
    or Negative requires more votes than each other label. Confidence is the absolute polarity,
    rounded half-even to three decimals, or 1 if a strong term occurs.
    """
    scored = with_polarity(with_keyword_counts(with_text(articles), lexicon), lexicon)
    vote_counts = scored.selectExpr(
        "*",
        f"n_scored * {_POLARITY_VOTE_THRESHOLD}L AS threshold",
        "positive + int(tone > threshold) AS ups",
        "negative + int(tone < -threshold) AS downs",
        "neutral + int(abs(tone) <= threshold) AS levels",
    )
    confidence_thousandths = (
        f"rint(abs(tone) / (greatest(n_scored, 1) * {_FIXED_POINT_SCALE // 1000}L))"
    )
    return vote_counts.selectExpr(
        *articles.columns,
        """CASE WHEN ups > greatest(downs, levels) THEN 'Positive'
                WHEN downs > greatest(ups, levels) THEN 'Negative'
                ELSE 'Neutral' END AS stock_sentiment""",
        f"IF(strong > 0, 1D, {confidence_thousandths} / 1000) AS confidence_score",
        "polarity AS polarity_score",
    )


def keyword_coverage(articles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count the articles containing each keyword, and those where it never matches as a whole word.

    Requires a lexicon loaded from a term table.
    """
    escaped = F.regexp_replace("term", r"\p{Punct}", r"\\$0")
    whole_word_pattern = F.concat(F.lit(r"(?:\A|\P{L})"), escaped, F.lit(r"(?!\p{L})"))
    counts = (
        with_keywords(with_text(articles), lexicon)
        .selectExpr("text", "explode(keywords.term) AS term")
        .groupBy("term")
        .agg(
            F.count("*").alias("n_articles"),
            F.count_if(~F.regexp_like("text", whole_word_pattern)).alias(
                "n_inside_only"
            ),
        )
    )
    keywords = lexicon.table.filter(_IS_KEYWORD).select("term", "vote")
    return keywords.join(counts, "term", "left").fillna(0)


def confidence_histogram(labelled: DataFrame, bins: int = 10) -> DataFrame:
    """Build an equal-width histogram from the minimum to the maximum confidence score.

    The last bin includes its upper edge. If all scores are equal, the range is padded by 0.5 on
    each side. Scores have at most 1,001 distinct values, which are counted in one pass and then
    binned exactly as integer thousandths.
    """
    padding = "IF(min(value) = max(value), 500, 0)"
    in_bin = f"least((v.value - lowest) * {bins} div width + 1, {bins}) = bin"
    return (
        labelled.groupBy(F.expr("bigint(rint(confidence_score * 1000)) AS value"))
        .agg(F.expr("count(*) AS n"))
        .selectExpr(
            "collect_list(struct(value, n)) AS counts",
            f"coalesce(min(value) - {padding}, 0) AS lowest",
            f"coalesce(max(value) - min(value) + 2 * {padding}, 1000) AS width",
        )
        .selectExpr("*", f"explode(sequence(1, {bins})) AS bin")
        .selectExpr(
            "bin",
            f"(lowest * {bins} + width * (bin - 1)) / {1000 * bins} AS low",
            f"(lowest * {bins} + width * bin) / {1000 * bins} AS high",
            f"aggregate(counts, 0L, (total, v) -> total + IF({in_bin}, v.n, 0)) AS n",
        )
    )
