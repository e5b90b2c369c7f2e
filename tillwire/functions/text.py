"""Tokenise and concatenate article text fields. Whitespace always means Unicode whitespace."""

from collections.abc import Sequence
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

ARTICLE_FIELDS = ("title", "description", "content")
CLEANED_FIELDS = ("title_clean", "description_clean", "content_clean")

# The characters with the Unicode White_Space property, in code point order.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def words(text: Column | str, limit: int | None = None) -> Column:
    """Split text on whitespace, optionally keeping only the first ``limit`` tokens."""
    separator = r"\p{IsWhite_Space}+"
    if limit is None:
        return F.array_remove(F.split(text, separator), "")
    return F.array_remove(
        F.slice(F.split(strip(text), separator, limit + 1), 1, limit), ""
    )


def extract_letter_tokens(text: Column | str) -> Column:
    """Split text into tokens of consecutive Unicode letters."""
    return F.array_remove(F.split(text, r"\P{L}+"), "")


def build_trie_regex(terms: Sequence[str]) -> str:
    """Build a longest-match regex for ``terms``, which must be sorted and distinct.

    The pattern is structured as a trie, so matching cost grows with term length rather than term count.
    """
    prefix = commonprefix(terms)
    suffixes = [term[len(prefix) :] for term in terms if term != prefix]
    escaped_prefix = "".join(
        char if char.isalnum() else f"\\x{{{ord(char):x}}}" for char in prefix
    )
    if not suffixes:
        return escaped_prefix if terms else "(?!)"
    branches = "|".join(
        build_trie_regex(list(group))
        for _, group in groupby(suffixes, key=lambda suffix: suffix[0])
    )
    return f"{escaped_prefix}(?:{branches})" + (
        "?" if len(suffixes) < len(terms) else ""
    )


def preview(col_name: str, max_length: int) -> Column:
    """Truncate a column to ``max_length`` code points, appending an ellipsis if it was longer."""
    text = F.col(col_name)
    truncated = F.concat(F.substring(text, 1, max_length), F.lit("..."))
    return F.when(F.length(text) > max_length, truncated).otherwise(text)


def concat_trimmed_text(fields: tuple[str, ...] = ARTICLE_FIELDS) -> Column:
    """Concatenate the non-null fields with spaces and trim the result."""
    return strip(F.concat_ws(" ", *fields))


def concat_lowercase_text(fields: tuple[str, ...] = ARTICLE_FIELDS) -> Column:
    """Concatenate the non-null fields with spaces and lowercase the result for the labelling rules."""
    return F.lower(F.concat_ws(" ", *fields))


def concat_raw_text(fields: tuple[str, ...]) -> Column:
    """Concatenate all fields with spaces without trimming, treating nulls as empty strings."""
    return F.array_join(F.array(*fields), " ", "")


def training_text(max_content_words: int = 150) -> Column:
    """Concatenate the trimmed title, description and leading content words, skipping empty fields."""
    excerpt = F.array_join(words("content", max_content_words), " ")
    return F.array_join(
        F.array_remove(F.array(strip("title"), strip("description"), excerpt), ""), " "
    )
