"""Sanitise product family names for use in file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def report_name(family: Column | str) -> Column:
    """Replace spaces with underscores."""
    return F.translate(family, " ", "_")


def model_name(family: Column | str) -> Column:
    """Replace spaces, slashes and backslashes with underscores."""
    return F.translate(family, " /\\", "___")


def cache_name(family: Column | str) -> Column:
    """Replace spaces and slashes with underscores, remove commas and convert to uppercase."""
    return F.upper(F.translate(family, " /,", "__"))


def to_folder_parts(name: Column) -> Column:
    """Convert a name, which must not contain backslashes, to filesystem-safe path segments.

    The name is split only if it could exceed 255 bytes once escaped. NUL is backslash-escaped.
    """
    name = F.replace(name, F.lit("\0"), F.lit("\\0"))
    segments = F.regexp_extract_all(name, F.lit("(?s).{1,60}"), 0)
    return F.when(F.length(F.url_encode(name)) > 240, segments).otherwise(F.array(name))


def from_folder_parts(*parts: str) -> Column:
    return F.replace(F.concat_ws("", *parts), F.lit("\\0"), F.lit("\0"))
