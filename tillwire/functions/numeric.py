"""Helpers for missing values, deterministic sums and floating-point error."""

import json
import zlib
from collections.abc import Mapping

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

EPSILON = 1e-9


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def nan_to_null(value: Column | str) -> Column:
    return F.nanvl(value, F.lit(None))


def denoised(name: str) -> Column:
    """Replace magnitudes below ``EPSILON`` with 0 to suppress floating-point noise."""
    return F.expr(f"IF(abs(`{name}`) < {EPSILON}, 0D, `{name}`) AS `{name}`")


def _sum(value_expr: str, window: WindowSpec | None) -> Column:
    total = F.expr(f"sum({value_expr})")
    return total.over(window) if window else total


def exact_sum(name: str, window: WindowSpec | None = None) -> Column:
    """Sum a column independently of row order, treating null and NaN as 0.

    Values are scaled to integer millionths, which sum without rounding error. A sale and its returns
    therefore cancel to exactly 0, and models see the same totals regardless of partitioning. The
    remainder below one millionth is summed separately to preserve precision.
    """
    value_expr = f"nanvl(CAST(`{name}` AS DOUBLE), 0D)"
    scaled_expr = f"IF(abs({value_expr}) < 1e9, rint({value_expr} * 1e6), 0D)"
    return F.coalesce(
        _sum(scaled_expr, window) / 1e6
        + _sum(f"{value_expr} - {scaled_expr} / 1e6", window),
        F.lit(0.0),
    )


def count_sum(name: str, window: WindowSpec | None = None) -> Column:
    """Sum an integer column as a double to avoid overflow, treating null as 0."""
    return F.coalesce(_sum(f"CAST(`{name}` AS DOUBLE)", window), F.lit(0.0))


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build a large array or map from one literal; ``F.lit`` would create an expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def lookup_literal(
    mapping: Mapping[str, object], value_type: str, key: Column
) -> Column:
    """Look up a key in a literal mapping in constant time, returning null if it is missing.

    Spark map lookups are linear scans, so the entries are hash-bucketed into an array of small maps.
    """
    buckets = [{} for _ in range(len(mapping) + 1)]
    for name, value in mapping.items():
        buckets[zlib.crc32(name.encode()) % len(buckets)][name] = value
    bucket_index = (F.crc32(key) % len(buckets)).cast("int")
    return collection_literal(buckets, f"array<map<string, {value_type}>>")[
        bucket_index
    ][key]
