"""Class counts, label encoding and class weights for imbalanced data."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwire.operators.ranking import with_global_row_number

MAX_IMBALANCE_RATIO = 5


def balanced_weights(counts: Mapping[Any, int]) -> dict[Any, float]:
    """Return inverse-frequency weights for the non-empty classes, scaled so the mean row weight is 1."""
    nonzero_counts = {value: n for value, n in counts.items() if n}
    return {
        value: sum(nonzero_counts.values()) / (len(nonzero_counts) * n)
        for value, n in nonzero_counts.items()
    }


def label_codes(counts: Mapping[Any, int]) -> dict[Any, int]:
    """Assign zero-based integer codes to the non-empty classes, in sorted order."""
    return {
        value: code
        for code, value in enumerate(sorted(v for v, n in counts.items() if n))
    }


def map_values(column: str, mapping: Mapping, data_type: str) -> Column:
    """Look up the column's values in a small mapping. Unmapped values become null."""
    case_expr = F.when(F.lit(False), None)
    for key, value in mapping.items():
        case_expr = case_expr.when(F.col(column) == key, value)
    return case_expr.cast(data_type)


def label_table(df: DataFrame, column: str) -> DataFrame:
    """Return the ``label`` and balanced ``class_weight`` of each non-null value. Supports any cardinality."""
    ranked = with_global_row_number(
        df.filter(F.isnotnull(column)).groupBy(column).count(), [column]
    )
    mean_class_size = ranked.select(F.avg("count")).scalar()
    return ranked.select(
        column,
        F.expr("int(position - 1) AS label"),
        (mean_class_size / F.col("count")).alias("class_weight"),
    )


def class_balance(
    df: DataFrame, column: str, known_classes: Sequence[str]
) -> DataFrame:
    """Return each non-null value's count, percentage of all rows and rank, plus the imbalance ratio of ``known_classes``."""
    counts = df.groupBy(column).agg(F.count("*").alias("n"))
    ranked = with_global_row_number(counts, [F.isnull(column), F.desc("n"), column])
    total_rows = ranked.select(F.sum("n")).scalar()
    imbalance_ratio = (
        ranked.filter(F.col(column).isin(*known_classes))
        .selectExpr("max(n) / min(n)")
        .scalar()
    )
    return (
        ranked.filter(F.isnotnull(column))
        .select(
            column,
            "n",
            (100 * F.col("n") / total_rows).alias("percent"),
            "position",
            imbalance_ratio.alias("imbalance_ratio"),
        )
        .selectExpr(
            "*",
            f"coalesce(imbalance_ratio > {MAX_IMBALANCE_RATIO}, false) AS imbalanced",
        )
    )
