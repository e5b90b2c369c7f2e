"""Assign consecutive row numbers without moving a whole table or group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwire.functions.numeric import collection_literal
from tillwire.sources.storage import materialize


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the 1-based row number by ``order_by``, which must have no ties.

    Rows are sorted globally, numbered within each partition and materialized. One summary row
    per partition is then collected to compute that partition's offset.
    """
    index_columns = {
        "_part": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    # A global sort reads its input twice, first to sample it, so materialize the input as well.
    numbered = materialize(
        materialize(df).orderBy(*order_by).withColumns(index_columns)
    )
    partition_stats = sorted(
        numbered.groupBy("_part").agg(F.min("_row"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    next_position = 1
    for partition_id, first_row_id, n_rows in partition_stats:
        offsets[partition_id] = next_position - first_row_id
        next_position += n_rows
    offset = F.get(collection_literal(offsets, "array<bigint>"), F.col("_part"))
    return numbered.select(*df.columns, (F.col("_row") + offset).alias("position"))


def with_group_row_number(
    ranked: DataFrame, group_col: str, output_col: str, block_size: int = 1_000_000
) -> DataFrame:
    """Add a 1-based row number within each non-null ``group_col`` value, ordered by ``position``.

    Rows are numbered within blocks of consecutive positions, then offset by the group's row
    count in earlier blocks.
    """
    blocks = ranked.withColumn("_block", F.expr(f"position div {block_size}"))
    running_count = F.sum("count").over(Window.partitionBy(group_col).orderBy("_block"))
    offsets = (
        blocks.groupBy(group_col, "_block")
        .count()
        .select(group_col, "_block", (running_count - F.col("count")).alias("_before"))
    )
    block_row_number = F.row_number().over(
        Window.partitionBy(group_col, "_block").orderBy("position")
    )
    return blocks.join(offsets, [group_col, "_block"]).select(
        *ranked.columns, (F.col("_before") + block_row_number).alias(output_col)
    )
