"""Aggregate store rows into daily series and split them into training, holdout and future days.

A series is identified by its ``keys``. Store rows are first aggregated by series and date, with
each task handling only a subset of a series' dates. After that a series has at most one row per
calendar day regardless of its input row count, which bounds the size of every per-series window
and group. ``colocate_series_rows`` skips that first shuffle for rows in non-skewed partitions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwire.functions.dates import period_days, period_start
from tillwire.functions.numeric import count_sum, exact_sum, nan_to_null
from tillwire.operators.frames import with_join_hint
from tillwire.session import tune_input_split_size, task_count
from tillwire.sources.storage import estimate_input_bytes

Keys = Sequence[str]

FAMILY = ("family",)
STORE_FAMILY = ("store_nbr", "family")
HOLDOUT = 14
WEEK = 7

# Store rows are highly compressed: aggregating or sorting them needs about 30x their on-disk size.
STORED_BYTES_PER_TASK = 4 << 20

# A partition is skewed if its row count exceeds this multiple of the mean series-days per partition.
MAX_ROWS_PER_DAY = 1.2


def date_ordered_window(keys: Sequence[Column | str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(F.asc_nulls_last("date"))


def full_series_window(keys: Keys) -> WindowSpec:
    """Return an unbounded window over a series, ordered so it shares a pass with ``date_ordered_window``."""
    return date_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the columns, using a filter that supports predicate pushdown."""
    return rows.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def _is_store_level(keys: Keys) -> bool:
    """Return whether the grain is finer than family, so that a series has about one input row per day."""
    return not set(keys) <= set(FAMILY)


def _series_partition_count(rows: DataFrame, keys: Keys) -> int:
    """Return the partition count for these series. At store level it scales with the input size."""
    partitions_by_size = (
        math.ceil(estimate_input_bytes(rows) / STORED_BYTES_PER_TASK)
        if _is_store_level(keys)
        else 0
    )
    return max(task_count(rows.sparkSession), partitions_by_size)


def repartition_by_series(days: DataFrame, keys: Keys) -> DataFrame:
    """Repartition by the series keys. Later windows, aggregates and joins on them reuse this partitioning."""
    return days.repartition(_series_partition_count(days, keys), *keys)


def _total_aggregates(over: WindowSpec | None = None) -> list[Column]:
    return [
        exact_sum("sales", over).alias("sales"),
        count_sum("onpromotion", over).alias("onpromo"),
    ]


def _aggregate_by_date(rows: DataFrame, keys: Keys) -> DataFrame:
    """Sum the rows per series and date.

    Family-level data benefits from partial aggregation before the shuffle. Store-level rows would
    only accumulate in the scan task, so they are repartitioned first. Including the date in the
    partition key spreads a very large series across tasks.
    """
    if _is_store_level(keys) and not rows.isStreaming:
        num_partitions = _series_partition_count(rows, keys)
        tune_input_split_size(rows.sparkSession, num_partitions)
        rows = rows.repartition(num_partitions, *keys, "date")
    return rows.groupBy(*keys, "date").agg(
        *_total_aggregates(), F.count("*").alias("n_rows")
    )


def daily_totals(history: DataFrame, keys: Keys) -> DataFrame:
    """Return ``sales``, ``onpromo`` and ``n_rows`` per series and date. Also supports streaming input."""
    return _aggregate_by_date(filter_not_null(history, *keys, "date"), keys)


def _in_skewed_partition(rows: DataFrame, keys: Keys, num_partitions: int) -> Column:
    """Flag rows that ``repartition_by_series`` would send to a skewed partition. Counts the keys eagerly."""
    partition_id = F.pmod(F.hash(*keys), F.lit(num_partitions)).alias("task")
    n_days = F.approx_count_distinct(F.xxhash64(*keys, "date")).alias("n_days")
    partition_stats = (
        rows.groupBy(partition_id).agg(F.count("*").alias("n_rows"), n_days).collect()
    )
    skew_threshold = (
        MAX_ROWS_PER_DAY
        * sum(stats.n_days for stats in partition_stats)
        / num_partitions
    )
    return partition_id.isin(
        [stats.task for stats in partition_stats if stats.n_rows > skew_threshold]
    )


def colocate_series_rows(history: DataFrame, keys: Keys) -> DataFrame:
    """Colocate each series' store rows for ``gathered_totals``, shuffling most rows only once.

    A store-level series rarely has multiple rows per day, so pre-aggregating would just shuffle
    everything twice. Only rows in skewed partitions, such as one with a very large series, are
    pre-aggregated.
    """
    rows = filter_not_null(history, *keys, "date")
    num_partitions = _series_partition_count(rows, keys)
    tune_input_split_size(rows.sparkSession, num_partitions)
    is_skewed = _in_skewed_partition(rows, keys, num_partitions)
    aggregated = daily_totals(rows.filter(is_skewed), keys).withColumnRenamed(
        "onpromo", "onpromotion"
    )
    unaggregated = rows.filter(~is_skewed).withColumns(
        {"sales": nan_to_null("sales"), "n_rows": F.lit(1)}
    )
    columns = ("date", "n_rows", "onpromotion", "sales", *keys)
    return repartition_by_series(
        aggregated.select(*columns).union(unaggregated.select(*columns)), keys
    )


def gathered_totals(rows: DataFrame, keys: Keys) -> DataFrame:
    """Compute ``daily_totals`` from the output of ``colocate_series_rows``.

    Sums over a window because an aggregate would buffer every day a second time. Later windows reuse
    the sort, which runs first so that it does not have to buffer the intermediate terms of the sums.
    """
    date_window = date_ordered_window(keys)
    same_day_window = date_window.rangeBetween(Window.currentRow, Window.currentRow)
    sales, onpromo = _total_aggregates(same_day_window)
    # Preserve NaN: here it is a pre-aggregated sum of +inf and -inf, not a missing value.
    sales = F.when(F.isnan("sales"), F.col("sales")).otherwise(sales).alias("sales")
    n_rows = F.sum("n_rows").over(same_day_window).alias("n_rows")
    return (
        rows.sortWithinPartitions(*keys, F.asc_nulls_last("date"))
        .select(
            *keys,
            "date",
            sales,
            onpromo,
            n_rows,
            F.lag("date").over(date_window).alias("_previous"),
        )
        .filter("date IS DISTINCT FROM _previous")
        .drop("_previous")
    )


def all_totals(history: DataFrame, keys: Keys, freq: str = "D") -> DataFrame:
    """Return totals per series and period, including rows with a null key or date.

    The series are distributed across all cores regardless of data size, and every later window,
    aggregate, fit and join on the keys reuses this partitioning.
    """
    totals = _aggregate_by_date(
        history.withColumn("date", period_start("date", freq)), keys
    )
    return repartition_by_series(totals, keys).sortWithinPartitions(
        *keys, F.asc_nulls_last("date")
    )


def period_totals(
    history: DataFrame, keys: Keys, frequencies: Sequence[str]
) -> DataFrame:
    """Compute totals and ``n_days`` per series, ``freq`` and ``period_start`` in a single shuffle.

    The days seen in a period are tracked in a bitmask to avoid a distinct count.
    """
    periods = [
        F.struct(
            F.lit(freq).alias("freq"), period_start("date", freq).alias("period_start")
        )
        for freq in frequencies
    ]
    n_days = F.expr(
        "bigint(bit_count(bit_or(shiftleft(1L, datediff(date, period_start)))))"
    )
    return (
        filter_not_null(history, *keys, "date")
        .select("*", F.inline(F.array(*periods)))
        .groupBy(*keys, "freq", "period_start")
        .agg(*_total_aggregates(), n_days.alias("n_days"))
    )


def fill_calendar(days: DataFrame, keys: Keys, freq: str = "D") -> DataFrame:
    """Zero-fill missing periods within each series' date range, marking the new rows as ``filled``."""
    gap = F.datediff(F.lead("date").over(date_ordered_window(keys)), "date")
    return (
        days.withColumn("_gap", F.coalesce(gap, F.lit(1)))
        .selectExpr("*", "explode(sequence(0, _gap - 1)) AS _offset")
        .selectExpr(
            *keys,
            "date_add(date, _offset) AS date",
            "IF(_offset = 0, sales, 0D) AS sales",
            "IF(_offset = 0, onpromo, 0D) AS onpromo",
            "_offset > 0 AS filled",
        )
        .filter(F.col("date") == period_start("date", freq))
    )


def drop_zero_days(days: DataFrame) -> DataFrame:
    """Keep days with non-zero sales, including negative totals."""
    return days.filter("sales != 0")


def split_holdout(days: DataFrame, keys: Keys, holdout: int = HOLDOUT) -> DataFrame:
    """Add each series' 1-based day index ``t`` and ``n_train``, its day count excluding the last ``holdout``.

    Functions with a ``split_df`` parameter expect this output.
    """
    if holdout < 0:
        raise ValueError(f"holdout must not be negative, but is {holdout}")
    n_days = F.count("*").over(full_series_window(keys))
    return days.select(
        *keys,
        "date",
        "sales",
        "onpromo",
        F.row_number().over(date_ordered_window(keys)).alias("t"),
        F.greatest(n_days - holdout, F.lit(0)).alias("n_train"),
    )


def split_history(
    history: DataFrame,
    keys: Keys,
    holdout: int = HOLDOUT,
    keep_zero_days: bool = False,
    gather: bool = False,
) -> DataFrame:
    """Aggregate store rows into daily totals and apply the train/holdout split.

    Use ``gather`` for store-level series: an extra pass over the keys avoids one of the two shuffles.
    """
    if gather:
        days = gathered_totals(colocate_series_rows(history, keys), keys)
    elif _is_store_level(keys):
        days = repartition_by_series(daily_totals(history, keys), keys)
    else:
        days = daily_totals(history, keys)
    return split_holdout(
        days if keep_zero_days else drop_zero_days(days), keys, holdout
    )


def training_days(split_df: DataFrame, min_days: int = 1) -> DataFrame:
    """Return the training days of series with at least ``min_days``, adding target ``y`` and regressor ``x``."""
    return split_df.filter(f"t <= n_train AND n_train >= {min_days}").selectExpr(
        "*", "log1p(sales) AS y", "onpromo AS x"
    )


def holdout_days(split_df: DataFrame) -> DataFrame:
    """Return the holdout days, each with its corresponding forecast ``step``."""
    return (
        split_df.filter("t > n_train")
        .selectExpr("*", "t - n_train AS step")
        .drop("t", "n_train")
    )


def summarise_training(
    train_df: DataFrame, keys: Keys, *aggregates: Column | str
) -> DataFrame:
    """Return one row per series with ``n_train``, ``fit_end`` and the aggregates, given as SQL or columns.

    Series with sales <= -1 on any training day are dropped because ``ln(1 + sales)`` is undefined.
    """
    base_aggregates = (
        "count(*) AS n_train",
        "max(date) AS fit_end",
        "min(sales) AS _lowest",
    )
    columns = [
        F.expr(agg) if isinstance(agg, str) else agg
        for agg in (*base_aggregates, *aggregates)
    ]
    return train_df.groupBy(*keys).agg(*columns).filter("_lowest > -1").drop("_lowest")


def training_status(split_df: DataFrame, keys: Keys) -> DataFrame:
    """Return each series' ``n_train`` and ``status``: too_short, bad_values or ok."""
    status = """CASE WHEN max(n_train) = 0 THEN 'too_short'
                     WHEN bool_or(t <= n_train AND sales <= -1) THEN 'bad_values'
                     ELSE 'ok' END AS status"""
    return split_df.groupBy(*keys).agg(
        F.max("n_train").alias("n_train"), F.expr(status)
    )


def horizon_steps(horizon: DataFrame, keys: Keys) -> DataFrame:
    """Sum planned promotions per series and future date, adding the forecast ``step`` and ``n_steps``.

    Rows with a null date form an extra group with a null step. Its forecast is null, which
    lets ``join_forecast`` keep those rows with a single join.
    """
    step = F.when(F.isnotnull("date"), F.row_number().over(date_ordered_window(keys)))
    return (
        filter_not_null(horizon, *keys)
        .groupBy(*keys, "date")
        .agg(count_sum("onpromotion").alias("onpromo"), F.count("*").alias("n_rows"))
        .withColumns(
            {
                "step": step.cast("long"),
                "n_steps": F.count("date").over(full_series_window(keys)),
            }
        )
    )


def dated_steps(horizon: DataFrame, keys: Keys) -> DataFrame:
    return horizon_steps(filter_not_null(horizon, "date"), keys)


def period_steps(horizon: DataFrame, keys: Keys, freq: str) -> DataFrame:
    """Return each future period's ``step`` and its promotions, extrapolated from the planned daily mean."""
    days = dated_steps(horizon, keys)
    periods = days.groupBy(*keys, period_start("date", freq).alias("date")).agg(
        F.avg("onpromo").alias("daily")
    )
    step = F.row_number().over(date_ordered_window(keys)).cast("long")
    onpromo = F.col("daily") * period_days("date", freq)
    return periods.select(*keys, "date", step.alias("step"), onpromo.alias("onpromo"))


def join_forecast(
    horizon: DataFrame, forecast: DataFrame, keys: Keys, freq: str = "D"
) -> DataFrame:
    """Join a persisted forecast's ``predicted_sales`` to future store rows, dropping unmatched series."""
    lookup = with_join_hint(forecast.select(*keys, "date", "predicted_sales"))
    same_series = [F.col(f"row.{key}") == F.col(f"forecast.{key}") for key in keys]
    same_period = period_start("row.date", freq).eqNullSafe(F.col("forecast.date"))
    return (
        horizon.alias("row")
        .join(lookup.alias("forecast"), [*same_series, same_period])
        .select(
            "row.id",
            "row.date",
            "row.store_nbr",
            "row.family",
            "forecast.predicted_sales",
        )
    )


def build_chart_rows(
    split_df: DataFrame, forecast: DataFrame, keys: Keys, start_date: str
) -> DataFrame:
    """Union each forecast with its series' history from ``start_date`` onward, labelled by ``kind``.

    ``split_df`` should be materialised or cached, or Spark pushes the join down to the store rows.
    """
    history = split_df.filter(F.col("date") >= F.lit(start_date).cast("date"))
    return (
        history.join(forecast, list(keys), "left_semi")
        .selectExpr(*keys, "'history' AS kind", "date", "sales")
        .union(forecast.selectExpr(*keys, "'forecast'", "date", "predicted_sales"))
    )
