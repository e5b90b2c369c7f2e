"""Jobs that transform store rows into model inputs and report on data quality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwire.functions import names
from tillwire.functions.numeric import denoised, nan_to_null
from tillwire.operators import scaling, series
from tillwire.operators.series import FAMILY, HOLDOUT, STORE_FAMILY
from tillwire.sources.tables import Inputs, read_table


def family_daily_totals(spark: SparkSession, data: Inputs) -> DataFrame:
    """Aggregate store rows into each family's daily sales and promotions, numbered in date order.

    This is the input to family-level models. Duplicate rows are included, missing values count as 0,
    and missing dates are not filled.
    """
    daily_totals = series.daily_totals(read_table(spark, data, "sales_history"), FAMILY)
    position = (
        F.row_number()
        .over(series.date_ordered_window(FAMILY))
        .cast("long")
        .alias("position")
    )
    return daily_totals.select(
        "family", "date", denoised("sales"), "onpromo", "n_rows", position
    )


def period_totals(spark: SparkSession, data: Inputs) -> DataFrame:
    """Aggregate each store and family by Monday-to-Sunday week (W) and by calendar month (M).

    ``n_days`` counts the distinct dates present in a period, which identifies partial periods.
    """
    history = read_table(spark, data, "sales_history")
    totals = series.period_totals(history, STORE_FAMILY, ("W", "M"))
    return totals.withColumn("sales", denoised("sales"))


def fill_calendar(spark: SparkSession, data: Inputs) -> DataFrame:
    """Zero-fill the missing dates within each store and family's date range.

    After filling, a lag of seven rows is always the same weekday. Added rows are flagged as
    ``filled``.
    """
    daily_totals = series.daily_totals(
        read_table(spark, data, "sales_history"), STORE_FAMILY
    )
    filled = series.fill_calendar(
        series.repartition_by_series(daily_totals, STORE_FAMILY), STORE_FAMILY
    )
    return filled.withColumn("sales", denoised("sales"))


def zero_day_report(
    spark: SparkSession, data: Inputs, *, holdout: int = HOLDOUT
) -> DataFrame:
    """Count each store and family's zero-sales days and flag whether enough history remains.

    Models drop zero-sales days and need at least one training day in addition to the holdout.
    """
    daily_totals = series.daily_totals(
        read_table(spark, data, "sales_history"), STORE_FAMILY
    )
    return daily_totals.groupBy(*STORE_FAMILY).agg(
        F.expr("count(*) AS n_days"),
        F.expr("count_if(sales = 0) AS zero_days"),
        F.expr("count_if(sales != 0) AS remaining_days"),
        F.expr(f"count_if(sales != 0) > {holdout} AS enough_history"),
    )


def holdout_split(
    spark: SparkSession, data: Inputs, *, holdout: int = HOLDOUT
) -> DataFrame:
    """Split each store and family into a training set and a holdout of its last selling days.

    Zero-sales days are dropped first, and series with no remaining training days are excluded.
    ``position`` starts at 1 within each split.
    """
    split = series.split_history(
        read_table(spark, data, "sales_history"), STORE_FAMILY, holdout
    )
    return split.filter("n_train > 0").selectExpr(
        *STORE_FAMILY,
        "date",
        "sales",
        "onpromo",
        "IF(t <= n_train, 'train', 'holdout') AS split",
        "IF(t <= n_train, t, t - n_train) AS position",
    )


def fit_series_scalers(
    spark: SparkSession, data: Inputs, *, holdout: int = HOLDOUT
) -> DataFrame:
    """Fit scalers for log sales and promotions on each store and family's training days.

    ``y`` is ln(1 + sales) and ``x`` is the promotion count. Holdout days are excluded to prevent
    data leakage.
    """
    split = series.split_history(
        read_table(spark, data, "sales_history"), STORE_FAMILY, holdout
    )
    scalers = scaling.fit_scalers(split, STORE_FAMILY)
    return scalers.select(
        *STORE_FAMILY, "n_train", *map(denoised, scaling.SCALER_COLUMNS)
    )


def standardize_series(
    spark: SparkSession, data: Inputs, *, holdout: int = HOLDOUT
) -> DataFrame:
    """Standardize each store and family's training, holdout and horizon days with the same scalers.

    These are the inputs to a scaled model. ``y_scaled`` is null where sales are unknown or their log
    transform is undefined.
    """
    history = series.drop_zero_days(
        series.daily_totals(read_table(spark, data, "sales_history"), STORE_FAMILY)
    )
    horizon = series.dated_steps(read_table(spark, data, "sales_horizon"), STORE_FAMILY)
    columns = (*STORE_FAMILY, "date", "onpromo")
    days = history.selectExpr(*columns, "sales", "false AS future").union(
        horizon.selectExpr(*columns, "NULL", "true")
    )
    numbered = series.split_holdout(
        series.repartition_by_series(days, STORE_FAMILY),
        [*STORE_FAMILY, "future"],
        holdout,
    )
    split_expr = "CASE WHEN future THEN 'horizon' WHEN t <= n_train THEN 'train' ELSE 'holdout' END AS split"
    scaled = scaling.standardize(
        numbered.selectExpr(*columns, "sales", split_expr), STORE_FAMILY
    )
    return scaled.select(
        *STORE_FAMILY, "split", "date", denoised("y_scaled"), denoised("x_scaled")
    )


def horizon_steps(spark: SparkSession, data: Inputs) -> DataFrame:
    """Number each family's future dates as forecast steps, with their planned promotions.

    Missing dates are not counted as steps, just as zero-sales days are not counted in training.
    """
    return series.dated_steps(read_table(spark, data, "sales_horizon"), FAMILY)


def forecast_coverage(
    spark: SparkSession, data: Inputs, *, holdout: int = HOLDOUT
) -> DataFrame:
    """List which store and family series a run would forecast, which it would skip, and why.

    ``status`` is the first match among no_history, too_short, bad_values (a training day with
    sales <= -1), no_horizon and ok. Use this as a cheap check before an expensive run.
    """
    history = series.filter_not_null(
        read_table(spark, data, "sales_history"), *STORE_FAMILY
    )
    horizon = series.filter_not_null(
        read_table(spark, data, "sales_horizon"), *STORE_FAMILY
    )
    is_selling_day = F.expr("date IS NOT NULL AND sales != 0")
    day_index = F.when(
        is_selling_day,
        F.count_if(is_selling_day).over(series.date_ordered_window(STORE_FAMILY)),
    )
    history_stats = (
        series.all_totals(history, STORE_FAMILY)
        .withColumn("t", day_index)
        .groupBy(*STORE_FAMILY)
        .agg(
            F.expr("count(t) AS n_days"),
            F.expr("min(IF(sales <= -1, t, NULL)) AS first_bad"),
        )
    )
    horizon_counts = horizon.groupBy(*STORE_FAMILY).agg(F.count("*").alias("n_rows"))
    return history_stats.join(horizon_counts, list(STORE_FAMILY), "full").selectExpr(
        *STORE_FAMILY,
        "coalesce(n_days, 0) AS selling_days",
        "coalesce(n_rows, 0) AS horizon_rows",
        f"""CASE WHEN n_days IS NULL THEN 'no_history'
                 WHEN n_days <= {holdout} THEN 'too_short'
                 WHEN first_bad <= n_days - {holdout} THEN 'bad_values'
                 WHEN n_rows IS NULL THEN 'no_horizon'
                 ELSE 'ok' END AS status""",
    )


def family_file_names(spark: SparkSession, data: Inputs) -> DataFrame:
    """List the families with their sanitized file names, and flag name collisions.

    Where ``clashes`` is true, files named after the families would overwrite each other.
    """
    history = series.filter_not_null(read_table(spark, data, "sales_history"), "family")
    families = history.groupBy("family").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("store_nbr").alias("n_stores"),
        names.report_name("family").alias("report_name"),
        names.model_name("family").alias("model_name"),
        names.cache_name("family").alias("cache_name"),
    )
    name_counts = [
        F.count("*").over(Window.partitionBy(name))
        for name in ("model_name", "cache_name")
    ]
    return families.withColumn("clashes", F.greatest(*name_counts) > 1)


def approx_sales_profile(spark: SparkSession, data: Inputs) -> DataFrame:
    """Profile each family in one pass: exact row counts, approximate distinct counts and quantiles.

    The sketches have a fixed size, so this is a cheap initial profile for a history of any size.
    """
    history = series.filter_not_null(read_table(spark, data, "sales_history"), "family")
    profile = (
        history.withColumn("sales", nan_to_null("sales"))
        .groupBy("family")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(sales IS NULL) AS n_missing"),
            F.expr("hll_sketch_estimate(hll_sketch_agg(store_nbr)) AS n_stores"),
            F.expr("hll_sketch_estimate(hll_sketch_agg(unix_date(date))) AS n_days"),
            F.expr("approx_percentile(sales, array(0.5, 0.9, 0.99), 2000) AS q"),
        )
    )
    return profile.selectExpr(
        "* EXCEPT (q)", "q[0] AS sales_p50", "q[1] AS sales_p90", "q[2] AS sales_p99"
    )
