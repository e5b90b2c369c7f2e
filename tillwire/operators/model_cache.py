"""An append-only Parquet cache of fitted models that avoids refitting unchanged series."""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwire.operators import arima
from tillwire.operators.series import Keys, summarise_training, training_days
from tillwire.session import task_count
from tillwire.sources import storage

log = logging.getLogger(__name__)

FITS_PER_TASK_AND_WAVE = 2_000


def fit_or_load_models(
    split_df: DataFrame,
    keys: Keys,
    spec: arima.ModelSpec,
    path: str,
    wave_size: int | None = None,
) -> DataFrame:
    """Load each usable series' model from ``path``, fitting and appending any that are missing.

    A cached model is reused only if its ``fingerprint``, a hash of the model spec and all its
    training data, still matches. Missing models are fitted in batches of about ``wave_size``
    series. Each batch is committed separately, so an interrupted run loses at most one.
    ``split_df`` is read several times and should be cached.
    """
    spark = split_df.sparkSession
    cache_keys = [*keys, "fingerprint"]
    fingerprint = F.bit_xor(F.xxhash64(F.lit(repr(spec)), "date", "sales", "onpromo"))
    required = summarise_training(
        training_days(split_df, spec.min_days), keys, fingerprint.alias("fingerprint")
    ).select(*cache_keys)

    def fit_models(series: DataFrame) -> DataFrame:
        return arima.fit(split_df.join(series, list(keys)), cache_keys, spec).drop(
            "candidates"
        )

    missing = required
    if storage.exists(spark, path):
        existing = spark.read.schema(required.schema).parquet(path)
        missing = required.join(existing, cache_keys, "left_anti")
    missing = storage.materialize(missing)
    n_missing = missing.count()
    log.info("%d series have no current model in %s", n_missing, path)

    n_batches = max(
        1,
        math.ceil(
            n_missing / (wave_size or FITS_PER_TASK_AND_WAVE * task_count(spark))
        ),
    )
    for batch_id in range(n_batches):
        models = fit_models(
            missing.filter(F.pmod(F.xxhash64(*keys), F.lit(n_batches)) == batch_id)
        )
        if n_missing or not storage.exists(spark, path):
            models.write.mode("append").parquet(path)
    cached_models = spark.read.schema(models.schema).parquet(path)
    # Deduplicate, because an append can also commit finished task output from a killed write.
    return cached_models.join(required, cache_keys, "left_semi").dropDuplicates(
        list(keys)
    )
