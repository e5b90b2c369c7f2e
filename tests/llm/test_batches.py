import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillwire.llm.corpus import (
    BATCH_BYTES,
    ARROW_BATCH_BYTES_KEY,
    apply_text_udf,
    limit_arrow_batch_size,
)


@pytest.mark.parametrize("own_limit", [None, 500_000])
def test_arrow_batch_size_respects_default_or_session_limit(spark, conf, own_limit):
    conf(ARROW_BATCH_BYTES_KEY, own_limit or BATCH_BYTES)
    if own_limit is None:
        spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    limit_arrow_batch_size(spark)
    docs = spark.range(0, 300, 1, 1).select(
        F.rpad(F.col("id").cast("string"), 50_000, "x").alias("text")
    )
    batch_bytes = apply_text_udf(
        lambda: lambda texts: pa.repeat(texts.nbytes, len(texts)), "bigint", 1 << 30
    )
    sizes = [size for (size,) in docs.select(batch_bytes).collect()]
    assert len(sizes) == 300 and max(sizes) == pytest.approx(
        own_limit or BATCH_BYTES, abs=60_000
    )
