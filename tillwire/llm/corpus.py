"""Helpers for reading a corpus, applying text UDFs and sampling labelled examples."""

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwire.llm.arrays import SLICE_BYTES, iter_slices
from tillwire.operators.frames import cached
from tillwire.sources.tables import Inputs, table_path

MAX_EXAMPLES_PER_CLASS = 2000
MAX_EXAMPLE_BYTES_PER_CLASS = 8 << 20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000

TextFunction = Callable[[pa.Array], pa.Array]


def read_corpus_table(spark: SparkSession, data: Inputs, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data, name))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batches at ``BATCH_BYTES``, unless a limit is already configured.

    By default a batch can reach 64 MB, and each task holds two off-heap copies plus one in Python.
    The limit does not affect results, and a text that exceeds it is still sent in full.
    """
    if not spark.conf.get(ARROW_BATCH_BYTES_KEY, None):
        spark.conf.set(ARROW_BATCH_BYTES_KEY, BATCH_BYTES)


def resolve_tokenizer_path(name: str) -> str:
    """Resolve a bare file name against ``TOKENIZER_DIR``, and return any other path unchanged."""
    if os.path.dirname(name):
        return name
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"Give the path of {name}, or set TOKENIZER_DIR to its folder")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` deterministically hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def apply_text_udf(
    make_text_fn: Callable[[], TextFunction],
    data_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply an Arrow UDF to ``text`` in slices of about ``slice_bytes`` bytes, without a shuffle.

    Each task calls ``make_text_fn`` once, so the function it returns can keep a per-task cache.
    Only the text column is sent to Python, and a text is never split across slices.
    """

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text_fn = make_text_fn()
        for texts in batches:
            yield from map(text_fn, iter_slices(texts, slice_bytes))
        # Spark reuses the Python worker, which would otherwise retain this task's peak memory.
        del text_fn
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    # Spark would inline a deterministic UDF into every filter and projection that uses its result.
    return F.arrow_udf(compute, data_type).asNondeterministic()(sanitized_text())


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect a stratified sample of full texts and labels, up to ``max_docs`` and ``max_bytes`` per class.

    Sampling uses a hash of ``doc_id``, so it is independent of partitioning. It runs on ids only,
    so the corpus is scanned but not shuffled. Labels other than 0 and 1 and labels with no matching
    document are ignored. For duplicate ids, the highest label and the first text in sort order
    are used. Identical texts are deduplicated within each class.
    """
    valid_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    negatives, positives = (
        valid_labels.filter(F.col("label") == y).orderBy("draw").limit(max_docs)
        for y in (0, 1)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(negatives.union(positives)), "doc_id")
        .groupBy("draw", "label")
        .agg(F.min(sanitized_text()).alias("text"))
    )
    with cached(examples):
        remaining_bytes = [max_bytes, max_bytes]
        excluded_hashes = []
        for id_hash, label, size in sorted(
            examples.select("draw", "label", F.octet_length("text")).collect()
        ):
            if size <= remaining_bytes[label]:
                remaining_bytes[label] -= size
            else:
                excluded_hashes.append(id_hash)
        rows = sorted(examples.filter(~F.col("draw").isin(excluded_hashes)).collect())
    unique_examples = dict.fromkeys((row.text, row.label) for row in rows)
    texts = pa.array([text for text, _ in unique_examples], pa.large_string())
    return texts, np.array([label for _, label in unique_examples], np.int64)
