"""Helpers for small files and scratch tables on any file system configured in Spark."""

import atexit
import json
import shutil
import tempfile
import uuid
from contextlib import closing
from typing import Any
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tillwire.session import is_local

_COMPLETE = "_COMPLETE"
_MAX_FILES_TO_STAT = 256
_PARTIAL_WRITE_ERRORS = ("ChecksumException", "EOFException")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def has_entries(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext()


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total size of ``df``'s input files, extrapolating from a sample if there are many."""
    files = sorted(df.inputFiles())
    sampled_paths = (
        _get_fs_and_path(df.sparkSession, unquote(file))
        for file in files[:: len(files) // _MAX_FILES_TO_STAT + 1]
    )
    sizes = [
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in sampled_paths
    ]
    return sum(sizes) * len(files) // max(len(sizes), 1)


def write_bytes(
    spark: SparkSession, path: str, content: bytes, overwrite: bool
) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, overwrite)) as stream:
        stream.write(bytearray(content))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file. Return empty bytes if it is missing or the file system detects a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return b""
    try:
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes())
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in _PARTIAL_WRITE_ERRORS:
            return b""
        raise


def write_document(spark: SparkSession, path: str, document: Any) -> None:
    """Write one small JSON file, such as a marker or a summary."""
    write_bytes(
        spark,
        path,
        json.dumps(document, indent=2, default=str).encode(),
        overwrite=True,
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file. Return None if it is missing or partially written."""
    try:
        return json.loads(read_bytes(spark, path))
    except json.JSONDecodeError:
        return None


def mark_complete(spark: SparkSession, directory: str, lineage: Any = None) -> None:
    """Write a completion marker that records ``lineage``. Overwriting the directory removes it."""
    write_document(spark, f"{directory}/{_COMPLETE}", lineage)


def is_complete(spark: SparkSession, directory: str, lineage: Any = None) -> bool:
    marker_path = f"{directory}/{_COMPLETE}"
    return exists(spark, marker_path) and lineage in (
        None,
        read_json(spark, marker_path),
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session can do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tillwire-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/tillwire/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to Parquet in the shared directory and reading it back.

    The table survives executor loss, and later scans benefit from column pruning.
    """
    path = new_scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
