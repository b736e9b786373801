"""Small file-system operations through Hadoop, so any Spark-supported store works."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names directly under a folder, in order; none if there is no such folder."""
    fs, p = _fs_and_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Make a new file appear complete or not at all; an existing file of that name is an error."""
    draft = f"{path}.{uuid.uuid4().hex[:8]}.draft"
    write_text(spark, draft, text)
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p) or not fs.rename(fs.resolvePath(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(draft)), p):
        raise RuntimeError(f"{path} was written by someone else")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")
