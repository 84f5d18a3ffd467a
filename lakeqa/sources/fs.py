"""Small file-system helpers over the Hadoop FileSystem of the session.

They work for every store Spark can write to (local disk, HDFS, object stores), which
Python's own ``os`` functions would not.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the directories directly under ``path``; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def child_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Names of the files directly in ``path`` and their sizes in bytes."""
    fs, p = _fs(spark, path)
    return {str(s.getPath().getName()): int(s.getLen()) for s in fs.listStatus(p) if s.isFile()}


def has_file(spark: SparkSession, path: str, name: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, name)))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Whether a file lies directly in ``path``, or it is a file itself."""
    fs, p = _fs(spark, path)
    return any(s.isFile() for s in fs.listStatus(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src``, which this run has written, to the new path ``dst``: at once on HDFS and local disks."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"cannot move {src} to {dst}")


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a path this process created in the same run (staging output only)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
