"""Folders on whatever storage the session uses: whether one exists, and putting a finished one in place."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    """A path and its file system, as Spark itself resolves them."""
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(sc._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return fs.exists(p)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it doesn't exist."""
    p, fs = _path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Give a folder its final name in one step. False if ``target`` is there already, which then stays as it is."""
    (s, fs), (t, _) = _path(spark, source), _path(spark, target)
    fs.mkdirs(t.getParent())
    return not fs.exists(t) and fs.rename(s, t)
