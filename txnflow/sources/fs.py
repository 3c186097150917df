"""Listing and renaming for any Hadoop path (local, HDFS, object stores).

Spark has no DataFrame API to list or rename folders, so this one helper reaches the
Hadoop FileSystem through the session's JVM gateway; it is the only place
that does.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or folder; ``target`` must not exist."""
    fs, source = _fs_and_path(spark, path)
    if not fs.rename(source, _fs_and_path(spark, target)[1]):
        raise OSError(f"could not rename {path} to {target}")
