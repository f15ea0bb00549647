"""File-system steps the store needs beyond DataFrame reads and writes.

They go through Hadoop's FileSystem API, so the same code works on HDFS, object stores
and local disks. The store only ever removes folders it created in the same run
(its staging folders); folders it retires are moved aside, never deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    fs, p = _fs_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that must not exist yet. It appears whole, by a rename."""
    if exists(spark, path):
        raise FileExistsError(f"{path} was written by another job")
    unfinished = f"{path}.{uuid.uuid4().hex}.tmp"
    fs, p = _fs_path(spark, unfinished)
    stream = fs.create(p)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()
    rename(spark, unfinished, path)


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging output); never call it on user paths."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
