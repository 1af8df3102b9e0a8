"""Folders and small text files on the storage that Spark writes to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str, folders: bool = True) -> list[str]:
    """Names of the folders, or else of the files, in ``path``, in order; hidden and unfinished ones left out."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory() == folders]
    return sorted(name for name in names if name[0] not in "._")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a file that others see only once it is complete."""
    fs, unfinished = _fs(spark, f"{folder}/_{uuid.uuid4().hex}")
    stream = fs.create(unfinished, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if not fs.rename(unfinished, _fs(spark, f"{folder}/{name}")[1]):
        raise OSError(f"cannot create {folder}/{name}")
