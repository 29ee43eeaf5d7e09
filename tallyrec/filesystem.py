"""Small-file operations on any Hadoop-compatible file system (HDFS, object stores, local disk)."""

from __future__ import annotations

import re
import urllib.parse
import uuid

from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    """Join ``folder`` and ``parts`` into a path."""
    return "/".join([str(folder).rstrip("/"), *parts])


def path_of(file_name: str) -> str:
    """Decode a file URI and escape its glob characters, so that the path matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", urllib.parse.unquote(file_name))


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    fs, hadoop_path = resolve(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
