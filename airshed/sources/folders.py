"""Hadoop FileSystem helpers for table storage on any file system that Spark supports."""

import contextlib
import re
import uuid

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def literal(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def create(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, path: str, pattern: str = "") -> list[str]:
    """Return the fully qualified paths matching ``pattern`` under ``path``. An empty pattern matches ``path`` itself."""
    fs, glob_path = _get_filesystem_and_path(spark, f"{literal(path)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(glob_path) or []]


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with contextlib.closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file. An existing file is never overwritten."""
    staging_path = f"{path}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, staging_path)
    with contextlib.closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())
    rename_new(spark, staging_path, path)


def rename_new(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising ``FileExistsError`` if ``target`` already exists or the rename fails."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    # Detect a race: if the target is created between the check and the rename, Hadoop moves the source inside it.
    if (
        fs.exists(target_path)
        or not fs.rename(source_path, target_path)
        or exists(spark, f"{target}/{source_path.getName()}")
    ):
        raise FileExistsError(
            f"Could not create {target}; another run may have written it first."
        )
