"""File operations using the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

REPLACED_FOLDER = ".replaced"


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and the fully qualified path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` already exists."""
    if exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")


def list_file_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def delete_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Only use on uniquely named folders the caller made this run."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.delete(hadoop_path, True)


def write_file(spark: SparkSession, path: str, content: str | bytes = "") -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content.encode() if isinstance(content, str) else content)


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _resolve_path(spark, source)
    target_path = _resolve_path(spark, target)[1]
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def publishing(
    spark: SparkSession, path: str, *, overwrite: bool = False
) -> Iterator[str]:
    """Yield a staging path that is moved to ``path`` if the ``with`` block succeeds.

    Fails fast if ``path`` exists, unless ``overwrite`` is set. In that case the old output is
    backed up to a sibling ``.replaced`` folder, so a mistyped path cannot cause data loss.
    """
    if not overwrite:
        require_path_absent(spark, path)
    fs, hadoop_path = _resolve_path(spark, path)
    parent = hadoop_path.getParent().toString().rstrip("/")
    timestamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    unique_name = f"{hadoop_path.getName()}-{timestamp}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{parent}/.draft-{unique_name}"
    try:
        yield staging_path
        if overwrite and fs.exists(hadoop_path):
            _move(spark, path, f"{parent}/{REPLACED_FOLDER}/{unique_name}")
        require_path_absent(spark, path)
        _move(spark, staging_path, path)
    finally:
        delete_owned_folder(spark, staging_path)
