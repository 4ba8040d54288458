"""Small-file I/O and directory helpers for any Hadoop file system available to the session."""

import json
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def split(path: str) -> tuple[str, str]:
    """Split a path into its parent directory and base name."""
    folder, name = posixpath.split(path.rstrip("/"))
    return folder or ".", name


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create a small JSON file atomically, so readers never see a partial write.

    Raises ``FileExistsError`` if another writer has already created the file.
    """
    folder, name = split(path)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    _, staging_path = resolve_hadoop_path(spark, f"{folder}/.{name}.{uuid4().hex}")
    stream = fs.create(staging_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(staging_path, hadoop_path):
        raise FileExistsError(path)


def make_staging_path(folder: str) -> str:
    """Return a unique staging path under ``folder`` that readers of the directory ignore."""
    return f"{folder}/_drafts/{uuid4().hex}"


def promote_staged_path(
    spark: SparkSession, draft: str, folder: str, name: str
) -> None:
    """Move the staged path ``draft``, if it exists, to ``folder/name``.

    An existing target is first moved under ``folder/_replaced``, even if nothing was staged.
    """
    path = f"{folder}/{name}"
    if exists(spark, path):
        _move(spark, path, f"{folder}/_replaced/{uuid4().hex}/{name}")
    if exists(spark, draft):
        _move(spark, draft, path)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` if the block exits without an error."""
    folder, name = split(path)
    staging_path = make_staging_path(folder)
    yield staging_path
    promote_staged_path(spark, staging_path, folder, name)


def _move(spark: SparkSession, source: str, target: str) -> None:
    make_directory(spark, split(target)[0])
    fs, source_path = resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")
