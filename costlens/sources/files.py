"""Directory listing and small text file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import os
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_file_names(spark: SparkSession, directory: str, prefix: str) -> list[str]:
    """Return the sorted names in ``directory`` starting with ``prefix``; empty if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified, since a catalog would resolve a relative path incorrectly."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file, as opposed to a directory or glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a UTF-8 text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _try_hard_link(
    fs: JavaObject, source_path: JavaObject, link_path: JavaObject
) -> bool:
    """Try to hard-link a local file. Unlike a local rename, this never overwrites an existing file."""
    try:
        os.link(
            *(
                fs.makeQualified(path).toUri().getPath()
                for path in (source_path, link_path)
            )
        )
    except OSError:
        return False
    return True


def write_text_atomically(
    spark: SparkSession, directory: str, name: str, text: str
) -> None:
    """Create a text file atomically, so that readers never see a partial write.

    If two jobs write the same file concurrently, only one succeeds, provided that the file system is
    local and supports hard links or, like HDFS, rejects a rename to an existing path.

    Raises:
        FileExistsError: if the file already exists. It is not overwritten.
    """
    fs, target_path = _resolve_hadoop_path(spark, f"{directory}/{name}")
    _, temp_path = _resolve_hadoop_path(spark, f"{directory}/_draft-{uuid.uuid4().hex}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.getUri().getScheme() == "file" and _try_hard_link(fs, temp_path, target_path):
        fs.delete(temp_path, False)
    elif fs.exists(target_path) or not fs.rename(temp_path, target_path):
        fs.delete(temp_path, False)
        raise FileExistsError(f"{directory}/{name} was written by another job")


def ensure_directory(spark: SparkSession, directory: str) -> None:
    """Create ``directory`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    fs.mkdirs(hadoop_path)


def publish_files(spark: SparkSession, staging_dir: str, target_dir: str) -> None:
    """Move Spark's part files from ``staging_dir`` to ``target_dir``, each one atomically.

    This is idempotent: a retry completes an interrupted call.
    """
    for name in list_file_names(spark, staging_dir, "part-"):
        fs, source_path = _resolve_hadoop_path(spark, f"{staging_dir}/{name}")
        _, target_path = _resolve_hadoop_path(spark, f"{target_dir}/{name}")
        if not fs.exists(target_path) and not fs.rename(source_path, target_path):
            raise OSError(f"{staging_dir}/{name} could not be moved to {target_dir}")


def delete_directory(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory created by this job."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    fs.delete(hadoop_path, True)
