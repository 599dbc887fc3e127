"""Lightweight metadata operations using Spark's Hadoop file systems."""

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. The file must not already exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, relative to ``folder``."""
    fs, hadoop_path = get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    matches = (
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )
    return sorted(
        "/".join(path.split("/")[-pattern.count("/") - 1 :]) for path in matches
    )


def list_visible_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    """Recursively yield the relative path and modification time (ms) of files visible to Spark."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
        if (name := status.getPath().getName()).startswith((".", "_")):
            continue
        if status.isDirectory():
            nested_files = list_visible_files(spark, f"{folder}/{name}")
            yield from (
                (f"{name}/{path}", modified_ms) for path, modified_ms in nested_files
            )
        else:
            yield name, status.getModificationTime()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. The target must not already exist."""
    (fs, src), (_, dst) = get_fs_and_path(spark, source), get_fs_and_path(spark, target)
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")
