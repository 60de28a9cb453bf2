"""File utilities built on the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> None:
    """Fail fast if a source path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Source not found: {path}")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def names(spark: SparkSession, directory: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def max_file_name(spark: SparkSession, directory: str, pattern: str) -> str | None:
    """Return the lexicographically last name matching a glob, or None. Unlike `names`, this fetches only one name."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{literal(directory)}/{pattern}")
    sorted_statuses = fs.globStatus(hadoop_path)
    return sorted_statuses[-1].getPath().getName() if sorted_statuses else None


def check_no_hidden_files(spark: SparkSession, path: str, suffix: str) -> None:
    """Raise if `path` is a hidden file or contains one matching `suffix`, since Spark would silently skip it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    name = hadoop_path.getName()
    hidden_paths = (
        [path] if name.startswith(("_", ".")) and is_file(spark, path) else []
    )

    def glob_statuses(pattern: str):
        return fs.globStatus(_resolve_hadoop_path(spark, pattern)[1]) or ()

    dir_glob = literal(path)
    while not hidden_paths and glob_statuses(f"{dir_glob}/*"):
        hidden_paths = [
            status.getPath().toString()
            for status in glob_statuses(f"{dir_glob}/[_.]*{suffix}")
        ]
        dir_glob += "/[^_.]*"
    if hidden_paths:
        raise ValueError(
            f"{hidden_paths[0]} cannot be read, because its name starts with _ or a dot; rename it"
        )


def list_data_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list a directory's non-empty data files with their `path`, `length` and `modificationTime`."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(literal(directory)).drop("content")


def fingerprint(spark: SparkSession, path: str) -> tuple:
    """Return a fingerprint that changes whenever a file at or under `path` is added, replaced or deleted."""
    require_exists(spark, path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isFile():
        return status.getLen(), status.getModificationTime()
    files_df = list_data_files(spark, path)
    return tuple(files_df.agg(count("*"), bit_xor(xxhash64(*files_df.columns))).first())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise FileExistsError if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already")
    _, temp_path = _resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} exists already")


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a randomly named directory that is deleted on application exit, and return its path.

    These directories are the only paths that the library deletes directly.
    """
    path = f"{parent.rstrip('/')}/tallyhouse-{uuid.uuid4().hex}"
    fs, temp_dir = _resolve_hadoop_path(spark, path)
    fs.mkdirs(temp_dir)
    fs.deleteOnExit(temp_dir)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a directory from `create_temporary_folder` and delete it when the context exits."""
    path = create_temporary_folder(spark, parent)
    fs, temp_dir = _resolve_hadoop_path(spark, path)
    try:
        yield path
    finally:
        fs.delete(temp_dir, True)
        fs.cancelDeleteOnExit(temp_dir)
