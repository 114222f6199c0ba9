"""File system utilities for local, HDFS and object store paths."""

import uuid
from collections.abc import Iterable
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1024 * 1024


class StoredFile(NamedTuple):
    """A file's fully qualified URI and size in bytes."""

    uri: str
    size: int


def join(folder: str, *names: str) -> str:
    """Join the path segments in ``names`` onto ``folder``."""
    return "/".join([str(folder).rstrip("/"), *names])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _java_array(spark: SparkSession, element_class, values: list):
    array = spark.sparkContext._gateway.new_array(element_class, len(values))
    array[:] = values
    return array


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_missing_or_empty(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is missing or an empty directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return not (fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext())


def file_size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def glob_files(spark: SparkSession, folder: str, pattern: str) -> list[StoredFile]:
    """List the files under ``folder`` that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, join(folder, pattern))
    statuses = fs.globStatus(hadoop_path) or []
    return [
        StoredFile(status.getPath().toString(), status.getLen()) for status in statuses
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Write a small UTF-8 file, creating parent directories as needed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content.encode())
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Atomically rename a file within its file system, overwriting ``target`` if it exists."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, source_path = _get_fs_and_path(spark, source)
    options = _java_array(
        spark, hadoop.Options.Rename, [hadoop.Options.Rename.OVERWRITE]
    )
    context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    context.rename(source_path, fs.makeQualified(hadoop.Path(target)), options)


def can_concatenate(spark: SparkSession, path: str) -> bool:
    """Return whether the file system for ``path`` supports native concatenation."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def concatenate_files(spark: SparkSession, sources: Iterable[str], target: str) -> None:
    """Concatenate ``sources`` into a new file by streaming their bytes in order."""
    fs, target_path = _get_fs_and_path(spark, target)
    with closing(fs.create(target_path, False)) as sink:
        for source in sources:
            with closing(fs.open(_get_fs_and_path(spark, source)[1])) as stream:
                spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                    stream, sink, _COPY_BUFFER_BYTES
                )


def concatenate(spark: SparkSession, first: str, others: list[str]) -> None:
    """Append ``others`` to ``first`` with a native concat. HDFS does this without moving data."""
    fs, target_path = _get_fs_and_path(spark, first)
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    fs.concat(
        target_path, _java_array(spark, path_class, list(map(path_class, others)))
    )


def create_temp_dir(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    path = join(parent, f"{label}-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


class ManagedDirectories:
    """Tracks the directories an operation creates, so that cleanup deletes only those."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: set[str] = set()

    def claim(self, path: str) -> str:
        """Register ``path`` for cleanup before it is created. Existing paths are not registered."""
        if not exists(self._spark, path):
            self._paths.add(path)
        return path

    def release(self, paths: Iterable[str] | None = None) -> None:
        """Delete the registered directories in ``paths``, or all registered ones by default."""
        for path in self._paths & set(self._paths if paths is None else paths):
            fs, hadoop_path = _get_fs_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._paths.discard(path)
