"""Hadoop FileSystem helpers for directory listings and marker files on local disk, HDFS or object stores."""

import re
from contextlib import closing

from pyspark.sql import SparkSession

_BUFFER_BYTES = 1 << 16


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with the default scheme and working directory so it resolves identically on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def literal_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted paths of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(f"{folder}/{entry.getPath().getName()}" for entry in entries)


def write_zip_archive(
    spark: SparkSession, source: str, target: str, name: str
) -> list[str]:
    """Zip a file or directory under ``name`` and return the archive's directories. ``target`` must not exist."""
    (source_fs, source_path), (target_fs, target_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    java_zip = spark._jvm.java.util.zip
    io_utils = spark._jvm.org.apache.hadoop.io.IOUtils

    def add_entry(status, entry_name: str) -> None:
        archive.putNextEntry(
            java_zip.ZipEntry(f"{entry_name}/" if status.isDirectory() else entry_name)
        )
        if status.isDirectory():
            directories.append(entry_name)
            for child in source_fs.listStatus(status.getPath()):
                add_entry(child, f"{entry_name}/{child.getPath().getName()}")
        else:
            with closing(source_fs.open(status.getPath())) as input_stream:
                io_utils.copyBytes(input_stream, archive, _BUFFER_BYTES)

    source_status = source_fs.getFileStatus(source_path)
    directories = []
    with closing(
        java_zip.ZipOutputStream(target_fs.create(target_path, False))
    ) as archive:
        archive.setLevel(java_zip.Deflater.NO_COMPRESSION)
        add_entry(source_status, name)
    return directories
