"""Helpers for finding, creating and moving files through Spark's Hadoop FileSystem API."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_CONF = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within the same file system."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the last write to ``folder``, made with ``SUCCESS_MARKER_CONF``, completed."""
    return bool(find(spark, f"{folder}/{SUCCESS_MARKER}"))


def get_sibling_path(folder: str, suffix: str) -> str:
    """Return a suffixed sibling path, which does not appear in listings of ``folder``."""
    return f"{folder.rstrip('/')}_{suffix}"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
