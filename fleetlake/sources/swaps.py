"""Dynamic partition overwrite, with recovery from interrupted commits.

Spark writes the new partitions once, to a staging directory inside the table, and adds a success
marker. Only then does it swap them in, one at a time. A crash during the swap leaves the marked
directory behind, so readers can reject the table and the next writer can roll the swap forward.
"""

from __future__ import annotations

from collections.abc import Sequence
from posixpath import basename, dirname
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetlake.session import session_settings
from fleetlake.sources.paths import (
    SUCCESS_MARKER_CONF,
    SUCCESS_MARKER,
    find,
    move,
    touch,
)

STAGING_PREFIX = ".spark-staging-"
DAMAGED_MARKER = "_DAMAGED"
# Opening a file has a fixed cost regardless of row count, so small writes should use all cores too.
SMALL_WRITE_PARALLELISM_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"
}
# Partition type inference would read route 007 as the number 7.
NO_PARTITION_TYPE_INFERENCE_CONF = {
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false"
}


class IncompleteTableError(RuntimeError):
    """Raised when a partition overwrite has been only partially committed."""


def write_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Overwrite the partitions present in ``df``, or append to them in ``append`` mode.

    ``df`` may be read from those same partitions. Rebalancing writes one file per small partition
    and splits large ones across tasks. If storage fails mid-swap, Spark discards the staged data.
    The swap then cannot be rolled forward, so the table is marked as damaged.
    """
    spark = df.sparkSession
    sorted_df = df.hint("rebalance", *partition_by).sortWithinPartitions(
        *partition_by, *sort_by
    )
    writer = sorted_df.write.options(
        partitionOverwriteMode="dynamic", **SUCCESS_MARKER_CONF
    )
    try:
        with session_settings(spark, SMALL_WRITE_PARALLELISM_CONF):
            writer.parquet(path, mode=mode, partitionBy=list(partition_by))
    except Exception:
        if _has_missing_files(df, path) and not _find_interrupted_swaps(spark, path):
            touch(spark, f"{path}/{DAMAGED_MARKER}")
        raise


def require_complete_table(spark: SparkSession, path: str) -> None:
    """Raise ``IncompleteTableError`` on a mid-swap or damaged table to prevent partial reads."""
    if _find_interrupted_swaps(spark, path):
        raise IncompleteTableError(
            f"a write to {path} is unfinished; let it end, or run it again"
        )
    if find(spark, f"{path}/{DAMAGED_MARKER}"):
        raise IncompleteTableError(
            f"a failed write damaged {path}; restore it, then remove {DAMAGED_MARKER}"
        )


def recover_interrupted_swaps(
    spark: SparkSession,
    path: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str] = (),
) -> None:
    """Commit the partitions staged by an interrupted write. Every writer calls this first."""
    staging_dirs = _find_interrupted_swaps(spark, path)
    for staging_dir in [
        d
        for d in staging_dirs
        if _restore_staged_partitions(spark, d, len(partition_by))
    ]:
        with session_settings(spark, NO_PARTITION_TYPE_INFERENCE_CONF):
            staged_df = spark.read.parquet(staging_dir)
        string_casts = {name: col(name).cast("string") for name in partition_by}
        write_partitions(
            staged_df.withColumns(string_casts), path, partition_by, sort_by
        )
    for staging_dir in staging_dirs:
        move(spark, f"{staging_dir}/{SUCCESS_MARKER}", f"{staging_dir}/_ROLLED_FORWARD")


def _find_interrupted_swaps(spark: SparkSession, path: str) -> list[str]:
    return list(map(dirname, find(spark, f"{path}/{STAGING_PREFIX}*/{SUCCESS_MARKER}")))


def _restore_staged_partitions(
    spark: SparkSession, staging_dir: str, depth: int
) -> bool:
    """Restore partially moved partitions to staging and return whether any are staged.

    Object stores move files one at a time, so a swap can be interrupted mid-partition.
    """
    table_path = dirname(staging_dir)
    job_id = basename(staging_dir).removeprefix(STAGING_PREFIX)
    staged_files = {
        file.removeprefix(staging_dir)
        for file in find(spark, f"{staging_dir}/{'*/' * depth}part-*")
    }
    for partition in set(map(dirname, staged_files)):
        for moved_file in find(spark, f"{table_path}{partition}/part-*{job_id}*"):
            if moved_file.removeprefix(table_path) not in staged_files:
                move(
                    spark, moved_file, staging_dir + moved_file.removeprefix(table_path)
                )
    return bool(staged_files)


def _has_missing_files(df: DataFrame, path: str) -> bool:
    """Return whether any partition that ``df`` reads from this table has lost its files."""
    spark = df.sparkSession
    table_prefixes = tuple(
        f"{urlsplit(table_uri).path}/" for table_uri in find(spark, path)
    )
    sample_file_by_dir = {dirname(file): unquote(file) for file in df.inputFiles()}
    table_files = (
        file
        for file in sample_file_by_dir.values()
        if urlsplit(file).path.startswith(table_prefixes)
    )
    return not all(find(spark, file) for file in table_files)
