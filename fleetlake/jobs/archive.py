"""Archive old, fully processed snapshots in a compact table so the raw files can be deleted.

This module deletes nothing. ``removable`` lists the snapshots confirmed to be in the archive, for
use with the object store's bulk delete. That process must delete each snapshot before its marker,
or the snapshot becomes pending again. It must also skip both the snapshot and its marker if the
snapshot's modification time differs from the listed one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from fleetlake.jobs import ingest
from fleetlake.sources.parquet import PartitionedTable, partition_date
from fleetlake.workspace import materialize

ARCHIVE_SCHEMA = "object_key string, modified_at timestamp_ntz, body string"
VERSION_KEY = ["object_key", "modified_at"]


def archive_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the archive table: one row per snapshot version, partitioned by landing date."""
    return PartitionedTable(
        spark, path, ARCHIVE_SCHEMA, {"landed_date": partition_date("modified_at")}
    )


def archive_snapshots(
    inventory: DataFrame, raw_path: str, archive_path: str, cutoff: datetime
) -> int:
    """Append eligible snapshots missing from the archive, even malformed ones; return the count.

    A snapshot in the bucket ``inventory`` is eligible if its marker is at least as recent as the
    snapshot and older than ``cutoff``. Only missing bodies are fetched and only the relevant date
    partitions are read, so the job is idempotent and can be restarted at any point. The run fails
    if an eligible snapshot is in neither the raw store nor the archive.
    """
    table = archive_table(inventory.sparkSession, archive_path)
    table.recover()
    eligible = materialize(_select_archivable_snapshots(inventory, cutoff), "due")
    unarchived = materialize(
        eligible.join(table.read_around(eligible), VERSION_KEY, "left_anti"), "missing"
    )
    if count := unarchived.count():
        table.append(
            ingest.fetch_snapshots(unarchived, raw_path, *VERSION_KEY).drop("source"),
            VERSION_KEY,
        )
    return count


def removable(inventory: DataFrame, archive_path: str, cutoff: datetime) -> DataFrame:
    """Return ``object_key``, ``modified_at`` and ``marker_key`` of eligible, archived snapshots."""
    eligible = materialize(
        _select_archivable_snapshots(inventory, cutoff).drop("key"), "due"
    )
    archived = archive_table(inventory.sparkSession, archive_path).read_around(eligible)
    return eligible.join(archived, VERSION_KEY, "left_semi")


def _select_archivable_snapshots(inventory: DataFrame, cutoff: datetime) -> DataFrame:
    if cutoff.tzinfo is not None:
        raise ValueError(
            "give the cut-off as the inventory gives its times, without a zone"
        )
    marked_at = col("marked_at")
    cutoff_ts = lit(cutoff.isoformat()).cast("timestamp_ntz")
    key = concat("slot", lit(ingest.SNAPSHOT_SUFFIX))
    marker_key = concat(
        lit(ingest.CHECKPOINT_PREFIX), "slot", lit(ingest.MARKER_SUFFIX)
    )
    return (
        ingest.get_slot_timestamps(inventory)
        .filter((col("landed_at") <= marked_at) & (marked_at < cutoff_ts))
        .select(
            key.alias("key"),
            concat(lit(ingest.RAW_PREFIX), key).alias("object_key"),
            col("landed_at").alias("modified_at"),
            marker_key.alias("marker_key"),
        )
    )
