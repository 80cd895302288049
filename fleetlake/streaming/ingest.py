"""Streaming ingestion of vehicle snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.feeds.vehicles import select_valid_positions, parse_vehicle_records
from fleetlake.jobs.ingest import (
    default_quarantine_path,
    fetch_snapshots,
    ingest_documents,
)
from fleetlake.jobs.landing import stream_manifests
from fleetlake.operators.dedup import deduplicate_by_max
from fleetlake.sources.lake import Lake
from fleetlake.sources.parquet import (
    PartitionedTable,
    key_bucket,
    read_partitioned_table,
)
from fleetlake.sources.tables import POSITION_SCHEMA
from fleetlake.streaming.runner import run_batches

LATEST_SCHEMA = f"{POSITION_SCHEMA}, poll_id bigint, entry_index int"
LATEST_ENTRY_ORDER = ("event_timestamp", "poll_id", "entry_index")


def stream_snapshots(
    spark: SparkSession, raw_path: str, manifests_per_batch: int = 100
) -> DataFrame:
    """Stream the ``source`` key and ``body`` of each snapshot file landed under ``raw_path``.

    Files are discovered from landing manifests and read whole, so multiline documents are allowed.
    """
    return fetch_snapshots(
        stream_manifests(spark, raw_path, manifests_per_batch), raw_path
    )


def merge_snapshots_into_lake(
    snapshots: DataFrame,
    lake_path: str,
    checkpoint: str,
    every: str | None = None,
    quarantine_path: str | None = None,
) -> None:
    """Merge a stream of snapshots with ``source`` and ``body`` columns into the lake.

    Reports are deduplicated against the lake by vehicle and timestamp, so the stream is stateless
    and each report is ingested exactly once, even if it arrives late or is redelivered.
    """
    resolved_quarantine_path = quarantine_path or default_quarantine_path(lake_path)

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        ingest_documents(
            batch_df, Lake(batch_df.sparkSession, lake_path), resolved_quarantine_path
        )

    run_batches(snapshots, merge_batch, checkpoint, every)


def maintain_latest_state(
    polls: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
    buckets: int | None = None,
) -> None:
    """Maintain each vehicle's latest entry, breaking ties by highest poll ID, then entry index.

    The table is bucketed by vehicle, and a micro-batch rewrites only buckets with a newer entry.
    """
    entries = select_valid_positions(
        parse_vehicle_records(polls.select("poll_id", "body")), "poll_id", "entry_index"
    )
    partition_spec = {
        "bucket": key_bucket(polls.sparkSession, path, "vehicle_id", buckets)
    }

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        latest_entries = deduplicate_by_max(
            batch_df, ["vehicle_id"], LATEST_ENTRY_ORDER
        )
        table = PartitionedTable(
            batch_df.sparkSession, path, LATEST_SCHEMA, partition_spec
        )
        table.upsert(latest_entries, ["vehicle_id"], LATEST_ENTRY_ORDER)

    run_batches(entries, upsert_batch, checkpoint, every)


def read_latest_state(spark: SparkSession, path: str) -> DataFrame:
    """Read each vehicle's latest position and state, with the ID of the source poll."""
    return read_partitioned_table(spark, path, LATEST_SCHEMA).drop("entry_index")
