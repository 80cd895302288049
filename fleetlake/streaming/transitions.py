"""Incremental tracking of delay state transitions from reports that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.analytics.delays import STATE_COLUMNS, TRANSITION_SCHEMA
from fleetlake.jobs.incremental import StateHistory
from fleetlake.sources.parquet import (
    PartitionedTable,
    partition_date,
    key_bucket,
    read_partitioned_table,
)
from fleetlake.sources.tables import POSITION_KEY
from fleetlake.streaming.runner import run_batches


def maintain_transitions(
    positions: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
    buckets: int | None = None,
) -> None:
    """Maintain the transitions table, retracting rows that a late report invalidates or splits.

    A report may fall anywhere in a vehicle's history, so the full history must remain available.
    It is stored as Parquet with the checkpoint, partitioned by vehicle bucket and date, and each
    micro-batch reads only the affected partitions. A state store would need one unbounded value
    per vehicle.
    """
    bucket = key_bucket(positions.sparkSession, path, "vehicle_id", buckets)
    partition_spec = {
        "bucket": bucket,
        "service_date": partition_date("curr_timestamp"),
    }

    def process_batch(batch_df: DataFrame, _: int) -> None:
        spark = batch_df.sparkSession
        with StateHistory(spark, f"{checkpoint}/history", bucket).add(batch_df) as (
            affected_days,
            transitions,
        ):
            PartitionedTable(spark, path, TRANSITION_SCHEMA, partition_spec).replace(
                affected_days, transitions
            )

    valid_positions = positions.select(*STATE_COLUMNS).dropna(subset=list(POSITION_KEY))
    run_batches(valid_positions, process_batch, checkpoint, every)


def read_transitions(spark: SparkSession, path: str) -> DataFrame:
    """Read the transitions table."""
    return read_partitioned_table(spark, path, TRANSITION_SCHEMA)
