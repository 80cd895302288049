"""Streaming counts over time windows.

Counts are held in Spark's state store, and each micro-batch upserts those that changed. Windows
never close, so late rows are always counted; state grows with time and routes, not with row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetlake.analytics.punctuality import sliding_delay_rate
from fleetlake.feeds.monitoring import hourly_health
from fleetlake.sources.parquet import (
    PartitionedTable,
    partition_date,
    read_partitioned_table,
)
from fleetlake.streaming.runner import run_batches

# After partial aggregation, the state store receives only a few thousand counts a day. Each state
# partition writes files on every micro-batch, so use a few partitions rather than one per core.
STATE_PARTITIONS = 4

HEALTH_SCHEMA = (
    "run_hour timestamp_ntz, failed_polls bigint, malformed_polls bigint, error_polls bigint, "
    "clean_polls bigint, vehicle_entries bigint"
)
WINDOW_SCHEMA = (
    "route string, window_start timestamp_ntz, reports bigint, delayed_reports bigint, "
    "delayed_share double"
)


def maintain_feed_health(
    polls: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> None:
    """Maintain hourly counts of failed, malformed, error and clean polls."""
    upsert_batch = partial(_store, path=path, schema=HEALTH_SCHEMA, keys=["run_hour"])
    run_batches(
        hourly_health(polls),
        upsert_batch,
        checkpoint,
        every,
        _get_state_partition_settings(state_partitions),
    )


def read_feed_health(spark: SparkSession, path: str) -> DataFrame:
    """Read the hourly poll counts."""
    return read_partitioned_table(spark, path, HEALTH_SCHEMA)


def maintain_delay_windows(
    positions: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> None:
    """Maintain each route's delay rate over one-hour windows that slide every 15 minutes."""
    upsert_batch = partial(
        _store, path=path, schema=WINDOW_SCHEMA, keys=["window_start", "route"]
    )
    windows = sliding_delay_rate(positions)
    run_batches(
        windows,
        upsert_batch,
        checkpoint,
        every,
        _get_state_partition_settings(state_partitions),
    )


def read_delay_windows(spark: SparkSession, path: str) -> DataFrame:
    """Read the sliding-window delay rates."""
    return read_partitioned_table(spark, path, WINDOW_SCHEMA)


def _store(
    counts: DataFrame, _: int, path: str, schema: str, keys: Sequence[str]
) -> None:
    """Upsert changed counts, partitioned by the date of the first key column.

    Counts only increase, so the row with the higher counts is the newer one.
    """
    table = PartitionedTable(
        counts.sparkSession, path, schema, {"service_date": partition_date(keys[0])}
    )
    table.upsert(
        counts, keys, newest_by=[name for name in counts.columns if name not in keys]
    )


def _get_state_partition_settings(num_partitions: int) -> dict[str, str]:
    """Return the setting for the state partition count.

    It applies only to a new checkpoint; an existing checkpoint keeps its original count.
    """
    return {"spark.sql.shuffle.partitions": str(num_partitions)}
