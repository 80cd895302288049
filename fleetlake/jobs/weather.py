"""Merge overlapping month-long weather payloads into one stored hourly series per place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from fleetlake.feeds.weather import (
    READING_RECENCY_ORDER,
    READING_KEY,
    READING_SCHEMA,
    get_latest_readings,
)
from fleetlake.sources.parquet import (
    PartitionedTable,
    key_bucket,
    read_partitioned_table,
)


def merge_readings(polls: DataFrame, path: str, num_buckets: int | None = None) -> None:
    """Upsert the polls' readings by place and hour, keeping the latest regardless of merge order.

    The table is partitioned by place bucket and month, and only changed partitions are written.
    """
    spark = polls.sparkSession
    month = trunc(col("hour_utc").cast("date"), "month")
    partitioning = {
        "bucket": key_bucket(spark, path, "place", num_buckets),
        "month": month,
    }
    table = PartitionedTable(spark, path, READING_SCHEMA, partitioning)
    table.upsert(get_latest_readings(polls), READING_KEY, READING_RECENCY_ORDER)


def read_series(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored temperature for each place and hour, with its source poll."""
    return read_partitioned_table(spark, path, READING_SCHEMA).drop(
        "run_ts", "position"
    )
