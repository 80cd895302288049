"""Incremental sessionization of vehicle reports that may arrive out of order.

Without a watermark, Spark's session windows must hold every session in memory and emit all of them
on each micro-batch. Instead, sessions are stored in a table partitioned by vehicle bucket and end
date, and each micro-batch is merged only with stored sessions near its time range.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fleetlake.analytics.delays import STATE_COLUMNS
from fleetlake.analytics.service import (
    SESSION_GAP,
    merge_spans_into_sessions,
    build_service_spans,
)
from fleetlake.operators.joins import join_lookup
from fleetlake.operators.tabular import union_with_label
from fleetlake.sources.parquet import (
    PartitionedTable,
    partition_date,
    key_bucket,
    read_buckets_from_earliest_date,
    read_partitioned_table,
)
from fleetlake.sources.paths import SUCCESS_MARKER_CONF, is_write_complete
from fleetlake.streaming.runner import run_batches
from fleetlake.workspace import cached

SESSION_SCHEMA = (
    "vehicle_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, reports bigint, "
    "delayed_reports bigint"
)
CHANGE_SCHEMA = f"change string, {SESSION_SCHEMA}, batch_id bigint"


def maintain_sessions(
    positions: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
    buckets: int | None = None,
    max_gap: timedelta = SESSION_GAP,
) -> None:
    """Maintain the sessions table. A late report may extend a session or merge two sessions."""
    bucket = key_bucket(positions.sparkSession, path, "vehicle_id", buckets)
    partition_spec = {"bucket": bucket, "service_date": partition_date("ended_at")}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = PartitionedTable(
            batch_df.sparkSession, path, SESSION_SCHEMA, partition_spec
        )
        merge_session_batch(batch_df, batch_id, table, f"{checkpoint}/changes", max_gap)

    run_batches(positions.select(*STATE_COLUMNS), process_batch, checkpoint, every)


def merge_session_batch(
    batch_df: DataFrame,
    batch_id: int,
    table: PartitionedTable,
    journal_path: str,
    max_gap: timedelta,
) -> None:
    """Merge one micro-batch of reports into the sessions table.

    Merging increments stored counts, so it must not run twice. Changes are first written ahead to
    ``journal_path``, and a retried batch reapplies them instead of recomputing the merge.
    """
    spark = batch_df.sparkSession
    table.recover()
    if not _is_journalled(spark, journal_path, batch_id):
        with cached(build_service_spans(batch_df, max_gap)) as new_spans:
            changes = _changes(table, new_spans, max_gap)
            journal_entries = changes.withColumn("batch_id", lit(batch_id).cast("long"))
            journal_entries.write.options(**SUCCESS_MARKER_CONF).parquet(
                journal_path, mode="overwrite"
            )
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(journal_path)
    table.replace(
        scope=changes.select("vehicle_id", "ended_at"),
        rows=changes.filter(col("change") == "insert").drop("change", "batch_id"),
    )


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read the sessions table."""
    return read_partitioned_table(spark, path, SESSION_SCHEMA)


def _changes(
    table: PartitionedTable, new_spans: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return the stored sessions to delete and the merged sessions to insert in their place."""
    earliest = F.min("started_at") - lit(max_gap)
    latest = F.max("ended_at") + lit(max_gap)
    time_bounds = new_spans.groupBy("vehicle_id").agg(
        earliest.alias("earliest"), latest.alias("latest")
    )
    candidate_sessions = read_buckets_from_earliest_date(
        table, time_bounds.withColumnRenamed("earliest", "ended_at")
    )
    overlapping_sessions = (
        join_lookup(candidate_sessions, time_bounds, ["vehicle_id"], "inner")
        .filter(
            (col("ended_at") >= col("earliest")) & (col("started_at") <= col("latest"))
        )
        .drop("earliest", "latest", *table.partitions)
    )
    merged_sessions = merge_spans_into_sessions(
        overlapping_sessions.unionByName(new_spans), max_gap
    )
    return union_with_label(
        {"delete": overlapping_sessions, "insert": merged_sessions}, "change"
    )


def _is_journalled(spark: SparkSession, journal_path: str, batch_id: int) -> bool:
    if not is_write_complete(spark, journal_path):
        return False
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(journal_path)
    return not changes.filter(col("batch_id") == batch_id).isEmpty()
