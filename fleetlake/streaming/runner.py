"""File stream sources and a ``foreachBatch`` runner."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlake.session import session_settings
from fleetlake.workspace import generate_workspace_path

# Stateful streams disable adaptive query execution. Their handlers run batch queries, which need it
# to handle skewed keys and size output files.
AQE_SETTINGS = {"spark.sql.adaptive.enabled": "true"}


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a directory."""
    # By default, Spark skips an incoming file whose timestamp is a week older than the newest one.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="100000d"
    )
    return reader.schema(schema).parquet(path)


def replay(df: DataFrame, batches: int) -> DataFrame:
    """Replay ``df`` in roughly ``batches`` micro-batches to test or backfill a streaming job.

    Micro-batches consist of whole files, so the rows are first copied to the workspace in chunks.
    Use ``stream_table`` to stream a table's existing files in place.
    """
    spark = df.sparkSession
    path = generate_workspace_path(spark, "replay")
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(path)
    num_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    return stream_table(spark, path, df.schema, max(1, math.ceil(num_files / batches)))


def run_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], object],
    checkpoint: str,
    every: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Call ``handler`` with each micro-batch and its ID. Aggregations emit only updated rows.

    By default, this processes all available data and returns. If ``every`` is a trigger interval
    such as ``"5 minutes"``, it runs until stopped. On restart it resumes from ``checkpoint`` and
    replays the uncommitted batch, so ``handler`` must be idempotent. Batches include every column
    of ``stream`` regardless of which ones ``handler`` uses, so select the required columns first.
    ``settings`` apply only to this stream.
    """

    def process_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        with session_settings(batch_df.sparkSession, AQE_SETTINGS):
            handler(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").foreachBatch(
        process_batch_with_aqe
    )
    with session_settings(stream.sparkSession, settings or {}):
        query = (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
