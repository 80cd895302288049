"""Lake maintenance jobs: compaction and row purging."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from fleetlake.functions.labels import is_in_tuples
from fleetlake.operators.joins import join_lookup
from fleetlake.sources.lake import HOUR_COLUMNS, LAKE_COLUMNS, LAKE_SCHEMA, Lake
from fleetlake.sources.parquet import PartitionedTable, partition_date
from fleetlake.sources.tables import POSITION_KEY
from fleetlake.workspace import materialize

NO_VEHICLE_ID = "no_vehicle_id"
DUPLICATE = "duplicate"
QUARANTINED_ROW_SCHEMA = (
    f"{LAKE_SCHEMA}, outcome string, origin struct<file: string, row: bigint>"
)


@dataclass(frozen=True)
class MaintenanceResult:
    """Number of rows removed and partitions changed by one run."""

    removed_rows: int
    partitions: int


def compact(
    lake: Lake, quarantine_path: str, day: date | None = None
) -> MaintenanceResult:
    """Deduplicate by vehicle and timestamp, and compact the small files left by appends.

    As in a merge, a delayed row takes precedence, across all routes. Duplicates and rows without a
    vehicle ID are quarantined first, keyed by source file and row index, so a restart does not add
    them twice. Clean partitions are not rewritten. ``day`` limits the job to that day.
    """
    lake.recover()
    partition_filter = (
        lit(True)
        if day is None
        else is_in_tuples(HOUR_COLUMNS[:3], [day.timetuple()[:3]])
    )
    stored = lake.read_located().filter(partition_filter)
    preferred_row = F.max(struct("is_delayed", "route", "origin"))
    duplicate_keys = (
        stored.dropna(subset="vehicle_id")
        .groupBy(*POSITION_KEY)
        .agg(count("*").alias("rows"), preferred_row.alias("best"))
        .filter(col("rows") > 1)
    )
    outcome = when(col("vehicle_id").isNull(), NO_VEHICLE_ID)
    outcome = outcome.when(col("origin") != col("best.origin"), DUPLICATE)
    classified = join_lookup(stored, duplicate_keys, POSITION_KEY, "left").withColumn(
        "outcome", outcome
    )
    rejects = classified.dropna(subset="outcome").select(
        *LAKE_COLUMNS, "outcome", "origin"
    )
    rejects = materialize(rejects, "surplus")
    compaction_quarantine_table(lake.spark, quarantine_path).append_missing(
        rejects, ["origin"]
    )

    def mark_for_removal(df: DataFrame) -> DataFrame:
        return _mark_matches(df.filter(partition_filter), rejects.select("origin"))

    return MaintenanceResult(*lake.rewrite(mark_for_removal, gather_files=True))


def compaction_quarantine_table(
    spark: SparkSession, quarantine_path: str
) -> PartitionedTable:
    """Return the table of rows removed by ``compact``, with their ``outcome`` and ``origin``."""
    partitioning = {"service_date": partition_date("event_timestamp")}
    return PartitionedTable(
        spark, quarantine_path, QUARANTINED_ROW_SCHEMA, partitioning
    )


def purge(lake: Lake, delete_keys: DataFrame) -> MaintenanceResult:
    """Delete the rows that match a row of ``delete_keys`` on all its columns; nulls never match.

    ``delete_keys`` may be any size and contain any lake columns. Any of ``year`` to ``hour`` that
    it contains are also used for partition pruning.
    """
    distinct_keys = materialize(delete_keys.distinct(), "unwanted")
    partition_columns = [name for name in HOUR_COLUMNS if name in distinct_keys.columns]
    partition_filter = lit(True)
    if partition_columns:
        # Collects only one tuple per distinct hour or day in the keys.
        partition_values = distinct_keys.select(
            [col(name).try_cast("int") for name in partition_columns]
        ).distinct()
        partition_filter = is_in_tuples(partition_columns, partition_values.collect())
    return MaintenanceResult(
        *lake.rewrite(
            lambda df: _mark_matches(df.filter(partition_filter), distinct_keys)
        )
    )


def _mark_matches(df: DataFrame, delete_keys: DataFrame) -> DataFrame:
    joined = df.join(
        delete_keys.withColumn("removed", lit(True)), delete_keys.columns, "left"
    )
    return joined.fillna({"removed": False})
