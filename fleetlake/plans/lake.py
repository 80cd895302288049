"""Queries on the raw store, the lake and lake-to-warehouse loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, minute, octet_length

from fleetlake.analytics.storage import usage_by_prefix
from fleetlake.feeds import vehicles
from fleetlake.functions.times import calendar_parts
from fleetlake.jobs import archive, ingest, upkeep, warehouse
from fleetlake.plans.feeds import (
    ANSWERS_CTE,
    CALENDAR_COLUMNS,
    ENTRIES_CTE,
    FEED_ENTRIES_CTE,
)
from fleetlake.session import is_single_jvm
from fleetlake.sources.catalog import create_unique_schema
from fleetlake.sources.jdbc import Database
from fleetlake.sources.lake import Lake, one_per_key, touched_hours
from fleetlake.sources.objects import spread_keys, write_objects
from fleetlake.sources.tables import read_table
from fleetlake.workspace import generate_workspace_path, generate_unique_name

WAREHOUSE_URL_SETTING = "spark.fleetlake.warehouse.url"
ARCHIVE_CUT_OFF = datetime(2026, 7, 31)

# SQL fragments shared by the lake reference queries.
STORED_COLUMNS = f"""
    vehicle_id, nullif(route, '') AS route, destination, latitude, longitude, is_delayed,
    event_timestamp, {CALENDAR_COLUMNS}"""
HAS_KEY = "vehicle_id IS NOT NULL AND event_timestamp IS NOT NULL"
DEDUPLICATE_BY_KEY_CLAUSE = """
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id, event_timestamp
    ORDER BY arrival, is_delayed DESC, route DESC, destination DESC, latitude DESC, longitude DESC
) = 1"""
LAKE_WITH_ENTRIES_SQL = f"""
SELECT {STORED_COLUMNS} FROM (
    SELECT *, 0 AS arrival FROM lake_positions
    UNION ALL BY NAME
    SELECT *, 1 AS arrival FROM entries
) WHERE {HAS_KEY} {DEDUPLICATE_BY_KEY_CLAUSE}"""
SNAPSHOTS_CTE = r"""
snapshots AS (
    SELECT object_key, modified_at, body,
           regexp_extract(object_key, '(?s)^raw/transit/vehicles/(.+)/vehicles\.json$', 1) AS slot,
           'processed/_checkpoints/' || slot || '.done' AS marker_key
    FROM bucket_objects WHERE slot <> ''
), pending AS (
    FROM snapshots WHERE marker_key NOT IN (SELECT object_key FROM bucket_objects)
)"""


def ingest_pending_files(
    spark: SparkSession, data_dir: str, store_root: str = "s3a://example-bucket/"
) -> DataFrame:
    """List the snapshots in a bucket's inventory that have no checkpoint marker yet."""
    return ingest.find_pending_files(
        read_table(spark, data_dir, "bucket_objects"), store_root
    )


PENDING_FILES_SQL = f"""
WITH {SNAPSHOTS_CTE}
SELECT object_key, 's3a://example-bucket/' || object_key AS uri, marker_key
FROM pending ORDER BY object_key
"""


def audit_progress_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw store slots that are pending, were rewritten, or are missing their snapshot."""
    return ingest.audit_markers(read_table(spark, data_dir, "bucket_objects"))


MARKER_AUDIT_SQL = rf"""
WITH {SNAPSHOTS_CTE}, markers AS (
    SELECT regexp_extract(object_key, '(?s)^processed/_checkpoints/(.+)\.done$', 1) AS slot,
           modified_at AS marked_at
    FROM bucket_objects WHERE slot <> ''
)
SELECT slot, modified_at AS landed_at, marked_at,
       if(marked_at IS NULL, 'pending', if(landed_at IS NULL, 'snapshot_lost', 'rewritten'))
           AS finding
FROM snapshots FULL JOIN markers USING (slot) WHERE (modified_at <= marked_at) IS NOT TRUE
"""


def store_usage_by_prefix(
    spark: SparkSession, data_dir: str, store_root: str = "s3a://example-bucket/fleet/"
) -> DataFrame:
    """Return the object count and total bytes under each prefix of the object store."""
    listing = read_table(spark, data_dir, "bucket_objects").select(
        concat(lit(store_root), "object_key").alias("uri"),
        octet_length("body").alias("size"),
        "modified_at",
    )
    return usage_by_prefix(listing)


STORE_USAGE_SQL = """
SELECT 'example-bucket' AS bucket, key[:cut] AS prefix, count(*) AS objects,
       count(*) FILTER (body = '') AS empty_objects, sum(strlen(body))::BIGINT AS total_bytes,
       max(modified_at) AS last_modified_at
FROM (
    SELECT *, unnest(range(length(key) + 1)) AS cut
    FROM (SELECT *, 'fleet/' || object_key AS key FROM bucket_objects)
)
WHERE cut = 0 OR key[cut] = '/' GROUP BY prefix
"""


def find_lost_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions missing from the lake even though their snapshot is marked as processed."""
    objects = read_table(spark, data_dir, "bucket_objects")
    return ingest.find_missing_positions(
        objects, read_table(spark, data_dir, "lake_positions")
    )


LOST_POSITIONS_SQL = f"""
WITH {SNAPSHOTS_CTE}, polls AS (
    SELECT snapshots.*, marker.modified_at AS marked_at
    FROM snapshots LEFT JOIN bucket_objects AS marker ON marker.object_key = marker_key
), {ANSWERS_CTE}, {ENTRIES_CTE}
SELECT vehicle_id, event_timestamp,
       count(DISTINCT object_key) FILTER (marked_at IS NOT NULL) AS marked_snapshots,
       min(object_key) FILTER (marked_at IS NOT NULL) AS first_object_key,
       bool_or((modified_at <= marked_at) IS NOT TRUE) AS recoverable
FROM entries ANTI JOIN lake_positions USING (vehicle_id, event_timestamp)
WHERE {HAS_KEY} GROUP BY vehicle_id, event_timestamp HAVING marked_snapshots > 0
"""


def snapshot_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicle entries per route across all snapshot files in the raw store."""
    raw_root, _ = _restore_bucket(spark, data_dir)
    return vehicles.count_entries_per_route(ingest.read_raw_snapshots(spark, raw_root))


SNAPSHOT_ROUTE_COUNTS_SQL = f"""
WITH {SNAPSHOTS_CTE}, polls AS (FROM snapshots), {ANSWERS_CTE}, {ENTRIES_CTE}
SELECT route, count(*) AS entries FROM entries GROUP BY route
"""


def archive_due_snapshots(
    spark: SparkSession, data_dir: str, before: datetime = ARCHIVE_CUT_OFF
) -> DataFrame:
    """Archive old, processed snapshots and return them with the markers that can be deleted."""
    raw_root, _ = _restore_bucket(spark, data_dir)
    inventory = read_table(spark, data_dir, "bucket_objects")
    path = generate_workspace_path(spark, "archive")
    archive.archive_snapshots(inventory, raw_root, path, before)
    archived = archive.archive_table(spark, path).read()
    return archived.join(
        archive.removable(inventory, path, before), archive.VERSION_KEY, "left"
    )


ARCHIVED_SNAPSHOTS_SQL = f"""
WITH {SNAPSHOTS_CTE}
SELECT snapshots.object_key, snapshots.modified_at, snapshots.body, marker_key
FROM snapshots JOIN bucket_objects AS marker ON marker.object_key = marker_key
WHERE snapshots.modified_at <= marker.modified_at AND marker.modified_at < '{ARCHIVE_CUT_OFF}'
"""


def ingest_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all pending snapshots from the raw store, and return the updated lake."""
    raw_root, checkpoint_root = _restore_bucket(spark, data_dir)
    lake = _restore_deduplicated_lake(spark, data_dir)
    ingest.catch_up(spark, raw_root, lake.root, checkpoint_root)
    return lake.read()


CAUGHT_UP_LAKE_SQL = f"""
WITH {SNAPSHOTS_CTE}, polls AS (FROM pending), {ANSWERS_CTE}, {ENTRIES_CTE} {LAKE_WITH_ENTRIES_SQL}
"""


def ingest_rewritten_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess snapshots rewritten after their checkpoint, and return the updated lake."""
    raw_root, checkpoint_root = _restore_bucket(spark, data_dir)
    lake = _restore_lake(spark, data_dir)
    rewritten_slots = ingest.find_rewritten_slots(
        read_table(spark, data_dir, "bucket_objects")
    )
    ingest.ingest_slots(rewritten_slots, raw_root, lake.root, checkpoint_root)
    return lake.read()


REPAIRED_LAKE_SQL = f"""
WITH {SNAPSHOTS_CTE}, polls AS (
    SELECT snapshots.* FROM snapshots JOIN bucket_objects AS marker
      ON marker.object_key = marker_key AND marker.modified_at < snapshots.modified_at
), {ANSWERS_CTE}, {ENTRIES_CTE}
SELECT {STORED_COLUMNS} FROM lake_positions
UNION ALL
SELECT {STORED_COLUMNS} FROM (
    SELECT *, 0 AS arrival FROM entries ANTI JOIN lake_positions USING (vehicle_id, event_timestamp)
) WHERE {HAS_KEY} {DEDUPLICATE_BY_KEY_CLAUSE}
"""


def ingest_merge_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the polled positions into the affected hourly partitions, and return the lake."""
    lake = _restore_deduplicated_lake(spark, data_dir)
    lake.merge(_read_polled_positions(spark, data_dir))
    return lake.read()


MERGED_LAKE_SQL = f"WITH {FEED_ENTRIES_CTE} {LAKE_WITH_ENTRIES_SQL}"


def sink_replace_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the affected partitions with the polled positions, and return the lake."""
    lake = _restore_lake(spark, data_dir)
    lake.replace_partitions(_read_polled_positions(spark, data_dir))
    return lake.read()


RESTATED_LAKE_SQL = f"""
WITH {FEED_ENTRIES_CTE}, batch AS (SELECT {STORED_COLUMNS} FROM entries WHERE {HAS_KEY})
FROM batch
UNION ALL
FROM (SELECT {STORED_COLUMNS} FROM lake_positions) AS kept
WHERE NOT EXISTS (
    FROM batch
    WHERE date_trunc('hour', batch.event_timestamp) = date_trunc('hour', kept.event_timestamp)
      AND batch.route IS NOT DISTINCT FROM kept.route
)
"""


def scan_touched_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake partitions that a merge of the polled positions would have to scan."""
    affected_hours = touched_hours(_read_polled_positions(spark, data_dir))
    return _restore_lake(spark, data_dir).read_hours(affected_hours)


TOUCHED_HOURS_SQL = f"""
WITH {FEED_ENTRIES_CTE}
SELECT {STORED_COLUMNS} FROM lake_positions
WHERE date_trunc('hour', event_timestamp) IN (
    SELECT date_trunc('hour', event_timestamp) FROM entries WHERE {HAS_KEY}
)
"""


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a lake written by two appends, and return both retained and quarantined rows."""
    positions = read_table(spark, data_dir, "lake_positions")
    lake = Lake(spark, generate_workspace_path(spark, "lake"))
    quarantine_path = generate_workspace_path(spark, "set_aside")
    in_first_batch = minute("event_timestamp") < 10
    for batch_filter in (in_first_batch, ~in_first_batch):
        lake.append(positions.filter(batch_filter))
    upkeep.compact(lake, quarantine_path)
    quarantined = (
        upkeep.compaction_quarantine_table(spark, quarantine_path).read().drop("origin")
    )
    return lake.read().withColumn("outcome", lit("kept")).unionByName(quarantined)


def purge_lake_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge each vehicle's rows for days on which it reported no GPS fix, and return the lake."""
    lake = _restore_lake(spark, data_dir)
    positions = read_table(spark, data_dir, "vehicle_positions")
    no_fix_positions = positions.filter(
        (col("latitude") == 0) & (col("longitude") == 0)
    )
    with_date_parts = no_fix_positions.withColumns(
        calendar_parts(col("event_timestamp"))
    )
    upkeep.purge(lake, with_date_parts.select("vehicle_id", "year", "month", "day"))
    return lake.read()


PURGED_LAKE_SQL = f"""
SELECT {STORED_COLUMNS} FROM lake_positions AS stored
WHERE NOT EXISTS (
    FROM vehicle_positions AS faulty
    WHERE faulty.latitude = 0 AND faulty.longitude = 0 AND faulty.vehicle_id = stored.vehicle_id
      AND faulty.event_timestamp::DATE = stored.event_timestamp::DATE
)
"""


def load_lake_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the lake to a new database table, then read that table back and return it.

    Connects to the JDBC URL in ``spark.fleetlake.warehouse.url``. If unset, falls back to an
    embedded database, which only works when the session runs in a single JVM.
    """
    database = _get_database(spark)
    table = generate_unique_name("vehicle_positions")
    warehouse.append_lake(_restore_lake(spark, data_dir), database, table)
    return warehouse.read_positions(spark, database, table)


LOADED_LAKE_SQL = f"SELECT {STORED_COLUMNS} FROM lake_positions"


def load_new_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing (vehicle, timestamp) keys from the lake, and return the warehouse table."""
    table = f"{create_unique_schema(spark, 'warehouse')}.vehicle_positions"
    warehouse.append_positions(read_table(spark, data_dir, "vehicle_positions"), table)
    warehouse.add_missing_positions(
        read_table(spark, data_dir, "lake_positions"), table
    )
    return spark.table(table).drop(warehouse.DAY_COLUMN)


BACKFILLED_WAREHOUSE_SQL = f"""
FROM vehicle_positions
UNION ALL
SELECT * EXCLUDE (arrival) FROM (
    SELECT *, 0 AS arrival FROM lake_positions
    ANTI JOIN vehicle_positions USING (vehicle_id, event_timestamp)
) WHERE {HAS_KEY} {DEDUPLICATE_BY_KEY_CLAUSE}
"""


def _restore_bucket(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Write the bucket's objects as files, and return its raw and checkpoint directories.

    Keys without an extension are skipped because they may collide with a directory name.
    """
    objects = read_table(spark, data_dir, "bucket_objects").withColumnRenamed(
        "object_key", "key"
    )
    bucket_root = generate_workspace_path(spark, "bucket")
    write_objects(
        spread_keys(objects.filter(col("key").rlike(r"\.\w+\z"))), bucket_root
    )
    return (
        f"{bucket_root}/{ingest.RAW_PREFIX}",
        f"{bucket_root}/{ingest.CHECKPOINT_PREFIX}",
    )


def _restore_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Write the lake's rows as partitioned files, including duplicates."""
    return _create_lake(read_table(spark, data_dir, "lake_positions"))


def _restore_deduplicated_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Write the lake deduplicated by vehicle and timestamp, as it would be after a merge."""
    return _create_lake(one_per_key(read_table(spark, data_dir, "lake_positions")))


def _create_lake(positions: DataFrame) -> Lake:
    lake = Lake(
        positions.sparkSession, generate_workspace_path(positions.sparkSession, "lake")
    )
    lake.replace_partitions(positions)
    return lake


def _read_polled_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    polls = read_table(spark, data_dir, "feed_polls")
    return vehicles.select_valid_positions(
        vehicles.parse_vehicle_records(polls.select("body"))
    )


def _get_database(spark: SparkSession) -> Database:
    url = spark.conf.get(WAREHOUSE_URL_SETTING, None)
    if url is None and not is_single_jvm(spark):
        raise RuntimeError(
            f"set {WAREHOUSE_URL_SETTING} to a database that all executors reach"
        )
    return Database(url or "jdbc:derby:memory:fleetlake;create=true")
