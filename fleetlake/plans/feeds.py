"""Queries on the log of vehicle polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.feeds import monitoring, vehicles
from fleetlake.jobs import landing
from fleetlake.jobs.ingest import quarantine_records
from fleetlake.sources.parquet import read_partitioned_table
from fleetlake.sources.tables import read_table
from fleetlake.workspace import cached, generate_workspace_path

REJECTED_SCHEMA = (
    "poll_id bigint, entry_index int, reason string, vid string, tmstmp string"
)

# Common table expressions shared by the poll reference queries.
ANSWERS_CTE = """
documents AS (
    SELECT *, CASE WHEN json_valid(body) AND starts_with(ltrim(body, e' \\t\\r\\n'), '{')
                   THEN body END::JSON AS doc
    FROM polls
), answers AS (
    SELECT *,
           json_extract(doc, '$."bustime-response".vehicle[*]') AS vehicles,
           json_extract(doc, '$."bustime-response".routes[*]') AS routes,
           CASE WHEN json_type(doc, '$."bustime-response".error') = 'ARRAY' THEN coalesce(
               doc ->> '$."bustime-response".error[0].msg', 'Unknown error'
           ) END AS error_message
    FROM documents
)"""
FEED_ANSWERS_CTE = f"polls AS (FROM feed_polls), {ANSWERS_CTE}"
ENTRIES_CTE = """
listed AS (
    SELECT * EXCLUDE (body, doc, vehicles, routes), unnest(vehicles) AS entry,
           (generate_subscripts(vehicles, 1) - 1)::INT AS entry_index
    FROM answers
), entries AS (
    SELECT *, entry ->> 'vid' AS vid, entry ->> 'tmstmp' AS tmstmp,
           CASE WHEN regexp_full_match(vid, ' *[+-]?[0-9]+ *')
                THEN try_cast(vid AS BIGINT) END AS vehicle_id,
           entry ->> 'rt' AS route, entry ->> 'des' AS destination,
           try_cast(entry ->> 'lat' AS DOUBLE) AS latitude,
           try_cast(entry ->> 'lon' AS DOUBLE) AS longitude,
           try_cast(entry ->> 'dly' AS BOOLEAN) AS is_delayed,
           CASE WHEN regexp_full_match(tmstmp, '[0-9]{8} ([01][0-9]|2[0-3]):[0-9]{2}')
                THEN try_strptime(tmstmp, '%Y%m%d %H:%M') END AS event_timestamp
    FROM listed
)"""
FEED_ENTRIES_CTE = f"{FEED_ANSWERS_CTE}, {ENTRIES_CTE}"
CALENDAR_COLUMNS = """
    year(event_timestamp)::INT AS year, month(event_timestamp)::INT AS month,
    day(event_timestamp)::INT AS day, hour(event_timestamp)::INT AS hour,
    minute(event_timestamp)::INT AS minute"""


def land_vehicle_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the latest valid response per feed and hour, and return the stored snapshots."""
    raw_root = generate_workspace_path(spark, "raw")
    landing.land_snapshots(read_table(spark, data_dir, "feed_polls"), raw_root)
    return landing.read_landed_snapshots(spark, raw_root)


LANDED_SNAPSHOTS_SQL = rf"""
WITH {FEED_ANSWERS_CTE}
SELECT feed_id, strftime(run_ts, 'year=%Y/month=%m/day=%d/hour=%H') AS folder, poll_id,
       regexp_replace(body, '[\r\n]\s*', '', 'g') AS body, error_message
FROM answers
WHERE http_status < 400 AND doc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed_id, folder ORDER BY run_ts DESC, poll_id DESC) = 1
"""


def ingest_flatten_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the polls into one typed row per vehicle entry."""
    polls = read_table(spark, data_dir, "feed_polls")
    return vehicles.flatten_positions(polls.select("poll_id", "body"))


FLAT_POSITIONS_SQL = f"""
WITH {FEED_ENTRIES_CTE}
SELECT poll_id, vehicle_id, route, destination, latitude, longitude, is_delayed, event_timestamp,
       {CALENDAR_COLUMNS}
FROM entries
"""


def quarantine_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed documents and invalid entries, and return the quarantine table."""
    polls = read_table(spark, data_dir, "feed_polls")
    path = generate_workspace_path(spark, "quarantine")
    documents = polls.select(
        "poll_id", polls.run_ts.cast("date").alias("run_day"), "body"
    )
    with cached(
        vehicles.parse_vehicle_records(documents).dropna(subset="reason")
    ) as rejected_records:
        quarantine_records(rejected_records, path, source="poll_id")
    return read_partitioned_table(spark, path, REJECTED_SCHEMA)


REJECTED_RECORDS_SQL = f"""
WITH {FEED_ENTRIES_CTE}
SELECT poll_id, entry_index,
       CASE WHEN vehicle_id IS NULL THEN 'bad_vehicle_id' ELSE 'bad_timestamp' END AS reason,
       vid, tmstmp
FROM entries WHERE vehicle_id IS NULL OR event_timestamp IS NULL
UNION ALL
SELECT poll_id, NULL, 'malformed_body', NULL, NULL FROM answers WHERE doc IS NULL
"""


def feed_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first error message of each response that contains an error list."""
    return monitoring.extract_reported_errors(read_table(spark, data_dir, "feed_polls"))


FEED_ERRORS_SQL = f"""
WITH {FEED_ANSWERS_CTE}
SELECT poll_id, feed_id, run_ts, error_message, coalesce(len(vehicles), 0)::INT AS vehicle_entries
FROM answers WHERE error_message IS NOT NULL
"""


def feed_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive hours in which a feed returned no valid response."""
    return monitoring.find_coverage_gaps(read_table(spark, data_dir, "feed_polls"))


COVERAGE_GAPS_SQL = f"""
WITH {FEED_ANSWERS_CTE}, all_hours AS (
    SELECT unnest(generate_series(
        date_trunc('hour', min(run_ts)), max(run_ts), INTERVAL 1 HOUR
    )) AS due FROM feed_polls
), missed AS (
    SELECT feed_id, due FROM (SELECT DISTINCT feed_id FROM feed_polls), all_hours
    EXCEPT
    SELECT feed_id, date_trunc('hour', run_ts) FROM answers
    WHERE http_status < 400 AND doc IS NOT NULL
), stretches AS (
    SELECT *, due - to_hours(row_number() OVER (PARTITION BY feed_id ORDER BY due)) AS stretch
    FROM missed
)
SELECT feed_id, min(due) AS first_hour, max(due) AS last_hour, count(*) AS missing_hours
FROM stretches GROUP BY feed_id, stretch
"""


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feed's event-to-poll lag, which determines the merge's lookback window."""
    return monitoring.compute_feed_lag(read_table(spark, data_dir, "feed_polls"))


FEED_LATENESS_SQL = f"""
WITH {FEED_ENTRIES_CTE}, timed AS (
    SELECT feed_id, floor(epoch(run_ts - INTERVAL 5 HOUR - event_timestamp) / 60)::BIGINT AS late
    FROM entries WHERE event_timestamp IS NOT NULL
)
SELECT feed_id, count(*) AS entries, count(*) FILTER (late >= 60) AS late_entries,
       list(late ORDER BY late)[(count(*) * 95 + 99) // 100] AS p95_minutes,
       max(late) AS max_minutes
FROM timed GROUP BY feed_id
"""


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields found in vehicle entries and whether the schema declares each one."""
    return monitoring.detect_schema_drift(read_table(spark, data_dir, "feed_polls"))


FIELD_DRIFT_SQL = f"""
WITH {FEED_ENTRIES_CTE}, fields AS (
    SELECT run_ts, field.key AS field_name, field.type
    FROM listed, json_each(entry) AS field WHERE json_type(entry) = 'OBJECT'
)
SELECT field_name, count(*) AS entries, count(*) FILTER (type = 'NULL') AS null_entries,
       min(run_ts) AS first_run_ts, max(run_ts) AS last_run_ts,
       field_name IN ('vid', 'rt', 'des', 'lat', 'lon', 'dly', 'tmstmp') AS is_declared
FROM fields GROUP BY field_name
"""
