"""Queries that replay a table through a streaming job and return the job's output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string

from fleetlake.functions.times import hour_folder
from fleetlake.jobs.landing import POLL_ORDER, announce
from fleetlake.plans.delays import TRANSITIONS_CTE
from fleetlake.plans.feeds import FEED_ANSWERS_CTE, FEED_ENTRIES_CTE
from fleetlake.plans.lake import HAS_KEY
from fleetlake.sources.lake import Lake
from fleetlake.sources.objects import spread_keys, write_objects
from fleetlake.sources.tables import read_table
from fleetlake.streaming import counters, ingest, sessions, transitions
from fleetlake.streaming.runner import replay
from fleetlake.workspace import generate_workspace_path

NUM_BATCHES = 3


def stream_ingest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream one snapshot file per poll into the lake and return the ingested positions."""
    root = generate_workspace_path(spark, "stream")
    raw_path = f"{root}/raw"
    polls_df = read_table(spark, data_dir, "feed_polls")
    key = format_string("%s/poll-%d.json", hour_folder(col("run_ts")), "poll_id")
    files_df = polls_df.withColumn("key", key)
    write_objects(spread_keys(files_df), raw_path)
    announce(files_df.repartitionByRange(NUM_BATCHES, *POLL_ORDER), raw_path)
    snapshots_df = ingest.stream_snapshots(spark, raw_path, manifests_per_batch=1)
    ingest.merge_snapshots_into_lake(snapshots_df, f"{root}/lake", f"{root}/checkpoint")
    return Lake(spark, f"{root}/lake").read(missing_ok=True)


def stream_latest_vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's latest position and state from a stream of polls."""
    path = _run(spark, data_dir, "feed_polls", ingest.maintain_latest_state)
    return ingest.read_latest_state(spark, path)


LATEST_VEHICLE_STATE_SQL = f"""
WITH {FEED_ENTRIES_CTE}
SELECT vehicle_id, route, destination, latitude, longitude, is_delayed, event_timestamp, poll_id
FROM entries WHERE {HAS_KEY}
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id ORDER BY event_timestamp DESC, poll_id DESC, entry_index DESC
) = 1
"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of failed, malformed, error-response and clean polls from a stream."""
    path = _run(spark, data_dir, "feed_polls", counters.maintain_feed_health)
    return counters.read_feed_health(spark, path)


FEED_HEALTH_SQL = f"""
WITH {FEED_ANSWERS_CTE}
SELECT date_trunc('hour', run_ts) AS run_hour,
       count(*) FILTER (http_status >= 400) AS failed_polls,
       count(*) FILTER (http_status < 400 AND doc IS NULL) AS malformed_polls,
       count(error_message) FILTER (http_status < 400) AS error_polls,
       count(*) - failed_polls - malformed_polls - error_polls AS clean_polls,
       coalesce(sum(len(vehicles)) FILTER (http_status < 400), 0)::BIGINT AS vehicle_entries
FROM answers GROUP BY run_hour
"""


def stream_route_delay_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's delay rate over sliding one-hour windows from a stream."""
    path = _run(spark, data_dir, "vehicle_positions", counters.maintain_delay_windows)
    return counters.read_delay_windows(spark, path)


DELAY_WINDOWS_SQL = """
SELECT route, window_start, count(*) AS reports, count(*) FILTER (is_delayed) AS delayed_reports,
       avg(is_delayed::INT) AS delayed_share
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_timestamp)
              - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM vehicle_positions WHERE event_timestamp IS NOT NULL AND is_delayed IS NOT NULL
)
GROUP BY ALL
"""


def stream_delay_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay state transitions from a stream. Late reports correct earlier results."""
    path = _run(spark, data_dir, "vehicle_positions", transitions.maintain_transitions)
    return transitions.read_transitions(spark, path)


KEYED_TRANSITIONS_SQL = f"""
WITH staging AS (FROM vehicle_positions WHERE {HAS_KEY}), {TRANSITIONS_CTE} FROM transitions
"""


def stream_service_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's service sessions from a stream. Late reports can merge sessions."""
    path = _run(spark, data_dir, "vehicle_positions", sessions.maintain_sessions)
    return sessions.read_sessions(spark, path)


SERVICE_SESSIONS_SQL = f"""
WITH gaps AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER history AS silence
    FROM vehicle_positions WHERE {HAS_KEY}
    WINDOW history AS (PARTITION BY vehicle_id ORDER BY event_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (silence > INTERVAL 90 MINUTE)
              OVER (PARTITION BY vehicle_id ORDER BY event_timestamp) AS spell
    FROM gaps
)
SELECT vehicle_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       count(*) AS reports, count(*) FILTER (is_delayed) AS delayed_reports
FROM numbered GROUP BY vehicle_id, spell
"""


def _run(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: Callable[[DataFrame, str, str], None],
) -> str:
    """Replay a table through a streaming job to completion and return the output path."""
    root = generate_workspace_path(spark, "stream")
    stream_df = replay(read_table(spark, data_dir, table), NUM_BATCHES)
    job(stream_df, f"{root}/output", f"{root}/checkpoint")
    return f"{root}/output"
