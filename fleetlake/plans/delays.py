"""Queries on delays and the marts built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetlake.analytics import delays
from fleetlake.jobs import end_to_end, marts
from fleetlake.jobs.incremental import IncrementalMarts
from fleetlake.operators.sequences import previous_or_current
from fleetlake.plans.feeds import FEED_ENTRIES_CTE
from fleetlake.sources.catalog import create_unique_schema, register_parquet
from fleetlake.sources.tables import POSITION_SCHEMA, read_table, get_table_path
from fleetlake.workspace import generate_workspace_path

# SQL fragments shared by the delay reference queries. They read a relation named staging.
TRANSITIONS_CTE = """
transitions AS (
    SELECT vehicle_id, is_delayed AS current_state,
           lag(is_delayed) OVER history AS previous_state,
           event_timestamp AS curr_timestamp,
           lag(event_timestamp) OVER history AS previous_timestamp,
           date_sub('second', previous_timestamp, curr_timestamp) AS delay_duration
    FROM staging
    WINDOW history AS (PARTITION BY vehicle_id ORDER BY event_timestamp, is_delayed)
    QUALIFY current_state <> previous_state
), recovered AS (
    SELECT vehicle_id,
           if(delay_duration < 300, 'Short', if(delay_duration < 3600, 'Medium', 'Long'))
               AS delay_duration_category
    FROM transitions WHERE previous_state
)"""
STORED_TRANSITIONS_CTE = f"staging AS (FROM vehicle_positions), {TRANSITIONS_CTE}"
UNIONED_MARTS_SQL = """
SELECT if(grouping(vehicle_id) = 0, 'counts', 'durations') AS mart,
       vehicle_id, delay_duration_category, count(*) AS recoveries
FROM recovered GROUP BY GROUPING SETS (vehicle_id, delay_duration_category)"""
OBSERVATIONS_CTE = """
observed AS (
    SELECT vehicle_id, event_timestamp, bool_or(is_delayed) AS is_delayed
    FROM vehicle_positions
    WHERE vehicle_id IS NOT NULL AND event_timestamp IS NOT NULL AND is_delayed IS NOT NULL
    GROUP BY ALL
)"""


def delay_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's delay state transitions, with the seconds since its previous report."""
    return delays.transitions(read_table(spark, data_dir, "vehicle_positions"))


DELAY_TRANSITIONS_SQL = f"WITH {STORED_TRANSITIONS_CTE} FROM transitions"


def delay_recovery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delay recoveries per vehicle."""
    return delays.recovery_counts(
        delays.aggregate_recoveries(delay_transitions(spark, data_dir))
    )


RECOVERY_COUNTS_SQL = f"""
WITH {STORED_TRANSITIONS_CTE}
SELECT vehicle_id, count(*) AS recovered_from_delay_count FROM recovered GROUP BY ALL ORDER BY ALL
"""


def delay_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recoveries per duration category: Short, Medium and Long."""
    return delays.duration_histogram(
        delays.aggregate_recoveries(delay_transitions(spark, data_dir))
    )


DURATION_HISTOGRAM_SQL = f"""
WITH {STORED_TRANSITIONS_CTE}
SELECT delay_duration_category, count(*) AS duration_category_count
FROM recovered GROUP BY delay_duration_category
ORDER BY list_position(['Short', 'Medium', 'Long'], delay_duration_category)
"""


def window_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each state with the vehicle's previous state; a first report defaults to its own."""
    lagged = delays.with_previous_state(
        read_table(spark, data_dir, "vehicle_positions")
    )
    return lagged.select(
        *delays.STATE_COLUMNS,
        col("previous.event_timestamp").alias("previous_timestamp"),
        previous_or_current("is_delayed").alias("previous_state"),
    )


PREVIOUS_STATES_SQL = """
SELECT *, lag(event_timestamp) OVER history AS previous_timestamp,
       if(row_number() OVER history = 1, is_delayed, lag(is_delayed) OVER history) AS previous_state
FROM (SELECT DISTINCT vehicle_id, event_timestamp, is_delayed FROM vehicle_positions)
WINDOW history AS (PARTITION BY vehicle_id ORDER BY event_timestamp, is_delayed)
"""


def delay_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay episodes, each spanning from its first delayed report to the recovery."""
    return delays.extract_delay_episodes(
        delays.build_state_runs(read_table(spark, data_dir, "vehicle_positions"))
    )


DELAY_EPISODES_SQL = f"""
WITH {OBSERVATIONS_CTE}, ahead AS (
    SELECT *, min(event_timestamp) FILTER (NOT is_delayed) OVER (
        PARTITION BY vehicle_id ORDER BY event_timestamp DESC
    ) AS recovered_at
    FROM observed
)
SELECT vehicle_id, min(event_timestamp) AS started_at, max(event_timestamp) AS last_delayed_at,
       recovered_at, count(*) AS observations,
       date_sub('second', started_at, recovered_at) AS duration_seconds
FROM ahead WHERE is_delayed GROUP BY vehicle_id, recovered_at
"""


def build_delay_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the views and marts over the warehouse table, and return both stored marts."""
    schema = create_unique_schema(spark, "marts")
    source_table = f"{schema}.vehicle_positions"
    register_parquet(
        spark,
        source_table,
        get_table_path(data_dir, "vehicle_positions"),
        POSITION_SCHEMA,
    )
    marts.build_marts(spark, source_table, schema)
    return marts.read_marts(spark, schema)


DELAY_MARTS_SQL = f"WITH {STORED_TRANSITIONS_CTE} {UNIONED_MARTS_SQL}"


def refresh_marts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts from the warehouse table, apply the lake's rows and return the result."""
    incremental_marts = IncrementalMarts(spark, generate_workspace_path(spark, "marts"))
    incremental_marts.apply(read_table(spark, data_dir, "vehicle_positions"))
    incremental_marts.apply(read_table(spark, data_dir, "lake_positions"))
    return incremental_marts.read()


REFRESHED_MARTS_SQL = f"""
WITH staging AS (FROM vehicle_positions UNION ALL FROM lake_positions), {TRANSITIONS_CTE}
{UNIONED_MARTS_SQL}
"""


def feed_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the polls, starting from empty storage, and return the marts."""
    schema = create_unique_schema(spark, "marts")
    polls = read_table(spark, data_dir, "feed_polls")
    end_to_end.run_all(polls, generate_workspace_path(spark, "store"), schema)
    return marts.read_marts(spark, schema)


MARTS_FROM_POLLS_SQL = f"""
WITH {FEED_ENTRIES_CTE}, landed AS (
    SELECT arg_max(poll_id, (run_ts, poll_id)) AS poll_id FROM answers
    WHERE http_status < 400 AND doc IS NOT NULL GROUP BY feed_id, date_trunc('hour', run_ts)
), staging AS (
    SELECT vehicle_id, event_timestamp, max(is_delayed) AS is_delayed
    FROM entries SEMI JOIN landed USING (poll_id)
    WHERE vehicle_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY ALL
), {TRANSITIONS_CTE}
{UNIONED_MARTS_SQL}
"""
