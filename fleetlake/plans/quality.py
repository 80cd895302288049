"""Queries that run data quality checks on the stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetlake.analytics import reconciliation
from fleetlake.jobs.marts import dry_run_mart_checks
from fleetlake.operators import quality
from fleetlake.plans.delays import STORED_TRANSITIONS_CTE
from fleetlake.sources.tables import POSITION_KEY, read_table


def check_not_null(
    spark: SparkSession,
    data_dir: str,
    table: str = "vehicle_positions",
    column: str = "vehicle_id",
) -> DataFrame:
    """Return rows that fail a not-null check (by default, positions with no vehicle ID)."""
    return quality.find_null_rows(read_table(spark, data_dir, table), column)


POSITIONS_WITHOUT_VEHICLE_SQL = "FROM vehicle_positions WHERE vehicle_id IS NULL"


def check_accepted_values(
    spark: SparkSession,
    data_dir: str,
    table: str = "outlet_sales",
    column: str = "item_fat_content",
    accepted: Sequence = ("Low Fat", "Regular"),
) -> DataFrame:
    """Return values that fail an accepted-values check (by default, invalid fat content labels)."""
    return quality.find_unaccepted_values(
        read_table(spark, data_dir, table), column, accepted
    )


INVALID_FAT_LABELS_SQL = """
SELECT item_fat_content AS bad_value, count(*) AS row_count
FROM outlet_sales WHERE item_fat_content NOT IN ('Low Fat', 'Regular') GROUP BY ALL
"""


def check_relationships(
    spark: SparkSession,
    data_dir: str,
    column: str = "event_timestamp",
    parent_column: str = "event_timestamp",
) -> DataFrame:
    """Return orphan lake rows (by default, those whose timestamp is not in the warehouse)."""
    lake = read_table(spark, data_dir, "lake_positions")
    warehouse = read_table(spark, data_dir, "vehicle_positions")
    return quality.find_orphan_rows(lake, column, warehouse, parent_column).select(
        *POSITION_KEY
    )


ORPHAN_LAKE_TIMESTAMPS_SQL = """
SELECT vehicle_id, event_timestamp
FROM lake_positions ANTI JOIN vehicle_positions USING (event_timestamp)
WHERE event_timestamp IS NOT NULL
"""


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count for each of the twelve checks declared on the delay models."""
    return dry_run_mart_checks(read_table(spark, data_dir, "vehicle_positions"))


CHECK_REPORT_SQL = f"""
WITH {STORED_TRANSITIONS_CTE},
counts AS (SELECT DISTINCT vehicle_id FROM recovered),
durations AS (SELECT DISTINCT delay_duration_category AS category FROM recovered),
report (model, column_name, check_type, failures) AS (
    SELECT 'staging', 'vehicle_id', 'not_null', count(*) - count(vehicle_id) FROM staging
    UNION ALL SELECT 'transitions', 'vehicle_id', 'not_null', count(*) - count(vehicle_id)
        FROM transitions
    UNION ALL SELECT 'transitions', 'current_state', 'not_null', count(*) - count(current_state)
        FROM transitions
    UNION ALL SELECT 'transitions', 'current_state', 'accepted_values',
        count(DISTINCT current_state) FROM transitions WHERE current_state NOT IN (true, false)
    UNION ALL SELECT 'transitions', 'curr_timestamp', 'not_null', count(*) - count(curr_timestamp)
        FROM transitions
    UNION ALL SELECT 'transitions', 'curr_timestamp', 'relationships', count(curr_timestamp)
        FROM transitions ANTI JOIN staging ON curr_timestamp = event_timestamp
    UNION ALL SELECT 'transitions', 'previous_timestamp', 'not_null',
        count(*) - count(previous_timestamp) FROM transitions
    UNION ALL SELECT 'transitions', 'previous_timestamp', 'relationships', count(previous_timestamp)
        FROM transitions ANTI JOIN staging ON previous_timestamp = event_timestamp
    UNION ALL SELECT 'counts', 'vehicle_id', 'not_null', count(*) - count(vehicle_id) FROM counts
    UNION ALL SELECT 'counts', 'vehicle_id', 'relationships', count(vehicle_id)
        FROM counts ANTI JOIN transitions USING (vehicle_id)
    UNION ALL SELECT 'durations', 'delay_duration_category', 'not_null', count(*) - count(category)
        FROM durations
    UNION ALL SELECT 'durations', 'delay_duration_category', 'accepted_values', count(category)
        FROM durations WHERE category NOT IN ('Short', 'Medium', 'Long')
)
SELECT *, failures = 0 AS passed FROM report
"""


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (vehicle, timestamp) keys, distinguishing exact duplicates from conflicts."""
    return reconciliation.find_duplicate_reports(
        read_table(spark, data_dir, "vehicle_positions")
    )


DUPLICATE_REPORTS_SQL = """
SELECT vehicle_id, event_timestamp, count(*) AS row_count,
       count(DISTINCT (route, destination, latitude, longitude, is_delayed)) AS variants,
       count(DISTINCT is_delayed) = 2 AS state_conflict
FROM vehicle_positions WHERE vehicle_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""


def reconcile_lake_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lake and warehouse by hour, counting missing keys and duplicate loads."""
    return reconciliation.compare_by_hour(
        read_table(spark, data_dir, "lake_positions"),
        read_table(spark, data_dir, "vehicle_positions"),
    )


HOURLY_RECONCILIATION_SQL = """
SELECT date_trunc('hour', event_timestamp) AS event_hour,
       count(in_lake + in_warehouse) AS shared_keys,
       count(*) FILTER (in_warehouse IS NULL) AS lake_only_keys,
       count(*) FILTER (in_lake IS NULL) AS warehouse_only_keys,
       coalesce(sum(in_warehouse - 1), 0)::BIGINT AS surplus_rows
FROM (SELECT vehicle_id, event_timestamp, count(*) AS in_lake FROM lake_positions GROUP BY ALL)
FULL JOIN (
    SELECT vehicle_id, event_timestamp, count(*) AS in_warehouse FROM vehicle_positions GROUP BY ALL
) USING (vehicle_id, event_timestamp)
WHERE vehicle_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY ALL
"""
