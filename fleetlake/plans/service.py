"""Queries on fleet service levels and headway regularity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.analytics import service
from fleetlake.plans.lake import HAS_KEY
from fleetlake.plans.movement import VALID_POSITIONS_CTE
from fleetlake.sources.tables import read_table


def peak_vehicles_in_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak number of vehicles concurrently in service and when it occurred."""
    return service.peak_vehicles(read_table(spark, data_dir, "vehicle_positions"))


PEAK_VEHICLES_SQL = f"""
WITH gaps AS (
    SELECT vehicle_id, event_timestamp, event_timestamp::DATE AS service_date,
           event_timestamp - lag(event_timestamp) OVER history AS silence
    FROM vehicle_positions WHERE {HAS_KEY}
    WINDOW history AS (PARTITION BY vehicle_id, event_timestamp::DATE ORDER BY event_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (silence > INTERVAL 90 MINUTE)
              OVER (PARTITION BY vehicle_id ORDER BY event_timestamp) AS spell
    FROM gaps
), spells AS (
    SELECT service_date, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at
    FROM numbered GROUP BY vehicle_id, service_date, spell
), starts AS (
    SELECT service_date, started_at AS moment, count(*) AS started FROM spells GROUP BY ALL
), counted AS (
    SELECT starts.*, count(*) AS in_service
    FROM starts JOIN spells ON moment BETWEEN started_at AND ended_at GROUP BY ALL
)
SELECT service_date, sum(started)::BIGINT AS spells, max(in_service) AS peak_vehicles,
       first(moment ORDER BY in_service DESC, moment) AS peak_at
FROM counted GROUP BY service_date
"""


def route_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean headway (time between buses) and expected passenger wait per route and day."""
    return service.headways(read_table(spark, data_dir, "vehicle_positions"))


HEADWAYS_SQL = f"""
WITH {VALID_POSITIONS_CTE}, sightings AS (
    SELECT DISTINCT vehicle_id, route, event_timestamp::DATE AS service_date, event_timestamp,
           (destination, floor(latitude * 100)::INT, floor(longitude * 100)::INT) AS stop,
           dense_rank() OVER (PARTITION BY vehicle_id ORDER BY event_timestamp) AS report
    FROM on_the_map WHERE {HAS_KEY} AND route IS NOT NULL AND destination IS NOT NULL
), arrivals AS (
    FROM sightings ANTI JOIN (SELECT * REPLACE (report + 1 AS report) FROM sightings)
    USING (vehicle_id, route, service_date, stop, report)
), gaps AS (
    SELECT route, service_date, date_sub('second', lag(event_timestamp)
        OVER (PARTITION BY route, service_date, stop ORDER BY event_timestamp), event_timestamp
    ) / 60 AS gap
    FROM arrivals
)
SELECT route, service_date, count(*) AS headways, avg(gap) AS mean_headway_minutes,
       sum(gap * gap) / nullif(2 * sum(gap), 0) AS mean_wait_minutes
FROM gaps WHERE gap IS NOT NULL GROUP BY ALL
"""
