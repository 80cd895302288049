"""Queries on vehicle movement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.analytics import movement
from fleetlake.sources.tables import read_table

# SQL fragments shared by the position queries.
VALID_POSITIONS_CTE = """
on_the_map AS (
    SELECT DISTINCT * FROM vehicle_positions
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
)"""
HAVERSINE_KM_EXPR = """
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
          * sin(radians(b.longitude - a.longitude) / 2) ** 2
    )))"""


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each vehicle's history into trips with a single route and destination."""
    return movement.segment_trips(read_table(spark, data_dir, "vehicle_positions"))


VEHICLE_TRIPS_SQL = """
WITH agreed AS (
    SELECT vehicle_id, event_timestamp, any_value(route) AS route,
           any_value(destination) AS destination, bool_or(is_delayed IS TRUE) AS delayed
    FROM vehicle_positions AS sent
    WHERE vehicle_id IS NOT NULL AND event_timestamp IS NOT NULL
      AND sent.route IS NOT NULL AND sent.destination IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT (sent.route, sent.destination)) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY event_timestamp) - row_number()
        OVER (PARTITION BY vehicle_id, route, destination ORDER BY event_timestamp) AS trip
    FROM agreed
)
SELECT vehicle_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       route, destination, count(*) AS reports, bool_or(delayed) AS was_delayed
FROM numbered GROUP BY vehicle_id, route, destination, trip
"""


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance and mean speed per vehicle and day, excluding implausible GPS jumps."""
    return movement.daily_distance(read_table(spark, data_dir, "vehicle_positions"))


DAILY_DISTANCE_SQL = f"""
WITH {VALID_POSITIONS_CTE}, fixes AS (
    FROM (SELECT DISTINCT vehicle_id, event_timestamp, latitude, longitude FROM on_the_map)
    WHERE vehicle_id IS NOT NULL AND event_timestamp IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY vehicle_id, event_timestamp) = 1
), measured AS (
    SELECT b.vehicle_id, b.event_timestamp::DATE AS service_date, {HAVERSINE_KM_EXPR} AS km,
           epoch(b.event_timestamp - a.event_timestamp) / 3600 AS taken, km / taken > 120 AS jump
    FROM fixes AS b ASOF JOIN fixes AS a
      ON a.vehicle_id = b.vehicle_id AND b.event_timestamp > a.event_timestamp
)
SELECT vehicle_id, service_date,
       count(*) FILTER (NOT jump) AS legs, count(*) FILTER (jump) AS jumps,
       coalesce(sum(km) FILTER (NOT jump), 0) AS distance_km,
       distance_km / sum(taken) FILTER (NOT jump) AS mean_speed_kmh
FROM measured GROUP BY vehicle_id, service_date
"""


def shared_vehicle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs with simultaneous positions kilometres apart, which make their trips unreliable."""
    return movement.find_shared_vehicle_ids(
        read_table(spark, data_dir, "vehicle_positions")
    )


SHARED_IDS_SQL = f"""
WITH {VALID_POSITIONS_CTE}, boxes AS (
    SELECT vehicle_id, event_timestamp,
           struct_pack(latitude := min(latitude), longitude := min(longitude)) AS a,
           struct_pack(latitude := max(latitude), longitude := max(longitude)) AS b
    FROM on_the_map WHERE vehicle_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY ALL
)
SELECT vehicle_id, count(*) AS report_times, count(split_at) AS split_times,
       min(split_at) AS first_split_at, max(split_at) AS last_split_at
FROM (SELECT *, if({HAVERSINE_KM_EXPR} > 2, event_timestamp, NULL) AS split_at FROM boxes)
GROUP BY vehicle_id HAVING split_times > 0
"""


def bus_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of buses with the same route and destination within 400 metres of each other."""
    return movement.find_bunched_pairs(read_table(spark, data_dir, "vehicle_positions"))


BUNCHED_PAIRS_SQL = f"""
WITH {VALID_POSITIONS_CTE}
SELECT event_timestamp, route, destination, a.vehicle_id AS vehicle_a, b.vehicle_id AS vehicle_b,
       1000 * min({HAVERSINE_KM_EXPR}) AS distance_m
FROM on_the_map AS a JOIN on_the_map AS b USING (event_timestamp, route, destination)
WHERE a.vehicle_id < b.vehicle_id
GROUP BY ALL HAVING distance_m < 400
"""


def delay_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells with frequent delays into congestion zones."""
    return movement.find_congestion_zones(
        read_table(spark, data_dir, "vehicle_positions")
    )


DELAY_ZONES_SQL = f"""
WITH RECURSIVE {VALID_POSITIONS_CTE}, hot AS (
    SELECT floor(latitude * 100)::INT AS cell_lat, floor(longitude * 100)::INT AS cell_lon,
           count(*) AS reports, count(*) FILTER (is_delayed) AS delayed_reports
    FROM on_the_map WHERE is_delayed IS NOT NULL
    GROUP BY ALL HAVING reports >= 10 AND 3 * delayed_reports >= reports
), reached AS (
    SELECT cell_lat, cell_lon, cell_lat AS lat, cell_lon AS lon FROM hot
    UNION
    SELECT reached.cell_lat, reached.cell_lon, hot.cell_lat, hot.cell_lon
    FROM reached JOIN hot
      ON hot.cell_lat BETWEEN lat - 1 AND lat + 1 AND hot.cell_lon BETWEEN lon - 1 AND lon + 1
)
SELECT cell_lat, cell_lon, reports, delayed_reports, min(lat) AS zone_lat,
       first(lon ORDER BY lat, lon) AS zone_lon, count(*) AS zone_cells
FROM hot JOIN reached USING (cell_lat, cell_lon) GROUP BY ALL
"""


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank grid cells by how much fleet traffic flows into them."""
    return movement.flow_rank(read_table(spark, data_dir, "vehicle_positions"))
