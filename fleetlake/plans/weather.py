"""Weather queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.analytics.punctuality import delay_by_temperature_band
from fleetlake.feeds.weather import get_latest_readings
from fleetlake.jobs import landing, weather
from fleetlake.plans.movement import VALID_POSITIONS_CTE
from fleetlake.sources.tables import read_table
from fleetlake.workspace import generate_workspace_path

PAYLOADS_CTE = """
payloads AS (
    SELECT *, if(json_valid(geocode_body), geocode_body, NULL)::JSON -> '$.results[0]' AS best,
           if(json_valid(archive_body), archive_body, NULL)::JSON AS archive
    FROM weather_polls
)"""


def land_weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the latest valid payload per place and day, and return the landed records."""
    root = generate_workspace_path(spark, "weather")
    landing.land_weather(read_table(spark, data_dir, "weather_polls"), root)
    return landing.read_landed_weather(spark, root)


LANDED_WEATHER_SQL = rf"""
WITH {PAYLOADS_CTE}
SELECT place, strftime(run_ts, 'year=%Y/month=%m/day=%d') AS folder, poll_id,
       try_cast(best ->> 'latitude' AS DOUBLE) AS latitude,
       try_cast(best ->> 'longitude' AS DOUBLE) AS longitude,
       (run_ts - INTERVAL 1 MONTH)::DATE AS start_date, run_ts::DATE AS end_date,
       regexp_replace(archive_body, '[\r\n]\s*', '', 'g') AS body
FROM payloads
WHERE json_type(archive) = 'OBJECT'
  AND json_type(best, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
  AND json_type(best, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
QUALIFY row_number() OVER (PARTITION BY place, folder ORDER BY run_ts DESC, poll_id DESC) = 1
"""


def weather_hourly_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping payloads into a stored hourly time series per place and return it."""
    path = generate_workspace_path(spark, "temperatures")
    weather.merge_readings(read_table(spark, data_dir, "weather_polls"), path)
    return weather.read_series(spark, path)


HOURLY_TEMPERATURES_SQL = f"""
WITH {PAYLOADS_CTE}, pairs AS (
    SELECT place, poll_id, run_ts,
           try_cast(archive ->> 'latitude' AS DOUBLE) AS latitude,
           try_cast(archive ->> 'longitude' AS DOUBLE) AS longitude,
           unnest(archive ->> '$.hourly.time[*]') AS written,
           unnest(archive ->> '$.hourly.temperature_2m[*]') AS degrees,
           generate_subscripts(archive ->> '$.hourly.time[*]', 1) AS place_in_list
    FROM payloads
)
SELECT place, try_strptime(written, '%Y-%m-%dT%H:%M') AS hour_utc,
       try_cast(degrees AS DOUBLE) AS temperature, latitude, longitude, poll_id
FROM pairs WHERE strftime(hour_utc, '%Y-%m-%dT%H:%M') = written AND temperature IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY place, hour_utc ORDER BY run_ts DESC, poll_id DESC, place_in_list DESC
) = 1
"""


def delay_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of delayed reports in each five-degree band of local temperature."""
    readings_df = get_latest_readings(read_table(spark, data_dir, "weather_polls"))
    return delay_by_temperature_band(
        read_table(spark, data_dir, "vehicle_positions"), readings_df
    )


DELAY_BY_TEMPERATURE_SQL = f"""
WITH {VALID_POSITIONS_CTE}, readings AS ({HOURLY_TEMPERATURES_SQL}), banded AS (
    SELECT is_delayed, (
        SELECT floor(max(temperature) / 5) * 5 FROM readings
        WHERE floor(2 * latitude) = floor(2 * report.latitude)
          AND floor(2 * longitude) = floor(2 * report.longitude)
          AND hour_utc = date_trunc('hour', report.event_timestamp + INTERVAL 5 HOUR)
    )::INT AS band_from
    FROM on_the_map AS report WHERE event_timestamp IS NOT NULL AND is_delayed IS NOT NULL
)
SELECT band_from, count(*) AS reports, avg(is_delayed::INT) AS delayed_share
FROM banded GROUP BY band_from
"""
