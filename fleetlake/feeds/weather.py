"""Parse responses from the geocoding and weather archive APIs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    array,
    arrays_zip,
    col,
    get,
    inline,
    posexplode,
)

from fleetlake.functions.json_text import is_object, parse_object
from fleetlake.functions.times import parse_iso_minute
from fleetlake.operators.dedup import deduplicate_by_max

COORDINATES = "latitude double, longitude double"
ARCHIVE_SCHEMA = (
    f"{COORDINATES}, hourly struct<time: array<string>, temperature_2m: array<double>>"
)

READING_SCHEMA = (
    f"place string, hour_utc timestamp_ntz, temperature double, {COORDINATES}, "
    "poll_id bigint, run_ts timestamp_ntz, position int"
)
READING_KEY = ("place", "hour_utc")
READING_RECENCY_ORDER = ("run_ts", "poll_id", "position")


def parse_first_geocode_result(geocode_body: Column) -> Column:
    """Parse the coordinates of the first geocoding result. Other results are ignored."""
    results = parse_object(geocode_body, "results array<string>")["results"]
    return parse_object(get(results, 0), COORDINATES)


def select_geocoded_payloads(polls: DataFrame) -> DataFrame:
    """Select geocoded polls with a JSON object payload, adding the requested one-month range."""
    end_date = col("run_ts").cast("date")
    return (
        polls.filter(is_object(col("archive_body")))
        .select(
            "place",
            "poll_id",
            "run_ts",
            inline(array(parse_first_geocode_result(col("geocode_body")))),
            add_months(end_date, -1).alias("start_date"),
            end_date.alias("end_date"),
            col("archive_body").alias("body"),
        )
        .dropna(subset=["latitude", "longitude"])
    )


def extract_readings(polls: DataFrame) -> DataFrame:
    """Extract all readings with a valid timestamp and a temperature as ``READING_SCHEMA`` rows."""
    archives = polls.select(
        "place",
        "poll_id",
        "run_ts",
        inline(array(parse_object(col("archive_body"), ARCHIVE_SCHEMA))),
    )
    pairs = arrays_zip("hourly.time", "hourly.temperature_2m")
    return (
        archives.select("*", posexplode(pairs).alias("position", "pair"))
        .select(
            "place",
            parse_iso_minute(col("pair.time")).alias("hour_utc"),
            col("pair.temperature_2m").alias("temperature"),
            "latitude",
            "longitude",
            "poll_id",
            "run_ts",
            "position",
        )
        .dropna(subset=["hour_utc", "temperature"])
    )


def get_latest_readings(polls: DataFrame) -> DataFrame:
    """Return the latest reading per place and hour. Nulls never overwrite earlier readings."""
    return deduplicate_by_max(
        extract_readings(polls), READING_KEY, READING_RECENCY_ORDER
    )
