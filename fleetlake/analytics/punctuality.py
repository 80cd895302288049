"""Route punctuality metrics by day, hour and weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    lit,
    row_number,
    try_divide,
    try_multiply,
    window,
)

from fleetlake.feeds.monitoring import FEED_HOURS_BEHIND_UTC
from fleetlake.functions.geo import grid_index, is_valid_position
from fleetlake.functions.times import hour_number, hour_start, hours

WEATHER_CELLS_PER_DEGREE = 2


def service_date(time_column: str = "event_timestamp") -> Column:
    """Return a report's ``service_date``: its date in the feed's local time."""
    return col(time_column).cast("date").alias("service_date")


def report_count_aggregates() -> list[Column]:
    """Return the ``reports`` and ``delayed_reports`` aggregate expressions."""
    return [
        count("*").alias("reports"),
        count_if("is_delayed").alias("delayed_reports"),
    ]


def build_route_scorecard(positions: DataFrame, route_names: DataFrame) -> DataFrame:
    """Compute report count, vehicle count and delay rate per route and day, ignoring duplicates.

    ``route_names`` must have one row per ``route``, with its ``route_name``.
    """
    per_vehicle = (
        positions.dropna(subset="event_timestamp")
        .distinct()
        .groupBy("route", service_date(), "vehicle_id")
        .agg(*report_count_aggregates(), count("is_delayed").alias("known"))
    )
    per_day = per_vehicle.groupBy("route", "service_date").agg(
        F.sum("reports").alias("reports"),
        count("vehicle_id").alias("vehicles"),
        try_divide(F.sum("delayed_reports"), F.sum("known")).alias("delayed_share"),
    )
    return per_day.join(route_names, "route", "left").select(
        "route", "service_date", "route_name", "reports", "vehicles", "delayed_share"
    )


def count_hourly_reports(positions: DataFrame) -> DataFrame:
    """Count total and delayed reports per route and ``event_hour``.

    Duplicates and reports with a null delay state are excluded.
    """
    return (
        positions.dropna(subset=["route", "event_timestamp", "is_delayed"])
        .distinct()
        .groupBy("route", hour_start(col("event_timestamp")).alias("event_hour"))
        .agg(*report_count_aggregates())
    )


def rolling_delay_rate(positions: DataFrame, window_hours: int = 3) -> DataFrame:
    """Compute each route's hourly delay rate, its rolling rate and the rate 24 hours earlier.

    The window frames are range-based, so hours without reports do not widen them. They run over
    hourly aggregates, so even the busiest route has at most 24 rows per day.
    """
    route_window = Window.partitionBy("route").orderBy("hour_number")

    def delay_rate_between(start: int, end: int) -> Column:
        frame = route_window.rangeBetween(start, end)
        return F.sum("delayed_reports").over(frame) / F.sum("reports").over(frame)

    hourly = count_hourly_reports(positions).withColumn(
        "hour_number", hour_number(col("event_hour"))
    )
    return hourly.select(
        "route",
        "event_hour",
        "reports",
        (col("delayed_reports") / col("reports")).alias("delayed_share"),
        delay_rate_between(1 - window_hours, 0).alias("rolling_share"),
        delay_rate_between(-24, -24).alias("previous_day_share"),
    )


def sliding_delay_rate(
    positions: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Compute each route's sliding-window delay rate without deduplicating. Supports streaming."""
    return (
        positions.dropna(subset=["event_timestamp", "is_delayed"])
        .groupBy(
            "route",
            window("event_timestamp", window_duration, slide_duration)["start"].alias(
                "window_start"
            ),
        )
        .agg(*report_count_aggregates())
        .withColumn("delayed_share", col("delayed_reports") / col("reports"))
    )


def rank_most_delayed_vehicles(positions: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` most often delayed vehicles per route and day; ties go to the lower id.

    Spark pushes the limit on ``place`` into each task before the window's shuffle, so a busy route
    shuffles only a few rows per task instead of all its vehicles.
    """
    rank_window = Window.partitionBy("route", "service_date").orderBy(
        desc("delayed_reports"), "vehicle_id"
    )
    return (
        positions.filter("is_delayed")
        .dropna(subset=["route", "vehicle_id", "event_timestamp"])
        .groupBy("route", service_date(), "vehicle_id")
        .agg(count_distinct("event_timestamp").alias("delayed_reports"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("route", "service_date", "place", "vehicle_id", "delayed_reports")
    )


def delay_by_temperature_band(
    positions: DataFrame,
    readings: DataFrame,
    band_width: int = 5,
    hours_behind_utc: int = FEED_HOURS_BEHIND_UTC,
) -> DataFrame:
    """Compute the delay rate of distinct reports by the temperature band of their cell and hour.

    Both sides are pre-aggregated to one row per grid cell and hour before the join. Reports with
    no matching reading are grouped into a null band.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    cell_columns = [
        grid_index(latitude, WEATHER_CELLS_PER_DEGREE).alias("cell_lat"),
        grid_index(longitude, WEATHER_CELLS_PER_DEGREE).alias("cell_lon"),
    ]
    hour_utc = hour_start(col("event_timestamp")) + hours(hours_behind_utc)
    report_counts = (
        positions.filter(is_valid_position(latitude, longitude))
        .dropna(subset=["event_timestamp", "is_delayed"])
        .distinct()
        .groupBy(*cell_columns, hour_utc.alias("hour_utc"))
        .agg(*report_count_aggregates())
    )
    max_temperatures = readings.groupBy(*cell_columns, "hour_utc").agg(
        F.max("temperature").alias("temperature")
    )
    band = try_multiply(floor(col("temperature") / band_width), lit(band_width))
    return (
        report_counts.join(
            max_temperatures, ["cell_lat", "cell_lon", "hour_utc"], "left"
        )
        .groupBy(band.try_cast("int").alias("band_from"))
        .agg(
            F.sum("reports").alias("reports"),
            (F.sum("delayed_reports") / F.sum("reports")).alias("delayed_share"),
        )
    )
