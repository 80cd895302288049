"""Fleet service level and regularity metrics: sessions, peak vehicles and headways."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    min_by,
    struct,
    try_divide,
)

from fleetlake.analytics.movement import grid_cell_columns, on_the_map
from fleetlake.analytics.punctuality import report_count_aggregates, service_date
from fleetlake.functions.times import seconds_between
from fleetlake.operators.joins import join_lookup
from fleetlake.operators.sequences import aggregate_spans, merge_spans
from fleetlake.sources.tables import POSITION_KEY

SESSION_GAP = timedelta(minutes=90)
SESSION_MEASURES = {"reports": F.sum, "delayed_reports": F.sum}


def build_service_spans(
    positions: DataFrame, max_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate each vehicle's reports into short spans with no gap longer than ``max_gap``.

    Use ``merge_spans_into_sessions`` to combine the spans into sessions.
    """
    valid_positions = positions.dropna(subset=list(POSITION_KEY))
    return aggregate_spans(
        valid_positions,
        ["vehicle_id"],
        "event_timestamp",
        max_gap,
        *report_count_aggregates(),
    )


def merge_spans_into_sessions(
    spans: DataFrame, max_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge spans or partial sessions into service sessions."""
    return merge_spans(spans, ["vehicle_id"], SESSION_MEASURES, max_gap)


def peak_vehicles(positions: DataFrame, max_gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return each day's peak number of concurrent vehicles and when it was first reached.

    This is the timetable's peak vehicle requirement. A vehicle is in service between consecutive
    reports on the same day, inclusive, unless they are more than ``max_gap`` apart. Starts and ends
    are pre-aggregated, so a day's window partition has one row per timestamp, not per vehicle.
    """
    session_keys = ["vehicle_id", "service_date"]
    reports = positions.dropna(subset=list(POSITION_KEY)).select(
        *POSITION_KEY, service_date()
    )
    spans = aggregate_spans(reports, session_keys, "event_timestamp", max_gap)
    boundary_events = array(
        _boundary_event("started_at", starts=True),
        _boundary_event("ended_at", starts=False),
    )
    event_counts = (
        merge_spans(spans, session_keys, {}, max_gap)
        .select("service_date", inline(boundary_events))
        .groupBy("service_date", "time")
        .agg(
            count_if("starts").alias("started"), count_if(~col("starts")).alias("ended")
        )
    )
    running_window = Window.partitionBy("service_date").orderBy("time")
    in_service = F.sum(col("started") - col("ended")).over(running_window) + col(
        "ended"
    )
    return (
        event_counts.withColumn("in_service", in_service)
        .groupBy("service_date")
        .agg(
            F.sum("started").alias("spells"),
            F.max("in_service").alias("peak_vehicles"),
            min_by("time", struct(-col("in_service"), "time")).alias("peak_at"),
        )
    )


def headways(positions: DataFrame) -> DataFrame:
    """Summarize headways (minutes between consecutive arrivals in a grid cell) per route and day.

    Headways are measured only between vehicles with the same destination. A report counts as an
    arrival if the vehicle was not in that cell at its previous report of the day, so a parked
    vehicle arrives once. Simultaneous arrivals have a headway of 0 minutes.

    ``mean_wait_minutes`` is the expected wait for a rider arriving at a random time: half the mean
    headway for evenly spaced service, and longer as headways vary more. Vehicles that cross a cell
    between two reports are missed, so compare the results with each other, not with the timetable.
    """
    stop_keys = ["route", "destination", "cell_lat", "cell_lon", "service_date"]
    event_ts = col("event_timestamp")
    minutes = col("minutes")
    cell_reports = (
        on_the_map(positions)
        .dropna(subset=[*POSITION_KEY, "route", "destination"])
        .select(
            *POSITION_KEY, "route", "destination", *grid_cell_columns(), service_date()
        )
        .distinct()
    )
    # Sort only distinct timestamps per vehicle, so a shared id seen in many cells adds no skew.
    vehicle_day_window = Window.partitionBy("vehicle_id", "service_date").orderBy(
        event_ts
    )
    report_times = cell_reports.select(*POSITION_KEY, "service_date").distinct()
    report_times = report_times.select(
        *POSITION_KEY, lag(event_ts).over(vehicle_day_window).alias("last_report")
    )
    previous_ts_in_cell = lag(event_ts).over(
        Window.partitionBy("vehicle_id", *stop_keys).orderBy(event_ts)
    )
    cell_reports = cell_reports.withColumn("last_here", previous_ts_in_cell)
    is_still_in_cell = coalesce(col("last_here") == col("last_report"), lit(False))
    arrival_window = Window.partitionBy(*stop_keys).orderBy(event_ts)
    return (
        join_lookup(cell_reports, report_times, POSITION_KEY, "inner")
        .filter(~is_still_in_cell)
        .withColumn(
            "minutes",
            seconds_between(lag(event_ts).over(arrival_window), event_ts) / 60,
        )
        .dropna(subset="minutes")
        .groupBy("route", "service_date")
        .agg(
            count("*").alias("headways"),
            avg(minutes).alias("mean_headway_minutes"),
            try_divide(F.sum(minutes * minutes), 2 * F.sum(minutes)).alias(
                "mean_wait_minutes"
            ),
        )
    )


def _boundary_event(time_column: str, starts: bool) -> Column:
    return struct(col(time_column).alias("time"), lit(starts).alias("starts"))
