"""Vehicle movement analytics: trips, distances, bunching, congestion zones and cell centrality."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from fleetlake.analytics.punctuality import report_count_aggregates, service_date
from fleetlake.functions.geo import (
    distance_m,
    grid_index,
    is_valid_position,
    pack_cell,
    unpack_cell,
)
from fleetlake.operators.dedup import only_value
from fleetlake.operators.joins import join_lookup
from fleetlake.operators.pagerank import pagerank
from fleetlake.operators.proximity import find_pairs_within_radius
from fleetlake.operators.regions import with_region
from fleetlake.operators.sequences import find_runs, with_previous
from fleetlake.sources.tables import POSITION_KEY
from fleetlake.workspace import materialize

CELLS_PER_DEGREE = 100


def on_the_map(positions: DataFrame) -> DataFrame:
    """Filter to rows with valid coordinates."""
    return positions.filter(is_valid_position(col("latitude"), col("longitude")))


def grid_cell_columns(
    latitude: str = "latitude", longitude: str = "longitude"
) -> list[Column]:
    """Return the ``cell_lat`` and ``cell_lon`` grid indices. Cells span about 1 km of latitude."""
    return [
        grid_index(col(latitude), CELLS_PER_DEGREE).alias("cell_lat"),
        grid_index(col(longitude), CELLS_PER_DEGREE).alias("cell_lon"),
    ]


def get_valid_gps_fixes(positions: DataFrame) -> DataFrame:
    """Return one valid GPS fix per vehicle and timestamp, dropping keys whose fixes conflict."""
    fixes = (
        on_the_map(positions)
        .dropna(subset=list(POSITION_KEY))
        .groupBy(*POSITION_KEY)
        .agg(only_value("latitude"), only_value("longitude"))
    )
    return fixes.dropna(subset=["latitude", "longitude"])


def legs(positions: DataFrame) -> DataFrame:
    """Pair each GPS fix with the vehicle's ``previous`` fix and add the ``elapsed`` time."""
    lag_columns = ["event_timestamp", "latitude", "longitude"]
    return (
        with_previous(
            get_valid_gps_fixes(positions),
            ["vehicle_id"],
            "event_timestamp",
            lag_columns,
        )
        .filter(col("previous").isNotNull())
        .withColumn("elapsed", col("event_timestamp") - col("previous.event_timestamp"))
    )


def daily_distance(positions: DataFrame, max_speed_kmh: float = 120.0) -> DataFrame:
    """Compute distance and mean speed per vehicle and day.

    Legs faster than ``max_speed_kmh`` count as GPS ``jumps`` and are excluded from other metrics.
    """
    endpoint_columns = (
        "previous.latitude",
        "previous.longitude",
        "latitude",
        "longitude",
    )
    leg_metrics = legs(positions).withColumns(
        {
            "km": distance_m(*map(col, endpoint_columns)) / 1000,
            "hours": col("elapsed").cast("decimal(18,6)").cast("double") / 3600,
        }
    )
    is_jump = col("km") / col("hours") > max_speed_kmh
    total_km, total_hours = (
        F.sum(when(~is_jump, col(name))) for name in ("km", "hours")
    )
    return leg_metrics.groupBy("vehicle_id", service_date()).agg(
        count_if(~is_jump).alias("legs"),
        count_if(is_jump).alias("jumps"),
        zeroifnull(total_km).alias("distance_km"),
        (total_km / total_hours).alias("mean_speed_kmh"),
    )


def segment_trips(positions: DataFrame) -> DataFrame:
    """Split each vehicle's history into trips at every change of route or destination.

    Timestamps at which the vehicle's reports conflict on either column are excluded.
    """
    trip_columns = ["route", "destination"]
    reports = (
        positions.dropna(subset=[*POSITION_KEY, *trip_columns])
        .groupBy(*POSITION_KEY)
        .agg(
            *map(only_value, trip_columns),
            (count_if("is_delayed") > 0).alias("was_delayed"),
        )
        .dropna(subset=trip_columns)
        .withColumn("reports", lit(1))
    )
    measures = {"reports": F.sum, "was_delayed": F.max}
    runs = find_runs(
        reports, ["vehicle_id"], "event_timestamp", measures, labels=trip_columns
    )
    return runs.select("vehicle_id", "started_at", "ended_at", *trip_columns, *measures)


def find_shared_vehicle_ids(
    positions: DataFrame, threshold_m: float = 2000.0
) -> DataFrame:
    """Find vehicle ids reported in two locations at once, e.g. when devices share an id.

    ``split_times`` counts the ``report_times`` at which the diagonal of an id's bounding box
    exceeds ``threshold_m``. Aggregating to bounding boxes avoids pairwise comparison of reports.
    """
    bounding_box = (
        F.min("latitude"),
        F.min("longitude"),
        F.max("latitude"),
        F.max("longitude"),
    )
    split_at = when(col("is_split"), col("event_timestamp"))
    return (
        on_the_map(positions)
        .dropna(subset=list(POSITION_KEY))
        .groupBy(*POSITION_KEY)
        .agg((distance_m(*bounding_box) > threshold_m).alias("is_split"))
        .groupBy("vehicle_id")
        .agg(
            count("*").alias("report_times"),
            count(split_at).alias("split_times"),
            F.min(split_at).alias("first_split_at"),
            F.max(split_at).alias("last_split_at"),
        )
        .filter(col("split_times") > 0)
    )


def find_bunched_pairs(positions: DataFrame, radius_m: float = 400.0) -> DataFrame:
    """Find vehicle pairs within ``radius_m`` that share a timestamp, route and destination."""
    join_keys = ["event_timestamp", "route", "destination"]
    pairs = find_pairs_within_radius(
        on_the_map(positions), join_keys, "vehicle_id", radius_m
    )
    return pairs.withColumnsRenamed({"id_a": "vehicle_a", "id_b": "vehicle_b"})


def find_congestion_zones(
    positions: DataFrame, min_reports: int = 10, max_reports_per_delay: int = 3
) -> DataFrame:
    """Find congested grid cells and group adjacent ones into zones.

    A congested cell has at least ``min_reports`` distinct reports and a delay rate of at least
    ``1 / max_reports_per_delay``. Each zone is identified by its minimum cell.
    """
    cells = (
        on_the_map(positions)
        .dropna(subset="is_delayed")
        .distinct()
        .groupBy(*grid_cell_columns())
        .agg(*report_count_aggregates())
    )
    reports = col("reports")
    hotspots = cells.filter(
        (reports >= min_reports)
        & (col("delayed_reports") * max_reports_per_delay >= reports)
    )
    zoned_cells = with_region(
        materialize(hotspots, "hot_cells"), "cell_lat", "cell_lon"
    ).withColumnsRenamed({"region_row": "zone_lat", "region_column": "zone_lon"})
    zone_keys = ["zone_lat", "zone_lon"]
    zone_sizes = zoned_cells.groupBy(*zone_keys).agg(count("*").alias("zone_cells"))
    return join_lookup(zoned_cells, zone_sizes, zone_keys, "inner")


def flow_rank(
    positions: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Score grid cells by PageRank over the graph of vehicle movements between cells."""
    edges = (
        legs(positions)
        .filter(col("elapsed") <= lit(max_gap))
        .select(
            pack_cell(
                *grid_cell_columns("previous.latitude", "previous.longitude")
            ).alias("source"),
            pack_cell(*grid_cell_columns()).alias("target"),
        )
        .filter(col("source") != col("target"))
    )
    cell_lat, cell_lon = unpack_cell(col("node"))
    return pagerank(edges).select(
        cell_lat.alias("cell_lat"),
        cell_lon.alias("cell_lon"),
        col("rank").alias("flow_rank"),
    )
