"""Approximate and model-based queries. Tests check their results against error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from fleetlake.analytics import delays, estimates
from fleetlake.models import (
    delay_duration,
    delay_profiles,
    next_delay,
    outlet_sales,
    route_forecast,
    route_shapes,
)
from fleetlake.sources.tables import POSITION_KEY, read_table
from fleetlake.workspace import materialize


def approx_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct vehicle count for each route, per day and overall."""
    return estimates.estimate_active_vehicles(
        read_table(spark, data_dir, "vehicle_positions")
    )


def approx_recovery_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail quantiles of the reporting gaps before recoveries."""
    transitions = delays.transitions(read_table(spark, data_dir, "vehicle_positions"))
    return estimates.recovery_gap_quantiles(transitions)


def approx_frequent_vehicle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs with at least 1% of all reports, such as a default ID shared by many vehicles."""
    return estimates.frequent_vehicle_ids(
        read_table(spark, data_dir, "vehicle_positions")
    )


def predict_next_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict delay probability for each observation of the last day, training on earlier days."""
    return next_delay.backtest(read_table(spark, data_dir, "vehicle_positions"))


def predict_delay_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each delay of the last day, training on earlier days."""
    return delay_duration.backtest(read_table(spark, data_dir, "vehicle_positions"))


def forecast_route_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each route's hourly delay rate for the last day from earlier days."""
    return route_forecast.backtest(read_table(spark, data_dir, "vehicle_positions"))


def cluster_vehicle_delay_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vehicles into four clusters by their delays before and after noon."""
    return delay_profiles.cluster_vehicles(
        read_table(spark, data_dir, "vehicle_positions")
    )


def predict_outlet_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sales for a 20% holdout set, training on the remaining 80%."""
    return outlet_sales.backtest(read_table(spark, data_dir, "outlet_sales"))


def infer_route_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a map layer for each route in each district, with one point per row.

    ``kind`` is ``terminal`` or ``waypoint`` for points on the fitted path, and ``off_route`` for
    a report ``off_route_m`` metres from it. ``support`` counts the reports used to fit the path.
    """
    reports = route_shapes.get_geolocated_reports(
        read_table(spark, data_dir, "vehicle_positions")
    )
    grid_cells = materialize(route_shapes.aggregate_grid_cells(reports), "squares")
    shapes = materialize(route_shapes.fit(grid_cells), "shapes")
    common_cols = (*route_shapes.LINE_KEY, "latitude", "longitude", "support")
    path_points = shapes.select(
        when(col("is_terminal"), "terminal").otherwise("waypoint").alias("kind"),
        *common_cols,
        "point_index",
        "along_km",
    )
    off_route_reports = route_shapes.find_off_route_reports(
        reports, grid_cells, shapes
    ).select(
        lit("off_route").alias("kind"),
        *common_cols,
        *POSITION_KEY,
        "off_route_m",
    )
    return path_points.unionByName(
        off_route_reports.distinct(), allowMissingColumns=True
    )
