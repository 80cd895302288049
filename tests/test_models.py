"""Tests that models beat a constant baseline on held-out rows and have no data leakage."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when

from fleetlake.analytics import delays
from fleetlake.models import (
    delay_duration,
    delay_profiles,
    next_delay,
    outlet_sales,
    route_forecast,
    route_shapes,
)
from fleetlake.plans import estimates
from fleetlake.sources.tables import SCHEMAS, read_table, get_table_path
from tests.helpers import (
    assert_same_rows,
    parse_time,
    positions,
    make_position_row,
    collect_rows,
    table,
    write_rows,
)


@pytest.fixture(scope="module")
def fleet(spark, medium_tables):
    return read_table(spark, medium_tables, "vehicle_positions")


def make_three_day_positions(spark, flip_from=None):
    """Build positions with nulls and duplicates, inverting delay states from ``flip_from`` on."""
    rng = random.Random(2)
    rows = [
        make_position_row(None, "10:00"),
        make_position_row(1, None),
        make_position_row(1, "03 09:01", None),
    ]
    for vehicle_id in range(6):
        is_delayed = False
        for step in range(3 * 48):
            event_time = parse_time("00:00") + timedelta(minutes=30 * step)
            is_delayed = rng.random() < (0.7 if is_delayed else 0.2)
            is_flipped = flip_from is not None and event_time >= parse_time(flip_from)
            rows.append(
                make_position_row(
                    vehicle_id,
                    event_time,
                    is_delayed != is_flipped,
                    ["7", "", None][vehicle_id % 3],
                )
            )
    return positions(spark, rows + rows[::10])


def test_next_delay_beats_base_rate(spark, medium_tables, fleet):
    predictions = estimates.predict_next_delay(spark, medium_tables).toPandas()
    observations = delays.observations(fleet).toPandas()
    is_train = (
        observations.event_timestamp < observations.event_timestamp.max().normalize()
    )

    assert (
        len(predictions) == (~is_train).sum()
        and predictions.delay_probability.between(0, 1).all()
    )
    brier_score = np.mean((predictions.delay_probability - predictions.is_delayed) ** 2)
    assert brier_score < 0.75 * np.mean(
        (observations.is_delayed[is_train].mean() - predictions.is_delayed) ** 2
    )


def test_next_delay_does_not_leak_current_or_future_state(spark):
    def predict_until_noon(positions_df):
        predictions_df = next_delay.backtest(positions_df).drop("is_delayed")
        return [
            row
            for row in collect_rows(predictions_df)
            if row[1] <= parse_time("03 12:00")
        ]

    assert_same_rows(
        predict_until_noon(make_three_day_positions(spark)),
        predict_until_noon(make_three_day_positions(spark, "03 12:00")),
    )


def test_delay_duration_beats_median_baseline(spark, medium_tables, fleet):
    predictions = estimates.predict_delay_duration(spark, medium_tables).toPandas()
    completed_episodes = (
        delays.extract_delay_episodes(delays.build_state_runs(fleet))
        .dropna()
        .toPandas()
    )
    test_day = completed_episodes.started_at.max().normalize()
    train_median = completed_episodes.duration_seconds[
        completed_episodes.recovered_at < test_day
    ].median()

    assert len(predictions) == (completed_episodes.started_at >= test_day).sum()
    assert (predictions.predicted_seconds > 0).all()
    mae = np.mean(abs(predictions.predicted_seconds - predictions.duration_seconds))
    assert mae < 0.95 * np.mean(abs(train_median - predictions.duration_seconds))


def test_delay_duration_does_not_leak_data_after_episode_start(spark):
    def predict_until_noon(positions_df):
        predictions_df = delay_duration.backtest(positions_df).drop("duration_seconds")
        return [
            row
            for row in collect_rows(predictions_df)
            if row[1] <= parse_time("03 12:00")
        ]

    assert_same_rows(
        predict_until_noon(make_three_day_positions(spark)),
        predict_until_noon(make_three_day_positions(spark, "03 12:01")),
    )


def test_route_forecast_beats_base_rate(spark, medium_tables, fleet):
    predictions = estimates.forecast_route_delay_rate(spark, medium_tables).toPandas()
    observations = (
        fleet.dropna(subset=["route", "event_timestamp", "is_delayed"])
        .distinct()
        .toPandas()
    )
    train = observations[observations.event_timestamp < predictions.event_hour.min()]

    assert (
        len(predictions) == 24 * train.route.nunique()
        and predictions.forecast_share.between(0, 1).all()
    )
    weighted_sse = (
        predictions.reports
        * (predictions.forecast_share - predictions.actual_share) ** 2
    ).sum()
    base_rate = train.is_delayed.mean()
    assert (
        weighted_sse
        < 0.7
        * (predictions.reports * (base_rate - predictions.actual_share) ** 2).sum()
    )


def test_route_forecast_does_not_leak_forecast_day(spark):
    original_df, flipped_df = (
        route_forecast.backtest(make_three_day_positions(spark, t))
        for t in (None, "03 00:00")
    )
    assert_same_rows(original_df.drop("actual_share"), flipped_df.drop("actual_share"))


def test_clusters_are_compact_and_vehicles_are_assigned_to_nearest_centroid(
    spark, medium_tables
):
    assignments = estimates.cluster_vehicle_delay_profiles(
        spark, medium_tables
    ).toPandas()
    points = assignments[["am_share", "pm_share"]].values
    assigned_centroids = assignments[["centre_am", "centre_pm"]].values
    centroids = np.unique(assigned_centroids, axis=0)

    assert len(centroids) == 4 and set(assignments.cluster_id) == {0, 1, 2, 3}
    squared_distances = ((points - assigned_centroids) ** 2).sum(axis=1)
    assert squared_distances == pytest.approx(
        ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert squared_distances.sum() < 0.45 * ((points - points.mean(axis=0)) ** 2).sum()


def test_outlet_sales_beats_mean_baseline_without_target_leakage(spark, medium_tables):
    sales_df = read_table(spark, medium_tables, "outlet_sales")
    predictions_df = estimates.predict_outlet_sales(spark, medium_tables)
    predictions = predictions_df.toPandas()
    labelled = sales_df.dropna(subset="item_outlet_sales").toPandas()
    train_mean = labelled.item_outlet_sales[labelled.line_id % 5 != 0].mean()

    assert len(predictions) == (labelled.line_id % 5 == 0).sum()
    l2_error = np.linalg.norm(predictions.predicted_sales - predictions.actual_sales)
    assert l2_error < 0.7 * np.linalg.norm(train_mean - predictions.actual_sales)

    factor = when(col("line_id") % 5 == 0, 100).otherwise(1)
    inflated_df = sales_df.withColumn(
        "item_outlet_sales", col("item_outlet_sales") * factor
    )
    rescored_df = outlet_sales.backtest(inflated_df)
    assert_same_rows(
        rescored_df.drop("actual_sales"), predictions_df.drop("actual_sales")
    )


def test_models_fall_back_without_training_data(spark):
    single_day_df = positions(
        spark,
        [make_position_row(1, "11:00", True), make_position_row(1, "13:00", False)],
    )
    assert [row[-1] for row in collect_rows(next_delay.backtest(single_day_df))] == [
        0.5,
        0.5,
    ]
    assert collect_rows(delay_duration.backtest(single_day_df)) == [
        (1, parse_time("11:00"), 7200, 3600.0)
    ]
    assert collect_rows(route_forecast.backtest(single_day_df)) == []
    assert collect_rows(delay_profiles.cluster_vehicles(single_day_df)) == [
        (1, 1.0, 0.0, 0, 1.0, 0.0)
    ]
    single_sale_df = table(spark, [(5, *[None] * 11, 12.0)], SCHEMAS["outlet_sales"])
    assert collect_rows(outlet_sales.backtest(single_sale_df)) == [(5, 12.0, 0.0)]


def test_fits_curved_route_and_flags_off_route_reports(spark):
    rng = random.Random(4)
    radius = 0.05
    east_scale = math.cos(math.radians(60.25))

    def make_noisy_coords(north, east):
        noise = [rng.gauss(0, 0.0002) for _ in "ne"]
        return {
            "lat": 60.25 + north + noise[0],
            "lon": 10.25 + (east + noise[1]) / east_scale,
        }

    angles = [rng.uniform(0, 1.5 * math.pi) for _ in range(1500)]
    rows = [
        make_position_row(
            1, "10:00", **make_noisy_coords(radius * math.sin(a), radius * math.cos(a))
        )
        for a in angles
    ]
    rows += [
        make_position_row(2, "10:00", **make_noisy_coords(*offset))
        for offset in [(0, 0), (-0.02, 0.06), (0.058, 0)]
    ]
    rows += [
        make_position_row(3, "10:00", route="typo", **make_noisy_coords(0, radius)),
        make_position_row(4, None, lat=None),
    ]
    reports_df = route_shapes.get_geolocated_reports(positions(spark, rows))
    cells_df = route_shapes.aggregate_grid_cells(reports_df)
    shapes_df = route_shapes.fit(cells_df)

    path = shapes_df.where("support > 1").toPandas().sort_values("point_index")
    north = path.latitude - 60.25
    east = (path.longitude - 10.25) * east_scale
    assert np.hypot(north, east).values == pytest.approx(radius, abs=0.001)
    terminals = np.c_[north, east][path.is_terminal]
    assert terminals.ravel() == pytest.approx([-radius, 0, 0, radius], abs=0.003)
    arc_km = 1.5 * math.pi * radius * route_shapes.METRES_PER_DEGREE / 1000
    assert path.along_km.max() == pytest.approx(arc_km, rel=0.05)

    off_route_df = route_shapes.find_off_route_reports(
        reports_df, cells_df, shapes_df
    ).orderBy("off_route_m")
    # The second outlier is on the open side of the arc, so its nearest route point is a terminal.
    distances_deg = (0.008, math.dist((-0.02, 0.06), (0, radius)), radius)
    distances_m = [
        distance * route_shapes.METRES_PER_DEGREE for distance in distances_deg
    ]
    assert collect_rows(off_route_df.select("vehicle_id", "off_route_m")) == [
        (2, pytest.approx(distance, abs=100)) for distance in distances_m
    ]


def test_infers_shape_and_support_per_route_and_district(spark, tmp_path):
    rows = []
    origins = [(41.1, -87.4), (-33.9, 151.1), (0.1, 10.1)]
    for lat, lon in origins:
        rows += [
            make_position_row(1, "10:00", lat=lat + n / 1000, lon=lon + n / 500)
            for n in range(101)
        ]
        rows.append(make_position_row(2, "10:00", lat=lat + 0.1, lon=lon))
        rows.append(make_position_row(3, "10:00", route="typo", lat=lat))
    write_rows(
        get_table_path(tmp_path, "vehicle_positions"),
        rows,
        SCHEMAS["vehicle_positions"],
    )
    result_df = estimates.infer_route_shapes(spark, str(tmp_path))
    expected = [
        row
        for lat, lon in origins
        for row in [
            ("terminal", "7", lat, lon, 102),
            ("terminal", "7", lat + 0.1, lon + 0.2, 102),
            ("off_route", "7", lat + 0.1, lon, 102),
            ("terminal", "typo", lat, -87.0, 1),
        ]
    ]
    rounded_coords = (F.round(name, 3) for name in ("latitude", "longitude"))
    assert_same_rows(
        result_df.select("kind", "route", *rounded_coords, "support"), expected
    )


def test_dense_grid_has_bounded_candidate_edges_per_cell(spark):
    grid_df = spark.range(200 * 200).select(
        lit("7").alias("route"),
        (41.001 + floor(col("id") / 200) / 400).alias("latitude"),
        (10.001 + col("id") % 200 / 400).alias("longitude"),
    )
    cells_df = route_shapes.aggregate_grid_cells(
        route_shapes.get_geolocated_reports(grid_df)
    )
    assert route_shapes.build_candidate_edges(cells_df).count() < 6 * 200 * 200
    assert (
        route_shapes.fit(cells_df).where("is_terminal AND support = 40000").count() == 2
    )
