"""Tests that sketch estimates stay within their error bounds relative to exact results."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval, pmod, when, xxhash64

from fleetlake.analytics import delays, estimates
from fleetlake.session import session_settings
from tests.helpers import positions, make_position_row, collect_rows


@pytest.fixture(scope="module")
def large_fleet(spark):
    """Skewed data: a hot key with a third of the rows, IDs near the frequency threshold, and a long tail."""
    row_id = col("id")
    permille = pmod(xxhash64("id"), lit(1000))
    vehicle_id = (
        when(permille < 333, 9999)
        .when(permille < 344, -1)
        .when(permille < 348, -2)
        .when(permille < 990, row_id % 50_021 * 2**20)
    )
    time_offset = make_dt_interval(mins=pmod(F.hash("id"), lit(4000)))
    return spark.range(200_000, numPartitions=6).select(
        vehicle_id.alias("vehicle_id"),
        when(row_id % 1000 == 0, "rare")
        .when(row_id % 9 != 0, F.hex(row_id % 2))
        .alias("route"),
        when(row_id % 31 != 0, F.hash("id", lit(1)) > 0).alias("is_delayed"),
        when(
            row_id % 97 != 0, lit("2026-07-01").cast("timestamp_ntz") + time_offset
        ).alias("event_timestamp"),
    )


def test_active_vehicle_estimates_are_within_five_percent(large_fleet):
    vehicles_by_group = defaultdict(set)
    for vehicle_id, route, _, timestamp in collect_rows(large_fleet):
        if None not in (vehicle_id, route, timestamp):
            vehicles_by_group[route, timestamp.date()].add(vehicle_id)
            vehicles_by_group[route, None].add(vehicle_id)
    estimated = {
        row[:2]: row[2]
        for row in collect_rows(estimates.estimate_active_vehicles(large_fleet))
    }
    exact = {
        group: len(vehicle_ids) for group, vehicle_ids in vehicles_by_group.items()
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_finds_frequent_ids_when_cardinality_exceeds_sketch_capacity(large_fleet):
    exact = Counter(
        vehicle_id
        for vehicle_id, *_ in collect_rows(large_fleet)
        if vehicle_id is not None
    )
    estimated = dict(collect_rows(estimates.frequent_vehicle_ids(large_fleet)))
    assert estimated == pytest.approx(
        {9999: exact[9999], -1: exact[-1]}, abs=exact.total() / 200
    )


def test_gap_quantile_rank_error_is_within_half_a_percent(large_fleet):
    transitions_df = delays.transitions(large_fleet)
    gaps_by_day = defaultdict(list)
    for _, is_delayed, _, timestamp, _, gap_seconds in collect_rows(transitions_df):
        if timestamp and not is_delayed:
            gaps_by_day[timestamp.date()].append(gap_seconds)

    daily_quantiles = collect_rows(estimates.recovery_gap_quantiles(transitions_df))
    assert {day: count for day, count, *_ in daily_quantiles} == {
        day: len(gaps_by_day[day]) for day in gaps_by_day
    }
    for day, count, *quantiles in daily_quantiles:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in gaps_by_day[day]
            assert (
                sum(gap < value for gap in gaps_by_day[day])
                <= (probability + 0.005) * count + 1
            )
            assert (
                sum(gap <= value for gap in gaps_by_day[day])
                >= (probability - 0.005) * count - 1
            )


def test_sketches_handle_empty_partitions_and_empty_input(spark):
    single_vehicle_df = positions(
        spark, [make_position_row(1, "10:00"), make_position_row(None, "10:00")]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert collect_rows(estimates.frequent_vehicle_ids(single_vehicle_df)) == [
            (1, 1)
        ]
        assert (
            collect_rows(
                estimates.frequent_vehicle_ids(
                    single_vehicle_df.filter("vehicle_id IS NULL")
                )
            )
            == []
        )
