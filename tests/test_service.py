"""Tests for fleet size, headways and shared vehicle IDs against hand-computed results."""

from fleetlake.analytics import movement, service
from tests.helpers import assert_same_rows, parse_time, positions, make_position_row


def test_peak_vehicles_treats_interval_end_as_inclusive(spark):
    times_by_vehicle = {
        1: ["08:00", "09:30", "09:30"],
        2: ["09:30", "10:00"],
        3: ["08:30", "10:01", "23:50", "02 00:10"],
        None: ["09:30"],
    }
    rows = [
        make_position_row(vehicle_id, time)
        for vehicle_id, times in times_by_vehicle.items()
        for time in [*times, None]
    ]
    assert_same_rows(
        service.peak_vehicles(positions(spark, rows)),
        [
            (parse_time("00:00").date(), 5, 2, parse_time("08:30")),
            (parse_time("02 00:00").date(), 1, 1, parse_time("02 00:10")),
        ],
    )


def test_uneven_headways_increase_wait_time(spark):
    even_rows = [
        make_position_row(1, "10:00"),
        make_position_row(1, "10:04"),
        make_position_row(2, "10:10"),
        make_position_row(1, "10:20"),
    ]
    uneven_rows = [
        make_position_row(n, time, route="X9")
        for n, time in enumerate(["10:00", "10:02", "10:20"], 11)
    ]
    unrelated_rows = [
        make_position_row(1, "10:12", lat=41.2),
        make_position_row(5, "10:05", destination="Quay"),
        make_position_row(6, "10:05", lat=41.5),
        make_position_row(7, "02 10:05"),
        make_position_row(None, "10:05"),
        make_position_row(8, "10:05", lat=0.0, lon=0.0),
    ]
    day = parse_time("00:00").date()
    assert_same_rows(
        service.headways(
            positions(spark, even_rows * 2 + uneven_rows + unrelated_rows)
        ),
        [("7", day, 2, 10.0, 5.0), ("X9", day, 2, 10.0, 8.2)],
    )


def test_headways_count_one_arrival_per_bunched_or_parked_bus(spark):
    bunched_rows = [
        make_position_row(1, "10:00"),
        make_position_row(2, "10:00"),
        make_position_row(3, "10:20"),
    ]
    parked_rows = [
        make_position_row(n, time, route="X9")
        for n in (4, 5)
        for time in ("10:00", "10:10", "10:20")
    ]
    day = parse_time("00:00").date()
    assert_same_rows(
        service.headways(positions(spark, bunched_rows + parked_rows)),
        [("7", day, 2, 10.0, 10.0), ("X9", day, 1, 0.0, None)],
    )


def test_flags_shared_vehicle_id_only_for_distant_simultaneous_positions(spark):
    rows = [
        *(
            make_position_row(1, "10:00"),
            make_position_row(1, "10:00", lat=41.1),
            make_position_row(1, "11:00"),
        ),
        *(
            make_position_row(2, "10:00"),
            make_position_row(2, "10:00", lat=41.001),
            make_position_row(2, "10:00", lat=999.0),
        ),
        *(
            make_position_row(3, "10:00", lon=179.999),
            make_position_row(3, "10:00", lon=-179.999),
        ),
    ]
    shared_ids_df = movement.find_shared_vehicle_ids(positions(spark, rows))
    assert_same_rows(
        shared_ids_df, [(1, 2, 1, parse_time("10:00"), parse_time("10:00"))]
    )
