"""Tests for delay transitions, marts and incremental refresh, using hand-computed results."""

import random
import re

import pytest

from fleetlake.analytics import delays
from fleetlake.jobs import marts
from fleetlake.jobs.incremental import IncrementalMarts
from fleetlake.sources.catalog import create_unique_schema, replace_table
from fleetlake.sources.parquet import PartitionedTable, key_bucket
from tests.helpers import (
    assert_same_rows,
    parse_time,
    list_data_files,
    positions,
    make_position_row,
    collect_rows,
    unreadable,
)

HISTORIES = {
    1: [("10:00", False), ("10:10", True), ("10:20", True), ("10:24", False)],
    2: [("10:00", True), ("10:05", False), ("11:00", True), ("12:00", False)],
    3: [("10:00", True), ("10:10", None), ("10:20", False)],
    4: [("10:00", True)],
    5: [("10:00", True), ("10:00", False)],
    6: [("23:30", True), ("23:30", True), ("02 00:29", False), ("02 00:29", False)],
    7: [("23:30", None), ("23:30", True), ("02 00:29", False)],
    None: [("10:00", True), (None, False)],
}
TRANSITIONS = [
    (1, True, False, parse_time("10:10"), parse_time("10:00"), 600),
    (1, False, True, parse_time("10:24"), parse_time("10:20"), 240),
    (2, False, True, parse_time("10:05"), parse_time("10:00"), 300),
    (2, True, False, parse_time("11:00"), parse_time("10:05"), 3300),
    (2, False, True, parse_time("12:00"), parse_time("11:00"), 3600),
    (5, True, False, parse_time("10:00"), parse_time("10:00"), 0),
    (6, False, True, parse_time("02 00:29"), parse_time("23:30"), 3540),
    (None, False, True, None, parse_time("10:00"), None),
]


@pytest.fixture(scope="module")
def fleet(spark):
    rows = [
        make_position_row(vehicle_id, *state)
        for vehicle_id, states in HISTORIES.items()
        for state in states
    ]
    return positions(spark, rows[::-1])


def make_stacked_rows(recovery_counts, duration_counts):
    return [
        ("counts", vehicle_id, None, count)
        for vehicle_id, count in recovery_counts.items()
    ] + [
        ("durations", None, category, count)
        for category, count in duration_counts.items()
    ]


def test_computes_transitions_recovery_counts_and_duration_histogram(fleet):
    assert_same_rows(delays.transitions(fleet), TRANSITIONS)
    recoveries_df = delays.aggregate_recoveries(delays.transitions(fleet))
    assert collect_rows(delays.recovery_counts(recoveries_df)) == [
        (1, 1),
        (2, 2),
        (6, 1),
        (None, 1),
    ]
    assert collect_rows(delays.duration_histogram(recoveries_df)) == [
        ("Short", 1),
        ("Medium", 2),
        ("Long", 2),
    ]


def test_rebuild_replaces_views_and_tables(spark, fleet):
    schema = create_unique_schema(spark, "test")
    replace_table(fleet, f"{schema}.all_reports")
    replace_table(fleet.filter("vehicle_id = 1"), f"{schema}.one_vehicle")

    marts.build_marts(spark, f"{schema}.all_reports", schema)
    assert_same_rows(spark.table(f"{schema}.staged_positions"), fleet)
    assert_same_rows(spark.table(f"{schema}.delay_transitions"), TRANSITIONS)
    assert_same_rows(marts.check_marts(spark, schema), marts.dry_run_mart_checks(fleet))

    marts.build_marts(spark, f"{schema}.one_vehicle", schema)
    assert_same_rows(
        marts.read_marts(spark, schema), make_stacked_rows({1: 1}, {"Short": 1})
    )


def test_late_arriving_data_inserts_updates_and_deletes_mart_rows(
    spark, tmp_path, monkeypatch
):
    incremental_marts = IncrementalMarts(spark, str(tmp_path))
    initial_rows = [
        *(make_position_row(1, "10:00", True), make_position_row(1, "10:02", False)),
        *(
            make_position_row(2, "02 10:00", True),
            make_position_row(2, "05 00:10", False),
        ),
        *(
            make_position_row(3, "09 10:00", True),
            make_position_row(3, "09 10:30", False),
        ),
        make_position_row(None, None, False),
    ]
    incremental_marts.apply(positions(spark, initial_rows))
    expected_before = make_stacked_rows(
        {1: 1, 2: 1, 3: 1}, {"Short": 1, "Medium": 1, "Long": 1}
    )
    assert_same_rows(incremental_marts.read(), expected_before)
    unaffected_files = list_data_files(tmp_path / "tallies/period=2026-07-09")

    # These rows remove a recovery, shorten one on a later day, and add the first for the null vehicle ID.
    late_rows = [
        make_position_row(1, "10:01", None),
        make_position_row(2, "04 23:50", True),
        make_position_row(None, "10:00", True),
    ]
    expected_after = make_stacked_rows({2: 1, 3: 1, None: 1}, {"Medium": 2, "Long": 1})

    def replace_then_fail(
        table, scope, rows, original_replace=PartitionedTable.replace
    ):
        original_replace(table, scope, rows)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "replace", replace_then_fail)
        incremental_marts.apply(positions(spark, late_rows))
    for _ in range(2):
        incremental_marts.apply(positions(spark, late_rows))
        assert_same_rows(incremental_marts.read(), expected_after)
    assert (
        unaffected_files
        and list_data_files(tmp_path / "tallies/period=2026-07-09") == unaffected_files
    )


def test_incremental_load_prunes_other_buckets_and_earlier_days(spark, tmp_path):
    incremental_marts = IncrementalMarts(spark, str(tmp_path), buckets=4)
    states = [("10:00", True), ("10:02", False), ("02 23:58", True)]
    incremental_marts.apply(
        positions(
            spark, [make_position_row(n, *state) for n in range(20) for state in states]
        )
    )
    target_bucket = (
        spark.range(1).select(key_bucket(spark, str(tmp_path), "id")).first()[0]
    )

    def should_be_pruned(path):
        in_other_bucket = re.search(
            f"(?<!bucket_total)/bucket=(?!{target_bucket})", path
        )
        return in_other_bucket or "2026-07-01" in path or "2026-07-02" in path

    with unreadable(
        file for file in tmp_path.rglob("part-*") if should_be_pruned(str(file))
    ):
        incremental_marts.apply(
            positions(spark, [make_position_row(0, "03 00:10", False)])
        )
    expected = make_stacked_rows(
        dict.fromkeys(range(20), 1) | {0: 2}, {"Short": 20, "Medium": 1}
    )
    assert_same_rows(incremental_marts.read(), expected)


def test_out_of_order_incremental_loads_match_full_build(spark, tmp_path):
    rng, all_rows = random.Random(0), []
    incremental_marts = IncrementalMarts(spark, str(tmp_path), buckets=2)
    for days in ((2, 7), (9,), (4, None), (1, 7), (8,)):
        timestamps = [
            day and f"0{day} 10:{minute:02}" for day in days for minute in (0, 2, 30)
        ]
        column_choices = (
            [None, *range(14)],
            timestamps,
            [True, True, False, False, None],
        )
        batch_rows = [
            make_position_row(*map(rng.choice, column_choices)) for _ in range(45)
        ]
        incremental_marts.apply(positions(spark, batch_rows))
        all_rows += batch_rows
    recoveries_df = delays.aggregate_recoveries(
        delays.transitions(positions(spark, all_rows))
    )
    full_build_df = marts.union_marts(
        delays.recovery_counts(recoveries_df), delays.duration_histogram(recoveries_df)
    )
    assert_same_rows(incremental_marts.read(), full_build_df)
