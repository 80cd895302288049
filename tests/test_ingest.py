"""Tests for landing polls and incremental lake ingestion. Malformed documents are synthetic."""

import json
import logging

import pytest
from pyspark.sql.functions import hour

from fleetlake.feeds.vehicles import parse_vehicle_records
from fleetlake.jobs import end_to_end, ingest, landing, weather
from fleetlake.jobs.marts import read_marts
from fleetlake.sources.catalog import create_unique_schema
from fleetlake.sources.tables import SCHEMAS
from tests.helpers import (
    answer,
    assert_same_rows,
    parse_time,
    list_data_files,
    entry,
    make_poll_row,
    polls,
    snapshot,
    table,
    unreadable,
    write_file,
)

HOUR_PARTITION = "year=2026/month=07/day=01/hour=15"


def stop(*_):
    raise InterruptedError


def test_rerun_overwrites_only_slots_with_newer_valid_response(spark, tmp_path, caplog):
    root = str(tmp_path)
    old_body = snapshot(entry("1"))
    new_body = answer(error=[{"msg": "Closed"}])
    initial_rows = [make_poll_row(feed, old_body, "15:10", feed) for feed in (1, 2, 3)]
    assert landing.land_snapshots(polls(spark, initial_rows), root) == 3

    rerun_rows = [
        make_poll_row(4, new_body, "15:20", feed=1),
        make_poll_row(5, new_body, "15:00", feed=2),
        make_poll_row(6, new_body, "15:20", feed=3, status=500),
        make_poll_row(7, new_body[:-1], "15:30", feed=3),
    ]
    with caplog.at_level(logging.WARNING):
        assert landing.land_snapshots(polls(spark, rerun_rows), root) == 1

    assert "Closed" in caplog.text
    assert (tmp_path / HOUR_PARTITION / "feed=1/vehicles.json").read_text() == new_body
    assert_same_rows(
        landing.read_landed_snapshots(spark, root),
        [
            (1, HOUR_PARTITION, 4, new_body, "Closed"),
            (2, HOUR_PARTITION, 2, old_body, None),
            (3, HOUR_PARTITION, 3, old_body, None),
        ],
    )


def test_route_list_is_fully_overwritten(spark, tmp_path):
    def land_and_read(poll_id, status, body):
        rows = [(poll_id, parse_time("09:00"), status, body)]
        landing.land_route_list(
            table(spark, rows, SCHEMAS["route_polls"]), str(tmp_path)
        )
        return landing.read_route_lookup(spark, str(tmp_path))

    routes_body = answer(routes=[{"rt": "7", "rtnm": "Quay"}])
    assert_same_rows(land_and_read(1, 500, routes_body), [])
    assert_same_rows(land_and_read(2, 200, routes_body), [(0, "7", "Quay", None, None)])
    assert_same_rows(
        land_and_read(3, 200, answer(error=[{}])),
        [(None, None, None, None, "Unknown error")],
    )


def test_weather_merge_is_order_independent(spark, tmp_path):
    def make_batch(poll_id, day, temperatures):
        hourly = {
            "time": ["2026-06-30T23:00", "2026-07-01T00:00"],
            "temperature_2m": temperatures,
        }
        row = (
            poll_id,
            "Quay",
            parse_time(f"{day} 00:00"),
            None,
            json.dumps({"hourly": hourly}),
        )
        return table(spark, [row], SCHEMAS["weather_polls"])

    older_df = make_batch(2, "02", [10, 11])
    newer_df = make_batch(1, "03", [12, None])
    for name, batches in {
        "forwards": (older_df, newer_df),
        "backwards": (newer_df, older_df),
    }.items():
        for batch_df in batches:
            weather.merge_readings(batch_df, str(tmp_path / name))
        series_df = weather.read_series(spark, str(tmp_path / name))
        assert_same_rows(
            series_df.select(hour("hour_utc"), "temperature"), [(23, 12.0), (0, 11.0)]
        )


def test_weather_merge_rewrites_only_buckets_with_newer_data(spark, tmp_path):
    def merge_and_list_files(poll_id, locations, num_buckets=None):
        body = json.dumps(
            {"hourly": {"time": ["2026-07-01T00:00"], "temperature_2m": [poll_id]}}
        )
        rows = [
            (poll_id, location, parse_time("09:00"), None, body)
            for location in locations
        ]
        weather.merge_readings(
            table(spark, rows, SCHEMAS["weather_polls"]), str(tmp_path), num_buckets
        )
        return list_data_files(tmp_path)

    initial_files = merge_and_list_files(5, "abcdefghijklmnop", num_buckets=3)
    assert (
        len(initial_files) == 3
        and merge_and_list_files(4, "abc")
        == merge_and_list_files(5, "abc")
        == initial_files
    )
    assert len(merge_and_list_files(6, "a") - initial_files) == 1
    with pytest.raises(ValueError, match="created with 3 buckets"):
        merge_and_list_files(7, "a", num_buckets=4)


def test_type_mismatch_does_not_affect_other_values(spark):
    mixed_flags_body = snapshot(
        entry(1, dly="true"), entry(2, dly={"x": 1}), entry(3, dly=True)
    )
    bodies = [
        mixed_flags_body,
        answer(vehicle="none"),
        snapshot(entry(7, lat=1.5), None),
    ]
    records_df = parse_vehicle_records(
        polls(spark, [make_poll_row(*id_and_body) for id_and_body in enumerate(bodies)])
    )
    assert_same_rows(
        records_df.select("poll_id", "vehicle_id", "latitude", "is_delayed", "reason"),
        [
            (0, 1, 41.5, True, None),
            (0, 2, 41.5, None, None),
            (0, 3, 41.5, True, None),
            (1, None, None, None, "malformed_body"),
            (2, 7, 1.5, False, None),
            (2, None, None, None, "bad_vehicle_id"),
        ],
    )


def test_body_cannot_escape_json_wrapper(spark):
    valid_body = snapshot(entry())
    suffixes = [
        '],"frame_closed":true} junk',
        '],"x":[1',
        "]}} junk",
        f'],"values":[{valid_body}',
    ]
    suffixes += ['],"x":[]},"y":{"z":[1', '],"x":[]}} junk', f",{valid_body}"]
    records_df = parse_vehicle_records(
        polls(spark, [make_poll_row(1, valid_body + suffix) for suffix in suffixes])
    )
    assert_same_rows(records_df.select("reason"), [("malformed_body",)] * len(suffixes))


def test_landing_same_polls_again_writes_nothing(spark, tmp_path):
    def get_mtimes():
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}

    polls_df = polls(spark, [make_poll_row(1, snapshot(entry()))])
    root = str(tmp_path / "raw")
    assert landing.land_snapshots(polls_df, root) == 1
    initial_mtimes = get_mtimes()
    assert landing.land_snapshots(polls_df, root) == 0
    assert get_mtimes() == initial_mtimes


def test_landing_recovers_from_interruption_between_body_and_receipt_writes(
    spark, tmp_path, monkeypatch
):
    polls_df = polls(spark, [make_poll_row(1, snapshot(entry()))])
    root = str(tmp_path / "raw")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(landing, "announce", stop)
        landing.land_snapshots(polls_df, root)
    assert landing.land_snapshots(polls_df, root) == 1
    assert landing.read_landed_snapshots(spark, root).count() == 1


def test_missing_snapshot_fails_ingest_without_writing_progress_marker(spark, tmp_path):
    write_file(tmp_path / "raw/here/vehicles.json", snapshot(entry()))
    paths = [str(tmp_path / name) for name in ("raw", "lake", "progress")]
    with pytest.raises(Exception, match="no snapshot gone/vehicles.json"):
        ingest.ingest_slots(table(spark, [("here",), ("gone",)], "slot string"), *paths)
    assert not (tmp_path / "progress").exists()


def test_pipeline_stages_are_idempotent(spark, tmp_path):
    delayed = entry("1", "20260701 10:00", dly=True)
    on_time = entry("1", "20260701 10:00")
    polls_df = polls(
        spark,
        [
            make_poll_row(1, snapshot(on_time, delayed, entry("x"))),
            make_poll_row(2, snapshot(entry("1", "20260701 10:02")), "16:00"),
            make_poll_row(3, snapshot(entry("1", "20260701 10:59")), "16:30"),
        ],
    )
    schema = create_unique_schema(spark, "test")
    expected = [("counts", 1, None, 1), ("durations", None, "Medium", 1)]

    for stage in end_to_end.build_stages(polls_df, str(tmp_path), schema).values():
        stage()
    assert_same_rows(read_marts(spark, schema), expected)
    end_to_end.run_all(polls_df, str(tmp_path), schema)
    assert_same_rows(read_marts(spark, schema), expected)
    assert spark.table(f"{schema}.{end_to_end.SOURCE_TABLE}").count() == 2


def test_incremental_run_reads_only_new_hour_partition_after_interruption(
    spark, tmp_path
):
    first_poll = make_poll_row(1, snapshot(entry("1", "20260701 10:58", dly=True)))
    second_poll = make_poll_row(2, snapshot(entry("1", "20260701 11:00")), "16:00")
    root = str(tmp_path)
    schema = create_unique_schema(spark, "test")
    end_to_end.run_all(polls(spark, [first_poll]), root, schema)

    with unreadable((tmp_path / end_to_end.LAKE_PREFIX).rglob("part-*")):
        stages = end_to_end.build_stages(
            polls(spark, [first_poll, second_poll]), root, schema
        )
        for name in ("land", "ingest"):
            stages[name]()
        end_to_end.run_all(polls(spark, [first_poll, second_poll]), root, schema)
    expected = [("counts", 1, None, 1), ("durations", None, "Short", 1)]
    assert_same_rows(read_marts(spark, schema), expected)
