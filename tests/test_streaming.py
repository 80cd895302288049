"""Tests for streaming jobs with late-arriving data, restarts and reprocessed micro-batches."""

import json
import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from fleetlake.plans import feeds, streams
from fleetlake.sources.parquet import PartitionedTable
from fleetlake.sources.tables import POSITION_SCHEMA, SCHEMAS
from fleetlake.streaming import counters, ingest, sessions, transitions
from fleetlake.streaming.runner import replay, run_batches, stream_table
from tests.helpers import (
    answer,
    assert_same_rows,
    parse_time,
    connect_duckdb,
    entry,
    make_poll_row,
    make_position_row,
    collect_rows,
    snapshot,
    table,
    write_rows,
)


def run_with_crash_before_commit(run_stream, sink_class, method_name):
    """Fail a stream between writing a batch and committing its checkpoint, then restart it."""
    original_write = getattr(sink_class, method_name)

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sink_class, method_name, write_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_stream()
    run_stream()


@pytest.fixture
def stream_twice(spark, tmp_path):
    """Provide a helper that runs a job on initial rows, then on late rows.

    The second run crashes and restarts. The helper returns the target table's rows after each run.
    """

    def run_scenario(
        job, read_target, schema, initial_rows, late_rows, write_method="replace"
    ):
        source, target, checkpoint = (
            str(tmp_path / name) for name in ("in", "out", "checkpoint")
        )

        def run_stream():
            job(stream_table(spark, source, schema), target, checkpoint)

        write_rows(Path(source) / "first.parquet", initial_rows, schema)
        run_stream()
        initial_result = collect_rows(read_target(spark, target))
        write_rows(Path(source) / "late.parquet", late_rows, schema)
        run_with_crash_before_commit(run_stream, PartitionedTable, write_method)
        return initial_result, collect_rows(read_target(spark, target))

    return run_scenario


def test_late_reports_retract_and_split_transitions(stream_twice):
    initial_result, final_result = stream_twice(
        transitions.maintain_transitions,
        transitions.read_transitions,
        POSITION_SCHEMA,
        initial_rows=[
            *(
                make_position_row(1, "10:00", True),
                make_position_row(1, "10:30", False),
            ),
            *(
                make_position_row(2, "02 10:00", True),
                make_position_row(2, "05 10:00", False),
            ),
        ],
        late_rows=[
            make_position_row(1, "10:10", None),
            make_position_row(2, "03 10:00", False),
            make_position_row(None, "10:00", True),
        ],
    )
    assert len(initial_result) == 2
    assert_same_rows(
        final_result,
        [(2, False, True, parse_time("03 10:00"), parse_time("02 10:00"), 86400)],
    )


def test_late_report_merges_sessions_without_double_counting(stream_twice):
    initial_result, final_result = stream_twice(
        sessions.maintain_sessions,
        sessions.read_sessions,
        POSITION_SCHEMA,
        initial_rows=[
            make_position_row(1, "22:00"),
            make_position_row(1, "02 01:00", True),
            make_position_row(2, "10:00"),
        ],
        late_rows=[
            *[make_position_row(1, "23:30", True)] * 2,
            make_position_row(2, "11:31"),
            make_position_row(2, None),
        ],
    )
    assert len(initial_result) == 3
    assert_same_rows(
        final_result,
        [
            (1, parse_time("22:00"), parse_time("02 01:00"), 4, 3),
            (2, parse_time("10:00"), parse_time("10:00"), 1, 0),
            (2, parse_time("11:31"), parse_time("11:31"), 1, 0),
        ],
    )


def test_delay_windows_include_report_arriving_days_late(stream_twice):
    _, final_result = stream_twice(
        counters.maintain_delay_windows,
        counters.read_delay_windows,
        POSITION_SCHEMA,
        initial_rows=[
            make_position_row(1, "10:00", False, None),
            make_position_row(1, "09 10:00", None),
        ],
        late_rows=[make_position_row(2, "10:59", True, None)],
        write_method="upsert",
    )
    assert_same_rows(
        final_result,
        [
            *(
                (None, parse_time(start), 1, 0, 0.0)
                for start in ("09:15", "09:30", "09:45")
            ),
            (None, parse_time("10:00"), 2, 1, 0.5),
            *(
                (None, parse_time(start), 1, 1, 1.0)
                for start in ("10:15", "10:30", "10:45")
            ),
        ],
    )


def test_feed_health_adds_late_polls_to_hourly_counts(stream_twice):
    initial_result, final_result = stream_twice(
        counters.maintain_feed_health,
        counters.read_feed_health,
        SCHEMAS["feed_polls"],
        initial_rows=[
            make_poll_row(1, snapshot(entry(), entry())),
            make_poll_row(2, snapshot(entry()), status=500),
        ],
        late_rows=[
            make_poll_row(3, None, "15:59"),
            make_poll_row(4, answer(vehicle=[entry()], error=[])),
        ],
        write_method="upsert",
    )
    assert (initial_result, final_result) == (
        [(parse_time("15:00"), 1, 0, 0, 1, 2)],
        [(parse_time("15:00"), 1, 1, 1, 1, 3)],
    )


def test_stale_entry_does_not_overwrite_latest_state(stream_twice):
    late_snapshot = snapshot(
        entry("1", "20260701 09:00", rt="old"), entry("2", rt="Z"), entry("2", rt=None)
    )
    _, final_result = stream_twice(
        ingest.maintain_latest_state,
        ingest.read_latest_state,
        SCHEMAS["feed_polls"],
        initial_rows=[make_poll_row(1, snapshot(entry("1"), entry("2")))],
        late_rows=[make_poll_row(2, late_snapshot)],
        write_method="upsert",
    )
    assert_same_rows(
        [(row[0], row[1], row[-1]) for row in final_result], [(1, "7", 1), (2, None, 2)]
    )


def test_stream_ingest_keeps_one_source_row_per_key(spark, small_tables):
    flattened_rows = (
        connect_duckdb(small_tables).execute(feeds.FLAT_POSITIONS_SQL).fetchall()
    )
    valid_entries = {
        (vehicle_id, route or None, *rest)
        for _, vehicle_id, route, *rest in flattened_rows
        if vehicle_id is not None and rest[4] is not None
    }
    ingested_rows = collect_rows(streams.stream_ingest_positions(spark, small_tables))
    assert set(ingested_rows) <= valid_entries
    assert sorted((row[0], row[6]) for row in ingested_rows) == sorted(
        {(e[0], e[6]) for e in valid_entries}
    )


@pytest.mark.parametrize("tasks", [1, 6])
def test_replay_emits_each_row_once_across_batches(spark, tmp_path, tasks):
    stream_df = replay(spark.range(6, numPartitions=tasks), batches=3)
    batches = []
    run_batches(
        stream_df,
        lambda batch_df, _: batches.append(collect_rows(batch_df)),
        str(tmp_path / "saved"),
    )
    assert len(batches) == 3
    assert sorted(row_id for batch in batches for (row_id,) in batch) == list(range(6))


def test_stream_reads_new_file_with_old_modification_time(spark, tmp_path):
    source_dir = tmp_path / "table"
    processed_rows = []

    def run_stream():
        stream_df = stream_table(spark, str(source_dir), "id int")
        run_batches(
            stream_df,
            lambda batch_df, _: processed_rows.extend(collect_rows(batch_df)),
            str(tmp_path / "saved"),
        )

    write_rows(source_dir / "new.parquet", [(1,)], "id int")
    run_stream()
    write_rows(source_dir / "old.parquet", [(2,)], "id int")
    os.utime(source_dir / "old.parquet", (1, 1))
    run_stream()
    assert processed_rows == [(1,), (2,)]
