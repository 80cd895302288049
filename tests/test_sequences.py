"""Tests that time-bucketed windows match a sequential pass over each key's history."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fleetlake.functions.times import hour_number
from fleetlake.operators.sequences import (
    find_runs,
    merge_spans,
    previous_or_current,
    with_previous,
)
from tests.helpers import assert_same_rows, parse_time, table

SCHEMA = "key int, time timestamp_ntz, label string"
TIME_BUCKETS = {
    "day": lambda: None,
    "hour": lambda: hour_number(col("time")),
    "one": lambda: lit(0),
}


def make_histories():
    """Yield time-ordered rows for a hot key, a null key, sparse keys and a constant-label key."""
    rng = random.Random(1)
    for key, row_count in [(1, 300), (None, 40), (2, 9), (3, 1), (4, 25)]:
        minutes = sorted(rng.sample(range(0, 6 * 1440, 10), row_count))
        labels = ["a"] if key == 4 else ["a", "a", "a", "b", None]
        yield [
            (key, parse_time("00:00") + timedelta(minutes=m), rng.choice(labels))
            for m in minutes
        ]


@pytest.fixture(scope="module")
def series(spark):
    return table(
        spark, [row for history in make_histories() for row in history], SCHEMA
    )


@pytest.mark.parametrize("slices", TIME_BUCKETS)
def test_finds_previous_rows_across_time_buckets(series, slices):
    lagged_df = with_previous(
        series, ["key"], "time", ["time", "label"], time_slice=TIME_BUCKETS[slices]()
    )
    expected = [
        (*row, prev_row and prev_row[1], (prev_row or row)[2])
        for history in make_histories()
        for prev_row, row in zip([None, *history], history)
    ]
    columns = (
        *series.columns,
        col("previous.time").alias("before"),
        previous_or_current("label"),
    )
    assert_same_rows(lagged_df.select(*columns), expected)


@pytest.mark.parametrize("slices", TIME_BUCKETS)
@pytest.mark.parametrize("max_gap", [None, timedelta(minutes=90)])
def test_merges_runs_across_time_buckets(series, slices, max_gap):
    expected = []
    for history in make_histories():
        runs = []
        for _, rows in groupby(history, key=lambda row: row[2]):
            for index, row in enumerate(rows):
                if index == 0 or (max_gap and row[1] - runs[-1][-1][1] > max_gap):
                    runs.append([])
                runs[-1].append(row)
        next_starts = [run[0][1] for run in runs[1:]] + [None]
        for run, next_start in zip(runs, next_starts):
            key, start, label = run[0]
            expected.append((key, label, start, run[-1][1], next_start, len(run)))

    input_df = series.withColumn("size", lit(1))
    time_bucket = TIME_BUCKETS[slices]()
    runs_df = find_runs(
        input_df, ["key"], "time", {"size": F.sum}, ["label"], max_gap, time_bucket
    )
    assert_same_rows(runs_df, expected)


def test_merge_spans_measures_gap_from_end_of_enclosing_span(spark):
    spans = [
        ("01:00", "09:00"),
        ("02:00", "02:10"),
        ("09:30", "09:40"),
        ("10:11", "10:11"),
    ]
    rows = [(1, parse_time(start), parse_time(end), 1) for start, end in spans]
    schema = "key int, started_at timestamp_ntz, ended_at timestamp_ntz, size long"
    spans = table(spark, rows, schema)
    merged_df = merge_spans(spans, ["key"], {"size": F.sum}, timedelta(minutes=30))
    assert_same_rows(
        merged_df,
        [
            (1, parse_time("01:00"), parse_time("09:40"), 3),
            (1, parse_time("10:11"), parse_time("10:11"), 1),
        ],
    )
