"""Lag, change detection and sessionization for keyed time series.

A window partitioned only by key sorts the key's entire history in one task. These operators split
each history into time slices (daily by default) and process them in parallel. Only the first and
last rows of each slice then go through a per-key window that resolves the slice boundaries.

Callers first pre-aggregate to one or a few rows per key and timestamp. Partial aggregation runs
before the shuffle, so an ID shared by millions of senders yields no more rows than a normal busy ID.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

Measures = Mapping[str, Callable[[str], Column]]
"""Maps column names to aggregate functions. Each must support re-aggregation, as sum does."""


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Sequence[str],
    tiebreakers: Sequence[Column] = (),
    time_slice: Column | None = None,
) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` from the key's previous row, null on its first row.

    Rows are ordered by ``time`` with nulls last, then by ``tiebreakers``. ``time_slice`` must be
    non-decreasing in time. Null keys form one series.
    """
    lagged = _lag_within_slices(df, keys, time, columns, tiebreakers, time_slice)
    is_first = col("previous").isNull()
    first_rows = (
        lagged.filter(is_first | col("_closes"))
        .withColumn(
            "_carried_in", lag(struct(*columns)).over(_cross_slice_window(*keys))
        )
        .filter(is_first)
        .select(*df.columns, col("_carried_in").alias("previous"))
    )
    return (
        lagged.filter(~is_first).select(*df.columns, "previous").unionByName(first_rows)
    )


def find_changes(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    column: str,
    tiebreakers: Sequence[Column] = (),
    time_slice: Column | None = None,
) -> DataFrame:
    """Return the rows where ``column`` differs from the previous row and neither value is null.

    Ordering follows ``with_previous``, and ``previous`` holds ``time`` and ``column``. Most rows
    are unchanged and are filtered out within their slice. The few changes are shuffled with the
    boundary rows but stay partitioned by slice, which is cheaper than sorting all rows again.
    """
    lagged = _lag_within_slices(df, keys, time, [time, column], tiebreakers, time_slice)
    is_changed = col(column) != col("previous")[column]
    is_boundary = col("previous").isNull() | col("_closes")
    boundary_window = _cross_slice_window(
        *keys, is_boundary, when(~is_boundary, col("_slice"))
    )
    previous = coalesce("previous", lag(struct(time, column)).over(boundary_window))
    candidates = lagged.filter(is_boundary | is_changed).select(
        *df.columns, previous.alias("previous")
    )
    return candidates.filter(is_changed)


def previous_or_current(column: str) -> Column:
    """Return the value lagged by ``with_previous``, or the current value on a key's first row.

    Unlike ``coalesce``, this preserves an actual null in the previous row.
    """
    previous = col("previous")
    return when(previous.isNull(), col(column)).otherwise(previous[column])


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    measures: Measures,
    labels: Sequence[str] = (),
    max_gap: timedelta | None = None,
    time_slice: Column | None = None,
) -> DataFrame:
    """Collapse consecutive rows with equal ``labels``, at most ``max_gap`` apart, into runs.

    ``df`` must have one row per key and non-null time. The result has the keys, labels, measures,
    ``started_at``, ``ended_at`` and ``next_started_at``, which is null on a key's last run.
    """
    aggregations = [
        F.min("started_at").alias("started_at"),
        max_by("next_started_at", "ended_at").alias("next_started_at"),
        *_build_aggregations(measures),
    ]
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("started_at")
    points = (
        _with_time_slice(df, time, time_slice)
        .withColumns({"started_at": col(time), "ended_at": col(time)})
        .withColumn("next_started_at", lead("started_at").over(slice_window))
    )
    partial_runs = (
        _with_run_id(
            points, slice_window, _continues_run(slice_window, labels, max_gap)
        )
        .groupBy(*keys, "_slice", "_run", *labels)
        .agg(*aggregations)
    )

    # Runs in the interior of a slice are already complete, so they stay partitioned by slice.
    is_first = col("_run") == 1
    is_last = col("next_started_at").isNull()
    boundary_window = Window.partitionBy(*keys, "_inside").orderBy("started_at")
    linked_runs = partial_runs.withColumn(
        "_inside", when(~is_first & ~is_last, col("_slice"))
    ).withColumn(
        "next_started_at",
        coalesce("next_started_at", lead("started_at").over(boundary_window)),
    )
    return (
        _with_run_id(
            linked_runs,
            boundary_window,
            is_first & _continues_run(boundary_window, labels, max_gap),
        )
        .groupBy(*keys, "_inside", "_run", *labels)
        .agg(*aggregations)
        .select(*keys, *labels, "started_at", "ended_at", "next_started_at", *measures)
    )


def aggregate_spans(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    max_gap: timedelta,
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate each key's rows into spans (``started_at`` to ``ended_at``) for ``merge_spans``.

    Rows are grouped into tumbling windows of length ``max_gap``. No gap within a window can exceed
    that, so a plain aggregation can merge its rows, leaving at most one span per key and window
    regardless of row count. ``extra_aggs`` are additional aggregates over a span's rows.
    """
    window = F.window(
        time, f"{max(max_gap // timedelta(microseconds=1), 1)} microseconds"
    )
    bounds = F.min(time).alias("started_at"), F.max(time).alias("ended_at")
    return (
        df.groupBy(*keys, window["start"].alias("_step"))
        .agg(*bounds, *extra_aggs)
        .drop("_step")
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    max_gap: timedelta = timedelta(0),
) -> DataFrame:
    """Merge each key's spans (``started_at`` to ``ended_at``) that are at most ``max_gap`` apart.

    Spans may overlap or be nested. Use this on pre-aggregated rows, such as runs, since it sorts
    all of a key's spans in one task.
    """
    window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _with_run_id(
            spans, window, col("started_at") - max_previous_end <= lit(max_gap)
        )
        .groupBy(*keys, "_run")
        .agg(F.min("started_at").alias("started_at"), *_build_aggregations(measures))
        .drop("_run")
    )


def _with_time_slice(df: DataFrame, time: str, time_slice: Column | None) -> DataFrame:
    return df.withColumn(
        "_slice", col(time).cast("date") if time_slice is None else time_slice
    )


def _lag_within_slices(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Sequence[str],
    tiebreakers: Sequence[Column],
    time_slice: Column | None,
) -> DataFrame:
    """Add ``previous`` (null on a slice's first row) and ``_closes`` (true on its last row)."""
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(
        asc_nulls_last(time), *tiebreakers
    )
    return _with_time_slice(df, time, time_slice).withColumns(
        {
            "previous": lag(struct(*columns)).over(slice_window),
            "_closes": lead(lit(False), default=True).over(slice_window),
        }
    )


def _cross_slice_window(*partition_by: str | Column) -> WindowSpec:
    """Build a window that orders each slice's first and last rows across slices."""
    return Window.partitionBy(*partition_by).orderBy(
        asc_nulls_last("_slice"), "_closes"
    )


def _continues_run(
    window: WindowSpec, labels: Sequence[str], max_gap: timedelta | None
) -> Column:
    """Return whether a row belongs to the same run as the previous row."""
    gap = col("started_at") - lag("ended_at").over(window)
    is_same_run = gap.isNotNull() if max_gap is None else gap <= lit(max_gap)
    for label in labels:
        is_same_run &= col(label).eqNullSafe(lag(label).over(window))
    return is_same_run


def _with_run_id(df: DataFrame, window: WindowSpec, is_same_run: Column) -> DataFrame:
    """Add ``_run``, a 1-based ID that increments at every row that starts a new run."""
    flagged = df.withColumn("_breaks", when(is_same_run, 0).otherwise(1))
    return flagged.withColumn("_run", F.sum("_breaks").over(window))


def _build_aggregations(measures: Measures) -> list[Column]:
    return [
        agg_fn(name).alias(name)
        for name, agg_fn in {"ended_at": F.max, **measures}.items()
    ]
