"""Vehicle delay analytics: state transitions, recoveries and delay episodes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lit

from fleetlake.functions.labels import first_match, in_label_order
from fleetlake.functions.times import seconds_between
from fleetlake.operators.sequences import find_changes, find_runs, with_previous
from fleetlake.sources.tables import POSITION_KEY

# Recovery gap classes and their exclusive upper bounds in seconds. The last class is unbounded.
DURATION_CLASSES = ("Short", "Medium", "Long")
DURATION_BOUNDS = (5 * 60, 60 * 60)

STATE_COLUMNS = ("vehicle_id", "event_timestamp", "is_delayed")
TRANSITION_SCHEMA = (
    "vehicle_id bigint, current_state boolean, previous_state boolean, "
    "curr_timestamp timestamp_ntz, previous_timestamp timestamp_ntz, delay_duration bigint"
)


def get_distinct_states(positions: DataFrame) -> DataFrame:
    """Return the distinct combinations of vehicle, timestamp and delay state.

    Duplicates are adjacent when sorted, so dropping them does not affect the transitions.
    """
    return positions.select(*STATE_COLUMNS).distinct()


def state_order() -> Column:
    """Return the tiebreaker for reports with the same timestamp: on time, delayed, then null."""
    return asc_nulls_last("is_delayed")


def with_previous_state(positions: DataFrame) -> DataFrame:
    """Return each distinct state with the vehicle's ``previous`` timestamp and state.

    Null timestamps sort last.
    """
    lag_columns = ["event_timestamp", "is_delayed"]
    states = get_distinct_states(positions)
    return with_previous(
        states, ["vehicle_id"], "event_timestamp", lag_columns, [state_order()]
    )


def transitions(positions: DataFrame) -> DataFrame:
    """Return the changes between a vehicle's consecutive states (see ``with_previous_state``).

    Transitions to or from a null state are excluded. ``delay_duration`` is the gap in seconds
    between the two reports. For the length of the delay itself, see ``extract_delay_episodes``.
    """
    states = get_distinct_states(positions)
    changes = find_changes(
        states, ["vehicle_id"], "event_timestamp", "is_delayed", [state_order()]
    )
    return filter_state_transitions(changes)


def filter_state_transitions(lagged_states: DataFrame) -> DataFrame:
    """Select the transitions from states that already have a ``previous`` timestamp and state."""
    previous_ts = col("previous.event_timestamp")
    current_ts = col("event_timestamp")
    return lagged_states.filter(col("is_delayed") != col("previous.is_delayed")).select(
        "vehicle_id",
        col("is_delayed").alias("current_state"),
        col("previous.is_delayed").alias("previous_state"),
        current_ts.alias("curr_timestamp"),
        previous_ts.alias("previous_timestamp"),
        seconds_between(previous_ts, current_ts).alias("delay_duration"),
    )


def recoveries(changes: DataFrame) -> DataFrame:
    """Return the transitions from delayed to on time."""
    return changes.filter(col("previous_state") & ~col("current_state"))


def classify_duration(
    seconds: Column,
    bounds: Sequence[int] = DURATION_BOUNDS,
    labels: Sequence[str] = DURATION_CLASSES,
) -> Column:
    """Bucket ``seconds`` by exclusive upper bound. Unmatched and null values get the last label."""
    cases = [
        (seconds < bound, label)
        for bound, label in zip(bounds, labels[:-1], strict=True)
    ]
    return first_match(cases, default=labels[-1])


def aggregate_recoveries(changes: DataFrame, *extra_keys: Column) -> DataFrame:
    """Count ``recoveries`` per vehicle and duration class. Both marts derive from these counts."""
    category = classify_duration(col("delay_duration")).alias("delay_duration_category")
    by_class = recoveries(changes).groupBy("vehicle_id", category, *extra_keys)
    return by_class.agg(count("*").alias("recoveries"))


def count_recoveries_per_vehicle(counts: DataFrame) -> DataFrame:
    """Return the total recoveries per vehicle. Vehicles with no recoveries are omitted."""
    total = F.sum("recoveries").alias("recovered_from_delay_count")
    return counts.groupBy("vehicle_id").agg(total)


def recovery_counts(counts: DataFrame) -> DataFrame:
    """Return ``count_recoveries_per_vehicle`` sorted by vehicle id for the mart."""
    return count_recoveries_per_vehicle(counts).orderBy(asc_nulls_last("vehicle_id"))


def duration_histogram(counts: DataFrame) -> DataFrame:
    """Count the recoveries in each non-empty duration class, shortest class first."""
    category = col("delay_duration_category")
    return (
        counts.groupBy(category)
        .agg(F.sum("recoveries").alias("duration_category_count"))
        .orderBy(in_label_order(category, DURATION_CLASSES))
    )


def observations(positions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate reports with a non-null state to one row per vehicle and timestamp.

    A row is delayed if any of its reports is. ``extra_aggs`` are computed over the same reports.
    """
    valid_positions = positions.dropna(subset=list(STATE_COLUMNS))
    return valid_positions.groupBy(*POSITION_KEY).agg(
        F.max("is_delayed").alias("is_delayed"), *extra_aggs
    )


def build_state_runs(positions: DataFrame) -> DataFrame:
    """Group each vehicle's observations into alternating delayed and on-time runs."""
    return find_runs(
        observations(positions).withColumn("observations", lit(1)),
        keys=["vehicle_id"],
        time="event_timestamp",
        measures={"observations": F.sum},
        labels=["is_delayed"],
    )


def extract_delay_episodes(runs: DataFrame) -> DataFrame:
    """Extract delay episodes from the output of ``build_state_runs``.

    An episode lasts from the first delayed observation until the recovery, if there is one.
    """
    started_at = col("started_at")
    recovered_at = col("next_started_at")
    return runs.filter("is_delayed").select(
        "vehicle_id",
        started_at,
        col("ended_at").alias("last_delayed_at"),
        recovered_at.alias("recovered_at"),
        "observations",
        seconds_between(started_at, recovered_at).alias("duration_seconds"),
    )
