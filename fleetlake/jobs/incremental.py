"""Incrementally update transitions and marts for each batch without reprocessing all history.

The unit of work is a vehicle-day. A batch can only change the transitions of the days it has rows
for, and the first transition of the next day on which the vehicle reported. Those days are
recomputed and overwritten, so applying a batch is idempotent and can be restarted after any step.
All tables are bucketed by vehicle, and a batch reads only the buckets it touches.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    bool_or,
    col,
    explode,
    greatest,
    inline,
    lag,
    lit,
    struct,
    when,
)

from fleetlake.analytics import delays
from fleetlake.jobs.marts import union_marts
from fleetlake.operators.joins import semi_join_null_safe
from fleetlake.operators.tabular import union_with_label
from fleetlake.sources.parquet import (
    PartitionedTable,
    partition_date,
    key_bucket,
    read_buckets_from_earliest_date,
)
from fleetlake.workspace import cached

VEHICLE_DAY = ("vehicle_id", "service_date")
STATE_SCHEMA = "vehicle_id bigint, event_timestamp timestamp_ntz, is_delayed boolean"
STATE_TYPE = "struct<event_timestamp: timestamp_ntz, is_delayed: boolean>"
DAY_SCHEMA = f"vehicle_id bigint, service_date date, carried_in {STATE_TYPE}, day_end {STATE_TYPE}"
RECOVERY_AGGREGATE_SCHEMA = "vehicle_id bigint, period string, delay_duration_category string, recoveries bigint"
RECOVERY_AGGREGATE_KEY = ("bucket", "period", "vehicle_id", "delay_duration_category")
COUNTS_SCHEMA = "vehicle_id bigint, recovered_from_delay_count bigint"
DURATIONS_SCHEMA = "delay_duration_category string, duration_category_count bigint"

# Special period values for the all-time totals stored alongside the daily aggregates.
VEHICLE_TOTAL = "vehicle_total"
BUCKET_TOTAL = "bucket_total"
TOTALS = (VEHICLE_TOTAL, BUCKET_TOTAL)


class StateHistory:
    """History of reported delay states, stored under ``root`` by ``bucket`` and day.

    A second table holds each vehicle-day's carried-in and end-of-day states. Every vehicle also
    has a row for the sentinel date used for null timestamps, which sorts after all other dates.
    The state preceding a batch can therefore be found by reading from its earliest date onwards.
    """

    def __init__(self, spark: SparkSession, root: str, bucket: Column) -> None:
        partitioning = {
            "bucket": bucket,
            "service_date": partition_date("event_timestamp"),
        }
        self._states = PartitionedTable(
            spark, f"{root}/states", STATE_SCHEMA, partitioning
        )
        self._days = PartitionedTable(spark, f"{root}/days", DAY_SCHEMA, partitioning)

    @contextmanager
    def add(self, positions: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Store a batch and yield the affected vehicle-days and all their transitions."""
        self._days.recover()
        with cached(delays.get_distinct_states(positions)) as batch_states:
            self._states.append_missing(batch_states, delays.STATE_COLUMNS)
            with cached(self._affected_days(batch_states)) as days:
                reported_days = days.dropna(subset="day_end")
                yield reported_days.select(*VEHICLE_DAY), self._transitions_of(
                    reported_days
                )
                self._days.replace(days.select(*VEHICLE_DAY), days)

    def _affected_days(self, batch_states: DataFrame) -> DataFrame:
        """Return the vehicle-days to recompute, with their boundary states after the batch."""
        stored_days = semi_join_null_safe(
            read_buckets_from_earliest_date(self._days, batch_states),
            batch_states,
            ["vehicle_id"],
        )
        boundary_states = inline(array_compact(array("carried_in", "day_end")))
        states_by_kind = {
            "new": batch_states,
            "old": stored_days.select("vehicle_id", boundary_states),
            "closing": batch_states.select("vehicle_id"),
        }
        kind = col("kind")
        vehicle_window = Window.partitionBy("vehicle_id").orderBy("service_date")
        return (
            union_with_label(states_by_kind, "kind")
            .groupBy(
                "vehicle_id", partition_date("event_timestamp").alias("service_date")
            )
            .agg(
                _last_state(kind != "closing").alias("day_end"),
                bool_or(kind == "new").alias("loaded"),
            )
            .withColumn("carried_in", lag("day_end").over(vehicle_window))
            .withColumn("affected", col("loaded") | lag("loaded").over(vehicle_window))
            .filter("affected")
            .select(*VEHICLE_DAY, "carried_in", "day_end")
        )

    def _transitions_of(self, days: DataFrame) -> DataFrame:
        stored_states = self._states.read_around(days).drop("bucket")
        carried_in = days.dropna(subset="carried_in").select(
            *VEHICLE_DAY, "carried_in.*"
        )
        states = semi_join_null_safe(stored_states, days, VEHICLE_DAY).unionByName(
            carried_in
        )
        day_window = Window.partitionBy(*VEHICLE_DAY).orderBy(
            asc_nulls_last("event_timestamp"), delays.state_order()
        )
        previous = lag(struct("event_timestamp", "is_delayed")).over(day_window)
        return delays.filter_state_transitions(states.withColumn("previous", previous))


class IncrementalMarts:
    """The two delay marts and the state needed to refresh them, stored under ``root``.

    Daily aggregates and their totals are updated in a single write, so they stay consistent and
    a replayed batch produces no delta. ``buckets`` applies only to a new ``root``.
    """

    def __init__(
        self, spark: SparkSession, root: str, buckets: int | None = None
    ) -> None:
        bucket = key_bucket(spark, root, "vehicle_id", buckets)
        self._spark = spark
        self._history = StateHistory(spark, f"{root}/history", bucket)
        partitioning = {"period": col("period"), "bucket": bucket}
        self._tallies = PartitionedTable(
            spark, f"{root}/tallies", RECOVERY_AGGREGATE_SCHEMA, partitioning
        )
        self._counts = PartitionedTable(
            spark, f"{root}/counts", COUNTS_SCHEMA, {"bucket": bucket}
        )
        self._durations_path = f"{root}/durations"

    def apply(self, positions: DataFrame) -> None:
        """Apply a batch, which may contain duplicate, late or out-of-order rows."""
        self._tallies.recover()
        with self._history.add(positions) as (days, transitions):
            self._tally(days, transitions)
            self._recount(days.select("vehicle_id"))
        totals = self._tallies.read_folders([f"period={BUCKET_TOTAL}"]).filter(
            "recoveries > 0"
        )
        delays.duration_histogram(totals).write.parquet(
            self._durations_path, mode="overwrite"
        )

    def read(self) -> DataFrame:
        """Return the union of both marts."""
        durations = self._spark.read.schema(DURATIONS_SCHEMA).parquet(
            self._durations_path
        )
        return union_marts(self._counts.read(), durations)

    def _tally(self, days: DataFrame, transitions: DataFrame) -> None:
        """Update the aggregates. Rows that drop to zero are kept to avoid writing a partition twice."""
        table = self._tallies
        period = col("period")
        vehicle_id = col("vehicle_id")
        days = days.select(
            vehicle_id, col("service_date").cast("string").alias("period")
        )
        old_aggregates = semi_join_null_safe(
            table.read_around(days), days, days.columns
        )
        day_period = partition_date("curr_timestamp").cast("string").alias("period")
        deltas = (
            table.placed(delays.aggregate_recoveries(transitions, day_period))
            .unionByName(old_aggregates.withColumn("recoveries", -col("recoveries")))
            .withColumn("period", explode(array(period, *map(lit, TOTALS))))
            .withColumn("vehicle_id", when(period != BUCKET_TOTAL, vehicle_id))
        )
        with cached(_sum_recoveries(deltas).filter("recoveries != 0")) as changes:
            existing = semi_join_null_safe(
                table.read_around(changes), changes, RECOVERY_AGGREGATE_KEY
            )
            table.replace(
                changes.select(*RECOVERY_AGGREGATE_KEY),
                _sum_recoveries(existing.unionByName(changes)),
            )

    def _recount(self, vehicles: DataFrame) -> None:
        totals = self._tallies.read_around(
            vehicles.withColumn("period", lit(VEHICLE_TOTAL))
        )
        affected_totals = semi_join_null_safe(
            totals.filter("recoveries > 0"), vehicles, ["vehicle_id"]
        )
        self._counts.replace(
            vehicles, delays.count_recoveries_per_vehicle(affected_totals)
        )


def _sum_recoveries(aggregates: DataFrame) -> DataFrame:
    return aggregates.groupBy(*RECOVERY_AGGREGATE_KEY).agg(
        F.sum("recoveries").alias("recoveries")
    )


def _last_state(condition: Column) -> Column:
    """Build an aggregate for a day's last timestamp and state among rows matching ``condition``.

    Takes the maximum timestamp for each of the three states. Unlike the maximum of a struct, these
    are fixed-width values, which Spark can aggregate without sorting the rows.
    """
    timestamp = col("event_timestamp")
    state = col("is_delayed")
    candidates = []
    for rank, value in enumerate((False, True, None)):
        has_state = condition & state.eqNullSafe(value)
        latest = struct(
            F.max(when(has_state, timestamp)).alias("event_timestamp"),
            lit(rank).alias("rank"),
            lit(value).cast("boolean").alias("is_delayed"),
        )
        candidates.append(when(bool_or(has_state), latest))
    return greatest(*candidates).dropFields("rank")
