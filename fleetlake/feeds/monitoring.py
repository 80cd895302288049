"""Health metrics for the vehicle feeds, computed from the poll log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    map_keys,
    when,
)

from fleetlake.feeds.envelope import (
    error_message,
    is_accepted,
    parse_response,
    request_succeeded,
)
from fleetlake.feeds.vehicles import (
    ENTRY_FIELDS,
    flatten_positions,
    parse_snapshot,
    vehicle_count,
    vehicle_list,
)
from fleetlake.functions.labels import first_match
from fleetlake.functions.times import hour_number, hour_start, hours, minutes_between
from fleetlake.operators.sequences import with_previous

# Poll timestamps are in UTC, while feed timestamps are in local time.
FEED_HOURS_BEHIND_UTC = 5


def extract_reported_errors(polls: DataFrame) -> DataFrame:
    """Return the first error and the vehicle count for each response with an error list."""
    snapshot = col("snapshot")
    message = error_message(snapshot)
    return (
        _with_snapshot(polls)
        .filter(message.isNotNull())
        .select(
            "poll_id",
            "feed_id",
            "run_ts",
            message.alias("error_message"),
            vehicle_count(snapshot).alias("vehicle_entries"),
        )
    )


def hourly_health(polls: DataFrame) -> DataFrame:
    """Count polls per ``run_hour`` by outcome: failed, malformed, error or clean.

    Each poll is assigned the first matching outcome. Also supports streaming DataFrames.
    """
    snapshot = col("snapshot")
    outcome = col("outcome")
    outcome_rules = [
        (~request_succeeded(), "failed"),
        (snapshot.isNull(), "malformed"),
        (error_message(snapshot).isNotNull(), "error"),
    ]
    counts = [
        count_if(outcome == name).alias(f"{name}_polls")
        for name in ("failed", "malformed", "error", "clean")
    ]
    entry_count = when(outcome == "failed", 0).otherwise(vehicle_count(snapshot))
    return (
        _with_snapshot(polls)
        .withColumn("outcome", first_match(outcome_rules, default="clean"))
        .groupBy(hour_start(col("run_ts")).alias("run_hour"))
        .agg(*counts, F.sum(entry_count).alias("vehicle_entries"))
    )


def find_coverage_gaps(polls: DataFrame) -> DataFrame:
    """Find hour ranges in which a feed has no accepted polls, within the log's time range.

    Avoids generating a row for every expected hour. Each feed gets a sentinel hour just outside
    either end of the log, and gaps are found between consecutive sentinel or covered hours.
    """
    polled_hour = hour_start(col("run_ts"))
    start_sentinel = polls.select(F.min(polled_hour) - hours(1)).scalar()
    end_sentinel = polls.select(F.max(polled_hour) + hours(1)).scalar()
    hours_with_sentinels = array(
        start_sentinel, when(is_accepted(), polled_hour), end_sentinel
    )
    feed_hours = (
        polls.select("feed_id", hours_with_sentinels.alias("hours"))
        .select("feed_id", explode_outer("hours").alias("hour"))
        .dropna(subset="hour")
        .distinct()
    )
    hour = col("hour")
    previous_hour = col("previous.hour")
    return (
        with_previous(feed_hours, ["feed_id"], "hour", ["hour"])
        .select(
            "feed_id",
            (previous_hour + hours(1)).alias("first_hour"),
            (hour - hours(1)).alias("last_hour"),
            (hour_number(hour) - hour_number(previous_hour) - 1).alias("missing_hours"),
        )
        .filter(col("missing_hours") > 0)
    )


def compute_feed_lag(
    polls: DataFrame,
    hours_behind_utc: int = FEED_HOURS_BEHIND_UTC,
    late_minutes: int = 60,
) -> DataFrame:
    """Compute per-feed statistics on the lag, in minutes, from event time to poll time.

    The 95th percentile is exact. It is computed from a per-minute histogram, so each feed's window
    partition holds one row per distinct lag rather than one per position.
    """
    minutes = col("minutes")
    entry_count = col("count")
    lag_minutes = minutes_between(
        col("event_timestamp"), col("run_ts") - hours(hours_behind_utc)
    )
    histogram = (
        flatten_positions(polls.select("feed_id", "run_ts", "body"))
        .dropna(subset="event_timestamp")
        .groupBy("feed_id", lag_minutes.alias("minutes"))
        .count()
    )
    feed_window = Window.partitionBy("feed_id")
    cumulative_count = F.sum(entry_count).over(feed_window.orderBy(minutes))
    return (
        histogram.withColumn(
            "covers",
            cumulative_count * 100 >= F.sum(entry_count).over(feed_window) * 95,
        )
        .groupBy("feed_id")
        .agg(
            F.sum(entry_count).alias("entries"),
            F.sum(when(minutes >= late_minutes, entry_count).otherwise(0)).alias(
                "late_entries"
            ),
            F.min(when(col("covers"), minutes)).alias("p95_minutes"),
            F.max(minutes).alias("max_minutes"),
        )
    )


def detect_schema_drift(polls: DataFrame) -> DataFrame:
    """Report each observed entry field, when it was seen, and whether the schema declares it."""
    response = parse_response(col("body"), "vehicle: array<map<string, string>>")
    field_name = col("field_name")
    fields = polls.select(
        "run_ts", explode_outer(vehicle_list(response)).alias("entry")
    ).select(
        "run_ts",
        "entry",
        explode(array_distinct(map_keys("entry"))).alias("field_name"),
    )
    return (
        fields.groupBy(field_name)
        .agg(
            count("*").alias("entries"),
            count_if(col("entry")[field_name].isNull()).alias("null_entries"),
            F.min("run_ts").alias("first_run_ts"),
            F.max("run_ts").alias("last_run_ts"),
        )
        .withColumn("is_declared", field_name.isin(*ENTRY_FIELDS))
    )


def _with_snapshot(polls: DataFrame) -> DataFrame:
    """Add the parsed ``snapshot`` via ``explode``, so filter pushdown does not repeat the parse."""
    return polls.withColumn("snapshot", explode(array(parse_snapshot(col("body")))))
