"""Build and validate the delay models: staging, transitions and the two marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.analytics import delays
from fleetlake.operators.quality import (
    AcceptedValues,
    NotNull,
    Relationship,
    run_checks,
)
from fleetlake.operators.tabular import union_with_label
from fleetlake.sources.catalog import (
    ensure_schema,
    quote_identifier,
    replace_table,
    replace_view,
)
from fleetlake.workspace import cached, materialize

# Each model's name in the target schema.
RELATIONS = {
    "staging": "staged_positions",
    "transitions": "delay_transitions",
    "counts": "delay_recovery_counts",
    "durations": "delay_duration_histogram",
}

# Data quality checks, in model order.
CHECKS = (
    NotNull("staging", "vehicle_id"),
    NotNull("transitions", "vehicle_id"),
    NotNull("transitions", "current_state"),
    AcceptedValues("transitions", "current_state", (True, False)),
    NotNull("transitions", "curr_timestamp"),
    Relationship("transitions", "curr_timestamp", "staging", "event_timestamp"),
    NotNull("transitions", "previous_timestamp"),
    Relationship("transitions", "previous_timestamp", "staging", "event_timestamp"),
    NotNull("counts", "vehicle_id"),
    Relationship("counts", "vehicle_id", "transitions", "vehicle_id"),
    NotNull("durations", "delay_duration_category"),
    AcceptedValues("durations", "delay_duration_category", delays.DURATION_CLASSES),
)

# A persistent view must be defined in SQL. This mirrors delays.transitions: states are paired
# within each day, and only each day's first and last states are compared across days.
TRANSITIONS_VIEW = """
WITH states AS (
    SELECT DISTINCT vehicle_id, event_timestamp, is_delayed FROM {staging}
), by_day AS (
    SELECT *,
           lag(struct(event_timestamp, is_delayed)) OVER day AS before,
           lead(false, 1, true) OVER day AS closes_day
    FROM states
    WINDOW day AS (PARTITION BY vehicle_id, date(event_timestamp)
                   ORDER BY event_timestamp, is_delayed NULLS LAST)
), marked AS (
    SELECT *, before IS NULL OR closes_day AS at_edge FROM by_day
), paired AS (
    SELECT vehicle_id, event_timestamp, is_delayed,
           coalesce(before, lag(struct(event_timestamp, is_delayed)) OVER history) AS before
    FROM marked
    WHERE at_edge OR is_delayed <> before.is_delayed
    WINDOW history AS (PARTITION BY vehicle_id, at_edge, if(at_edge, NULL, date(event_timestamp))
                       ORDER BY event_timestamp NULLS LAST, closes_day)
)
SELECT vehicle_id,
       is_delayed AS current_state,
       before.is_delayed AS previous_state,
       event_timestamp AS curr_timestamp,
       before.event_timestamp AS previous_timestamp,
       CAST(event_timestamp - before.event_timestamp AS BIGINT) AS delay_duration
FROM paired
WHERE is_delayed <> before.is_delayed
"""


def build_marts(spark: SparkSession, source_table: str, schema: str) -> None:
    """Create or replace both views and both mart tables in ``schema``.

    The source is read once: both marts are derived from the same cached aggregates.
    """
    names = _qualified_names(schema)
    ensure_schema(spark, schema)
    replace_view(
        spark, names["staging"], f"SELECT * FROM {quote_identifier(source_table)}"
    )
    transitions_sql = TRANSITIONS_VIEW.format(
        staging=quote_identifier(names["staging"])
    )
    replace_view(spark, names["transitions"], transitions_sql)
    with cached(
        delays.aggregate_recoveries(spark.table(names["transitions"]))
    ) as aggregates:
        replace_table(delays.recovery_counts(aggregates), names["counts"])
        replace_table(delays.duration_histogram(aggregates), names["durations"])


def read_marts(spark: SparkSession, schema: str) -> DataFrame:
    """Return the union of both marts stored in ``schema``."""
    names = _qualified_names(schema)
    return union_marts(spark.table(names["counts"]), spark.table(names["durations"]))


def union_marts(counts: DataFrame, durations: DataFrame) -> DataFrame:
    """Union both marts into one table of ``recoveries``, by vehicle and by duration category."""
    marts = {
        "counts": counts.withColumnRenamed("recovered_from_delay_count", "recoveries"),
        "durations": durations.withColumnRenamed(
            "duration_category_count", "recoveries"
        ),
    }
    columns = ("mart", "vehicle_id", "delay_duration_category", "recoveries")
    return union_with_label(marts, "mart").select(*columns)


def check_marts(spark: SparkSession, schema: str) -> DataFrame:
    """Run the data quality checks on the models in ``schema`` and return the report."""
    models = {
        model: spark.table(name) for model, name in _qualified_names(schema).items()
    }
    # Most checks read the transitions, so materialize the view to evaluate it only once.
    models["transitions"] = materialize(models["transitions"], "transitions")
    return run_checks(models, CHECKS)


def dry_run_mart_checks(positions: DataFrame) -> DataFrame:
    """Return the ``check_marts`` report for ``positions`` without publishing any models."""
    transitions = materialize(delays.transitions(positions), "transitions")
    aggregates = delays.aggregate_recoveries(transitions)
    models = {
        "staging": positions,
        "transitions": transitions,
        "counts": delays.recovery_counts(aggregates),
        "durations": delays.duration_histogram(aggregates),
    }
    return run_checks(models, CHECKS)


def _qualified_names(schema: str) -> dict[str, str]:
    return {model: f"{schema}.{name}" for model, name in RELATIONS.items()}
