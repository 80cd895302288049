"""Tests for physical plan properties that only matter at cluster scale, run on small data."""

import re

import pytest
from pyspark.sql.functions import col, lit, when

from fleetlake.operators import joins
from fleetlake.plans import (
    delays,
    feeds,
    movement,
    quality,
    routes,
    sales_order,
    sales_rows,
)
from fleetlake.session import session_settings
from fleetlake.sources.parquet import PartitionedTable
from tests.helpers import assert_same_rows, get_final_plan, table

# Disable auto-broadcast and lower the AQE thresholds so a few thousand rows count as skewed.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}
SKEWED_JOINS = {
    "lookup of totals": lambda df, _: joins.join_lookup(
        df, df.groupBy("key").count(), ["key"], "left"
    ),
    "semi": lambda df, lookup_df: joins.semi_join_null_safe(
        df, lookup_df.toDF("key"), ["key"]
    ),
    "anti": lambda df, lookup_df: joins.anti_join(df, "key", lookup_df, "name"),
    "right": lambda df, lookup_df: joins.skew_safe_right_join(
        df, "key", lookup_df, "name"
    ),
}


@pytest.mark.parametrize("kind", SKEWED_JOINS)
def test_join_splits_skewed_partition(spark, capsys, kind):
    join_key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 500).alias("key")
    skewed_df = spark.range(20_000, numPartitions=8).select("id", join_key)
    lookup_df = spark.range(400)
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        assert "skew=true" in get_final_plan(
            SKEWED_JOINS[kind](skewed_df, lookup_df.toDF("name")), capsys
        )


def test_append_missing_does_not_broadcast_existing_keys_of_small_table(
    spark, capsys, tmp_path, monkeypatch
):
    schema = "id bigint, state boolean"
    keys = ["id", "state"]
    target_table = PartitionedTable(spark, str(tmp_path), schema, {"bucket": lit(0)})
    existing_rows = [(1, True), (2, None), (None, None)]
    new_rows = [(1, False), (None, True)]
    target_table.append_missing(table(spark, existing_rows, schema), keys)
    plans = []

    def explain_then_append(
        target, rows, sort_by, original_append=PartitionedTable.append
    ):
        plans.append(get_final_plan(rows, capsys))
        original_append(target, rows, sort_by)

    monkeypatch.setattr(PartitionedTable, "append", explain_then_append)
    target_table.append_missing(table(spark, existing_rows + new_rows, schema), keys)
    assert_same_rows(target_table.read(), existing_rows + new_rows)
    (plan,) = plans
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize(
    "query",
    [
        feeds.ingest_flatten_positions,
        feeds.feed_errors,
        feeds.feed_lateness,
        feeds.feed_field_drift,
        feeds.feed_coverage_gaps,
        routes.route_delay_report,
    ],
)
def test_json_is_parsed_once(spark, capsys, small_tables, query):
    assert get_final_plan(query(spark, small_tables), capsys).count("from_json(") == 1


@pytest.mark.parametrize(
    "query",
    [
        delays.delay_transitions,
        delays.delay_duration_histogram,
        delays.delay_episodes,
        movement.vehicle_trips,
        movement.vehicle_daily_distance,
        movement.bus_bunching,
        sales_rows.filter_segments,
    ],
)
def test_plan_has_single_scan_and_no_python_or_unscalable_operators(
    spark, capsys, small_tables, query
):
    plan = get_final_plan(query(spark, small_tables), capsys)
    assert plan.count("FileScan") == 1
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition|Cartesian|NestedLoop", plan
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (quality.check_not_null, r"PushedFilters: \[IsNull\(vehicle_id\)\]"),
        (
            delays.delay_transitions,
            r"struct<vehicle_id:\w+,is_delayed:\w+,event_timestamp:\w+>",
        ),
        (routes.worst_vehicles_per_route, r"WindowGroupLimit .* Partial"),
        (sales_order.top_heaviest_rows, r"TakeOrderedAndProject"),
    ],
)
def test_pushdown_and_column_pruning_apply_before_shuffle(
    spark, capsys, small_tables, query, expected
):
    assert re.search(expected, get_final_plan(query(spark, small_tables), capsys))
