"""Completeness and uniqueness checks for stored positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from fleetlake.functions.times import hour_start
from fleetlake.operators.quality import find_duplicate_keys
from fleetlake.operators.tabular import union_with_label
from fleetlake.sources.tables import POSITION_KEY


def find_duplicate_reports(positions: DataFrame) -> DataFrame:
    """Find duplicate position keys. ``state_conflict`` flags those with conflicting delay states."""
    has_conflict = (count_if("is_delayed") > 0) & (count_if(~col("is_delayed")) > 0)
    return find_duplicate_keys(
        positions, POSITION_KEY, has_conflict.alias("state_conflict")
    )


def compare_by_hour(lake: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Count shared, lake-only and warehouse-only keys, and duplicate warehouse rows, per hour.

    Counting both sides in one aggregation needs a single shuffle of distinct keys and no join.
    """
    keys_by_store = {
        "lake": lake.select(*POSITION_KEY),
        "warehouse": warehouse.select(*POSITION_KEY),
    }
    key_counts = (
        union_with_label(keys_by_store, "store")
        .dropna()
        .groupBy(*POSITION_KEY)
        .agg(*(count_if(col("store") == store).alias(store) for store in keys_by_store))
    )
    in_lake = col("lake") > 0
    in_warehouse = col("warehouse") > 0
    return key_counts.groupBy(
        hour_start(col("event_timestamp")).alias("event_hour")
    ).agg(
        count_if(in_lake & in_warehouse).alias("shared_keys"),
        count_if(~in_warehouse).alias("lake_only_keys"),
        count_if(~in_lake).alias("warehouse_only_keys"),
        (F.sum("warehouse") - count_if(in_warehouse)).alias("surplus_rows"),
    )
