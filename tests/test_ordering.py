"""Tests that distributed global windows match Spark's single-partition window results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    desc,
    lit,
    rank,
    row_number,
    spark_partition_id,
    when,
)

from fleetlake.operators import ordering
from fleetlake.session import session_settings
from tests.helpers import assert_same_rows, collect_rows, table


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return skewed data: 50% on one key, 10% null keys, and null values in the leading rows."""
    row_id = col("id")
    key = when(row_id % 2 == 0, "hot").when(row_id % 10 != 1, F.hex(row_id % 97))
    value = when((row_id % 7 != 0) & (row_id > 900), row_id % 13 - 4)
    return spark.range(6000).select(row_id, key.alias("key"), value.alias("value"))


def test_running_totals_and_row_numbers(lopsided):
    totals = {"total": col("value"), "number": lit(1)}
    global_window = Window.orderBy("key", desc("id"))
    assert_same_rows(
        ordering.with_running_totals(lopsided, ["key", -col("id")], totals),
        lopsided.select(
            "*", F.sum("value").over(global_window), row_number().over(global_window)
        ),
    )


def test_ascending_and_descending_ranks(lopsided):
    asc_window = Window.orderBy("key", "value")
    desc_window = Window.orderBy(desc("key"), desc("value"))
    ranks = [
        rank_fn().over(window)
        for rank_fn in (rank, dense_rank)
        for window in (asc_window, desc_window)
    ]
    assert_same_rows(
        ordering.with_ranks(lopsided, ["key", "value"]), lopsided.select("*", *ranks)
    )


def test_ties_share_a_running_total(lopsided):
    assert_same_rows(
        ordering.with_tie_inclusive_running_total(lopsided, ["key"], "value", "total"),
        lopsided.select("*", F.sum("value").over(Window.orderBy("key"))),
    )


def test_row_numbering_splits_hot_key_across_partitions(spark, lopsided):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = ordering.with_row_number(lopsided, ["key", "id"], "number")
        partition_counts_df = numbered_df.groupBy(spark_partition_id()).agg(
            count("number")
        )
        assert (
            max(row_count for _, row_count in collect_rows(partition_counts_df))
            < 6000 / 3
        )


def test_row_numbering_handles_empty_input(lopsided):
    assert ordering.with_row_number(lopsided.limit(0), ["id"], "number").isEmpty()


def test_descending_sort_puts_nan_first_and_null_last(spark):
    df = table(
        spark, [(1.0,), (None,), (float("nan"),), (10.0,), (9.0,)], "value double"
    )
    sorted_rows = collect_rows(ordering.sort_rows(df, {"value": ordering.DESCENDING}))
    assert repr([value for (value,) in sorted_rows]) == "[nan, 10.0, 9.0, 1.0, None]"
