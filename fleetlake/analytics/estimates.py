"""Approximate fleet metrics using sketches, whose size is fixed regardless of row count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from fleetlake.analytics.delays import recoveries
from fleetlake.analytics.punctuality import service_date

MERGE_GROUPS = 256


def estimate_active_vehicles(positions: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct vehicles per route and day, plus a total per route with a null date.

    The HyperLogLog sketches have ``2 ** precision`` registers, giving a standard error of 0.8
    percent by default. Totals are merged from the daily sketches to avoid a second pass.
    """
    daily_sketches = (
        positions.dropna(subset=["route", "vehicle_id", "event_timestamp"])
        .groupBy("route", service_date())
        .agg(hll_sketch_agg("vehicle_id", precision).alias("sketch"))
    )
    grouped = daily_sketches.groupingSets(
        [["route", "service_date"], ["route"]], "route", "service_date"
    )
    return grouped.agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("vehicles"))


def recovery_gap_quantiles(changes: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Return the recovery count and the approximate p50, p90 and p99 recovery gap per day."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "delay_duration", [pct / 100 for pct in percentiles], math.ceil(1 / rank_error)
    )
    return (
        recoveries(changes)
        .dropna(subset="delay_duration")
        .groupBy(service_date("curr_timestamp"))
        .agg(
            count("*").alias("recoveries"),
            *(
                quantiles[i].alias(f"p{pct}_seconds")
                for i, pct in enumerate(percentiles)
            ),
        )
    )


def frequent_vehicle_ids(positions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: vehicle ids with at least ``min_share`` of the rows with a non-null id.

    The result includes every such id, and none with less than half that share.

    Each task keeps one frequent-items sketch, so the shuffle does not grow with fleet size. A
    sketch's count error is at most ``3.5 * rows / max_items_tracked``, which is kept below a fifth
    of ``min_share`` of the rows. The sketches are merged in two stages.
    """
    max_items_tracked = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        positions.dropna(subset="vehicle_id")
        .groupBy(spark_partition_id() % MERGE_GROUPS)
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(vehicle_id, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    # Spark fails when combining zero sketches. Group by a constant so empty tasks emit no group.
    merged = partial_sketches.groupBy(lit(True)).agg(
        F.sum("rows").alias("rows"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    return (
        merged.select("rows", inline(expr(f"approx_top_k_estimate(sketch, {top_k})")))
        .filter(col("count") >= 0.75 * min_share * col("rows"))
        .select(col("item").alias("vehicle_id"), col("count").alias("estimated_rows"))
    )
