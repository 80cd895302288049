"""Cluster vehicles by how often they are delayed before and after noon."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    floor,
    hour,
    hypot,
    lit,
    struct,
    when,
)

from fleetlake.analytics.delays import observations
from fleetlake.functions.numbers import share_true
from fleetlake.workspace import cached, materialize

SHARE_COLUMNS = ("am_share", "pm_share")
GRID_STEPS = 100

Centroid = tuple[float, float]


def profiles(positions: DataFrame) -> DataFrame:
    """Compute the ``SHARE_COLUMNS`` for each vehicle observed both before and after noon."""
    is_morning = hour("event_timestamp") < 12
    is_delayed = col("is_delayed")
    return (
        observations(positions)
        .groupBy("vehicle_id")
        .agg(
            share_true(when(is_morning, is_delayed)).alias("am_share"),
            share_true(when(~is_morning, is_delayed)).alias("pm_share"),
        )
        .dropna()
    )


def fit(profiles_df: DataFrame, num_clusters: int = 4) -> list[Centroid]:
    """Return up to ``num_clusters`` k-means centroids of ``profiles`` output, least delayed first.

    Profiles are first binned into a fine grid, with each cell weighted by its vehicle count, so
    k-means iterates over at most about 10,000 cells regardless of fleet size.
    """
    cells_df = profiles_df.groupBy(
        *(floor(col(name) * GRID_STEPS) for name in SHARE_COLUMNS)
    ).agg(
        array_to_vector(array(*map(avg, SHARE_COLUMNS))).alias("features"),
        count("*").alias("vehicles"),
    )
    with cached(cells_df.select("features", "vehicles")) as weighted_df:
        centroids = [cell.features for cell in weighted_df.take(num_clusters + 1)]
        if len(centroids) > num_clusters:
            k_means = KMeans(k=num_clusters, weightCol="vehicles", seed=0, tol=1e-3)
            centroids = k_means.fit(weighted_df).clusterCenters()
    return sorted(((float(am), float(pm)) for am, pm in centroids), key=sum)


def assign_clusters(profiles_df: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Add the ``cluster_id``, ``centre_am`` and ``centre_pm`` of each row's nearest centroid."""
    am_share, pm_share = map(col, SHARE_COLUMNS)
    candidates = array(
        *(
            struct(hypot(am_share - am, pm_share - pm), lit(index), lit(am), lit(pm))
            for index, (am, pm) in enumerate(centroids)
        )
    ).cast(
        "array<struct<distance: double, cluster_id: int, centre_am: double, centre_pm: double>>"
    )
    assigned_df = profiles_df.withColumn("nearest", array_min(candidates))
    return assigned_df.select(*profiles_df.columns, "nearest.*").drop("distance")


def cluster_vehicles(positions: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each vehicle's delay profile with its cluster assignment."""
    profiles_df = materialize(profiles(positions), "profiles")
    return assign_clusters(profiles_df, fit(profiles_df, num_clusters))
