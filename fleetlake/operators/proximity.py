"""Spatial self-join for finding pairs of nearby geographic points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, sequence, xxhash64

from fleetlake.functions.geo import cartesian_m, distance_m

AXES = ("x", "y", "z")
# At this size a point maps to 1.6 cells on average; smaller cells would shuffle more copies.
RADII_PER_CELL_SIDE = 6
# Prevents floating-point error from dropping pairs at the radius boundary.
TOLERANCE_M = 0.001


def find_pairs_within_radius(
    points: DataFrame, keys: Sequence[str], id_column: str, radius_m: float
) -> DataFrame:
    """Find pairs of IDs that share ``keys`` and have points less than ``radius_m`` apart.

    ``points`` must have valid ``latitude`` and ``longitude``. The result has the keys, ``id_a`` and
    ``id_b`` (with ``id_a < id_b``), and the minimum ``distance_m`` between their points.

    Each point is assigned to every cell of a 3D grid within half the radius of it. Two nearby
    points then share the cell containing their midpoint, since a chord is never longer than its
    arc. Only points in the same cell are compared, so the cost scales with the number of near
    neighbours, and a large group is spread over one join key per occupied cell. Both sides of the
    join reuse the same shuffle.
    """
    indexed = (
        points.select(*keys, col(id_column).alias("id"), "latitude", "longitude")
        .dropna(subset=[*keys, "id"])
        .distinct()
        .withColumns(dict(zip(AXES, cartesian_m(col("latitude"), col("longitude")))))
    )
    for axis in AXES:
        indexed = indexed.withColumn(
            axis, explode(_nearby_cell_indexes(col(axis), radius_m))
        )

    def build_join_side(suffix: str) -> DataFrame:
        aliased = (
            col(name).alias(f"{name}_{suffix}")
            for name in ("id", "latitude", "longitude")
        )
        return indexed.select(xxhash64(*keys, *AXES).alias("cube"), *keys, *aliased)

    distance = distance_m(
        *map(col, ("latitude_a", "longitude_a", "latitude_b", "longitude_b"))
    )
    # The hash is the first join key because it sorts fastest. Collisions only add candidate pairs.
    return (
        build_join_side("a")
        .join(build_join_side("b").hint("merge"), ["cube", *keys])
        .filter((col("id_a") < col("id_b")) & (distance < radius_m))
        .groupBy(*keys, "id_a", "id_b")
        .agg(F.min(distance).alias("distance_m"))
    )


def _nearby_cell_indexes(coord_m: Column, radius_m: float) -> Column:
    """Return the indexes along one axis of the cells within half the radius of a coordinate."""
    side_m = RADII_PER_CELL_SIDE * radius_m
    buffer_m = radius_m / 2 + TOLERANCE_M
    return sequence(
        floor((coord_m - buffer_m) / side_m), floor((coord_m + buffer_m) / side_m)
    )
