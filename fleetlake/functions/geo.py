"""Geospatial column expressions using a spherical Earth model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    cos,
    floor,
    radians,
    shiftleft,
    shiftright,
    sin,
    sqrt,
)

EARTH_RADIUS_M = 6_371_000.0

# Bits per index in a packed cell ID, and the offset that keeps each index non-negative.
INDEX_BITS = 31
INDEX_OFFSET = 1 << (INDEX_BITS - 1)


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), which indicates no GPS fix."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def grid_index(degrees: Column, cells_per_degree: int) -> Column:
    """Return the grid row or column index for a latitude or longitude."""
    return floor(degrees * cells_per_degree).try_cast("int")


def pack_cell(row: Column, column: Column) -> Column:
    """Pack a cell into one long, a faster join key that preserves (row, column) sort order."""
    return (
        shiftleft(row.cast("long") + INDEX_OFFSET, INDEX_BITS) + column + INDEX_OFFSET
    )


def unpack_cell(cell: Column) -> tuple[Column, Column]:
    """Return the row and column indices of a packed cell."""
    row = shiftright(cell, INDEX_BITS)
    column = cell.bitwiseAND((1 << INDEX_BITS) - 1)
    return (row - INDEX_OFFSET).cast("int"), (column - INDEX_OFFSET).cast("int")


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    return 2 * EARTH_RADIUS_M * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))


def cartesian_m(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred x, y and z in metres, continuous across the poles and date line."""
    lat = radians(latitude)
    lon = radians(longitude)
    return (
        EARTH_RADIUS_M * cos(lat) * cos(lon),
        EARTH_RADIUS_M * cos(lat) * sin(lon),
        EARTH_RADIUS_M * sin(lat),
    )
