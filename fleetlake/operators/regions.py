"""Connected-component labelling of grid cells."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, floor, lit, shiftleft

from fleetlake.functions.geo import INDEX_BITS, INDEX_OFFSET, pack_cell, unpack_cell
from fleetlake.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def with_region(
    cells: DataFrame, row: str, column: str, tile_side: int = 250, growth: int = 16
) -> DataFrame:
    """Add ``region_row`` and ``region_column``: the minimum cell of each connected component.

    ``cells`` must have one row per cell, with indexes within a billion of zero. Cells are connected
    if they share a side or a corner (8-connectivity), directly or transitively.

    Components are resolved per tile. First-level tiles are ``tile_side`` cells wide; each later
    level uses tiles ``growth`` times as wide and processes only the edges that cross the previous
    level's tile boundaries. Task input is therefore bounded by tile geometry regardless of
    component size, and the number of levels by the grid extent regardless of path length.
    """
    labelled = cells.withColumn("_label", pack_cell(col(row), col(column)))
    links = _links(labelled.select(col("_label").alias("cell_a")))
    label_map = _resolve_components(materialize(links, "links"), tile_side, growth)
    region = dict(zip(("region_row", "region_column"), unpack_cell(col("_label"))))
    return (
        _relabel(labelled, "_label", label_map)
        .withColumns(region)
        .select(*cells.columns, *region)
    )


def _links(cells: DataFrame) -> DataFrame:
    """Build one edge per pair of adjacent cells, using each cell's ID as its initial label."""
    offsets = lit(
        [(d_row << INDEX_BITS) + d_column for d_row, d_column in FORWARD_NEIGHBOURS]
    )
    return (
        cells.select("cell_a", explode(offsets).alias("step"))
        .select("cell_a", (col("cell_a") + col("step")).alias("cell_b"))
        .join(cells.withColumnRenamed("cell_a", "cell_b"), "cell_b", "left_semi")
        .withColumns({"label_a": col("cell_a"), "label_b": col("cell_b")})
    )


def _resolve_components(links: DataFrame, tile_side: int, growth: int) -> DataFrame:
    """Map each ``label`` in ``links`` to the minimum label (``least``) of its component."""
    tile = _tile_id(col("cell_a"), tile_side)
    is_same_tile = tile == _tile_id(col("cell_b"), tile_side)
    label_map = materialize(
        links.where(is_same_tile)
        .select(tile.alias("tile"), "label_a", "label_b")
        .groupBy("tile")
        .applyInPandas(_union_find, "label long, least long"),
        "merges",
    )
    boundary_links = links.where(~is_same_tile)
    if boundary_links.isEmpty():
        return label_map
    boundary_links = _relabel(
        _relabel(boundary_links, "label_a", label_map), "label_b", label_map
    )
    coarse_map = _resolve_components(
        materialize(boundary_links, "links"), tile_side * growth, growth
    )
    new_labels = coarse_map.join(label_map, "label", "left_anti")
    return materialize(
        _relabel(label_map, "least", coarse_map).unionByName(new_labels), "merges"
    )


def _relabel(df: DataFrame, column: str, label_map: DataFrame) -> DataFrame:
    lookup = label_map.select(col("label").alias(column), col("least").alias("_least"))
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, coalesce("_least", column)).drop("_least")


def _union_find(links: pd.DataFrame) -> pd.DataFrame:
    """Run union-find on the edges of one tile, using root hooking and pointer jumping."""
    labels, endpoints = np.unique(
        links[["label_a", "label_b"]].to_numpy(), return_inverse=True
    )
    nodes_a, nodes_b = endpoints.reshape(-1, 2).T
    parent = np.arange(len(labels))
    while (parent[nodes_a] != parent[nodes_b]).any():
        roots = np.sort([parent[nodes_a], parent[nodes_b]], axis=0)
        np.minimum.at(parent, roots[1], roots[0])
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return pd.DataFrame({"label": labels, "least": labels[parent]})


def _tile_id(cell: Column, tile_side: int) -> Column:
    """Return a cell's tile ID, indexed from a grid corner so one large tile can cover all cells."""
    row, column = (
        floor((index + INDEX_OFFSET) / tile_side) for index in unpack_cell(cell)
    )
    return shiftleft(row, INDEX_BITS) + column
