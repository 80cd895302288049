"""Infer the path of each route in each district from unordered position reports.

Spark aggregates the reports into small grid cells, so the data per route and district is bounded
by the district's area rather than its traffic. It then generates a few candidate edges from each
cell to nearby cells. The route's path is the path in their minimum spanning tree that maximizes
report count minus a length penalty, which leaves outliers on side branches. A route that branches
or loops is represented by its busiest section. Complexity is O(n log n) in a route's cell count.
"""

from __future__ import annotations

import math
import operator
import sys
from functools import reduce
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_list,
    cos,
    count,
    exists,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    radians,
    sqrt,
    struct,
    transform,
    try_divide,
    zeroifnull,
)

from fleetlake.analytics.movement import on_the_map
from fleetlake.functions.geo import EARTH_RADIUS_M, distance_m, grid_index, pack_cell
from fleetlake.operators.joins import join_lookup
from fleetlake.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINE_KEY = ("district_lat", "district_lon", "route")
DISTRICTS_PER_DEGREE = 2
CELLS_PER_DEGREE = 400
STRIP_WIDTHS_IN_CELLS = (2, 8, 32)
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)
# A section needs this fraction of the route's mean reports per metre to offset its length penalty.
MIN_TRAFFIC_RATIO = 0.2
# Simplification keeps a point only if removing it would shift the path by more than this.
SIMPLIFY_TOLERANCE_M = 50.0

SHAPE_SCHEMA = (
    "district_lat int, district_lon int, route string, point_index int, latitude double, "
    "longitude double, along_km double, is_terminal boolean, support bigint"
)


def get_geolocated_reports(positions: DataFrame) -> DataFrame:
    """Return the reports that have a route and a valid position, with district columns added."""
    district_columns = {
        "district_lat": grid_index(col("latitude"), DISTRICTS_PER_DEGREE),
        "district_lon": grid_index(col("longitude"), DISTRICTS_PER_DEGREE),
    }
    return on_the_map(positions).dropna(subset="route").withColumns(district_columns)


def aggregate_grid_cells(reports: DataFrame) -> DataFrame:
    """Compute the count, centroid and bounding box of geolocated reports per line and grid cell."""
    return reports.groupBy(*LINE_KEY, _grid_cell().alias("square")).agg(
        count("*").alias("reports"),
        avg("latitude").alias("latitude"),
        avg("longitude").alias("longitude"),
        F.min("latitude").alias("south"),
        F.max("latitude").alias("north"),
        F.min("longitude").alias("west"),
        F.max("longitude").alias("east"),
    )


def build_candidate_edges(squares: DataFrame) -> DataFrame:
    """Build edges (``square``, ``other``, ``metres``) between nearby grid cells of each line.

    The map is divided into overlapping strips of several widths along both axes, and each cell is
    connected to the next one in each of its strips. Narrow strips connect nearby cells, and one
    district-wide strip guarantees a connected graph.
    """
    lat, lon = col("latitude"), col("longitude")
    strips = [
        (floor(strip_axis * CELLS_PER_DEGREE / width + offset), sort_axis)
        for strip_axis, sort_axis in ((lat, lon), (lon, lat))
        for width in STRIP_WIDTHS_IN_CELLS
        for offset in (0, 0.5)
    ]
    sweeps = (
        struct(
            lit(sweep_id).alias("sweep"), strip.alias("strip"), sort_axis.alias("along")
        )
        for sweep_id, (strip, sort_axis) in enumerate([*strips, (lit(0), lon)])
    )
    strip_window = Window.partitionBy(*LINE_KEY, "sweep", "strip").orderBy(
        "along", "square"
    )
    length_m = distance_m(lat, lon, col("next.latitude"), col("next.longitude"))
    return (
        squares.select(*LINE_KEY, "square", lat, lon, inline(array(*sweeps)))
        .withColumn("next", lead(struct("square", lat, lon)).over(strip_window))
        .dropna(subset="next")
        .select(
            *LINE_KEY,
            "square",
            col("next.square").alias("other"),
            length_m.alias("metres"),
        )
        .distinct()
    )


def fit(squares: DataFrame) -> DataFrame:
    """Fit each line's path and return its ordered points with schema ``SHAPE_SCHEMA``.

    Every route and district from ``aggregate_grid_cells`` gets a path, even if it is a single
    point. The endpoints are marked as terminals. ``support`` is the line's report count, which
    lets consumers distinguish a real route from a mistyped one.
    """
    edges = build_candidate_edges(squares).toDF(*LINE_KEY, "square", "other", "metres")
    cogrouped = squares.groupBy(*LINE_KEY).cogroup(edges.groupBy(*LINE_KEY))
    return cogrouped.applyInArrow(_fit_path, SHAPE_SCHEMA)


def find_off_route_reports(
    reports: DataFrame,
    squares: DataFrame,
    shapes: DataFrame,
    tolerance_m: float = 250.0,
) -> DataFrame:
    """Return the reports more than ``tolerance_m`` from their route's path.

    ``squares`` is ``aggregate_grid_cells(reports)`` and ``shapes`` is ``fit(squares)``. The
    result adds ``off_route_m``, the distance to the path, and the path's ``support``.

    If all four corners of a cell's bounding box are within tolerance of one segment, so are all
    its reports. This prunes most cells, so per-report distances are computed only for the rest.
    """
    corners = [(col(y), col(x)) for y in ("south", "north") for x in ("west", "east")]

    def covers_cell(segment: Column) -> Column:
        checks = (
            _distance_to_segment_m(segment, *corner) <= tolerance_m
            for corner in corners
        )
        return reduce(operator.and_, checks)

    paths = _build_segments(shapes)
    candidate_cells = materialize(
        join_lookup(squares, paths, LINE_KEY, "inner")
        .filter(~exists("segments", covers_cell))
        .select("square", "route"),
        "doubtful_squares",
    )
    candidates = reports.withColumn("square", _grid_cell()).join(
        candidate_cells, candidate_cells.columns, "left_semi"
    )
    position = col("latitude"), col("longitude")
    distance = array_min(
        transform(
            "segments", lambda segment: _distance_to_segment_m(segment, *position)
        )
    )
    return (
        join_lookup(candidates, paths, LINE_KEY, "inner")
        .select(*reports.columns, distance.alias("off_route_m"), "support")
        .filter(col("off_route_m") > tolerance_m)
    )


def _grid_cell() -> Column:
    """Return a report's cell ID, indexed from the district corner so no cell spans districts."""
    cells_per_side = CELLS_PER_DEGREE // DISTRICTS_PER_DEGREE

    def cell_index(coord: str, district: str) -> Column:
        offset = floor(
            (col(coord) * DISTRICTS_PER_DEGREE - col(district)) * cells_per_side
        )
        return col(district) * cells_per_side + least(offset, lit(cells_per_side - 1))

    return pack_cell(
        cell_index("latitude", "district_lat"), cell_index("longitude", "district_lon")
    )


def _build_segments(shapes: DataFrame) -> DataFrame:
    """Collect each line's path into a ``segments`` array: one per vertex, typically a few dozen."""
    path_window = Window.partitionBy(*LINE_KEY).orderBy("point_index")
    lat, lon = col("latitude"), col("longitude")
    east_scale = cos(radians(lat)) * METRES_PER_DEGREE
    segment = struct(
        lat,
        lon,
        east_scale.alias("east_scale"),
        (zeroifnull(lead(lat).over(path_window) - lat) * METRES_PER_DEGREE).alias(
            "north"
        ),
        (zeroifnull(lead(lon).over(path_window) - lon) * east_scale).alias("east"),
    )
    segments = shapes.select(*LINE_KEY, "support", segment.alias("segment"))
    return segments.groupBy(*LINE_KEY, "support").agg(
        collect_list("segment").alias("segments")
    )


def _distance_to_segment_m(
    segment: Column, latitude: Column, longitude: Column
) -> Column:
    """Return the point-to-segment distance in metres, using a local planar projection."""
    north = (latitude - segment["latitude"]) * METRES_PER_DEGREE
    east = (longitude - segment["longitude"]) * segment["east_scale"]
    projection = try_divide(
        north * segment["north"] + east * segment["east"],
        segment["north"] * segment["north"] + segment["east"] * segment["east"],
    )
    fraction = least(greatest(projection, lit(0.0)), lit(1.0))
    return sqrt(
        (north - fraction * segment["north"]) ** 2
        + (east - fraction * segment["east"]) ** 2
    )


def _fit_path(squares: pa.Table, links: pa.Table) -> pa.Table:
    """Fit a path through the grid cells of one route in one district.

    Points are complex numbers in a local planar projection: metres east (real) and north (imag).
    """
    squares = squares.sort_by([("longitude", "ascending"), ("latitude", "ascending")])
    east_scale = (
        math.cos(math.radians(squares["latitude"].to_numpy().mean()))
        * METRES_PER_DEGREE
    )
    centroids, bbox_min, bbox_max = (
        squares[x].to_numpy() * east_scale
        + 1j * squares[y].to_numpy() * METRES_PER_DEGREE
        for y, x in (("latitude", "longitude"), ("south", "west"), ("north", "east"))
    )
    report_counts = squares["reports"].to_numpy()
    tree = _build_minimum_spanning_tree(squares["square"].to_numpy(), links)
    path_nodes = np.array(_find_max_weight_path(tree, report_counts.astype(float)))
    if path_nodes[0] > path_nodes[-1]:
        path_nodes = path_nodes[::-1]
    vertices = path_nodes[_simplify_path(centroids[path_nodes])]
    path = centroids[vertices]
    if len(path) > 1:
        for end, neighbour in ((0, 1), (-1, -2)):
            path[end] = _extrapolate_terminal(
                path[end],
                path[neighbour],
                bbox_min[vertices[end]],
                bbox_max[vertices[end]],
            )
    point_index = np.arange(len(path), dtype=np.int32)
    return pa.table(
        {
            **{name: squares[name].take(vertices) for name in LINE_KEY},
            "point_index": point_index,
            "latitude": path.imag / METRES_PER_DEGREE,
            "longitude": path.real / east_scale,
            "along_km": np.cumsum(np.abs(np.diff(path, prepend=path[0]))) / 1000,
            "is_terminal": (point_index == 0) | (point_index == point_index[-1]),
            "support": np.full(len(path), report_counts.sum()),
        }
    )


def _extrapolate_terminal(
    centroid: complex, neighbour: complex, bbox_min: complex, bbox_max: complex
) -> complex:
    """Extend the segment from ``neighbour`` through an end cell's centroid to its bounding box."""
    heading = centroid - neighbour
    scale_limits = [
        axis((bbox_max if axis(heading) > 0 else bbox_min) - centroid) / axis(heading)
        for axis in (np.real, np.imag)
        if axis(heading)
    ]
    return centroid + heading * min(scale_limits, default=0.0)


def _simplify_path(path: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the points retained by Douglas-Peucker simplification."""
    keep_mask = np.zeros(len(path), bool)
    keep_mask[[0, -1]] = True
    stack = [(0, len(path) - 1)]
    while stack:
        first, last = stack.pop()
        if last - first < 2:
            continue
        chord = path[last] - path[first]
        offsets = path[first + 1 : last] - path[first]
        distances = np.abs(offsets - np.clip((offsets / chord).real, 0, 1) * chord)
        if distances.max() > SIMPLIFY_TOLERANCE_M:
            split_index = first + 1 + int(distances.argmax())
            keep_mask[split_index] = True
            stack += [(first, split_index), (split_index, last)]
    return keep_mask


def _find_max_weight_path(
    links: list[tuple[int, int, float]], weights: np.ndarray
) -> list[int]:
    """Find the tree path that maximizes node weight (report count) minus a per-metre penalty."""
    total_length_m = sum(length_m for _, _, length_m in links)
    penalty_per_m = MIN_TRAFFIC_RATIO * weights.sum() / max(total_length_m, 1.0)

    # Working bottom-up, track each node's best downward path and the best path joining two of them.
    scores, best_child = weights.copy(), {}
    best_score = scores.max()
    best_nodes = (int(scores.argmax()), None, None)
    for parent, child, length_m in reversed(links):
        branch_score = scores[child] - penalty_per_m * length_m
        if scores[parent] + branch_score > best_score:
            best_score = scores[parent] + branch_score
            best_nodes = (parent, best_child.get(parent), child)
        if weights[parent] + branch_score > scores[parent]:
            scores[parent], best_child[parent] = weights[parent] + branch_score, child

    def trace_branch(node: int | None) -> list[int]:
        nodes = []
        while node is not None:
            nodes.append(node)
            node = best_child.get(node)
        return nodes

    junction, left, right = best_nodes
    return [*reversed(trace_branch(left)), junction, *trace_branch(right)]


def _build_minimum_spanning_tree(
    squares: np.ndarray, links: pa.Table
) -> list[tuple[int, int, float]]:
    """Run Prim's algorithm and return ``(parent, child, length_m)`` edges, parents first."""
    index_by_cell = {cell: index for index, cell in enumerate(squares.tolist())}
    adjacency = [[] for _ in index_by_cell]
    for cell_a, cell_b, length_m in zip(
        *links.drop_columns(LINE_KEY).to_pydict().values(), strict=True
    ):
        node_a = index_by_cell[cell_a]
        node_b = index_by_cell[cell_b]
        adjacency[node_a].append((length_m, node_a, node_b))
        adjacency[node_b].append((length_m, node_b, node_a))
    tree = []
    visited = {0}
    frontier = sorted(adjacency[0])
    while frontier:
        length_m, parent, child = heappop(frontier)
        if child not in visited:
            visited.add(child)
            tree.append((parent, child, length_m))
            for edge in adjacency[child]:
                if edge[-1] not in visited:
                    heappush(frontier, edge)
    return tree
