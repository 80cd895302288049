"""Tests for PageRank, connected components and proximity joins against brute-force references."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise, product

import pytest

from fleetlake.analytics.movement import flow_rank
from fleetlake.functions.geo import EARTH_RADIUS_M
from fleetlake.operators.pagerank import pagerank
from fleetlake.operators.proximity import find_pairs_within_radius
from fleetlake.operators.regions import with_region
from tests.helpers import (
    assert_same_rows,
    parse_time,
    positions,
    make_position_row,
    table,
)


def compute_reference_pagerank(edges, iterations):
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(source for source, _ in edges)
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(ranks[node] for node in nodes if not out_degree[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target in edges:
            contributions[target] += ranks[source] / out_degree[source]
        ranks = {node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes}
    return ranks


@pytest.mark.parametrize("updates", [0, 7])
@pytest.mark.parametrize(
    "edges",
    [
        [(1, 2), (2, 3)],
        [(1, 2), (1, 2), (1, 3), (2, 1), (3, 4), (5, 1), (6, 7), (7, 6)],
    ],
)
def test_pagerank_handles_dangling_nodes_and_duplicate_edges(spark, edges, updates):
    ranks_df = pagerank(table(spark, edges, "source int, target int"), updates)
    assert_same_rows(ranks_df, list(compute_reference_pagerank(edges, updates).items()))


def test_flow_rank_links_only_unambiguous_positions_within_max_time_gap(spark):
    rng = random.Random(3)
    valid_coords = [
        (-0.015 + row / 100, 0.005 - column / 100)
        for row in range(4)
        for column in range(3)
    ]
    rows = [
        make_position_row(
            rng.choice([1, 2, 3, None]),
            parse_time("22:00") + timedelta(minutes=offset),
            lat=lat,
            lon=lon,
        )
        for offset in rng.choices(range(0, 900, 10), k=200)
        for lat, lon in [
            rng.choice([*valid_coords, (0.0, 0.0), (95.0, 1.0), (None, None)])
        ]
    ]
    rows += rows[:30]

    cells_by_key = defaultdict(set)
    for vehicle_id, _, _, lat, lon, _, timestamp in rows:
        if vehicle_id and (lat, lon) in valid_coords:
            cells_by_key[vehicle_id, timestamp].add(
                (math.floor(lat * 100), math.floor(lon * 100))
            )
    unambiguous_positions = sorted(
        (*key, *cells) for key, cells in cells_by_key.items() if len(cells) == 1
    )
    edges = [
        (a[2], b[2])
        for a, b in pairwise(unambiguous_positions)
        if a[0] == b[0] and b[1] - a[1] <= timedelta(minutes=30) and a[2] != b[2]
    ]
    expected = [
        (*cell, rank) for cell, rank in compute_reference_pagerank(edges, 20).items()
    ]
    assert_same_rows(flow_rank(positions(spark, rows)), expected)


@pytest.mark.parametrize(
    "tiles", [{}, {"tile_side": 3, "growth": 5}], ids=["wide", "narrow"]
)
def test_connected_regions_merge_across_tile_boundaries(spark, tiles):
    rng = random.Random(5)
    random_cells = {
        cell for cell in product(range(-15, 15), repeat=2) if rng.random() < 0.35
    }
    zigzag_cells = {
        (row, column) for row in range(20, 40, 2) for column in range(-30, 30)
    }
    zigzag_cells |= {(row, 29 if row % 4 == 1 else -30) for row in range(21, 39, 2)}
    cells = random_cells | zigzag_cells | {(9000, 18000), (-9000, -18000)}

    region_by_cell = {}
    for root_cell in sorted(cells):
        stack = [root_cell]
        while stack:
            row, column = cell = stack.pop()
            if cell in cells and cell not in region_by_cell:
                region_by_cell[cell] = root_cell
                stack += product(range(row - 1, row + 2), range(column - 1, column + 2))

    regions_df = with_region(
        table(spark, sorted(cells), "r int, c int"), "r", "c", **tiles
    )
    assert_same_rows(
        regions_df, [(*cell, *root_cell) for cell, root_cell in region_by_cell.items()]
    )


def test_finds_pairs_within_radius_at_pole_antimeridian_and_in_dense_cluster(spark):
    rng = random.Random(9)
    points = []
    for _ in range(120):
        dlat = rng.uniform(0, 0.02)
        dlon = rng.uniform(-0.01, 0.01)
        coords = [
            (90 - dlat / 2, dlon * 18000),
            (dlat, dlon % 360 - 180),
            (41 + dlat, dlon),
        ]
        points += [
            (rng.choice("ab"), rng.choice([0, rng.randrange(60)]), *p) for p in coords
        ]
    points += [
        *points[:10],
        (None, 1, 41.0, 0.0),
        (None, 2, 41.0, 0.0),
        ("a", None, 41.0, 0.0),
    ]

    def to_unit_vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    min_distances = defaultdict(lambda: math.inf)
    for a, b in combinations(sorted(point for point in points if None not in point), 2):
        chord = math.dist(to_unit_vector(*a[2:]), to_unit_vector(*b[2:]))
        distance_m = 2 * EARTH_RADIUS_M * math.asin(chord / 2)
        if a[0] == b[0] and a[1] != b[1] and distance_m < 400:
            min_distances[a[0], a[1], b[1]] = min(
                min_distances[a[0], a[1], b[1]], distance_m
            )

    df = table(spark, points, "line string, bus int, latitude double, longitude double")
    assert len(min_distances) > 100
    assert_same_rows(
        find_pairs_within_radius(df, ["line"], "bus", 400),
        [(*k, m) for k, m in min_distances.items()],
    )
