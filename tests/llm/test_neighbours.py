"""Nearest-neighbour search is exact within the probed partitions and meets its recall target."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from fleetlake.llm import queries
from fleetlake.llm.neighbours import NeighbourIndex
from fleetlake.llm.routing import partition_graph, build_knn_graph
from tests.helpers import table
from tests.llm.samples import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(rows, query_rows, k):
    for query_id, query in query_rows:
        ranked = sorted(
            (math.dist(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


def compute_recall(results, ground_truth):
    expected_pairs = {(row[0], row[2]) for row in ground_truth}
    return len(expected_pairs & {(row[0], row[2]) for row in results}) / len(
        expected_pairs
    )


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(25, 16)) * 3
    return centres[rng.integers(25, size=count)] + rng.normal(size=(count, 16))


def test_graph_partitioning_is_balanced_and_colocates_neighbours():
    points = generate_clustered_vectors(2000)
    graph = build_knn_graph(points)
    partition_ids = partition_graph(points, graph, 10, np.random.default_rng(0))
    assert np.bincount(partition_ids) == pytest.approx([200] * 10, abs=20)
    assert np.mean(partition_ids[graph] == partition_ids[:, None]) > 0.8


def test_clustered_vectors_need_few_probes(spark):
    rows = list(enumerate(generate_clustered_vectors(4000).tolist()))
    vectors_df = table(spark, rows, VECTOR_SCHEMA)
    index = NeighbourIndex.build(vectors_df, sample_size=1500)
    num_probes, estimated_recall = index.probes_for(0.95, k=10)
    results = index.search(
        vectors_df.filter("vec_id % 50 = 0"), 10, num_probes
    ).collect()
    assert (
        sum(index.sizes) == 4000
        and num_probes <= len(index.sizes) // 6
        and estimated_recall >= 0.95
    )
    assert compute_recall(results, brute_force_knn(rows, rows[::50], 10)) >= 0.9


def test_probing_all_partitions_is_exact_with_ties_small_tiles_and_invalid_rows(
    spark, many_partitions
):
    distant_vectors = 1e8 + np.random.default_rng(1).integers(8, size=(200, 3))
    rows = list(enumerate([*distant_vectors.tolist(), *[[1.0, 2.0, 3.0]] * 100]))
    rows.append(rows[0])
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1, None, 1],
        [1, math.nan, 1],
        [-math.inf] * 3,
        [1],
    ]
    invalid_rows = [*enumerate(invalid_vectors, 1000), (None, [1.0, 2.0, 3.0])]
    vectors_df = with_conflicting_columns(
        table(spark, rows + invalid_rows, VECTOR_SCHEMA)
    )
    index = NeighbourIndex.build(vectors_df)
    results = sorted(
        index.search(vectors_df, 5, len(index.sizes), tile_rows=60).collect()
    )
    assert np.array(results) == pytest.approx(
        np.array(list(brute_force_knn(rows, rows[:-1], 5)))
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_rows_than_neighbours(spark, count):
    rows = [(n, [1.0, float(n * n)]) for n in range(count)]
    vectors_df = table(spark, rows, VECTOR_SCHEMA)
    index = NeighbourIndex.build(vectors_df)
    results_df = index.search(vectors_df, 10, index.probes_for(0.97, 10)[0])
    assert sorted(results_df.collect()) == list(brute_force_knn(rows, rows, 10))


def test_nearest_embeddings_query_meets_recall_target(spark, medium_tables):
    embeddings = pq.read_table(f"{medium_tables}/embeddings.parquet").to_pylist()
    rows = [(row["vec_id"], row["embedding"]) for row in embeddings]
    ground_truth = list(
        brute_force_knn(rows, [row for row in rows if row[0] % 100 == 0], 10)
    )
    results = queries.nearest_embeddings(spark, medium_tables).collect()
    assert (
        len(results) == len(ground_truth)
        and compute_recall(results, ground_truth) >= 0.9
    )
