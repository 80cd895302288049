"""Compute connected components by randomized graph contraction.

Each iteration partitions the edges by node and runs union-find within each task. The resulting
local components form a contracted graph that is smaller by a constant factor in expectation, so
even a long chain converges in O(log n) iterations. Correctness does not require a node's edges to
be colocated, so adaptive query execution can split a high-degree node across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    struct,
)

from fleetlake.workspace import materialize

EDGE_SCHEMA = "node long, other long"


def connected_components(
    edges_df: DataFrame, links_at_once: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` in the edge list to ``root``, the representative node of its component.

    ``edges_df`` must have non-null ``node`` and ``other`` columns. Each task holds about
    ``links_at_once`` edges in memory, regardless of partition size.
    """
    root_mappings = []
    while not root_mappings or not edges_df.isEmpty():
        bidirectional_edges = array(
            struct("node", "other"),
            struct(col("other").alias("node"), col("node").alias("other")),
        )
        merge_partition = partial(
            _merge_locally, seed=len(root_mappings), links_at_once=links_at_once
        )
        # Sort so that task retries are deterministic. A node belongs to one local component per
        # batch it appears in, and those components are connected in the next iteration.
        components_df = materialize(
            edges_df.select(inline(bidirectional_edges))
            .hint("rebalance", "node")
            .sortWithinPartitions("node", "other")
            .mapInArrow(merge_partition, EDGE_SCHEMA)
            .groupBy("node")
            .agg(F.min("other").alias("root"), collect_set("other").alias("groups")),
            "contraction",
        )
        root_mappings.append(components_df.select("node", "root"))
        edges_df = components_df.select(
            col("root").alias("node"), explode("groups").alias("other")
        )
        edges_df = edges_df.filter(col("node") != col("other"))

    roots_df = root_mappings.pop()
    for mapping_df in reversed(root_mappings):
        final_roots_df = roots_df.select(
            col("node").alias("root"), col("root").alias("final")
        )
        roots_df = mapping_df.join(final_roots_df, "root", "left")
        roots_df = roots_df.select("node", coalesce("final", "root").alias("root"))
    return roots_df


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run vectorized union-find on the pairs, updating ``roots`` in place to each set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _merge_locally(
    batches: Iterator[pa.RecordBatch], seed: int, links_at_once: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the member of its batch-local component with the smallest priority value."""
    for edges in _rebatch(batches, links_at_once):
        endpoints = np.stack([column.to_numpy() for column in edges.columns])
        nodes, node_idx = np.unique(endpoints, return_inverse=True)
        order = np.argsort(_random_priorities(nodes, seed))
        roots = np.arange(len(nodes))
        union_pairs(roots, *np.argsort(order)[node_idx.reshape(2, -1)])
        yield pa.record_batch({"node": nodes[order], "other": nodes[order[roots]]})


def _random_priorities(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Hash nodes to distinct pseudorandom priorities.

    Priorities are consistent across tasks, so tasks tend to pick the same root.
    """
    priorities = nodes.view(np.uint64)
    for offset, factor in np.random.default_rng(seed).integers(
        2**64, size=(2, 2), dtype=np.uint64
    ):
        priorities = (priorities + offset) * (factor | 1)
        priorities ^= priorities >> 32
    return priorities


def _rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        table = pa.Table.from_batches([*buffer, batch])
        while len(table) >= batch_size:
            yield table[:batch_size]
            table = table[batch_size:]
        buffer = table.to_batches() if len(table) else []
    if buffer:
        yield pa.Table.from_batches(buffer)
