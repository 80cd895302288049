"""Approximate nearest neighbour search by Euclidean distance over learned partitions.

Each vector is assigned to its most probable partition according to the router. A query probes its
top-ranked partitions, and their vectors are reranked by exact distance. Both sides are shuffled
into bounded tiles, so neither a skewed partition nor a large query set has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from fleetlake.llm.routing import ROWS_PER_BLOCK, Router
from fleetlake.llm.rows import materialize_with_salt
from fleetlake.operators.dedup import deduplicate_by_max
from fleetlake.workspace import materialize

SAMPLES_PER_PARTITION = 32
MATCH_SCHEMA = "query_id long, vec_id long, part long, score double"


@dataclass(frozen=True)
class NeighbourIndex:
    """A router and the indexed vectors (``vec_id``, ``embedding``, ``part`` and ``salt``)."""

    rows: DataFrame
    router: Router
    sizes: list[int]

    @classmethod
    def build(cls, vectors: DataFrame, sample_size: int = 8192) -> NeighbourIndex:
        """Index all valid rows, training the router on at most ``sample_size`` of them.

        A row is dropped if its id is null, or if its vector is null, all zeros, not of the most
        common length, or has a null or non-finite component. Duplicate rows are all indexed.
        """
        valid_df = _filter_valid_vectors(vectors)
        length_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
        dimensions, count = length_counts.orderBy(desc("count"), "length").first() or (
            1,
            0,
        )
        valid_df = valid_df.filter(F.size("embedding") == dimensions)
        sample = _to_matrix(
            _deterministic_sample(valid_df, sample_size, seed=0)["embedding"],
            dimensions,
        )
        num_partitions = max(
            1, min(isqrt(count) // 2, len(sample) // SAMPLES_PER_PARTITION)
        )
        router = Router.fit(sample, num_partitions)

        def assign_partition(embeddings: pa.Array) -> pa.Array:
            return pa.array(router.home(_to_matrix(embeddings, dimensions)))

        rows = valid_df.withColumn(
            "part", arrow_udf(assign_partition, "long")("embedding")
        )
        rows = materialize_with_salt(rows, "neighbour_index")
        sizes = dict(rows.groupBy("part").count().collect())
        return cls(rows, router, [sizes.get(part, 0) for part in range(num_partitions)])

    def probes_for(
        self, target_recall: float, k: int, num_queries: int = 256
    ) -> tuple[int, float]:
        """Return the minimum probe count that reaches ``target_recall``, and the measured recall.

        Recall is measured against a brute-force scan, using ``num_queries`` sampled rows as queries.
        """
        sample, dimensions = _deterministic_sample(self.rows, num_queries, seed=1), len(
            self.router.weights
        )
        sample = sample.take(
            np.unique(sample["vec_id"].to_numpy(), return_index=True)[1]
        )

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _nearest(sample, pa.table(batch), k, dimensions).to_batches()

        ground_truth = _top_k_matches(
            self.rows.mapInArrow(brute_force_search, MATCH_SCHEMA), k
        ).toArrow()
        if not len(ground_truth):
            return 1, 1.0
        partition_ranks = np.argsort(
            self.router.ranking(_to_matrix(sample["embedding"], dimensions))
        )
        query_indices = np.searchsorted(
            sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        required_probes = (
            np.sort(partition_ranks[query_indices, ground_truth["part"].to_numpy()]) + 1
        )
        probes = int(required_probes[ceil(target_recall * len(required_probes)) - 1])
        return probes, float(np.mean(required_probes <= probes))

    def search(
        self, queries: DataFrame, k: int, probes: int, tile_rows: int = 8192
    ) -> DataFrame:
        """Return the top ``k`` matches per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``score`` is the exact distance, with ties broken by the smaller id. Rows with the query's
        own id are excluded. Queries are deduplicated by id, and invalid queries return no rows.
        """
        router = self.router
        dimensions = len(self.router.weights)

        def route(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                list(router.ranking(_to_matrix(embeddings, dimensions))[:, :probes])
            )

        def rerank(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
            return _nearest(query_block, index_block, k, dimensions)

        valid_queries = deduplicate_by_max(
            _filter_valid_vectors(queries).filter(F.size("embedding") == dimensions),
            ["vec_id"],
        )
        routed_df = valid_queries.withColumn(
            "part", arrow_udf(route, "array<long>")("embedding")
        )
        probes_df = materialize(routed_df, "queries").withColumn(
            "part", explode("part")
        )
        query_counts = dict(probes_df.groupBy("part").count().collect())

        # Split each partition's vectors and queries into blocks of at most twice the mean partition
        # size. Within a partition, every query block is paired with every index block.
        block_size = min(tile_rows, 2 * sum(self.sizes) // len(self.sizes) + 1)
        num_index_blocks = _block_count(self.sizes, block_size)
        num_query_blocks = _block_count(
            [query_counts.get(part, 0) for part in range(len(self.sizes))], block_size
        )
        query_df = probes_df.withColumn(
            "across", _assign_block(num_query_blocks, "vec_id")
        ).withColumn("down", _explode_blocks(num_index_blocks))
        index_df = self.rows.withColumn(
            "down", _assign_block(num_index_blocks, "salt")
        ).withColumn("across", _explode_blocks(num_query_blocks))
        tile_keys = ("part", "across", "down")
        tiles = query_df.groupBy(*tile_keys).cogroup(index_df.groupBy(*tile_keys))
        return _top_k_matches(tiles.applyInArrow(rerank, MATCH_SCHEMA), k).drop("part")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_non_zero = exists("embedding", lambda value: value != 0)
    vec_id = col("vec_id").cast("long")
    return vectors.filter(vec_id.isNotNull() & is_finite & is_non_zero).select(
        vec_id, "embedding"
    )


def _deterministic_sample(rows: DataFrame, size: int, seed: int) -> pa.Table:
    """Sample up to ``size`` rows deterministically, regardless of the input partitioning."""
    return (
        rows.orderBy(xxhash64("vec_id", "embedding", lit(seed))).limit(size).toArrow()
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return pc.list_flatten(embeddings).to_numpy().astype(float).reshape(-1, dimensions)


def _block_count(counts: list[int], block_size: int) -> Column:
    return lit([max(1, ceil(count / block_size)) for count in counts])[
        col("part")
    ].cast("long")


def _assign_block(num_blocks: Column, key_col: str) -> Column:
    return pmod(xxhash64(key_col), num_blocks)


def _explode_blocks(num_blocks: Column) -> Column:
    return explode(sequence(lit(0), num_blocks - 1))


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked_df = matches.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "part"
    )
    return ranked_df.filter(col("rank") <= k)


def _nearest(queries: pa.Table, rows: pa.Table, k: int, dimensions: int) -> pa.Table:
    """Return the exact ``k`` nearest neighbours in ``rows`` for each query.

    A matrix product selects the candidates, with a tolerance for rounding error. Exact distances
    are then computed only for those candidates.
    """
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = rows["vec_id"].to_numpy()
    query_vectors, index_vectors = (
        _to_matrix(table["embedding"], dimensions) for table in (queries, rows)
    )
    squared_norms = np.square(index_vectors).sum(axis=1)
    match_indices = np.full((len(query_vectors), k), -1)
    scores = np.zeros((len(query_vectors), k))
    for start in range(0, len(query_vectors) if len(vec_ids) else 0, ROWS_PER_BLOCK):
        block = slice(start, start + ROWS_PER_BLOCK)
        partial_distances = squared_norms - 2 * query_vectors[block] @ index_vectors.T
        not_self = query_ids[block, None] != vec_ids
        partial_distances[~not_self] = np.inf
        kth = min(k, len(vec_ids)) - 1
        tolerance = 1e-10 * (
            squared_norms.max()
            + np.square(query_vectors[block]).sum(axis=1, keepdims=True)
        )
        is_candidate = not_self & (
            partial_distances
            <= np.partition(partial_distances, kth)[:, [kth]] + tolerance
        )
        for query_index, candidates in enumerate(
            map(np.flatnonzero, is_candidate), start
        ):
            distances = np.sqrt(
                np.square(index_vectors[candidates] - query_vectors[query_index]).sum(
                    axis=1
                )
            )
            top_k = np.lexsort((vec_ids[candidates], distances))[:k]
            match_indices[query_index, : len(top_k)] = candidates[top_k]
            scores[query_index, : len(top_k)] = distances[top_k]
    has_match = match_indices >= 0
    return pa.table(
        {
            "query_id": query_ids.repeat(has_match.sum(axis=1)),
            "vec_id": vec_ids[match_indices[has_match]],
            "part": rows["part"].to_numpy()[match_indices[has_match]],
            "score": scores[has_match],
        }
    )
