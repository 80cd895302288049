"""Find edges between 64-bit fingerprints within a Hamming radius using covering LSH (Pagh, 2016).

Each bit position is assigned a vector of radius + 1 bits. Every non-zero vector v defines a hash
table whose mask selects the positions whose vector has an odd dot product with v. The vectors of up
to ``radius`` differing positions cannot span the space, so some v is orthogonal to all of them and
its table masks out every difference. There are no false negatives, and each mask still retains
about 32 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fleetlake.llm.batches import find_run_offsets
from fleetlake.llm.components import EDGE_SCHEMA, union_pairs
from fleetlake.workspace import materialize

FINGERPRINT_BITS = 64
SCOUTS_PER_TILE = 8


def covering_masks(radius: int) -> list[int]:
    """Return signed 64-bit masks such that any ``radius`` bits are all cleared by at least one."""
    if not 0 <= radius <= 8:
        raise ValueError(
            "the radius must be 0 to 8, since each bit of it doubles the tables"
        )
    vectors = np.arange(1, 2 << radius)
    position_vectors = np.resize(
        np.random.default_rng(0).permutation(vectors), FINGERPRINT_BITS
    )
    mask_bits = np.bitwise_count(vectors[:, None] & position_vectors) & 1
    return np.packbits(mask_bits, axis=1).view(np.int64).ravel().tolist()


def find_hamming_edges(
    fingerprints_df: DataFrame, radius: int, tile_size: int = 256
) -> DataFrame:
    """Return edges that form the same connected components as all pairs within ``radius`` bits.

    The ``fingerprint`` column must be unique. Each bucket is salted into shards of about
    ``tile_size`` rows and each pair of shards forms a tile, which spreads the all-pairs comparison
    of a skewed bucket across tasks. Tasks emit spanning forests instead of every matching pair.
    """
    fingerprint = col("fingerprint")
    shard = pmod(xxhash64(fingerprint), "shares")
    other_shard = col("partner")
    tile = xxhash64("key", least(shard, other_shard), greatest(shard, other_shard))
    return (
        _build_hash_table_entries(fingerprints_df, radius)
        .join(_find_skewed_buckets(fingerprints_df, radius, tile_size), "key", "left")
        .fillna({"shares": 1})
        .withColumn("partner", explode(sequence(lit(0), col("shares") - 1)))
        .select(tile.alias("tile"), fingerprint)
        .repartition("tile")
        .sortWithinPartitions("tile", fingerprint)
        .mapInArrow(partial(_find_edges_in_tiles, radius=radius), EDGE_SCHEMA)
    )


def _build_hash_table_entries(fingerprints_df: DataFrame, radius: int) -> DataFrame:
    """Return one row per ``fingerprint`` and hash table, with its bucket ``key``."""
    masks = array(*(lit(mask).cast("long") for mask in covering_masks(radius)))
    bucket_key = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias(
        "key"
    )
    return fingerprints_df.withColumn("mask", explode(masks)).select(
        "fingerprint", bucket_key
    )


def _find_skewed_buckets(
    fingerprints_df: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return the ``key`` and shard count (``shares``) of each bucket that needs multiple shards.

    Bucket sizes are estimated from a few sampled rows per tile to avoid shuffling all entries just
    to count them. The estimates only affect load balancing: all pairs in a bucket are compared
    regardless of shard count. The result is materialized so that Spark can choose between a
    broadcast join and a shuffle join based on its actual size.
    """
    sampling_factor = max(1, tile_size // SCOUTS_PER_TILE)
    sample_df = fingerprints_df.filter(
        xxhash64(lit("scout"), "fingerprint") % sampling_factor == 0
    )
    num_shards = ceil(F.count("*") * sampling_factor / tile_size).alias("shares")
    shard_counts_df = (
        _build_hash_table_entries(sample_df, radius).groupBy("key").agg(num_shards)
    )
    return materialize(shard_counts_df.filter(col("shares") > 1), "crowded_buckets")


def _find_edges_in_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges for each batch, carrying over its last tile in case it continues in the next."""
    tiles = values = np.empty(0, np.int64)
    for batch in batches:
        tiles = np.concatenate((tiles, batch["tile"].to_numpy()))
        values = np.concatenate((values, batch["fingerprint"].to_numpy()))
        yield _spanning_forest(tiles, values, radius)
        in_last_tile = tiles == tiles[-1]
        tiles = tiles[in_last_tile]
        values = values[in_last_tile]


def _spanning_forest(
    tiles: np.ndarray, values: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Build a spanning forest of matches by comparing each tile's rows at increasing offsets."""
    sizes = np.diff(find_run_offsets(tiles))
    values = values[(sizes > 1).repeat(sizes)]
    sizes = sizes[sizes > 1]
    nodes, node_idx = np.unique(values, return_inverse=True)
    roots = np.arange(len(nodes))
    rows = np.arange(len(values))
    tile_ends = np.cumsum(sizes).repeat(sizes)
    bits = values.view(np.uint64)
    for offset in count(1):
        rows = rows[rows + offset < tile_ends[rows]]
        if not len(rows):
            break
        matched_rows = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= radius
        ]
        union_pairs(roots, node_idx[matched_rows], node_idx[matched_rows + offset])
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "other": nodes[roots[has_parent]]}
    )
