"""Uniform random shuffle into exactly sized shards using a hypergeometric communication matrix.

Rows move from sender blocks to receiver blocks, each a contiguous slot range in one shard. Under a
uniform permutation, the sender-to-receiver row counts follow a multivariate hypergeometric
distribution (Gustedt, 2008). Sampling that matrix, permuting within senders, exchanging rows, and
permuting within receivers makes every ordering equally likely without a global sort.

There are about sqrt(rows) / 2 blocks of each kind, so no task sorts a whole shard, and only that
many counts are collected: 500,000 for a trillion rows. Each sender derives its row of the matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, row_number
from pyspark.sql.types import StructType

from fleetlake.llm.batches import lengths_to_offsets, per_worker, find_run_offsets
from fleetlake.llm.rows import number_duplicates, pack_rows, row_hash, unpack_rows


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, a consecutive 0-based position within the shard.

    If the rows do not divide evenly, the first shards get one extra row; with fewer rows than
    shards, the last shards are empty. Nulls and duplicates are treated like any other row. Senders
    are assigned by content hash, so the result depends only on the rows and ``seed``, not on
    partitioning or task retries.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    packed_df, sender_counts = _assign_senders(rows)
    exchange = per_worker(
        rows.sparkSession, partial(Exchange.plan, sender_counts, shards, seed)
    )

    routed_schema = StructType([packed_df.schema["row"]])
    routed_schema.add("shard", "integer").add("first_slot", "long").add("lot", "long")
    rank_in_receiver = row_number().over(
        Window.partitionBy("shard", "first_slot").orderBy("lot")
    )
    sharded_df = (
        packed_df.repartition("sender")
        .sortWithinPartitions("sender", "hash")
        .mapInArrow(partial(_route_batches, exchange=exchange), routed_schema)
        .withColumn("slot", col("first_slot") + rank_in_receiver - 1)
    )
    return unpack_rows(sharded_df, "shard", "slot")


def write_shards(rows: DataFrame, path: str, shards: int, seed: int = 0) -> None:
    """Write shuffled rows as Parquet, partitioned by ``shard``, each file sorted by ``slot``."""
    sharded_df = shuffle_into_shards(rows, shards, seed).sortWithinPartitions(
        "shard", "slot"
    )
    sharded_df.write.partitionBy("shard").parquet(path)


@dataclass(frozen=True)
class Exchange:
    """Marginal totals of the communication matrix, from which any of its rows can be derived."""

    sent_before: np.ndarray
    capacities: np.ndarray
    shards: np.ndarray
    first_slots: np.ndarray
    seed: int

    @classmethod
    def plan(cls, sender_counts: np.ndarray, shards: int, seed: int) -> Exchange:
        total_rows = sender_counts.sum()
        receivers_per_shard = -(-len(sender_counts) // shards)
        shard_sizes = total_rows // shards + (np.arange(shards) < total_rows % shards)
        bounds = (
            shard_sizes[:, None]
            * np.arange(receivers_per_shard + 1)
            // receivers_per_shard
        )
        shard_ids = np.arange(shards, dtype=np.int32).repeat(receivers_per_shard)
        return cls(
            lengths_to_offsets(sender_counts),
            np.diff(bounds).ravel(),
            shard_ids,
            bounds[:, :-1].ravel(),
            seed,
        )

    def counts_from(self, sender: int) -> np.ndarray:
        """Return the number of rows ``sender`` sends to each receiver.

        Repeatedly bisects the sender range, sampling the left half's slots from those of the whole
        range. Each draw is seeded by its range, so all senders in that range get the same sample.
        """
        low = 0
        high = len(self.sent_before) - 1
        slot_counts = self.capacities
        while high - low > 1:
            mid = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = sample_multivariate_hypergeometric(
                slot_counts, self.sent_before[mid] - self.sent_before[low], rng
            )
            if sender < mid:
                high, slot_counts = mid, left_counts
            else:
                low, slot_counts = mid, slot_counts - left_counts
        return slot_counts

    def routes_from(self, sender: int) -> pa.RecordBatch:
        """Return a receiver and a random sort key (``lot``) for each row of ``sender``."""
        rng = np.random.default_rng([self.seed, sender, sender + 1])
        receivers = np.arange(len(self.capacities)).repeat(self.counts_from(sender))
        rng.shuffle(receivers)
        sort_keys = rng.integers(2**63, size=len(receivers))
        columns = [self.shards[receivers], self.first_slots[receivers], sort_keys]
        return pa.record_batch(columns, ["shard", "first_slot", "lot"])


def sample_multivariate_hypergeometric(
    counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw an exact multivariate hypergeometric sample without NumPy's limit of a billion items.

    A Bernoulli trial per item gives a uniform subset of roughly the target size. If it is too
    large, sampling continues within it; otherwise it is accepted and sampling continues on the rest.
    """
    sample = np.zeros_like(counts)
    while sample_size:
        subset = rng.binomial(counts, sample_size / counts.sum())
        if subset.sum() > sample_size:
            counts = subset
        else:
            sample = sample + subset
            counts = counts - subset
            sample_size = sample_size - subset.sum()
    return sample


def _assign_senders(rows: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Return the packed rows with a ``sender`` column, and the row count per sender.

    Hashing assigns all duplicates of a row to one sender. To limit skew, rows of senders with over
    twice the mean count are redistributed round-robin, capping each at about three times the mean.
    """
    num_senders = max(1, isqrt(rows.count()) // 2)
    packed_df = pack_rows(rows, hash=row_hash(rows)).withColumn(
        "sender", pmod("hash", lit(num_senders))
    )
    counts_table = packed_df.groupBy("sender").count().toArrow()
    sender_counts = np.zeros(num_senders, np.int64)
    sender_counts[counts_table["sender"].to_numpy()] = counts_table["count"].to_numpy()
    skewed_mask = sender_counts > 2 * sender_counts.mean()
    if not skewed_mask.any():
        return packed_df, sender_counts

    is_skewed = col("sender").isin(np.flatnonzero(skewed_mask).tolist())
    rebalanced_df = number_duplicates(packed_df.filter(is_skewed), "hash")
    rebalanced_df = rebalanced_df.withColumn(
        "sender", (col("number") - 1) % num_senders
    ).drop("number")
    rows_per_sender, remainder = divmod(sender_counts[skewed_mask].sum(), num_senders)
    sender_counts = (
        np.where(skewed_mask, 0, sender_counts)
        + rows_per_sender
        + (np.arange(num_senders) < remainder)
    )
    return packed_df.filter(~is_skewed).unionByName(rebalanced_df), sender_counts


def _route_batches(
    batches: Iterator[pa.RecordBatch], exchange: Callable[[], Exchange]
) -> Iterator[pa.RecordBatch]:
    sender = routes = None
    for batch in batches:
        senders = batch["sender"].to_numpy()
        for start, end in pairwise(find_run_offsets(senders).tolist()):
            if senders[start] != sender:
                sender = int(senders[start])
                routes = exchange().routes_from(sender)
            yield routes[: end - start].add_column(0, "row", batch["row"][start:end])
            routes = routes[end - start :]
