"""Sharding produces exact shard sizes, preserves every row and shuffles uniformly."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from fleetlake.llm import queries
from fleetlake.llm.sharding import (
    Exchange,
    sample_multivariate_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.samples import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def test_samples_match_hypergeometric_moments_for_small_and_large_populations():
    rng = np.random.default_rng(0)
    for scale in (1, 10**11):
        counts, sample_size = np.array([3, 0, 7, 10]) * scale, 8 * scale
        draws = np.array(
            [
                sample_multivariate_hypergeometric(counts, sample_size, rng)
                for _ in range(3000)
            ]
        )
        proportions = counts / counts.sum()
        variance = (
            sample_size
            * proportions
            * (1 - proportions)
            * (counts.sum() - sample_size)
            / (counts.sum() - 1)
        )
        assert (draws.sum(axis=1) == sample_size).all()
        assert draws.mean(axis=0) == pytest.approx(sample_size * proportions, rel=0.04)
        assert draws.var(axis=0) == pytest.approx(variance, rel=0.1)


def test_separately_sampled_matrix_rows_match_marginal_totals():
    sender_counts = np.array([5000, 0, 3, 70, 1, 999, 12])
    exchange = Exchange.plan(sender_counts, shards=3, seed=4)
    matrix = np.array(
        [exchange.counts_from(sender) for sender in range(len(sender_counts))]
    )
    assert matrix.sum(axis=1).tolist() == sender_counts.tolist()
    assert matrix.sum(axis=0).tolist() == exchange.capacities.tolist()


def test_all_permutations_of_four_rows_are_equally_likely():
    permutation_counts = Counter()
    for seed in range(4800):
        exchange = Exchange.plan(np.array([2, 1, 1]), shards=2, seed=seed)
        routes = [
            tuple(r.values())
            for s in range(3)
            for r in exchange.routes_from(s).to_pylist()
        ]
        permutation_counts[tuple(sorted(range(4), key=routes.__getitem__))] += 1
    # Chi-squared test: with 23 degrees of freedom, the critical value at p = 0.001 is about 50.
    assert (
        len(permutation_counts) == 24
        and sum((observed - 200) ** 2 / 200 for observed in permutation_counts.values())
        < 50
    )


@pytest.mark.parametrize("count, shards", [(0, 3), (2, 5), (1003, 4)])
def test_every_row_is_assigned_exactly_one_slot(spark, many_partitions, count, shards):
    texts = [EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)] for i in range(count)]
    ids = [i if i % 3 else None for i in range(count)]
    docs = with_conflicting_columns(documents(spark, texts, ids))

    def collect_assignments(df, seed=0):
        sharded_df = shuffle_into_shards(df, shards, seed)
        return sorted(
            sharded_df.select("shard", "slot", "doc_id", "text", "lot").collect()
        )

    rows = collect_assignments(docs)
    assert [row[:2] for row in rows] == sorted(
        (n % shards, n // shards) for n in range(count)
    )
    assert Counter(row[2:4] for row in rows) == Counter(zip(ids, texts, strict=True))
    assert all(row.lot == {"kept": 1} for row in rows)
    if count > 100:
        assert (
            collect_assignments(docs.repartition(5))
            == rows
            != collect_assignments(docs, seed=1)
        )


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(documents(spark, ["text"] * 90), str(tmp_path / "out"), shards=3)
    slots_per_file = [
        pq.read_table(path)["slot"].to_pylist()
        for path in tmp_path.glob("out/*/*.parquet")
    ]
    assert all(slots == sorted(slots) for slots in slots_per_file)
    assert Counter(slot for slots in slots_per_file for slot in slots) == dict.fromkeys(
        range(30), 3
    )


def test_document_shards_query_preserves_every_document(spark, small_tables):
    docs = pq.read_table(f"{small_tables}/documents.parquet").to_pylist()
    rows = queries.document_shards(spark, small_tables).collect()
    texts = {doc["doc_id"]: doc["text"].encode() for doc in docs}
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert Counter(row.shard for row in rows) == Counter(
        n % 40 for n in range(len(docs))
    )
