"""SimHash fingerprints, covering masks and connected components match brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from fleetlake.llm import covering, queries
from fleetlake.llm.components import EDGE_SCHEMA, connected_components
from fleetlake.llm.covering import find_hamming_edges, covering_masks
from fleetlake.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from fleetlake.session import session_settings
from tests.helpers import get_final_plan, table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def plain_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = {
                node: low if label == high else label for node, label in roots.items()
            }
    return roots


def compute_reference_groups(fingerprints):
    pairs = combinations(fingerprints, 2)
    edges = (
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 4
    )
    return find_connected_components(fingerprints, edges)


@pytest.mark.parametrize("radius", [1, 2, 3, 4])
def test_masks_cover_every_bit_difference_within_radius(radius):
    positions = np.array(list(combinations(range(64), radius)))
    differences = np.bitwise_or.reduce(1 << positions, axis=1)
    masks = covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    assert min((mask % 2**64).bit_count() for mask in masks) >= 32
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()


def test_skewed_buckets_preserve_connectivity_with_few_edges(spark, many_partitions):
    rng = random.Random(0)
    values = {
        sum(1 << bit for bit in rng.sample(range(12), 3)) - 2**63 for _ in range(150)
    }
    for num_flips in (4, 5) * 40:
        base = rng.getrandbits(63)
        values |= {
            base,
            base ^ sum(1 << bit for bit in rng.sample(range(63), num_flips)),
        }
    fingerprints_df = table(spark, [(value,) for value in values], "fingerprint long")
    edges = (
        find_hamming_edges(fingerprints_df, radius=4, tile_size=16).distinct().collect()
    )
    assert find_connected_components(values, edges) == compute_reference_groups(
        {value: value for value in values}
    )
    assert len(edges) < 20 * len(values)


@pytest.mark.parametrize("scouts_per_tile", [1, 32])
@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_connectivity_is_independent_of_bucket_sizing_and_join_strategy(
    spark, many_partitions, monkeypatch, scouts_per_tile, broadcast_bytes
):
    rng, mask = random.Random(1), covering_masks(4)[0]
    masked_out_bits = [1 << bit for bit in range(63) if not mask >> bit & 1]
    bases = [
        sum(rng.sample(masked_out_bits, len(masked_out_bits) // 2)) for _ in range(100)
    ]
    values = {
        *bases,
        *(
            base ^ sum(rng.sample(masked_out_bits, rng.choice((4, 5))))
            for base in bases
        ),
    }
    fingerprints_df = table(spark, [(value,) for value in values], "fingerprint long")
    monkeypatch.setattr(covering, "SCOUTS_PER_TILE", scouts_per_tile)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        edges = find_hamming_edges(fingerprints_df, radius=4, tile_size=32).collect()
    assert find_connected_components(values, edges) == compute_reference_groups(
        {value: value for value in values}
    )


def test_hash_table_entries_are_shuffled_once(spark, capsys):
    fingerprints_df = spark.range(2000).select(col("id").alias("fingerprint"))
    plan = get_final_plan(
        find_hamming_edges(fingerprints_df, radius=2, tile_size=16), capsys
    )
    assert plan.count("Exchange hashpartitioning") == 1


def test_connected_components_handles_long_chain_and_star_graph(spark, many_partitions):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-1, -n) for n in range(2, 300)]
        + [(900, 900)]
    )
    roots = dict(
        connected_components(table(spark, edges * 2, EDGE_SCHEMA), 50).collect()
    )
    nodes = {node for edge in edges for node in edge}
    assert set(roots) == nodes and len(set(roots.values())) == 3
    assert find_connected_components(nodes, roots.items()) == find_connected_components(
        nodes, edges
    )


def test_edge_case_rows_are_grouped_and_deduplicated(spark):
    long_text = generate_text(40_000, 0)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} more",
        long_text.upper(),
        "twice",
        "twice",
        "other",
        "no id",
    ]
    ids = [*range(len(texts) - 4), 70, 70, 70, None]
    docs = with_conflicting_columns(documents(spark, texts, ids))
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    roots = compute_reference_groups(fingerprints)

    actual = [
        (row[0], row[1] % 2**64, row[2])
        for row in find_near_duplicate_groups(docs).collect()
    ]
    expected = [(ids[i], fingerprints[i], ids[root]) for i, root in roots.items()]
    assert sorted(actual, key=str) == sorted(expected, key=str)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    representatives = [(ids[root], texts[root]) for root in set(roots.values())]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        representatives, key=str
    )


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_near_duplicates_query_matches_brute_force(spark, medium_tables):
    docs = pq.read_table(f"{medium_tables}/documents.parquet").to_pylist()
    fingerprints = {doc["doc_id"]: plain_fingerprint(doc["text"]) for doc in docs}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in compute_reference_groups(fingerprints).items()
    ]
    assert sorted(queries.near_duplicates(spark, medium_tables).collect()) == sorted(
        expected
    )
