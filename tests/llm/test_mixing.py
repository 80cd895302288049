"""Cube sampling preserves totals and inclusion probabilities; source mixing meets its targets."""

import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from fleetlake.llm import cube, queries
from fleetlake.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tests.helpers import table
from tests.llm.samples import documents, get_executed_plan, with_conflicting_columns


@pytest.mark.parametrize(
    "sizes",
    [
        np.random.default_rng(0).lognormal(5, 1.5, 300).round(),
        np.zeros(9),
        np.array([1e7, 3, 3, 3, 3]),
        np.array([1e7, 1e7, 1e7, 1e7 - 1, 0]),
        np.array([5.0, 5, 5, 5, 2]),
        np.array([1e8, 2, 1, 1, 1, 2]),
    ],
)
def test_flight_phase_preserves_totals_and_leaves_at_most_two_fractional_units(sizes):
    for seed in range(30):
        before = np.full(len(sizes), 0.37)
        after = cube.fly(before, sizes, np.random.default_rng(seed))
        assert np.count_nonzero(after % 1) <= 2 and 0 <= after.min() <= after.max() <= 1
        assert after.sum() == pytest.approx(before.sum())
        assert after @ sizes == pytest.approx(before @ sizes)
        assert not (cube.land(after, sizes) % 1).any()


def test_flight_phase_preserves_inclusion_probabilities():
    probabilities = np.linspace(0.1, 0.9, 12)
    sizes = np.arange(12.0) ** 2 % 17
    samples = [
        cube.fly(probabilities, sizes, np.random.default_rng(seed))
        for seed in range(2000)
    ]
    assert np.mean(samples, axis=0) == pytest.approx(probabilities, abs=0.04)


def test_targets_are_capped_and_excess_is_redistributed(spark):
    # Weights 5, 2, 1, 5 split a 165-word budget: "Z" is capped at 20, "a" at 0 and null at 40.
    sources = ["Z", "a", "a", "é", None]
    texts = ["w " * 10, None, " ", "w\x0b" * 80, "w w " * 20]
    docs = with_conflicting_columns(documents(spark, texts, sources=sources))
    rows = (
        plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)), 1.5, 2)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.size, row.source_size, row.target, row.copies) for row in rows] == [
        (10, 10, 20, 2),
        (0, 0, 0, 0),
        (0, 0, 0, 0),
        (80, 80, 105, 1),
        (20, 20, 40, 2),
    ]


def test_skewed_source_is_balanced_deterministically_over_multiple_levels(
    spark, many_partitions
):
    rng = random.Random(0)
    texts = ["w " * int(rng.lognormvariate(4, 1)) for _ in range(900)] + [
        "same row"
    ] * 100
    ids = [*range(900), *[None] * 100]
    sources = ["cold"] * 200 + ["hot"] * 800
    docs = documents(spark, texts, ids, sources)
    weights_df = table(spark, [("hot", 3), ("cold", 1)], "source string, weight int")
    rows = plan_mix(docs, weights_df, 0.9, 2, cell_size=24).collect()
    assert len(rows) == 1000 and {row.copies for row in rows} == {0, 1, 2}
    for source in ("hot", "cold"):
        source_rows = [row for row in rows if row.source == source]
        sampling_rate = source_rows[0].target / source_rows[0].source_size
        target_error = (
            sum(row.size * row.copies for row in source_rows) - source_rows[0].target
        )
        assert abs(target_error) <= max(row.size for row in source_rows) / 2
        assert sum(row.copies for row in source_rows) == pytest.approx(
            sampling_rate * len(source_rows), abs=2
        )
    rerun_rows = plan_mix(
        docs.repartition(3), weights_df, 0.9, 2, cell_size=24
    ).collect()
    assert Counter(rerun_rows) == Counter(rows)


def test_mix_upsamples_rows_unchanged_and_drops_unlisted_sources(spark):
    docs = with_conflicting_columns(
        documents(spark, ["a b", "c d"], sources=["in", "out"])
    )
    mixed_df = mix_sources(
        docs, table(spark, [("in", 1)], "source string, weight int"), 1.0, 2
    )
    assert mixed_df.dtypes == docs.dtypes
    assert mixed_df.collect() == 2 * docs.filter("source = 'in'").collect()


def test_row_payload_is_pruned_when_text_is_not_selected(spark, small_tables):
    assert "AS row#" not in get_executed_plan(queries.source_mix(spark, small_tables))


def test_source_mix_query_matches_sql_targets_and_samples_within_tolerance(
    spark, medium_tables
):
    connection = duckdb.connect()
    duckdb_source = f"'{medium_tables}/documents.parquet'"
    expected = connection.sql(
        queries.SOURCE_TARGETS_SQL.replace("documents", duckdb_source)
    ).fetchall()
    rows = sorted(queries.source_mix(spark, medium_tables).collect())
    assert np.array([row[:4] for row in rows]) == pytest.approx(
        np.array(sorted(expected))
    )
    sampled_words = Counter()
    for row in rows:
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[row.source, row.target] += row.taken
    assert all(
        words == pytest.approx(target, rel=0.02)
        for (_, target), words in sampled_words.items()
    )
