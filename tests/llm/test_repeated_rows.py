"""Data skew: duplicates making up half a table are spread across tasks without losing rows."""

from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, concat_ws, lit, spark_partition_id, when

from fleetlake.llm import neighbours, sharding
from fleetlake.llm.mixing import assign_cyclic_weights, plan_mix
from fleetlake.llm.token_files import read_token_files, write_token_files
from fleetlake.llm.vocabulary import resolve_tokenizer_path
from tests.llm.samples import with_conflicting_columns

ROWS, REPEATS, REPEATED_ID = 1200, 600, 500

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def docs(spark):
    """Return synthetic two-word documents in which every other row is the same duplicate."""
    doc_id = when(col("id") % 2 == 0, REPEATED_ID).otherwise(col("id"))
    text = concat_ws(" ", lit("word"), doc_id)
    columns = doc_id.alias("doc_id"), text.alias("text"), lit("web").alias("source")
    return with_conflicting_columns(spark.range(ROWS, numPartitions=8).select(*columns))


def test_mix_assigns_copies_to_duplicates_across_tasks(docs):
    plan_df = plan_mix(docs, assign_cyclic_weights(docs, [1]), 1.25, 2)
    rows = plan_df.select(
        "doc_id", "copies", spark_partition_id().alias("task")
    ).collect()
    duplicates = [row for row in rows if row.doc_id == REPEATED_ID]
    assert (len(rows), sum(row.copies for row in rows)) == (ROWS, 1500)
    assert Counter(row.copies for row in duplicates) == {1: 450, 2: 150}
    assert max(Counter(row.task for row in duplicates).values()) < REPEATS / 2


def test_sharding_spreads_duplicates_across_senders_with_exact_shard_sizes(
    docs, monkeypatch
):
    sender_offsets = []
    original_per_worker = sharding.per_worker

    def record_sender_offsets(spark, plan):
        sender_offsets.append(plan().sent_before)
        return original_per_worker(spark, plan)

    def collect_assignments(df):
        sharded_df = sharding.shuffle_into_shards(df, 5)
        return sorted(sharded_df.select("shard", "slot", "doc_id").collect())

    monkeypatch.setattr(sharding, "per_worker", record_sender_offsets)
    rows = collect_assignments(docs)
    assert (sender_offsets[0][1:] - sender_offsets[0][:-1]).max() < REPEATS / 4
    assert [row[:2] for row in rows] == [
        divmod(position, ROWS // 5) for position in range(ROWS)
    ]
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in docs.collect()
    )
    assert collect_assignments(docs.repartition(3)) == rows


def test_duplicates_span_multiple_token_files_in_order(spark, docs, tmp_path):
    write_token_files(docs, str(tmp_path), resolve_tokenizer_path(), end_id=0)
    duplicates_per_part = Counter()
    for block in pq.read_table(tmp_path / "blocks").to_pylist():
        duplicates_per_part[block["part"]] += block["doc_ids"].count(REPEATED_ID)
    assert max(duplicates_per_part.values()) < REPEATS / 2

    rows = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in rows] == sorted(row.doc_id for row in docs.collect())
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


def test_vector_index_spreads_duplicates_across_tiles(docs, monkeypatch):
    embedding = array(col("doc_id").cast("float"), lit(1).cast("float"))
    vectors_df = docs.select(
        col("doc_id").alias("vec_id"), embedding.alias("embedding")
    )
    index = neighbours.NeighbourIndex.build(vectors_df)
    original_nearest = neighbours._nearest

    def find_nearest_with_tile_limit(queries, rows, *args):
        if len(rows) > REPEATS / 4:
            raise MemoryError(f"a tile has {len(rows)} rows")
        return original_nearest(queries, rows, *args)

    monkeypatch.setattr(neighbours, "_nearest", find_nearest_with_tile_limit)
    results_df = index.search(
        vectors_df.filter("vec_id = 497"), 4, len(index.sizes), tile_rows=50
    )
    ranked_neighbours = [
        (row.vec_id, row.score) for row in sorted(results_df.collect())
    ]
    assert ranked_neighbours == [(495, 2), (499, 2), (REPEATED_ID, 3), (REPEATED_ID, 3)]
