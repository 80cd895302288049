"""Store a corpus as an ordered stream of token ids in independently decodable compressed blocks.

The output is two Parquet tables, so Spark's commit protocol handles task failures on any storage:

``blocks``  One row per block of whole documents: its ``part`` (one file each), its token ``offset``
            in the part, its document ids and lengths, and the ``code`` from ``range_coder``.
``parts``   Each part's start offset in the stream. Written last to mark the output as complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from fleetlake.llm.batches import lengths_to_offsets, per_worker, slices, encode_utf8
from fleetlake.llm.range_coder import CorruptBlockError, decode_block, encode_block
from fleetlake.llm.vocabulary import TextEncoder

BLOCK_SCHEMA = "part int, offset long, n_ids long, doc_ids array<long>, lengths array<long>, code binary"
PART_SCHEMA = "part int, start long"
# Blocks are already compressed, and a reader holds one row group in memory at a time.
BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | Path,
    end_id: int,
    block_ids: int = 2_000_000,
) -> None:
    """Tokenize documents and write them in ``doc_id`` order to the new directory ``path``.

    Each document is terminated by ``end_id``, so null or empty text produces only ``end_id``.
    Duplicate rows are preserved. Ties on ``doc_id`` are broken by text hash, and null ids sort
    last. Other columns are ignored. A block is flushed soon after it reaches ``block_ids`` tokens,
    always at a document boundary, however long the document is.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = per_worker(spark, lambda: TextEncoder(tokenizer_json))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for doc_ids, lengths, token_ids in _encode_blocks(
            batches, get_encoder(), end_id, block_ids
        ):
            yield pa.record_batch(
                {
                    "part": pa.array([partition_id], pa.int32()),
                    "offset": [offset],
                    "n_ids": [len(token_ids)],
                    "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                    "lengths": [lengths],
                    "code": [
                        encode_block(token_ids, max(get_encoder().id_count, end_id + 1))
                    ],
                }
            )
            offset += len(token_ids)

    sort_keys = (col("doc_id").asc_nulls_last(), xxhash64("text"))
    (
        docs.select(col("doc_id").cast("long"), encode_utf8("text").alias("text"))
        # Salt with the source partition id so ranges can split duplicates, regardless of read order.
        .withColumn("origin", spark_partition_id())
        .repartitionByRange(*sort_keys, "origin")
        .drop("origin")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_partition, BLOCK_SCHEMA)
        .write.options(**BLOCK_FILE_OPTIONS)
        .parquet(f"{path}/blocks")
    )

    # Collects only one row per task that wrote a part.
    part_sizes = (
        _read_blocks(spark, path)
        .groupBy("part")
        .agg(F.sum("n_ids").alias("n_ids"))
        .toArrow()
    )
    part_sizes = part_sizes.sort_by("part")
    part_offsets = pa.table(
        {
            "part": part_sizes["part"],
            "start": lengths_to_offsets(part_sizes["n_ids"].to_numpy())[:-1],
        }
    )
    spark.createDataFrame(part_offsets).coalesce(1).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the stream. ``ids`` holds little-endian 32-bit
    integers, including the end id. A corrupt block fails the read. No shuffle is needed.
    """
    part_offsets = dict(
        spark.read.schema(PART_SCHEMA).parquet(f"{path}/parts").collect()
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                token_ids = decode_block(block["code"])
                doc_offsets = lengths_to_offsets(block["lengths"])
                if doc_offsets[-1] != len(token_ids):
                    raise CorruptBlockError(
                        "the lengths of a block's documents do not add up to it"
                    )
                data = token_ids.astype("<i4", copy=False)
                buffers = [
                    None,
                    pa.py_buffer(doc_offsets * data.itemsize),
                    pa.py_buffer(data),
                ]
                packed_ids = pa.Array.from_buffers(
                    pa.large_binary(), len(doc_offsets) - 1, buffers
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(block["doc_ids"], pa.int64()),
                        "start": part_offsets[block["part"]]
                        + block["offset"]
                        + doc_offsets[:-1],
                        "n_tokens": np.diff(doc_offsets),
                        "ids": packed_ids.cast(pa.binary()),
                    }
                )

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return _read_blocks(spark, path).mapInArrow(decode_partition, schema)


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int, block_ids: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Tokenize ``batches`` and yield each block's document ids, document lengths and token ids."""
    buffer = []

    def flush() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, lengths, token_ids = zip(*buffer, strict=True)
        buffer.clear()
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(lengths),
            np.concatenate(token_ids),
        )

    for batch in batches:
        for row_slice in slices(batch["text"]):
            token_ids, doc_offsets = encoder.encode(batch["text"][row_slice])
            terminated_ids = np.insert(token_ids, doc_offsets[1:], end_id)
            buffer.append(
                (batch["doc_id"][row_slice], np.diff(doc_offsets) + 1, terminated_ids)
            )
            if sum(len(ids) for _, _, ids in buffer) >= block_ids:
                yield flush()
    if buffer:
        yield flush()
