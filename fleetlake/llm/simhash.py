"""Near-duplicate document detection using SimHash fingerprints and Hamming distance."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from xxhash import xxh64_intdigest

from fleetlake.llm.batches import map_texts
from fleetlake.llm.components import connected_components
from fleetlake.llm.covering import FINGERPRINT_BITS, find_hamming_edges
from fleetlake.llm.rows import document_key, pack_rows, row_hash, unpack_rows
from fleetlake.operators.joins import join_lookup
from fleetlake.workspace import materialize

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 32_768


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a signed 64-bit fingerprint: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. Repeated shingles count each time.
    A text shorter than ``shingle_words`` words is one shingle. Null or blank text returns zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(text, shingle_words) for text in texts.to_pylist()
        ]
        return pa.array(fingerprints, pa.int64())

    return map_texts(text, compute_fingerprints, "long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Fingerprints within Hamming distance ``max_distance`` are linked, so all texts without words
    form one group. Duplicate rows are preserved, and ``component_id`` is null only if every id in
    the group is null. Only distinct fingerprints are compared, and no text is shuffled.
    """
    fingerprints_df, groups_df = _cluster_fingerprints(
        docs, shingle_words, max_distance
    )
    return fingerprints_df.join(groups_df.drop("key"), "fingerprint").select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep only the row with the lowest ``doc_id`` in each group, with all its columns.

    Ties are broken by content hash.
    """
    _, groups_df = _cluster_fingerprints(docs, shingle_words, max_distance)
    min_keys_df = groups_df.filter(col("key") == col("first")).select("key")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("hash"))
    ranked_df = pack_rows(docs, key=document_key(), hash=row_hash(docs)).withColumn(
        "repeat", row_number
    )
    return unpack_rows(
        ranked_df.filter(col("repeat") == 1).join(min_keys_df, "key", "left_semi")
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Group fingerprints into connected components.

    Returns two DataFrames: each row's key and fingerprint, and each distinct fingerprint's minimum
    ``key`` along with the minimum key of its component (``first``).
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints_df = materialize(
        docs.select(document_key().alias("key"), fingerprint), "fingerprints"
    )
    nodes_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("key").alias("key")),
        "distinct",
    )
    roots_df = connected_components(find_hamming_edges(nodes_df, max_distance))
    components_df = materialize(
        nodes_df.join(
            roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).select("fingerprint", "key", coalesce("root", "fingerprint").alias("root")),
        "roots",
    )
    min_keys_df = components_df.groupBy("root").agg(F.min("key").alias("first"))
    return fingerprints_df, join_lookup(components_df, min_keys_df, ["root"], "inner")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest,
        map(b" ".join, zip(*shifted_words, strict=False)),
        repeat(HASH_SEED),
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = max(len(words) - shingle_words + 1, 1)
    for _ in range(0, num_shingles, SHINGLE_BATCH_SIZE):
        batch = np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )
