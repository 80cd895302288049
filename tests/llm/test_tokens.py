"""Token counts and token files match the tokenizer library, and encoded blocks round-trip."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from fleetlake.llm import pieces, queries
from fleetlake.llm.range_coder import CorruptBlockError, decode_block, encode_block
from fleetlake.llm.token_counts import MergeCounter, with_token_count
from fleetlake.llm.token_files import read_token_files, write_token_files
from fleetlake.llm.vocabulary import TextEncoder, resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'sdé1!aaht",
    "  ",
    "<|endoftext|>",
    "'ll",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path()))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def coders():
    tokenizer_json = resolve_tokenizer_path().read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json), MergeCounter(tokenizer_json)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(
        pa.array([b"skipped", *map(str.encode, texts)], pa.binary())[1:]
    )
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(max_examples=400, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_token_ids_and_counts_match_library_for_arbitrary_text(
    texts, coders, library_ids
):
    encoder, counter = coders
    expected = list(map(library_ids, texts))
    assert encode_texts(encoder, texts) == expected
    assert list(map(counter.count, texts)) == list(map(len, expected))


def test_cache_overflow_does_not_change_results(monkeypatch):
    monkeypatch.setattr(pieces, "SLOT_BITS", 3)
    monkeypatch.setattr(pieces, "MOST_STORED_VALUES", 2000)
    encoder = pieces.make_per_piece_encoder(lambda piece: list(piece.encode()))
    for text in [
        *(generate_text(200, seed) for seed in range(8)),
        "y" * 1_500_000,
        "a b",
    ]:
        assert encode_texts(encoder, [text]) == [list(text.encode())]


def test_counts_tokens_in_edge_case_texts_without_truncation_or_shuffle(
    spark, library_ids
):
    texts = [*EDGE_CASE_TEXTS, generate_text(250_000, 1), "z" * 100_000]
    counts_df = with_token_count(
        with_conflicting_columns(documents(spark, texts)), resolve_tokenizer_path()
    )
    assert collect_by_id(counts_df, "n_tokens") == dict(
        enumerate(len(library_ids(t)) for t in texts)
    )
    assert "Exchange" not in get_executed_plan(counts_df)
    assert (
        with_token_count(documents(spark, []), resolve_tokenizer_path()).collect() == []
    )


def test_token_count_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        with_token_count(
            documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )


@pytest.mark.parametrize("count", [0, 1, 2, 511, 513, 40_001])
@pytest.mark.parametrize("vocabulary", [1, 3, 50_257, 300_000])
def test_block_round_trips(count, vocabulary):
    rng = np.random.default_rng(count)
    for ids in (rng.integers(vocabulary, size=count), np.full(count, vocabulary - 1)):
        assert decode_block(encode_block(ids, vocabulary)).tolist() == ids.tolist()


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)

    def measure_bits_per_token(ids):
        block = encode_block(ids, 50_257)
        assert np.array_equal(decode_block(block), ids)
        return 8 * len(block) / len(ids)

    assert measure_bits_per_token(rng.integers(16, size=200_000)) < 4.5
    assert measure_bits_per_token(np.resize(rng.permutation(500), 200_000)) < 0.6
    # Each ID is the sum of the previous two (mod 250), so an order-1 context predicts it poorly.
    fibonacci_ids = [0, 1]
    while len(fibonacci_ids) < 200_000:
        fibonacci_ids.append((fibonacci_ids[-1] + fibonacci_ids[-2]) % 250)
    assert measure_bits_per_token(np.array(fibonacci_ids)) < 0.8


def test_decode_detects_truncation_and_bit_flips():
    block = encode_block(np.arange(40), 100)
    for i in range(len(block)):
        for corrupted in (
            block[:i],
            block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupted)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_files_contain_every_row_in_order(spark, tmp_path, many_partitions, name):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(200_000, 2),
        *(generate_text(50, n) for n in range(30)),
        "same",
        "same",
        "?",
    ]
    ids = [*range(len(texts) - 3, 0, -1), -5, -5, None]
    docs = with_conflicting_columns(documents(spark, texts, ids))
    write_token_files(
        docs,
        str(tmp_path / "out"),
        resolve_tokenizer_path(name),
        end_id=0,
        block_ids=100,
    )

    rows = read_token_files(spark, str(tmp_path / "out")).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [*sorted(ids[:-1]), None]
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    start = 0
    for row in rows:
        text = texts[ids.index(row.doc_id)] or ""
        expected = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens) == (start, len(expected))
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        start += len(expected)


def test_empty_corpus_writes_readable_output(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path / "out"), resolve_tokenizer_path(), end_id=0
    )
    assert read_token_files(spark, str(tmp_path / "out")).collect() == []


def test_reading_corrupt_file_raises_checksum_error(spark, tmp_path):
    valid_dir = str(tmp_path / "good")
    corrupt_dir = str(tmp_path / "bad")
    write_token_files(
        documents(spark, [generate_text(99, 0)]),
        valid_dir,
        resolve_tokenizer_path(),
        end_id=0,
    )
    blocks_df = spark.read.parquet(f"{valid_dir}/blocks")
    blocks_df.withColumn("code", blocks_df.code.substr(1, 60)).write.parquet(
        f"{corrupt_dir}/blocks"
    )
    spark.read.parquet(f"{valid_dir}/parts").write.parquet(f"{corrupt_dir}/parts")
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, corrupt_dir).collect()


def test_token_queries_match_library_on_sample_table(spark, small_tables, library_ids):
    expected_stream = []
    expected_counts = []
    start = 0
    for doc in (
        pq.read_table(f"{small_tables}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = library_ids(doc["text"])
        expected_counts.append(
            (doc["doc_id"], len(doc["text"].encode()), len(ids), len(ids) > 1024)
        )
        expected_stream.append(
            (doc["doc_id"], start, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4")))
        )
        start += len(ids) + 1
    assert (
        sorted(queries.token_stream(spark, small_tables).collect()) == expected_stream
    )
    assert (
        sorted(queries.document_token_counts(spark, small_tables).collect())
        == expected_counts
    )
