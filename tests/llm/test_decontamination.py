"""Tests for leak detection and for retrieval against brute-force BM25. All items are synthetic."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetlake.llm import queries
from fleetlake.llm.bm25 import Bm25Index
from fleetlake.llm.decontamination import (
    LeakFinder,
    LeakDetectionConfig,
    drop_contaminated,
    split_question_and_answer,
    with_leaks,
)
from fleetlake.llm.tables import SCHEMAS
from tests.helpers import table, write_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, question string, answer string"
QUESTION = generate_text(20, "q")
ESSAY = generate_text(150, "e")
SOLUTION = generate_text(200, "s")
ITEMS = [
    (1, QUESTION, "forty two"),
    (1, QUESTION, "forty two"),
    (2, ESSAY, SOLUTION),
    (3, "これは試験の問題ですか", None),
    (4, "one", None),
    (5, None, None),
]


def compute_reference_bm25_scores(entries, passages):
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = sum(map(len, entries)) / len(entries)
    for entry_id, entry in enumerate(entries):
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        weights = {
            term: math.log((len(entries) + 1) / (doc_freq[term] + 0.5))
            * tf
            / (tf + length_norm)
            for term, tf in Counter(entry).items()
        }
        total_weight = sum(weights.values())
        for query_id, passage in enumerate(passages):
            yield (query_id, entry_id), sum(
                weights[term] for term in passage & weights.keys()
            ) / total_weight


@pytest.mark.parametrize("threshold", [0.11, 0.41, 0.77, 1.0])
def test_index_search_matches_brute_force_bm25(threshold):
    rng = np.random.default_rng(0)
    entries = [rng.zipf(1.3, rng.integers(1, 30)) % 400 for _ in range(600)]
    passages = [rng.zipf(1.3, rng.integers(0, 90)) % 400 for _ in range(150)] + entries[
        :20
    ]
    query_ids = np.repeat(np.arange(len(passages)), list(map(len, passages)))
    matches = Bm25Index(entries, 400, threshold).search(
        query_ids, np.concatenate(passages)
    )
    scores = compute_reference_bm25_scores(
        [e.tolist() for e in entries], [set(p.tolist()) for p in passages]
    )
    expected = {pair: score for pair, score in scores if score >= threshold - 1e-9}
    assert len(matches[0]) == len(expected) >= 20
    assert {(q, e): s for q, e, s in zip(*matches, strict=True)} == pytest.approx(
        expected, abs=1e-5
    )


@pytest.mark.parametrize("index_bytes", [1 << 20, 900])
def test_detects_leak_variants_and_keeps_clean_documents(spark, index_bytes):
    words = QUESTION.split()
    cases = {
        f"Q: {QUESTION}?\nAnswer: Forty-two.": [(1, 1.0, 1.0)],
        "!! ".join(words).upper(): [(1, 1.0, 0.0)],
        " ".join([*words[:9], "changed", *words[10:]]): [(1, 0.95, 0.0)],
        f"{generate_text(200_000, 0)} {QUESTION}": [(1, 1.0, 0.0)],
        f"{generate_text(70, 1)} {ESSAY}": [(2, 1.0, 0.0)],
        f"{SOLUTION} {QUESTION}": [(1, 1.0, 0.0), (2, 0.0, 1.0)],
        "前置き。これは試験の問題ですか。": [(3, 1.0, None)],
        " ".join(reversed(words)): [],
        " ".join(words[:7]) + " forty two": [],
        **{
            f"{generate_text(offset, offset)} {QUESTION} {generate_text(offset % 5, 0)}": [
                (1, 1.0, 0.0)
            ]
            for offset in range(100)
        },
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    docs = with_conflicting_columns(documents(spark, list(cases)))
    items = table(spark, ITEMS, ITEM_SCHEMA)
    leaks_by_doc = collect_by_id(
        with_leaks(docs, items, index_bytes=index_bytes), "leaks"
    )
    assert [
        sorted(leak[1:] for leak in leaks_by_doc[n]) for n in range(len(cases))
    ] == [*cases.values()]

    clean_docs = drop_contaminated(docs.union(docs), items, index_bytes=index_bytes)
    assert clean_docs.dtypes == docs.dtypes and "Exchange" not in get_executed_plan(
        clean_docs
    )
    text_counts = Counter(row.text for row in clean_docs.collect())
    assert text_counts == {text: 2 for text, leaks in cases.items() if not leaks}


def find_leaked_ids(question, answer, excerpts):
    finder = LeakFinder(
        [(1, question, answer), (2, QUESTION, "forty two")], LeakDetectionConfig()
    )
    texts = [
        f"{'x ' * offset}{' '.join(words)} x".encode()
        for offset, words in enumerate(excerpts)
    ]
    return [[leak[1] for leak in leaks] for leaks in finder.find(pa.array(texts))]


@pytest.mark.parametrize("length, ids", [(12, []), (13, [1]), (20, [1]), (70, [1])])
def test_detects_excerpts_meeting_min_length_at_any_offset(length, ids):
    words = f"{ESSAY} {SOLUTION}".split()
    excerpts = [
        words[start : start + length] for start in range(len(words) - length + 1)
    ]
    assert find_leaked_ids(ESSAY, SOLUTION, excerpts) == [ids] * len(excerpts)


@pytest.mark.parametrize("length", [10, 20, 40, 150])
def test_detects_half_overlap_even_with_common_terms(length):
    words = ESSAY.split()[:length]
    masked_variants = [
        [word if (i - shift) % 10 < 5 else "x" for i, word in enumerate(words)]
        for shift in range(6)
    ]
    assert find_leaked_ids(" ".join(words), "", masked_variants) == [[1]] * len(
        masked_variants
    )


def test_non_contiguous_phrases_do_not_match_as_excerpt():
    words = ESSAY.split()
    assert find_leaked_ids(ESSAY, "", [[*words[:10], "x", *words[5:15]]]) == [[]]


def test_index_supports_per_entry_thresholds():
    rng = np.random.default_rng(1)
    entries = [rng.zipf(1.3, rng.integers(1, 30)) % 400 for _ in range(600)]
    passages = [rng.zipf(1.3, rng.integers(0, 90)) % 400 for _ in range(150)]
    thresholds = rng.uniform(0.05, 1, len(entries))
    query_ids = np.repeat(np.arange(len(passages)), list(map(len, passages)))
    matches = Bm25Index(entries, 400, thresholds).search(
        query_ids, np.concatenate(passages)
    )
    scores = compute_reference_bm25_scores(
        [e.tolist() for e in entries], [set(p.tolist()) for p in passages]
    )
    expected = {pair: score for pair, score in scores if score >= thresholds[pair[1]]}
    assert {(q, e): s for q, e, s in zip(*matches, strict=True)} == pytest.approx(
        expected, abs=1e-5
    )


def test_scores_are_independent_of_benchmark_sharding(spark):
    rows = [
        (n, generate_text(20 + 3 * n, f"q{n}"), generate_text(2 * n, f"a{n}"))
        for n in range(12)
    ]
    items = table(spark, [*rows, rows[0], *ITEMS[-2:]], ITEM_SCHEMA)
    docs = documents(
        spark, [" ".join(question.split()[2:16]) for _, question, _ in rows]
    )
    unsharded_leaks = collect_by_id(with_leaks(docs, items), "leaks")
    assert all(
        unsharded_leaks[n][0].item_id == n and unsharded_leaks[n][0].score < 1
        for n in range(len(rows))
    )
    assert (
        collect_by_id(with_leaks(docs, items, index_bytes=1200), "leaks")
        == unsharded_leaks
    )


def test_handles_empty_benchmark_or_corpus(spark):
    for items in ([], ITEMS[-2:]):
        result = with_leaks(
            documents(spark, [QUESTION]), table(spark, items, ITEM_SCHEMA)
        )
        assert collect_by_id(result, "leaks") == {0: []}
    assert (
        with_leaks(documents(spark, []), table(spark, ITEMS, ITEM_SCHEMA)).collect()
        == []
    )


def test_split_uses_last_sentence_as_answer(spark):
    rows = [(0, "A. Is it 1.5? Yes. "), (1, "All"), (2, None)]
    items = table(spark, rows, "item_id int, text string")
    expected = [(0, "A. Is it 1.5? ", "Yes."), (1, "", "All"), (2, None, None)]
    assert sorted(split_question_and_answer(items).collect()) == expected


def test_benchmark_leaks_lists_all_matching_items_per_document(spark, tmp_path):
    docs = [(0, f"{QUESTION} {ESSAY}", "en", "web", 0), (1, "clean", "en", "web", 0)]
    for name, rows in {
        "documents": docs,
        "benchmark": [(1, QUESTION), (2, ESSAY)],
    }.items():
        write_rows(tmp_path / f"{name}.parquet", rows, SCHEMAS[name])
    leaks_by_doc = collect_by_id(queries.benchmark_leaks(spark, str(tmp_path)), "leaks")
    assert leaks_by_doc == {0: [(1.0, 2, None, 1.0), (1.0, 1, None, 1.0)], 1: []}


def test_benchmark_leaks_flags_only_contaminated_sample_documents(spark, medium_tables):
    items = pq.read_table(f"{medium_tables}/benchmark.parquet")["text"].to_pylist()
    expected = {
        doc["doc_id"]: any(
            map(doc["text"].casefold().__contains__, map(str.casefold, items))
        )
        for doc in pq.read_table(f"{medium_tables}/documents.parquet").to_pylist()
    }
    assert any(expected.values())
    assert (
        collect_by_id(queries.benchmark_leaks(spark, medium_tables), "contaminated")
        == expected
    )
