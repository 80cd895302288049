"""Test each stage of the corpus pipeline on synthetic data."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from fleetlake.llm.__main__ import main
from fleetlake.llm.tables import SCHEMAS, read_corpus_table
from fleetlake.workspace import materialize
from tests.helpers import make_arrow_table
from tests.llm.samples import generate_text, with_conflicting_columns


def write_corpus(data_dir, texts, labels, benchmark_texts):
    docs = [
        (n, text, None, ("a", "b", None)[n % 3], None) for n, text in enumerate(texts)
    ]
    tables = {
        "documents": docs + docs[:2],
        "labels": labels,
        "benchmark": list(enumerate(benchmark_texts)),
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = [generate_text(150, n) for n in range(90)]
    benchmark_text = generate_text(30, "item")
    noisy_texts = [
        generate_text(150, -n).upper().replace(" ", "!! ") for n in range(1, 31)
    ]
    texts = [
        *clean_texts,
        *noisy_texts,
        clean_texts[5].replace(" ", "\n"),
        f"{generate_text(150, 777)} {benchmark_text}",
        None,
        "",
    ]
    data_dir = write_corpus(
        tmp_path, texts, [(n, int(n < 90), 0) for n in range(120)], [benchmark_text]
    )

    docs = input_df = with_conflicting_columns(
        read_corpus_table(spark, data_dir, "documents")
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        ids_by_stage[name] = sorted(row.doc_id for row in docs.collect())

    assert ids_by_stage["quality"] == sorted([0, 1, *range(90), 120, 121, 122, 123])
    assert ids_by_stage["near_dedup"] == [*range(90), 121, 122]
    assert ids_by_stage["decontamination"] == [*range(90), 122]
    # Weights 5, 2 and 1 split 135 documents' worth of words; the first source is capped at 2 x 30.
    assert Counter(
        doc_id % 3 for doc_id in ids_by_stage["mixing"] if doc_id != 122
    ) == {0: 60, 1: 50, 2: 25}
    assert ids_by_stage["token_ids"] == ids_by_stage["mixing"]


def test_cli_writes_query_result(spark, tmp_path):
    data_dir = write_corpus(tmp_path, ["one two", None], [], [])
    main(["document_token_counts", data_dir, str(tmp_path / "out")])
    assert sorted(pq.read_table(tmp_path / "out")["n_tokens"].to_pylist()) == [
        0,
        0,
        2,
        2,
    ]


def test_empty_tables_produce_empty_manifest(spark, tmp_path):
    manifest_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, [], [], []), str(tmp_path / "out")
    )
    assert (tmp_path / "out/parts").is_dir()
    assert manifest_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert manifest_df.collect() == []
