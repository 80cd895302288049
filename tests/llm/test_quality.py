"""k-NN votes match a reference implementation, and the classifier is accurate on held-out data."""

from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from fleetlake.llm import queries
from fleetlake.llm.quality import (
    SHARPNESS,
    QualityModel,
    fit_quality_model,
    filter_by_quality_score,
    with_quality_score,
)
from tests.helpers import table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(seed):
    """Generate corrupted text: uppercase with excess punctuation, or a few repeated words."""
    if seed % 2:
        return generate_text(80, seed).upper().replace(" ", "?? ")
    return "".join(f"{word} " * 20 for word in generate_text(4, seed).split())


def test_batched_votes_match_per_row_votes():
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=90)
    terms = rng.random((150, 30))
    model = QualityModel.from_terms(
        rng.random((90, 30)), labels, dimensions=8, neighbours=5
    )
    expected = []
    for vector in terms @ model.projection:
        similarities = model.examples @ vector / np.linalg.norm(vector)
        nearest = np.argsort(similarities)[-5:]
        expected.append(
            np.average(labels[nearest], weights=similarities[nearest] ** SHARPNESS)
        )
    assert model.vote(terms) == pytest.approx(expected)


def test_all_tied_neighbours_vote():
    model = QualityModel.from_terms(
        np.ones((4, 3)), np.array([0, 1, 1, 1]), 2, neighbours=1
    )
    assert model.vote(np.ones((1, 3))) == pytest.approx([0.75])


def test_two_close_examples_outweigh_many_distant_examples():
    terms = np.array([[1.0, 0.0]] * 2 + [[1.0, 2.0]] * 13)
    model = QualityModel.from_terms(
        terms, np.array([0] * 2 + [1] * 13), 2, neighbours=15
    )
    assert model.vote(terms[:1]) < 0.1


def test_size_capped_model_scores_unseen_texts_without_truncation(spark):
    texts = [generate_text(80, n) for n in range(120)] + [
        generate_low_quality_text(n) for n in range(80)
    ]
    labels = [(n, int(n < 120)) for n in range(200)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    train_df = documents(spark, texts)
    model = fit_quality_model(
        train_df.union(train_df.limit(9)), table(spark, labels, LABEL_SCHEMA), 150
    )
    assert len(model.examples) == 150

    text_with_noisy_suffix = (
        f"{generate_text(2000, 0)} {generate_low_quality_text(503) * 3000}"
    )
    unseen_texts = [
        generate_text(90, 500),
        generate_low_quality_text(501),
        generate_low_quality_text(502),
        text_with_noisy_suffix,
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(documents(spark, unseen_texts))
    scores = collect_by_id(with_quality_score(docs, model), "score")
    assert scores[0] > 0.9 and max(scores[1], scores[2], scores[3]) < 0.1
    assert scores[4] == scores[5] == model.labels.mean()
    assert all(0 <= score <= 1 for score in scores.values())

    filtered_df = filter_by_quality_score(docs, model, 0.7)
    assert filtered_df.dtypes == docs.dtypes and "Exchange" not in get_executed_plan(
        filtered_df
    )
    assert set(collect_by_id(filtered_df, "text")) == {
        doc_id for doc_id, score in scores.items() if score >= 0.7
    }


def test_model_without_examples_returns_neutral_score(spark):
    model = fit_quality_model(
        documents(spark, ["text"]), table(spark, [], LABEL_SCHEMA)
    )
    assert collect_by_id(
        with_quality_score(documents(spark, ["text"]), model), "score"
    ) == {0: 0.5}


def test_quality_scores_query_predicts_held_out_labels_without_leakage(
    spark, medium_tables, tmp_path
):
    labels = pq.read_table(f"{medium_tables}/labels.parquet").to_pandas()
    held_out = labels.doc_id.map(lambda doc_id: crc32(str(doc_id).encode()) % 4 == 2)
    rows_by_id = {
        row.doc_id: row
        for row in queries.quality_scores(spark, medium_tables).collect()
    }
    assert [
        rows_by_id[doc_id].held_out for doc_id in labels.doc_id
    ] == held_out.tolist()
    predicted = labels.doc_id.map(lambda doc_id: rows_by_id[doc_id].predicted)
    assert (predicted == labels.quality)[held_out].mean() >= 0.97

    labels.loc[held_out, "quality"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_tables}/documents.parquet")
    assert {
        row.doc_id: row for row in queries.quality_scores(spark, tmp_path).collect()
    } == rows_by_id
