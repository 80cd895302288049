"""A weighted k-nearest neighbours classifier for document quality.

Texts are converted to bags of hashed terms, weighted by inverse document frequency and projected
onto the top singular vectors of the training examples (latent semantic analysis). Each word yields
three terms: the word itself, its shape (case, digits and symbols), and its repetition flags.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from fleetlake.llm.batches import map_texts, offsets_to_run_ids, per_worker
from fleetlake.llm.pieces import make_per_piece_encoder
from fleetlake.workspace import materialize

WORD_TERMS = 768
SHAPE_TERMS = 252
REPETITION_TERMS = 4
TERMS = WORD_TERMS + SHAPE_TERMS + REPETITION_TERMS
TEXTS_PER_BLOCK = 64
# Exponent applied to cosine similarity, so a few close neighbours outweigh many distant ones.
SHARPNESS = 8
# Similarities within this tolerance are ties, so rounding error never affects neighbour selection.
TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """Labelled unit vectors in a latent space, and the projection of term weights into it."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def from_terms(
        cls, terms: np.ndarray, labels: np.ndarray, dimensions: int, neighbours: int
    ) -> QualityModel:
        idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
        tfidf = _normalize_rows(terms * idf)
        _, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
        projection = idf[:, None] * eigenvectors[:, -dimensions:]
        return cls(
            projection,
            _normalize_rows(terms @ projection),
            labels.astype(float),
            neighbours,
        )

    def vote(self, terms: np.ndarray) -> np.ndarray:
        """Return the similarity-weighted mean label of each text's neighbours, including ties."""
        scores = np.full(len(terms), self.labels.mean() if len(self.labels) else 0.5)
        if not len(self.labels):
            return scores
        vectors = _normalize_rows(terms @ self.projection)
        kth = -min(self.neighbours, len(self.labels))
        for start in range(0, len(vectors), TEXTS_PER_BLOCK):
            block = slice(start, start + TEXTS_PER_BLOCK)
            similarities = vectors[block] @ self.examples.T
            threshold = np.maximum(
                np.partition(similarities, kth)[:, [kth]] - TIE_TOLERANCE, TIE_TOLERANCE
            )
            text_indices, neighbour_indices = np.divmod(
                np.flatnonzero(similarities >= threshold), len(self.labels)
            )
            weights = similarities[text_indices, neighbour_indices] ** SHARPNESS
            positive_weight = np.bincount(
                text_indices,
                weights * self.labels[neighbour_indices],
                len(similarities),
            )
            total_weight = np.bincount(text_indices, weights, len(similarities))
            np.divide(
                positive_weight, total_weight, out=scores[block], where=total_weight > 0
            )
        return scores


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 48,
    neighbours: int = 15,
) -> QualityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    At most ``max_examples`` rows are sampled by id hash. This bounds the data collected to the
    driver (4 KB per row) and the broadcast model (under 4 MB by default). Other label values are
    ignored, and multiple labels for the same id are averaged.
    """
    doc_labels = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(avg("quality").alias("label"))
    id_hash = xxhash64("doc_id")
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = broadcast(matched_labels.orderBy(id_hash).limit(max_examples))
    get_counter = per_worker(docs.sparkSession, TermCounter)

    def pack_term_weights(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in get_counter().weigh(texts)], pa.binary()
        )

    examples = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select(
            "doc_id",
            "label",
            map_texts("text", pack_term_weights, "binary").alias("terms"),
        )
    )
    # Reapply the limit, since one id may match many rows.
    materialized_df = materialize(examples, "examples")
    examples = materialized_df.orderBy(id_hash, "terms").limit(max_examples).toArrow()
    terms = np.frombuffer(b"".join(examples["terms"].to_pylist()), np.float32).reshape(
        -1, TERMS
    )
    return QualityModel.from_terms(
        terms, examples["label"].to_numpy(), dimensions, neighbours
    )


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, a value from 0 to 1 that depends only on the full ``text``.

    Texts with no similar example, such as null or empty ones, get the mean label. A model with no
    examples returns 0.5. All rows are kept, including duplicates, and no shuffle is needed.
    """
    return docs.withColumn("score", _quality_score_column(docs, model))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Keep the rows whose text scores at least ``min_score``, leaving their columns unchanged."""
    return docs.filter(_quality_score_column(docs, model) >= min_score)


def _quality_score_column(docs: DataFrame, model: QualityModel) -> Column:
    get_worker_state = per_worker(docs.sparkSession, lambda: (TermCounter(), model))

    def score_texts(texts: pa.Array) -> pa.Array:
        counter, worker_model = get_worker_state()
        return pa.array(worker_model.vote(counter.weigh(texts)))

    return map_texts("text", score_texts, "double")


class TermCounter:
    """Converts UTF-8 texts to vectors of term weights (square roots of the term counts)."""

    def __init__(self):
        self._kinds = _CharacterClassTable()
        self._words = make_per_piece_encoder(self._describe)

    def weigh(self, texts: pa.Array) -> np.ndarray:
        features, offsets = self._words.encode(texts)
        word_hashes = features >> 8
        shapes = features & 0xFF
        text_indices = offsets_to_run_ids(offsets)
        feature_groups = (
            (word_hashes % WORD_TERMS, WORD_TERMS),
            (shapes, SHAPE_TERMS),
            (
                _repetition_flags(word_hashes.astype(np.int64), text_indices),
                REPETITION_TERMS,
            ),
        )
        counts = [
            np.bincount(
                text_indices * size + terms, minlength=len(texts) * size
            ).reshape(-1, size)
            for terms, size in feature_groups
        ]
        return np.sqrt(np.hstack(counts), dtype=np.float32)

    def _describe(self, piece: str) -> list[int]:
        """Pack each word into an integer: a 23-bit word hash, then a shape hash in the low byte."""
        features = []
        for word in piece.split():
            shape = "".join(dict.fromkeys(word.translate(self._kinds)))
            word_hash = crc32(word.lower().encode()) >> 9
            features.append(word_hash << 8 | crc32(shape.encode()) % SHAPE_TERMS)
        return features


class _CharacterClassTable(dict):
    """A translation table mapping uppercase to ``A``, other letters to ``a``, digits to ``0``."""

    def __missing__(self, code: int) -> str:
        char_class = character = chr(code)
        if character.isalpha():
            char_class = "A" if character.isupper() else "a"
        elif character.isdigit():
            char_class = "0"
        return self.setdefault(code, char_class)


def _repetition_flags(word_hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Flag each word: 1 if it equals the previous word, plus 2 if that bigram repeats in the text.

    One occurrence of each bigram does not count as a repeat. Order within a text is arbitrary.
    """
    previous_hashes = np.roll(word_hashes, 1)
    previous_hashes[np.diff(text_indices, prepend=-1) != 0] = 0
    bigrams = np.sort(text_indices << 46 | previous_hashes << 23 | word_hashes)
    repeats_previous = (bigrams ^ bigrams >> 23) & ((1 << 23) - 1) == 0
    return repeats_previous + 2 * (np.diff(bigrams, prepend=-1) == 0)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=matrix, where=norms > 0)
