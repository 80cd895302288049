"""Detect benchmark contamination in training documents.

Benchmark items are indexed in runs (chunks) of at most ``STRIDE`` words. Each document is split
into passages of twice that length with 50% overlap, so any copy of a run fits within one passage.
Each passage is used as a BM25 query, and the candidates are verified by n-gram overlap. A run's
retrieval threshold is the lowest score that a leak could give it. The corpus is never shuffled.

Words are sequences of letters and digits, compared ignoring case, character width and punctuation.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    substr,
    udf,
    xxhash64,
    zeroifnull,
)

from fleetlake.llm.batches import (
    map_texts,
    lengths_to_offsets,
    offsets_to_run_ids,
    per_worker,
    find_run_offsets,
)
from fleetlake.llm.bm25 import (
    Bm25Index,
    CollectionStatistics,
    compute_word_score_shares,
)
from fleetlake.llm.pieces import make_per_piece_encoder
from fleetlake.llm.rows import pack_rows, unpack_rows
from fleetlake.workspace import materialize

STRIDE = 32
LEAKS_SCHEMA = "array<struct<score double, item_id long, question_overlap double, answer_overlap double>>"
_LEAKS = pa.list_(
    pa.struct(
        {
            "score": pa.float64(),
            "item_id": pa.int64(),
            "question_overlap": pa.float64(),
            "answer_overlap": pa.float64(),
        }
    )
)
_HASH_FACTOR = 0x1E3779B97F4A7C15
# In scripts that are written without spaces, treat every character as a word.
_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_WORD = regex.compile(rf"(?V1)[[\p{{L}}\p{{N}}\p{{M}}]--{_UNSPACED}]+|{_UNSPACED}")


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Thresholds for deciding that a document contains a benchmark item.

    least_score    Fraction of a run's BM25 self-score at which a passage always retrieves it.
                   The threshold is lowered if a leak, as defined below, could score less.
    phrase_words   N-gram length for overlap: a word overlaps if it is part of an n-gram shared
                   with the document. Shorter items are inconclusive and are never reported.
    least_overlap  Minimum fraction of an item's words that must overlap.
    telling_words  Number of consecutive matching words that is a leak regardless of item length.
                   A question or answer at least this long can also meet ``least_overlap`` alone.
    """

    least_score: float = 0.5
    phrase_words: int = 5
    least_overlap: float = 0.5
    telling_words: int = 13


@dataclass(frozen=True)
class BenchmarkCounts:
    """Benchmark-wide run and word totals. ``spread`` maps selected words to their run frequency."""

    runs: int
    words: int
    spread: dict[str, int]


def split_question_and_answer(items: DataFrame) -> DataFrame:
    """Split each item's ``text`` into a ``question`` and an ``answer`` (its last sentence)."""
    text = regexp_replace("text", r"(?<!\s)\s+\z", "")
    question = regexp_extract(text, r"(?s)\A.*(?:[.?!]\s|\n)", 0)
    answer = substr(text, F.length(question) + 1)
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


def with_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: LeakDetectionConfig | None = None,
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Add or replace ``leaks``: all benchmark items found in the full ``text``, best score first.

    ``items`` has ``item_id``, ``question`` and ``answer``. Null text in either input is treated as
    empty, an empty question or answer has a null overlap, and items are deduplicated. All rows of
    ``docs`` are preserved, including duplicates. Each broadcast index covers about ``index_bytes``
    of items; a larger benchmark is sharded into several indexes, with one pass per shard. Term
    weights are computed over the whole benchmark, so the result does not depend on the sharding.
    """
    return unpack_rows(
        _search_for_leaks(docs, items, config or LeakDetectionConfig(), index_bytes),
        "leaks",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: LeakDetectionConfig | None = None,
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Return the rows in which ``with_leaks`` finds no leaks, unchanged."""
    searched_df = _search_for_leaks(
        docs, items, config or LeakDetectionConfig(), index_bytes
    )
    return unpack_rows(searched_df.filter(size("leaks") == 0))


def _search_for_leaks(
    docs: DataFrame, items: DataFrame, config: LeakDetectionConfig, index_bytes: int
) -> DataFrame:
    items = items.select(col("item_id").cast("long"), "question", "answer").fillna("")
    total_bytes = (
        items.agg(F.sum(octet_length(concat("question", "answer")) + 8)).first()[0] or 0
    )
    num_shards = -(-total_bytes // index_bytes)
    packed_df = pack_rows(docs, leaks=array().cast(LEAKS_SCHEMA))
    shard_col = pmod(xxhash64(*items.columns), lit(max(num_shards, 1)))
    items = items.withColumn("share", shard_col).distinct()
    shard_counts = (
        _benchmark_counts(items, config, num_shards)
        if num_shards > 1
        else [None] * num_shards
    )
    for shard_id, counts in enumerate(shard_counts):
        if shard_id:
            # Otherwise Spark would fuse the passes and hold all indexes in memory at once.
            packed_df = materialize(packed_df, "leaks")
        shard_df = items.filter(col("share") == shard_id).drop("share")
        shard_items = [tuple(item) for item in shard_df.collect()]
        finder = per_worker(
            items.sparkSession, partial(LeakFinder, shard_items, config, counts)
        )
        shard_leaks = map_texts(
            "row.text", partial(_find_leaks_in_batch, finder=finder), LEAKS_SCHEMA
        )
        packed_df = packed_df.withColumn(
            "leaks", sort_array(concat("leaks", shard_leaks), asc=False)
        )
    return packed_df


def _benchmark_counts(
    items: DataFrame, config: LeakDetectionConfig, num_shards: int
) -> Iterator[BenchmarkCounts]:
    """Yield benchmark-wide counts for each shard's vocabulary."""
    split_udf = udf(
        lambda question, answer: _split_into_runs(
            _words(question), _words(answer), config
        ),
        "array<array<string>>",
    )
    runs_df = items.select(
        "share", explode(split_udf("question", "answer")).alias("run")
    )
    runs_df = materialize(runs_df, "runs")
    totals = runs_df.agg(count("*"), zeroifnull(F.sum(size("run")))).first()
    frequencies_df = materialize(
        runs_df.select("share", explode(array_distinct("run")).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("runs"), collect_set("share").alias("shares")),
        "spread",
    )
    for shard_id in range(num_shards):
        shard_frequencies_df = frequencies_df.filter(
            array_contains("shares", shard_id)
        ).select("word", "runs")
        yield BenchmarkCounts(*totals, dict(shard_frequencies_df.collect()))


def _find_leaks_in_batch(texts: pa.Array, finder: Callable[[], LeakFinder]) -> pa.Array:
    return pa.array(finder().find(texts), _LEAKS)


class LeakFinder:
    """Searches texts for benchmark items, given as (id, question, answer) tuples.

    If the items are one shard of a benchmark, ``counts`` holds the benchmark-wide statistics.
    """

    def __init__(
        self,
        items: Sequence[tuple[int, str, str]],
        config: LeakDetectionConfig,
        counts: BenchmarkCounts | None = None,
    ):
        self._rules = config
        # Term ID 0 is reserved for out-of-vocabulary words.
        vocab = {"": 0}
        self._items, self._item_of_run, runs = [], [], []
        for item_id, *parts in items:
            question, answer = (
                [vocab.setdefault(word, len(vocab)) for word in _words(part)]
                for part in parts
            )
            if item_runs := _split_into_runs(question, answer, config):
                runs += map(np.array, item_runs)
                self._item_of_run += [len(self._items)] * len(item_runs)
                self._items.append((item_id, question, answer))
        self._index = self._indexed(runs, list(vocab), counts) if runs else None
        all_terms = [
            term
            for _, question, answer in self._items
            for term in (*question, *answer, -1)
        ]
        self._known_phrases = np.unique(
            self._phrase_hashes(np.array(all_terms, np.int64))
        )
        self._terms = make_per_piece_encoder(
            lambda piece: [vocab.get(word, 0) for word in _words(piece)]
        )

    def find(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each UTF-8 text's leaks as (score, item ID, question overlap, answer overlap)."""
        leaks = [[] for _ in range(len(texts))]
        if self._index is None:
            return leaks
        terms, offsets = self._terms.encode(texts)
        hashes = self._phrase_hashes(terms)
        known_hashes = self._known_phrases
        is_known = (
            known_hashes.take(np.searchsorted(known_hashes, hashes), mode="clip")
            == hashes
        )
        for text_idx, matches in self._retrieve(terms, offsets).items():
            span = slice(offsets[text_idx], offsets[text_idx + 1])
            get_ngrams = cache(
                partial(_ngrams_at, terms[span], np.flatnonzero(is_known[span]))
            )
            for item_idx, scores in matches.items():
                item_id, question, answer = self._items[item_idx]
                occurs_nearby = partial(
                    _occurs_near_passages, terms[span], scores.keys()
                )
                if overlaps := self._verify(
                    question, answer, get_ngrams, occurs_nearby
                ):
                    leaks[text_idx].append((max(scores.values()), item_id, *overlaps))
        return leaks

    def _phrase_hashes(self, terms: np.ndarray) -> np.ndarray:
        """Hash the n-gram at each position. Hashes are only a prefilter for exact comparison."""
        length = min(self._rules.phrase_words, self._rules.telling_words)
        hashes = np.zeros(max(len(terms) - length + 1, 0), np.int64)
        for shift in range(length):
            hashes = hashes * _HASH_FACTOR + terms[shift : shift + len(hashes)]
        return hashes

    def _indexed(
        self, runs: list[np.ndarray], words: list[str], counts: BenchmarkCounts | None
    ) -> Bm25Index:
        statistics = None
        if counts:
            run_frequencies = np.array([counts.spread.get(word, 0) for word in words])
            statistics = CollectionStatistics(
                counts.runs, counts.words / counts.runs, run_frequencies
            )
        score_shares = compute_word_score_shares(runs, len(words), statistics)
        offsets = find_run_offsets(np.array(self._item_of_run))
        thresholds = [
            _compute_run_thresholds(
                score_shares[offsets[i] : offsets[i + 1]], len(question), self._rules
            )
            for i, (_, question, _) in enumerate(self._items)
        ]
        return Bm25Index(runs, len(words), np.concatenate(thresholds), statistics)

    def _retrieve(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> dict[int, dict[int, dict]]:
        """Return BM25 candidates as ``{text index: {item index: {passage start: score}}}``."""
        passage_counts = np.maximum((np.diff(offsets) - 1) // STRIDE, 1)
        passage_offsets = lengths_to_offsets(passage_counts)
        term_text_ids = offsets_to_run_ids(offsets)
        stride_ids = (np.arange(len(terms)) - offsets[term_text_ids]) // STRIDE
        passage_ids = passage_offsets[term_text_ids] + stride_ids
        in_vocab = terms > 0
        first_half = np.flatnonzero(
            in_vocab & (stride_ids < passage_counts[term_text_ids])
        )
        second_half = np.flatnonzero(in_vocab & (stride_ids > 0))
        passages, runs, scores = self._index.search(
            np.concatenate((passage_ids[first_half], passage_ids[second_half] - 1)),
            np.concatenate((terms[first_half], terms[second_half])),
        )

        matches = defaultdict(lambda: defaultdict(dict))
        text_indices = np.searchsorted(passage_offsets, passages, "right") - 1
        starts = (passages - passage_offsets[text_indices]) * STRIDE
        for text_idx, start, run, score in zip(
            text_indices.tolist(),
            starts.tolist(),
            runs.tolist(),
            scores.tolist(),
            strict=True,
        ):
            best_scores = matches[text_idx][self._item_of_run[run]]
            best_scores[start] = max(score, best_scores.get(start, 0))
        return matches

    def _verify(
        self,
        question: list[int],
        answer: list[int],
        get_ngrams: Callable[[int], set],
        occurs_nearby: Callable[[list[int]], bool],
    ) -> list[float | None] | None:
        """Return the question and answer overlaps, or None if the candidate is not a leak."""
        config, words = self._rules, question + answer
        short_part_words = sum(
            len(part) for part in (question, answer) if len(part) < config.phrase_words
        )
        phrases = get_ngrams(config.phrase_words)
        excerpts = get_ngrams(config.telling_words)
        if (
            not phrases
            and not excerpts
            and short_part_words / len(words) < config.least_overlap
        ):
            return None
        overlap_mask = np.zeros(len(words), bool)
        for start, phrase in enumerate(_ngrams(words, config.phrase_words)):
            if phrase in phrases:
                overlap_mask[start : start + config.phrase_words] = True
        part_masks = overlap_mask[: len(question)], overlap_mask[len(question) :]
        for mask, part in zip(part_masks, (question, answer), strict=True):
            # A short answer need not follow its question directly.
            if 0 < len(part) < config.phrase_words and occurs_nearby(part):
                mask[:] = True
        masks_to_check = (
            overlap_mask,
            *(mask for mask in part_masks if len(mask) >= config.telling_words),
        )
        has_exact_match = not excerpts.isdisjoint(_ngrams(words, config.telling_words))
        if not has_exact_match and all(
            mask.mean() < config.least_overlap for mask in masks_to_check
        ):
            return None
        return [float(mask.mean()) if len(mask) else None for mask in part_masks]


def _split_into_runs(
    question: list, answer: list, config: LeakDetectionConfig
) -> list[list]:
    """Split an item's words into runs for indexing. Items shorter than a phrase have no runs."""
    if len(question) + len(answer) < config.phrase_words:
        return []
    index_separately = min(len(question), len(answer)) >= config.telling_words
    parts = (question, answer) if index_separately else (question + answer,)
    runs_per_part = (
        np.array_split(np.array(part, object), -(-len(part) // STRIDE))
        for part in parts
    )
    return [run.tolist() for runs in runs_per_part for run in runs]


def _compute_run_thresholds(
    score_shares: list[np.ndarray], question_length: int, config: LeakDetectionConfig
) -> np.ndarray:
    """Derive an item's run thresholds from its word score shares, so any leak meets at least one."""
    offsets = lengths_to_offsets([len(run) for run in score_shares])
    item_length = int(offsets[-1])
    excerpt_length = config.telling_words

    # The worst-case overlap uses the lowest-weight words, spread to minimize the top run score.
    min_score = config.least_score
    for start, end in {
        (0, item_length),
        (0, question_length),
        (question_length, item_length),
    }:
        if end - start >= min(excerpt_length, item_length):
            runs_with_offsets = zip(score_shares, offsets[:-1].tolist(), strict=True)
            span_shares = (
                run[max(start - offset, 0) : max(end - offset, 0)]
                for run, offset in runs_with_offsets
            )
            partial_scores = np.sort(
                np.concatenate([np.sort(run).cumsum() for run in span_shares])
            )
            min_words = np.searchsorted(
                np.arange(end - start) / (end - start), config.least_overlap
            )
            min_score = min(
                min_score,
                partial_scores.take(
                    max(min_words, config.phrase_words) - 1, mode="clip"
                ),
            )
    thresholds = np.full(len(score_shares), float(min_score))

    # An excerpt that crosses a run boundary must retrieve the run in which it scores higher.
    prefix_sums = np.concatenate([[0], *score_shares]).cumsum()
    run_ids = offsets_to_run_ids(offsets)
    starts = np.arange(item_length - excerpt_length + 1)
    head_runs = run_ids[starts]
    tail_runs = run_ids[starts + excerpt_length - 1]
    head_scores = (
        prefix_sums[np.minimum(offsets[head_runs + 1], starts + excerpt_length)]
        - prefix_sums[starts]
    )
    tail_scores = (
        prefix_sums[starts + excerpt_length]
        - prefix_sums[np.maximum(offsets[tail_runs], starts)]
    )
    np.minimum.at(
        thresholds,
        np.where(head_scores >= tail_scores, head_runs, tail_runs),
        np.maximum(head_scores, tail_scores),
    )
    return thresholds


def _words(text: str) -> list[str]:
    return _WORD.findall(unicodedata.normalize("NFKC", text).casefold())


def _ngrams(words: list[int], length: int) -> zip:
    return zip(*(words[shift:] for shift in range(length)), strict=False)


def _ngrams_at(
    text: np.ndarray, starts: np.ndarray, length: int
) -> set[tuple[int, ...]]:
    return {tuple(text[start : start + length].tolist()) for start in starts.tolist()}


def _occurs_near_passages(
    text: np.ndarray, passages: Iterable[int], words: list[int]
) -> bool:
    windows = (
        text[max(start - STRIDE, 0) : start + 3 * STRIDE].tolist() for start in passages
    )
    return any(tuple(words) in _ngrams(window, len(words)) for window in windows)
