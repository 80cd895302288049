"""Count byte-pair encoding (BPE) tokens without generating token ids."""

from __future__ import annotations

import json
import re
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlake.llm.batches import map_texts, lengths_to_offsets, per_worker
from fleetlake.llm.pieces import CachedPieceEncoder, make_per_piece_encoder
from fleetlake.llm.vocabulary import load_tokenizer, encodes_pieces_independently


def with_token_count(
    docs: DataFrame, tokenizer_path: str | Path, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``n_tokens``, the text's token count under a byte-level BPE tokenizer.

    Special tokens in the text count as one token each, and none are added. Null or empty text has
    zero tokens. All rows are preserved, including duplicates, and no shuffle is needed. A word of
    n bytes takes O(n log n) time, so even very long text without whitespace is counted in full.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    model = config["model"]
    unsupported_options = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        "merges" not in model
        or any(map(model.get, unsupported_options))
        or not encodes_pieces_independently(config)
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    get_encoder = per_worker(
        docs.sparkSession, lambda: _build_counting_coder(tokenizer_json)
    )

    def count_tokens(texts: pa.Array) -> pa.Array:
        counts, offsets = get_encoder().encode(texts)
        cumulative_counts = lengths_to_offsets(counts)[offsets]
        return pa.array(cumulative_counts[1:] - cumulative_counts[:-1])

    return docs.withColumn("n_tokens", map_texts(text_column, count_tokens, "long"))


def _build_counting_coder(tokenizer_json: str) -> CachedPieceEncoder:
    count_tokens = MergeCounter(tokenizer_json).count
    return make_per_piece_encoder(lambda piece: (count_tokens(piece),))


class MergeCounter:
    """Counts tokens as the number of initial symbols minus the number of BPE merges applied."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        pairs = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in config["model"]["merges"]
        ]
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self._merged = ["".join(pair) for pair in pairs]
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._added = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )
        # Reuse the tokenizer's pre-tokenizer so both agree on which Unicode characters are letters.
        self._split = load_tokenizer(tokenizer_json).pre_tokenizer.pre_tokenize_str

    def count(self, text: str) -> int:
        segments = self._added.split(text)
        num_tokens = len(segments) - 1
        for segment in segments:
            for word, _ in self._split(segment):
                num_tokens += len(word) - self._merges(word)
        return num_tokens

    def _merges(self, word: str) -> int:
        """Apply all merges, lowest rank first and leftmost on ties, and return the merge count.

        Symbols form a doubly linked list with an empty-string sentinel at both ends. The heap uses
        lazy deletion: entries invalidated by a merge are skipped when popped.
        """
        get_rank = self._ranks.get
        ranks = map(get_rank, pairwise(word))
        heap = [(rank, left) for left, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        symbols = [*word, ""]
        prev_links = list(range(-1, len(word)))
        next_links = list(range(1, len(word) + 1))
        num_merges = 0
        while heap:
            rank, left = heappop(heap)
            right = next_links[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            num_merges += 1
            symbols[left] = merged = self._merged[rank]
            symbols[right] = ""
            prev_index = prev_links[left]
            next_index = next_links[right]
            next_links[left], prev_links[next_index] = next_index, left
            if (rank := get_rank((symbols[prev_index], merged))) is not None:
                heappush(heap, (rank, prev_index))
            if (rank := get_rank((merged, symbols[next_index]))) is not None:
                heappush(heap, (rank, left))
        return num_merges
