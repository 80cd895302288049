"""Tokenizer files of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fleetlake.llm.batches import decode_utf8, lengths_to_offsets
from fleetlake.llm.pieces import (
    Encoded,
    CachedPieceEncoder,
    flatten_to_encoded,
    concatenate_pieces,
)

PIECES_PER_TEXT = 32


def resolve_tokenizer_path(
    name: str = "byte_bpe_50k.json", folder: str | None = None
) -> Path:
    """The file ``name`` in ``folder``, by default the one that ``TOKENIZER_DIR`` names.

    Only the process that submits a job reads it; tasks get its content by broadcast.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of tokenizer files, or set TOKENIZER_DIR")
    return Path(folder) / name


def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer that a file's content defines, set to neither cut nor pad a text."""
    # A task owns one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encodes_pieces_independently(settings: dict) -> bool:
    """Whether a text's ids are those of its pieces, each a word and the white space before it."""
    splitter = settings["pre_tokenizer"] or {}
    return (
        settings["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not settings["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in settings["added_tokens"]
        )
    )


class TextEncoder:
    """Gives the ids that the library gives for whole texts, without added special tokens.

    Where the tokenizer allows it, the library is asked only once for each distinct piece.
    """

    def __init__(self, definition: str):
        self._tokenizer = load_tokenizer(definition)
        vocabulary = self._tokenizer.get_vocab()
        self.id_count = max(vocabulary.values()) + 1
        self._pieces = None
        settings = json.loads(definition)
        if encodes_pieces_independently(settings):
            self._pieces = CachedPieceEncoder(self._encode_pieces)
            # A byte-level token has one character for each byte.
            self._bytes = np.zeros(self.id_count, np.int64)
            self._bytes[list(vocabulary.values())] = list(map(len, vocabulary))
            for token in settings["added_tokens"]:
                self._bytes[token["id"]] = len(token["content"].encode())

    def encode(self, texts: pa.Array) -> Encoded:
        """The ids of UTF-8 ``texts``."""
        return (
            self._pieces.encode(texts)
            if self._pieces
            else self._ask(decode_utf8(texts))
        )

    def _encode_pieces(self, pieces: pa.Array) -> Encoded:
        """Asking about many pieces as one text halves the library's time for each."""
        ids, _ = self._ask(concatenate_pieces(pieces, PIECES_PER_TEXT))
        piece_bounds = lengths_to_offsets(pc.binary_length(pieces).to_numpy())
        return ids, np.searchsorted(lengths_to_offsets(self._bytes[ids]), piece_bounds)

    def _ask(self, texts: list[str]) -> Encoded:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return flatten_to_encoded([encoding.ids for encoding in encodings])
