"""Encode texts as integer sequences, running Python code only on cache misses.

A piece is a word with its leading whitespace. Operations such as tokenization and stemming process
each piece independently, and about 90% of the pieces in a corpus are repeats. Splitting, lookup and
replacement are therefore vectorized, and only uncached pieces are passed to the encoding function.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from fleetlake.llm.batches import decode_utf8, lengths_to_offsets

SLOT_BITS = 21
MOST_STORED_VALUES = 1 << 23
PIECES_PER_BATCH = 1 << 15

# A cache entry is four 64-bit words: up to 23 bytes of the piece, one length byte, and the location
# of its values (offset in the high 32 bits, count in the low 32 bits).
_CACHE_ENTRY_DTYPE = np.dtype("V32")
_KEY_BYTES = 23
_KEY_MASKS = (
    np.tri(_KEY_BYTES + 2, _CACHE_ENTRY_DTYPE.itemsize, -1, np.uint8) * 255
).view(np.int64)
_HASH_FACTORS = (0x1E3779B97F4A7C15, 0x42B2AE3D27D4EB4F, 0x165667B19E3779F9)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

# A flat array of the encoded values of several texts, and each text's offsets into it.
Encoded = tuple[np.ndarray, np.ndarray]


class CachedPieceEncoder:
    """Encodes each piece of a text with ``encode_fn`` and caches the results.

    The cache is direct-mapped and compares full keys, so hash collisions never affect the output.
    It uses about 100 MB when full.
    """

    def __init__(self, encode_fn: Callable[[pa.Array], Encoded]):
        self._compute = encode_fn
        self._forget()

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode UTF-8 ``texts`` as a flat integer array with per-text offsets."""
        if self._used > MOST_STORED_VALUES:
            self._forget()
        data, text_offsets = _to_padded_buffer(texts)
        piece_offsets = _find_piece_offsets(data, text_offsets)

        locations = np.empty(len(piece_offsets) - 1, np.int64)
        for start in range(0, len(locations), PIECES_PER_BATCH):
            end = start + PIECES_PER_BATCH
            locations[start:end] = self._look_up(data, piece_offsets[start : end + 1])
        counts = locations & 0xFFFFFFFF
        offsets = lengths_to_offsets(counts)
        value_indices = np.repeat((locations >> 32) - offsets[:-1], counts)
        value_indices += np.arange(offsets[-1])
        return (
            self._values.take(value_indices),
            offsets[np.searchsorted(piece_offsets, text_offsets)],
        )

    def _look_up(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the packed location of each piece's values, computing them on a cache miss."""
        lengths = np.minimum(np.diff(offsets), _KEY_BYTES + 1)
        entries = sliding_window_view(data, _CACHE_ENTRY_DTYPE.itemsize)[
            offsets[:-1]
        ].view(np.int64)
        entries &= _KEY_MASKS.take(lengths, axis=0)
        entries.view(np.uint8)[:, _KEY_BYTES] = lengths

        hashes = sum(
            entries[:, index] * factor for index, factor in enumerate(_HASH_FACTORS)
        )
        slots = (hashes >> (64 - SLOT_BITS)) & ((1 << SLOT_BITS) - 1)
        differences = self._entries.take(slots).view(np.int64).reshape(-1, 4)
        differences ^= entries
        locations = differences[:, 3].copy()
        misses = np.flatnonzero(
            (differences[:, 0] | differences[:, 1] | differences[:, 2]) != 0
        )

        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
        new_pieces = pieces.take(misses).dictionary_encode()
        new_locations = self._store(*self._compute(new_pieces.dictionary))
        entries[misses, 3] = locations[misses] = new_locations[
            new_pieces.indices.to_numpy()
        ]
        cacheable = misses[lengths[misses] <= _KEY_BYTES]
        self._entries[slots[cacheable]] = entries.view(_CACHE_ENTRY_DTYPE)[cacheable, 0]
        return locations

    def _store(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        offsets = self._used + offsets
        if offsets[-1] > len(self._values):
            self._values = np.resize(self._values, offsets[-1])
        self._values[self._used : offsets[-1]] = values
        self._used = offsets[-1]
        return offsets[:-1] << 32 | np.diff(offsets)

    def _forget(self) -> None:
        self._entries = np.zeros(1 << SLOT_BITS, _CACHE_ENTRY_DTYPE)
        self._values = np.empty(MOST_STORED_VALUES + (1 << 20), np.int32)
        self._used = 0


def flatten_to_encoded(sequences: Sequence[Sequence[int]]) -> Encoded:
    """Flatten one integer sequence per text into a ``(values, offsets)`` pair."""
    lengths = np.fromiter(map(len, sequences), np.int64, len(sequences))
    return np.fromiter(chain.from_iterable(sequences), np.int32), lengths_to_offsets(
        lengths
    )


def make_per_piece_encoder(
    encode_fn: Callable[[str], Sequence[int]],
) -> CachedPieceEncoder:
    """Create an encoder that calls ``encode_fn`` on each uncached piece."""
    return CachedPieceEncoder(
        lambda pieces: flatten_to_encoded(list(map(encode_fn, decode_utf8(pieces))))
    )


def concatenate_pieces(pieces: pa.Array, max_pieces: int) -> list[str]:
    """Join runs of up to ``max_pieces`` pieces into texts that split back into the same pieces."""
    data, offsets = _to_padded_buffer(pieces)
    is_boundary = ~np.isin(offsets, _find_piece_offsets(data, offsets[-1:]))
    is_boundary[::max_pieces] = is_boundary[-1] = True
    return [
        str(data[start:end], "utf-8") for start, end in pairwise(offsets[is_boundary])
    ]


def _to_padded_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text bytes and offsets, padded so a full cache entry can be read at any offset."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    data = np.zeros(offsets[-1] + _CACHE_ENTRY_DTYPE.itemsize, np.uint8)
    if offsets[-1]:
        packed = pa.concat_arrays([texts]).buffers()[2]
        data[: offsets[-1]] = np.frombuffer(packed, np.uint8, offsets[-1])
    return data, offsets


def _find_piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return piece offsets: text boundaries, and ASCII whitespace after a visible character."""
    text = data[: text_offsets[-1] + 1]
    is_start = (text == 0x20) | ((text >= 0x09) & (text <= 0x0D))
    is_start[1:] &= text[:-1] > 0x20
    follows_ascii = text[1:-1] < 0x80
    for byte in _MULTIBYTE_SPACE_BYTES:
        is_start[2:] &= follows_ascii | (text[:-2] != byte)
    is_start[text_offsets] = True
    return np.flatnonzero(is_start)
