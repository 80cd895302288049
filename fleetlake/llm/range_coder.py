"""Compress blocks of token ids with a range coder and an adaptive context-mixing model.

A block is split into lanes of consecutive ids. Each lane has its own coder and all lanes share one
model. Each step codes one id per lane, so it takes only a few vectorized operations. The model is
reset for every block and uses only integers, so blocks decode independently on any machine.

Layout (little-endian): the CRC-32 of the remaining bytes; ``TKR1``; the vocabulary size, id count,
lane count and CRC-32 of the ids, as 32-bit integers; then the coders' 32-bit words, in the order
the decoder reads them.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TKR1"
# Use a prime. A power of two makes all lanes contend for the same CPU cache lines. A multiple of a
# repeated record's length puts the lanes in lockstep, so they cannot learn from each other.
IDS_PER_LANE = 499

FREQUENCY_BITS = 20
WEIGHT_BITS = 8
PROBABILITY_BITS = FREQUENCY_BITS + WEIGHT_BITS
MAX_VOCABULARY_SIZE = 1 << (FREQUENCY_BITS - 1)
PAIR_CONTEXTS = 1 << 18
CONFIDENCE_BITS = 3
MAX_CONFIDENCE = (1 << CONFIDENCE_BITS) - 1
MIXER_CONTEXTS = 2 << (2 * CONFIDENCE_BITS)

WORD_BITS = 32
FULL_RANGE = 1 << 62
MIN_RANGE = FULL_RANGE >> WORD_BITS

_CRC_BYTES = 4
_HEADER_FORMAT = "<4sIIII"


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Compress token ids in the range ``[0, vocab_size)``."""
    if (
        not 0
        <= ids.min(initial=0)
        <= ids.max(initial=0)
        < vocab_size
        <= MAX_VOCABULARY_SIZE
    ):
        raise ValueError(
            f"ids must lie below a vocabulary size of at most {MAX_VOCABULARY_SIZE}"
        )
    num_lanes = max(1, -(-len(ids) // IDS_PER_LANE))
    padded = np.pad(ids.astype(np.int32, copy=False), (0, -len(ids) % num_lanes))
    model = ContextMixer(vocab_size, num_lanes)
    encoder = RangeEncoder(num_lanes, len(padded))
    for step_ids in padded.reshape(num_lanes, -1).T.copy():
        encoder.write(*model.interval(step_ids))
        model.learn(step_ids)
    body = struct.pack(
        _HEADER_FORMAT, MAGIC, vocab_size, len(ids), num_lanes, _ids_checksum(ids)
    )
    body += encoder.finish()
    return _crc_bytes(body) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block's ids. Raise ``CorruptBlockError`` if its bytes or ids fail their checksum."""
    body_checksum = block[:_CRC_BYTES]
    body = block[_CRC_BYTES:]
    if not body.startswith(MAGIC) or body_checksum != _crc_bytes(body):
        raise CorruptBlockError("a token block does not match its checksum")
    _, vocab_size, num_ids, num_lanes, ids_checksum = struct.unpack_from(
        _HEADER_FORMAT, body
    )
    model = ContextMixer(vocab_size, num_lanes)
    decoder = RangeDecoder(num_lanes, body[struct.calcsize(_HEADER_FORMAT) :])
    ids_by_step = np.empty((-(-num_ids // num_lanes), num_lanes), np.int32)
    for step_ids in ids_by_step:
        step_ids[:] = model.locate(decoder.peek())
        decoder.consume(*model.interval(step_ids))
        model.learn(step_ids)
    ids = ids_by_step.T.ravel()[:num_ids]
    if _ids_checksum(ids) != ids_checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids


def _crc_bytes(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(_CRC_BYTES, "little")


def _ids_checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<i4"))


class _MajorityVotePredictor:
    """Tracks a running majority-vote candidate id and its confidence counter for each context."""

    def __init__(self, num_contexts: int):
        self._table = np.zeros(num_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts = contexts.astype(np.intp)
        self._entries = self._table.take(self._contexts)
        self.ids = self._entries >> CONFIDENCE_BITS
        self.trust = self._entries & MAX_CONFIDENCE

    def learn(self, ids: np.ndarray) -> np.ndarray:
        """Update the table with the observed ``ids`` and return a mask of correct predictions."""
        is_hit = ids == self.ids
        confidence = np.minimum(self.trust + is_hit - ~is_hit, MAX_CONFIDENCE)
        candidates = self.ids + (confidence < 0) * (ids - self.ids)
        self._table.put(
            self._contexts, candidates << CONFIDENCE_BITS | np.maximum(confidence, 0)
        )
        return is_hit


class ContextMixer:
    """Models the probability of each lane's next id as a weighted sum of three predictions.

    Order 0 is a frequency table of all ids. Orders 1 and 2 predict a single id from the previous
    one and two ids. Weights are learned per mixer context: the confidence of both predictors and
    whether they agree. Frequencies and weights are recomputed after 1, 2, 4, ... steps.
    """

    def __init__(self, vocab_size: int, num_lanes: int):
        self._first = _MajorityVotePredictor(vocab_size)
        self._second = _MajorityVotePredictor(PAIR_CONTEXTS)
        self._surprises = np.zeros(vocab_size, np.int64)
        # Per mixer context, count how often neither order, only order 1, only order 2 or both were
        # correct. Each predictor's confidence serves as the prior for unseen contexts.
        confidences = np.divmod(np.arange(MIXER_CONTEXTS) >> 1, MAX_CONFIDENCE + 1)
        self._outcomes = np.column_stack(np.broadcast_arrays(3, *confidences, 0))
        self._recent: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps = 0
        self._last = np.zeros(num_lanes, np.int32)
        self._renew()
        self._predict(self._last)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each id's interval, out of ``2 ** PROBABILITY_BITS``."""
        index = ids.astype(np.intp)
        start = self._base_weight * self._starts.take(index)
        width = self._base_weight * self._frequencies.take(index)
        for predicted, mass in self._peaks:
            start += mass * (ids > predicted)
            width += mass * (ids == predicted)
        return start, width

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain ``points``.

        Subtracts the order-1 and order-2 probability masses, then looks up the order-0 table.
        """
        (order1_ids, order1_mass), (order2_ids, order2_mass) = self._peaks
        order1_start = self._base_weight * self._starts.take(
            order1_ids
        ) + order2_mass * (order1_ids > order2_ids)
        order2_start = self._base_weight * self._starts.take(
            order2_ids
        ) + order1_mass * (order1_ids <= order2_ids)
        order0_points = points - np.minimum(
            np.maximum(points - order1_start, 0), order1_mass
        )
        order0_points -= np.minimum(np.maximum(points - order2_start, 0), order2_mass)
        if self._id_at is None:
            vocab_size = len(self._frequencies)
            ids = np.arange(vocab_size, dtype=np.min_scalar_type(vocab_size))
            self._id_at = ids.repeat(self._frequencies)
        return self._id_at.take(order0_points // self._base_weight)

    def learn(self, ids: np.ndarray) -> None:
        """Update the model with one step's ids and predict the next step."""
        outcomes = self._first.learn(ids) + self._second.learn(ids) * np.int32(2)
        self._recent.append((ids, self._situations << 2 | outcomes))
        self._steps += 1
        if self._steps.bit_count() == 1:
            self._count_recent()
            self._renew()
        self._predict(ids)

    def _predict(self, ids: np.ndarray) -> None:
        order1, order2 = self._first, self._second
        order1.predict(ids)
        order2.predict((self._last * 162_013 + ids) & (PAIR_CONTEXTS - 1))
        self._last = ids
        predictions_agree = order1.ids == order2.ids
        self._situations = (
            order1.trust << CONFIDENCE_BITS | order2.trust
        ) << 1 | predictions_agree
        index = self._situations.astype(np.intp)
        order1_mass, order2_mass = (masses.take(index) for masses in self._masses)
        self._peaks = ((order1.ids, order1_mass), (order2.ids, order2_mass))
        self._base_weight = (
            (1 << PROBABILITY_BITS) - order1_mass - order2_mass
        ) >> FREQUENCY_BITS

    def _count_recent(self) -> None:
        """Flush buffered steps into the counts. Order 0 counts only ids both predictors missed."""
        ids, outcomes = map(np.concatenate, zip(*self._recent, strict=True))
        self._recent.clear()
        self._outcomes += np.bincount(outcomes, minlength=self._outcomes.size).reshape(
            -1, 4
        )
        missed_ids = ids.compress((outcomes & 3) == 0)
        self._surprises += np.bincount(missed_ids, minlength=len(self._surprises))

    def _renew(self) -> None:
        """Recompute frequencies and weights, keeping each frequency and the order-0 weight >= 1."""
        counts = 16 * self._surprises + 1
        frequencies = 1 + counts * ((1 << FREQUENCY_BITS) - len(counts)) // counts.sum()
        frequencies[: (1 << FREQUENCY_BITS) - frequencies.sum()] += 1
        self._frequencies = frequencies.astype(np.int32)
        self._starts = (np.cumsum(frequencies) - frequencies).astype(np.int32)
        self._id_at = None

        _, order1_only_hits, order2_only_hits, shared_hits = self._outcomes.T
        hits = np.stack((order1_only_hits, order2_only_hits + shared_hits))
        weights = (hits << WEIGHT_BITS) // (self._outcomes.sum(axis=1) + 1)
        self._masses = (weights << FREQUENCY_BITS).astype(np.int32)


class RangeEncoder:
    """Runs one range coder per lane, interleaving their output into a single stream of words.

    Each lane's code is a big integer whose digits are its words. The last digit accumulates values
    even beyond the word size, and carry propagation is deferred until ``finish``.
    """

    def __init__(self, num_lanes: int, num_symbols: int):
        self._range = np.full(num_lanes, FULL_RANGE)
        self._low = np.zeros(num_lanes, np.int64)
        self._digits = np.zeros(2 * num_lanes + num_symbols, np.int64)
        self._digit_before = np.empty(len(self._digits), np.int64)
        self._digit_before[num_lanes : 2 * num_lanes] = np.arange(num_lanes)
        self._last_digit = np.arange(num_lanes, 2 * num_lanes)
        self._used = 2 * num_lanes

    def write(self, start: np.ndarray, width: np.ndarray) -> None:
        scale = self._range >> PROBABILITY_BITS
        self._low += scale * start
        self._range = scale * width
        renorm_lanes = np.flatnonzero(self._range < MIN_RANGE)
        flush_indices = self._last_digit[renorm_lanes]
        end = self._used + len(renorm_lanes)
        self._digits[flush_indices] = self._low[renorm_lanes]
        self._digit_before[self._used : end] = flush_indices
        self._last_digit[renorm_lanes] = np.arange(self._used, end)
        self._low[renorm_lanes] = 0
        self._range[renorm_lanes] <<= WORD_BITS
        self._used = end

    def finish(self) -> bytes:
        self._digits[self._last_digit] = self._low
        digits = self._digits[: self._used]
        overflow_indices = np.flatnonzero(digits >> WORD_BITS)
        while len(overflow_indices):
            carries = digits[overflow_indices] >> WORD_BITS
            previous_indices = self._digit_before[overflow_indices]
            digits[overflow_indices] &= (1 << WORD_BITS) - 1
            digits[previous_indices] += carries
            overflow_indices = previous_indices[
                digits[previous_indices] >> WORD_BITS > 0
            ]
        return digits.astype("<u4").tobytes()


class RangeDecoder:
    """Decodes the output of a ``RangeEncoder`` one step at a time."""

    def __init__(self, num_lanes: int, data: bytes):
        self._words = np.frombuffer(data, "<u4").astype(np.int64)
        self._range = np.full(num_lanes, FULL_RANGE)
        self._code = (
            self._words[:num_lanes] << WORD_BITS
            | self._words[num_lanes : 2 * num_lanes]
        )
        self._used = 2 * num_lanes

    def peek(self) -> np.ndarray:
        """Return a point in each lane's next encoded interval without consuming it."""
        return (self._code // (self._range >> PROBABILITY_BITS)).astype(np.int32)

    def consume(self, start: np.ndarray, width: np.ndarray) -> None:
        scale = self._range >> PROBABILITY_BITS
        self._code -= scale * start
        self._range = scale * width
        renorm_lanes = np.flatnonzero(self._range < MIN_RANGE)
        end = self._used + len(renorm_lanes)
        self._code[renorm_lanes] = (
            self._code[renorm_lanes] << WORD_BITS | self._words[self._used : end]
        )
        self._range[renorm_lanes] <<= WORD_BITS
        self._used = end
