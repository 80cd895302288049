"""Helpers for running NumPy code on Arrow batches in Spark tasks with bounded memory."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1024

T = TypeVar("T")


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes. Null becomes empty, and invalid sequences become U+FFFD."""
    return make_valid_utf8(coalesce(text, lit(""))).cast("binary")


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode an array of UTF-8 bytes into strings."""
    return list(map(bytes.decode, texts.to_numpy(zero_copy_only=False)))


def slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts that fit the CPU cache. An oversized text gets its own slice."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_end = (
            int(
                np.searchsorted(
                    byte_offsets, byte_offsets[start] + SLICE_BYTES, "right"
                )
            )
            - 1
        )
        end = min(max(byte_limit_end, start + 1), start + SLICE_ROWS)
        yield slice(start, end)
        start = end


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to slices of a text column, passed as UTF-8 bytes with nulls as empty."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[row_slice]) for row_slice in slices(texts)])

    return arrow_udf(apply_to_slices, return_type)(encode_utf8(text))


def per_worker(spark: SparkSession, build: Callable[[], T]) -> Callable[[], T]:
    """Broadcast the ``build`` factory and return a getter that lazily builds its value in tasks.

    Each Python worker builds the value once and reuses it, including any internal cache, across
    the job's tasks. The caller is responsible for the size of the objects ``build`` captures.
    """
    broadcast_state = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(build)})

    def get_or_build() -> T:
        worker_state = broadcast_state.value
        if "built" not in worker_state:
            # A value built by an earlier job may hold a large cache in a reference cycle.
            gc.collect()
            worker_state["built"] = cloudpickle.loads(worker_state["recipe"])()
        return worker_state["built"]

    return get_or_build


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the ``offsets`` of consecutive runs."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal ``keys``, followed by the final end offset."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)
