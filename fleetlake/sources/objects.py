"""List, read and write objects by exact key from Spark tasks.

The raw store relies on a naming convention: ``.../vehicles.json`` is a snapshot and an empty
``....done`` file marks it as processed. Spark's file sources cannot set output file names, skip
empty files and collect the whole listing on the driver. Here, listings and contents are DataFrames,
and tasks access the store through Arrow file systems: local and mounted disks, S3, GCS, Azure, HDFS.
"""

from __future__ import annotations

import posixpath
import re
import sys
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import BinaryType, StructField, StructType

from fleetlake.session import get_shuffle_partitions

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOLDERS_PER_TASK = 4
MAX_CONCURRENT_REQUESTS = 16
OBJECTS_PER_BATCH = 64
KEYS_PER_BATCH = 10_000
STORES_WITH_ATOMIC_PUT = {"s3", "gcs"}


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """List the relative ``key`` of every object under ``root``. A missing root yields no rows.

    A single task traverses folders breadth-first until it has found a few per task. These are then
    distributed across the cluster and listed in parallel, regardless of directory depth.
    """
    uri = _qualify_path(spark, root)
    target_folder_count = FOLDERS_PER_TASK * get_shuffle_partitions(spark)

    def list_top_levels(store: _ObjectStore, start_folder: str) -> Iterator[str]:
        folders = deque([start_folder])
        while 0 < len(folders) < target_folder_count:
            for key in store.keys(folders.popleft(), recursive=False):
                if _is_folder(key):
                    folders.append(key)
                else:
                    yield key
        yield from folders

    def make_folder_expander(
        list_folder: Callable[[_ObjectStore, str], Iterator[str]],
    ) -> Callable:
        def expand_folders(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            store = _ObjectStore(uri)
            for batch in batches:
                keys = batch["key"].to_pylist()
                yield from _batch_keys(key for key in keys if not _is_folder(key))
                for folder in filter(_is_folder, keys):
                    yield from _batch_keys(list_folder(store, folder))

        return expand_folders

    return (
        spark.range(1, numPartitions=1)
        .select(lit("").alias("key"))
        .mapInArrow(make_folder_expander(list_top_levels), "key string")
        .transform(spread_keys)
        .mapInArrow(make_folder_expander(_ObjectStore.keys), "key string")
    )


def spread_keys(df: DataFrame, key: str = "key") -> DataFrame:
    """Repartition by ``key`` with an explicit count, or Spark would coalesce small partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), key)


def with_object_text(df: DataFrame, root: str, **keys: Column) -> DataFrame:
    """Add a column per keyword with the text of the object at that key, or null if missing."""
    uri = _qualify_path(df.sparkSession, root)
    names = list(keys)

    def fetch_objects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = _ObjectStore(uri)
        for batch in _split_batches(batches):
            output_batch = batch.drop_columns(names)
            for name in names:
                contents = store.for_each(store.get, batch[name].to_pylist())
                output_batch = output_batch.append_column(
                    name, pa.array(contents, pa.binary())
                )
            yield output_batch

    schema = StructType(
        [*df.schema, *(StructField(name, BinaryType()) for name in names)]
    )
    fetched_df = df.withColumns(keys).mapInArrow(fetch_objects, schema)
    return fetched_df.withColumns({name: col(name).cast("string") for name in names})


def write_objects(objects_df: DataFrame, root: str) -> int:
    """Write each row's ``body`` to its ``key`` under ``root`` and return the number written.

    Keys must be unique. Each write is atomic and overwrites any existing object,
    so task retries are idempotent.
    """
    uri = _qualify_path(objects_df.sparkSession, root)

    def put_objects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = _ObjectStore(uri)
        written_count = 0
        for batch in _split_batches(batches):
            store.for_each(
                store.put, batch["key"].to_pylist(), batch["body"].to_pylist()
            )
            written_count += batch.num_rows
        yield pa.record_batch({"stored": [written_count]})

    contents_df = objects_df.select(
        "key", coalesce("body", lit("")).cast("binary").alias("body")
    )
    return (
        contents_df.mapInArrow(put_objects, "stored long")
        .agg(F.sum("stored"))
        .first()[0]
        or 0
    )


class _ObjectStore:
    """Per-task object store client rooted at ``uri``."""

    # Key segments that cannot appear verbatim in a path are escaped with an extra "%" prefix.
    RESERVED_PART = re.compile(r"%*\.{0,2}")

    def __init__(self, uri: str) -> None:
        if uri.startswith("file:"):
            self.files = fs.LocalFileSystem()
            root = "/" + uri.removeprefix("file:").lstrip("/")
        else:
            self.files, root = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
        self.root = root.rstrip("/")

    def keys(self, folder: str, recursive: bool = True) -> Iterator[str]:
        """Yield keys under ``folder``. Unless ``recursive``, yield subfolders unexpanded."""
        path = self._path(folder[:-1]) if folder else self.root
        selector = fs.FileSelector(path, allow_not_found=True, recursive=recursive)
        for entry in self.files.get_file_info(selector):
            if entry.is_file:
                yield self._key(entry.path)
            elif not recursive:
                yield self._key(entry.path) + "/"

    def get(self, key: str) -> bytes | None:
        try:
            with self.files.open_input_stream(
                self._path(key), compression=None
            ) as stream:
                return stream.read()
        except FileNotFoundError:
            return None

    def put(self, key: str, content: bytes) -> None:
        path = write_path = self._path(key)
        if self.files.type_name not in STORES_WITH_ATOMIC_PUT:
            folder = posixpath.dirname(path)
            self.files.create_dir(folder)
            write_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
        with self.files.open_output_stream(write_path, compression=None) as stream:
            stream.write(content)
        if write_path != path:
            self.files.move(write_path, path)

    def for_each(self, request_fn: Callable, *arg_lists: list) -> list:
        """Map ``request_fn`` over the arguments, concurrently for remote stores to hide latency."""
        if self.files.type_name == "local":
            return list(map(request_fn, *arg_lists))
        with ThreadPoolExecutor(MAX_CONCURRENT_REQUESTS) as pool:
            return list(pool.map(request_fn, *arg_lists))

    def _path(self, key: str) -> str:
        parts = (
            f"%{p}" if self.RESERVED_PART.fullmatch(p) else p for p in key.split("/")
        )
        return "/".join([self.root, *parts])

    def _key(self, path: str) -> str:
        parts = path[len(self.root) + 1 :].split("/")
        return "/".join(p[1:] if self.RESERVED_PART.fullmatch(p) else p for p in parts)


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to the fully qualified URI that Spark's readers would use."""
    if re.match(r"[A-Za-z][\w+.-]*:/", path):
        return path
    default_fs = spark.sql("SET fs.defaultFS").first().value
    if default_fs.startswith("file:"):
        return f"file:{Path(path).resolve()}"
    if not path.startswith("/"):
        raise ValueError(f"give an absolute path or a URI, not {path!r}")
    return default_fs.rstrip("/") + path


def _is_folder(key: str) -> bool:
    return key == "" or key.endswith("/")


def _batch_keys(keys: Iterator[str]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(keys, KEYS_PER_BATCH)):
        yield pa.record_batch({"key": chunk})


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to limit how many objects a task holds in memory at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, OBJECTS_PER_BATCH):
            yield batch.slice(start, OBJECTS_PER_BATCH)
