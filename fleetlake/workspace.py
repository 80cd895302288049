"""Storage for intermediate results that survives executor loss.

The workspace is the shared directory set by ``spark.checkpoint.dir``. Results are read from it
lazily, so this library never deletes its contents; configure a retention policy on the directory.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetlake.session import is_single_machine, session_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Without this, even a small batch is cached and read with as many tasks as the largest shuffle.
CACHE_REPARTITION_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def get_workspace_root(spark: SparkSession) -> str:
    """Return the workspace root, which must be configured unless running on a single machine."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="fleetlake-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def generate_unique_name(purpose: str) -> str:
    """Generate a directory, schema or view name that is unique across runs."""
    return f"{purpose}_{uuid.uuid4().hex[:12]}"


def generate_workspace_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique workspace path without creating the directory."""
    return f"{get_workspace_root(spark)}/{generate_unique_name(purpose)}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the workspace and read it back, so it is computed only once.

    This truncates the lineage and lets Spark plan downstream joins from the table's actual size.
    """
    path = generate_workspace_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the context. Lost cache blocks are recomputed."""
    if df.is_cached:
        yield df
        return
    with session_settings(df.sparkSession, CACHE_REPARTITION_SETTINGS):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()
