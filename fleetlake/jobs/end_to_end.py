"""End-to-end pipeline from raw polls to validated marts."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetlake.jobs.ingest import CHECKPOINT_PREFIX, RAW_PREFIX, ingest_from_manifests
from fleetlake.jobs.landing import land_snapshots
from fleetlake.jobs.marts import build_marts, check_marts
from fleetlake.jobs.warehouse import load_new_batches
from fleetlake.operators.quality import raise_on_failure
from fleetlake.sources.catalog import ensure_schema
from fleetlake.sources.lake import Lake

log = logging.getLogger(__name__)

LAKE_PREFIX = "processed/transit/vehicles"
SOURCE_TABLE = "vehicle_positions"


def build_stages(
    polls: DataFrame, storage_root: str, schema: str
) -> dict[str, Callable[[], object]]:
    """Return the stages by name, in execution order, for callers that schedule them separately.

    Stages share state only through storage, from which each determines its remaining work.
    """
    spark = polls.sparkSession
    raw_path = f"{storage_root}/{RAW_PREFIX}"
    checkpoint_path = f"{storage_root}/{CHECKPOINT_PREFIX}"
    lake = Lake(spark, f"{storage_root}/{LAKE_PREFIX}")
    source_table = f"{schema}.{SOURCE_TABLE}"

    def load() -> None:
        ensure_schema(spark, schema)
        load_new_batches(lake, source_table, missing_ok=True)

    return {
        "land": lambda: land_snapshots(polls, raw_path),
        "ingest": lambda: ingest_from_manifests(
            spark, raw_path, lake.root, checkpoint_path
        ),
        "load": load,
        "build": lambda: build_marts(spark, source_table, schema),
        "check": lambda: raise_on_failure(check_marts(spark, schema)),
    }


def run_all(polls: DataFrame, storage_root: str, schema: str) -> None:
    """Run the land, ingest, load, build and check stages. Safe to rerun after an interruption.

    Writes files under ``storage_root`` and tables to ``schema``. Raises ``ChecksFailed`` if a
    check fails.
    """
    for name, stage in build_stages(polls, storage_root, schema).items():
        log.info("stage %s", name)
        stage()
