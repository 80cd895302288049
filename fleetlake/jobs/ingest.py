"""Ingest landed snapshots into the lake.

The snapshot ``SLOT/vehicles.json`` in the raw directory is pending until the empty marker
``SLOT.done`` exists in the checkpoint directory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    format_string,
    length,
    lit,
    raise_error,
    regexp_substr,
    try_to_date,
    when,
)

from fleetlake.feeds.vehicles import (
    select_valid_positions,
    parse_vehicle_records,
    select_rejected_records,
)
from fleetlake.jobs.landing import SNAPSHOT_NAME, manifest_folder, stream_manifests
from fleetlake.operators.joins import anti_join_null_safe
from fleetlake.sources.lake import Lake
from fleetlake.sources.objects import (
    list_objects,
    spread_keys,
    with_object_text,
    write_objects,
)
from fleetlake.sources.parquet import PartitionedTable, partition_date
from fleetlake.sources.paths import get_sibling_path, find
from fleetlake.sources.tables import POSITION_KEY
from fleetlake.streaming.runner import run_batches
from fleetlake.workspace import cached, materialize

# Object key prefixes and suffixes for snapshots and their markers within a bucket.
RAW_PREFIX = "raw/transit/vehicles/"
CHECKPOINT_PREFIX = "processed/_checkpoints/"
SNAPSHOT_SUFFIX = f"/{SNAPSHOT_NAME}"
MARKER_SUFFIX = ".done"


@dataclass(frozen=True)
class CatchUp:
    """Number of snapshots and new positions ingested by one run."""

    snapshots: int
    new_positions: int


def catch_up(
    spark: SparkSession,
    raw_path: str,
    lake_path: str,
    checkpoint_path: str,
    quarantine_path: str | None = None,
) -> CatchUp:
    """Merge all pending snapshots into the lake as one batch, then mark them as done.

    Empty and malformed snapshots are marked too, so they do not block later runs. A run that fails
    before marking leaves the snapshots pending, and merging them again is idempotent. Rejected
    records go to ``quarantine_path``, which defaults to a sibling directory of the lake.
    """
    pending = find_pending_slots(
        list_objects(spark, raw_path), list_objects(spark, checkpoint_path)
    )
    # Materialize the backlog so a snapshot that lands mid-run is not marked without being read.
    return ingest_slots(
        materialize(pending, "backlog"),
        raw_path,
        lake_path,
        checkpoint_path,
        quarantine_path,
    )


def ingest_from_manifests(
    spark: SparkSession,
    raw_path: str,
    lake_path: str,
    checkpoint_path: str,
    quarantine_path: str | None = None,
) -> CatchUp:
    """Ingest the slots added to the landing manifests since the last call.

    Unlike ``catch_up``, this lists neither snapshots nor markers, so its cost does not grow with
    history, and it also picks up slots rewritten by a rerun. The stream checkpoint is stored next
    to ``checkpoint_path``. Snapshots written without a manifest require ``catch_up``.
    """
    results = []

    def ingest_batch(manifests: DataFrame, _: int) -> None:
        slots = _extract_slots(manifests, "", SNAPSHOT_SUFFIX).distinct()
        results.append(
            ingest_slots(slots, raw_path, lake_path, checkpoint_path, quarantine_path)
        )

    if find(spark, manifest_folder(raw_path)):
        run_batches(
            stream_manifests(spark, raw_path),
            ingest_batch,
            get_sibling_path(checkpoint_path, "landings"),
        )
    return CatchUp(
        sum(result.snapshots for result in results),
        sum(result.new_positions for result in results),
    )


def ingest_slots(
    slots: DataFrame,
    raw_path: str,
    lake_path: str,
    checkpoint_path: str,
    quarantine_path: str | None = None,
) -> CatchUp:
    """Merge the snapshot of each distinct ``slot``, even if already marked, then write its marker.

    ``slots`` must come from immutable files, such as an inventory or a manifest. A missing
    snapshot fails the run before any marker is written.
    """
    lake = Lake(slots.sparkSession, lake_path)
    lake.recover()
    with cached(slots.select("slot")) as backlog:
        if backlog.isEmpty():
            return CatchUp(snapshots=0, new_positions=0)

        def build_keys(suffix: str) -> DataFrame:
            return backlog.select(concat("slot", lit(suffix)).alias("key"))

        documents = fetch_snapshots(build_keys(SNAPSHOT_SUFFIX), raw_path)
        new_positions = ingest_documents(
            documents, lake, quarantine_path or default_quarantine_path(lake_path)
        )
        markers = spread_keys(build_keys(MARKER_SUFFIX)).withColumn("body", lit(""))
        return CatchUp(
            snapshots=write_objects(markers, checkpoint_path),
            new_positions=new_positions,
        )


def fetch_snapshots(
    keys: DataFrame, raw_path: str, *passthrough_columns: str
) -> DataFrame:
    """Read the snapshot at each ``key`` as ``source`` and ``body``, keeping ``passthrough_columns``.

    A missing snapshot is an error.
    """
    missing_error = raise_error(
        format_string("there is no snapshot %s in %s", "key", lit(raw_path))
    )
    fetched = with_object_text(spread_keys(keys), raw_path, body=col("key"))
    body = coalesce("body", missing_error).alias("body")
    return fetched.select(col("key").alias("source"), *passthrough_columns, body)


def ingest_documents(documents: DataFrame, lake: Lake, quarantine_path: str) -> int:
    """Load snapshots, given as ``source`` and ``body``; return the number of new positions."""
    date_path = regexp_substr(col("source"), lit(r"year=\d{4}/month=\d\d/day=\d\d"))
    run_day = try_to_date(date_path, "'year='yyyy'/month='MM'/day='dd")
    with cached(parse_vehicle_records(documents.select("source", "body"))) as records:
        quarantine_records(
            records.withColumn("run_day", run_day), quarantine_path, "source"
        )
        return lake.merge(select_valid_positions(records))


def quarantine_records(records: DataFrame, path: str, source: str) -> None:
    """Append rejected records to the quarantine table, skipping those already present.

    The table is partitioned by ``run_day``, so a batch is deduplicated against only its own days.
    """
    rejects = select_rejected_records(records, source, "run_day")
    partitioning = {"run_date": partition_date("run_day")}
    schema = rejects.schema.toNullable().toDDL()
    table = PartitionedTable(records.sparkSession, path, schema, partitioning)
    table.append_missing(rejects, [source, "entry_index"])


def default_quarantine_path(lake_path: str) -> str:
    """Return the default quarantine directory for a lake."""
    return get_sibling_path(lake_path, "quarantine")


def read_raw_snapshots(spark: SparkSession, raw_path: str) -> DataFrame:
    """Read the ``key`` and ``body`` of every snapshot under ``raw_path``, processed or not."""
    snapshots = list_objects(spark, raw_path).filter(
        col("key").endswith(SNAPSHOT_SUFFIX)
    )
    return with_object_text(spread_keys(snapshots), raw_path, body=col("key"))


def find_pending_slots(
    raw_keys: DataFrame,
    checkpoint_keys: DataFrame,
    raw_prefix: str = "",
    checkpoint_prefix: str = "",
) -> DataFrame:
    """Return each ``slot`` with a snapshot but no marker, from two listings with a ``key`` column."""
    landed = _extract_slots(raw_keys, raw_prefix, SNAPSHOT_SUFFIX).select("slot")
    return landed.join(
        _extract_slots(checkpoint_keys, checkpoint_prefix, MARKER_SUFFIX),
        "slot",
        "left_anti",
    )


def find_pending_slots_in_inventory(inventory: DataFrame) -> DataFrame:
    """Run ``find_pending_slots`` on an inventory's ``object_key`` to avoid listing the bucket."""
    keys = inventory.select(col("object_key").alias("key"))
    return find_pending_slots(keys, keys, RAW_PREFIX, CHECKPOINT_PREFIX)


def find_pending_files(inventory: DataFrame, store_root: str) -> DataFrame:
    """Return a bucket inventory's pending snapshots and their marker keys, sorted by object key."""
    object_key = concat(lit(RAW_PREFIX), "slot", lit(SNAPSHOT_SUFFIX))
    return (
        find_pending_slots_in_inventory(inventory)
        .select(
            object_key.alias("object_key"),
            concat(lit(store_root), object_key).alias("uri"),
            concat(lit(CHECKPOINT_PREFIX), "slot", lit(MARKER_SUFFIX)).alias(
                "marker_key"
            ),
        )
        .orderBy("object_key")
    )


def get_slot_timestamps(inventory: DataFrame) -> DataFrame:
    """Return each ``slot`` in a bucket inventory with its ``landed_at`` and ``marked_at``, if any."""
    listing = inventory.select(col("object_key").alias("key"), "modified_at")
    landed = _extract_slots(listing, RAW_PREFIX, SNAPSHOT_SUFFIX).toDF(
        "slot", "landed_at"
    )
    marked = _extract_slots(listing, CHECKPOINT_PREFIX, MARKER_SUFFIX).toDF(
        "slot", "marked_at"
    )
    return landed.join(marked, "slot", "full")


def audit_markers(inventory: DataFrame) -> DataFrame:
    """Return the slots in a bucket inventory whose snapshot and marker are inconsistent.

    ``finding`` is ``pending`` for a snapshot without a marker, ``snapshot_lost`` for a marker
    without a snapshot, and ``rewritten`` for a snapshot that is newer than its marker.
    """
    finding = (
        when(col("marked_at").isNull(), "pending")
        .when(col("landed_at").isNull(), "snapshot_lost")
        .when(col("landed_at") > col("marked_at"), "rewritten")
    )
    return (
        get_slot_timestamps(inventory)
        .withColumn("finding", finding)
        .dropna(subset="finding")
    )


def find_rewritten_slots(inventory: DataFrame) -> DataFrame:
    """Return the slots rewritten by a rerun after being marked, which ``catch_up`` skips."""
    return audit_markers(inventory).filter(col("finding") == "rewritten").select("slot")


def find_missing_positions(
    objects: DataFrame, stored_positions: DataFrame
) -> DataFrame:
    """Return the position keys present in a marked snapshot but missing from ``stored_positions``.

    ``objects`` is a bucket inventory with each object's ``body``. Warehouse checks cannot detect
    these rows because they were never loaded. A row is ``recoverable`` if it also appears in a
    pending or rewritten snapshot, so a later ingest can still load it.
    """
    listing = objects.select(
        col("object_key").alias("key"), "object_key", "modified_at", "body"
    )
    markers = _extract_slots(
        listing.select("key", "modified_at"), CHECKPOINT_PREFIX, MARKER_SUFFIX
    )
    records = parse_vehicle_records(
        _extract_slots(listing, RAW_PREFIX, SNAPSHOT_SUFFIX)
    )
    valid_records = records.filter(col("reason").isNull())
    valid_records = valid_records.select(
        *POSITION_KEY, "slot", "object_key", "modified_at"
    ).distinct()
    is_marked = col("marked_at").isNotNull()
    return (
        anti_join_null_safe(valid_records, stored_positions, POSITION_KEY)
        .join(markers.toDF("slot", "marked_at"), "slot", "left")
        .groupBy(*POSITION_KEY)
        .agg(
            count_if(is_marked).alias("marked_snapshots"),
            F.min(when(is_marked, col("object_key"))).alias("first_object_key"),
            bool_or(~is_marked | (col("modified_at") > col("marked_at"))).alias(
                "recoverable"
            ),
        )
        .filter(col("marked_snapshots") > 0)
    )


def _extract_slots(listing: DataFrame, prefix: str, suffix: str) -> DataFrame:
    """Keep rows whose ``key`` is ``prefix + slot + suffix``, replacing ``key`` with ``slot``."""
    key = col("key")
    slot_length = length(key) - len(prefix) - len(suffix)
    matching = listing.filter(
        key.startswith(prefix) & key.endswith(suffix) & (slot_length > 0)
    )
    slot = key.substr(lit(len(prefix) + 1), slot_length)
    return matching.select(slot.alias("slot"), "*").drop("key")
