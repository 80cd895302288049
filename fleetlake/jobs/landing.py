"""Land API responses in the raw store.

Each slot, such as one feed in one hour, is a directory with two objects: the response as
single-line JSON, and a receipt identifying the poll it came from. A slot keeps its latest accepted
poll, even when polls are replayed or landed out of order.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    format_string,
    from_json,
    get,
    get_json_object,
    inline,
    length,
    lit,
    sha2,
    struct,
    substring_index,
    to_json,
    transform,
    url_encode,
    when,
)

from fleetlake.feeds.envelope import error_message, is_accepted, parse_response
from fleetlake.feeds.routes import extract_lookup_entries
from fleetlake.feeds.weather import select_geocoded_payloads
from fleetlake.functions.json_text import on_one_line
from fleetlake.functions.times import day_folder, hour_folder
from fleetlake.operators.dedup import deduplicate_by_max
from fleetlake.sources.objects import (
    list_objects,
    spread_keys,
    with_object_text,
    write_objects,
)
from fleetlake.sources.paths import get_sibling_path
from fleetlake.streaming.runner import stream_table
from fleetlake.workspace import cached

log = logging.getLogger(__name__)

SNAPSHOT_NAME = "vehicles.json"
ROUTE_LIST_NAME = "routes.json"
WEATHER_NAME = "raw.json"
# The underscore hides receipts from Spark's file readers.
RECEIPT_NAME = "_receipt.json"

POLL_ORDER = ("run_ts", "poll_id")
POLL_FIELDS = "run_ts timestamp_ntz, poll_id bigint"
RECEIPT_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
MAX_FOLDER_NAME_LENGTH = 200


def land_snapshots(polls: DataFrame, root: str) -> int:
    """Land vehicle polls by run hour and feed; return the number of slots written."""
    slot = format_string("%s/feed=%d/", hour_folder(col("run_ts")), "feed_id")
    accepted_polls = polls.filter(is_accepted()).select(
        slot.alias("slot"), "feed_id", *POLL_ORDER, "body"
    )
    return _write_latest_payloads(accepted_polls, root, SNAPSHOT_NAME, _service_error())


def read_landed_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Read each landed snapshot with its feed, hour folder, poll ID and any error message."""
    return _read_landed(spark, root, SNAPSHOT_NAME, "feed_id bigint", depth=4).select(
        "feed_id", "folder", "poll_id", "body", _service_error().alias("error_message")
    )


def land_route_list(polls: DataFrame, root: str) -> int:
    """Overwrite the stored route list with the latest; return 1 if one was written."""
    accepted_polls = polls.filter(is_accepted()).select(
        lit("").alias("slot"), *POLL_ORDER, "body"
    )
    return _write_latest_payloads(
        accepted_polls, root, ROUTE_LIST_NAME, _service_error()
    )


def read_route_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Read the entries of the stored route list; the result is empty if none has been landed."""
    route_list = with_object_text(
        spark.range(1, numPartitions=1), root, body=lit(ROUTE_LIST_NAME)
    )
    return extract_lookup_entries(route_list.dropna(subset="body"))


def land_weather(polls: DataFrame, root: str) -> int:
    """Land weather payloads by run day and place; return the number of slots written."""
    encoded = url_encode("place")
    hashed = sha2("place", 256)
    place = when(length(encoded) <= MAX_FOLDER_NAME_LENGTH, encoded).otherwise(hashed)
    slot = format_string("%s/place=%s/", day_folder(col("run_ts")), place)
    error = get_json_object("body", "$.reason")
    return _write_latest_payloads(
        select_geocoded_payloads(polls).withColumn("slot", slot),
        root,
        WEATHER_NAME,
        error,
    )


def read_landed_weather(spark: SparkSession, root: str) -> DataFrame:
    """Read each landed weather payload with its place, day folder, poll ID, coordinates and month."""
    fields = "place string, latitude double, longitude double, start_date date, end_date date"
    return _read_landed(spark, root, WEATHER_NAME, fields, depth=3).select(
        "place",
        "folder",
        "poll_id",
        "latitude",
        "longitude",
        "start_date",
        "end_date",
        "body",
    )


def announce(keys: DataFrame, root: str) -> None:
    """Append each written object's ``key`` to the manifests for ``root``, for streams to consume."""
    keys.select("key").write.parquet(manifest_folder(root), mode="append")


def stream_manifests(
    spark: SparkSession, root: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream each manifest ``key``. The source lists and tracks one file per run, not per poll."""
    return stream_table(spark, manifest_folder(root), "key string", files_per_batch)


def manifest_folder(root: str) -> str:
    """Return the directory of manifests, which list the keys each run landed under ``root``."""
    return get_sibling_path(root, "manifests")


def _write_latest_payloads(
    accepted_polls: DataFrame, root: str, name: str, error: Column
) -> int:
    """Write the latest ``body`` for each ``slot`` unless the same or a newer poll is stored.

    Receipts are written last, so a slot interrupted by a failure is retried on the next run.

    All other columns are stored in the receipt. Responses that report an ``error`` are still
    landed, to preserve what the service returned, and the errors are logged.
    """
    receipt_key = concat("slot", lit(RECEIPT_NAME))
    latest_polls = spread_keys(
        deduplicate_by_max(accepted_polls, ["slot"], POLL_ORDER), "slot"
    )
    with_receipts = with_object_text(latest_polls, root, stored=receipt_key)
    stored_poll = from_json("stored", POLL_FIELDS, RECEIPT_FORMAT)
    receipt = struct(
        *(column for column in accepted_polls.columns if column not in ("slot", "body"))
    )
    key = concat("slot", lit(name)).alias("key")
    with cached(
        with_receipts.filter(stored_poll.isNull() | (stored_poll < struct(*POLL_ORDER)))
    ) as pending:
        errors = pending.select(error.alias("error"))
        slot_count, error_count, sample_error = errors.agg(
            count("*"), count("error"), F.max("error")
        ).first()
        if slot_count:
            write_objects(
                pending.select(key, on_one_line(col("body")).alias("body")), root
            )
            announce(pending.select(key).hint("rebalance"), root)
            receipts = pending.select(receipt_key, to_json(receipt, RECEIPT_FORMAT))
            write_objects(receipts.toDF("key", "body"), root)
    if error_count:
        log.warning(
            "%d of %d landed answers report an error, such as %r",
            error_count,
            slot_count,
            sample_error,
        )
    return slot_count


def _read_landed(
    spark: SparkSession, root: str, name: str, fields: str, depth: int
) -> DataFrame:
    """Read each slot's ``body``, receipt and ``folder`` (the first ``depth`` path segments)."""
    key = col("key")
    receipts = list_objects(spark, root).filter(key.endswith(f"/{RECEIPT_NAME}"))
    document_key = concat(substring_index(key, "/", depth + 1), lit(f"/{name}"))
    landed = with_object_text(
        spread_keys(receipts), root, receipt=key, body=document_key
    )
    return landed.select(
        substring_index(key, "/", depth).alias("folder"),
        inline(array(from_json("receipt", f"{POLL_FIELDS}, {fields}", RECEIPT_FORMAT))),
        "body",
    )


def _service_error() -> Column:
    return get(transform(array(parse_response(col("body"))), error_message), 0)
