"""Command-line entry points for running jobs from a scheduler.

Each command is a function in this module. Parameters after ``spark`` become CLI options, and those
without a default are required. Inputs such as ``--polls`` are Parquet files or directories.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlake import plans
from fleetlake.jobs import (
    archive,
    end_to_end,
    ingest,
    landing,
    marts,
    retail,
    upkeep,
    warehouse,
    weather,
)
from fleetlake.jobs.incremental import IncrementalMarts
from fleetlake.operators.quality import ChecksFailed, raise_on_failure
from fleetlake.session import build_session, session_settings
from fleetlake.sources.jdbc import CONNECTIONS, Database
from fleetlake.sources.lake import Lake
from fleetlake.sources.paths import get_sibling_path
from fleetlake.sources.tables import SCHEMAS
from fleetlake.streaming.counters import (
    STATE_PARTITIONS,
    maintain_delay_windows,
    maintain_feed_health,
)
from fleetlake.streaming.ingest import (
    merge_snapshots_into_lake,
    maintain_latest_state,
    stream_snapshots,
)
from fleetlake.streaming.runner import stream_table
from fleetlake.streaming.sessions import maintain_sessions
from fleetlake.streaming.transitions import maintain_transitions

PASSWORD_VARIABLE = "FLEETLAKE_DB_PASSWORD"
# Views over JDBC tables reference this catalog. A session needs its settings to query them.
DATABASE_CATALOG = "fleet_database"
# Tables must persist across commands. Without a cluster metastore, Spark creates a local one.
PERSISTENT_CATALOG_CONFIG = {"spark.sql.catalogImplementation": "hive"}


def land_vehicles(spark: SparkSession, polls: str, raw: str) -> str:
    """Land vehicle polls in hourly partitions."""
    return f"landed {landing.land_snapshots(_read_parquet_table(spark, polls, 'feed_polls'), raw)} slots"


def land_routes(spark: SparkSession, polls: str, target: str) -> str:
    """Overwrite the stored route list with the latest response."""
    return f"landed {landing.land_route_list(_read_parquet_table(spark, polls, 'route_polls'), target)} lists"


def land_weather(spark: SparkSession, polls: str, target: str) -> str:
    """Land weather payloads in daily partitions."""
    return f"landed {landing.land_weather(_read_parquet_table(spark, polls, 'weather_polls'), target)} slots"


def merge_weather(
    spark: SparkSession, polls: str, target: str, buckets: int | None = None
) -> None:
    """Merge weather payloads into the stored hourly series."""
    weather.merge_readings(
        _read_parquet_table(spark, polls, "weather_polls"), target, buckets
    )


def catch_up(
    spark: SparkSession,
    raw: str,
    lake: str,
    progress: str,
    quarantine: str | None = None,
    inventory: str | None = None,
) -> str:
    """Merge all pending snapshots into the lake, using a file listing or a bucket inventory."""
    if inventory is None:
        return _format_ingest_summary(
            ingest.catch_up(spark, raw, lake, progress, quarantine)
        )
    slots = ingest.find_pending_slots_in_inventory(
        _read_parquet_table(spark, inventory, "bucket_objects")
    )
    return _format_ingest_summary(
        ingest.ingest_slots(slots, raw, lake, progress, quarantine)
    )


def ingest_landed(
    spark: SparkSession,
    raw: str,
    lake: str,
    progress: str,
    quarantine: str | None = None,
) -> str:
    """Merge what land-vehicles has landed since the last run, without listing the store."""
    return _format_ingest_summary(
        ingest.ingest_from_manifests(spark, raw, lake, progress, quarantine)
    )


def merge_rewritten(
    spark: SparkSession, inventory: str, raw: str, lake: str, progress: str
) -> str:
    """Merge snapshots that are newer than their markers, according to a bucket inventory."""
    slots = ingest.find_rewritten_slots(
        _read_parquet_table(spark, inventory, "bucket_objects")
    )
    return _format_ingest_summary(ingest.ingest_slots(slots, raw, lake, progress))


def archive_raw(
    spark: SparkSession,
    inventory: str,
    raw: str,
    target: str,
    before: str,
    removable: str | None = None,
) -> str:
    """Archive snapshots processed before an ISO time; list deletable ones in a new directory."""
    inventory_df = _read_parquet_table(spark, inventory, "bucket_objects")
    cutoff = datetime.fromisoformat(before)
    archived_count = archive.archive_snapshots(inventory_df, raw, target, cutoff)
    if removable:
        archive.removable(inventory_df, target, cutoff).write.parquet(removable)
    return f"archived {archived_count} snapshots"


def compact(
    spark: SparkSession,
    lake: str,
    day: str | None = None,
    quarantine: str | None = None,
) -> str:
    """Compact small files and quarantine duplicate keys, for the whole lake or one ISO date."""
    target_date = date.fromisoformat(day) if day else None
    result = upkeep.compact(
        Lake(spark, lake),
        quarantine or get_sibling_path(lake, "set_aside"),
        target_date,
    )
    return f"repaired {result.partitions} partitions and set {result.removed_rows} rows aside"


def purge(spark: SparkSession, lake: str, columns: str, unwanted: str) -> str:
    """Delete lake rows that match a deletion list on all the given comma-separated columns."""
    result = upkeep.purge(
        Lake(spark, lake), spark.read.parquet(unwanted).select(columns.split(","))
    )
    return f"deleted {result.removed_rows} rows from {result.partitions} partitions"


def load_database(
    spark: SparkSession,
    lake: str,
    url: str,
    table: str,
    user: str | None = None,
    connections: int = CONNECTIONS,
) -> None:
    """Append the whole lake to a JDBC table. The password comes from FLEETLAKE_DB_PASSWORD."""
    warehouse.append_lake(
        Lake(spark, lake), _build_database(url, user, connections), table
    )


def load_new(spark: SparkSession, lake: str, table: str) -> None:
    """Append positions ingested into the lake since the last load to a catalog table."""
    warehouse.load_new_batches(Lake(spark, lake), table)


def build_marts(spark: SparkSession, source_table: str, schema: str) -> None:
    """Create the staging and transition views and materialize both marts."""
    marts.build_marts(spark, source_table, schema)


def build_marts_from_database(
    spark: SparkSession,
    url: str,
    table: str,
    schema: str,
    user: str | None = None,
    connections: int = CONNECTIONS,
    split_on: str = "hour",
    split_below: int = 24,
) -> str:
    """Build and validate the marts from a JDBC SCHEMA.TABLE, using partitioned reads."""
    database = _build_database(url, user, connections).split(
        split_on, range(split_below)
    )
    with session_settings(spark, database.catalog_settings(DATABASE_CATALOG)):
        marts.build_marts(spark, f"{DATABASE_CATALOG}.{table}", schema)
        return check_marts(spark, schema)


def refresh_marts(
    spark: SparkSession, positions: str, target: str, buckets: int | None = None
) -> None:
    """Apply one batch of positions to the incremental marts."""
    IncrementalMarts(spark, target, buckets).apply(
        _read_parquet_table(spark, positions, "vehicle_positions")
    )


def check_marts(spark: SparkSession, schema: str) -> str:
    """Run the data quality checks on built models; exit with status 1 if any fails."""
    raise_on_failure(marts.check_marts(spark, schema))
    return f"all {len(marts.CHECKS)} checks passed"


def run_all(spark: SparkSession, polls: str, store: str, schema: str) -> None:
    """Run the land, ingest, load, build and check stages. Safe to rerun after an interruption."""
    end_to_end.run_all(_read_parquet_table(spark, polls, "feed_polls"), store, schema)


def publish_retail(
    spark: SparkSession,
    exports: str,
    target: str,
    table: str,
    run_date: str | None = None,
) -> None:
    """Publish the retail CSV exports as CSV, Parquet and a table, as of an ISO date or today."""
    as_of_date = date.fromisoformat(run_date) if run_date else None
    retail.publish_exports(spark, exports, target, table, run_date=as_of_date)


def stream_lake(
    spark: SparkSession, raw: str, lake: str, checkpoint: str, every: str | None = None
) -> None:
    """Merge snapshot files into the lake as they arrive."""
    merge_snapshots_into_lake(stream_snapshots(spark, raw), lake, checkpoint, every)


def stream_latest_state(
    spark: SparkSession,
    polls: str,
    target: str,
    checkpoint: str,
    every: str | None = None,
    buckets: int | None = None,
) -> None:
    """Maintain the latest position and state of each vehicle."""
    stream = _read_table_stream(spark, polls, "feed_polls")
    maintain_latest_state(stream, target, checkpoint, every, buckets)


def stream_feed_health(
    spark: SparkSession,
    polls: str,
    target: str,
    checkpoint: str,
    every: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> None:
    """Maintain hourly poll counts by outcome: failed, malformed, error or clean."""
    stream = _read_table_stream(spark, polls, "feed_polls")
    maintain_feed_health(stream, target, checkpoint, every, state_partitions)


def stream_transitions(
    spark: SparkSession,
    positions: str,
    target: str,
    checkpoint: str,
    every: str | None = None,
    buckets: int | None = None,
) -> None:
    """Maintain the table of delay state transitions."""
    stream = _read_table_stream(spark, positions, "vehicle_positions")
    maintain_transitions(stream, target, checkpoint, every, buckets)


def stream_delay_windows(
    spark: SparkSession,
    positions: str,
    target: str,
    checkpoint: str,
    every: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> None:
    """Maintain each route's delay rate over sliding one-hour windows."""
    stream = _read_table_stream(spark, positions, "vehicle_positions")
    maintain_delay_windows(stream, target, checkpoint, every, state_partitions)


def stream_sessions(
    spark: SparkSession,
    positions: str,
    target: str,
    checkpoint: str,
    every: str | None = None,
    buckets: int | None = None,
) -> None:
    """Maintain each vehicle's service sessions."""
    stream = _read_table_stream(spark, positions, "vehicle_positions")
    maintain_sessions(stream, target, checkpoint, every, buckets)


def query(
    spark: SparkSession, name: str, tables: str, target: str | None = None
) -> None:
    """Run a predefined query on a directory of tables; write to a new directory or preview it."""
    result = plans.discover_queries()[name](spark, tables)
    if target:
        result.write.parquet(target)
    else:
        result.show()


COMMANDS = (
    land_vehicles,
    land_routes,
    land_weather,
    merge_weather,
    catch_up,
    ingest_landed,
    merge_rewritten,
    archive_raw,
    compact,
    purge,
    load_database,
    load_new,
    build_marts,
    build_marts_from_database,
    refresh_marts,
    check_marts,
    run_all,
    publish_retail,
    stream_lake,
    stream_latest_state,
    stream_feed_health,
    stream_transitions,
    stream_delay_windows,
    stream_sessions,
    query,
)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per function in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        prog="fleetlake",
        description="Lake ingest and delay analytics for vehicle tracking feeds.",
        epilog="A stream command takes its backlog and ends, unless given --every '5 minutes'.",
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subcommand = subcommands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subcommand.set_defaults(command=command)
        _, *options = inspect.signature(command).parameters.values()
        for option in options:
            flag = "--" + option.name.replace("_", "-")
            choices = (
                sorted(plans.discover_queries())
                if (command, flag) == (query, "--name")
                else None
            )
            subcommand.add_argument(
                flag,
                type=int if option.annotation.startswith("int") else str,
                required=option.default is option.empty,
                default=option.default,
                choices=choices,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fleetlake").setLevel(logging.INFO)
    app_name = f"fleetlake {command.__name__}"
    spark = SparkSession.getActiveSession() or build_session(
        app_name, settings=PERSISTENT_CATALOG_CONFIG
    )
    try:
        print(command(spark, **options) or "done")
    except ChecksFailed as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _format_ingest_summary(result: ingest.CatchUp) -> str:
    return (
        f"merged {result.snapshots} snapshots with {result.new_positions} new positions"
    )


def _build_database(url: str, user: str | None, connections: int) -> Database:
    return Database(url, user, os.environ.get(PASSWORD_VARIABLE), connections)


def _read_parquet_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _read_table_stream(spark: SparkSession, path: str, table: str) -> DataFrame:
    return stream_table(spark, path, SCHEMAS[table])
