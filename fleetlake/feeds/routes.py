"""Parse route list API responses and dispatcher delay reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    explode,
    format_string,
    map_filter,
    min_by,
    posexplode,
    posexplode_outer,
    when,
)

from fleetlake.feeds.envelope import (
    ENVELOPE,
    error_message,
    is_accepted,
    parse_response,
    request_succeeded,
)
from fleetlake.functions.json_text import parse_object
from fleetlake.operators.dedup import deduplicate_by_max
from fleetlake.operators.sequences import merge_spans, with_previous

# Routes delayed by more than this many minutes are reported using the line format below.
LATE_AFTER_MINUTES = 10
REPORT_LINE = "Route: %s, Delay: %d minutes"


def parse_route_list(body: Column) -> Column:
    """Parse each route's code, name and colour from a response; return null if malformed."""
    return parse_response(
        body, "routes: array<struct<rt: string, rtnm: string, rtclr: string>>"
    )


def extract_lookup_entries(documents: DataFrame) -> DataFrame:
    """Explode each route list in ``body`` into one row per entry, or one row if it has none."""
    response = col("answer")
    entries = posexplode_outer(response[ENVELOPE]["routes"])
    return (
        documents.select(parse_route_list(col("body")).alias("answer"))
        .select(response, entries.alias("entry_index", "entry"))
        .select(
            "entry_index",
            col("entry.rt").alias("route"),
            col("entry.rtnm").alias("route_name"),
            col("entry.rtclr").alias("route_colour"),
            error_message(response).alias("error_message"),
        )
    )


def current_route_names(polls: DataFrame) -> DataFrame:
    """Return the first ``route_name`` for each ``route`` in the latest accepted response."""
    latest_poll = deduplicate_by_max(
        polls.filter(is_accepted()), [], ["run_ts", "poll_id"]
    )
    entries = extract_lookup_entries(latest_poll).dropna(subset="route")
    return entries.groupBy("route").agg(
        min_by("route_name", "entry_index").alias("route_name")
    )


def build_route_name_history(polls: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of route names, with ``valid_from`` and ``valid_to``.

    Failed and empty responses carry no route information, so they do not close a validity period.
    ``valid_to`` is null for current records.
    """
    routes = parse_route_list(col("body"))[ENVELOPE]["routes"]
    responses = polls.filter(request_succeeded()).select(
        "run_ts", "poll_id", routes.alias("routes")
    )
    snapshots = deduplicate_by_max(
        responses.filter(array_size("routes") > 0), ["run_ts"], ["poll_id"]
    )

    year = F.year("run_ts")
    next_runs = with_previous(
        snapshots.select("run_ts"), [], "run_ts", ["run_ts"], time_slice=year
    )
    next_runs = next_runs.select("previous.run_ts", col("run_ts").alias("next_ts"))
    route_names = (
        snapshots.select("run_ts", posexplode("routes").alias("index", "entry"))
        .filter(col("entry.rt").isNotNull())
        .groupBy("run_ts", col("entry.rt").alias("route"))
        .agg(min_by("entry.rtnm", "index").alias("route_name"))
    )
    spans = route_names.join(next_runs, "run_ts", "left").select(
        "route",
        "route_name",
        col("run_ts").alias("started_at"),
        coalesce("next_ts", "run_ts").alias("ended_at"),
        col("next_ts").isNull().alias("lasts"),
    )
    return merge_spans(spans, ["route", "route_name"], {"lasts": F.max}).select(
        "route",
        col("started_at").alias("valid_from"),
        when(~col("lasts"), col("ended_at")).alias("valid_to"),
        "route_name",
    )


def late_routes(reports: DataFrame, threshold: int = LATE_AFTER_MINUTES) -> DataFrame:
    """Return a report line for each route in the ``delays`` JSON over ``threshold`` minutes."""
    minutes_by_route = parse_object(col("delays"), "map<string, bigint>")
    over_threshold = map_filter(
        minutes_by_route, lambda _, minutes: minutes > threshold
    )
    return reports.select(
        "report_id", explode(over_threshold).alias("route", "delay_minutes")
    ).withColumn("report_line", format_string(REPORT_LINE, "route", "delay_minutes"))
