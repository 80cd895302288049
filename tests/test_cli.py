"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from fleetlake import cli, plans
from fleetlake.jobs.ingest import CHECKPOINT_PREFIX, RAW_PREFIX
from fleetlake.sources.catalog import create_unique_schema
from fleetlake.sources.tables import POSITION_SCHEMA, SCHEMAS, get_table_path
from tests.helpers import (
    parse_time,
    entry,
    make_poll_row,
    positions,
    make_position_row,
    collect_rows,
    snapshot,
    write_rows,
)


def run(command, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return cli.main([command, *flags])


def test_pipeline_runs_end_to_end_from_polls_to_mart_checks(spark, tmp_path, capsys):
    body = snapshot(
        entry("1", "20260701 10:00", dly=True), entry("1", "20260701 10:03")
    )
    write_rows(
        tmp_path / "polls.parquet", [make_poll_row(1, body)], SCHEMAS["feed_polls"]
    )
    raw_path = tmp_path / "raw"
    lake_path = tmp_path / "lake"
    schema = create_unique_schema(spark, "test")

    assert run("land-vehicles", polls=tmp_path / "polls.parquet", raw=raw_path) == 0
    assert (
        run(
            "ingest-landed",
            raw=raw_path,
            lake=lake_path,
            progress=tmp_path / "progress",
        )
        == 0
    )
    assert "merged 1 snapshots with 2 new positions" in capsys.readouterr().out
    for command in ("ingest-landed", "catch-up"):
        assert (
            run(command, raw=raw_path, lake=lake_path, progress=tmp_path / "progress")
            == 0
        )
        assert "merged 0 snapshots" in capsys.readouterr().out
    assert run("load-new", lake=lake_path, table=f"{schema}.positions") == 0
    assert run("build-marts", source_table=f"{schema}.positions", schema=schema) == 0
    assert collect_rows(spark.table(f"{schema}.delay_duration_histogram")) == [
        ("Short", 1)
    ]
    assert run("check-marts", schema=schema) == 0

    spark.sql(f"INSERT INTO {schema}.positions (route) VALUES ('7')")
    assert run("check-marts", schema=schema) == 1
    assert "not_null on staging.vehicle_id (1)" in capsys.readouterr().err


def test_only_options_without_a_default_are_required(capsys):
    with pytest.raises(SystemExit):
        run("catch-up", raw="raw")
    assert capsys.readouterr().err.endswith("required: --lake, --progress\n")


def test_query_previews_or_writes_results_and_rejects_unknown_names(
    spark, tmp_path, capsys
):
    rows = [make_position_row(1, "10:00", True), make_position_row(1, "10:30")]
    write_rows(get_table_path(tmp_path, "vehicle_positions"), rows, POSITION_SCHEMA)
    query_name = "delay_duration_histogram"
    output_path = str(tmp_path / "out")

    assert run("query", name=query_name, tables=tmp_path) == 0
    assert "Medium" in capsys.readouterr().out
    assert run("query", name=query_name, tables=tmp_path, target=output_path) == 0
    assert collect_rows(spark.read.parquet(output_path)) == [("Medium", 1)]
    with pytest.raises(SystemExit):
        run("query", name="unknown", tables=tmp_path)
    assert query_name in capsys.readouterr().err


def test_docs_list_all_queries():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == sorted(
        plans.discover_queries()
    )
