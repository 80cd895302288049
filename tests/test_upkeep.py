"""Tests for lake compaction and row purging, using hand-written test data."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from fleetlake.plans import lake as queries
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    make_position_row,
    collect_rows,
    table,
)

WINNER = make_position_row(1, "10:30", True)
LOSER = make_position_row(1, "10:30", False, "9/S %")
TWICE = make_position_row(2, "10:05", route="線")
UNNAMED = make_position_row(None, "10:00")
EARLY = make_position_row(3, "10:01")
TIDY = make_position_row(4, "11:00")
NEXT_DAY = make_position_row(1, "02 10:00")


def test_compaction_accounts_for_every_input_row(spark, small_tables):
    result_rows = collect_rows(queries.compact_lake(spark, small_tables))
    input_rows = (
        connect_duckdb(small_tables).execute(queries.LOADED_LAKE_SQL).fetchall()
    )
    assert_same_rows([row[:-1] for row in result_rows], input_rows)
    retained_key_counts = Counter(
        (row[0], row[6]) for row in result_rows if row[-1] == "kept"
    )
    assert retained_key_counts == {
        (row[0], row[6]): 1 for row in input_rows if row[0] is not None
    }
    assert all((row[0] is None) == (row[-1] == "no_vehicle_id") for row in result_rows)
