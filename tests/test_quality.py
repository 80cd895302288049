"""Tests for declarative data quality checks, including those on the delay models."""

import pytest

from fleetlake.analytics.delays import TRANSITION_SCHEMA
from fleetlake.jobs.marts import CHECKS
from fleetlake.operators import quality
from tests.helpers import (
    assert_same_rows,
    parse_time,
    positions,
    make_position_row,
    collect_rows,
    table,
)


def test_accepted_values_check_ignores_nulls_in_column_and_list(spark):
    labels_df = table(spark, [("a",), ("A",), ("A",), (None,)], "label string")
    assert_same_rows(
        quality.find_unaccepted_values(labels_df, "label", ["a", None]), [("A", 2)]
    )


def test_finds_orphans_with_nulls_duplicates_and_wider_parent_key_type(spark):
    child_df = table(spark, [(1,), (2,), (2,), (None,)], "ref int")
    parent_df = table(spark, [(1,), (1,), (None,)], "id bigint")
    assert_same_rows(
        quality.find_orphan_rows(child_df, "ref", parent_df, "id"), [(2,), (2,)]
    )


def test_declared_checks_report_expected_failure_counts(spark):
    matched_time = parse_time("10:00")
    unmatched_time = parse_time("11:00")
    transitions = [
        (None, None, True, None, None, None),
        *[(1, False, True, unmatched_time, matched_time, 60)] * 2,
        (1, True, False, matched_time, unmatched_time, 60),
    ]
    categories = [("Short",), ("short",), ("short",), ("Endless",), (None,)]
    models = {
        "staging": positions(
            spark,
            [make_position_row(1, matched_time), make_position_row(None, matched_time)],
        ),
        "transitions": table(spark, transitions, TRANSITION_SCHEMA),
        "counts": table(spark, [(1,), (7,), (None,)], "vehicle_id bigint"),
        "durations": table(spark, categories, "delay_duration_category string"),
    }
    results_df = quality.run_checks(models, CHECKS)

    failures_by_check = {row[:3]: row[3] for row in collect_rows(results_df)}
    failure_counts = [
        failures_by_check[check.model, check.column, check.check_type]
        for check in CHECKS
    ]
    assert failure_counts == [1, 1, 1, 0, 1, 2, 1, 1, 1, 1, 1, 2]
    with pytest.raises(
        quality.ChecksFailed, match=r"relationships on counts.vehicle_id \(1\)"
    ):
        quality.raise_on_failure(results_df)


def test_checks_pass_on_empty_models(spark):
    checks = [
        quality.NotNull("m", "route"),
        quality.Relationship("m", "route", "m", "destination"),
    ]
    results_df = quality.run_checks({"m": positions(spark, [])}, checks)
    assert [row[3:] for row in collect_rows(results_df)] == [(0, True), (0, True)]
    quality.raise_on_failure(results_df)
