"""Tests for column expressions. The malformed documents are synthetic."""

import json
import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from fleetlake.functions import geo, json_text, labels, numbers, times
from tests.helpers import collect_rows, table


def evaluate(spark, function, values, data_type="string"):
    df = table(spark, [(value,) for value in values], f"value {data_type}")
    return dict(collect_rows(df.select("value", function(col("value")))))


def test_is_object_accepts_only_a_single_well_formed_json_object(spark):
    valid = [
        "{}",
        ' {"a": [1, {"b": null}]}\n',
        '{"a": 1, "a": 2}',
        '{"frame_closed": false}',
    ]
    invalid = [
        None,
        "",
        "null",
        "5",
        '""',
        "[]",
        "[{}]",
        "{",
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += [
        '{"a": "x\ny"}',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{}}",
        '{"a": [{"b": oops}, {}]}',
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert evaluate(spark, json_text.is_object, expected) == expected


def test_truncated_json_is_not_partially_parsed(spark):
    parsed = evaluate(
        spark,
        lambda text: json_text.parse_object(text, "a int")["a"],
        ['{"a": 1}', '{"a": 1, "b'],
    )
    assert parsed == {'{"a": 1}': 1, '{"a": 1, "b': None}


def test_collapsing_json_to_one_line_preserves_its_value(spark):
    value = {"text": "two\nlines  and spaces", "list": [1, {"deep": None}]}
    (line,) = evaluate(
        spark, json_text.on_one_line, [json.dumps(value, indent=4)]
    ).values()
    assert "\n" not in line and json.loads(line) == value


def test_to_number_parses_numbers_and_rejects_java_literals(spark):
    expected = {
        " 9.5 ": 9.5,
        "-.5": -0.5,
        "7.": 7.0,
        "1E3": 1000.0,
        "-Infinity": -math.inf,
    }
    expected |= dict.fromkeys(["12,5", "7 kg", "12f", "3d", "0x1p3", "", ".", None])
    assert evaluate(spark, numbers.to_number, expected) == expected


def test_feed_timestamps_must_be_valid_and_match_exact_format(spark):
    expected = {
        "20260308 02:30": datetime(2026, 3, 8, 2, 30),
        "20240229 23:59": datetime(2024, 2, 29, 23, 59),
    }
    out_of_range = [
        "20260229 10:00",
        "20260701 24:00",
        "20260701 10:60",
        "00000101 00:00",
    ]
    malformed = [
        "20260701 9:00",
        "20260701 10:00:00",
        " 20260701 10:00",
        "20260701 10:00\n",
        None,
    ]
    expected |= dict.fromkeys(out_of_range + malformed)
    assert evaluate(spark, times.parse_compact_minute, expected) == expected


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (times.hour_start, datetime(2026, 3, 8, 2)),
        (times.hour_folder, "year=2026/month=03/day=08/hour=02"),
        (
            lambda ts: times.seconds_between(ts - times.hours(2), ts + times.hours(2)),
            14400,
        ),
        (lambda ts: times.minutes_between(ts, times.hour_start(ts)), -31),
    ],
)
def test_time_functions_ignore_session_time_zone_dst_gap(spark, function, expected):
    dst_gap_ts = datetime(2026, 3, 8, 2, 30, 0, 500)
    assert evaluate(spark, function, [dst_gap_ts], "timestamp_ntz") == {
        dst_gap_ts: expected
    }


def test_title_case_treats_only_spaces_as_word_boundaries(spark):
    expected = {
        "ready-to-EAT  meals": "Ready-to-eat  Meals",
        " éa (b) 12x": " Éa (b) 12x",
        "": "",
    }
    expected |= {"ßa": "Ssa", None: None}
    assert evaluate(spark, labels.title_case, expected) == expected


def test_labels_sort_in_the_given_order(spark):
    df = table(spark, [("Long",), ("Other",), ("Short",)], "label string")
    sorted_df = df.orderBy(
        labels.in_label_order(col("label"), ["Short", "Medium", "Long"])
    )
    assert collect_rows(sorted_df) == [("Short",), ("Long",), ("Other",)]


def test_distance_handles_antimeridian_and_antipodal_points(spark):
    distance_by_lon = evaluate(
        spark,
        lambda lon: geo.distance_m(lit(0.0), lit(179.0), lit(0.0), lon),
        [-179.0, -1.0, None],
        "double",
    )
    metres_per_degree = math.radians(geo.EARTH_RADIUS_M)
    assert distance_by_lon == pytest.approx(
        {-179.0: 2 * metres_per_degree, -1.0: 180 * metres_per_degree, None: None}
    )
