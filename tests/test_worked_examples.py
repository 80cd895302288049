"""Tests for retail, staff, route and feed queries on small synthetic datasets.

Expected results are computed by hand to catch logic errors that the reference SQL could share
with the implementation.
"""

from datetime import date

import pytest

from fleetlake import plans
from fleetlake.sources.tables import SCHEMAS, get_table_path
from tests.helpers import (
    answer,
    assert_same_rows,
    parse_time,
    entry,
    make_poll_row,
    make_position_row,
    snapshot,
    write_rows,
)

LARGE_OUTLET = ("O1", 1999, None, "Tier 1", "Supermarket Type1")
SMALL_OUTLET = ("O2", 2005, "Small", "Tier 3", "Grocery  type1")
FIRST, SECOND = date(2026, 7, 1), date(2026, 7, 2)


def make_routes_response(**route_names):
    return answer(
        routes=[{"rt": route, "rtnm": name} for route, name in route_names.items()]
    )


TABLES = {
    "outlet_sales": [
        (1, "A", " 9.5 ", "Regular", 0.1, "Soft Drinks", 50.0, *LARGE_OUTLET, 1.0),
        (2, "A", "n/a", "LF", 0.3, "Soft Drinks", 100.0, *SMALL_OUTLET, 2.0),
        (3, "B", "10", "Low Fat", 0.2, "Meat", 30.0, *SMALL_OUTLET, 9.0),
        (4, "C", None, "low fat", None, "Meat", None, *LARGE_OUTLET, -1.0),
        (5, *[None] * 12),
    ],
    "employees": [("1", "Ann", "d1"), ("2", "Bo", "D1"), ("3", "Cy", None)],
    "departments": [("d1", "Sales"), ("d1", "Retail"), ("d2", "Legal"), (None, "Void")],
    "route_polls": [
        (1, parse_time("01 09:00"), 200, make_routes_response(A="Quay", B="Hill")),
        (2, parse_time("02 09:00"), 500, make_routes_response(A="Failed")),
        (3, parse_time("03 09:00"), 200, make_routes_response(A="Quay")),
        (4, parse_time("04 09:00"), 200, make_routes_response(A="Outrun")),
        (5, parse_time("04 09:00"), 200, make_routes_response(A="Pier", B="Hill")),
    ],
    "route_delays": [
        (1, parse_time("09:00"), '{"A": 10, "b ": 11, "C": null}'),
        (2, parse_time("09:00"), '{"A": 99'),
    ],
    "vehicle_positions": [
        *[make_position_row(1, "10:00", True, "A")] * 2,
        make_position_row(1, "10:30", False, "A"),
        make_position_row(2, "12:00", True, "A"),
        make_position_row(2, "13:00", True, "A"),
        make_position_row(None, "02 10:00", False, "A"),
        make_position_row(3, "10:00", None, None),
    ],
    "feed_polls": [
        make_poll_row(
            1, snapshot(entry(), entry(tmstmp="20260701 09:00", hdg=None)), "15:00"
        ),
        make_poll_row(
            2, answer(error=[{}, {"msg": "Second"}], vehicle=[{"hdg": "9"}]), "18:30"
        ),
        make_poll_row(3, answer(error=[{"msg": ""}]), "16:00", feed=2, status=500),
        make_poll_row(4, snapshot(entry(tmstmp="20260701 12:05")), "17:00", feed=2),
    ],
}

# Maps each query name to the columns to compare and the full set of expected rows.
EXPECTED = {
    "reshape_columns": (
        "line_id item_wt multiply",
        [
            (1, 9.5, 475.0),
            (2, None, None),
            (3, 10.0, 300.0),
            (4, None, None),
            (5, None, None),
        ],
    ),
    "filter_segments": (
        "segment line_id",
        [
            ("regular", 1),
            ("light_soft_drinks", 1),
            *(("unsized_tier_1_2", n) for n in (1, 4)),
        ],
    ),
    "sql_view_filters": (
        "selection line_id",
        [("weight_between", 1), ("weight_between", 3), ("fat_lf", 2)],
    ),
    "case_labels": (
        "veg_flag veg_exp_flag",
        [("Veg", "Veg_Inexpensive"), ("Veg", "Veg_Expensive"), ("Veg", "Non_Veg")]
        + [("Non-Veg", "Non_Veg")] * 2,
    ),
    "drop_null_rows": (
        "drop_rule line_id",
        [
            *(("all", n) for n in (1, 2, 3, 4)),
            ("any", 2),
            ("any", 3),
            ("subset", 2),
            ("subset", 3),
        ],
    ),
    "fill_null_text": (
        "fill_rule item_identifier item_mrp",
        [
            (rule, *row)
            for rule, fill_value in (("all", "NotAvailable"), ("subset", None))
            for row in [
                ("A", 50.0),
                ("A", 100.0),
                ("B", 30.0),
                ("C", None),
                (fill_value, None),
            ]
        ],
    ),
    "impute_item_weight": (
        "filled_weight weight_source",
        [(9.5, "own"), (9.5, "item"), (10.0, "own"), (10.0, "type"), (None, "none")],
    ),
    "normalise_labels": (
        "line_id fat_label",
        [(1, "Reg"), (2, "LF"), (3, "LF"), (4, "low fat"), (5, None)],
    ),
    "inline_lookup_labels": (
        "line_id fat_code",
        [(1, "Reg"), (2, "LF"), (3, "LF"), (4, None), (5, None)],
    ),
    "split_outlet_type": (
        "second_word type1_flag",
        [("Type1", True), ("", False)] * 2 + [(None, None)],
    ),
    "udf_scalar": ("mrp_squared", [(2500.0,), (10000.0,), (900.0,), (None,), (None,)]),
    "agg_price_by_type": (
        "item_type total_mrp avg_mrp",
        [("Soft Drinks", 150.0, 75.0), ("Meat", 30.0, 30.0), (None, None, None)],
    ),
    "agg_collect_list": (
        "outlet_identifier item_list",
        [("O1", ["A", "C"]), ("O2", ["A", "B"]), (None, [])],
    ),
    "agg_pivot": (
        "item_type size_small size_large size_null",
        [("Soft Drinks", 100.0, None, 50.0), ("Meat", 30.0, None, None), (None,) * 4],
    ),
    "item_revenue_concentration": (
        "item_identifier revenue_cents revenue_rank cumulative_share",
        [("B", 900, 1, 0.75), ("A", 300, 2, 1.0)],
    ),
    "window_ranks": (
        "line_id rank_asc dense_rank_asc dense_rank_desc",
        [(1, 2, 2, 3), (2, 2, 2, 3), (3, 4, 3, 2), (4, 5, 4, 1), (5, 1, 1, 4)],
    ),
    "window_cumsum_range": (
        "line_id cumsum",
        [(1, 180.0), (2, 180.0), (3, 30.0), (4, 30.0), (5, None)],
    ),
    "join_inner": ("emp_name department", [("Ann", "Sales"), ("Ann", "Retail")]),
    "join_left": (
        "emp_name department",
        [("Ann", "Sales"), ("Ann", "Retail"), ("Bo", None), ("Cy", None)],
    ),
    "join_right": (
        "emp_name department",
        [("Ann", "Sales"), ("Ann", "Retail"), (None, "Legal"), (None, "Void")],
    ),
    "join_anti": ("emp_name", [("Bo",), ("Cy",)]),
    "union_positional": (
        "id",
        [("1",), ("2",), ("3",), ("Sales",), ("Retail",), ("Legal",), ("Void",)],
    ),
    "route_name_history": (
        "route route_name valid_from valid_to",
        [
            ("A", "Quay", parse_time("01 09:00"), parse_time("04 09:00")),
            ("A", "Pier", parse_time("04 09:00"), None),
            ("B", "Hill", parse_time("01 09:00"), parse_time("03 09:00")),
            ("B", "Hill", parse_time("04 09:00"), None),
        ],
    ),
    "route_delay_report": (
        "report_id report_line",
        [(1, "Route: b , Delay: 11 minutes")],
    ),
    "route_scorecard": (
        "route service_date route_name reports vehicles delayed_share",
        [
            ("A", FIRST, "Pier", 4, 2, 0.75),
            ("A", SECOND, "Pier", 1, 0, 0.0),
            (None, FIRST, None, 1, 1, None),
        ],
    ),
    "route_rolling_delay_rate": (
        "event_hour reports delayed_share rolling_share previous_day_share",
        [
            (parse_time("10:00"), 2, 0.5, 0.5, None),
            (parse_time("12:00"), 1, 1.0, 2 / 3, None),
            (parse_time("13:00"), 1, 1.0, 1.0, None),
            (parse_time("02 10:00"), 1, 0.0, 0.0, 0.5),
        ],
    ),
    "worst_vehicles_per_route": (
        "place vehicle_id delayed_reports",
        [(1, 2, 2), (2, 1, 1)],
    ),
    "feed_errors": (
        "poll_id error_message vehicle_entries",
        [(2, "Unknown error", 1), (3, "", 0)],
    ),
    "feed_coverage_gaps": (
        "feed_id first_hour missing_hours",
        [
            (1, parse_time("16:00"), 2),
            (2, parse_time("15:00"), 2),
            (2, parse_time("18:00"), 1),
        ],
    ),
    "feed_lateness": (
        "feed_id entries late_entries p95_minutes max_minutes",
        [(1, 2, 1, 60, 60), (2, 1, 0, -5, -5)],
    ),
    "feed_field_drift": (
        "field_name entries null_entries is_declared",
        [("hdg", 2, 1, False), *((name, 3, 0, True) for name in entry())],
    ),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for table_name, rows in TABLES.items():
        write_rows(get_table_path(data_dir, table_name), rows, SCHEMAS[table_name])
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, tables, name):
    columns, expected_rows = EXPECTED[name]
    assert_same_rows(
        plans.discover_queries()[name](spark, tables).select(columns.split()),
        expected_rows,
    )
