"""Small versions of every input table, populated with edge cases.

All data is synthetic, including the names and the deliberately malformed documents.
"""

import json
import random
from datetime import datetime, timedelta

from fleetlake.sources.tables import RETAIL_COLUMNS, SCHEMAS, get_table_path
from tests.helpers import answer, entry, snapshot, write_rows

NAN, INFINITY = float("nan"), float("inf")
# The evening before a DST gap (02:00 to 03:00) in the test session's time zone.
BASE_TIMESTAMP = datetime(2026, 3, 7, 22, 0)
ROUTES = ["7", "7", "7", "7", "007", "9/S", "", None]
HEADER = ",".join(name.title() for name in RETAIL_COLUMNS)


def write_edge_case_tables(tables_dir, nan_in_lake=True):
    rng = random.Random(7)
    unset_clock_row = (20, "7", "Depot", 41.005, -87.005, True, datetime(1, 1, 1, 12))
    warehouse_rows = [unset_clock_row, *_make_positions(rng, 900)]
    lake_rows = [
        row
        for row in warehouse_rows[:20] + _make_positions(rng, 60)
        if row[-1] is not None
    ]
    lake_rows.append((21, "7", "Depot", NAN, 3.0, True, BASE_TIMESTAMP))
    tables = {
        "vehicle_positions": warehouse_rows,
        "lake_positions": [
            row for row in lake_rows if nan_in_lake or row[3] is not NAN
        ],
        "feed_polls": _make_feed_polls(),
        "bucket_objects": _make_bucket_objects(),
        "route_polls": _make_route_polls(),
        "weather_polls": _make_weather_polls(),
        "route_delays": _make_route_delays(),
        "outlet_sales": _make_outlet_sales(rng),
        "retail_csv_lines": _make_csv_lines(),
        "driver_lines": _make_json_lines(),
        "employees": _make_employees(),
        "departments": _make_departments(),
    }
    for name, rows in tables.items():
        write_rows(get_table_path(tables_dir, name), rows, SCHEMAS[name])


def _make_positions(rng, count):
    minute_offsets = [0, 4, 9, 69, 119, 120, 124, 214, 255, 270, 361, 1559, 1560, 4000]
    timestamps = [
        BASE_TIMESTAMP + timedelta(minutes=offset) for offset in minute_offsets
    ]
    edge_case_coords = [
        (0.0, 0.0),
        (999.0, 1.0),
        (None, 3.0),
        (NAN, 3.0),
        (0.0, 179.9999),
        (0.0, -180.0),
    ]
    rows = []
    for _ in range(count):
        nearby_coords = (
            41.005 + rng.choice([0, 0.002, 0.01, 0.04]),
            -87.005 + rng.choice([0, 0.01]),
        )
        row = (
            rng.choice([9999, 9999, None, 2**40, -1, *range(1, 20)]),
            rng.choice(ROUTES),
            rng.choice(["Depot", "Depot", "Depot", " Ÿard ", "x" * 2000, None]),
            *(rng.choice(edge_case_coords) if rng.random() < 0.15 else nearby_coords),
            rng.choice([True, True, False, False, False, None]),
            rng.choice([*timestamps, None]),
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _make_response_bodies():
    dst_gap_entry = entry(
        "5", "20260308 02:30", dly=True, rt="007", des='The "Old" Yard', hdg="90"
    )
    return [
        snapshot(
            dst_gap_entry,
            dst_gap_entry,
            entry("5", "20260308 02:30", rt="X4"),
            entry("6", "20260307 22:00"),
        ),
        snapshot(
            entry(" 005 ", "20260308 02:34", rt=""),
            entry("7", "20000101 00:00", spd=None),
        ),
        json.dumps(
            json.loads(snapshot(entry("5", "20260308 04:00", dly=True))), indent=2
        ),
        snapshot(
            entry("N/A"),
            entry("9" * 22),
            entry("12.5"),
            entry(None, None),
            entry("8", "20260230 10:00"),
            entry("8", "20260308 24:00"),
            entry("8", "20260308 10:00:00"),
            entry("8", "2026-03-08 10:00"),
            entry(
                str(2**40), "20260308 05:00", lat="", lon="unknown", dly=None, rt=None
            ),
            {},
        ),
        answer(
            vehicle=[entry("5", "20260308 05:10")],
            error=[{"rt": "3", "msg": "No service"}],
        ),
        answer(error=[{"msg": None}, {"msg": "Second"}]),
        answer(error=[{"msg": ""}]),
        answer(error=[]),
        answer(vehicle=[]),
        "{}",
        "",
        "null",
        "[]",
        "<html>\n</html>",
        snapshot(entry("90"), entry("91"))[:-40],
        snapshot(entry("92")) + " trailing",
        snapshot(entry("93")).replace('"', "'"),
    ]


def _make_feed_polls():
    bodies = [*_make_response_bodies(), None, *_make_response_bodies()[:5]]
    return [
        (
            100 - index,
            [1, 1, 2][index % 3],
            BASE_TIMESTAMP
            + timedelta(minutes=index // 2 * 50, seconds=index % 4 // 3 * 30),
            503 if index in (4, 19) else 200,
            body,
        )
        for index, body in enumerate(bodies)
    ] + [(200, 3, BASE_TIMESTAMP + timedelta(hours=1), 500, None)]


def _make_bucket_objects():
    raw_prefix = "raw/transit/vehicles"
    checkpoint_prefix = "processed/_checkpoints"
    misplaced_snapshot = snapshot(entry("99", "20260308 01:00"))
    objects = {
        f"{raw_prefix}/day=08/feed={n}/vehicles.json": body
        for n, body in enumerate(_make_response_bodies())
    } | {
        f"{checkpoint_prefix}/day=08/feed=2.done": "",
        f"{checkpoint_prefix}/day=08/feed=1.lock": "",
        f"{checkpoint_prefix}/day=09/feed=1.done": "",
        f"{raw_prefix}/a b%20/../_x//*.done/vehicles.json": snapshot(
            entry("98", "20260308 01:00")
        ),
        f"{raw_prefix}/day=08/feed=1/": "",
        f"{raw_prefix}/day=08/feed=1/vehicles.json.tmp": misplaced_snapshot,
        f"{raw_prefix}/day=08/feed=1/old_vehicles.json": misplaced_snapshot,
        f"{raw_prefix}/vehicles.json": misplaced_snapshot,
        f"backup/{raw_prefix}/day=08/feed=1/vehicles.json": misplaced_snapshot,
    }
    return [(key, BASE_TIMESTAMP, body) for key, body in objects.items()]


def _make_route_polls():
    def make_routes_body(*routes):
        return answer(
            routes=[
                {"rt": code, "rtnm": name, "rtclr": "#fff"} for code, name in routes
            ]
        )

    weekly_polls = [
        (0, 200, make_routes_body(("7", "Harbour"), ("007", None), ("3", "Mill"))),
        (1, 200, make_routes_body(("7", "Ignored"))),
        (1, 200, make_routes_body(("7", "Harbour"), ("007", None), (None, "Nameless"))),
        (2, 500, make_routes_body(("7", "Failed"))),
        (3, 200, answer(error=[{"msg": "Busy"}])),
        (4, 200, make_routes_body()),
        (5, 200, make_routes_body(("7", "Quay"), ("3", "Mill"))),
        (
            60,
            200,
            make_routes_body(
                ("7", "Harbour"), ("7", "Twice"), ("3", "Mill"), (None, "Nameless")
            ),
        ),
        (61, 200, make_routes_body(("7", "Cut off"))[:-3]),
        (62, 200, None),
    ]
    return [
        (index, BASE_TIMESTAMP + timedelta(weeks=week), status, body)
        for index, (week, status, body) in enumerate(weekly_polls)
    ]


def _make_weather_polls():
    coords = {"latitude": 41.2, "longitude": -87.2}
    geocode_body = json.dumps({"results": [coords, {"latitude": "far"}]})

    def make_weather_body(temperatures, **top_level_fields):
        timestamps = [f"2026-03-08T{hour:02}:00" for hour in (2, 3, 4, 7, 7)]
        timestamps += ["2026-02-30T00:00", "noon", "2026-03-08T05:30"]
        hourly = {"time": timestamps, "temperature_2m": temperatures}
        return json.dumps({**top_level_fields, "hourly": hourly}, indent=1)

    polls = [
        (
            "Åby/North",
            24,
            geocode_body,
            make_weather_body([-0.5, 4.9, 5, 10, 12, 1, 1, 45, 1], **coords),
        ),
        ("Åby/North", 24, geocode_body, make_weather_body([None, 7.5], **coords)),
        ("Åby/North", 0, '{"results": []}', make_weather_body([30, 30, 30], **coords)),
        ("åby/north", 1, geocode_body, make_weather_body([-7, -7, 20], **coords)),
        ("", 1, geocode_body, make_weather_body([1, 2])),
        ("p" * 400, 1, geocode_body, '{"error": true, "reason": "Not ready"}'),
        (
            "Nowhere",
            2,
            json.dumps({"results": [{"latitude": 1}, coords]}),
            make_weather_body([]),
        ),
        ("Nowhere", 3, None, None),
        ("Nowhere", 4, geocode_body, make_weather_body([1, 2, 3], **coords)[:-9]),
    ]
    return [
        (index, place, BASE_TIMESTAMP + timedelta(days=days), geocode, body)
        for index, (place, days, geocode, body) in enumerate(polls)
    ]


def _make_route_delays():
    payloads = ['{"7": 10, "007": 11, " x4": 25, "3": null, "": 99, "N9": -20}'] * 2
    payloads += [None, "", "{}", '{"7": 40, "3"', '{"7": 40} x', f'{{"9/S": {2**40}}}']
    return [(index, BASE_TIMESTAMP, payload) for index, payload in enumerate(payloads)]


def _make_outlet_sales(rng):
    column_choices = [
        ["A", "A", "A", "a", "B", "é", "￿", "😀", "", None],
        ["9", "10.0", " 9.5 ", "12,5", "n/a", "12f", "1e1", "NaN", "-inf", "", None],
        ["Regular", "Low Fat", "LF", "Reg", "regular ", "Regular Low Fat", "", None],
        [0.0, 0.02, 0.1, NAN, None],
        [
            "Meat",
            "meat",
            "Soft Drinks",
            "ready-to-eat  MEALS",
            'Süß, 12"',
            "a\nb\\",
            "c\r\n",
            None,
        ],
        [99.5, 100.0, 0.25, 250.0, None],
        ["S1", "S1", "S2", None],
        ["Small", "Medium", "Large", "small", "null", "", None],
        ["Tier 1", "Tier 2", "Tier 3", "Tier 1 ", None],
        ["Kiosk", "Store Type1", " Store  type1", "Type10 x Type1", "#1", "", None],
        [10.005, 0.125, 2.675, 300.0, 0.0, -5.0, NAN, INFINITY, None],
    ]
    column_choices.insert(7, [1999, 2020, None])
    rows = [tuple(map(rng.choice, column_choices)) for _ in range(300)]
    rows += rows[:5] + [(None,) * 12, (*(None,) * 6, "S3", *(None,) * 5)]
    return [(index * 7 % 1000, *row) for index, row in enumerate(rows)]


def _make_csv_lines():
    lines = [
        ("b.csv", HEADER),
        ("b.csv", 'A, 9.5 ,LF,0.1,"Tea, ""Green""",10,S1,1999,,Tier 1,Kiosk,5'),
        ("b.csv", ""),
        ("b.csv", "   "),
        ("b.csv", ",,,,,,,,,,,"),
        ("b.csv", ",,,,,,,,,,,"),
        ("b.csv", "#B,n/a"),
        ("a.csv", "Item_Identifier,Other,Names"),
        (
            "a.csv",
            'C,"",Reg,1e-2,back\\slash,free,S2,99999999999,,Tier 2, Hall ,-7,extra,more',
        ),
        ("a.csv", HEADER),
        ("c.csv", "D,3,LF,2,Crème,12f,S3,+2001,,Tier 3,Kiosk,8"),
    ]
    return [(index, *line) for index, line in enumerate(lines)][::-1]


def _make_json_lines():
    complete_record = {
        "driver_id": 2**40,
        "name": {"given": "Zoë", "family": 'O"Neil'},
        "hired": "2019-04-02",
        "rating": 4,
        "permits": ["night", "city"],
        "active": True,
    }
    lines = [json.dumps(complete_record)] * 2 + [
        '{"permits": [], "name": {"family": null}, "driver_id": 2, "extra": 1, "Name": "Other"}',
        '{"name": null, "active": false}',
        "{}",
        "",
        "  ",
        json.dumps(complete_record)[:40],
        json.dumps(complete_record) + "}",
        "end of export",
    ]
    return list(enumerate(lines))


def _make_employees():
    duplicate_row = ("1", "Ann", "d1")
    return [
        duplicate_row,
        duplicate_row,
        ("1", "Ann", "d2"),
        ("10", None, "D1"),
        ("2", "Bo", None),
        (None, "Cy", "d2"),
    ]


def _make_departments():
    duplicate_row = ("d1", "Depot")
    return [
        duplicate_row,
        duplicate_row,
        ("d2", None),
        ("d2", "Yard"),
        ("d3", "X"),
        (None, "Y"),
    ]
