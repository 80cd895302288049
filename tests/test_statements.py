"""Tests that each predefined query returns the same rows as its reference SQL statement."""

import pytest

from fleetlake import plans
from fleetlake.plans import delays, lake, sales_order, staff
from fleetlake.sources.tables import SCHEMAS, get_table_path
from tests.helpers import assert_same_rows, connect_duckdb, collect_rows, write_rows
from tests.odd_tables import write_edge_case_tables
from tests.statements import STATEMENTS

# For queries that guarantee a row order, the columns whose values must also match in order.
SORT_KEYS = {
    lake.ingest_pending_files: ["object_key"],
    delays.delay_recovery_counts: ["vehicle_id"],
    delays.delay_duration_histogram: ["delay_duration_category"],
    sales_order.sort_single: ["item_visibility"],
    sales_order.sort_multi: ["item_weight", "item_visibility"],
    sales_order.top_heaviest_rows: ["line_id"],
    staff.join_left: ["emp_id"],
    staff.join_right: ["emp_id"],
    staff.join_anti: ["emp_id"],
}


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(data_dir)
    return data_dir


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["odd_tables", "small_tables"])
def test_query_matches_reference_sql(spark, request, tmp_path, tables, query):
    data_dir = request.getfixturevalue(tables)
    if (query, tables) == (lake.load_lake_to_warehouse, "odd_tables"):
        # The embedded database cannot store NaN.
        data_dir = str(tmp_path)
        write_edge_case_tables(data_dir, nan_in_lake=False)
    result_df = query(spark, data_dir)
    cursor = connect_duckdb(data_dir).execute(STATEMENTS[query])

    assert result_df.columns == [column[0] for column in cursor.description]
    actual = collect_rows(result_df)
    expected = cursor.fetchall()
    assert_same_rows(actual, expected)
    for index in map(result_df.columns.index, SORT_KEYS.get(query, [])):
        assert [repr(row[index]) for row in actual] == [
            repr(row[index]) for row in expected
        ]


@pytest.mark.parametrize(
    "query",
    [query for query in plans.discover_queries().values() if query not in STATEMENTS],
    ids=lambda query: query.__name__,
)
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    spark, tmp_path, query
):
    for table_name, schema in SCHEMAS.items():
        write_rows(get_table_path(tmp_path, table_name), [], schema)
    assert collect_rows(query(spark, str(tmp_path))) == []
