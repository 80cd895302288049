"""Tests for object storage, file and table I/O. Malformed records are synthetic."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, floor, lit, raise_error, substring_index
from pyspark.sql.types import StructType

from fleetlake import workspace
from fleetlake.analytics.storage import usage_by_prefix
from fleetlake.jobs import retail
from fleetlake.session import session_settings
from fleetlake.sources import csv_files, objects
from fleetlake.sources.catalog import create_unique_schema, replace_table
from fleetlake.sources.json_lines import conform_to_schema, read_json_lines
from fleetlake.sources.parquet import PartitionedTable
from fleetlake.sources.swaps import IncompleteTableError
from tests.helpers import (
    assert_same_rows,
    list_data_files,
    collect_rows,
    stopped_while_swapping,
    table,
    write_file,
)


def test_arbitrary_object_keys_round_trip_without_escaping_root(spark, tmp_path):
    keys = [
        "top",
        "a/b/c/d/e/f.gz",
        "_hidden/.x",
        "../out",
        "a//b",
        "%/./%..",
        "sp ace%20*/ü\n",
    ]
    keys += [f"many/{folder}/deep/object" for folder in range(40)]
    rows = [(key, key * index) for index, key in enumerate(keys)]
    root = f"file://{tmp_path}/store/"

    assert objects.write_objects(
        table(spark, rows, "key string, body string"), root
    ) == len(keys)
    listing_df = objects.list_objects(spark, root)
    assert_same_rows(objects.with_object_text(listing_df, root, body=col("key")), rows)
    assert [path.name for path in tmp_path.iterdir()] == ["store"]


def test_missing_root_lists_empty_and_missing_object_reads_as_null(spark, tmp_path):
    root = str(tmp_path / "absent")
    assert objects.list_objects(spark, root).isEmpty()
    assert collect_rows(
        objects.with_object_text(spark.range(1), root, text=lit("x"))
    ) == [(0, None)]


def test_replace_can_empty_a_partition_and_skips_unchanged_partitions(spark, tmp_path):
    schema = "id int, note string"
    target_table = PartitionedTable(
        spark, str(tmp_path), schema, {"tens": floor(col("id") / 10)}
    )
    rows = [(1, "a"), (2, "b"), (11, "c"), (21, "d"), (31, "e"), (32, "same")]
    target_table.append_missing(table(spark, rows, schema), ["id"])
    initial_files = list_data_files(tmp_path / "tens=3")

    keys_df = table(spark, [(1,), (11,), (21,), (32,), (41,)], "id int")
    for _ in range(2):
        target_table.replace(
            keys_df, table(spark, [(21, "D"), (32, "same"), (41, "F")], schema)
        )
        assert_same_rows(
            target_table.read(),
            [(2, "b"), (21, "D"), (31, "e"), (32, "same"), (41, "F")],
        )
    assert list_data_files(tmp_path / "tens=3") == initial_files


def test_interrupted_swap_is_rolled_forward_exactly_once(spark, tmp_path):
    schema = "id int, version int"
    path = str(tmp_path / "table")
    target_table = PartitionedTable(spark, path, schema, {"bucket": lit(0)})

    def upsert(*rows):
        target_table.upsert(table(spark, rows, schema), ["id"], ["version"])

    upsert((1, 1), (2, 1))
    with stopped_while_swapping(PartitionedTable.__module__):
        upsert((2, 2))
    with pytest.raises(IncompleteTableError):
        target_table.read()
    upsert((2, 3))
    upsert((3, 1))
    assert_same_rows(target_table.read(), [(1, 1), (2, 3), (3, 1)])


def test_save_modes_preserve_existing_files_except_overwrite(spark, tmp_path):
    path = str(tmp_path / "csv")
    rows = [(1, ' a,"b"\r\nc\\ '), (2, "﻿x\ry"), (3, None)]
    df = table(spark, rows, "id int, text string")
    csv_files.write_csv(df, path)
    initial_files = list_data_files(path)

    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        csv_files.write_csv(df, path, "error")
    csv_files.write_csv(df, path, "ignore")
    assert list_data_files(path) == initial_files
    csv_files.write_csv(df, path, "append")
    assert list_data_files(path) > initial_files
    csv_files.write_csv(df, path, "overwrite")
    assert not list_data_files(path) & initial_files
    assert_same_rows(csv_files.read_csv(spark, path, df.schema), rows)


def test_read_exports_supports_ddl_struct_type_and_inferred_schemas(spark, tmp_path):
    write_file(tmp_path / "a.csv", "Id,Price,Note\r\n1,2,x\r\n")
    write_file(tmp_path / "b.csv", 'Id,Price,Note\n2,2.5,"a,""b"""\n')
    rows = [(1, 2.0, "x"), (2, 2.5, 'a,"b"')]
    ddl_schema = "id bigint, price double, note string"
    for schema in (ddl_schema, StructType.fromDDL(ddl_schema), None):
        exports_df = csv_files.read_exports(spark, str(tmp_path), "Id,", schema)
        assert [dtype for _, dtype in exports_df.dtypes] == [
            "bigint",
            "double",
            "string",
        ]
        assert_same_rows(exports_df, rows)
    assert exports_df.columns == ["Id", "Price", "Note"]
    no_header_prefix_df = csv_files.read_exports(spark, str(tmp_path))
    assert no_header_prefix_df.dtypes == exports_df.dtypes
    assert_same_rows(no_header_prefix_df, rows)


def test_profiling_uses_per_file_header_across_input_splits(spark, tmp_path):
    write_file(tmp_path / "a.csv", '\n \nid,"a,""b""",7\n' + " 1 ,2.5,,extra\n" * 300)
    write_file(tmp_path / "b.csv", "id,\nid\n")
    write_file(tmp_path / "c.csv", "id\n-3\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        profiles_df = csv_files.with_type_drift(
            csv_files.profile_files(spark, str(tmp_path))
        )
        rows = collect_rows(
            profiles_df.withColumn("file", substring_index("file", "/", -1))
        )
    assert sorted(rows) == [
        ("a.csv", 0, "id", 300, "integer", "integer", False),
        ("a.csv", 1, 'a,"b"', 300, "double", "double", False),
        ("a.csv", 2, "7", 0, "string", "string", False),
        ("b.csv", 0, "id", 1, "string", "integer", True),
        ("b.csv", 1, None, 0, "string", "string", False),
        ("c.csv", 0, "id", 1, "integer", "integer", False),
    ]


def test_fractional_id_does_not_cause_precision_loss_in_other_rows(spark, tmp_path):
    write_file(
        tmp_path / "lines.json",
        '{"id": 1.5, "r": 4}\n{"id": 9007199254740993, "r": 4.5}',
    )
    df = read_json_lines(spark, str(tmp_path), "id bigint, r double")
    assert collect_rows(df) == [(None, 4.0), (9007199254740993, 4.5)]


def test_storage_usage_rolls_up_by_bucket_and_prefix(spark):
    sizes_by_uri = {
        "s3://a//x y/?#/f": 3,
        "s3://a/x y/": 0,
        "s3://a/top": 1,
        "gs://B": 0,
    }
    listing_df = table(spark, list(sizes_by_uri.items()), "uri string, size int")
    usage_df = usage_by_prefix(listing_df.withColumn("modified_at", col("size")))
    assert sorted(collect_rows(usage_df)) == [
        ("B", "", 1, 1, 0, 0),
        ("a", "", 3, 1, 4, 3),
        ("a", "x y/", 2, 1, 3, 3),
        ("a", "x y/?#/", 1, 0, 3, 3),
    ]


def test_schema_mismatch_in_one_record_does_not_affect_others(spark, tmp_path):
    lines = [
        '{"id": 1, "name": {"given": "A"}, "tags": ["x"]}',
        '{"id": "?", "name": 5, "tags": 6}',
    ]
    write_file(tmp_path / "lines.json", "\n".join(lines))
    target_schema = "id int, name struct<given: string, family: string>, tags array<string>, absent date"
    df = conform_to_schema(read_json_lines(spark, str(tmp_path)), target_schema).filter(
        "id = 1"
    )
    assert collect_rows(df) == [(1, {"given": "A", "family": None}, ["x"], None)]


def test_replace_table_recovers_from_failed_write_and_allows_schema_change(spark):
    table_name = f"{create_unique_schema(spark, 'test')}.numbers"
    with pytest.raises(Exception, match="stopped by the test"):
        replace_table(
            spark.range(2).filter(raise_error("stopped by the test").isNull()),
            table_name,
        )
    assert spark.catalog.tableExists(table_name)

    for df in (
        spark.range(2),
        spark.range(5, 6),
        spark.range(1).withColumn("n", lit("x")),
    ):
        replace_table(df, table_name)
        assert_same_rows(spark.table(table_name), df)


def test_republishing_overwrites_all_outputs(spark, tmp_path):
    write_file(tmp_path / "in/export.csv", "Item_Identifier,Item_Weight\nA, 9.5 \n")
    table_name = f"{create_unique_schema(spark, 'test')}.sales"
    target = str(tmp_path / "out")
    retail.publish_exports(spark, str(tmp_path / "in"), target, table_name)
    assert abs(spark.table(table_name).first().curr_date - date.today()).days <= 1

    retail.publish_exports(
        spark, str(tmp_path / "in"), target, table_name, run_date=date(2026, 1, 3)
    )
    run_metadata = ("new", date(2026, 1, 3), date(2026, 1, 10), "27-12-2025", 7)
    for output_df in (
        spark.table(table_name),
        spark.sql("SELECT * FROM retail_sales"),
        spark.read.parquet(f"{target}/parquet"),
        csv_files.read_csv(spark, f"{target}/csv", spark.table(table_name).schema),
    ):
        assert collect_rows(output_df) == [("A", 9.5, *[None] * 10, *run_metadata)]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_workspace_requires_shared_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.fleetlake.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.generate_workspace_path(spark, "test")
