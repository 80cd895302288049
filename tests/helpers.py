"""Shared test data builders and assertion helpers."""

import json
import re
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlake.feeds.envelope import ENVELOPE
from fleetlake.session import session_settings
from fleetlake.sources.swaps import STAGING_PREFIX, write_partitions
from fleetlake.sources.tables import POSITION_SCHEMA, SCHEMAS, get_table_path


def parse_time(text):
    """Parse "HH:MM" or "DD HH:MM" as a datetime in July 2026. The day defaults to the 1st."""
    if text is None or isinstance(text, datetime):
        return text
    day, _, time_of_day = text.rpartition(" ")
    return datetime.fromisoformat(f"2026-07-{day or '01'} {time_of_day}")


def make_position_row(
    vehicle, time, delayed=False, route="7", destination="Depot", lat=41.0, lon=-87.0
):
    """Build a row for a positions table."""
    return (vehicle, route, destination, lat, lon, delayed, parse_time(time))


def entry(vid="1", tmstmp="20260701 10:00", **fields):
    """Build a vehicle entry for a snapshot."""
    defaults = {"lat": "41.5", "lon": "-87.5", "rt": "7", "des": "Depot", "dly": False}
    return {"vid": vid, "tmstmp": tmstmp, **defaults, **fields}


def answer(**payload):
    return json.dumps({ENVELOPE: payload})


def snapshot(*entries):
    return answer(vehicle=list(entries))


def make_poll_row(poll_id, body, time="15:00", feed=1, status=200):
    """Build a row for the vehicle polls table."""
    return (poll_id, feed, parse_time(time), status, body)


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark, rows, schema):
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def positions(spark, rows):
    return table(spark, rows, POSITION_SCHEMA)


def polls(spark, rows):
    return table(spark, rows, SCHEMAS["feed_polls"])


def write_rows(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def write_file(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def list_data_files(directory):
    """List the Parquet and CSV files under a directory. Spark gives each file a unique name."""
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("part-*")
    }


@contextmanager
def stopped_while_swapping(module):
    """Simulate a crash during the partition swap of the module's next write.

    The new partitions are staged with one file per row, and the old ones are deleted. To mimic an
    object store's non-atomic rename, one new file is moved in ahead of the rest of its partition.
    """

    def interrupted_write(df, path, *write_args):
        temp_dir = Path(f"{path}_written")
        with session_settings(
            df.sparkSession, {"spark.sql.files.maxRecordsPerFile": "1"}
        ):
            write_partitions(df, str(temp_dir), *write_args[:2], mode="append")
        first_file, *_ = files = [
            file.relative_to(temp_dir) for file in temp_dir.rglob("part-*")
        ]
        job_id = re.search(r"part-\d+-([\w-]+)", first_file.name)[1]
        staging_dir = temp_dir.rename(Path(path, STAGING_PREFIX + job_id))
        for file in files:
            for old_file in Path(path, file.parent).glob("part-*"):
                old_file.unlink()
        Path(path, first_file.parent).mkdir(parents=True, exist_ok=True)
        (staging_dir / first_file).rename(Path(path, first_file))
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(f"{module}.write_partitions", interrupted_write)
        yield


@contextmanager
def unreadable(files):
    """Temporarily corrupt ``files`` so that any job that reads one of them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"made-up damage")
    yield
    for file, content in original_contents.items():
        assert file.exists()
        file.write_bytes(content)


def collect_rows(df):
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{get_table_path(data_dir, name)}'"
        )
    return connection


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within a floating-point tolerance."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert list(actual_row) == [_to_approx(value) for value in expected_row]
    assert len(actual) == len(expected)


def get_final_plan(df, capsys):
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]


def _to_approx(value):
    if isinstance(value, float):
        return pytest.approx(value, rel=1e-9, abs=1e-7, nan_ok=True)
    return value


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
    ]
