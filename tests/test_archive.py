"""Tests for archiving processed snapshots, using a small bucket with hand-computed results."""

import pytest

from fleetlake import cli
from fleetlake.jobs.archive import archive_snapshots, archive_table, removable
from fleetlake.jobs.ingest import CHECKPOINT_PREFIX, RAW_PREFIX
from fleetlake.sources.tables import SCHEMAS
from tests.helpers import (
    assert_same_rows,
    parse_time,
    list_data_files,
    entry,
    collect_rows,
    snapshot,
    table,
    unreadable,
    write_file,
    write_rows,
)

CUTOFF = parse_time("02 00:00")
# Slot -> (landing time, checkpoint marker time, body). The malformed body is synthetic.
SLOTS = {
    "old": ("08:00", "08:05", snapshot(entry())),
    "marked_at_once": ("09:00", "09:00", '{"cut off'),
    "empty": ("10:00", "10:05", ""),
    "rewritten": ("11:30", "11:05", "{}"),
    "pending": ("12:00", None, "{}"),
    "on_the_cut_off": ("23:00", "02 00:00", "{}"),
}
SLOTS_TO_ARCHIVE = ["old", "marked_at_once", "empty"]


def make_snapshot_key(slot):
    return f"{RAW_PREFIX}{slot}/vehicles.json"


def populate_bucket(bucket_dir, slots):
    objects = []
    for slot, (landed_at, marked_at, body) in slots.items():
        objects.append((make_snapshot_key(slot), parse_time(landed_at), body))
        if marked_at:
            objects.append(
                (f"{CHECKPOINT_PREFIX}{slot}.done", parse_time(marked_at), "")
            )
    for key, _, body in objects:
        write_file(bucket_dir / key, body)
    return objects


def create_bucket_inventory(spark, bucket_dir, slots):
    return table(
        spark, populate_bucket(bucket_dir, slots), SCHEMAS["bucket_objects"]
    ).drop("body")


def archived(slots, slot_names):
    return [
        (make_snapshot_key(name), parse_time(slots[name][0]), slots[name][2])
        for name in slot_names
    ]


def test_cli_archives_and_lists_eligible_snapshots_without_modifying_source(
    spark, tmp_path
):
    objects = populate_bucket(tmp_path, SLOTS)
    write_rows(tmp_path / "inventory", objects, SCHEMAS["bucket_objects"])
    path_options = [
        f"--{name}={tmp_path / name}" for name in ("inventory", "target", "removable")
    ]
    options = [f"--raw={tmp_path / RAW_PREFIX}", "--before=2026-07-02", *path_options]
    assert cli.main(["archive-raw", *options]) == 0

    assert_same_rows(
        archive_table(spark, f"{tmp_path}/target").read(),
        archived(SLOTS, SLOTS_TO_ARCHIVE),
    )
    expected_removable = [
        (make_snapshot_key(s), parse_time(SLOTS[s][0]), f"{CHECKPOINT_PREFIX}{s}.done")
        for s in SLOTS_TO_ARCHIVE
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/removable"), expected_removable)
    assert all((tmp_path / key).read_text() == body for key, _, body in objects)


def test_reruns_append_only_missing_snapshots_and_preserve_earlier_versions(
    spark, tmp_path
):
    raw_path = f"{tmp_path}/{RAW_PREFIX}"
    archive_path = f"{tmp_path}/archive"
    partial_inventory_df = create_bucket_inventory(
        spark, tmp_path, {"old": SLOTS["old"]}
    )
    full_inventory_df = create_bucket_inventory(spark, tmp_path, SLOTS)
    assert archive_snapshots(partial_inventory_df, raw_path, archive_path, CUTOFF) == 1
    assert [
        row[0]
        for row in collect_rows(removable(full_inventory_df, archive_path, CUTOFF))
    ] == [make_snapshot_key("old")]
    assert archive_snapshots(full_inventory_df, raw_path, archive_path, CUTOFF) == 2

    files_before = list_data_files(archive_path)
    assert (
        archive_snapshots(
            full_inventory_df, f"{tmp_path}/emptied", archive_path, CUTOFF
        )
        == 0
    )
    assert list_data_files(archive_path) == files_before

    rewritten_slots = {"old": ("03 08:00", "03 08:05", "{}")}
    with unreadable(list((tmp_path / "archive").rglob("part-*"))):
        archive_snapshots(
            create_bucket_inventory(spark, tmp_path, rewritten_slots),
            raw_path,
            archive_path,
            parse_time("04 00:00"),
        )
    expected = archived(SLOTS, SLOTS_TO_ARCHIVE) + archived(rewritten_slots, ["old"])
    assert_same_rows(archive_table(spark, archive_path).read(), expected)


def test_unreadable_snapshot_is_not_listed_for_removal(spark, tmp_path):
    inventory_df = create_bucket_inventory(spark, tmp_path, SLOTS)
    archive_path = f"{tmp_path}/archive"
    with pytest.raises(Exception, match="there is no snapshot"):
        archive_snapshots(inventory_df, f"{tmp_path}/mistyped", archive_path, CUTOFF)
    assert collect_rows(removable(inventory_df, archive_path, CUTOFF)) == []
    assert archive_snapshots(
        inventory_df, f"{tmp_path}/{RAW_PREFIX}", archive_path, CUTOFF
    ) == len(SLOTS_TO_ARCHIVE)
