"""Test versioned tables, catalog registration, leases and shared storage."""

import time

import pytest
from pyspark.sql import functions as F

from marketlake.sources.catalog import create_database, register_table
from marketlake.sources.file_tree import (
    append_daily_files,
    read_all_files,
    read_file_tree,
)
from marketlake.sources.folders import Folder
from marketlake.sources.locks import AlreadyRunningError, exclusive_run
from marketlake.sources.scratch import CHECKPOINT_DIR, new_scratch_path
from marketlake.sources.versioned import MAX_WRITES_PER_PART, VersionedTable
from tests.builders import day
from tests.compare import to_sorted_rows


def test_table_can_be_overwritten_by_query_that_reads_it(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(spark.range(3))
    old_df = table.read()
    old_folders = table.folders()
    table.replace(old_df.selectExpr("id * 10 AS id"))
    assert to_sorted_rows(VersionedTable(spark, tmp_path).read()) == [
        (0,),
        (10,),
        (20,),
    ]
    assert to_sorted_rows(old_df) == [(0,), (1,), (2,)]
    assert table.unused_folders() == old_folders


def test_partitions_are_overwritten_cleared_and_appended_independently(spark, tmp_path):
    def create_df(*rows):
        return spark.createDataFrame(rows, "day string, n int")

    table = VersionedTable(spark, tmp_path)
    partition_col = F.col("day")
    table.replace(
        create_df(("a", 1), ("b", 1), ("c", 1)), partition_col, notes={"kept": 1}
    )
    table.replace_parts(create_df(("a", 2)), partition_col, outdated=["b"])
    table.append(create_df(("c", 3)), partition_col, notes={"added": 2})
    reopened = VersionedTable(spark, tmp_path)
    assert to_sorted_rows(reopened.read()) == [("a", 2), ("c", 1), ("c", 3)]
    assert to_sorted_rows(reopened.read(["a", "b"])) == [("a", 2)]
    assert (reopened.newest_parts, reopened.notes) == (["c"], {"kept": 1, "added": 2})


def test_partition_is_compacted_after_many_appends(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    for i in range(MAX_WRITES_PER_PART + 1):
        table.append(spark.range(i, i + 1, 1, 1), F.lit("today"))
    assert len(table.folders()) == 2
    assert to_sorted_rows(table.read()) == to_sorted_rows(
        spark.range(MAX_WRITES_PER_PART + 1)
    )


def test_conflicting_commit_from_stale_writer_is_rejected(spark, tmp_path):
    first_writer = VersionedTable(spark, tmp_path)
    stale_writer = VersionedTable(spark, tmp_path)
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.replace(spark.range(2))
    assert VersionedTable(spark, tmp_path).read().count() == 1


def test_corrupt_table_is_not_treated_as_missing(spark, tmp_path):
    assert not VersionedTable(spark, tmp_path).exists
    # Simulate corruption with a synthetic truncated version file.
    Folder(spark, f"{tmp_path}/versions").create_text("00000001.json", '{"schema": ')
    with pytest.raises(ValueError):
        VersionedTable(spark, tmp_path)


def test_catalog_entry_reflects_new_files_and_columns(spark, tmp_path):
    create_database(spark, "growing", f"{tmp_path}/catalog")
    table = VersionedTable(spark, tmp_path / "a table")
    snapshots = []
    for df in (
        spark.range(0),
        spark.range(1),
        spark.range(1, 2).withColumn("note", F.lit("x")),
    ):
        table.append(df, F.col("id"))
        register_table(table, "growing", "numbers")
        snapshots.append(to_sorted_rows(spark.sql("SELECT * FROM growing.numbers")))
    assert snapshots == [[], [(0,)], [(0, None), (1, "x")]]


def test_catalog_entry_reflects_overwritten_and_unchanged_partitions(spark, tmp_path):
    create_database(spark, "parted", f"{tmp_path}/catalog")
    table = VersionedTable(spark, tmp_path / "table")
    for df in (spark.range(10), spark.range(10, 15)):
        table.replace_parts(df, F.col("id") % 10)
        register_table(table, "parted", "numbers")
    assert to_sorted_rows(spark.table("parted.numbers")) == to_sorted_rows(
        spark.range(5, 15)
    )


def test_lease_is_renewed_released_and_reacquired_after_expiry(spark, tmp_path):
    path = str(tmp_path)
    with pytest.raises(AlreadyRunningError), exclusive_run(
        spark, path, lease_seconds=2
    ):
        time.sleep(2.5)
        with exclusive_run(spark, path, lease_seconds=2):
            pass
    with exclusive_run(spark, path):
        pass
    Folder(spark, path).create_text("00000003", "a run that was killed")
    time.sleep(0.6)
    with exclusive_run(spark, path, lease_seconds=0.5):
        pass


def test_file_schemas_are_merged_on_read(spark, tmp_path):
    root = str(tmp_path)
    old_df = spark.createDataFrame([(day(0), 1)], "snapshot_date date, a int")
    new_df = spark.createDataFrame(
        [([7, None], day(1), 2)], "b array<int>, snapshot_date date, a int"
    )
    append_daily_files(old_df, root, "apartments")
    append_daily_files(new_df, root, "plots")
    merged_df = read_file_tree(
        spark, root, "kind string, snapshot_date date, never string"
    )
    assert to_sorted_rows(
        merged_df.select("kind", "snapshot_date", "never", "a", "b")
    ) == [
        ("apartments", day(0), None, 1, None),
        ("plots", day(1), None, 2, [7, None]),
    ]
    assert to_sorted_rows(read_all_files(spark, root).select("a", "b")) == [
        (1, None),
        (2, [7, None]),
    ]


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "trial").startswith(spark.conf.get(CHECKPOINT_DIR))
