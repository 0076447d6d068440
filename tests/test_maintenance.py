"""Tests for compaction, repair, rollback, vacuum, relocation, summaries and export."""

from dataclasses import replace

import pytest

from siltbed import TableSpec, VersionedTable, insert_new
from siltbed.functions.compare import sorted_entries
from siltbed.metadata import create_metadata_df
from siltbed.storage import Workspace, unique_name
from siltbed.table import maintenance
from siltbed.table.folders import PartitionFolder
from siltbed.table.summary import refresh_summary
from siltbed.table.transfer import (
    export_table,
    move_partitions,
    read_export,
    relocate,
    restore_table,
)
from tests.support.results import assert_same_rows
from tests.support.tables import batch, collect_current_rows, list_data_files


def make_table_spec(workspace: Workspace, **settings) -> TableSpec:
    name = unique_name("table")
    return replace(
        TableSpec(f"default.{name}", workspace.url(name), ["id"], ["group_id"]),
        **settings,
    )


@pytest.fixture
def workspace(spark):
    return Workspace(spark)


@pytest.fixture
def untidy(spark, workspace):
    """Return a table that needs maintenance.

    Group 1 has an old version, a superseded but still registered version, the current version
    and an orphaned version. Group 2 is clean, and group 3 is unregistered.
    """
    rows = [
        (1, 1, 1, "a"),
        (1, 1, 9, "a"),
        (1, 1, 10, "a"),
        (1, 1, 10, "b"),
        (2, 1, 10, "b"),
    ]
    rows += [(7, 1, 11, "a"), (3, 2, 1, "a"), (4, 3, 1, "a")]
    return restore_table(
        make_table_spec(workspace),
        create_metadata_df(
            spark, rows, "id BIGINT, group_id INT, partition_version INT, file STRING"
        ),
        create_metadata_df(
            spark, [(1, 9), (1, 10), (2, 1)], "group_id INT, partition_version INT"
        ),
        file_column="file",
    )


def test_compaction_preserves_rows_and_is_idempotent(untidy):
    assert maintenance.count_files(untidy) == {
        PartitionFolder(("1",), 10): 2,
        PartitionFolder(("2",), 1): 1,
    }
    assert maintenance.compact(untidy) == [PartitionFolder(("1",), 11)]
    assert collect_current_rows(untidy) == [
        (1, 1, 11),
        (1, 1, 11),
        (2, 1, 11),
        (3, 2, 1),
    ]
    assert maintenance.compact(untidy) == []


def test_deduplication_is_idempotent(untidy):
    maintenance.purge_repeats(untidy)
    assert collect_current_rows(untidy) == [(1, 1, 11), (2, 1, 11), (3, 2, 1)]
    assert maintenance.purge_repeats(untidy) == []


def test_rollback_preserves_files_and_allows_later_merges(spark, untidy):
    files_before = list_data_files(untidy)
    assert maintenance.roll_back(untidy, keys=[("2",)]) == []
    assert maintenance.roll_back(untidy) == [PartitionFolder(("1",), 9)]
    assert sorted(untidy.registered()) == [
        PartitionFolder(("1",), 9),
        PartitionFolder(("2",), 1),
    ]
    assert list_data_files(untidy) == files_before
    insert_new(untidy, batch(spark, (5, 1)))
    assert collect_current_rows(untidy) == [(1, 1, 10), (3, 2, 1), (5, 1, 10)]


def test_vacuum_retains_current_and_previous_versions(untidy, workspace):
    rows_before = collect_current_rows(untidy)
    removed = maintenance.vacuum(untidy, workspace)
    assert removed == {
        PartitionFolder(("1",), 1),
        PartitionFolder(("1",), 11),
        PartitionFolder(("3",), 1),
    }
    assert collect_current_rows(untidy) == rows_before
    assert maintenance.vacuum(untidy, workspace) == set()
    assert maintenance.roll_back(untidy) == [PartitionFolder(("1",), 9)]


def test_vacuum_rejects_table_outside_workspace(spark, untidy):
    files_before = list_data_files(untidy)
    with pytest.raises(PermissionError):
        maintenance.vacuum(untidy, Workspace(spark))
    assert list_data_files(untidy) == files_before


def test_relocated_table_does_not_read_or_modify_old_location(spark, untidy, tmp_path):
    files_before = list_data_files(untidy)
    rows_before = collect_current_rows(untidy)
    table = relocate(untidy, str(tmp_path / "new"))
    assert move_partitions(table, [("2",)]) == [PartitionFolder(("2",), 1)]
    assert collect_current_rows(table) == rows_before
    assert move_partitions(table) == [PartitionFolder(("1",), 10)]
    assert move_partitions(table) == []
    reopened = VersionedTable.open(spark, table.spec.name, ["id"])
    assert collect_current_rows(reopened) == rows_before
    assert all(str(tmp_path / "new") in path for path in reopened.read().inputFiles())
    assert reopened.stored_folders() == set(reopened.current().values())
    assert list_data_files(untidy) == files_before


def test_summary_refreshes_incrementally_after_merges_and_rollbacks(
    spark, untidy, new_table
):
    summary = new_table("count BIGINT, group_id INT", identity=["group_id"])
    input_files = []

    def count_by_group(df):
        input_files[:] = df.inputFiles()
        return df.groupBy("group_id").count()

    refresh_summary(summary, untidy, count_by_group)
    insert_new(untidy, batch(spark, (8, 2)))
    assert refresh_summary(summary, untidy, count_by_group) == [
        PartitionFolder(("2",), 2)
    ]
    assert all("/group_id=2/" in path for path in input_files)
    assert sorted(summary.read().collect()) == [(2, 2, 2), (3, 1, 10)]
    assert refresh_summary(summary, untidy, count_by_group) == []
    maintenance.roll_back(untidy)
    refresh_summary(summary, untidy, count_by_group)
    assert sorted(summary.read().collect()) == [(1, 1, 9), (1, 2, 1)]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_exports_round_trip_every_type(spark, workspace, file_format):
    source_df = spark.sql(
        r"""SELECT id, IF(id = 0, NULL, 1) AS group_id, 4 AS partition_version,
               timestamp_micros(array(-1, -12219700000000000, NULL)[id]) AS at,
               DATE '1582-10-10' AS day, array('\\N', '', NULL)[id] AS text,
               array(X'00FF', X'', NULL)[id] AS raw, array(NULL, DOUBLE('NaN')) AS numbers,
               named_struct('tags', map('a', NULL, '', 'b')) AS nested
        FROM range(3)"""
    )
    table = export_table(make_table_spec(workspace, file_format=file_format), source_df)
    result_df = read_export(table, source_df.schema)
    assert result_df.dtypes == source_df.dtypes
    # Compare sorted entries because maps are unordered and ORC reorders them.
    projection = ["* EXCEPT (nested)", f"{sorted_entries('nested.tags')} AS tags"]
    assert_same_rows(
        result_df.selectExpr(*projection), source_df.selectExpr(*projection)
    )
