"""Tests for merging into versioned tables: results, partition versions and file layout."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from siltbed import (
    DeadlineError,
    TableSpec,
    VersionedTable,
    delete_matching,
    insert_new,
    upsert,
)
from siltbed.metadata import create_metadata_df
from siltbed.operators import joins
from siltbed.storage import unique_name
from siltbed.table import versioned, writer
from siltbed.table.folders import PartitionFolder
from siltbed.table.maintenance import compact, roll_back
from siltbed.table.merge import stage_new
from siltbed.table.writer import Rewrite, assign_write_tasks
from tests.support.awkward import TEXTS
from tests.support.results import assert_same_rows
from tests.support.tables import (
    batch,
    collect_current_rows,
    list_current_files,
    list_data_files,
)


def test_inserts_accumulate_and_version_only_changed_partitions(spark, new_table):
    table = new_table()
    insert_new(table, batch(spark, (1, 1), (2, 2), (3, 2), (4, 4)))
    assert collect_current_rows(table) == [(1, 1, 1), (2, 2, 1), (3, 2, 1), (4, 4, 1)]

    insert_new(table, batch(spark, (1, 1), (3, 2), (3, 2), (5, 5), (5, 5)))
    assert collect_current_rows(table) == [
        (1, 1, 1),
        (2, 2, 1),
        (3, 2, 1),
        (4, 4, 1),
        (5, 5, 1),
    ]

    files_before = list_data_files(table)
    assert insert_new(table, batch(spark, (6, 1))) == [PartitionFolder(("1",), 2)]
    assert collect_current_rows(table) == [
        (1, 1, 2),
        (2, 2, 1),
        (3, 2, 1),
        (4, 4, 1),
        (5, 5, 1),
        (6, 1, 2),
    ]
    (new_file,) = list_data_files(table) ^ files_before
    assert str(new_file.parent) == "group_id=1/partition_version=2"


def test_plain_sql_readers_see_current_versions(spark, new_table):
    table = new_table()
    for record_id in (1, 2):
        insert_new(table, batch(spark, (record_id, None)))
        rows = spark.sql(
            f"SELECT id, partition_version FROM {table.spec.name}"
        ).collect()
        assert sorted(rows) == [(n, record_id) for n in range(1, record_id + 1)]


@pytest.mark.parametrize("merge", [insert_new, upsert])
def test_replays_and_empty_batches_write_nothing(spark, new_table, merge):
    table = new_table()
    batch_df = batch(spark, (None, None), (1, None), (2, 3))
    merge(table, batch_df)
    files_before = list_data_files(table)
    assert merge(table, batch_df) == merge(table, batch(spark)) == []
    assert list_data_files(table) == files_before


def test_deduplicates_globally_within_batch_and_per_partition_across_batches(
    spark, new_table
):
    table = new_table()
    insert_new(
        table, batch(spark, (1, 1, "second"), (1, 2, "first")), order_by=["note"]
    )
    assert collect_current_rows(table) == [(1, 2, 1)]
    assert table.registered() == [PartitionFolder(("2",), 1)]
    insert_new(table, batch(spark, (1, 1)))
    assert collect_current_rows(table) == [(1, 1, 1), (1, 2, 1)]


def test_snapshot_is_isolated_from_later_writes(spark, new_table):
    table = new_table()
    insert_new(table, batch(spark, (1, 1)))
    snapshot_df = table.read()
    insert_new(table, batch(spark, (2, 1)))
    assert snapshot_df.count() == 1


def test_uncommitted_files_are_invisible_then_moved_to_abandoned(spark, new_table):
    table = new_table()
    insert_new(table, batch(spark, (1, 1)))
    stage_new(table, batch(spark, (98, 1), (99, 2)))
    assert collect_current_rows(table) == [(1, 1, 1)]
    insert_new(table, batch(spark, (2, 1), (3, 2)))
    assert collect_current_rows(table) == [(1, 1, 2), (2, 1, 2), (3, 2, 1)]
    assert len(list(Path(table.spec.location, "_abandoned").rglob("part-*"))) == 2


def test_orphaned_task_output_is_not_committed_by_next_job(spark, new_table):
    table = new_table()
    orphan_path = "_temporary/0/task_0_0000_m_000000/group_id=1/partition_version=1"
    batch(spark, (99, 1)).drop("group_id").write.parquet(table.storage.url(orphan_path))
    insert_new(table, batch(spark, (1, 1)))
    assert collect_current_rows(table) == [(1, 1, 1)]


def test_unregister_failure_is_nonfatal_and_retried_on_next_merge(
    spark, new_table, monkeypatch
):
    def fail_unregister(folders):
        raise AnalysisException("the catalog refuses")

    table = new_table()
    insert_new(table, batch(spark, (1, 1)))
    with monkeypatch.context() as patch:
        patch.setattr(table, "unregister", fail_unregister)
        insert_new(table, batch(spark, (2, 1)))
    assert len(table.registered()) == 2
    assert collect_current_rows(table) == [(1, 1, 2), (2, 1, 2)]
    insert_new(table, batch(spark, (2, 1)))
    assert table.registered() == [PartitionFolder(("1",), 2)]


def test_registered_folder_cannot_be_overwritten(spark, new_table):
    table = new_table()
    (folder,) = insert_new(table, batch(spark, (1, 1)))
    with table.lock() as lock, pytest.raises(FileExistsError):
        Rewrite(table, lock).put(table.read(), {folder: 1})


def test_concurrent_writers_do_not_lose_rows(spark, new_table):
    name = new_table().spec.name

    def insert_record(record_id):
        insert_new(
            VersionedTable.open(spark, name, ["id"]), batch(spark, (record_id, 1))
        )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(insert_record, range(4)))
    assert collect_current_rows(VersionedTable.open(spark, name, ["id"])) == [
        (n, 1, 4) for n in range(4)
    ]


def test_partition_keys_support_arbitrary_strings(spark, new_table):
    table = new_table(partition_by=["note"])
    for offset in (0, 100):
        insert_new(
            table,
            batch(spark, *((n + offset, 0, text) for n, text in enumerate(TEXTS))),
        )
    row_counts = table.read().groupBy("note", "partition_version").count().collect()
    assert set(row_counts) == {(text or None, 2, 2) for text in TEXTS}


def test_preserves_order_of_mixed_type_partition_columns(spark, new_table):
    schema = "id INT, e DATE, d BOOLEAN, c DOUBLE, b STRING, a BIGINT"
    table = new_table(schema, partition_by=list("edcba"))
    key = (date(1, 1, 1), True, 1e-7, "007", -(2**63))
    for record_id in (1, 2):
        insert_new(table, create_metadata_df(spark, [(record_id, *key)], schema))
    assert sorted(table.read().collect()) == [(1, *key, 2), (2, *key, 2)]


@pytest.mark.parametrize(("max_files", "expected"), [(None, 10), (3, 3)])
def test_large_partitions_are_split_into_sorted_files(
    spark, new_table, max_files, expected
):
    table = new_table(partition_by=["note"], rows_per_file=100, max_files=max_files)
    df = spark.range(1020).selectExpr(
        "xxhash64(id) AS id", "IF(id < 20, 'small', 'hot') AS note"
    )
    insert_new(table, df)
    files = [Path(table.spec.location, path) for path in list_data_files(table)]
    assert sorted(path.parts[-3] for path in files) == ["note=hot"] * expected + [
        "note=small"
    ]
    for path in files:
        ids = pq.ParquetFile(path).read()["id"].to_pylist()
        assert ids == sorted(ids)


def test_write_tasks_split_hot_partition_and_coalesce_small_partitions():
    spec = TableSpec("db.t", "/t", ["id"], ["group_id"])
    hot_folder, *small_folders = (PartitionFolder((str(n),), 1) for n in range(1001))
    tasks = assign_write_tasks(
        {hot_folder: 10**9, **dict.fromkeys(small_folders, 10)}, spec, n_cores=100
    )
    assert len(tasks[hot_folder]) == 10**9 // spec.rows_per_file
    shared_tasks = {task for folder in small_folders for task in tasks[folder]}
    assert 1 < len(shared_tasks) < 10 and shared_tasks.isdisjoint(tasks[hot_folder])


def test_copy_stored_rows_preserves_file_layout_until_compaction(spark, new_table):
    table = new_table(rows_per_file=100, copy_stored_rows=True)
    existing_df = spark.range(60).selectExpr("id", "STRING(id) AS note").coalesce(1)
    existing_df.write.parquet(table.url(PartitionFolder(("1",), 1)))
    table.register([PartitionFolder(("1",), 1)])

    def count_rows_per_file() -> list[int]:
        return sorted(
            pq.read_metadata(path).num_rows for path in list_current_files(table)
        )

    insert_new(table, batch(spark, (60, 1), (5, 1)))
    assert count_rows_per_file() == [1, 60]
    compact(table)
    assert count_rows_per_file() == [61]


def add_partition_manually(
    table: VersionedTable, group_id: str, location: str | Path, *ids: int
) -> None:
    batch(table.spark, *((n, 0) for n in ids)).drop("group_id").write.parquet(
        str(location)
    )
    session = table.spark.newSession()
    session.conf.set("spark.sql.legacy.skipTypeValidationOnAlterPartition", "true")
    session.sql(
        f"ALTER TABLE {table.spec.name} "
        f"ADD PARTITION (group_id = '{group_id}', partition_version = 1) LOCATION '{location}'"
    )


def test_reads_partition_from_catalog_location(spark, new_table, tmp_path):
    table = new_table()
    add_partition_manually(table, "1", tmp_path / "some where" / "note=else", 1, 2, 3)
    insert_new(table, batch(spark, (3, 1), (4, 1)))
    assert collect_current_rows(table) == [(n, 1, 2) for n in (1, 2, 3, 4)]


def test_partition_keys_are_compared_as_typed_values(spark, new_table):
    table = new_table()
    add_partition_manually(
        table, "01", table.storage.url("group_id=01/partition_version=1"), 1
    )
    assert insert_new(table, batch(spark, (1, 1))) == []
    insert_new(table, batch(spark, (2, 1)))
    assert collect_current_rows(table) == [(1, 1, 2), (2, 1, 2)]
    assert table.registered() == [PartitionFolder(("1",), 2)]
    roll_back(table)
    assert collect_current_rows(table) == [(1, 1, 1)]


def test_merge_rejects_unsafe_partitions_before_writing(spark, new_table, tmp_path):
    table = new_table()
    add_partition_manually(table, "1", table.url(PartitionFolder(("1",), 2)), 1)
    add_partition_manually(table, "2", tmp_path / "two", 2)
    add_partition_manually(table, "02", tmp_path / "also two", 2)
    table.register([PartitionFolder(("3",), 1)])
    table.set_location(str(tmp_path / "not mounted"), PartitionFolder(("3",), 1))
    files_before = list_data_files(table)
    for group_id, error in [
        (1, FileExistsError),
        (2, ValueError),
        (3, AnalysisException),
    ]:
        with pytest.raises(error):
            insert_new(table, batch(spark, (9, group_id)))
    assert list_data_files(table) == files_before


@pytest.mark.parametrize("merge", [insert_new, upsert])
def test_merge_scans_batch_once_and_lists_matching_partitions_once(
    spark, new_table, monkeypatch, merge
):
    table = new_table()
    rows_read = spark.sparkContext.accumulator(0)
    listings = []
    insert_new(table, batch(spark, (1, 1), (2, 2), (3, 3), (4, None)))
    list_partitions = versioned.list_partitions

    def spy_list_partitions(*args):
        listings.append(list_partitions(*args))
        return listings[-1]

    def count_rows(batches):
        for record_batch in batches:
            rows_read.add(len(record_batch))
            yield record_batch

    monkeypatch.setattr(versioned, "list_partitions", spy_list_partitions)
    df = batch(spark, (1, 1), (5, 1), (5, 1), (4, None))
    assert merge(table, df.mapInArrow(count_rows, df.schema)) == [
        PartitionFolder(("1",), 2)
    ]
    assert rows_read.value == 4
    assert list(map(len, listings)) == [2]


@pytest.mark.parametrize("merge", [insert_new, upsert])
def test_nested_fields_match_by_name_at_every_depth(spark, new_table, merge):
    person = "STRUCT<name: STRING, email: STRING, age: BIGINT>"
    table = new_table(
        f"id INT, group_id INT, who {person}, nobody {person}, all MAP<STRING, ARRAY<{person}>>"
    )
    struct_sql = "named_struct('EMAIL', 'a@example.com', 'extra', 1, 'name', 'Ann')"
    columns = f"1 AS id, 1 AS group_id, {struct_sql} AS who, IF(false, {struct_sql}, NULL) AS nobody"
    merge(
        table,
        spark.sql(f"SELECT {columns}, map('k', array({struct_sql}, NULL)) AS all"),
    )
    expected_person = ("Ann", "a@example.com", None)
    rows = table.read().select("who", "nobody", "all").collect()
    assert rows == [(expected_person, None, {"k": [expected_person, None]})]


def test_csv_merge_preserves_strings_resembling_null_marker(spark, new_table):
    table = new_table(file_format="csv")
    texts = ["\\N", "\\\\N", "\\n", "N", None]
    insert_new(table, batch(spark, *((n, 1, text) for n, text in enumerate(texts))))
    upsert(table, batch(spark, (9, 1, "\\N")))
    assert [row[-1] for row in collect_current_rows(table, "note")] == [*texts, "\\N"]


def test_orc_merge_rejects_lossy_datetimes_and_preserves_boundary_values(
    spark, new_table
):
    table = new_table(
        "id INT, day DATE, times ARRAY<TIMESTAMP>, group_id INT", file_format="orc"
    )

    def make_df(record_id: int, day: str, micros: str):
        times = f"transform(array({micros}), n -> timestamp_micros(n)) AS times"
        return spark.sql(
            f"SELECT {record_id} AS id, DATE '{day}' AS day, {times}, 1 AS group_id"
        )

    valid_df = make_df(
        1, "1582-10-04", "-1000001, -999001, 0, -12220308000001000, -12219228000000000"
    )
    insert_new(table, valid_df)
    for invalid_df in (
        make_df(2, "1582-10-10", "0"),
        make_df(2, "2000-01-01", "0, -1"),
    ):
        with pytest.raises(PySparkException, match="ORC cannot keep"):
            insert_new(table, invalid_df)
    assert_same_rows(table.read().drop("partition_version"), valid_df)


@pytest.mark.parametrize("hangs_in", ["job", "commit"])
def test_write_exceeding_deadline_leaves_no_data_files_or_partitions(
    spark, new_table, monkeypatch, hangs_in
):
    table = new_table(deadline_seconds=3)
    write_files = writer.write_files

    def write_with_delay(spec, df, root):
        if hangs_in == "job":
            df = df.withColumn(
                "note", F.expr("reflect('java.lang.Thread', 'sleep', id)")
            )
        write_files(spec, df, root)
        time.sleep(3)

    monkeypatch.setattr(writer, "write_files", write_with_delay)
    start_time = time.monotonic()
    with pytest.raises(DeadlineError, match="deadline"):
        insert_new(table, batch(spark, (100_000, 1)))
    assert time.monotonic() - start_time < 90
    assert not list_data_files(table) and not table.registered()


@pytest.mark.parametrize("most_broadcast", [0, 10])
def test_small_batch_matches_existing_keys_in_large_table(
    spark, new_table, monkeypatch, most_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", most_broadcast)
    table = new_table(rows_per_file=100)
    existing_df = spark.range(300).selectExpr(
        "nullif(id, 0) AS id", "nullif(id % 3, 0) AS group_id"
    )
    insert_new(table, existing_df)
    updates = [(None, None, "new"), (1, 1, "new")]
    assert insert_new(table, batch(spark, *updates, (4, 2, "new"))) == [
        PartitionFolder(("2",), 2)
    ]
    changed_folders = upsert(table, batch(spark, *updates, (2, 2)))
    assert set(changed_folders) == {
        PartitionFolder((None,), 2),
        PartitionFolder(("1",), 2),
    }
    rows = collect_current_rows(table, "note")
    assert len(rows) == 301
    assert [row[:2] for row in rows if row[3]] == [(None, None), (1, 1), (4, 2)]


def test_rejects_managed_table_because_unregistering_deletes_files(spark):
    name = f"default.{unique_name('managed')}"
    spark.sql(
        f"CREATE TABLE {name} (id INT) USING parquet "
        "PARTITIONED BY (group_id INT, partition_version INT)"
    )
    with pytest.raises(ValueError, match="external"):
        VersionedTable.open(spark, name, ["id"])


def test_create_rejects_location_used_by_another_table(spark, new_table):
    table = new_table()
    insert_new(table, batch(spark, (1, 1)))
    with pytest.raises(FileExistsError):
        VersionedTable.create(
            spark, replace(table.spec, name="default.usurper"), table.schema()
        )


def test_merge_prunes_partitions_not_in_batch(spark, new_table):
    table = new_table()
    insert_new(table, batch(spark, (1, 1)))
    (pruned_file,) = list_data_files(table)
    insert_new(table, batch(spark, (2, 2)))
    # Corrupt the file so the test fails if its partition is scanned.
    Path(table.spec.location, pruned_file).write_bytes(b"not parquet")
    insert_new(table, batch(spark, (3, 2)))
    assert table.read_partitions("group_id = 2").count() == 2


def test_columns_match_by_name_and_added_columns_are_null_in_existing_rows(
    spark, new_table
):
    table = new_table()
    insert_new(table, batch(spark, (1, 1, "kept"), (2, 2, "untouched")))
    table.add_columns("score DOUBLE")
    insert_new(
        table, spark.sql("SELECT 1 AS Group_Id, 'x' AS extra, 5 AS SCORE, 3 AS id")
    )
    rows = table.read().select("id", "note", "score").collect()
    assert sorted(rows) == [(1, "kept", None), (2, "untouched", None), (3, None, 5.0)]
    assert table.schema(with_partition_columns=False).names == ["id", "note", "score"]


def test_rejects_batch_missing_key_columns(spark, new_table):
    with pytest.raises(ValueError, match="group_id"):
        insert_new(new_table(), spark.range(1))


def test_upsert_updates_inserts_and_deletes(spark, new_table):
    table = new_table()
    insert_new(table, batch(spark, (1, 1, "a"), (2, 2, "a"), (3, 3, "a"), (4, 3, "a")))
    changes_df = batch(
        spark, (1, 1, "b"), (1, 1, "c"), (2, 2, "a"), (3, 3), (5, 5, "a"), (6, 6)
    )
    upsert(
        table,
        changes_df.selectExpr("*", "note IS NULL AS gone"),
        ["note"],
        delete_flag="gone",
    )
    expected = [(1, 1, 2, "c"), (2, 2, 1, "a"), (4, 3, 2, "a"), (5, 5, 1, "a")]
    assert collect_current_rows(table, "note") == expected


def test_emptied_partition_does_not_expose_stale_or_uncommitted_rows(spark, new_table):
    table = new_table()
    insert_new(table, batch(spark, (1, 1), (None, 2)))
    stage_new(table, batch(spark, (99, 1)))
    delete_keys_df = batch(spark, (1, 0), (None, 0)).select("id")
    assert delete_matching(table, delete_keys_df) == [PartitionFolder(("1",), 2)]
    assert collect_current_rows(table) == [(None, 2, 1)]
    assert delete_matching(table, delete_keys_df) == []


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_merge_supports_non_parquet_formats(spark, new_table, file_format):
    table = new_table(file_format=file_format)
    insert_new(table, batch(spark, (1, 1, ""), (2, 1, None)))
    insert_new(
        VersionedTable.open(spark, table.spec.name, ["id"]),
        batch(spark, (3, 1, ' "a",\n')),
    )
    assert collect_current_rows(table, "note") == [
        (1, 1, 2, ""),
        (2, 1, 2, None),
        (3, 1, 2, ' "a",\n'),
    ]


@pytest.mark.parametrize(
    "wrong",
    [
        {"name": "accounts"},
        {"name": "a.b.c"},
        {"identity": []},
        {"partition_by": []},
        {"partition_by": ["partition_version"]},
        {"max_files": 0},
    ],
)
def test_rejects_invalid_table_settings(wrong):
    defaults = {
        "name": "db.t",
        "location": "/t",
        "identity": ["id"],
        "partition_by": ["group_id"],
    }
    with pytest.raises(ValueError):
        TableSpec(**defaults | wrong)
