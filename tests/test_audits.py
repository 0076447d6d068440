"""Tests for audits against a live table and offset store, using composite keys."""

from datetime import UTC, datetime

import pytest

from siltbed import FileOffsetStore, insert_new, upsert
from siltbed.audits import consumers, logs, merges
from siltbed.audits.tables import Inventory
from siltbed.metadata import create_metadata_df
from siltbed.plans.ranges import POSITION_COLUMNS
from siltbed.storage import Workspace

IDENTITY = ["shop", "item"]
PARTITION_BY = ["region", "year"]
RECORD_SCHEMA = "shop STRING, item INT, region STRING, year INT, price INT"
SOURCE_ROWS = [
    ("a", None, "north", None, 1),
    ("a", 1, "north", 2020, 1),
    ("a", None, "north", None, 2),
    ("a", 1, "north", 2021, 1),
    ("a", 1, "north", 2021, 1),
    (None, 1, "north", 2020, 1),
]


@pytest.fixture
def messages(spark):
    appended_at = datetime(2025, 1, 1, tzinfo=UTC)
    envelope_schema = (
        "topic STRING, log_partition INT, log_offset BIGINT, appended_at TIMESTAMP"
    )
    rows = [
        ("t", 0, offset, appended_at, False, *record)
        for offset, record in enumerate(SOURCE_ROWS)
    ]
    return create_metadata_df(
        spark, rows, f"{envelope_schema}, tombstone BOOLEAN, {RECORD_SCHEMA}"
    )


@pytest.fixture
def table(new_table, messages):
    """Create a table containing the first two messages."""
    table = new_table(RECORD_SCHEMA, identity=IDENTITY, partition_by=PARTITION_BY)
    insert_new(table, messages.where("log_offset < 2"))
    return table


def test_dry_run_predicts_merge_result(spark, table, messages):
    pending_df = messages.where("log_offset >= 2")
    stored_df = table.read()
    versions_df = Inventory.of(table).current_versions()
    predicted = merges.dry_run(
        pending_df, stored_df, versions_df, IDENTITY, PARTITION_BY
    ).collect()
    outcomes_df = merges.classify_message_outcomes(
        pending_df, stored_df, IDENTITY, PARTITION_BY
    ).sort("log_offset")
    changes_df = merges.find_ignored_changes(
        pending_df, stored_df, table.spec.record_key, Workspace(spark)
    )

    insert_new(table, pending_df, order_by=POSITION_COLUMNS)
    actual = table.read().select("year", "partition_version").distinct().collect()
    assert {(row.year, row.new_version) for row in predicted} == set(actual)
    actions = {row.year: row.merge_action for row in predicted}
    assert actions == {None: "skip", 2020: "rewrite", 2021: "create"}
    outcomes = [row.outcome for row in outcomes_df.collect()]
    assert outcomes == ["stored", "inserted", "repeat", "inserted"]
    assert changes_df.select("log_offset", "changed_fields").collect() == [
        (2, ["price"])
    ]


def test_inventory_reflects_table_changes(table, messages):
    missing_df = (
        Inventory.of(table).missing_records(messages).select("log_offset", "finding")
    )
    assert sorted(missing_df.collect()) == [(3, "other_group"), (5, "lost")]

    upsert(table, messages, order_by=POSITION_COLUMNS)
    inventory = Inventory.of(table)
    assert inventory.missing_records(messages).isEmpty()
    changes_df = inventory.version_changes().select(*IDENTITY, "change")
    assert set(changes_df.collect()) == {("a", None, "changed"), (None, 1, "added")}
    cross_partition_identity = ("a", 1, [("north", 2020), ("north", 2021)], 2)
    assert inventory.scattered_identities().collect() == [cross_partition_identity]


def test_count_resends_distinguishes_moved_from_changed_records(messages):
    (counts,) = logs.count_resends(
        messages, IDENTITY, PARTITION_BY, ["price"]
    ).collect()
    assert (counts.n_first, counts.n_moved, counts.n_identical, counts.n_changed) == (
        3,
        1,
        1,
        1,
    )


def test_computes_commit_coverage_and_lag_from_offset_history(
    spark, messages, tmp_path
):
    store = FileOffsetStore(spark, str(tmp_path))
    for consumer_group, offset in [("a", 1), ("b", 0), ("a", 5), ("b", 6), ("a", 3)]:
        store.commit(consumer_group, "t", {0: offset})
    coverage_df = consumers.compute_commit_coverage(
        messages, store.history(), "item"
    ).where("commit_id > 1")
    assert sorted(
        coverage_df.select("consumer_group", "movement", "n_messages").collect()
    ) == [
        ("a", "advance", 4),
        ("a", "rewind", 2),
        ("b", "advance", 6),
    ]
    lag_df = consumers.compute_consumer_lag(
        messages, store.history(), partitions=messages
    )
    assert {row.lag_state: row.n_pending for row in lag_df.collect()} == {
        "caught_up": 0,
        "behind": 3,
    }
