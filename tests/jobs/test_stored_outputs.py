"""Test the side outputs that jobs write in addition to their results. All records are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from siltbed import FileOffsetStore, storage
from siltbed.jobs import conforming, loading, logs, table_audits
from tests.support.awkward import START, write_tables

VALID_FIELDS = {
    "has_account": True,
    "group_id": 1,
    "match_precision_float": 0.5,
    "match_precision_double": 0.5,
    "last_visited": 0,
    "amount_payed": b"\x01",
    "registration_date": 0,
    "fingertips": bytes(16),
    "friends_ids": [],
    "preferences": [],
    "personal_record": {"name": "a", "surname": "b", "email": "c"},
    "country_code": "US",
}


def make_message(
    partition: int, offset: int, topic: str = "accounts", **fields
) -> dict:
    position = {"topic": topic, "log_partition": partition, "log_offset": offset}
    return position | {"appended_at": START, "tombstone": False} | VALID_FIELDS | fields


def commit(consumer_group: str, next_offset: int) -> dict:
    commit_key = {
        "consumer_group": consumer_group,
        "topic": "accounts",
        "log_partition": 0,
    }
    return commit_key | {"commit_id": next_offset, "next_offset": next_offset}


@pytest.fixture
def session(spark, tmp_path, monkeypatch) -> SparkSession:
    """Return a session whose job workspaces are under the test's temporary directory."""
    session = spark.newSession()
    original_shared_folder = storage._shared_folder

    def get_shared_folder(caller_session: SparkSession) -> str:
        return (
            str(tmp_path / "work")
            if caller_session is session
            else original_shared_folder(caller_session)
        )

    monkeypatch.setattr(storage, "_shared_folder", get_shared_folder)
    return session


def stored(session: SparkSession, tmp_path: Path, pattern: str) -> DataFrame:
    (output_dir,) = tmp_path.glob(f"work/*/{pattern}")
    return session.read.parquet(str(output_dir))


def test_quarantines_malformed_paths(session, tmp_path):
    paths = ["a=1/partition_version=2", "a=1", "a=1/partition_version=-1"]
    listing = [{"table_name": "t", "partition_path": path} for path in paths]
    table_audits.catalog_listing_parse(
        session, write_tables(tmp_path, catalog_listing=listing)
    )
    malformed_df = stored(session, tmp_path, "malformed_paths_*").select(
        "partition_path"
    )
    assert sorted(malformed_df.collect()) == [("a=1",), ("a=1/partition_version=-1",)]


def test_quarantined_record_preserves_raw_values(session, tmp_path):
    messages = [
        make_message(0, 0, id=1),
        make_message(0, 1, id=2, registration_date=20250303, amount_payed=b""),
    ]
    conforming.validate_account_records(
        session, write_tables(tmp_path, account_log=messages)
    )
    quarantined_df = stored(session, tmp_path, "accounts_*/destination=quarantine")
    raw_df = quarantined_df.select(
        "log_offset", "raw.id", "raw.registration_date", "raw.amount_payed"
    )
    assert raw_df.collect() == [(1, 2, 20250303, b"")]


def test_payment_with_non_string_tag_is_quarantined_with_its_body(session, tmp_path):
    tags_field = {"name": "tags", "type": {"type": "map", "values": "string"}}
    schema = json.dumps({"type": "record", "name": "payment", "fields": [tags_field]})
    bodies = ['{"tags": {"a": "b"}}', '{"tags": {"a": 1}}']
    data_dir = write_tables(
        tmp_path,
        writer_schemas=[{"schema_id": 1, "schema_text": schema}],
        payment_log=[
            make_message(0, n, schema_id=1, body=body) for n, body in enumerate(bodies)
        ],
    )
    conforming.conform_string_maps(session, data_dir)
    quarantined_df = stored(session, tmp_path, "tags_*/destination=quarantine")
    assert quarantined_df.select("log_offset", "body").collect() == [(1, bodies[1])]


def test_archive_is_partitioned_by_topic_and_log_partition(session, tmp_path):
    messages = [
        make_message(0, 0, msg_key="k"),
        make_message(0, 4, msg_key="k"),
        make_message(3, 1, "b", msg_key="k"),
    ]
    logs.latest_message_per_key(session, write_tables(tmp_path, account_log=messages))
    for partition_path, offset in [
        ("topic=accounts/log_partition=0", 4),
        ("topic=b/log_partition=3", 1),
    ]:
        archived_df = stored(session, tmp_path, f"archive_*/{partition_path}")
        assert archived_df.select("log_offset", "amount_payed").collect() == [
            (offset, b"\x01")
        ]


def test_commits_consumed_offsets_only_for_valid_topic_configs(session, tmp_path):
    settings = {
        "offset_mode": "earliest",
        "partitions_count": 1,
        "identity_columns": ["id"],
    }
    data_dir = write_tables(
        tmp_path,
        account_log=[
            make_message(0, n, topic, id=n)
            for topic in ("accounts", "b")
            for n in range(6)
        ],
        broker_partitions=[
            {"topic": topic, "log_partition": 0} for topic in ("accounts", "b")
        ],
        offset_commits=[commit("first", 1), commit("bystander", 2)],
        topic_specs=[
            settings
            | {"topic": "accounts", "consumer_group": "first", "max_messages": 3},
            settings | {"topic": "b", "consumer_group": "second", "max_messages": -1},
        ],
    )
    loading.ingest_configured_topics(session, data_dir)
    (offsets_dir,) = tmp_path.glob("work/site_*/offsets")
    store = FileOffsetStore(session, str(offsets_dir))
    assert store.positions("first", "accounts") == {0: 4}
    assert store.positions("bystander", "accounts") == {0: 2}
    assert store.positions("second", "b") == {}
