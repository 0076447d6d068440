"""End-to-end tests for settings files and the CLI, using a file-based log."""

import json

import pytest
from siltbed.__main__ import main
from siltbed.metadata import create_metadata_df
from siltbed.settings import Settings
from siltbed.storage import unique_name
from tests.support import avro
from tests.support.tables import collect_current_rows

MESSAGE_SCHEMA = "topic STRING, log_partition INT, log_offset BIGINT, frame BINARY"
REGISTRY_SCHEMA = "schema_id BIGINT, schema_text STRING"
FIELDS = [{"name": "id", "type": "long"}, {"name": "group_id", "type": "int"}]
SCHEMAS = {
    1: {"type": "record", "name": "r", "fields": FIELDS},
    2: {"type": "record", "name": "r", "fields": FIELDS[::-1]},
}


@pytest.fixture
def register(spark, tmp_path):
    def register_schema(schema_id: int) -> None:
        rows = [(schema_id, json.dumps(SCHEMAS[schema_id]))]
        registry_df = create_metadata_df(spark, rows, REGISTRY_SCHEMA)
        registry_df.write.parquet(str(tmp_path / "registry"), mode="append")

    return register_schema


@pytest.fixture
def settings_file(spark, tmp_path, register):
    """Configure a feed with three messages, the last of which uses an unregistered schema."""
    register(1)
    messages = [
        (
            "t",
            0,
            n,
            avro.encode_frame(
                schema_id, avro.to_binary(SCHEMAS[schema_id], {"id": n, "group_id": 7})
            ),
        )
        for n, schema_id in enumerate([1, 1, 2])
    ]
    create_metadata_df(spark, messages, MESSAGE_SCHEMA).write.parquet(
        str(tmp_path / "log")
    )
    path = tmp_path / "settings.toml"
    path.write_text(f"""
        log.path = "{tmp_path}/log"
        registry.path = "{tmp_path}/registry"
        offsets.path = "{tmp_path}/offsets"

        [feeds.ids]
        topic = "t"
        consumer_group = "loader"
        max_messages = 1
        quarantine = "{tmp_path}/quarantine"

        [feeds.ids.table]
        name = "default.{unique_name("ids")}"
        location = "{tmp_path}/table"
        identity = ["id"]
        partition_by = ["group_id"]
        """)
    return path


def test_ingest_retry_and_maintenance_commands(spark, settings_file, register, capsys):
    feed_args = [str(settings_file), "ids"]
    main(["ingest", *feed_args])
    table = Settings.load(spark, settings_file).table("ids")
    assert table.schema().names == ["id", "group_id"]
    assert collect_current_rows(table) == [(0, 7, 1)]

    main(["ingest", *feed_args, "--drain"])
    assert collect_current_rows(table) == [(0, 7, 2), (1, 7, 2)]
    assert "unknown_schema" in capsys.readouterr().out

    register(2)
    main(["retry", *feed_args])
    assert collect_current_rows(table) == [(0, 7, 3), (1, 7, 3), (2, 7, 3)]

    main(["list-obsolete", *feed_args])
    assert capsys.readouterr().out.endswith("/table/group_id=7/partition_version=1\n")
    main(["roll-back", *feed_args])
    assert collect_current_rows(table) == [(0, 7, 2), (1, 7, 2)]


def test_report_commands_are_read_only(spark, settings_file, tmp_path):
    def run_report(command: str) -> list:
        main([command, str(settings_file), "ids", "--output", str(tmp_path / command)])
        return sorted(spark.read.parquet(str(tmp_path / command)).collect())

    main(["ingest", str(settings_file), "ids"])
    assert run_report("dry-run") == [(7, "rewrite", 1, 2, 1, 1, 1, 2)]
    main(["ingest", str(settings_file), "ids"])
    assert run_report("audit-folders") == [
        (7, 1, "superseded", 1, 1, 1),
        (7, 2, "current", 2, 2, 1),
    ]
    assert run_report("audit-versions") == [(1, 7, 1, 2, "added")]
    assert run_report("audit-identities") == []


def test_created_table_persists_field_to_column_mapping(spark, settings_file, tmp_path):
    pet_schemas = [
        {"type": "record", "name": name, "fields": FIELDS[:1]}
        for name in ("cat", "dog")
    ]
    settings_file.write_text(
        settings_file.read_text().replace('topic = "t"', 'topic = "pets"')
    )
    for schema_id, branches in enumerate([pet_schemas, pet_schemas[::-1]], start=10):
        extra_fields = [
            {"name": "topic", "type": "string"},
            {"name": "pet", "type": branches},
        ]
        schema = {"type": "record", "name": "r", "fields": FIELDS + extra_fields}
        cat = (branches.index(pet_schemas[0]), {"id": 9})
        body = avro.to_binary(
            schema, {"id": schema_id, "group_id": 7, "topic": "own", "pet": cat}
        )
        messages = [("pets", 0, schema_id, avro.encode_frame(schema_id, body))]
        create_metadata_df(spark, messages, MESSAGE_SCHEMA).write.parquet(
            f"{tmp_path}/log", mode="append"
        )
        registry_df = create_metadata_df(
            spark, [(schema_id, json.dumps(schema))], REGISTRY_SCHEMA
        )
        registry_df.write.parquet(f"{tmp_path}/registry", mode="append")

    main(["ingest", str(settings_file), "ids"])
    table = Settings.load(spark, settings_file).table("ids")
    table.add_columns("topic STRING, log_offset BIGINT")
    main(["ingest", str(settings_file), "ids"])
    rows = (
        table.read()
        .select("id", "topic_", "pet.member0.id", "topic", "log_offset")
        .collect()
    )
    assert sorted(rows) == [(10, "own", 9, None, None), (11, "own", 9, "pets", 11)]


def test_rejects_unknown_feed(spark, settings_file):
    with pytest.raises(LookupError, match="ids"):
        main(["ingest", str(settings_file), "other"])


def test_builtin_job_writes_output(spark, awkward_dir, tmp_path):
    main(
        [
            "job",
            "planning.topic_spec_validation",
            awkward_dir,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 7
