"""End-to-end tests for ingesting framed Avro records into a table created outside the library."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import count

import pytest

from siltbed.metadata import create_metadata_df
from siltbed.settings import Settings
from siltbed.storage import unique_name
from tests.support import avro
from tests.support.results import collect_rows

# Field name -> (Avro type, input value, column type, expected stored value).
FIELDS = {
    "active": ("boolean", True, "BOOLEAN", True),
    "score": ("float", 0.5, "FLOAT", 0.5),
    "level": (["int", "null"], (1, None), "INT", None),
    "seen_at": (
        {"type": "long", "logicalType": "timestamp-millis"},
        86_400_001,
        "TIMESTAMP",
        datetime(1970, 1, 2, microsecond=1000, tzinfo=UTC),
    ),
    "paid": (
        {"type": "bytes", "logicalType": "decimal", "precision": 8, "scale": 2},
        avro.signed_bytes(10001),
        "DECIMAL(8,2)",
        Decimal("100.01"),
    ),
    "joined_on": ("int", 365, "DATE", date(1971, 1, 1)),
    "token": (
        {"type": "fixed", "name": "token", "size": 2},
        b"\0\xff",
        "BINARY",
        b"\0\xff",
    ),
    "friends": ({"type": "array", "items": "long"}, [3, -1], "ARRAY<BIGINT>", [3, -1]),
    "tags": (
        {"type": "map", "values": "string"},
        {"a": "b"},
        "MAP<STRING,STRING>",
        [("a", "b")],
    ),
    "person": (
        {
            "type": "record",
            "name": "person",
            "fields": [{"name": "Name", "type": "string"}],
        },
        {"Name": "x"},
        "STRUCT<name:STRING,email:STRING>",
        {"name": "x", "email": None},
    ),
    "country": (
        {"type": "enum", "name": "code", "symbols": ["US", "CA"]},
        "CA",
        "STRING",
        "CA",
    ),
}
AVRO_SCHEMA = {
    "type": "record",
    "name": "account",
    "fields": [
        {"name": "group_id", "type": ["int", "null"]},
        {"name": "id", "type": "long"},
    ]
    + [{"name": name, "type": avro_type} for name, (avro_type, *_) in FIELDS.items()],
}


@pytest.fixture
def table_name(spark, tmp_path) -> str:
    """Create a warehouse-style table with a STRING version column and return its name."""
    name = f"default.{unique_name('accounts')}"
    columns = ", ".join(
        f"{field} {sql_type}" for field, (_, _, sql_type, _) in FIELDS.items()
    )
    is_hive = spark.conf.get("spark.sql.catalogImplementation") == "hive"
    spark.sql(
        f"CREATE TABLE {name} (id BIGINT, {columns}) {'STORED AS' if is_hive else 'USING'} parquet "
        f"PARTITIONED BY (group_id INT, partition_version STRING) LOCATION '{tmp_path}/a table'"
    )
    return name


@pytest.fixture
def send_and_ingest(spark, tmp_path, table_name):
    registry_rows = [(1, json.dumps(AVRO_SCHEMA))]
    registry_df = create_metadata_df(
        spark, registry_rows, "schema_id BIGINT, schema_text STRING"
    )
    registry_df.write.parquet(f"{tmp_path}/registry")
    feed_config = {
        "topic": "t",
        "consumer_group": "loader",
        "max_messages": 100,
        "quarantine": f"{tmp_path}/quarantine",
        "table": {"name": table_name, "identity": ["id"], "max_files": 1},
    }
    base_config = {
        section: {"path": f"{tmp_path}/{section}"}
        for section in ("log", "registry", "offsets")
    }
    payload = {name: value for name, (_, value, _, _) in FIELDS.items()}
    offsets = count()

    def run(*keys: tuple[int, int | None]) -> list[tuple]:
        records = (
            payload | {"id": n, "group_id": (int(group is None), group)}
            for n, group in keys
        )
        frames = (
            avro.encode_frame(1, avro.to_binary(AVRO_SCHEMA, record))
            for record in records
        )
        create_metadata_df(
            spark,
            [("t", 0, next(offsets), frame) for frame in frames],
            "topic STRING, log_partition INT, log_offset BIGINT, frame BINARY",
        ).write.parquet(f"{tmp_path}/log", mode="append")
        Settings(spark, base_config | {"feeds": {"accounts": feed_config}}).ingestion(
            "accounts"
        ).run_once()
        query = (
            f"SELECT id, group_id, INT(partition_version) FROM {table_name} ORDER BY id"
        )
        return spark.sql(query).collect()

    return run


def test_sql_queries_return_current_rows_after_each_run(send_and_ingest):
    initial_rows = [(1, 1, 1), (2, 2, 1), (3, 2, 1), (4, 4, 1)]
    assert send_and_ingest((1, 1), (2, 2), (3, 2), (4, 4)) == initial_rows
    assert send_and_ingest((1, 1), (3, 2), (3, 2), (5, 5), (5, 5)) == [
        *initial_rows,
        (5, 5, 1),
    ]
    assert send_and_ingest((6, 1)) == [
        (1, 1, 2),
        *initial_rows[1:],
        (5, 5, 1),
        (6, 1, 2),
    ]


def test_all_types_round_trip_through_ingestion_and_rewrite(
    spark, send_and_ingest, table_name
):
    send_and_ingest((1, None))
    assert send_and_ingest((2, None)) == [(1, None, 2), (2, None, 2)]
    expected = {name: value for name, (*_, value) in FIELDS.items()}
    assert collect_rows(spark.table(table_name).select(*FIELDS)) == [expected, expected]
