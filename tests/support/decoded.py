"""Decode the logs in a data directory one message at a time with the reference Avro reader."""

import json

from siltbed.jobs.accounts import account_schema
from siltbed.jobs.payments import BASE_FIELDS, payment_schema
from tests.support import avro
from tests.support.results import sql_rows

ORDER_BY_POSITION = "ORDER BY topic, log_partition, log_offset"


def writer_schemas(data_dir: str) -> dict[int, dict]:
    rows = sql_rows(data_dir, "FROM writer_schemas")
    return {row["schema_id"]: json.loads(row["schema_text"]) for row in rows}


def wire_messages(data_dir: str) -> list[dict]:
    schemas = writer_schemas(data_dir)
    target_schema = account_schema()
    messages = sql_rows(data_dir, f"FROM wire_log {ORDER_BY_POSITION}")
    for message in messages:
        outcome, schema_id, record = avro.read_frame(message["frame"], schemas)
        message.update(outcome=outcome, schema_id=schema_id)
        message.update(
            avro.conform_value(record, target_schema)
            or dict.fromkeys(target_schema.names)
        )
    return messages


def payment_messages(data_dir: str) -> list[dict]:
    schemas = writer_schemas(data_dir)
    target_schema = payment_schema(*BASE_FIELDS, "lines", "method", "tags")
    messages = sql_rows(data_dir, f"FROM payment_log {ORDER_BY_POSITION}")
    for message in messages:
        outcome, record = avro.read_body(message["schema_id"], message["body"], schemas)
        message.update(
            avro.conform_value(record, target_schema)
            or dict.fromkeys(target_schema.names)
        )
        message.update(outcome=outcome, record=record)
    return messages


def readable(messages: list[dict]) -> list[dict]:
    return [message for message in messages if message["outcome"] == "ok"]


def first_per_key(messages: list[dict], *key_columns: str) -> list[dict]:
    """Deduplicate messages by key, keeping the first occurrence."""
    return list(
        {tuple(m[name] for name in key_columns): m for m in reversed(messages)}.values()
    )


def narrowed(rows: list[dict], columns: list[str]) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]
