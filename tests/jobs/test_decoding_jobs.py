"""Compare the Avro decoding jobs with a reference reader that decodes one message at a time."""

import json
from collections import Counter

from siltbed.jobs import conforming, loading, schemas
from siltbed.jobs.accounts_sql import STORED
from siltbed.records.schema import column_type, parse_schema
from tests.support import avro
from tests.support.decoded import (
    first_per_key,
    narrowed,
    payment_messages,
    readable,
    wire_messages,
    writer_schemas,
)
from tests.support.results import (
    assert_same_rows,
    collect_rows,
    covers_jobs,
    sql_rows,
    count_row_tuples,
)


def assert_matches_projection(result: list[dict], expected: list[dict]) -> None:
    assert result
    assert_same_rows(result, narrowed(expected, list(result[0])))


@covers_jobs(conforming.decode_wire_records)
def test_decodes_wire_records(result, data_dir):
    assert_matches_projection(result, wire_messages(data_dir))


@covers_jobs(loading.ingest_wire_topic)
def test_merges_wire_topic_into_existing_table(result, data_dir):
    existing_rows = sql_rows(data_dir, f"WITH {STORED} FROM stored")
    registered_versions = sql_rows(data_dir, f"WITH {STORED} FROM versions")
    existing_keys = {(row["group_id"], row["id"]) for row in existing_rows}
    batch = first_per_key(readable(wire_messages(data_dir)), "id")
    new_rows = [m for m in batch if (m["group_id"], m["id"]) not in existing_keys]
    versions = Counter(
        {row["group_id"]: row["partition_version"] for row in registered_versions}
    )
    versions.update({m["group_id"] for m in new_rows})
    expected = [
        {
            **row,
            "partition_version": versions[row["group_id"]],
            "email": (row["personal_record"] or {}).get("email"),
        }
        for row in existing_rows + new_rows
    ]
    assert_matches_projection(result, expected)


def test_creates_and_loads_table_from_settings(spark, sample_dir):
    records = first_per_key(readable(wire_messages(sample_dir)), "id")
    expected = [{**record, "partition_version": 1} for record in records]
    assert_matches_projection(
        collect_rows(loading.ingest_from_settings(spark, sample_dir)), expected
    )


@covers_jobs(conforming.conform_evolved_payments)
def test_conforms_evolved_payments(result, data_dir):
    assert_matches_projection(result, payment_messages(data_dir))


@covers_jobs(conforming.conform_payment_lines)
def test_conforms_payment_lines(result, data_dir):
    expected = readable(payment_messages(data_dir))
    assert_matches_projection(result, expected)


@covers_jobs(conforming.conform_payment_unions)
def test_conforms_payment_unions(result, data_dir):
    expected = readable(payment_messages(data_dir))
    assert_matches_projection(result, expected)


@covers_jobs(conforming.conform_string_maps)
def test_conforms_string_maps(result, data_dir):
    expected = [
        {
            **m,
            "accepted": m["tags"] is not None
            or json.loads(m["body"]).get("tags") is None,
        }
        for m in readable(payment_messages(data_dir))
    ]
    assert {m["accepted"] for m in expected} == {True, False}
    assert_matches_projection(result, expected)


@covers_jobs(loading.ingest_evolving_payments)
def test_deduplicates_payments_by_key(result, data_dir):
    expected = first_per_key(
        readable(payment_messages(data_dir)), "payment_id", "stage"
    )
    for payment in expected:
        union_members = zip(
            ("card", "transfer", "voucher"), (payment["method"] or {}).values()
        )
        payment.update(
            paid_day=payment["paid_at"] and payment["paid_at"].date(),
            partition_version=1,
            n_lines=None if payment["lines"] is None else len(payment["lines"]),
            method_kind=next((kind for kind, member in union_members if member), None),
        )
    assert_matches_projection(result, expected)


@covers_jobs(conforming.conform_to_first_schema)
def test_first_schema_determines_columns(result, data_dir):
    payments = readable(payment_messages(data_dir))
    batch_schema_id = payments[0]["schema_id"]
    writer_schema = parse_schema(json.dumps(writer_schemas(data_dir)[batch_schema_id]))
    target_schema = column_type(writer_schema, text_maps=True)
    expected = []
    for schema_id in {m["schema_id"] for m in payments}:
        records = [
            avro.conform_value(m["record"], target_schema)
            for m in payments
            if m["schema_id"] == schema_id
        ]
        expected += [
            {
                "schema_id": schema_id,
                "field_no": position,
                "field_name": name,
                "batch_schema_id": batch_schema_id,
                "n_messages": len(records),
                "n_filled": sum(record[name] is not None for record in records),
            }
            for position, name in enumerate(target_schema.names, start=1)
        ]
    assert_matches_projection(result, expected)


@covers_jobs(schemas.writer_schema_columns)
def test_schema_columns_list_all_fields_with_message_counts(result, data_dir):
    message_counts = Counter(
        m["schema_id"] for m in wire_messages(data_dir) + payment_messages(data_dir)
    )
    actual_fields = count_row_tuples(
        result, "schema_id", "field_no", "field_name", "n_messages"
    )
    assert sorted(actual_fields.elements()) == [
        (schema_id, position, field["name"], message_counts[schema_id])
        for schema_id, schema in sorted(writer_schemas(data_dir).items())
        for position, field in enumerate(schema["fields"], start=1)
    ]
    assert {r["field_name"] for r in result if r["name_clash"]} == {"code", "Code"}
    assert [
        (r["field_name"], r["is_nullable"]) for r in result if not r["column_type"]
    ] == [("level", True)]
