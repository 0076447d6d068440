"""Tests for Avro schemas, binary and JSON decoding, and type conversions."""

import io
import json
import random
import time
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import DecimalType, StructType

from siltbed import JsonBodies, TableRegistry, decode_frames
from siltbed.functions.compare import fingerprint
from siltbed.functions.decimals import decimal_from_bytes
from siltbed.metadata import create_metadata_df
from siltbed.records.binary import BatchReader
from siltbed.records.schema import column_type, parse_schema, table_schema, union_struct
from tests.support import avro
from tests.support.results import plain, collect_rows


def record(name: str = "r", /, **fields) -> dict:
    field_defs = [{"name": field, "type": schema} for field, schema in fields.items()]
    return {"type": "record", "name": name, "fields": field_defs}


def array(items) -> dict:
    return {"type": "array", "items": items}


def make_registry(spark, schemas: dict) -> TableRegistry:
    rows = [(schema_id, json.dumps(schema)) for schema_id, schema in schemas.items()]
    return TableRegistry(
        create_metadata_df(spark, rows, "schema_id LONG, schema_text STRING")
    )


DECIMAL_SCHEMA = {
    "type": "fixed",
    "name": "m",
    "size": 4,
    "logicalType": "decimal",
    "precision": 9,
}
CAT = record("cat", lives="int")
DOG = record("dog", tricks=array("string"))


@pytest.mark.parametrize(
    ("schema", "expected"),
    [
        ("long", "bigint"),
        (["int", "null"], "int"),
        (DECIMAL_SCHEMA, "decimal(9,0)"),
        ({"type": "long", "logicalType": "timestamp-micros"}, "timestamp"),
        ({"type": "string", "logicalType": "date"}, "string"),
        ({"type": "map", "values": array("float")}, "map<string,array<float>>"),
        (
            [CAT, DOG],
            "struct<member0:struct<lives:int>,member1:struct<tricks:array<string>>>",
        ),
        (
            record(A=DECIMAL_SCHEMA, b="m") | {"namespace": "n"},
            "struct<A:decimal(9,0),b:decimal(9,0)>",
        ),
        (record(), "struct<>"),
        (["null", "int", "string"], None),
        (array(["null", CAT, DOG]), None),
        (record("node", next=["null", "node"]), None),
    ],
)
def test_column_types(schema, expected):
    data_type = column_type(parse_schema(json.dumps(schema)))
    assert (None if data_type is None else data_type.simpleString()) == expected


def test_table_schema_renames_conflicting_and_reserved_columns():
    writer_schema = parse_schema(
        json.dumps(record(code="string", Code="long", topic="int"))
    )
    columns = table_schema(writer_schema, reserved=["topic"])
    assert columns.names == ["code", "Code_", "topic_"]
    assert [writer_schema.source_of(column)[0] for column in columns] == [
        "code",
        "Code",
        "topic",
    ]


@pytest.mark.parametrize(
    ("scale", "target"),
    [(2, (8, 2)), (4, (12, 2)), (9, (38, 9)), (2, (38, 9)), (0, (19, 0))],
)
def test_decimal_from_bytes_is_exact(spark, scale, target):
    rng = random.Random(scale)
    magnitudes = [
        base**power + delta
        for base in (2, 10)
        for power in range(130)
        for delta in (-1, 0, 1)
    ]
    magnitudes += [50, 149, 150, *(rng.getrandbits(bits) for bits in range(1, 135))]
    raw_values = [b""] + [
        avro.signed_bytes(sign * magnitude, padding)
        for magnitude in magnitudes
        for sign in (1, -1)
        for padding in (None, 60)
    ]
    decimal_type = DecimalType(*target)
    df = create_metadata_df(spark, [(raw,) for raw in raw_values], "raw BINARY")
    converted = (
        df.selectExpr(decimal_from_bytes("raw", scale, decimal_type))
        .toArrow()
        .column(0)
    )
    assert converted.to_pylist() == [
        avro.conform_value(({"scale": scale}, raw), decimal_type) for raw in raw_values
    ]


ALL_TYPES_SCHEMA = record(
    flag="boolean",
    pet=["null", CAT, DOG],
    ids=array("long"),
    grid=array(array(["null", "float"])),
    tags={"type": "map", "values": "bytes"},
    level={"type": "enum", "name": "level", "symbols": ["LOW", "HIGH"]},
    note=["string", "null"],
    money=DECIMAL_SCHEMA,
    ratio="double",
)
ALL_TYPES_STRATEGY = st.fixed_dictionaries(
    {
        "flag": st.booleans(),
        "pet": st.sampled_from(
            [(0, None), (1, {"lives": -(2**31)}), (2, {"tricks": ["ü", ""]})]
        ),
        "ids": st.lists(st.integers(-(2**63), 2**63 - 1)),
        "grid": st.lists(
            st.lists(st.sampled_from([(0, None), (1, 0.5)]), max_size=4), max_size=4
        ),
        "tags": st.dictionaries(st.text(max_size=3), st.binary(max_size=3), max_size=5),
        "level": st.sampled_from(["LOW", "HIGH"]),
        "note": st.tuples(st.just(0), st.binary(max_size=6)),
        "money": st.binary(min_size=4, max_size=4),
        "ratio": st.floats(),
    }
)


@st.composite
def bodies(draw) -> bytes:
    """Generate binary Avro records, some deliberately truncated or corrupted."""
    body = avro.to_binary(
        ALL_TYPES_SCHEMA, draw(ALL_TYPES_STRATEGY), block=draw(st.integers(1, 9))
    )
    offset = draw(st.integers(0, len(body)))
    corrupted = (
        body[:offset]
        + draw(st.sampled_from([b"\x00", b"\x7f", b"\xff" * 11]))
        + body[offset:]
    )
    return draw(st.sampled_from([body, body, body[:offset], corrupted]))


def unpacked(schema, decoded):
    """Convert a value from the row-based decoder to the columnar reader's expected output."""
    if avro.kind(schema) == "union" and len(schema) > 2:
        members = enumerate(branch for branch in schema if branch != "null")
        return {
            f"member{n}": unpacked(m, decoded if decoded and decoded[0] == m else None)
            for n, m in members
        }
    match decoded and avro.kind(decoded[0]):
        case "record":
            return {
                f["name"]: unpacked(f["type"], decoded[1][f["name"]])
                for f in decoded[0]["fields"]
            }
        case "array":
            return [unpacked(decoded[0]["items"], item) for item in decoded[1]]
        case "map":
            return {
                key: unpacked(decoded[0]["values"], item)
                for key, item in decoded[1].items()
            }
    return decoded and decoded[1]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(bodies(), max_size=6), st.sampled_from([1, 12, 32]))
def test_columnar_reader_matches_row_based_decoder(sample_bodies, n_copies):
    # List decoding is vectorized while many lists have items left, then handles them one by one.
    batch = sample_bodies * n_copies
    writer_schema = parse_schema(json.dumps(ALL_TYPES_SCHEMA))
    reader = BatchReader(pa.array([b"skip", *batch], pa.large_binary())[1:])
    records = pa.table(
        reader.read_fields(writer_schema, dict(writer_schema.fields))
    ).to_pylist()
    for body, is_malformed, actual in zip(batch, reader.broken, records, strict=True):
        try:
            expected = unpacked(
                ALL_TYPES_SCHEMA, avro.from_binary(ALL_TYPES_SCHEMA, io.BytesIO(body))
            )
        except avro.MalformedBodyError:
            assert is_malformed
        else:
            assert not is_malformed
            assert plain(actual | {"tags": dict(actual["tags"])}) == plain(expected)


def decode_record(schema: dict, body: bytes, *field_names: str) -> dict | None:
    reader = BatchReader(pa.array([body], pa.large_binary()))
    fields = reader.read_fields(parse_schema(json.dumps(schema)), field_names)
    return None if reader.broken[0] else pa.table(fields).to_pylist()[0]


def test_zero_byte_items_are_decoded_from_block_count():
    schema = record(gaps=array("null"), id="long")

    def encode_body(n_items: int) -> bytes:
        return (
            avro.encode_varint(n_items) + avro.encode_varint(0) + avro.encode_varint(7)
        )

    assert decode_record(schema, encode_body(10_001), "gaps", "id") == {
        "gaps": [None] * 10_001,
        "id": 7,
    }
    assert decode_record(schema, encode_body(2**60), "id") == {"id": 7}
    assert decode_record(schema, encode_body(2**60), "gaps") is None


def test_recursive_fields_are_skipped():
    schema = record(parent=["null", "r"], children=array("r"), id="long")
    leaf = b"\x00\x00\x02"
    assert decode_record(
        schema, b"\x02" + leaf + b"\x04" + leaf * 2 + b"\x00\x0e", "id"
    ) == {"id": 7}
    assert decode_record(
        schema, b"\x02" * 5_000 + leaf + b"\x00\x0e" * 5_000, "id"
    ) == {"id": 7}
    assert decode_record(schema, b"\x02" * 5_000, "id") is None
    assert decode_record(record(endless="r", id="long"), b"\x02", "id") is None


def test_large_map_avoids_per_entry_batch_overhead():
    schema = record(tags={"type": "map", "values": "string"})
    tags = {f"key {n}": str(n) for n in range(20_000)}
    body = avro.to_binary(schema, {"tags": tags}, block=7_000)
    start_time = time.thread_time()
    assert dict(decode_record(schema, body, "tags")["tags"]) == tags
    assert time.thread_time() - start_time < 1


SCHEMA_VERSIONS = {
    -1: record(id="int", pet=[CAT, DOG], dropped=array(CAT | {"name": "other"})),
    2: record(Pet=[DOG, CAT], ID=["null", "long"], price=DECIMAL_SCHEMA | {"scale": 3}),
}
INPUT_RECORDS = [
    (-1, {"id": 1, "pet": (0, {"lives": 9}), "dropped": [{"lives": 1}]}),
    (
        2,
        {
            "Pet": (0, {"tricks": ["sit"]}),
            "ID": (1, 2**60),
            "price": avro.signed_bytes(-1005, 4),
        },
    ),
]
CONFORMED_RECORDS = [
    {"id": 1, "price": None, "pet": {"member0": {"lives": 9}, "member1": None}},
    {
        "id": 2**60,
        "price": Decimal("-1.01"),
        "pet": {"member0": None, "member1": {"tricks": ["sit"]}},
    },
]


@pytest.fixture
def target(spark) -> StructType:
    pet_ddls = {"cat": "lives BIGINT", "dog": "tricks ARRAY<STRING>"}
    pet_type = union_struct(
        {name: StructType.fromDDL(ddl) for name, ddl in pet_ddls.items()}
    )
    return StructType.fromDDL("id BIGINT, price DECIMAL(5,2)").add("pet", pet_type)


def test_binary_schema_versions_conform_to_target_schema(spark, target):
    frames = [
        (avro.encode_frame(n, avro.to_binary(SCHEMA_VERSIONS[n], value)),)
        for n, value in INPUT_RECORDS
    ]
    registry = make_registry(spark, SCHEMA_VERSIONS)
    decoded_df = decode_frames(
        create_metadata_df(spark, frames, "frame BINARY"), registry, target
    )
    assert collect_rows(decoded_df.select(*target.names)) == CONFORMED_RECORDS


def test_json_schema_versions_conform_to_target_schema(spark, target):
    rows = [
        (n, json.dumps(avro.to_json_value(SCHEMA_VERSIONS[n], value)))
        for n, value in INPUT_RECORDS
    ]
    messages_df = create_metadata_df(spark, rows, "schema_id BIGINT, body STRING")
    decoded_df = JsonBodies(messages_df, make_registry(spark, SCHEMA_VERSIONS)).conform(
        target
    )
    assert collect_rows(decoded_df.select(*target.names)) == CONFORMED_RECORDS


def test_duplicate_json_keys_are_accepted_in_unconfigured_session(spark, target):
    session = spark.newSession()
    messages_df = create_metadata_df(
        session, [(-1, '{"id":1,"id":2}')], "schema_id BIGINT, body STRING"
    )
    decoded_df = JsonBodies(
        messages_df, make_registry(session, SCHEMA_VERSIONS)
    ).conform(target)
    assert decoded_df.select("outcome", "id").collect() == [("ok", 2)]


@pytest.mark.parametrize("n_entries", [32, 33])
def test_invalid_schema_affects_only_its_own_messages(spark, target, n_entries):
    entries = [
        (n, json.dumps(record(id="int")) if n else "not JSON") for n in range(n_entries)
    ]
    registry = TableRegistry(
        create_metadata_df(spark, entries, "schema_id LONG, schema_text STRING")
    )
    frames_df = create_metadata_df(
        spark, [(avro.encode_frame(n, b"\x02"),) for n in (0, 1)], "frame BINARY"
    )
    outcomes = (
        decode_frames(frames_df, registry, target).select("outcome", "id").collect()
    )
    assert outcomes == [("unknown_schema", None), ("ok", 1)]


def test_empty_registry_yields_unknown_schema(spark, target):
    frames_df = create_metadata_df(
        spark, [(avro.encode_frame(1, b""),)], "frame BINARY"
    )
    assert (
        decode_frames(frames_df, make_registry(spark, {}), target).first().outcome
        == "unknown_schema"
    )


@pytest.mark.parametrize(
    ("left", "right", "equal"),
    [
        ("map('a', 1, 'b', 2)", "map('b', 2, 'a', 1)", True),
        (
            "array(struct(-0.0D, DOUBLE('NaN')))",
            "array(struct(0.0D, DOUBLE('NaN')))",
            True,
        ),
        ("array(1, NULL)", "array(NULL, 1)", False),
        ("array_remove(array(1), 1)", "NULL", False),
        ("struct(DOUBLE(NULL))", "NULL", False),
        ("timestamp_micros(1)", "timestamp_micros(2)", False),
    ],
)
def test_fingerprint_equality_matches_value_equality(spark, left, right, equal):
    df = spark.sql(f"SELECT explode(array({left}, {right})) AS v")
    assert (
        df.selectExpr(fingerprint(df.schema, ["v"])).distinct().count() == 1
    ) == equal
