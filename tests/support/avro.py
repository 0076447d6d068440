"""A slow, record-at-a-time reference Avro writer and reader for verifying the columnar code.

Schemas are plain parsed JSON. Decoded values keep their writer type as ``(schema, value)`` pairs
until :func:`conform_value` converts them to a target Spark type.
"""

import io
import json
import struct
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    MapType,
    StructType,
    TimestampType,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_HIGH_PRECISION_CONTEXT = Context(prec=500, rounding=ROUND_HALF_UP)


class MalformedBodyError(Exception):
    pass


def kind(schema) -> str:
    if isinstance(schema, list):
        return "union"
    return schema["type"] if isinstance(schema, dict) else schema


def branch_name(schema) -> str:
    return schema.get("name", schema["type"]) if isinstance(schema, dict) else schema


def encode_varint(number: int) -> bytes:
    bits = (number << 1) ^ (number >> 63)
    out = bytearray()
    while bits > 0x7F:
        out.append(bits & 0x7F | 0x80)
        bits >>= 7
    return bytes(out) + bytes([bits])


def signed_bytes(number: int, size: int | None = None) -> bytes:
    return number.to_bytes(size or number.bit_length() // 8 + 1, "big", signed=True)


def encode_frame(schema_id: int, body: bytes) -> bytes:
    return b"\x00" + signed_bytes(schema_id, 4) + body


def to_binary(schema, value, block: int = 3) -> bytes:
    """Encode a value as Avro binary. Union values are given as ``(branch index, value)``.

    Arrays and maps are written in blocks, and every second block includes its size in bytes.
    """
    match kind(schema):
        case "null":
            return b""
        case "boolean":
            return bytes([value])
        case "int" | "long":
            return encode_varint(value)
        case "float" | "double":
            return struct.pack("<f" if kind(schema) == "float" else "<d", value)
        case "string" | "bytes":
            raw = value.encode() if isinstance(value, str) else value
            return encode_varint(len(raw)) + raw
        case "fixed":
            return value
        case "enum":
            return encode_varint(schema["symbols"].index(value))
        case "union":
            return encode_varint(value[0]) + to_binary(
                schema[value[0]], value[1], block
            )
        case "record":
            return b"".join(
                to_binary(f["type"], value[f["name"]], block) for f in schema["fields"]
            )
        case "array":
            items = [to_binary(schema["items"], item, block) for item in value]
        case "map":
            items = [
                to_binary("string", key) + to_binary(schema["values"], item, block)
                for key, item in value.items()
            ]
    out = b""
    for block_index, start in enumerate(range(0, len(items), block)):
        chunk = items[start : start + block]
        body = b"".join(chunk)
        out += (
            encode_varint(-len(chunk)) + encode_varint(len(body))
            if block_index % 2
            else encode_varint(len(chunk))
        ) + body
    return out + b"\x00"


def to_json_value(schema, value):
    match kind(schema):
        case "bytes" | "fixed":
            return value.decode("latin-1")
        case "union":
            branch = schema[value[0]]
            if branch != "null":
                return {branch_name(branch): to_json_value(branch, value[1])}
            return None
        case "record":
            return {
                f["name"]: to_json_value(f["type"], value[f["name"]])
                for f in schema["fields"]
            }
        case "array":
            return [to_json_value(schema["items"], item) for item in value]
        case "map":
            return {
                key: to_json_value(schema["values"], item)
                for key, item in value.items()
            }
    return value


def _read_exact(stream: io.BytesIO, size: int) -> bytes:
    if not 0 <= size <= len(stream.getbuffer()) - stream.tell():
        raise MalformedBodyError
    return stream.read(size)


def _long(stream: io.BytesIO) -> int:
    bits = 0
    for byte_index in range(10):
        (byte,) = _read_exact(stream, 1)
        bits = (bits | (byte & 0x7F) << 7 * byte_index) % 2**64
        if byte < 0x80:
            return (bits >> 1) ^ -(bits & 1)
    raise MalformedBodyError


def _choice(stream: io.BytesIO, choices: list):
    index = _long(stream)
    if not 0 <= index < len(choices):
        raise MalformedBodyError
    return choices[index]


def _iter_block_items(stream: io.BytesIO):
    while count := _long(stream):
        if count < 0:
            _long(stream)
        yield from range(abs(count))


def from_binary(schema, stream: io.BytesIO):
    match kind(schema):
        case "null":
            return None
        case "union":
            return from_binary(_choice(stream, schema), stream)
        case "boolean":
            value = _read_exact(stream, 1) == b"\x01"
        case "int" | "long":
            value = _long(stream)
            if kind(schema) == "int" and not -(2**31) <= value < 2**31:
                return None
        case "float":
            (value,) = struct.unpack("<f", _read_exact(stream, 4))
        case "double":
            (value,) = struct.unpack("<d", _read_exact(stream, 8))
        case "bytes":
            value = _read_exact(stream, _long(stream))
        case "string":
            value = _read_exact(stream, _long(stream)).decode(errors="replace")
        case "fixed":
            value = _read_exact(stream, schema["size"])
        case "enum":
            value = _choice(stream, schema["symbols"])
        case "record":
            value = {
                f["name"]: from_binary(f["type"], stream) for f in schema["fields"]
            }
        case "array":
            value = [
                from_binary(schema["items"], stream) for _ in _iter_block_items(stream)
            ]
        case "map":
            value = {
                from_binary("string", stream)[1]: from_binary(schema["values"], stream)
                for _ in _iter_block_items(stream)
            }
    return schema, value


def from_json_value(schema, value):
    match kind(schema), value:
        case "union", dict() if len(value) == 1:
            matches = [branch for branch in schema if branch_name(branch) in value]
            return from_json_value(matches[0], *value.values()) if matches else None
        case "boolean", bool():
            return schema, value
        case _, bool():
            return None
        case "int" | "long", int():
            limit = 2**31 if kind(schema) == "int" else 2**63
            return (schema, value) if -limit <= value < limit else None
        case "float" | "double", int() | float():
            return schema, float(value)
        case "string", str():
            return schema, value
        case "enum", str() if value in schema["symbols"]:
            return schema, value
        case "bytes" | "fixed", str() if all(ord(char) < 256 for char in value):
            if kind(schema) == "bytes" or len(value) == schema["size"]:
                return schema, value.encode("latin-1")
        case "record", dict():
            fields = ((f["name"], f["type"]) for f in schema["fields"])
            return schema, {
                name: from_json_value(field_type, value.get(name))
                for name, field_type in fields
            }
        case "array", list():
            return schema, [from_json_value(schema["items"], item) for item in value]
        case "map", dict() if all(isinstance(item, str) for item in value.values()):
            return schema, {key: ("string", item) for key, item in value.items()}
    return None


def conform_value(decoded, target: DataType):
    """Convert a decoded value to the Python form of a Spark type; maps become sorted entries."""
    if decoded is None:
        return None
    schema, value = decoded
    match target:
        case StructType() if target.names[0] == "member0":
            members = {
                f.name: (
                    conform_value(decoded, f.dataType)
                    if f.metadata["comment"] == f"avro:{schema['name']}"
                    else None
                )
                for f in target
            }
            return (
                members
                if any(member is not None for member in members.values())
                else None
            )
        case StructType():
            fields = {name.lower(): item for name, item in value.items()}
            return {
                f.name: conform_value(fields.get(f.name.lower()), f.dataType)
                for f in target
            }
        case ArrayType():
            return [conform_value(item, target.elementType) for item in value]
        case MapType():
            return [
                {"key": k, "value": conform_value(value[k], target.valueType)}
                for k in sorted(value)
            ]
        case DecimalType():
            exact = Decimal(int.from_bytes(value, signed=True)).scaleb(
                -schema["scale"], _HIGH_PRECISION_CONTEXT
            )
            rounded = _HIGH_PRECISION_CONTEXT.quantize(
                exact, Decimal(1).scaleb(-target.scale)
            )
            fits_precision = rounded.copy_abs() < 10 ** (
                target.precision - target.scale
            )
            return rounded if value and fits_precision else None
        case TimestampType():
            micros_per_unit = 1 if schema["logicalType"] == "timestamp-micros" else 1000
            return _add_timedelta_or_none(EPOCH, microseconds=value * micros_per_unit)
        case DateType():
            return _add_timedelta_or_none(date(1970, 1, 1), days=value)
    return value


def _add_timedelta_or_none(start, **timedelta_kwargs):
    try:
        return start + timedelta(**timedelta_kwargs)
    except OverflowError:
        return None


def read_frame(frame: bytes | None, schemas: dict):
    """Decode a binary frame and return its outcome, schema ID and record."""
    if frame is None:
        return "tombstone", None, None
    if len(frame) < 5 or frame[0]:
        return "bad_header", None, None
    schema_id = int.from_bytes(frame[1:5], "big", signed=True)
    if schema_id not in schemas:
        return "unknown_schema", schema_id, None
    try:
        return "ok", schema_id, from_binary(schemas[schema_id], io.BytesIO(frame[5:]))
    except MalformedBodyError:
        return "bad_body", schema_id, None


def read_body(schema_id: int | None, body: str | None, schemas: dict):
    """Decode a JSON message body and return its outcome and record."""
    if body is None:
        return "tombstone", None
    if schema_id not in schemas:
        return "unknown_schema", None
    try:
        record = from_json_value(schemas[schema_id], json.loads(body))
    except json.JSONDecodeError:
        record = None
    return ("ok", record) if record else ("bad_body", None)
