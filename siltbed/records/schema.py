"""Parse Avro schemas and map them to Spark types."""

import dataclasses
import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Spark type for each scalar Avro type.
_SCALAR_TYPES = {
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "string": StringType(),
    "enum": StringType(),
    "bytes": BinaryType(),
    "fixed": BinaryType(),
}

# Supported logical types and the Avro types they may annotate.
_LOGICAL_TYPES = {
    "date": ("int",),
    "timestamp-millis": ("long",),
    "timestamp-micros": ("long",),
    "decimal": ("bytes", "fixed"),
}

# Catalogs persist column comments, so a comment can name the source field or union branch.
_SOURCE_COMMENT_PREFIX = "avro:"


@dataclass(frozen=True)
class AvroType:
    """A node of an Avro schema.

    A reference to an undefined name has kind ``unknown``. A reference to a name within its own
    definition has kind ``recursive`` and is resolved through ``scope``.
    """

    kind: str
    name: str = ""
    logical: str = ""
    precision: int = 0
    scale: int = 0
    size: int = 0
    symbols: tuple[str, ...] = ()
    element: "AvroType | None" = None
    fields: tuple[tuple[str, "AvroType"], ...] = ()
    branches: tuple["AvroType", ...] = ()
    scope: Mapping[str, "AvroType"] | None = dataclasses.field(
        default=None, compare=False, repr=False
    )

    @property
    def item(self) -> "AvroType":
        """The element type of an array, or the key-value entry type of a map."""
        if self.kind == "array":
            return self.element
        return AvroType(
            "record", fields=(("key", AvroType("string")), ("value", self.element))
        )

    @property
    def takes_space(self) -> bool:
        """Whether a value's binary encoding is at least one byte long."""
        if self.kind == "record":
            return any(field.takes_space for _, field in self.fields)
        return self.size > 0 if self.kind == "fixed" else self.kind != "null"

    @property
    def members(self) -> tuple["AvroType", ...]:
        """The non-null branches of a union."""
        return tuple(branch for branch in self.branches if branch.kind != "null")

    @property
    def nullable(self) -> bool:
        return len(self.members) < len(self.branches)

    @property
    def label(self) -> str:
        """The unqualified name of this type as a union branch."""
        return self.name.rpartition(".")[2] or self.kind

    def field(self, name: str) -> tuple[str, "AvroType"] | None:
        """Look up a record field by exact name, falling back to a case-insensitive match."""
        matches = [field for field in self.fields if field[0].lower() == name.lower()]
        return min(matches, key=lambda field: field[0] != name, default=None)

    def source_of(self, column: StructField) -> tuple[str, "AvroType"] | None:
        """Return the record field that maps to ``column``, if any."""
        return self.field(source_name(column) or column.name)


def source_name(column: StructField) -> str | None:
    """Return the source name from a column's ``COMMENT 'avro:<name>'``, if present."""
    comment = column.metadata.get("comment", "")
    return (
        comment.removeprefix(_SOURCE_COMMENT_PREFIX)
        if comment.startswith(_SOURCE_COMMENT_PREFIX)
        else None
    )


def _field_with_source(source: str, name: str, data_type: DataType) -> StructField:
    metadata = {} if source == name else {"comment": _SOURCE_COMMENT_PREFIX + source}
    return StructField(name, data_type, metadata=metadata)


def parse_schema(text: str) -> AvroType:
    """Parse an Avro schema from the JSON string stored in a registry."""
    return _parse_type(json.loads(text), "", {})


def _parse_type(spec: Any, namespace: str, scope: dict[str, AvroType]) -> AvroType:
    match spec:
        case list():
            return AvroType(
                "union", branches=tuple(_parse_type(b, namespace, scope) for b in spec)
            )
        case str() if spec == "null" or spec in _SCALAR_TYPES:
            return AvroType(spec)
        case str():
            return (
                scope.get(f"{namespace}.{spec}")
                or scope.get(spec)
                or AvroType("unknown", spec)
            )
        case {"type": "array", "items": items}:
            return AvroType("array", element=_parse_type(items, namespace, scope))
        case {"type": "map", "values": values}:
            return AvroType("map", element=_parse_type(values, namespace, scope))
        case {"type": "record" | "enum" | "fixed" as kind, "name": name}:
            if "." not in name:
                name = f"{spec.get('namespace', namespace) or ''}.{name}".lstrip(".")
            scope[name] = AvroType("recursive", name, scope=scope)
            fields = tuple(
                (
                    field["name"],
                    _parse_type(field["type"], name.rpartition(".")[0], scope),
                )
                for field in spec.get("fields", ())
            )
            symbols = tuple(spec.get("symbols", ()))
            node = AvroType(
                kind, name, size=spec.get("size", 0), symbols=symbols, fields=fields
            )
            scope[name] = _apply_logical_type(node, spec)
            return scope[name]
        case {"type": inner}:
            return _apply_logical_type(_parse_type(inner, namespace, scope), spec)
    return AvroType("unknown")


def _apply_logical_type(node: AvroType, spec: dict) -> AvroType:
    """Apply a logical type, ignoring unknown or invalid ones as the Avro specification requires."""
    logical_type = spec.get("logicalType")
    precision = spec.get("precision", 0)
    scale = spec.get("scale", 0)
    if node.kind not in _LOGICAL_TYPES.get(logical_type, ()):
        return node
    if logical_type == "decimal" and not (precision > 0 and 0 <= scale <= precision):
        return node
    return replace(node, logical=logical_type, precision=precision, scale=scale)


def union_struct(members: dict[str, DataType]) -> StructType:
    """Build the struct type for a union of records, with one ``memberN`` per named branch."""
    return StructType(
        [
            _field_with_source(branch, f"member{index}", member)
            for index, (branch, member) in enumerate(members.items())
        ]
    )


def column_type(avro: AvroType, text_maps: bool = False) -> DataType | None:
    """Return the Spark type after conversion, or None if this or any nested type is unsupported.

    With ``text_maps``, all map values are treated as strings, regardless of their declared type.
    """
    if avro.logical == "decimal":
        return DecimalType(avro.precision, avro.scale) if avro.precision <= 38 else None
    if avro.logical:
        return DateType() if avro.logical == "date" else TimestampType()
    match avro.kind:
        case "map" if text_maps:
            return _collection(avro, StringType())
        case "array" | "map":
            if (element_type := column_type(avro.element, text_maps)) is not None:
                return _collection(avro, element_type)
        case "record":
            field_types = [
                (name, column_type(field, text_maps)) for name, field in avro.fields
            ]
            if all(data_type is not None for _, data_type in field_types):
                return StructType([StructField(*field) for field in field_types])
        case "union" if avro.nullable and len(avro.members) == 1:
            return column_type(avro.members[0], text_maps)
        case "union" if {branch.kind for branch in avro.branches} == {"record"}:
            members = {
                branch.name: column_type(branch, text_maps) for branch in avro.branches
            }
            if all(member is not None for member in members.values()):
                return union_struct(members)
    return _SCALAR_TYPES.get(avro.kind)


def table_schema(
    record: AvroType, reserved: Iterable[str] = (), text_maps: bool = False
) -> StructType:
    """Build a table schema with one column per record field.

    Underscores are appended to names that are reserved or collide case-insensitively with an
    earlier column. Unsupported types map to string columns, where incompatible values become null.
    """
    used_names = {name.lower() for name in reserved}
    schema = StructType()
    for name, field in record.fields:
        column = name
        data_type = column_type(field, text_maps)
        while column.lower() in used_names:
            column += "_"
        used_names.add(column.lower())
        schema.add(
            _field_with_source(
                name, column, StringType() if data_type is None else data_type
            )
        )
    return schema


def unpacked_type(avro: AvroType) -> DataType:
    """Return the Spark type of a deserialized value, before logical types are applied."""
    match avro.kind:
        case "array" | "map":
            return _collection(avro, unpacked_type(avro.element))
        case "record":
            return StructType(
                [StructField(n, unpacked_type(f)) for n, f in avro.fields]
            )
        case "union" if len(avro.members) == 1:
            return unpacked_type(avro.members[0])
        case "union":
            members = enumerate(map(unpacked_type, avro.members))
            return StructType(
                [StructField(f"member{i}", member) for i, member in members]
            )
    return _SCALAR_TYPES.get(avro.kind, BooleanType())


def _collection(avro: AvroType, element: DataType) -> DataType:
    return (
        ArrayType(element) if avro.kind == "array" else MapType(StringType(), element)
    )
