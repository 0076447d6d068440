"""SQL expressions that convert a record from its Avro writer schema to a target table schema.

Both schemas are traversed once, when the plan is built. Executors only run a projection of
built-in functions.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from siltbed.functions.decimals import decimal_from_bytes
from siltbed.functions.sql import (
    bind,
    literal,
    literal_list,
    typed_null,
    quoted,
    type_name,
)
from siltbed.functions.times import date_from_days, timestamp_from_epoch
from siltbed.records.schema import AvroType, source_name, unpacked_type

_INTEGER_TYPES = ("int", "long")
_NUMERIC_TYPES = (*_INTEGER_TYPES, "float", "double")
_TEXT_OR_BYTES_TYPES = ("string", "enum", "bytes", "fixed")


class UnpackedConformer:
    """Converts deserialized Spark columns from the writer's ``unpacked_type`` to a target type.

    Record fields are matched by name, case-insensitively: missing fields become null and extra
    fields are dropped. Union members are matched by branch name. Timestamps and decimals use the
    writer's unit and scale. A value that cannot be converted becomes null and never fails the job.
    """

    def conform(self, expr: str, writer: AvroType, target: DataType) -> str:
        """Return SQL that converts ``expr`` from Avro type ``writer`` to Spark type ``target``."""
        if self._is_already(writer, target):
            return expr
        match writer.kind, target:
            case "union", _:
                return self._union(expr, writer, target)
            case "record", StructType() if _is_union_struct(target):
                return self._members([(writer, expr)], target)
            case "record", StructType():
                return bind(expr, lambda record: self._record(record, writer, target))
            case "array", ArrayType():
                item_expr = self.conform("item", writer.element, target.elementType)
                return f"transform({self._as_array(expr)}, item -> {item_expr})"
            case "map", MapType():
                return self._map(expr, writer, target)
        convert = _scalar_conversion(writer, target)
        return convert(self._as_scalar(expr, writer)) if convert else typed_null(target)

    def conform_field(self, record: str, writer: AvroType, target: StructField) -> str:
        """Convert the source field of ``target``. An empty ``record`` means top-level columns."""
        source_field = writer.source_of(target)
        if source_field is None:
            return typed_null(target.dataType)
        name, field_type = source_field
        return self.conform(self.field(record, name), field_type, target.dataType)

    def field(self, record: str, name: str) -> str:
        """Return an expression for a field's unconverted value."""
        return f"{record}.{quoted(name)}" if record else quoted(name)

    def _record(self, record: str, writer: AvroType, target: StructType) -> str:
        fields = (
            f"{literal(f.name)}, {self.conform_field(record, writer, f)}"
            for f in target
        )
        return f"IF({self._is_record(record)}, named_struct({', '.join(fields)}), NULL)"

    def _union(self, expr: str, writer: AvroType, target: DataType) -> str:
        branches = [
            (m, self._branch(expr, writer, i)) for i, m in enumerate(writer.members)
        ]
        if _is_union_struct(target):
            return self._members(branches, target)
        converted = [
            self.conform(member_expr, member, target)
            for member, member_expr in branches
        ]
        return f"coalesce({', '.join(converted)})" if converted else typed_null(target)

    def _members(self, branches: list[tuple[AvroType, str]], target: StructType) -> str:
        """Build a struct with the active branch's member set, or null if no member matches."""
        members = []
        for index, field in enumerate(target):
            matching = branches[index : index + 1]
            if branch_name := source_name(field):
                matching = [
                    (m, expr)
                    for m, expr in branches
                    if branch_name in (m.name, m.label)
                ]
            values = [
                self.conform(expr, member, field.dataType) for member, expr in matching
            ]
            members.append(
                f"'{field.name}', {values[0] if values else typed_null(field.dataType)}"
            )

        def null_if_empty(union: str) -> str:
            any_not_null = " OR ".join(
                f"{union}.{name} IS NOT NULL" for name in target.names
            )
            return f"IF({any_not_null}, {union}, NULL)"

        return bind(f"named_struct({', '.join(members)})", null_if_empty)

    def _map(self, expr: str, writer: AvroType, target: MapType) -> str:
        item_expr = self.conform("item", writer.element, target.valueType)
        return f"transform_values({expr}, (key, item) -> {item_expr})"

    def _is_already(self, writer: AvroType, target: DataType) -> bool:
        return unpacked_type(writer) == target

    def _is_record(self, expr: str) -> str:
        return f"{expr} IS NOT NULL"

    def _branch(self, expr: str, union: AvroType, index: int) -> str:
        return expr if len(union.members) == 1 else f"{expr}.member{index}"

    def _as_array(self, expr: str) -> str:
        return expr

    def _as_scalar(self, expr: str, writer: AvroType) -> str:
        return expr


class AvroJsonConformer(UnpackedConformer):
    """Converts Avro JSON-encoded values that have been parsed into a ``variant``.

    In this encoding, a union is null or ``{"branch": value}``, and bytes are a string with one code
    point per byte. The schema is not enforced on the producer, so a value that does not match its
    declared type becomes null.
    """

    def field(self, record: str, name: str) -> str:
        return f"try_variant_get({record}, {literal(f'$["{name}"]')})"

    def _map(self, expr: str, writer: AvroType, target: MapType) -> str:
        """Convert a map. For string maps, any non-string value makes the whole map null."""
        if target.valueType != StringType():
            return super()._map(_cast_to_map(expr), writer, target)
        is_string = "schema_of_variant(item) = 'STRING'"
        return bind(
            _cast_to_map(expr),
            lambda entries: f"IF(forall(map_values({entries}), item -> {is_string}), "
            f"transform_values({entries}, (key, item) -> CAST(item AS STRING)), NULL)",
        )

    def _is_already(self, writer: AvroType, target: DataType) -> bool:
        return False

    def _is_record(self, expr: str) -> str:
        return f"try_cast({expr} AS struct<>) IS NOT NULL"

    def _branch(self, expr: str, union: AvroType, index: int) -> str:
        member = union.members[index]
        tag = literal(member.name or member.kind)
        return bind(
            _cast_to_map(expr), lambda obj: f"IF(size({obj}) = 1, {obj}[{tag}], NULL)"
        )

    def _as_array(self, expr: str) -> str:
        return f"try_cast({expr} AS array<variant>)"

    def _as_scalar(self, expr: str, writer: AvroType) -> str:
        return bind(expr, lambda scalar: _json_scalar(scalar, writer))


def _cast_to_map(expr: str) -> str:
    return f"try_cast({expr} AS map<string,variant>)"


def _json_scalar(expr: str, writer: AvroType) -> str:
    """Cast a JSON scalar to the writer's unpacked type, or to null on a type mismatch."""
    actual_type = f"schema_of_variant({expr})"
    expected_type = type_name(unpacked_type(writer))
    match writer.kind:
        case "boolean":
            type_matches = f"{actual_type} = 'BOOLEAN'"
        case "int" | "long":
            type_matches = f"{actual_type} = 'BIGINT'"
        case "float" | "double":
            type_matches = f"{actual_type} RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
        case "enum" | "bytes" | "fixed":
            return bind(
                _json_scalar(expr, AvroType("string")), partial(_from_text, writer)
            )
        case _:
            type_matches = f"{actual_type} = 'STRING'"
    return f"IF({type_matches}, try_cast({expr} AS {expected_type}), NULL)"


def _from_text(writer: AvroType, text: str) -> str:
    if writer.kind == "enum":
        return f"IF({text} IN ({literal_list(writer.symbols)}), {text}, NULL)"
    is_valid = f"{text} NOT RLIKE {literal(r'[^\x00-\xff]')}"
    if writer.kind == "fixed":
        is_valid += f" AND length({text}) = {writer.size}"
    return f"IF({is_valid}, encode({text}, 'ISO-8859-1'), NULL)"


def _scalar_conversion(
    writer: AvroType, target: DataType
) -> Callable[[str], str] | None:
    """Return a converter from an unpacked scalar to the target type, or None if incompatible."""
    match target:
        case TimestampType() if writer.kind == "long":
            unit = "micros" if writer.logical == "timestamp-micros" else "millis"
            return lambda expr: bind(
                expr, lambda epoch: timestamp_from_epoch(epoch, unit)
            )
        case DateType() if writer.kind in _INTEGER_TYPES and writer.logical in (
            "",
            "date",
        ):
            return lambda expr: bind(expr, date_from_days)
        case DecimalType() if writer.logical == "decimal":
            scale = writer.scale
            return lambda expr: bind(
                expr, lambda raw: decimal_from_bytes(raw, scale, target)
            )
        case BooleanType():
            source_types = ("boolean",)
        case IntegralType() | DecimalType():
            source_types = _INTEGER_TYPES
        case FloatType() | DoubleType():
            source_types = _NUMERIC_TYPES
        case StringType() | BinaryType():
            source_types = _TEXT_OR_BYTES_TYPES
        case _:
            source_types = ()
    if writer.kind not in source_types:
        return None
    return lambda expr: f"try_cast({expr} AS {type_name(target)})"


def _is_union_struct(target: DataType) -> bool:
    if not isinstance(target, StructType) or not target.names:
        return False
    return target.names == [f"member{index}" for index in range(len(target))]
