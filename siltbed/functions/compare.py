"""Expressions for comparing whole records, including maps, which Spark cannot compare natively."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

from siltbed.functions.sql import quoted

_LOSSLESS_JSON_OPTIONS = """map(
    'timeZone', 'UTC',
    'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS',
    'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"""


def sorted_entries(map_expr: str) -> str:
    """Convert a map to an array of entries sorted by key."""
    return f"sort_array(map_entries({map_expr}))"


def fingerprint(schema: StructType, columns: Iterable[str]) -> str:
    """Hash ``columns`` with SHA-256 so that comparisons shuffle only 32 bytes per record.

    Null equals null, NaN equals NaN and map entry order is ignored. Array order is significant,
    and null is distinct from empty.
    """
    struct_args = ", ".join(
        f"'{index}', {_canonicalize(quoted(name), schema[name].dataType)}"
        for index, name in enumerate(columns)
    )
    return f"unhex(sha2(to_json(named_struct({struct_args}), {_LOSSLESS_JSON_OPTIONS}), 256))"


def _canonicalize(expr: str, data_type: DataType) -> str:
    """Sort map entries and normalize negative zero so that equal values serialize identically."""
    match data_type:
        case FloatType() | DoubleType():
            return f"({expr} + 0.0D)"
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            return f"sort_array({_canonicalize(f'map_entries({expr})', ArrayType(entry_type))})"
        case ArrayType():
            item_expr = _canonicalize("item", data_type.elementType)
            return (
                expr
                if item_expr == "item"
                else f"transform({expr}, item -> {item_expr})"
            )
        case StructType():
            field_paths = [f"{expr}.{quoted(name)}" for name in data_type.names]
            field_exprs = [
                _canonicalize(path, field.dataType)
                for path, field in zip(field_paths, data_type)
            ]
            if field_exprs != field_paths:
                return f"IF({expr} IS NULL, NULL, struct({', '.join(field_exprs)}))"
    return expr
