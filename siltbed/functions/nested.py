"""Expressions that recursively traverse nested structs, arrays and maps."""

from collections.abc import Callable

from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from siltbed.functions.sql import literal, typed_null, quoted, type_name


def resolve_field_by_name(
    struct_expr: str, source: StructType, target: StructField
) -> str:
    """Look up ``target`` in ``struct_expr`` by case-insensitive name and cast it to the target type.

    Nested fields are also matched by name, whereas a plain cast matches by position. Missing fields
    become null and extra ones are dropped. An empty ``struct_expr`` refers to top-level columns.
    """
    matches = [field for field in source if field.name.lower() == target.name.lower()]
    if not matches:
        return typed_null(target.dataType)
    best_match = min(matches, key=lambda field: field.name != target.name)
    field_expr = (
        f"{struct_expr}.{quoted(best_match.name)}"
        if struct_expr
        else quoted(best_match.name)
    )
    return _cast_by_name(field_expr, best_match.dataType, target.dataType)


def _cast_by_name(expr: str, source: DataType, target: DataType) -> str:
    match source, target:
        case _ if type_name(source) == type_name(target):
            return expr
        case StructType(), StructType():
            struct_args = (
                f"{literal(f.name)}, {resolve_field_by_name(expr, source, f)}"
                for f in target
            )
            return f"IF({expr} IS NULL, NULL, named_struct({', '.join(struct_args)}))"
        case ArrayType(), ArrayType():
            item_expr = _cast_by_name("item", source.elementType, target.elementType)
            return f"transform({expr}, item -> {item_expr})"
        case MapType(), MapType():
            key_expr = _cast_by_name("key", source.keyType, target.keyType)
            item_expr = _cast_by_name("item", source.valueType, target.valueType)
            with_cast_keys = f"transform_keys({expr}, (key, item) -> {key_expr})"
            return f"transform_values({with_cast_keys}, (key, item) -> {item_expr})"
    return f"CAST({expr} AS {type_name(target)})"


def any_scalar_matches(
    expr: str, data_type: DataType, predicate: Callable[[str, DataType], str]
) -> str:
    """Build a condition that checks whether any scalar in ``expr`` satisfies ``predicate``.

    An empty string means "always false", whether returned by ``predicate`` or by this function.
    """
    match data_type:
        case StructType():
            children = [
                (f"{expr}.{quoted(field.name)}", field.dataType) for field in data_type
            ]
        case MapType():
            children = [
                (f"map_keys({expr})", ArrayType(data_type.keyType)),
                (f"map_values({expr})", ArrayType(data_type.valueType)),
            ]
        case ArrayType():
            item_condition = any_scalar_matches(
                "item", data_type.elementType, predicate
            )
            return item_condition and f"exists({expr}, item -> {item_condition})"
        case _:
            return predicate(expr, data_type)
    return " OR ".join(
        filter(None, (any_scalar_matches(*child, predicate) for child in children))
    )
