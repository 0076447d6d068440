"""Helpers to safely render identifiers, string literals and data types in Spark SQL."""

import re
from collections.abc import Callable, Iterable

from pyspark.sql.types import ArrayType, DataType, MapType, StructType

_COLUMN_PATH_PATTERN = re.compile(r"[\w.`]+")


def quoted(name: str) -> str:
    """Quote a column, field or table name with backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_list(names: Iterable[str]) -> str:
    return ", ".join(quoted(name) for name in names)


def literal(value: str | None) -> str:
    """Render a string literal. ``$`` is escaped because Spark substitutes ``${...}`` in SQL."""
    if value is None:
        return "NULL"
    return "'" + re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", value) + "'"


def literal_list(values: Iterable[str | None]) -> str:
    """Render the items of an ``IN`` list, or ``NULL`` if empty, since SQL rejects an empty list."""
    return ", ".join(literal(value) for value in values) or "NULL"


def type_name(data_type: DataType) -> str:
    """Render a data type as a DDL string for use in ``CAST``."""
    match data_type:
        case StructType():
            fields = (
                f"{quoted(field.name)}:{type_name(field.dataType)}"
                for field in data_type
            )
            return f"struct<{','.join(fields)}>"
        case ArrayType():
            return f"array<{type_name(data_type.elementType)}>"
        case MapType():
            return (
                f"map<{type_name(data_type.keyType)},{type_name(data_type.valueType)}>"
            )
    return data_type.simpleString()


def typed_null(data_type: DataType) -> str:
    return f"CAST(NULL AS {type_name(data_type)})"


def bind(value: str, body: Callable[[str], str]) -> str:
    """Build ``body(value)``, evaluating ``value`` only once however often it is referenced."""
    if _COLUMN_PATH_PATTERN.fullmatch(value):
        return body(value)
    return f"transform(array({value}), bound -> {body('bound')})[0]"
