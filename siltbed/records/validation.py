"""Validate deserialized records against their declared Avro schema."""

from collections import defaultdict
from collections.abc import Iterator

from siltbed.functions.sql import literal_list, quoted
from siltbed.records.conform import UnpackedConformer
from siltbed.records.schema import AvroType, column_type

# Error codes for values that are invalid for their logical type.
_LOGICAL_TYPE_ERRORS = {
    "date": "bad_date",
    "timestamp-millis": "bad_time",
    "timestamp-micros": "bad_time",
    "decimal": "bad_amount",
}


def validation_errors_expr(schema: AvroType) -> str:
    """Return a SQL expression listing the sorted, distinct error codes for a row's record columns.

    In addition to the codes for invalid dates, timestamps and decimals, it reports
    ``missing_field`` (a required field is null), ``null_element`` (in an array or map),
    ``bad_length`` (of a ``fixed`` value) and ``bad_symbol`` (an unknown enum symbol).
    """
    conditions = defaultdict(list)
    for name, field in schema.fields:
        for error, condition in _iter_checks(quoted(name), field, "missing_field"):
            conditions[error].append(f"({condition})")
    error_exprs = [
        f"IF({' OR '.join(conditions[e])}, '{e}', NULL)" for e in sorted(conditions)
    ]
    return f"array_compact(CAST(array({', '.join(error_exprs)}) AS array<string>))"


def _iter_checks(
    expr: str, avro: AvroType, null_error: str | None
) -> Iterator[tuple[str, str]]:
    if null_error and not avro.nullable and avro.kind != "null":
        yield null_error, f"{expr} IS NULL"
    if avro.logical and (target := column_type(avro)) is not None:
        converted = UnpackedConformer().conform(expr, avro, target)
        yield _LOGICAL_TYPE_ERRORS[
            avro.logical
        ], f"{expr} IS NOT NULL AND {converted} IS NULL"
    match avro.kind:
        case "fixed":
            yield "bad_length", f"length({expr}) <> {avro.size}"
        case "enum":
            yield "bad_symbol", f"{expr} NOT IN ({literal_list(avro.symbols)})"
        case "array" | "map":
            items = expr if avro.kind == "array" else f"map_values({expr})"
            for error, condition in _iter_checks("item", avro.element, "null_element"):
                yield error, f"exists({items}, item -> {condition})"
        case "record":
            for name, field in avro.fields:
                for error, condition in _iter_checks(
                    f"{expr}.{quoted(name)}", field, "missing_field"
                ):
                    yield error, f"{expr} IS NOT NULL AND ({condition})"
        case "union":
            for index, member in enumerate(avro.members):
                member_expr = (
                    expr if len(avro.members) == 1 else f"{expr}.member{index}"
                )
                yield from _iter_checks(member_expr, member, None)
