"""Options and column encodings for lossless round trips through each file format."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from siltbed.functions.nested import any_scalar_matches
from siltbed.functions.sql import literal, literal_list, quoted, type_name
from siltbed.functions.times import in_calendar_gap

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_OPTIONS = {
    "json": _TIMESTAMP_OPTIONS,
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "quoteAll": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "nullValue": "\\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

_NULL_MARKER_PATTERN = literal(r"\A\\+N\z")


def format_options(file_format: str) -> dict[str, str]:
    """Return the options used to both read and write a file format."""
    return dict(_OPTIONS.get(file_format.lower(), {}))


def encode_column(file_format: str, column: StructField) -> str:
    """Return a SQL expression that encodes a column for a lossless write.

    CSV reads strings matching its null marker as null, so they are escaped with an extra backslash.
    Dates and timestamps that ORC would shift cannot be escaped within their type, so they fail the
    write.
    """
    name = quoted(column.name)
    match file_format.lower(), column.dataType:
        case "csv", StringType():
            return f"IF({name} RLIKE {_NULL_MARKER_PATTERN}, {literal('\\')} || {name}, {name})"
        case "orc", data_type if shifted := any_scalar_matches(
            name, data_type, _is_shifted_by_orc
        ):
            error_message = literal(f"ORC cannot keep a date or time in {column.name}")
            return f"IF({shifted}, raise_error({error_message}), {name})"
    return name


def decode_column(file_format: str, column: StructField) -> str:
    """Return a SQL expression that reverses :func:`encode_column`."""
    name = quoted(column.name)
    if file_format.lower() == "csv" and isinstance(column.dataType, StringType):
        return f"IF({name} RLIKE {_NULL_MARKER_PATTERN}, substring({name}, 2), {name})"
    return name


def _is_shifted_by_orc(value: str, data_type: DataType) -> str:
    """Return a SQL predicate for the 1582 calendar gap and the last second before the epoch."""
    gap_predicate = in_calendar_gap(value, data_type)
    if isinstance(data_type, TimestampType):
        return f"{gap_predicate} OR unix_micros({value}) BETWEEN -999000 AND -1"
    return gap_predicate


def storage_conversion_exprs(
    file_format: str, column: str, data_type: DataType
) -> tuple[str, str]:
    """Return SQL expressions that convert a column to and from a lossless storage type.

    ORC shifts some dates and timestamps, so both are stored as epoch values. CSV does not support
    binary or nested types, so those are stored as hex and JSON respectively.
    """
    json_options = f"map({literal_list(text for pair in _TIMESTAMP_OPTIONS.items() for text in pair)})"
    match file_format.lower(), data_type:
        case "orc", TimestampType():
            return f"unix_micros({column})", f"timestamp_micros({column})"
        case "orc", DateType():
            return f"unix_date({column})", f"date_from_unix_date({column})"
        case "csv", BinaryType():
            return f"hex({column})", f"unhex({column})"
        case "csv", ArrayType() | MapType() | StructType():
            return (
                f"to_json({column}, {json_options})",
                f"from_json({column}, {literal(type_name(data_type))}, {json_options})",
            )
    return column, column
