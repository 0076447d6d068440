"""SQL expressions to build and parse partition paths (``name=value/.../partition_version=N``)."""

from siltbed.functions.sql import literal
from siltbed.table.folders import ESCAPE_PATTERN, NULL_PARTITION_NAME, escape
from siltbed.table.spec import VERSION_COLUMN

_VERSION_PATH_PATTERN = rf"\A(?:[^/=]+=[^/]*/)+{VERSION_COLUMN}=[0-9]{{1,9}}\z"
_ESCAPE_PATTERN = "%[0-9A-Fa-f]{2}"
_DIGEST_PATTERN = r"\A~[0-9a-f]{64}\z"
# Maximum directory name length, in bytes, on HDFS and local file systems.
_MAX_FOLDER_NAME_LENGTH = 255


def is_valid_partition_value(column: str, value: str) -> str:
    """Check whether a string partition value can be used in a directory name.

    A value is invalid if the escaped name is too long, it contains a NUL character, or it could be
    mistaken for the null partition name or a digest.
    """
    n_bytes = f"octet_length({value}) + 2 * regexp_count({value}, {literal(ESCAPE_PATTERN.pattern)})"
    within_limit = (
        f"{n_bytes} < {_MAX_FOLDER_NAME_LENGTH - len(escape(column).encode())}"
    )
    is_reserved = (
        f"{value} = '{NULL_PARTITION_NAME}' OR {value} RLIKE {literal(_DIGEST_PATTERN)}"
    )
    return f"({within_limit} AND instr({value}, chr(0)) = 0 AND NOT ({is_reserved}))"


def to_partition_value(column: str, value: str) -> str:
    """Return the value if it passes :func:`is_valid_partition_value`, otherwise its digest."""
    return f"IF({is_valid_partition_value(column, value)}, {value}, '~' || sha2({value}, 256))"


def is_version_path(path: str) -> str:
    """Check whether a path is one or more partition key segments followed by a version."""
    return f"{path} RLIKE {literal(_VERSION_PATH_PATTERN)}"


def extract_key_path(path: str) -> str:
    """Strip the trailing version segment from a version path."""
    return (
        f"left({path}, length({path}) - length(substring_index({path}, '/', -1)) - 1)"
    )


def extract_version(path: str) -> str:
    return f"try_cast(substring_index({path}, '=', -1) AS INT)"


def key_names(key_path: str) -> str:
    name = _percent_decode("substring_index(step, '=', 1)")
    return f"transform(split({key_path}, '/'), step -> {name})"


def key_values(key_path: str) -> str:
    """Extract the partition values as strings, so that ``007`` stays distinct from ``7``."""
    value = "substring(step, instr(step, '=') + 1)"
    decoded = f"IF({value} = '{NULL_PARTITION_NAME}', NULL, {_percent_decode(value)})"
    return f"transform(split({key_path}, '/'), step -> {decoded})"


def _percent_decode(text: str) -> str:
    """Decode ``%XX`` once. ``url_decode`` would turn ``+`` into a space and fail on ``50%``."""
    tokens = f"split({text}, '(?={_ESCAPE_PATTERN})')"
    decoded = "chr(INT(conv(substring(piece, 2, 2), 16, 10))) || substring(piece, 4)"
    decoded_tokens = f"transform({tokens}, piece -> IF(piece RLIKE '^{_ESCAPE_PATTERN}', {decoded}, piece))"
    return f"IF(contains({text}, '%'), array_join({decoded_tokens}, ''), {text})"
