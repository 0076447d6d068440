"""Decode decimals from big-endian two's-complement bytes, exact to 38 digits and without a UDF."""

from pyspark.sql.types import DecimalType

_LONG_DIGITS = 18
_TWO_TO_THE_64 = f"{2**64}BD"


def decimal_from_bytes(raw: str, scale: int, target: DecimalType) -> str:
    """Decode the unscaled integer in ``raw``, divide by ``10 ** scale`` and cast to ``target``.

    Accepts sign extension of any length and rounds half away from zero. Empty input and values
    that overflow the target type produce null.
    """
    when_clauses = (
        f"WHEN {_fits_in_bytes(raw, 8)} THEN {_decode_int64(_resize_bytes(raw, 8))}"
    )
    if target.precision - target.scale + scale > _LONG_DIGITS:
        when_clauses += f" WHEN {_fits_in_bytes(raw, 16)} THEN {_decode_int128(raw)}"
    # Use scientific notation, since multiplying a 38-digit value by a power of ten loses precision.
    decimal_string = (
        f"concat(CASE WHEN length({raw}) = 0 THEN NULL {when_clauses} END, 'E{-scale}')"
    )
    return f"try_cast({decimal_string} AS {target.simpleString()})"


def _is_negative(raw: str) -> str:
    return f"{raw} >= X'80'"


def _sign_extend(raw: str, n_bytes: int | str) -> str:
    return f"lpad({raw}, {n_bytes}, IF({_is_negative(raw)}, X'FF', X'00'))"


def _resize_bytes(raw: str, n_bytes: int) -> str:
    return _sign_extend(f"substring({raw}, -{n_bytes})", n_bytes)


def _fits_in_bytes(raw: str, n_bytes: int) -> str:
    """Check whether everything before the last ``n_bytes`` bytes is sign extension."""
    sign_extended = _sign_extend(f"substring({raw}, -{n_bytes})", f"length({raw})")
    return f"(length({raw}) <= {n_bytes} OR {raw} = {sign_extended})"


def _decode_int64(int64_bytes: str) -> str:
    return f"conv(hex({int64_bytes}), 16, -10)"


def _decode_int128(raw: str) -> str:
    """Decode an integer of 9 to 16 significant bytes to a decimal string, using two 64-bit halves.

    For negative values, one unit is carried from the low half to the high half so that neither
    term exceeds their sum in magnitude.
    """
    carry = f"IF({_is_negative(raw)}, 1, 0)"
    high = f"CAST({_decode_int64(f'substring({_resize_bytes(raw, 16)}, 1, 8)')} AS DECIMAL(19,0)) + {carry}"
    low = f"CAST(conv(hex(substring({raw}, -8)), 16, 10) AS DECIMAL(20,0))"
    total = f"try_add(try_multiply({high}, {_TWO_TO_THE_64}), {low} - {carry} * {_TWO_TO_THE_64})"
    return f"CAST({total} AS STRING)"
