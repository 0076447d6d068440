"""SQL expressions to convert epoch values to dates and timestamps, and bucket timestamps in UTC."""

from pyspark.sql.types import DataType, DateType, TimestampType

# 0001-01-01 and 9999-12-31 as days since 1970-01-01.
MIN_EPOCH_DAY = -719_162
MAX_EPOCH_DAY = 2_932_896

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS
TICKS_PER_DAY = {"millis": DAY_MICROS // 1000, "micros": DAY_MICROS}


def floor_div(dividend: str, divisor: int) -> str:
    """Build an exact integer floor division; ``div`` alone truncates towards zero."""
    return f"((({dividend}) - pmod({dividend}, {divisor})) div {divisor})"


def date_from_days(days: str) -> str:
    """Convert days since 1970-01-01 to a date; null outside the years 1 to 9999."""
    valid_days = (
        f"IF({days} >= {MIN_EPOCH_DAY} AND {days} <= {MAX_EPOCH_DAY}, {days}, NULL)"
    )
    return f"date_from_unix_date(CAST({valid_days} AS INT))"


def timestamp_from_epoch(ticks: str, unit: str = "millis") -> str:
    """Convert epoch ``millis`` or ``micros`` to a timestamp; null outside the years 1 to 9999."""
    start = MIN_EPOCH_DAY * TICKS_PER_DAY[unit]
    end = (MAX_EPOCH_DAY + 1) * TICKS_PER_DAY[unit]
    return (
        f"timestamp_{unit}(IF({ticks} >= {start} AND {ticks} < {end}, {ticks}, NULL))"
    )


def time_bucket(timestamp: str, bucket_micros: int) -> str:
    """Return the index of a timestamp's fixed-width bucket, counted from the Unix epoch."""
    return floor_div(f"unix_micros({timestamp})", bucket_micros)


def utc_day(timestamp: str) -> str:
    return f"date_from_unix_date(CAST({time_bucket(timestamp, DAY_MICROS)} AS INT))"


def utc_hour(timestamp: str) -> str:
    return f"timestamp_micros({time_bucket(timestamp, HOUR_MICROS)} * {HOUR_MICROS})"


def utc_week_micros(timestamp: str) -> str:
    """Return the start of a timestamp's UTC week (Monday 00:00) in epoch microseconds."""
    first_monday = 4 * DAY_MICROS
    micros = f"unix_micros({timestamp})"
    return f"({micros} - pmod({micros} - {first_monday}, {7 * DAY_MICROS}))"


def in_calendar_gap(value: str, data_type: DataType) -> str:
    """Check whether a date, or a timestamp in any time zone, is in the 1582 Gregorian cutover gap.

    Java's legacy date classes cannot represent those days. Returns an empty string for other types.
    """
    match data_type:
        case DateType():
            return f"({value} BETWEEN DATE '1582-10-05' AND DATE '1582-10-14')"
        case TimestampType():
            start = "TIMESTAMP '1582-10-04 06:00:00Z'"
            end = "TIMESTAMP '1582-10-15 18:00:00Z'"
            return f"({value} >= {start} AND {value} < {end})"
    return ""
