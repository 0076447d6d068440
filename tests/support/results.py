"""Compare results from any engine as multisets of plain Python values."""

import math
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

# Marker that selects the job whose output a test receives as ``result``.
covers_jobs = pytest.mark.job.with_args


def plain(value):
    """Normalize NaN, timestamps, records and lists to hashable values for equality checks."""
    match value:
        case float() if math.isnan(value):
            return "NaN"
        case datetime() if value.tzinfo:
            return value.astimezone(UTC)
        case dict():
            return tuple((name, plain(item)) for name, item in value.items())
        case list() | tuple():
            return tuple(map(plain, value))
    return value


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def sql_rows(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts, expected_counts = (
        Counter(map(plain, collect_rows(rows) if isinstance(rows, DataFrame) else rows))
        for rows in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {extra[:2]}; "
        f"{len(missing)} missing rows, such as {missing[:2]}"
    )


def count_row_tuples(rows: DataFrame | list[dict], *columns: str) -> Counter:
    """Count the occurrences of each row as a tuple, using only ``columns`` if given."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return Counter(plain([row[name] for name in columns or row]) for row in rows)
