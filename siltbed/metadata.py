"""Helpers for moving metadata between Spark and the Python driver.

Metadata means one row per log partition, table partition, schema or day. Data records are never
collected. Row counts are always checked, and oversized results are never silently truncated.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_METADATA_ROWS = 1_000_000
MAX_LOOKUP_ROWS = 250_000


def collect_metadata(frame: DataFrame, limit: int = MAX_METADATA_ROWS) -> list[Row]:
    """Collect a metadata DataFrame to the driver, raising if it exceeds ``limit`` rows."""
    rows = frame.take(limit + 1)
    _check_size(frame, len(rows), limit)
    return rows


def pinned(frame: DataFrame, limit: int = MAX_METADATA_ROWS) -> DataFrame:
    """Eagerly materialize a metadata DataFrame so that every use sees the same rows."""
    table = frame.limit(limit + 1).toArrow()
    _check_size(frame, len(table), limit)
    return frame.sparkSession.createDataFrame(table, frame.schema)


def broadcast_if_small(frame: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a metadata DataFrame if it has at most ``MAX_LOOKUP_ROWS`` rows.

    Spark estimates an aggregate's size from its input, so it would otherwise shuffle an entire log
    on a few partition keys for the join. Rows are therefore counted unless ``n_rows`` is given.
    Larger DataFrames fall back to a shuffle join, where adaptive execution splits skewed keys.
    """
    if n_rows is None:
        table = frame.limit(MAX_LOOKUP_ROWS + 1).toArrow()
        n_rows = len(table)
        if n_rows <= MAX_LOOKUP_ROWS:
            frame = frame.sparkSession.createDataFrame(table, frame.schema)
    return F.broadcast(frame) if n_rows <= MAX_LOOKUP_ROWS else frame


def create_metadata_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame with ``rows`` embedded in the query plan, so it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def _check_size(frame: DataFrame, n_rows: int, limit: int) -> None:
    if n_rows > limit:
        raise ValueError(
            f"more than {limit} rows of {frame.columns}: too many for metadata"
        )
