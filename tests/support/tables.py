"""Helpers to populate and inspect the small tables created by the ``new_table`` fixture."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from siltbed import VersionedTable
from siltbed.metadata import create_metadata_df

DERBY_URL = "jdbc:derby:memory:tests;create=true"


def batch(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a DataFrame from tuples of id, group_id and an optional note."""
    padded_rows = [(*row, None)[:3] for row in rows]
    return create_metadata_df(
        spark, padded_rows, "id BIGINT, group_id INT, note STRING"
    )


def collect_current_rows(table: VersionedTable, *extra_columns: str) -> list[tuple]:
    """Return the current rows as sorted tuples of id, group_id, version and any extra columns."""
    columns = ["id", "group_id", "partition_version", *extra_columns]
    return [
        tuple(row) for row in table.read().select(*columns).orderBy(*columns).collect()
    ]


def list_data_files(table: VersionedTable) -> set[Path]:
    root = Path(table.spec.location)
    return {path.relative_to(root) for path in root.glob("*=*/**/part-*")}


def list_current_files(table: VersionedTable) -> list[Path]:
    folders = (
        Path(folder.location.removeprefix("file:"))
        for folder in table.current().values()
    )
    return [path for folder in folders for path in folder.glob("part-*")]
