"""Restore, relocate and export tables while preserving partition versions."""

from collections.abc import Collection, Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltbed.functions.sql import quoted, quoted_list
from siltbed.metadata import broadcast_if_small
from siltbed.operators.joins import join_null_safe
from siltbed.session import run_concurrently
from siltbed.table.folders import PartitionFolder, PartitionKey
from siltbed.table.formats import storage_conversion_exprs
from siltbed.table.spec import VERSION_COLUMN, TableSpec
from siltbed.table.versioned import VersionedTable
from siltbed.table.writer import Rewrite, repartition_for_write, write_files


def restore_table(
    spec: TableSpec,
    df: DataFrame,
    catalog_df: DataFrame,
    file_column: str | None = None,
) -> VersionedTable:
    """Restore a table from a dump of all its stored rows and catalog entries.

    Superseded and orphaned folders are restored too. If ``file_column`` is given, each folder's
    original file layout is preserved; otherwise the spec determines the layout.
    """
    data_df = df.drop(file_column) if file_column else df
    table = VersionedTable.create(
        df.sparkSession, spec, data_df.drop(VERSION_COLUMN).schema
    )
    write_fn = (
        partial(_write_preserving_files, file_column=file_column)
        if file_column
        else _write
    )
    _, registered_folders = run_concurrently(
        table.spark,
        [partial(write_fn, table, df), partial(table.count_by_folder, catalog_df)],
    )
    table.register(registered_folders)
    return table


def _write(table: VersionedTable, df: DataFrame) -> list[PartitionFolder]:
    row_counts = table.count_by_folder(df)
    write_files(
        table.spec, repartition_for_write(table, df, row_counts), table.storage.root
    )
    return list(row_counts)


def _write_preserving_files(
    table: VersionedTable, df: DataFrame, file_column: str
) -> None:
    folder_columns = [*table.spec.partition_by, VERSION_COLUMN]
    file_number = F.row_number().over(
        Window.partitionBy(*folder_columns).orderBy(file_column)
    )
    files_df = df.select(*folder_columns, file_column).distinct()
    file_counts = table.count_by_folder(files_df)
    file_numbers_df = broadcast_if_small(
        files_df.withColumn("_file_no", file_number), sum(file_counts.values())
    )
    numbered_df = join_null_safe(df, file_numbers_df, files_df.columns, "inner")
    partition_id = F.expr(
        f"shiftrightunsigned(hash({quoted_list(folder_columns)}), 2) + _file_no"
    )
    n_tasks = max([table.spark.sparkContext.defaultParallelism, *file_counts.values()])
    repartitioned_df = numbered_df.repartitionById(n_tasks, partition_id).drop(
        file_column, "_file_no"
    )
    write_files(table.spec, repartitioned_df, table.storage.root)


def relocate(table: VersionedTable, location: str) -> VersionedTable:
    """Set the ``location`` for new versions and return the updated table.

    Existing folders are not moved. The writer lock moves to the new location, so every writer must
    reopen the table afterwards.
    """
    relocated_table = VersionedTable(
        table.spark, replace(table.spec, location=location)
    )
    with table.lock():
        relocated_table.claim_location()
        relocated_table.set_location(location)
    return relocated_table


def move_partitions(
    table: VersionedTable, keys: Collection[PartitionKey] | None = None
) -> list[PartitionFolder]:
    """Copy current folders from custom locations to their default paths under the table root.

    If ``keys`` is given, only those partitions are considered. Rows are copied without a shuffle
    and keep their version. The catalog is updated only after the copy completes, and the old files
    are retained. Returns the moved folders.
    """
    root = table.storage.qualified_root()
    partition_columns = table.spec.partition_by
    with table.lock() as lock:
        rewrite = Rewrite(table, lock, keys)
        target_urls = {
            folder: f"{root}/{folder.path(partition_columns)}"
            for folder in rewrite.current.values()
        }
        folders_to_move = [
            folder for folder, url in target_urls.items() if folder.location != url
        ]
        if folders_to_move:
            rewrite.write(table.read_folders(folders_to_move), folders_to_move)
        for folder in folders_to_move:
            lock.check()
            table.set_location(target_urls[folder], folder)
    return folders_to_move


def export_table(spec: TableSpec, df: DataFrame) -> VersionedTable:
    """Export current rows to a new table in the spec's file format, preserving their versions.

    Values that the format cannot store losslessly are encoded; :func:`read_export` decodes them.
    """
    encoded_df = df.selectExpr(
        *(encode_expr for encode_expr, _ in _conversions(spec, df.schema))
    )
    table = VersionedTable.create(
        df.sparkSession, spec, encoded_df.drop(VERSION_COLUMN).schema
    )
    table.register(_write(table, encoded_df))
    return table


def read_export(table: VersionedTable, schema: StructType) -> DataFrame:
    """Read a table written by :func:`export_table` and decode it to its original ``schema``."""
    return table.read().selectExpr(
        *(decode_expr for _, decode_expr in _conversions(table.spec, schema))
    )


def _conversions(spec: TableSpec, schema: StructType) -> Iterable[tuple[str, str]]:
    for field in schema:
        name = quoted(field.name)
        if field.name in spec.partition_by:
            yield name, name
        else:
            encode_expr, decode_expr = storage_conversion_exprs(
                spec.file_format, name, field.dataType
            )
            yield f"{encode_expr} AS {name}", f"{decode_expr} AS {name}"
