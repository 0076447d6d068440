"""Versioned table maintenance: compaction, deduplication, rollback and vacuum."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltbed.functions.sql import quoted_list
from siltbed.operators.dedup import keep_first
from siltbed.storage import TemporaryFolder
from siltbed.table.folders import PartitionFolder, PartitionKey, get_latest_versions
from siltbed.table.versioned import VersionedTable
from siltbed.table.writer import Rewrite


def compact(table: VersionedTable) -> list[PartitionFolder]:
    """Rewrite partitions that exceed ``max_files`` or have at least twice the target file count."""
    spec = table.spec

    def needs_compaction(n_files: int, n_rows: int) -> bool:
        return n_files > (spec.max_files or n_files) or n_files >= 2 * spec.files_for(
            n_rows
        )

    with table.lock() as lock:
        rewrite = Rewrite(table, lock)
        stats_df = (
            _with_file_name(rewrite.stored)
            .groupBy(*spec.partition_by, "_file")
            .count()
            .groupBy(*spec.partition_by)
            .agg(F.expr("count(*) AS n_files"), F.expr("sum(count) AS n_rows"))
        )
        stats = table.by_key(stats_df)
        row_counts = {
            key: row.n_rows
            for key, row in stats.items()
            if needs_compaction(row.n_files, row.n_rows)
        }
        rewrite.replace(rewrite.stored_in(row_counts), row_counts, full_files=True)
        return rewrite.publish()


def count_files(table: VersionedTable) -> dict[PartitionFolder, int]:
    """Return the number of data files in each non-empty current partition folder."""
    return table.count_by_folder(_with_file_name(table.read()), "count(DISTINCT _file)")


def purge_repeats(table: VersionedTable) -> list[PartitionFolder]:
    """Rewrite partitions with duplicate record keys, keeping one arbitrary row per key."""

    with table.lock() as lock:
        rewrite = Rewrite(table, lock)
        distinct_count_expr = (
            f"count(DISTINCT struct({quoted_list(table.spec.identity)}))"
        )
        row_counts = table.count_by_key(
            rewrite.stored, having=f"count(*) > {distinct_count_expr}"
        )
        rewrite.replace(
            keep_first(rewrite.stored_in(row_counts), table.spec.record_key), row_counts
        )
        return rewrite.publish()


def roll_back(
    table: VersionedTable, keys: Collection[PartitionKey] | None = None
) -> list[PartitionFolder]:
    """Roll back all partitions, or those in ``keys``, to their previous non-empty version.

    This is a metadata-only operation. Returns the folders that became current.
    """
    with table.lock() as lock:
        targets = _rollback_targets(table, table.stored_folders())
        if keys is not None:
            targets = {key: targets[key] for key in keys if key in targets}
        lock.check()
        table.register(targets.values())
        # Unregister the current version last so that readers never see an intermediate version.
        to_unregister = {f for f in table.registered() if targets.get(f.key, f) != f}
        latest_folders = set(get_latest_versions(to_unregister).values())
        table.unregister(to_unregister - latest_folders)
        table.unregister(latest_folders)
    return list(targets.values())


def obsolete_folders(table: VersionedTable) -> set[PartitionFolder]:
    """Return the non-empty folders that are neither current nor rollback targets."""
    stored_folders = table.stored_folders()
    current_folders = table.current().values()
    active_locations = {folder.location for folder in current_folders}
    candidates = stored_folders - {
        *current_folders,
        *_rollback_targets(table, stored_folders).values(),
    }
    return {folder for folder in candidates if folder.location not in active_locations}


def vacuum(table: VersionedTable, temp_folder: TemporaryFolder) -> set[PartitionFolder]:
    """Delete the obsolete folders of a table that this run created inside ``temp_folder``.

    Other tables are rejected because this library only deletes data written by the current run.
    For those, pass the result of :func:`obsolete_folders` to an external retention process.
    """
    if not temp_folder.holds(table.storage.root):
        raise PermissionError(f"{table.spec.name} was not created by this run")
    with table.lock() as lock:
        Rewrite(table, lock).publish()
        obsolete = obsolete_folders(table)
        root = table.storage.qualified_root()
        for folder in obsolete:
            lock.check()
            temp_folder.remove(
                table.storage.url(folder.location.removeprefix(f"{root}/"))
            )
    return obsolete


def _with_file_name(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "input_file_name() AS _file")


def _rollback_targets(
    table: VersionedTable, folders: Collection[PartitionFolder]
) -> dict[PartitionKey, PartitionFolder]:
    current = table.current()
    return get_latest_versions(
        f for f in folders if f.key in current and f.version < current[f.key].version
    )
