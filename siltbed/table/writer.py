"""Write partition version folders in a single Spark job, regardless of how many partitions change."""

import logging
from collections.abc import Collection, Mapping
from functools import cached_property, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltbed.functions.sql import quoted, quoted_list
from siltbed.metadata import broadcast_if_small
from siltbed.operators.joins import join_null_safe
from siltbed.storage import TemporaryFolder, run_in_parallel
from siltbed.table.folders import PartitionFolder, PartitionKey, get_latest_versions
from siltbed.table.formats import format_options, encode_column
from siltbed.table.lock import WriterLock
from siltbed.table.spec import VERSION_COLUMN, TableSpec
from siltbed.table.versioned import VersionedTable

_LOG = logging.getLogger(__name__)

# Approximate overhead of opening and committing a file, as an equivalent number of rows written.
_FILE_COST_IN_ROWS = 2_000
# Minimum file size, as a fraction of a full file, when splitting files to use idle cores.
_MIN_FILL_RATIO = 0.05

_UNSTABLE_INPUT_MESSAGE = (
    "the rows to write are not those that were counted; store them first"
)


class Rewrite:
    """A single table update under the writer ``lock``: write new versions, then publish them.

    The catalog is read once, on initialization. If ``keys`` is given, only those partitions are
    looked up and may be written.
    """

    def __init__(
        self,
        table: VersionedTable,
        lock: WriterLock,
        keys: Collection[PartitionKey] | None = None,
    ) -> None:
        self._table = table
        self._lock = lock
        self._keys = keys
        self._registered = table.registered(keys)
        self.current = get_latest_versions(self._registered)
        self.written: list[PartitionFolder] = []

    @cached_property
    def stored(self) -> DataFrame:
        """The existing rows in the current partition versions."""
        return self._table.read_folders(self.current.values())

    def stored_in(self, keys: Collection[PartitionKey]) -> DataFrame:
        folders = [self.current[key] for key in keys if key in self.current]
        reads_all_partitions = len(folders) == len(self.current)
        return (
            self.stored if reads_all_partitions else self._table.read_folders(folders)
        )

    def replace(
        self,
        df: DataFrame,
        row_counts: Mapping[PartitionKey, int],
        full_files: bool = False,
    ) -> None:
        """Write ``df`` as the full contents of the next version of the partitions in ``row_counts``.

        ``row_counts`` holds the estimated row count per partition. A partition may end up empty.
        """
        self.put(
            df, {self._next_folder(key): n for key, n in row_counts.items()}, full_files
        )

    def put(
        self,
        df: DataFrame,
        row_counts: Mapping[PartitionFolder, int],
        full_files: bool = False,
    ) -> None:
        """Like :meth:`replace`, but write to explicit versions, which must not be registered yet."""
        if conflicts := row_counts.keys() & self._registered:
            raise FileExistsError(
                f"{self._table.spec.name} has registered {conflicts.pop()} already"
            )
        if row_counts:
            self.write(
                repartition_for_write(
                    self._table, df.drop(VERSION_COLUMN), row_counts, full_files
                ),
                row_counts,
            )

    def extend(
        self, df: DataFrame, row_counts: Mapping[PartitionKey, tuple[int, int]]
    ) -> None:
        """Append ``df`` to the partitions in ``row_counts``, which holds (existing, added) counts."""
        if not row_counts:
            return
        existing_df = self.stored_in(row_counts)
        df = df.select(*map(quoted, existing_df.drop(VERSION_COLUMN).columns))
        if self._table.spec.copy_stored_rows:
            added_counts = {
                self._next_folder(key): n_added
                for key, (_, n_added) in row_counts.items()
            }
            copied_df = existing_df.withColumn(
                VERSION_COLUMN, F.col(VERSION_COLUMN) + 1
            )
            self.write(
                repartition_for_write(self._table, df, added_counts).unionByName(
                    copied_df
                ),
                added_counts,
            )
        else:
            total_counts = {key: sum(counts) for key, counts in row_counts.items()}
            self.replace(existing_df.drop(VERSION_COLUMN).union(df), total_counts)

    def write(self, placed: DataFrame, folders: Collection[PartitionFolder]) -> None:
        """Write ``placed``, which includes the version column, to the default paths of ``folders``.

        Files are written to a staging folder and moved into place only while the lock is held, so
        a job that outlives the lock cannot modify the table. Any output that an interrupted run
        left at the destination is moved aside.
        """
        table, storage = self._table, self._table.storage
        paths = [folder.path(table.spec.partition_by) for folder in folders]
        root = storage.qualified_root()
        if conflicts := {f"{root}/{path}" for path in paths} & {
            f.location for f in self._registered
        }:
            raise FileExistsError(
                f"{conflicts.pop()} holds a registered version of {table.spec.name}"
            )

        def move_staged_folder(staging_name: str, path: str) -> None:
            self._lock.check()
            storage.set_aside(path)
            storage.make_folder(f"{staging_name}/{path}")
            storage.move(f"{staging_name}/{path}", path)

        self._lock.check()
        with TemporaryFolder(table.spark, storage.root, "_draft") as staging_folder:
            with self._lock.cancelling_late_jobs():
                write_files(table.spec, placed, staging_folder.root)
            run_in_parallel(partial(move_staged_folder, staging_folder.name), paths)
        self.written += folders

    def publish(self) -> list[PartitionFolder]:
        """Register the written folders so that readers see them, and return those folders."""
        self._lock.check()
        self._table.register(self.written)
        active_versions = self.current | {folder.key: folder for folder in self.written}
        try:
            self._table.unregister(
                set(self._registered) - set(active_versions.values())
            )
        except AnalysisException:
            # Readers ignore older versions, and the next update to the partition retries the cleanup.
            _LOG.warning(
                "old versions of %s stay registered",
                self._table.spec.name,
                exc_info=True,
            )
        _LOG.info(
            "%s: switched %d partitions", self._table.spec.name, len(self.written)
        )
        return self.written

    def _next_folder(self, key: PartitionKey) -> PartitionFolder:
        if self._keys is not None and key not in self._keys:
            raise RuntimeError(_UNSTABLE_INPUT_MESSAGE)
        return PartitionFolder(
            key, self.current[key].version + 1 if key in self.current else 1
        )


def assign_write_tasks(
    row_counts: Mapping[PartitionFolder, int],
    spec: TableSpec,
    n_cores: int,
    full_files: bool = False,
) -> dict[PartitionFolder, range]:
    """Return the range of task IDs that write each folder, one file per task.

    Large folders are split across several tasks, while small folders share a task. Unless
    ``full_files`` is set, file size is reduced where that increases parallelism.
    """
    total_cost = sum(row_counts.values()) + _FILE_COST_IN_ROWS * len(row_counts)
    cost_per_task = min(total_cost / (2 * n_cores), spec.rows_per_file)
    fill_ratio = (
        1 if full_files else max(cost_per_task / spec.rows_per_file, _MIN_FILL_RATIO)
    )
    task_ranges, task_offset = {}, 0.0
    for folder in sorted(row_counts, key=row_counts.get, reverse=True):
        n_files = spec.files_for(row_counts[folder], fill_ratio)
        task_ranges[folder] = range(int(task_offset), int(task_offset) + n_files)
        task_offset += (
            n_files
            if n_files > 1
            else min(1, (row_counts[folder] + _FILE_COST_IN_ROWS) / cost_per_task)
        )
    return task_ranges


def repartition_for_write(
    table: VersionedTable,
    df: DataFrame,
    row_counts: Mapping[PartitionFolder, int],
    full_files: bool = False,
) -> DataFrame:
    """Repartition ``df`` by assigned write task and add each row's target partition version."""
    spec = table.spec
    task_ranges = assign_write_tasks(
        row_counts, spec, table.spark.sparkContext.defaultParallelism, full_files
    )
    assignments_df = table.folder_frame(
        task_ranges,
        _first_task={
            folder: task_ids.start for folder, task_ids in task_ranges.items()
        },
        _n_tasks={folder: len(task_ids) for folder, task_ids in task_ranges.items()},
    )
    join_keys = [
        name for name in (*spec.partition_by, VERSION_COLUMN) if name in df.columns
    ]
    # Salt with the input partition ID, which spreads duplicate keys and is stable across retries.
    hash_expr = f"xxhash64({quoted_list(spec.identity)}, spark_partition_id())"
    task_expr = f"coalesce(INT(_first_task + pmod({hash_expr}, _n_tasks)), raise_error('{_UNSTABLE_INPUT_MESSAGE}'))"
    return (
        join_null_safe(
            df, broadcast_if_small(assignments_df, len(task_ranges)), join_keys, "left"
        )
        .selectExpr(
            *map(quoted, table.schema().names), VERSION_COLUMN, f"{task_expr} AS _task"
        )
        .repartitionById(
            max((task_ids.stop for task_ids in task_ranges.values()), default=1),
            "_task",
        )
        .drop("_task")
    )


def write_files(spec: TableSpec, placed: DataFrame, root: str) -> None:
    """Write ``placed`` so that each task produces one sorted file per folder it has rows for."""
    partition_columns = [*spec.partition_by, VERSION_COLUMN]
    select_exprs = (
        f"{quoted(f.name) if f.name in partition_columns else encode_column(spec.file_format, f)} "
        f"AS {quoted(f.name)}"
        for f in placed.schema
    )
    (
        placed.sortWithinPartitions(
            *map(quoted, [*partition_columns, *(spec.sort_by or spec.identity)])
        )
        .selectExpr(*select_exprs)
        .write.format(spec.file_format)
        .options(**format_options(spec.file_format))
        .partitionBy(*partition_columns)
        .mode("append")
        .save(root)
    )
