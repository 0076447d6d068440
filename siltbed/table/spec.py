"""Versioned table configuration."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

VERSION_COLUMN = "partition_version"
SECONDS_PER_DAY = 86_400


def record_key(identity: Sequence[str], partition_by: Sequence[str]) -> list[str]:
    """Return the columns that uniquely identify a record across all partitions."""
    return list(dict.fromkeys([*identity, *partition_by]))


@dataclass(frozen=True)
class TableSpec:
    """The location, keys and file layout of a versioned table.

    Attributes:
        name: ``database.table`` in the session's catalog.
        location: The root folder containing ``key=value/.../partition_version=N``.
        identity: The columns that identify a record within its partition.
        partition_by: The partition columns, excluding the version column.
        sort_by: The sort columns within each file. Defaults to ``identity`` if empty.
        file_format: ``parquet``, ``orc``, ``json``, ``csv`` or another Spark file format.
        rows_per_file: The target row count of a full file, and roughly the maximum per write task.
        max_files: The maximum number of files per folder. This also caps write parallelism per
            partition, so leave it unset if partitions can grow large.
        copy_stored_rows: Whether inserts copy a partition's existing rows without a shuffle and
            shuffle only the new rows. Useful for small batches into large partitions. Every merge
            adds files, so this is incompatible with ``max_files`` and requires compaction.
        deadline_seconds: The maximum time a writer may hold the table lock. After that, the writer
            fails before making further changes and other writers can acquire the lock.
    """

    name: str
    location: str
    identity: Sequence[str]
    partition_by: Sequence[str]
    sort_by: Sequence[str] = ()
    file_format: str = "parquet"
    rows_per_file: int = 500_000
    max_files: int | None = None
    copy_stored_rows: bool = False
    deadline_seconds: float = SECONDS_PER_DAY

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+\.\w+", self.name, re.ASCII):
            raise ValueError(f"table name {self.name!r} is not database.table")
        if not self.identity:
            raise ValueError(f"{self.name} needs at least one identity column")
        if not self.partition_by or VERSION_COLUMN in self.partition_by:
            raise ValueError(
                f"{self.name} needs partition columns other than {VERSION_COLUMN}"
            )
        if self.rows_per_file < 1 or (
            self.max_files is not None and self.max_files < 1
        ):
            raise ValueError(
                f"{self.name}: rows_per_file and max_files must be at least 1"
            )
        if self.copy_stored_rows and self.max_files is not None:
            raise ValueError(f"{self.name}: copy_stored_rows cannot keep to max_files")
        if self.deadline_seconds <= 0:
            raise ValueError(f"{self.name}: deadline_seconds must be positive")

    @property
    def record_key(self) -> list[str]:
        return record_key(self.identity, self.partition_by)

    def files_for(self, n_rows: int, fill_factor: float = 1) -> int:
        """Return the file count for ``n_rows`` at ``fill_factor``, capped at ``max_files``."""
        n_files = max(1, math.ceil(n_rows / (self.rows_per_file * fill_factor)))
        return min(n_files, self.max_files or n_files)
