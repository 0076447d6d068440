"""Materialized summaries of a versioned table, refreshed incrementally by partition."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from siltbed.storage import Workspace
from siltbed.table.folders import PartitionFolder
from siltbed.table.versioned import VersionedTable
from siltbed.table.writer import Rewrite


def refresh_summary(
    summary: VersionedTable,
    source: VersionedTable,
    summarise: Callable[[DataFrame], DataFrame],
) -> list[PartitionFolder]:
    """Recompute the summary for partitions of ``source`` that are new or have changed version.

    ``summary`` has the same partition columns as ``source``, and each partition carries the source
    version it was computed from. Stale partitions are therefore detected from catalog metadata
    alone, and no other partitions are scanned. ``summarise`` must not aggregate across partitions.
    Returns the new folders.
    """
    with summary.lock() as lock:
        rewrite = Rewrite(summary, lock)
        changed_folders = set(source.current().values()) - set(rewrite.current.values())
        if changed_folders:
            with Workspace(source.spark, "summary") as workspace:
                summary_df = workspace.save(
                    summary.align(summarise(source.read_folders(changed_folders)))
                )
                row_counts = summary.count_by_key(summary_df)
                rewrite.put(
                    summary_df,
                    {
                        PartitionFolder(f.key, f.version): row_counts.get(f.key, 0)
                        for f in changed_folders
                    },
                )
        return rewrite.publish()
