"""Insert, upsert and delete operations for versioned tables.

A merge reads its batch once, deduplicates it and materializes the result. It then rewrites only
the partitions that actually change. Merges are therefore idempotent, which makes it safe to replay
messages after a crash.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltbed.functions.compare import fingerprint
from siltbed.functions.sql import quoted
from siltbed.metadata import broadcast_if_small
from siltbed.operators.dedup import keep_first, keep_last
from siltbed.operators.joins import (
    absent_from,
    can_broadcast,
    join_null_safe,
    prefilter_by_keys,
)
from siltbed.plans.inserts import plan_inserts
from siltbed.storage import Workspace
from siltbed.table.folders import PartitionFolder
from siltbed.table.lock import WriterLock
from siltbed.table.spec import VERSION_COLUMN
from siltbed.table.versioned import VersionedTable
from siltbed.table.writer import Rewrite

# A batch is small if its target partitions hold at least this many rows per batch row.
SMALL_BATCH_RATIO = 8


def insert_new(
    table: VersionedTable,
    batch: DataFrame,
    order_by: Sequence[str] = (),
    per_partition: bool = False,
) -> list[PartitionFolder]:
    """Insert records whose identity is not yet in their partition; existing rows are unchanged.

    The batch is first deduplicated by identity, keeping the first row ordered by ``order_by`` and
    then by the partition columns. Deduplication spans the whole batch, or each partition
    separately if ``per_partition`` is set. Returns the folders written.
    """
    with table.lock() as lock:
        return _write_new(table, lock, batch, order_by, per_partition).publish()


def stage_new(
    table: VersionedTable,
    batch: DataFrame,
    order_by: Sequence[str] = (),
    per_partition: bool = False,
) -> list[PartitionFolder]:
    """Run the write phase of :func:`insert_new` without publishing the folders to readers."""
    with table.lock() as lock:
        return _write_new(table, lock, batch, order_by, per_partition).written


def _write_new(
    table: VersionedTable,
    lock: WriterLock,
    batch: DataFrame,
    order_by: Sequence[str],
    per_partition: bool,
) -> Rewrite:
    spec = table.spec
    dedup_key = spec.record_key if per_partition else spec.identity
    deduped_df = keep_first(
        table.align(batch, keep=order_by), dedup_key, [*order_by, *spec.partition_by]
    )
    with Workspace(table.spark, "merge") as workspace:
        merge = _Merge(table, lock, workspace.save(deduped_df))
        inserts_df, insert_counts = merge.records, merge.n_sent
        if merge.n_stored:
            inserts_df = workspace.save(
                absent_from(merge.records, merge.candidates, spec.record_key)
            )
            insert_counts = table.count_by_key(inserts_df)
        merge.rewrite.extend(
            inserts_df,
            {key: (merge.n_stored[key], n) for key, n in insert_counts.items()},
        )
    return merge.rewrite


def upsert(
    table: VersionedTable,
    batch: DataFrame,
    order_by: Sequence[str] = (),
    delete_flag: str | None = None,
) -> list[PartitionFolder]:
    """Upsert the latest row by ``order_by`` for each record within its partition.

    If the boolean column ``delete_flag`` is true, the matching rows are deleted instead. Values
    are compared only in partitions with no inserts, since the others must be rewritten anyway.
    Returns the folders written.
    """
    spec = table.spec
    order_columns = [*order_by, "_delete"]
    delete_expr = f"{quoted(delete_flag)} <=> true" if delete_flag else "false"
    aligned_df = table.align(
        batch.selectExpr("*", f"{delete_expr} AS _delete"), keep=order_columns
    )

    with table.lock() as lock, Workspace(table.spark, "merge") as workspace:
        merge = _Merge(
            table,
            lock,
            workspace.save(keep_last(aligned_df, spec.record_key, order_columns)),
        )
        upserts_df = merge.records.where("NOT _delete")
        plan_df = plan_inserts(
            upserts_df, merge.candidates, spec.identity, spec.partition_by
        )
        insert_stats = table.by_key(plan_df.where("n_fresh > 0"))
        row_counts = {
            key: merge.n_stored[key] + row.n_fresh for key, row in insert_stats.items()
        }
        if partitions_to_compare := merge.n_stored.keys() - row_counts.keys():
            existing_df = merge.narrowed(merge.rewrite.stored_in(partitions_to_compare))
            changes_df = _filter_effective_changes(
                table, table.rows_in(merge.records, partitions_to_compare), existing_df
            )
            row_counts |= {
                key: merge.n_stored[key] for key in table.count_by_key(changes_df)
            }

        batch_keys_df = broadcast_if_small(
            merge.records.select(*map(quoted, spec.record_key)), merge.n_sent.total()
        )
        retained_df = merge.rewrite.stored_in(row_counts).drop(VERSION_COLUMN)
        retained_df = join_null_safe(
            retained_df, batch_keys_df, spec.record_key, "left_anti"
        )
        incoming_df = table.rows_in(upserts_df, row_counts).select(
            *map(quoted, retained_df.columns)
        )
        merge.rewrite.replace(retained_df.union(incoming_df), row_counts)
        return merge.rewrite.publish()


def delete_matching(table: VersionedTable, keys: DataFrame) -> list[PartitionFolder]:
    """Delete rows in any partition that match a row of ``keys`` on all of its columns.

    Null keys never match. A partition whose rows are all deleted gets an empty version so that it
    never falls back to an older one. Returns the folders written.
    """
    with table.lock() as lock, Workspace(table.spark, "merge") as workspace:
        rewrite = Rewrite(table, lock)
        delete_keys_df = workspace.save(keys.distinct()).selectExpr(
            "*", "true AS _doomed"
        )
        flagged_df = rewrite.stored.join(delete_keys_df, keys.columns, "left")
        row_counts = table.count_by_key(flagged_df, having="bool_or(_doomed)")
        rewrite.replace(
            rewrite.stored_in(row_counts).join(
                delete_keys_df, keys.columns, "left_anti"
            ),
            row_counts,
        )
        return rewrite.publish()


class _Merge:
    """A materialized batch and its target partitions, with per-partition row counts for both.

    ``candidates`` holds the existing rows that may match a record key in the batch.
    """

    def __init__(
        self, table: VersionedTable, lock: WriterLock, records: DataFrame
    ) -> None:
        self._spec = table.spec
        self.records = records
        self.n_sent = Counter(table.count_by_key(records))
        self.rewrite = Rewrite(table, lock, self.n_sent)
        existing_df = self.rewrite.stored
        self.n_stored = Counter(
            table.count_by_key(existing_df) if self.rewrite.current else {}
        )
        self.candidates = self.narrowed(existing_df)

    def narrowed(self, existing_df: DataFrame) -> DataFrame:
        """Prefilter the scan by batch keys if the batch is small, to avoid a large shuffle."""
        n_batch_rows = self.n_sent.total()
        prefilter_threshold = max(
            self._spec.rows_per_file, SMALL_BATCH_RATIO * n_batch_rows
        )
        if can_broadcast(n_batch_rows) and self.n_stored.total() >= prefilter_threshold:
            return prefilter_by_keys(
                existing_df, self.records, self._spec.record_key, n_batch_rows
            )
        return existing_df


def _filter_effective_changes(
    table: VersionedTable, latest_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Drop no-ops: deletes with no match, and upserts identical to their only matching row."""
    join_keys = table.spec.record_key
    schema = table.schema()
    fingerprint_expr = fingerprint(schema, schema.names)
    fingerprints_df = (
        existing_df.selectExpr(*map(quoted, join_keys), f"{fingerprint_expr} AS _held")
        .groupBy(*join_keys)
        .agg(F.expr("count(*) AS _n_held"), F.expr("min(_held) AS _held"))
    )
    return join_null_safe(latest_df, fingerprints_df, join_keys, "left").where(
        f"IF(_delete, _n_held > 0, NOT (_n_held <=> 1 AND _held <=> {fingerprint_expr}))"
    )
