"""Changelog-backed tables that a stream updates incrementally with each batch's changes."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from siltbed.operators.dedup import keep_last
from siltbed.sinks.batches import BatchFolder

BATCH_ID_COLUMN = "change_batch"


def force_state_update(batch: DataFrame) -> None:
    """Evaluate a replayed batch whose output is already written, so that Spark saves its state."""
    batch.write.format("noop").mode("append").save()


class Changelog:
    """Stores one folder of changes per batch, which ``compact`` reduces to the current rows.

    A compacted snapshot is written every ``snapshot_every`` batches to bound the data scanned per
    read. If ``shard`` is given, each folder is partitioned by its value. Use a new ``location``
    with every new checkpoint location.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        compact: Callable[[DataFrame], DataFrame],
        snapshot_every: int,
        shard: Column | None = None,
    ) -> None:
        self._shard = shard
        self._schema = schema
        self._settle = compact
        self._snapshot_every = snapshot_every
        self._changes = BatchFolder(spark, f"{location}/changes")
        self._snapshots = BatchFolder(spark, f"{location}/snapshots")

    def has(self, batch_id: int) -> bool:
        return self._changes.has(batch_id)

    def record(self, changes: DataFrame, batch_id: int) -> None:
        """Write a batch's changes, unless they were already written before a restart."""
        if batch_id and batch_id % self._snapshot_every == 0:
            self._snapshots.write(
                self._settle(self.before(batch_id)), batch_id, self._shard
            )
        self._changes.write(changes, batch_id, self._shard)

    def changes(self, batch_id: int) -> DataFrame:
        return self._changes.read(self._schema, [batch_id])

    def before(self, batch_id: int, shards: Collection[int] | None = None) -> DataFrame:
        """Return the uncompacted state before ``batch_id``, optionally limited to ``shards``."""
        start_id = max(
            (n for n in map(int, self._snapshots.names()) if n <= batch_id), default=0
        )
        df = self._changes.read(self._schema, range(start_id, batch_id), shards)
        if start_id:
            df = df.union(self._snapshots.read(self._schema, [start_id], shards))
        return df

    def read(self) -> DataFrame:
        """Return the compacted table as of the latest batch."""
        return self._settle(
            self.before(max(map(int, self._changes.names()), default=-1) + 1)
        )


class KeyedTable:
    """The materialized result of a streaming aggregation, with one row per key.

    Aggregation state stays in Spark's state store, so a batch's cost depends on its changes rather
    than the table size. A row matching the SQL predicate ``delete_condition`` deletes its key.
    """

    def __init__(
        self,
        aggregated_df: DataFrame,
        location: str,
        keys: Sequence[str],
        delete_condition: str = "false",
        snapshot_every: int = 24,
    ) -> None:
        def compact(changes: DataFrame) -> DataFrame:
            latest_df = keep_last(changes, keys, [BATCH_ID_COLUMN])
            return latest_df.where(f"({delete_condition}) IS NOT TRUE").select(
                *changes.columns
            )

        self._aggregate = aggregated_df
        schema = StructType(
            [*aggregated_df.schema, StructField(BATCH_ID_COLUMN, LongType())]
        )
        self._log = Changelog(
            aggregated_df.sparkSession, location, schema, compact, snapshot_every
        )

    def writer(self) -> DataStreamWriter:
        return self._aggregate.writeStream.outputMode("update").foreachBatch(
            self._apply
        )

    def read(self) -> DataFrame:
        """Return the table as of the latest batch."""
        return self._log.read().drop(BATCH_ID_COLUMN)

    def _apply(self, updates: DataFrame, batch_id: int) -> None:
        if self._log.has(batch_id):
            force_state_update(updates)
        else:
            self._log.record(
                updates.selectExpr("*", f"{batch_id}L AS {BATCH_ID_COLUMN}"), batch_id
            )
