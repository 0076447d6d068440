"""Order-dependent operations on streams whose rows may arrive out of order.

``fold_options`` are additional :class:`Fold` arguments, such as ``n_shards``.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from siltbed.functions.sql import quoted
from siltbed.functions.times import time_bucket
from siltbed.operators.dedup import keep_last
from siltbed.operators.sequences import (
    CHUNK_BITS,
    chunk_id,
    coalesce_intervals,
    distinct_until_changed,
    take_until,
)
from siltbed.storage import Workspace
from siltbed.streaming.changelog import KeyedTable
from siltbed.streaming.fold import (
    SIGN_COLUMN,
    Fold,
    net,
    signed,
    create_signed_changelog,
)


def track_latest_rows(
    stream: DataFrame,
    location: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    delete_condition: str = "false",
) -> KeyedTable:
    """Maintain the latest row per key, ordered by ``order_by``.

    A key is omitted if its latest row matches the SQL predicate ``delete_condition``. That row
    stays in the state as a tombstone, so an older row cannot restore the key.
    """
    return KeyedTable(
        keep_last(stream, keys, order_by), location, keys, delete_condition
    )


def sessionize(
    stream: DataFrame,
    location: str,
    keys: Sequence[str],
    time_col: str,
    max_gap: timedelta,
    **fold_options: int,
) -> Fold:
    """Group each key's rows into sessions with ``first_at``, ``last_at`` and ``n_messages``.

    Consecutive rows in a session are at most ``max_gap`` apart, so rows in one time bucket of that
    length always share a session. Pre-aggregating by bucket leaves just one row per bucket to sort,
    even for a hot key.
    """
    bucket_expr = time_bucket(quoted(time_col), max_gap // timedelta(microseconds=1))

    def pre_aggregate(batch: DataFrame) -> DataFrame:
        return (
            batch.groupBy(*keys, F.expr(f"{bucket_expr} AS _slot"))
            .agg(
                F.min(time_col).alias("first_at"),
                F.max(time_col).alias("last_at"),
                F.count("*").alias("n_messages"),
            )
            .drop("_slot")
        )

    def merge_sessions(sessions: DataFrame) -> DataFrame:
        return coalesce_intervals(
            sessions,
            keys,
            ("first_at", "last_at"),
            F.lit(max_gap),
            n_messages=F.sum("n_messages"),
        )

    return Fold(stream, location, keys, pre_aggregate, merge_sessions, **fold_options)


class ChangeFeed:
    """Tracks each key's first event and every event whose ``value`` differs from the previous one.

    Each batch emits new changes and retracts those invalidated by late events. A late event can
    only fall between runs of consecutive sequence numbers with the same value, so ``stretches``
    stores just the first event and last sequence number of each run.
    """

    def __init__(
        self,
        stream: DataFrame,
        location: str,
        keys: Sequence[str],
        sequence_col: str,
        value: str,
        chunk_bits: int = CHUNK_BITS,
        **fold_options: int,
    ) -> None:
        payload_cols = [
            name for name in stream.columns if name not in (*keys, sequence_col, value)
        ]

        def to_runs(batch: DataFrame) -> DataFrame:
            return batch.distinct().withColumns(
                {
                    "chunk": chunk_id(sequence_col, chunk_bits),
                    "stretch_end": F.col(sequence_col),
                }
            )

        def merge_runs(runs: DataFrame) -> DataFrame:
            agg_exprs = {name: F.min_by(name, sequence_col) for name in payload_cols}
            return coalesce_intervals(
                runs,
                [*keys, "chunk", value],
                (sequence_col, "stretch_end"),
                F.lit(1),
                **agg_exprs,
            )

        self._stream = stream
        self._entity = keys
        self._sequence = sequence_col
        self._value = value
        self.stretches = Fold(
            stream, f"{location}/stretches", keys, to_runs, merge_runs, **fold_options
        )
        self._reports = create_signed_changelog(stream, f"{location}/reports")

    def writer(self) -> DataStreamWriter:
        return self._stream.writeStream.foreachBatch(self._apply)

    def read(self) -> DataFrame:
        """Return the change events as of the latest batch."""
        return self._reports.read().drop(SIGN_COLUMN)

    def changes(self, batch_id: int) -> DataFrame:
        """Return the events that a batch emitted (sign 1) or retracted (sign -1)."""
        return self._reports.changes(batch_id)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        before = self.stretches.apply(batch, batch_id)
        after = net(signed(before, 1).unionByName(self.stretches.changes(batch_id)))
        # Include the sign in the key to detect changes in both the old and new state in one pass.
        combined = signed(before, -1).unionByName(after)
        with Workspace(batch.sparkSession, "changes") as workspace:
            changes = distinct_until_changed(
                combined,
                [*self._entity, SIGN_COLUMN],
                self._sequence,
                self._value,
                workspace,
            )
            self._reports.record(
                net(changes.select(*self._stream.columns, SIGN_COLUMN)), batch_id
            )


def fold_until(
    stream: DataFrame,
    location: str,
    keys: Sequence[str],
    sequence_col: str,
    stop_condition: str,
    **fold_options: int,
) -> Fold:
    """Keep each key's distinct events up to the first one that matches ``stop_condition``.

    The stop event stays in the result to record that the key has terminated. Filter it out to get
    only the preceding events.
    """

    def truncate_at_stop(events: DataFrame) -> DataFrame:
        return take_until(
            events, keys, sequence_col, stop_condition, keep_stop=True
        ).distinct()

    return Fold(
        stream, location, keys, lambda batch: batch, truncate_at_stop, **fold_options
    )
