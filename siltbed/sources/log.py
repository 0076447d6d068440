"""Message logs: sources with topic partitions that can be read by offset range."""

from collections.abc import Iterable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from siltbed.metadata import collect_metadata
from siltbed.plans.ranges import PARTITION, POSITION_COLUMNS, OffsetRange, select_ranges


class UnknownTopicError(LookupError):
    """The topic or partition does not exist on the broker."""


class MessageLog(Protocol):
    def extents(self, topic: str) -> list[OffsetRange]:
        """Return each partition's available offset range, or raise :class:`UnknownTopicError`."""

    def read(self, ranges: Sequence[OffsetRange]) -> DataFrame:
        """Read exactly the messages in the given offset ranges."""


def repartition_for_decoding(messages: DataFrame) -> DataFrame:
    """Repartition messages across all cores if there are fewer input files than cores.

    Decoding is far more expensive than this shuffle. Logs with enough files are left unchanged.
    """
    n_cores = messages.sparkSession.sparkContext.defaultParallelism
    if 0 < len(messages.inputFiles()) < n_cores:
        return messages.repartition(n_cores, *POSITION_COLUMNS)
    return messages


class TableLog:
    """A message log backed by a table with ``topic``, ``log_partition`` and ``log_offset``.

    ``partitions`` lists the broker's partitions, including empty ones. If omitted, the known topics
    are those with messages plus those in ``topics``. A topic's offset ranges are computed from
    these three columns of its messages and then cached, so create a new ``TableLog`` to pick up
    newer messages. Requesting all topics computes their ranges in a single pass.
    """

    def __init__(
        self,
        messages: DataFrame,
        partitions: DataFrame | None = None,
        topics: Sequence[str] = (),
    ) -> None:
        self.messages = messages
        self._partitions = partitions
        self._named_topics = topics
        self._measured: dict[str | None, list[Row]] = {}

    def topics(self) -> list[str]:
        return sorted(
            {*self._named_topics, *(row.topic for row in self.measure() if row.listed)}
        )

    def extents(self, topic: str) -> list[OffsetRange]:
        rows = self.measure(topic)
        if topic not in self._named_topics and not any(row.listed for row in rows):
            raise UnknownTopicError(f"no such topic: {topic}")
        return _as_extents(rows)

    def all_extents(self, listed_only: bool = False) -> list[OffsetRange]:
        """Return the offset ranges of all partitions, or only of those listed by the broker."""
        return _as_extents(
            row for row in self.measure() if row.listed or not listed_only
        )

    def read(self, ranges: Sequence[OffsetRange]) -> DataFrame:
        return select_ranges(self.messages, ranges)

    def measure(self, topic: str | None = None) -> list[Row]:
        """Return per-partition offset bounds for one topic or all topics, cached on first use."""
        if topic not in self._measured:
            if None in self._measured:
                return [row for row in self._measured[None] if row.topic == topic]
            bounds = self._ends()
            topic_bounds = (
                bounds if topic is None else bounds.where(F.col("topic") == topic)
            )
            self._measured[topic] = collect_metadata(topic_bounds)
        return self._measured[topic]

    def _ends(self) -> DataFrame:
        has_listing = self._partitions is not None
        offsets = self.messages.selectExpr(
            *PARTITION, "log_offset", f"{not has_listing} AS listed"
        )
        if has_listing:
            offsets = offsets.union(
                self._partitions.selectExpr(*PARTITION, "NULL", "true")
            )
        return offsets.groupBy(*PARTITION).agg(
            F.expr("coalesce(min(log_offset), 0) AS low"),
            F.expr("coalesce(max(log_offset) + 1, 0) AS high"),
            F.expr("bool_or(listed) AS listed"),
        )


def _as_extents(rows: Iterable[Row]) -> list[OffsetRange]:
    return sorted(
        OffsetRange(row.topic, row.log_partition, row.low, row.high) for row in rows
    )
