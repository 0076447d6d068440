"""Batch ingestion: plan offset ranges, read and decode them, write to the sinks, then commit.

Offsets are committed only after every sink has written the batch. A run that fails before then can
simply be retried, since the insert-only merge makes replaying messages idempotent.
"""

import hashlib
import logging
import time
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from siltbed.metadata import collect_metadata
from siltbed.plans.ranges import POSITION_COLUMNS, OffsetRange
from siltbed.plans.topics import TopicSpec, plan_topics
from siltbed.sinks.batches import BatchFolder
from siltbed.sinks.messages import Sink, table_sink
from siltbed.sources.log import MessageLog, UnknownTopicError
from siltbed.sources.offsets import OffsetStore, commit_ranges
from siltbed.storage import Workspace
from siltbed.table.lock import DeadlineError
from siltbed.table.spec import SECONDS_PER_DAY
from siltbed.table.versioned import VersionedTable

_LOG = logging.getLogger(__name__)

IS_RECORD = "outcome = 'ok'"
IS_UNREADABLE = "outcome NOT IN ('ok', 'tombstone')"

Decoder = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RunReport:
    """Summary of a single ingestion run.

    Attributes:
        ranges: Offset ranges that were read.
        outcomes: Message count per decoding outcome.
        committed: Starting offsets for the next run, by topic and partition.
        backlog: Offset ranges available at planning time that the run did not read.
    """

    ranges: Sequence[OffsetRange]
    outcomes: dict[str, int]
    committed: dict[tuple[str, int], int] = field(default_factory=dict)
    backlog: Sequence[OffsetRange] = ()

    @property
    def capped(self) -> bool:
        return bool(self.backlog)

    @property
    def n_messages(self) -> int:
        return sum(self.outcomes.values())


@dataclass(frozen=True)
class Ingestion:
    """Incrementally ingests messages from a set of topics into sinks.

    Attributes:
        topics: Topics to read. Messages from all topics form a single batch.
        decode: Adds an ``outcome`` and the typed record columns to each message. Any outcome other
            than ``ok`` or ``tombstone`` marks the message as unreadable.
        sinks: Sinks that receive the batch's records, called in order.
        quarantine: Destination for unreadable messages. If unset, they fail the run. A retry that
            reads further than the failed run writes duplicates to the quarantine.
        store_batch: Whether to materialize the decoded batch in shared storage, so that messages
            are fetched and parsed only once however often the sinks scan them. Disabling this is
            faster for a columnar log whose decoding is a plain projection.
        deadline_seconds: Maximum run duration. A run that exceeds it commits no offsets, because
            a later run may already have advanced further.
    """

    spark: SparkSession
    topics: Sequence[TopicSpec]
    log: MessageLog
    offsets: OffsetStore
    decode: Decoder
    sinks: Sequence[Sink]
    quarantine: BatchFolder | None = None
    store_batch: bool = True
    deadline_seconds: float = SECONDS_PER_DAY

    def run_once(self) -> RunReport:
        """Ingest the next batch."""
        extents = self._extents()
        return self.run(self.plan(extents), extents)

    def run(
        self, ranges: Sequence[OffsetRange], extents: Sequence[OffsetRange] = ()
    ) -> RunReport:
        """Ingest and commit ``ranges``, reporting any later offsets in ``extents`` as backlog."""
        start_time = time.monotonic()
        report = self.deliver(ranges)
        if time.monotonic() - start_time > self.deadline_seconds:
            raise DeadlineError(
                f"the run is past its deadline of {self.deadline_seconds:g} s"
            )
        commit_ranges(self.offsets, self.topics, ranges)
        end_offsets = {(r.topic, r.log_partition): r.until_offset for r in ranges}
        remaining = (
            e._replace(from_offset=end_offsets[e.topic, e.log_partition])
            for e in extents
        )
        report = replace(
            report, committed=end_offsets, backlog=[r for r in remaining if r.span > 0]
        )
        _LOG.info("committed %s", report.committed)
        if report.capped:
            _LOG.warning("the run was capped and leaves %s", report.backlog)
        return report

    def drain(self) -> list[RunReport]:
        """Ingest the current backlog in capped runs. Only the first run uses initial offsets."""
        resumed = replace(
            self, topics=[replace(spec, initial_offsets={}) for spec in self.topics]
        )
        extents = self._extents()
        reports = [self.run(self.plan(extents), extents)]
        while reports[-1].capped:
            reports.append(resumed.run(resumed.plan(extents), extents))
        return reports

    def plan(self, extents: Sequence[OffsetRange] | None = None) -> list[OffsetRange]:
        """Plan each partition's next offset range within ``extents`` (by default, the log's)."""
        extents = self._extents() if extents is None else extents
        return plan_topics(self.spark, self.topics, extents, self.offsets.positions)

    def records(self, ranges: Sequence[OffsetRange]) -> DataFrame:
        """Return the successfully decoded records in the given ranges."""
        return self.decode(self.log.read(ranges)).where(IS_RECORD)

    def deliver(self, ranges: Sequence[OffsetRange]) -> RunReport:
        """Write the ranges' messages to the quarantine and the sinks without committing offsets."""
        if not _has_offsets(ranges):
            return RunReport(ranges, {})
        with ExitStack() as stack:
            messages = self.decode(self.log.read(ranges))
            if self.store_batch:
                messages = stack.enter_context(Workspace(self.spark, "batch")).save(
                    messages
                )
            report = RunReport(ranges, _count_outcomes(messages))
            _LOG.info(
                "%d messages in %s: %s", report.n_messages, ranges, report.outcomes
            )
            if report.outcomes.keys() - {"ok", "tombstone"}:
                if self.quarantine is None:
                    raise ValueError(
                        f"unreadable messages and no quarantine: {report.outcomes}"
                    )
                self.quarantine.write(
                    messages.where(IS_UNREADABLE), _compute_batch_id(ranges)
                )
            if "ok" in report.outcomes:
                for sink in self.sinks:
                    sink(messages.where(IS_RECORD))
        return report

    def retry_quarantined(self, table: VersionedTable) -> dict[str, int]:
        """Reprocess quarantined messages, for example after registering a missing schema.

        Records that now decode are merged into ``table``. Other sinks are skipped because only the
        merge is known to be idempotent. Returns the new message count per outcome.
        """
        raw_schema = self.log.read(self._extents()).schema
        with Workspace(self.spark, "batch") as workspace:
            messages = workspace.save(
                self.decode(
                    self.quarantine.read(raw_schema).dropDuplicates(POSITION_COLUMNS)
                )
            )
            table_sink(table)(messages.where(IS_RECORD))
            return _count_outcomes(messages)

    def _extents(self) -> list[OffsetRange]:
        extents = []
        for spec in self.topics:
            topic_extents = self.log.extents(spec.topic)
            if unknown := spec.initial_offsets.keys() - {
                extent.log_partition for extent in topic_extents
            }:
                raise UnknownTopicError(
                    f"{spec.topic} has no partitions {sorted(unknown)}"
                )
            extents += topic_extents
        return extents


def _count_outcomes(messages: DataFrame) -> dict[str, int]:
    return dict(collect_metadata(messages.groupBy("outcome").count()))


def _has_offsets(ranges: Sequence[OffsetRange]) -> bool:
    return any(r.span > 0 for r in ranges)


def _compute_batch_id(ranges: Sequence[OffsetRange]) -> str:
    return hashlib.sha256(repr(sorted(map(tuple, ranges))).encode()).hexdigest()[:32]
