"""Committed consumer offsets, which determine where each consumer group's next run starts."""

import json
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from typing import Protocol
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltbed.metadata import collect_metadata
from siltbed.plans.ranges import PARTITION, OffsetRange
from siltbed.plans.topics import TopicSpec
from siltbed.storage import Storage

COMMIT_SCHEMA = """commit_id BIGINT, consumer_group STRING, topic STRING, log_partition INT,
    next_offset BIGINT, committed_at TIMESTAMP"""


class OffsetStore(Protocol):
    def positions(self, consumer_group: str, topic: str) -> dict[int, int]:
        """Return the next offset to read for each partition that has a commit."""

    def commit(
        self, consumer_group: str, topic: str, offsets: Mapping[int, int]
    ) -> None:
        """Commit partition offsets atomically and durably. Offsets may advance or rewind."""


def get_latest_positions(commits: DataFrame) -> DataFrame:
    """Return the last committed offset per consumer group and partition, which may be a rewind."""
    return commits.groupBy("consumer_group", *PARTITION).agg(
        F.expr("max_by(next_offset, commit_id) AS next_offset")
    )


def commit_ranges(
    store: OffsetStore, specs: Iterable[TopicSpec], ranges: Sequence[OffsetRange]
) -> None:
    """Commit the ranges' end offsets for each spec's consumer group and topic."""
    for spec in specs:
        end_offsets = {
            r.log_partition: r.until_offset for r in ranges if r.topic == spec.topic
        }
        store.commit(spec.consumer_group, spec.topic, end_offsets)


class FileOffsetStore:
    """Stores commits as numbered JSON files, in one folder per consumer group and topic.

    Each file contains the offsets of all partitions, so a run reads only the latest file regardless
    of history length. The store is append-only.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._storage = Storage(spark, location)
        self._storage.make_folder()

    def positions(self, consumer_group: str, topic: str) -> dict[int, int]:
        commit_id = self._newest_id(consumer_group, topic)
        if not commit_id:
            return {}
        lines = self._storage.read_text(
            _file_name(consumer_group, topic, commit_id)
        ).splitlines()
        return {
            entry["log_partition"]: entry["next_offset"]
            for entry in map(json.loads, lines)
        }

    def commit(
        self, consumer_group: str, topic: str, offsets: Mapping[int, int]
    ) -> None:
        commit_id = self._newest_id(consumer_group, topic) + 1
        current_offsets = self.positions(consumer_group, topic)
        merged_offsets = {**current_offsets, **offsets}
        if merged_offsets == current_offsets:
            return
        commit_metadata = {
            "commit_id": commit_id,
            "consumer_group": consumer_group,
            "topic": topic,
            "committed_at": datetime.now(UTC).isoformat(),
        }
        lines = (
            json.dumps(
                {**commit_metadata, "log_partition": partition, "next_offset": offset}
            )
            for partition, offset in sorted(merged_offsets.items())
        )
        self._storage.write_text(
            _file_name(consumer_group, topic, commit_id), "\n".join(lines)
        )

    def adopt(self, commits: DataFrame) -> None:
        """Import the latest offsets from an external commit history."""
        latest_offsets = defaultdict(dict)
        for row in collect_metadata(get_latest_positions(commits)):
            latest_offsets[row.consumer_group, row.topic][
                row.log_partition
            ] = row.next_offset
        for (consumer_group, topic), offsets in latest_offsets.items():
            self.commit(consumer_group, topic, offsets)

    def history(self) -> DataFrame:
        """Return all commits. ``commit_id`` increases within each consumer group and topic."""
        reader = self._storage.spark.read.schema(COMMIT_SCHEMA)
        return reader.json(self._storage.root, recursiveFileLookup=True)

    def _newest_id(self, consumer_group: str, topic: str) -> int:
        """Find the latest ID by exponential search. IDs are contiguous, so no listing is needed."""
        latest_id, step = 0, 1
        while step:
            if self._storage.exists(
                _file_name(consumer_group, topic, latest_id + step)
            ):
                latest_id, step = latest_id + step, step * 2
            else:
                step //= 2
        return latest_id


def _file_name(consumer_group: str, topic: str, commit_id: int) -> str:
    folder = f"consumer-{quote(consumer_group, safe='')}/topic-{quote(topic, safe='')}"
    return f"{folder}/{commit_id:012d}.json"
