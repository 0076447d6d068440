"""Kafka-backed message log and consumer offset store.

Requires Spark's ``spark-sql-kafka-0-10`` package, whose Kafka client is also used to look up
partitions and offsets.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaObject, JavaPackage
from pyspark.sql import DataFrame, SparkSession

from siltbed.plans.ranges import OffsetRange
from siltbed.sources.log import UnknownTopicError

_BYTE_ARRAY_DESERIALIZER = "org.apache.kafka.common.serialization.ByteArrayDeserializer"
_MESSAGE_COLUMNS = (
    "topic",
    "partition AS log_partition",
    "offset AS log_offset",
    "timestamp AS appended_at",
    "CAST(key AS STRING) AS msg_key",
    "value AS frame",
)


class KafkaBroker:
    """A ``MessageLog`` and ``OffsetStore`` that commits offsets to Kafka consumer groups.

    Args:
        bootstrap_servers: Comma-separated broker addresses.
        properties: Additional Kafka client properties, such as authentication settings.
        messages_per_task: Maximum messages per task. Larger offset ranges are split so that a
            skewed partition is read in parallel.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        properties: Mapping[str, str] | None = None,
        messages_per_task: int = 500_000,
    ) -> None:
        self._spark = spark
        self._properties = {
            "bootstrap.servers": bootstrap_servers,
            **(properties or {}),
        }
        self._messages_per_task = messages_per_task

    def extents(self, topic: str) -> list[OffsetRange]:
        with self._consumer() as consumer:
            partitions = self._partitions(consumer, topic)
            starts = consumer.beginningOffsets(list(partitions.values()))
            ends = consumer.endOffsets(list(partitions.values()))
            return [
                OffsetRange(topic, n, starts[p], ends[p]) for n, p in partitions.items()
            ]

    def read(self, ranges: Sequence[OffsetRange]) -> DataFrame:
        reader = self._spark.read.format("kafka").options(**self.source_options(ranges))
        ending_offsets = _offsets_json(ranges, "until_offset")
        return reader.load(endingOffsets=ending_offsets).selectExpr(*_MESSAGE_COLUMNS)

    def read_stream(
        self, ranges: Sequence[OffsetRange], max_per_batch: int | None
    ) -> DataFrame:
        """Read an unbounded stream from the ranges' start offsets, or resume from a checkpoint."""
        reader = self._spark.readStream.format("kafka").options(
            **self.source_options(ranges)
        )
        if max_per_batch is not None:
            reader = reader.option("maxOffsetsPerTrigger", max_per_batch)
        return reader.load().selectExpr(*_MESSAGE_COLUMNS)

    def source_options(self, ranges: Sequence[OffsetRange]) -> dict[str, str]:
        """Build the Kafka source options for reading from the ranges' start offsets."""
        assignments = defaultdict(list)
        for r in ranges:
            assignments[r.topic].append(r.log_partition)
        return {
            **{f"kafka.{name}": value for name, value in self._properties.items()},
            "assign": json.dumps(assignments),
            "startingOffsets": _offsets_json(ranges, "from_offset"),
            "maxRecordsPerPartition": str(self._messages_per_task),
        }

    def positions(self, consumer_group: str, topic: str) -> dict[int, int]:
        with self._consumer({"group.id": consumer_group}) as consumer:
            partitions = self._partitions(consumer, topic)
            commits = consumer.committed(set(partitions.values()))
            return {
                n: commits[p].offset()
                for n, p in partitions.items()
                if commits[p] is not None
            }

    def commit(
        self, consumer_group: str, topic: str, offsets: Mapping[int, int]
    ) -> None:
        offset_cls = self._client_class("clients.consumer.OffsetAndMetadata")
        with self._consumer({"group.id": consumer_group}) as consumer:
            partitions = self._partitions(consumer, topic)
            consumer.commitSync(
                {partitions[n]: offset_cls(pos) for n, pos in offsets.items()}
            )

    def _partitions(self, consumer: JavaObject, topic: str) -> dict[int, JavaObject]:
        partition_ids = sorted(
            info.partition() for info in consumer.partitionsFor(topic) or ()
        )
        if not partition_ids:
            raise UnknownTopicError(f"no such topic: {topic}")
        partition_cls = self._client_class("common.TopicPartition")
        return {
            partition_id: partition_cls(topic, partition_id)
            for partition_id in partition_ids
        }

    @contextmanager
    def _consumer(
        self, overrides: Mapping[str, str] | None = None
    ) -> Iterator[JavaObject]:
        """Yield a non-polling consumer with auto-commit and topic auto-creation disabled."""
        consumer = self._client_class("clients.consumer.KafkaConsumer")(
            {
                **self._properties,
                **(overrides or {}),
                "key.deserializer": _BYTE_ARRAY_DESERIALIZER,
                "value.deserializer": _BYTE_ARRAY_DESERIALIZER,
                "enable.auto.commit": "false",
                "allow.auto.create.topics": "false",
            }
        )
        try:
            yield consumer
        finally:
            consumer.close()

    def _client_class(self, name: str):
        java_cls = getattr(self._spark._jvm, f"org.apache.kafka.{name}")
        if isinstance(java_cls, JavaPackage):
            raise RuntimeError("reading Kafka needs the package spark-sql-kafka-0-10")
        return java_cls


def _offsets_json(ranges: Sequence[OffsetRange], offset_field: str) -> str:
    offsets = defaultdict(dict)
    for r in ranges:
        offsets[r.topic][r.log_partition] = getattr(r, offset_field)
    return json.dumps(offsets)
