"""Tests for the Kafka and schema registry clients, using fakes instead of live services.

All host names are placeholders.
"""

import io
import json
from collections import defaultdict
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest

from siltbed import HttpRegistry, OffsetRange
from siltbed.sources.kafka import KafkaBroker
from siltbed.sources.log import UnknownTopicError


class FakeKafkaConsumer:
    """Fake of Kafka's Java consumer for a topic ``t`` with two partitions."""

    def __init__(self, offsets_by_group: dict, properties: dict) -> None:
        assert properties["enable.auto.commit"] == "false"
        committed_offsets = offsets_by_group[properties.get("group.id")]
        partition_infos = [SimpleNamespace(partition=lambda n=n: n) for n in (1, 0)]
        self.partitionsFor = {"t": partition_infos}.get
        self.beginningOffsets = lambda partitions: dict.fromkeys(partitions, 3)
        self.endOffsets = lambda partitions: {tp: 10 + tp[1] for tp in partitions}
        self.committed = lambda partitions: {
            tp: committed_offsets.get(tp) for tp in partitions
        }
        self.commitSync = committed_offsets.update
        self.close = lambda: None


@pytest.fixture
def broker(spark, monkeypatch) -> KafkaBroker:
    offsets_by_group = defaultdict(dict)
    fake_classes = {
        "common.TopicPartition": lambda topic, partition: (topic, partition),
        "clients.consumer.OffsetAndMetadata": lambda offset: SimpleNamespace(
            offset=lambda: offset
        ),
        "clients.consumer.KafkaConsumer": lambda properties: FakeKafkaConsumer(
            offsets_by_group, properties
        ),
    }
    broker = KafkaBroker(spark, "broker.invalid:9092", {"security.protocol": "SSL"})
    monkeypatch.setattr(broker, "_client_class", fake_classes.get)
    return broker


def test_offset_ranges_are_fetched_from_broker(broker):
    assert broker.extents("t") == [
        OffsetRange("t", 0, 3, 10),
        OffsetRange("t", 1, 3, 11),
    ]
    with pytest.raises(UnknownTopicError):
        broker.extents("absent")


def test_offsets_are_committed_per_consumer_group(broker):
    broker.commit("loader", "t", {1: 7})
    assert broker.positions("loader", "t") == {1: 7}
    assert broker.positions("mirror", "t") == {}


def test_source_options_are_built_from_offset_ranges(broker):
    assert broker.source_options(broker.extents("t")) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "SSL",
        "assign": '{"t": [0, 1]}',
        "startingOffsets": '{"t": {"0": 3, "1": 3}}',
        "maxRecordsPerPartition": "500000",
    }


def test_registry_caches_schemas_and_raises_on_outage(spark):
    requested_ids = []

    def fake_urlopen(request, timeout):
        schema_id = int(
            request.full_url.removeprefix("http://registry.invalid/schemas/ids/")
        )
        requested_ids.append(schema_id)
        if schema_id:
            raise HTTPError(
                request.full_url, {1: 404, 2: 503}[schema_id], "", None, None
            )
        return io.StringIO(json.dumps({"schema": '"long"'}))

    registry = HttpRegistry("http://registry.invalid/", open_url=fake_urlopen)
    for _ in range(2):
        assert list(registry.schemas_for(spark.range(2).toDF("schema_id"))) == [0]
    assert requested_ids == [0, 1, 1]
    with pytest.raises(HTTPError):
        registry.schemas_for(spark.range(3).toDF("schema_id"))


def test_registry_tolerates_many_unknown_schema_ids(spark):
    def raise_not_found(request, timeout):
        raise HTTPError(request.full_url, 404, "", None, None)

    registry = HttpRegistry("http://registry.invalid/", open_url=raise_not_found)
    assert registry.schemas_for(spark.range(10_001).toDF("schema_id")) == {}
