"""Incremental ingestion of message logs into versioned tables with PySpark."""

from siltbed.ingestion import Ingestion, RunReport
from siltbed.plans.ranges import OffsetRange
from siltbed.plans.topics import TopicSpec
from siltbed.records.bodies import JsonBodies
from siltbed.records.frames import decode_frames
from siltbed.session import build_session
from siltbed.sinks.batches import BatchFolder
from siltbed.sinks.messages import relational_sink, table_sink
from siltbed.sources.kafka import KafkaBroker
from siltbed.sources.log import TableLog
from siltbed.sources.offsets import FileOffsetStore
from siltbed.sources.registry import HttpRegistry, TableRegistry
from siltbed.table.lock import DeadlineError
from siltbed.table.merge import delete_matching, insert_new, upsert
from siltbed.table.spec import TableSpec
from siltbed.table.versioned import VersionedTable

__all__ = [
    "BatchFolder",
    "DeadlineError",
    "FileOffsetStore",
    "HttpRegistry",
    "Ingestion",
    "JsonBodies",
    "KafkaBroker",
    "OffsetRange",
    "RunReport",
    "TableLog",
    "TableRegistry",
    "TableSpec",
    "TopicSpec",
    "VersionedTable",
    "build_session",
    "decode_frames",
    "delete_matching",
    "insert_new",
    "relational_sink",
    "table_sink",
    "upsert",
]
