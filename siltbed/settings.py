"""Configure ingestion runs from a TOML file. See the README for all settings."""

import os
import tomllib
from collections.abc import Mapping
from pathlib import Path
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from siltbed.ingestion import Ingestion
from siltbed.plans.topics import TopicSpec
from siltbed.records.frames import ENVELOPE_COLUMNS, decode_frames
from siltbed.sinks.batches import BatchFolder
from siltbed.sinks.jdbc import JdbcTable
from siltbed.sinks.messages import Sink, relational_sink, table_sink
from siltbed.sources.kafka import KafkaBroker
from siltbed.sources.log import MessageLog, TableLog
from siltbed.sources.offsets import FileOffsetStore, OffsetStore
from siltbed.sources.registry import HttpRegistry, SchemaRegistry, TableRegistry
from siltbed.table.spec import SECONDS_PER_DAY, TableSpec
from siltbed.table.versioned import VersionedTable

_TARGETS = ("table", "relational", "quarantine")
_TABLE_CREATION_KEYS = ("location", "partition_by", "columns")


class Settings:
    """Configuration for one message log, one schema registry and any number of named feeds.

    Each feed maps a topic to its targets.
    """

    def __init__(self, spark: SparkSession, values: Mapping[str, Any]) -> None:
        self._spark = spark
        self._values = values

    @classmethod
    def load(cls, spark: SparkSession, path: str | Path) -> Self:
        return cls(spark, tomllib.loads(Path(path).read_text(encoding="utf-8")))

    def ingestion(self, name: str) -> Ingestion:
        """Build the ingestion run for the named feed."""
        feed = self._feed(name)
        log = self._log(feed["topic"])
        registry = self._registry()
        sinks = []
        if "table" in feed:
            sinks.append(self._table_sink(name))
        if "relational" in feed:
            sinks.append(
                self._relational_sink(feed["consumer_group"], **feed["relational"])
            )
        if not sinks:
            raise ValueError(f"feed {name} needs a table or a relational target")
        quarantine = (
            BatchFolder(self._spark, feed["quarantine"])
            if "quarantine" in feed
            else None
        )
        return Ingestion(
            self._spark,
            topics=[
                _build_topic_spec(
                    **{k: v for k, v in feed.items() if k not in _TARGETS}
                )
            ],
            log=log,
            offsets=self._offsets(log),
            decode=lambda messages: decode_frames(
                messages, registry, self._columns(name)
            ),
            sinks=sinks,
            quarantine=quarantine,
            deadline_seconds=feed.get("table", {}).get(
                "deadline_seconds", SECONDS_PER_DAY
            ),
        )

    def table(self, name: str) -> VersionedTable:
        """Open the existing versioned table for the named feed."""
        settings = self._feed(name)["table"]
        options = {
            key: value
            for key, value in settings.items()
            if key not in _TABLE_CREATION_KEYS
        }
        return VersionedTable.open(self._spark, **options)

    def _feed(self, name: str) -> Mapping[str, Any]:
        feeds = self._values.get("feeds", {})
        if name not in feeds:
            raise LookupError(f"no feed {name!r}; the settings have {sorted(feeds)}")
        return feeds[name]

    def _log(self, topic: str) -> MessageLog:
        settings = self._values["log"]
        if "path" in settings:
            messages = self._spark.read.parquet(settings["path"])
            return TableLog(messages.where(messages["topic"] == topic))
        return KafkaBroker(self._spark, **settings)

    def _registry(self) -> SchemaRegistry:
        settings = self._values["registry"]
        if "path" in settings:
            return TableRegistry(self._spark.read.parquet(settings["path"]))
        return HttpRegistry(**settings)

    def _offsets(self, log: MessageLog) -> OffsetStore:
        if "offsets" in self._values:
            return FileOffsetStore(self._spark, self._values["offsets"]["path"])
        if not isinstance(log, KafkaBroker):
            raise ValueError("a log in files has no consumer groups; set offsets.path")
        return log

    def _columns(self, name: str) -> StructType | None:
        """Return the existing table's schema, falling back to the configured columns, then None."""
        settings = self._feed(name).get("table", {})
        if settings and self._spark.catalog.tableExists(settings["name"]):
            return self.table(name).schema()
        return (
            StructType.fromDDL(settings["columns"]) if "columns" in settings else None
        )

    def _table_sink(self, name: str) -> Sink:
        settings = {
            k: v for k, v in self._feed(name)["table"].items() if k != "columns"
        }

        def merge(df: DataFrame) -> None:
            if not self._spark.catalog.tableExists(settings["name"]):
                schema = self._columns(name) or df.drop(*ENVELOPE_COLUMNS).schema
                VersionedTable.create(self._spark, TableSpec(**settings), schema)
            table_sink(self.table(name))(df)

        return merge

    def _relational_sink(
        self,
        consumer_group: str,
        columns: list[str],
        password_variable: str | None = None,
        options: Mapping[str, str] | None = None,
        **jdbc_kwargs: Any,
    ) -> Sink:
        credentials = (
            {"password": os.environ[password_variable]} if password_variable else {}
        )
        target = JdbcTable(
            self._spark, options={**(options or {}), **credentials}, **jdbc_kwargs
        )
        return relational_sink(target, columns, consumer_group)


def _build_topic_spec(
    initial_offsets: Mapping[str, int] | None = None, **settings: Any
) -> TopicSpec:
    offsets = {
        int(partition): offset for partition, offset in (initial_offsets or {}).items()
    }
    return TopicSpec(initial_offsets=offsets, **settings)
