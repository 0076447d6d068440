"""Isolated environments that give jobs with side effects their own tables and consumer offsets."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from siltbed.ingestion import Decoder, Ingestion
from siltbed.jobs.accounts import (
    GROUP,
    ID_COLUMNS,
    LOADER_CONSUMER_GROUP,
    TOPIC,
    decode_accounts,
)
from siltbed.jobs.tables import read_table
from siltbed.plans.topics import TopicSpec
from siltbed.session import run_concurrently
from siltbed.sinks.batches import BatchFolder
from siltbed.sinks.messages import Sink, table_sink
from siltbed.sources.log import TableLog, repartition_for_decoding
from siltbed.sources.offsets import FileOffsetStore
from siltbed.storage import Workspace, unique_name
from siltbed.table.spec import TableSpec
from siltbed.table.transfer import restore_table
from siltbed.table.versioned import VersionedTable


class JobEnvironment:
    """An isolated job environment in a new workspace. The data directory is never modified."""

    def __init__(
        self, spark: SparkSession, data_dir: str, log: TableLog | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.workspace = Workspace(spark, "site")
        self.account_log = log or TableLog(self.source("account_log"), topics=[TOPIC])

    def source(self, table_name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table_name)

    def table_spec(self, label: str, **settings) -> TableSpec:
        """Build the spec for a new table in this environment, with account table defaults."""
        table_name = unique_name(label)
        database = self.spark.catalog.currentDatabase()
        spec = TableSpec(
            f"{database}.{table_name}",
            self.workspace.url(table_name),
            ID_COLUMNS,
            GROUP,
        )
        return replace(spec, **settings)

    def create_table(
        self, label: str, schema: StructType, **settings
    ) -> VersionedTable:
        return VersionedTable.create(
            self.spark, self.table_spec(label, **settings), schema
        )

    def restore_accounts(self, **settings) -> VersionedTable:
        """Restore the account table from the dump, including superseded and orphaned folders."""
        files_df = self.source("account_files").drop("file_name")
        spec = self.table_spec("accounts", **settings)
        return restore_table(spec, files_df, self.source("account_catalog"))

    def offsets(self) -> FileOffsetStore:
        """Return a new handle to this environment's offset store, which is initially empty."""
        return FileOffsetStore(self.spark, self.workspace.url("offsets"))

    def restore_offsets(self) -> None:
        """Restore the offsets of all consumer groups from the commit history."""
        self.offsets().adopt(self.source("offset_commits"))

    def account_run(self, topics: Sequence[TopicSpec], *sinks: Sink) -> Ingestion:
        """Build an account topic ingestion that relies only on this environment's stored state."""
        log = self.account_log
        offset_store = self.offsets()
        return Ingestion(
            self.spark,
            topics,
            log,
            offset_store,
            decode_accounts,
            sinks,
            store_batch=False,
        )

    def loader(self, table: VersionedTable, **topic_settings) -> Ingestion:
        """Build the loader consumer group's ingestion from the account topic into ``table``."""
        return self.account_run(
            [TopicSpec(TOPIC, LOADER_CONSUMER_GROUP, **topic_settings)],
            table_sink(table),
        )

    def raw_run(
        self, log_name: str, decoder: Decoder, table: VersionedTable
    ) -> Ingestion:
        """Build the loader's ingestion of all topics in an encoded log, quarantining bad records."""
        log = TableLog(self.source(log_name))
        return Ingestion(
            self.spark,
            [TopicSpec(topic, LOADER_CONSUMER_GROUP) for topic in log.topics()],
            log,
            self.offsets(),
            decode=lambda messages_df: decoder(repartition_for_decoding(messages_df)),
            sinks=[table_sink(table)],
            quarantine=BatchFolder(self.spark, self.workspace.url("quarantine")),
        )


def restore_job_environment(
    spark: SparkSession, data_dir: str, log: TableLog | None = None, **table_settings
) -> tuple[JobEnvironment, VersionedTable]:
    """Create an environment, restore the account table and offsets, and compute topic statistics."""
    env = JobEnvironment(spark, data_dir, log)
    restore_accounts = partial(env.restore_accounts, **table_settings)
    setup_tasks = [
        restore_accounts,
        env.restore_offsets,
        partial(env.account_log.measure, TOPIC),
    ]
    table, *_ = run_concurrently(spark, setup_tasks)
    return env, table
