"""Audit jobs for consumers of the account topics."""

from pyspark.sql import DataFrame, SparkSession

from siltbed.audits.consumers import (
    CONSUMER_PARTITION_KEY,
    compute_commit_coverage,
    count_deliveries,
    compute_consumer_lag,
)
from siltbed.jobs.accounts import read_consumer_commits
from siltbed.jobs.tables import read_table
from siltbed.storage import Workspace


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lag per consumer group and partition, flagging out-of-range offsets."""
    return compute_consumer_lag(
        read_table(spark, data_dir, "account_log"),
        read_table(spark, data_dir, "offset_commits"),
        read_table(spark, data_dir, "broker_partitions"),
    )


def commit_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the messages each commit advanced or rewound over, to debug stalls and replays."""
    messages = read_table(spark, data_dir, "account_log")
    commits = read_table(spark, data_dir, "offset_commits")
    return compute_commit_coverage(messages, commits, "IF(tombstone, NULL, id)").drop(
        *CONSUMER_PARTITION_KEY
    )


def message_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message's delivery to the loader as once, repeated, skipped or pending."""
    messages = read_table(spark, data_dir, "account_log")
    return count_deliveries(
        messages, read_consumer_commits(spark, data_dir), Workspace(spark)
    )
