"""Jobs that audit and summarize the message logs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltbed.audits.logs import (
    deduplicate_with_counts,
    find_offset_gaps,
    compute_replay_offsets,
    count_resends,
    estimate_rewrite_costs,
    find_multi_partition_keys,
)
from siltbed.jobs.accounts import (
    ACCOUNT_FIELDS,
    GROUP,
    ID_COLUMNS,
    read_account_records,
    cast_account_fields,
)
from siltbed.jobs.tables import read_table
from siltbed.operators.dedup import keep_last
from siltbed.plans.ranges import PARTITION, POSITION_COLUMNS
from siltbed.storage import Workspace

LOG_TABLES = ("account_log", "wire_log", "payment_log")
VALUE_COLUMNS = ["group_id", "last_visited", "amount_payed"]


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps and out-of-order timestamps in all logs.

    These make offset-based counts and timestamp-based replays unreliable.
    """
    logs = (
        read_table(spark, data_dir, name).selectExpr(
            f"'{name}' AS source_table", *POSITION_COLUMNS, "appended_at"
        )
        for name in LOG_TABLES
    )
    return find_offset_gaps(
        reduce(DataFrame.union, logs), partition=["source_table", *PARTITION]
    )


def replay_offsets_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the starting offsets and message counts for a replay from each day."""
    return compute_replay_offsets(
        read_table(spark, data_dir, "account_log"), Workspace(spark)
    )


def key_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys sent to multiple partitions, whose message order is therefore ambiguous."""
    return find_multi_partition_keys(read_table(spark, data_dir, "account_log"))


def latest_message_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply broker-style log compaction, archive the result, and return its contents.

    Keeps the latest message per key and partition, with its offset, and drops tombstoned keys.
    """
    keyed_messages = read_table(spark, data_dir, "account_log").where(
        "msg_key IS NOT NULL"
    )
    compacted = keep_last(
        keyed_messages,
        ["msg_key", *PARTITION],
        ["log_offset"],
        n_superseded=F.expr("count(*) - 1"),
    ).where("NOT tombstone")
    archived = Workspace(spark).save(
        compacted.hint("rebalance", *PARTITION), "archive", PARTITION
    )
    # Partition paths encode "" and null alike. A topic is never null, so restore the empty string.
    records = cast_account_fields(archived.fillna({"topic": ""}))
    return records.select(
        *PARTITION, "msg_key", "log_offset", "id", *VALUE_COLUMNS, "n_superseded"
    )


def dedup_batch_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first message per topic and id, with its occurrence and distinct group counts."""
    columns = ["topic", "id", "log_partition", "log_offset", *VALUE_COLUMNS]
    deduplicated = deduplicate_with_counts(
        read_account_records(spark, data_dir).select(*columns), ID_COLUMNS, GROUP
    )
    return cast_account_fields(deduplicated.select(*columns, "n_copies", "n_groups"))


def resend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first occurrences, group changes, identical resends and updates per topic and day."""
    records = read_account_records(spark, data_dir).where("id IS NOT NULL")
    return count_resends(records, ID_COLUMNS, GROUP, ACCOUNT_FIELDS)


def rewrite_cost_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a daily run's write amplification (rows written per new row) by group and day."""
    return estimate_rewrite_costs(
        read_account_records(spark, data_dir), ID_COLUMNS, GROUP
    )
